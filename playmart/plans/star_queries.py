"""Questions answered over the star tables.

Each query takes the fact and dimension DataFrames.  The fact may be the
stored songplays table or its weighted form from
:func:`playmart.operators.star.songplay_counts` (a column ``n`` holding how
many fact rows each row stands for); counts are sums of that weight, so both
give the same answers.  Aggregating the fact before joining the dimensions
keeps the joins small and removes hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.text import full_name
from playmart.functions.time import calendar_parts, date_label
from playmart.operators.layout import replicated
from playmart.operators.star import (
    dim_artists, dim_songs, dim_time, dim_users, matched_play_times, songplay_counts,
)
from playmart.sources.tables import listen_log, song_catalog


def _weight(fact: DataFrame) -> Column:
    return F.col("n") if "n" in fact.columns else F.lit(1).cast("long")


def _collapse(fact: DataFrame, keys: list[str], where: Column | None = None) -> DataFrame:
    """Pre-aggregate the fact to one row per ``keys`` with summed weight ``n``."""
    if where is not None:
        fact = fact.where(where)
    return fact.groupBy(*keys).agg(F.sum(_weight(fact)).alias("n"))


def top_songs(fact: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The k (title, artist name) pairs with most plays, every dimension match counting once."""
    f = _collapse(fact, ["sp_song_id", "sp_artist_id"])
    j = (
        f.join(songs.select("s_song_id", "s_title"), F.col("sp_song_id") == F.col("s_song_id"))
        .join(artists.select("a_artist_id", "a_name"), F.col("sp_artist_id") == F.col("a_artist_id"))
    )
    return (
        j.groupBy(F.col("s_title").alias("song_title"), F.col("a_name").alias("artist_name"))
        .agg(F.sum("n").alias("play_count"))
        .orderBy(F.desc("play_count"), F.asc_nulls_last("song_title"), F.asc_nulls_last("artist_name"))
        .limit(k)
    )


def _user_plays(fact: DataFrame, users: DataFrame, where: Column | None = None) -> DataFrame:
    f = _collapse(fact, ["sp_user_id", "sp_level"], where)
    return f.join(
        users,
        (F.col("sp_user_id") == F.col("u_user_id")) & (F.col("sp_level") == F.col("u_level")),
    )


def top_users(fact: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The k listeners with most plays, joining on id and level so a level change is not counted twice."""
    j = _user_plays(fact, users)
    return (
        j.groupBy(full_name("u_first_name", "u_last_name").alias("user_name"), F.col("u_user_id").alias("user_id"))
        .agg(F.sum("n").alias("song_count"))
        .orderBy(F.desc("song_count"), F.asc_nulls_last("user_name"), F.asc("user_id"))
        .limit(k)
        .select("user_name", "user_id", "song_count")
    )


def top_user_ids(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Every user id tied for the most plays (plays with a session id) over the fact and users join."""
    counts = _user_plays(fact, users, F.col("sp_session_id").isNotNull()).groupBy("u_user_id").agg(
        F.sum("n").alias("c"))
    best = counts.agg(F.max("c").alias("c"))
    return counts.join(best, "c").select(F.col("u_user_id").alias("top_user"))


def top_sessions(fact: DataFrame, users: DataFrame, songs: DataFrame, user_id: int = 49, k: int = 5) -> DataFrame:
    """One listener's k session-days with most songs; a session crossing midnight splits."""
    f = fact.where(F.col("sp_user_id") == F.lit(user_id)).withColumn("_date", date_label("sp_start_time"))
    f = _collapse(f, ["sp_user_id", "sp_level", "sp_session_id", "_date", "sp_song_id"])
    u = users.where(F.col("u_user_id") == F.lit(user_id))
    j = f.join(u, (F.col("sp_user_id") == F.col("u_user_id")) & (F.col("sp_level") == F.col("u_level"))).join(
        songs.select("s_song_id", "s_title"), F.col("sp_song_id") == F.col("s_song_id"))
    return (
        j.groupBy(
            full_name("u_first_name", "u_last_name").alias("user_name"),
            F.col("sp_session_id").alias("session_id"),
            F.col("_date").alias("date"),
        )
        .agg(F.sum(F.when(F.col("s_title").isNotNull(), F.col("n")).otherwise(0)).alias("song_count"))
        .orderBy(F.desc("song_count"), F.asc("date"), F.asc("session_id"), F.asc_nulls_last("user_name"))
        .limit(k)
        .select("user_name", "session_id", "date", "song_count")
    )


def user_plays_by_level(fact: DataFrame, user_id: int = 49) -> DataFrame:
    """One listener's fact plays per subscription level."""
    return (
        _collapse(fact, ["sp_user_id", "sp_level"], F.col("sp_user_id") == F.lit(user_id))
        .select(F.col("sp_user_id").alias("user_id"), F.col("sp_level").alias("level"),
                F.col("n").cast("long").alias("play_count"))
    )


def session_time_parts(fact: DataFrame, session_id: int = 139) -> DataFrame:
    """One session's distinct play start times with their calendar parts as int."""
    times = fact.where(F.col("sp_session_id") == F.lit(session_id)).select(
        F.col("sp_start_time").alias("date")).distinct()
    parts = calendar_parts("date", "int")
    return times.select("date", *[parts[p].alias(p) for p in ("hour", "day", "week", "month", "year", "weekday")])


def top_artists(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k artist ids with most fact plays, with their distinct listeners."""
    per_user = _collapse(fact, ["sp_artist_id", "sp_user_id"])
    return (
        per_user.groupBy(F.col("sp_artist_id").alias("artist_id"))
        .agg(F.sum("n").alias("play_count"), F.count("sp_user_id").alias("listeners"))
        .orderBy(F.desc("play_count"), F.asc("artist_id"))
        .limit(k)
    )


def plays_by_release_decade(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact plays per release decade of every matching songs row; unknown years (0 or null) apart."""
    f = _collapse(fact, ["sp_song_id"])
    year = F.col("s_year")
    decade = F.when(year.isNull() | (year == 0), F.lit(None)).otherwise(year - F.pmod(year, F.lit(10)))
    j = f.join(songs.select("s_song_id", "s_year"), F.col("sp_song_id") == F.col("s_song_id"))
    return j.groupBy(decade.cast("int").alias("decade")).agg(
        F.sum("n").alias("play_count"), F.countDistinct("s_song_id").alias("songs"))


def plays_by_level_and_hour(fact: DataFrame, users: DataFrame, time: DataFrame,
                            max_replicated_rows: int = 2_000_000) -> DataFrame:
    """Plays per listener level and hour of day over fact, users (replicated) and time (size decides)."""
    f = _collapse(fact, ["sp_user_id", "sp_level", "sp_start_time"])
    u = replicated(users.select("u_user_id", "u_level"), "all", max_replicated_rows)
    t = replicated(time.select("t_start_time", "t_hour"), "auto")
    j = f.join(u, (F.col("sp_user_id") == F.col("u_user_id")) & (F.col("sp_level") == F.col("u_level"))).join(
        t, F.col("sp_start_time") == F.col("t_start_time"))
    return j.groupBy(F.col("u_level").alias("level"), F.col("t_hour").cast("int").alias("hour")).agg(
        F.sum("n").alias("play_count"))


# --- jobs over the source tables -------------------------------------------------------------


def _sources(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return listen_log(spark, folder), song_catalog(spark, folder)


def top_songs_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    log, cat = _sources(spark, folder)
    fact = songplay_counts(log, cat, ["sp_song_id", "sp_artist_id"])
    return top_songs(fact, dim_songs(cat), dim_artists(cat), k)


def top_users_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    log, cat = _sources(spark, folder)
    fact = songplay_counts(log, cat, ["sp_user_id", "sp_level"])
    return top_users(fact, dim_users(log), k)


def top_user_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    log, cat = _sources(spark, folder)
    fact = songplay_counts(log, cat, ["sp_user_id", "sp_level", "sp_session_id"])
    return top_user_ids(fact, dim_users(log))


def top_sessions_job(spark: SparkSession, folder: str, user_id: int = 49, k: int = 5) -> DataFrame:
    log, cat = _sources(spark, folder)
    fact = songplay_counts(log, cat, ["sp_user_id", "sp_level", "sp_session_id", "sp_start_time", "sp_song_id"])
    return top_sessions(fact, dim_users(log), dim_songs(cat), user_id, k)


def user_plays_by_level_job(spark: SparkSession, folder: str, user_id: int = 49) -> DataFrame:
    log, cat = _sources(spark, folder)
    fact = songplay_counts(log, cat, ["sp_user_id", "sp_level"])
    return user_plays_by_level(fact, user_id)


def session_time_parts_job(spark: SparkSession, folder: str, session_id: int = 139) -> DataFrame:
    log, cat = _sources(spark, folder)
    fact = songplay_counts(log, cat, ["sp_session_id", "sp_start_time"])
    return session_time_parts(fact, session_id)


def top_artists_job(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    log, cat = _sources(spark, folder)
    fact = songplay_counts(log, cat, ["sp_artist_id", "sp_user_id"])
    return top_artists(fact, k)


def layout_replicated_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per level and hour, joining the fact to a replicated users copy and a size-decided time dimension."""
    log, cat = _sources(spark, folder)
    fact = songplay_counts(log, cat, ["sp_user_id", "sp_level", "sp_start_time"])
    return plays_by_level_and_hour(fact, dim_users(log), dim_time(matched_play_times(log, cat)))


def plays_by_release_decade_job(spark: SparkSession, folder: str) -> DataFrame:
    log, cat = _sources(spark, folder)
    fact = songplay_counts(log, cat, ["sp_song_id"])
    return plays_by_release_decade(fact, dim_songs(cat))


# --- equivalent SQL (DuckDB) over the source tables ----------------------------------------------

STAR_SQL = """
WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
songplays AS (
  SELECT make_timestamp((p.ts // 1000) * 1000000) AS sp_start_time,
         CAST(p.userId AS INTEGER) AS sp_user_id, p.level AS sp_level,
         c.song_id AS sp_song_id, c.artist_id AS sp_artist_id, p.sessionId AS sp_session_id,
         p.location AS sp_location, p.userAgent AS sp_user_agent
  FROM plays p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name),
users AS (
  SELECT DISTINCT CAST(userId AS INTEGER) AS u_user_id, firstName AS u_first_name,
         lastName AS u_last_name, gender AS u_gender, level AS u_level
  FROM plays WHERE userId IS NOT NULL),
songs AS (
  SELECT DISTINCT song_id AS s_song_id, title AS s_title, artist_id AS s_artist_id,
         year AS s_year, duration AS s_duration
  FROM song_catalog WHERE song_id IS NOT NULL),
artists AS (
  SELECT DISTINCT artist_id AS a_artist_id, artist_name AS a_name, artist_location AS a_location,
         artist_latitude AS a_latitude, artist_longitude AS a_longitude
  FROM song_catalog WHERE artist_id IS NOT NULL)
"""

TOP_SONGS_SQL = STAR_SQL + """
SELECT s.s_title AS song_title, a.a_name AS artist_name, count(*) AS play_count
FROM songplays f JOIN songs s ON f.sp_song_id = s.s_song_id JOIN artists a ON f.sp_artist_id = a.a_artist_id
GROUP BY 1, 2 ORDER BY play_count DESC, song_title NULLS LAST, artist_name NULLS LAST LIMIT 10
"""

TOP_USERS_SQL = STAR_SQL + """
SELECT u.u_first_name || ' ' || u.u_last_name AS user_name, u.u_user_id AS user_id, count(*) AS song_count
FROM songplays f JOIN users u ON f.sp_user_id = u.u_user_id AND f.sp_level = u.u_level
GROUP BY 1, 2 ORDER BY song_count DESC, user_name NULLS LAST, user_id LIMIT 10
"""

TOP_USER_IDS_SQL = STAR_SQL + """,
counts AS (
  SELECT u.u_user_id, count(f.sp_session_id) AS c
  FROM songplays f JOIN users u ON f.sp_user_id = u.u_user_id AND f.sp_level = u.u_level
  GROUP BY 1)
SELECT u_user_id AS top_user FROM counts WHERE c = (SELECT max(c) FROM counts)
"""

TOP_SESSIONS_SQL = STAR_SQL + """
SELECT u.u_first_name || ' ' || u.u_last_name AS user_name, f.sp_session_id AS session_id,
       CAST(year(f.sp_start_time) AS VARCHAR) || '-' || CAST(month(f.sp_start_time) AS VARCHAR) || '-'
         || CAST(day(f.sp_start_time) AS VARCHAR) AS date,
       count(s.s_title) AS song_count
FROM songplays f JOIN users u ON f.sp_user_id = u.u_user_id AND f.sp_level = u.u_level
JOIN songs s ON s.s_song_id = f.sp_song_id
WHERE f.sp_user_id = 49
GROUP BY 1, 2, 3 ORDER BY song_count DESC, date, session_id, user_name NULLS LAST LIMIT 5
"""

USER_PLAYS_BY_LEVEL_SQL = STAR_SQL + """
SELECT sp_user_id AS user_id, sp_level AS level, count(*) AS play_count
FROM songplays WHERE sp_user_id = 49 GROUP BY 1, 2
"""

SESSION_TIME_PARTS_SQL = STAR_SQL + """
SELECT DISTINCT sp_start_time AS date, CAST(hour(sp_start_time) AS INTEGER) AS hour,
       CAST(day(sp_start_time) AS INTEGER) AS day, CAST(weekofyear(sp_start_time) AS INTEGER) AS week,
       CAST(month(sp_start_time) AS INTEGER) AS month, CAST(year(sp_start_time) AS INTEGER) AS year,
       CAST(dayofweek(sp_start_time) AS INTEGER) AS weekday
FROM songplays WHERE sp_session_id = 139
"""

TOP_ARTISTS_SQL = STAR_SQL + """
SELECT sp_artist_id AS artist_id, count(*) AS play_count, count(DISTINCT sp_user_id) AS listeners
FROM songplays GROUP BY 1 ORDER BY play_count DESC, artist_id LIMIT 20
"""

LAYOUT_REPLICATED_SQL = STAR_SQL + """
SELECT u.u_level AS level, CAST(hour(f.sp_start_time) AS INTEGER) AS hour, count(*) AS play_count
FROM songplays f JOIN users u ON f.sp_user_id = u.u_user_id AND f.sp_level = u.u_level GROUP BY 1, 2
"""

PLAYS_BY_RELEASE_DECADE_SQL = STAR_SQL + """
SELECT CAST(CASE WHEN s.s_year IS NULL OR s.s_year = 0 THEN NULL ELSE s.s_year - s.s_year % 10 END AS INTEGER)
         AS decade,
       count(*) AS play_count, count(DISTINCT s.s_song_id) AS songs
FROM songplays f JOIN songs s ON s.s_song_id = f.sp_song_id GROUP BY 1
"""
