"""Jobs that build, check and audit the star tables from the event log and the song catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.text import whole_int
from playmart.operators.keys import assign_ids
from playmart.functions.time import ms_to_second
from playmart.operators.quality import audit_primary_key, constraint_report
from playmart.operators.star import (
    dim_artists, dim_songs, dim_time, dim_users, fact_songplays, matched_play_times, songplay_counts, songplay_rows,
    song_plays, star_tables,
)
from playmart.plans.star_queries import STAR_SQL
from playmart.plans.warehouse import Warehouse
from playmart.specs import ARTISTS, RELATIONSHIPS, SONGPLAYS, SONGS, STAR_TABLES, TIME, USERS
from playmart.sources.tables import listen_log, song_catalog


def _sources(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return listen_log(spark, folder), song_catalog(spark, folder)


def fact_songplays_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the songplays fact, check its constraints, append it to a new warehouse and read it back."""
    log, cat = _sources(spark, folder)
    wh = Warehouse.fresh(spark, "fact")
    wh.append(SONGPLAYS, songplay_rows(log, cat))
    return wh.table(SONGPLAYS.name)


def dim_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and append the users dimension."""
    wh = Warehouse.fresh(spark, "users")
    wh.append(USERS, dim_users(listen_log(spark, folder)))
    return wh.table(USERS.name)


def dim_songs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and append the songs dimension."""
    wh = Warehouse.fresh(spark, "songs")
    wh.append(SONGS, dim_songs(song_catalog(spark, folder)))
    return wh.table(SONGS.name)


def dim_artists_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and append the artists dimension."""
    wh = Warehouse.fresh(spark, "artists")
    wh.append(ARTISTS, dim_artists(song_catalog(spark, folder)))
    return wh.table(ARTISTS.name)


def dim_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and append the time dimension from the fact's distinct start times."""
    log, cat = _sources(spark, folder)
    wh = Warehouse.fresh(spark, "time")
    wh.append(TIME, dim_time(matched_play_times(log, cat)))
    return wh.table(TIME.name)


def assign_songplay_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows with surrogate ids 0..n-1, assigned without a single-task global sort."""
    log, cat = _sources(spark, folder)
    rows = songplay_rows(log, cat)
    return assign_ids(rows, "sp_songplay_id").select(*SONGPLAYS.names)


def _candidate_users(log: DataFrame) -> DataFrame:
    # Report form of the users dimension: a non-numeric id becomes null (a not_null violation).
    return (
        song_plays(log).where(F.col("userId").isNotNull())
        .select(whole_int("userId").alias("u_user_id"), F.col("firstName").alias("u_first_name"),
                F.col("lastName").alias("u_last_name"), F.col("gender").alias("u_gender"),
                F.col("level").alias("u_level"))
        .distinct()
    )


def enforce_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per declared constraint over the candidate rows of the five star tables."""
    log, cat = _sources(spark, folder)
    rows = song_plays(log).select(
        "song", "artist", F.col("ts"), whole_int("userId").alias("_uid"), "level", "sessionId")
    fact = rows.join(
        cat.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a"), "song_id", "artist_id"),
        (F.col("song") == F.col("_t")) & (F.col("artist") == F.col("_a")),
    )
    fact = fact.select(
        ms_to_second("ts").alias("sp_start_time"), F.col("_uid").alias("sp_user_id"),
        F.col("level").alias("sp_level"), F.col("song_id").alias("sp_song_id"),
        F.col("artist_id").alias("sp_artist_id"), F.col("sessionId").alias("sp_session_id"))
    parts = [
        constraint_report(fact, SONGPLAYS),
        constraint_report(_candidate_users(log), USERS),
        constraint_report(dim_songs(cat), SONGS),
        constraint_report(dim_artists(cat), ARTISTS),
        constraint_report(dim_time(matched_play_times(log, cat)), TIME),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared key values held by two or more rows of the given star tables, by name; nothing is rejected.

    Pass a warehouse's stored tables to audit them as they are: only the key columns are read.
    """
    return reduce(DataFrame.unionByName, [audit_primary_key(tables[s.name], s.name, s.key[0]) for s in STAR_TABLES])


def audit_primary_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys of the star tables that the log and the catalog define."""
    tables = star_tables(*_sources(spark, folder), with_ids=False)
    return audit_primary_keys(tables | {"songplays": tables["songplays"].select(F.monotonically_increasing_id().alias("sp_songplay_id"))})


def audit_foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan rows on the five relationships of the star diagram.

    Fact rows are counted per distinct key value first (weight ``n``), so each
    anti join sees one row per key instead of one per play.
    """
    log, cat = _sources(spark, folder)
    parents = {
        "time": dim_time(matched_play_times(log, cat)),
        "users": dim_users(log),
        "songs": dim_songs(cat),
        "artists": dim_artists(cat),
    }
    parts = []
    for child, fk, parent, pk in RELATIONSHIPS:
        if child == "songplays":
            keys = songplay_counts(log, cat, [fk])
        else:
            keys = parents[child].groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
        pkeys = parents[parent].select(F.col(pk).alias("_pk")).distinct()
        orphans = keys.where(F.col(fk).isNotNull()).join(pkeys, F.col(fk) == F.col("_pk"), "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows")).select(
            F.lit(f"{child}.{fk}->{parent}.{pk}").alias("relationship"), "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- equivalent SQL (DuckDB) over the source tables ----------------------------------------------

DIM_USERS_SQL = STAR_SQL + "SELECT * FROM users"
DIM_SONGS_SQL = STAR_SQL + "SELECT * FROM songs"
DIM_ARTISTS_SQL = STAR_SQL + "SELECT * FROM artists"
DIM_TIME_SQL = STAR_SQL + """
SELECT DISTINCT sp_start_time AS t_start_time, CAST(hour(sp_start_time) AS SMALLINT) AS t_hour,
       CAST(day(sp_start_time) AS SMALLINT) AS t_day, CAST(weekofyear(sp_start_time) AS SMALLINT) AS t_week,
       CAST(month(sp_start_time) AS SMALLINT) AS t_month, CAST(year(sp_start_time) AS SMALLINT) AS t_year,
       CAST(dayofweek(sp_start_time) AS SMALLINT) AS t_weekday
FROM songplays
"""

ENFORCE_COLUMNS_SQL = STAR_SQL + """,
t AS (SELECT DISTINCT sp_start_time FROM songplays)
SELECT 'songplays' AS table_name, c AS column_name, r AS rule, v AS violations FROM (
  SELECT 'sp_start_time' AS c, 'not_null' AS r, count(*) FILTER (WHERE sp_start_time IS NULL) AS v FROM songplays
  UNION ALL SELECT 'sp_user_id', 'not_null', count(*) FILTER (WHERE sp_user_id IS NULL) FROM songplays
  UNION ALL SELECT 'sp_level', 'not_null', count(*) FILTER (WHERE sp_level IS NULL) FROM songplays
  UNION ALL SELECT 'sp_level', 'max_bytes', count(*) FILTER (WHERE octet_length(encode(sp_level)) > 8) FROM songplays
  UNION ALL SELECT 'sp_song_id', 'not_null', count(*) FILTER (WHERE sp_song_id IS NULL) FROM songplays
  UNION ALL SELECT 'sp_song_id', 'max_bytes', count(*) FILTER (WHERE octet_length(encode(sp_song_id)) > 22)
    FROM songplays
  UNION ALL SELECT 'sp_artist_id', 'not_null', count(*) FILTER (WHERE sp_artist_id IS NULL) FROM songplays
  UNION ALL SELECT 'sp_artist_id', 'max_bytes', count(*) FILTER (WHERE octet_length(encode(sp_artist_id)) > 22)
    FROM songplays
  UNION ALL SELECT 'sp_session_id', 'not_null', count(*) FILTER (WHERE sp_session_id IS NULL) FROM songplays)
UNION ALL
SELECT 'users', c, r, v FROM (
  SELECT 'u_user_id' AS c, 'not_null' AS r, count(*) FILTER (WHERE u_user_id IS NULL) AS v FROM users
  UNION ALL SELECT 'u_first_name', 'not_null', count(*) FILTER (WHERE u_first_name IS NULL) FROM users
  UNION ALL SELECT 'u_last_name', 'not_null', count(*) FILTER (WHERE u_last_name IS NULL) FROM users
  UNION ALL SELECT 'u_gender', 'max_bytes', count(*) FILTER (WHERE octet_length(encode(u_gender)) > 8) FROM users
  UNION ALL SELECT 'u_level', 'not_null', count(*) FILTER (WHERE u_level IS NULL) FROM users
  UNION ALL SELECT 'u_level', 'max_bytes', count(*) FILTER (WHERE octet_length(encode(u_level)) > 8) FROM users)
UNION ALL
SELECT 'songs', c, r, v FROM (
  SELECT 's_song_id' AS c, 'not_null' AS r, count(*) FILTER (WHERE s_song_id IS NULL) AS v FROM songs
  UNION ALL SELECT 's_song_id', 'max_bytes', count(*) FILTER (WHERE octet_length(encode(s_song_id)) > 22) FROM songs
  UNION ALL SELECT 's_title', 'not_null', count(*) FILTER (WHERE s_title IS NULL) FROM songs
  UNION ALL SELECT 's_artist_id', 'not_null', count(*) FILTER (WHERE s_artist_id IS NULL) FROM songs
  UNION ALL SELECT 's_artist_id', 'max_bytes', count(*) FILTER (WHERE octet_length(encode(s_artist_id)) > 22)
    FROM songs)
UNION ALL
SELECT 'artists', c, r, v FROM (
  SELECT 'a_artist_id' AS c, 'not_null' AS r, count(*) FILTER (WHERE a_artist_id IS NULL) AS v FROM artists
  UNION ALL SELECT 'a_artist_id', 'max_bytes', count(*) FILTER (WHERE octet_length(encode(a_artist_id)) > 22)
    FROM artists
  UNION ALL SELECT 'a_name', 'not_null', count(*) FILTER (WHERE a_name IS NULL) FROM artists)
UNION ALL
SELECT 'time', c, 'not_null', 0 FROM (VALUES ('t_start_time'), ('t_hour'), ('t_day'), ('t_week'), ('t_month'),
  ('t_year'), ('t_weekday')) v(c)
"""

AUDIT_PRIMARY_KEYS_SQL = STAR_SQL + """
SELECT 'users' AS table_name, CAST(u_user_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM users WHERE u_user_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'songs', s_song_id, count(*) FROM songs WHERE s_song_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'artists', a_artist_id, count(*) FROM artists WHERE a_artist_id IS NOT NULL GROUP BY 2
  HAVING count(*) > 1
"""

AUDIT_FOREIGN_KEYS_SQL = STAR_SQL + """
SELECT 'songplays.sp_start_time->time.t_start_time' AS relationship, 0::BIGINT AS orphan_rows
UNION ALL SELECT 'songplays.sp_user_id->users.u_user_id', count(*) FROM songplays f
  WHERE f.sp_user_id IS NOT NULL AND f.sp_user_id NOT IN (SELECT u_user_id FROM users WHERE u_user_id IS NOT NULL)
UNION ALL SELECT 'songplays.sp_song_id->songs.s_song_id', count(*) FROM songplays f
  WHERE f.sp_song_id IS NOT NULL AND f.sp_song_id NOT IN (SELECT s_song_id FROM songs)
UNION ALL SELECT 'songplays.sp_artist_id->artists.a_artist_id', count(*) FROM songplays f
  WHERE f.sp_artist_id IS NOT NULL AND f.sp_artist_id NOT IN (SELECT a_artist_id FROM artists)
UNION ALL SELECT 'songs.s_artist_id->artists.a_artist_id', count(*) FROM songs s
  WHERE s.s_artist_id IS NOT NULL AND s.s_artist_id NOT IN (SELECT a_artist_id FROM artists)
"""
