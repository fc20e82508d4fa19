"""Reports about single listeners: upgrade funnel, yearly recap and accounts in use by several people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.time import utc_date
from playmart.operators.star import song_plays
from playmart.plans.activity import known_user
from playmart.sources.tables import listen_log, read_table


def upgrade_funnel(log: DataFrame) -> DataFrame:
    """Per level at a session's start: sessions, those that visit Upgrade, and those that submit one afterwards."""
    at = F.col("itemInSession")
    visited, submitted = F.col("page") == "Upgrade", F.col("page") == "Submit Upgrade"
    sessions = log.groupBy("userId", "sessionId").agg(
        F.min(F.struct(at, "level"))["level"].alias("level"),
        F.min(F.when(visited, at)).alias("_first_visit"),
        F.max(F.when(submitted, at)).alias("_last_submit"))
    funnel = sessions.groupBy("level").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("_first_visit").alias("visited"),
        F.count(F.when(F.col("_last_submit") > F.col("_first_visit"), 1)).alias("upgraded"))
    return funnel.withColumns({"share_of_sessions": F.col("upgraded") / F.col("sessions"),
                               "share_of_visits": F.try_divide("upgraded", "visited")})


def listener_recap(log: DataFrame) -> DataFrame:
    """Each listener's year: plays, time listened, favourites, busiest date and the share of others with fewer plays.

    All parts start from play counts combined before the shuffle.  The standing comes from the number of
    listeners at each play count, so listeners are never sorted in one task.
    """
    day = utc_date("ts")
    who = ["userId", "year"]
    plays = song_plays(log).where(known_user()).groupBy(
        "userId", F.year(day).alias("year"), day.alias("date"), "song", "artist").agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("seconds"))

    def favourite(rows: DataFrame, *columns: str) -> DataFrame:
        counted = rows.dropna(subset=list(columns)).groupBy(*who, *columns).agg(F.sum("n").alias("n"))
        return counted.groupBy(*who).agg(F.min(F.struct(-F.col("n"), *columns)).alias("_best"), F.count(F.lit(1)).alias("_kinds")).select(
            *who, "_kinds", *[F.col(f"_best.{c}").alias(f"top_{'_'.join(columns)}_{c}") for c in columns])

    totals = plays.groupBy(*who).agg(F.sum("n").alias("play_count"), F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("listened_seconds"))
    levels = totals.groupBy("year", "play_count").agg(F.count(F.lit(1)).alias("_listeners"))
    by_year = Window.partitionBy("year")
    below = F.sum("_listeners").over(by_year.orderBy("play_count").rowsBetween(Window.unboundedPreceding, -1))
    others = F.sum("_listeners").over(by_year) - 1
    levels = levels.select("year", "play_count", F.coalesce(F.try_divide(below, others), F.lit(0.0)).alias("ahead_of"))
    songs = favourite(plays, "song", "artist").withColumnRenamed("_kinds", "distinct_songs")
    out = totals.join(levels, ["year", "play_count"]).join(songs, who, "left").join(
        favourite(plays, "artist").drop("_kinds"), who, "left").join(favourite(plays, "date").drop("_kinds"), who, "left")
    return out.select(
        F.col("userId").alias("user_id"), "year", "play_count", "listened_seconds",
        F.coalesce("distinct_songs", F.lit(0)).alias("distinct_songs"), F.col("top_song_artist_song").alias("top_song"),
        F.col("top_song_artist_artist").alias("top_song_artist"), F.col("top_artist_artist").alias("top_artist"),
        F.col("top_date_date").alias("busiest_date"), "ahead_of")


def shared_accounts(log: DataFrame) -> DataFrame:
    """Listeners with sessions open at the same time: how many, how many at once, and for how long.

    The log is first reduced to one row per session; a listener's sessions are then followed in time.
    """
    sessions = log.where(known_user()).groupBy("userId", "sessionId").agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    by_start = Window.partitionBy("userId").orderBy("start", "sessionId")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("start")
    after = F.lead("start").over(by_start) <= F.col("end")
    shared = F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))
    counted = sessions.withColumn("_shared", shared).groupBy("userId").agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("_shared"), 1)).alias("overlapping_sessions")).where("overlapping_sessions > 0")
    moments = sessions.select("userId", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("m"))
    in_time = Window.partitionBy("userId").orderBy("m.at", F.desc("m.change"))
    followed = moments.select("userId", F.sum("m.change").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("open"),
                              (F.lead("m.at").over(in_time) - F.col("m.at")).alias("ms"))
    spans = followed.groupBy("userId").agg(F.max("open").alias("most_open"),
                                           F.coalesce(F.sum(F.when(F.col("open") > 1, F.col("ms"))), F.lit(0)).alias("overlap_ms"))
    return counted.join(spans, "userId").select(F.col("userId").alias("user_id"), "sessions", "overlapping_sessions", "most_open", "overlap_ms")


def upgrade_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrade funnel of ``subscriber_log``."""
    return upgrade_funnel(read_table(spark, folder, "subscriber_log"))


def listener_recap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly recaps over ``listen_log``."""
    return listener_recap(listen_log(spark, folder))


def shared_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts of ``listen_log`` with overlapping sessions."""
    return shared_accounts(listen_log(spark, folder))


UPGRADE_FUNNEL_SQL = """
WITH s AS (SELECT DISTINCT userId, sessionId FROM subscriber_log),
lv AS (SELECT userId, sessionId, level FROM subscriber_log
       QUALIFY row_number() OVER (PARTITION BY userId, sessionId ORDER BY itemInSession, level) = 1),
v AS (SELECT DISTINCT userId, sessionId FROM subscriber_log WHERE page = 'Upgrade'),
u AS (SELECT DISTINCT a.userId, a.sessionId FROM subscriber_log a JOIN subscriber_log b
      ON a.userId = b.userId AND a.sessionId = b.sessionId AND a.itemInSession > b.itemInSession
      WHERE a.page = 'Submit Upgrade' AND b.page = 'Upgrade')
SELECT level, count(*) AS sessions, count(v.userId) AS visited, count(u.userId) AS upgraded,
       count(u.userId) / count(*) AS share_of_sessions, count(u.userId) / nullif(count(v.userId), 0) AS share_of_visits
FROM lv LEFT JOIN v USING (userId, sessionId) LEFT JOIN u USING (userId, sessionId) GROUP BY level
"""

LISTENER_RECAP_SQL = """
WITH p AS (SELECT *, year(epoch_ms(ts)) AS y, CAST(epoch_ms(ts) AS DATE) AS d FROM listen_log
           WHERE page = 'NextSong' AND userId <> ''),
t AS (SELECT userId, y, count(*) AS n, coalesce(sum(length), 0) AS secs FROM p GROUP BY 1, 2),
s AS (SELECT userId, y, song, artist, count(*) OVER (PARTITION BY userId, y) AS k FROM p
      WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY userId, y, song, artist
      QUALIFY row_number() OVER (PARTITION BY userId, y ORDER BY count(*) DESC, song, artist) = 1),
a AS (SELECT userId, y, artist FROM p WHERE artist IS NOT NULL GROUP BY userId, y, artist
      QUALIFY row_number() OVER (PARTITION BY userId, y ORDER BY count(*) DESC, artist) = 1),
b AS (SELECT userId, y, d FROM p GROUP BY userId, y, d
      QUALIFY row_number() OVER (PARTITION BY userId, y ORDER BY count(*) DESC, d) = 1)
SELECT t.userId, CAST(t.y AS INTEGER), n, secs, coalesce(k, 0), s.song, s.artist, a.artist, d,
       coalesce((SELECT count(*) FROM t o WHERE o.y = t.y AND o.n < t.n) / nullif((SELECT count(*) - 1 FROM t o WHERE o.y = t.y), 0), 0)
FROM t LEFT JOIN s USING (userId, y) LEFT JOIN a USING (userId, y) LEFT JOIN b USING (userId, y)
"""

SHARED_ACCOUNTS_SQL = """
WITH s AS (SELECT userId, sessionId, min(ts) AS a, max(ts) AS b FROM listen_log WHERE userId <> '' GROUP BY 1, 2),
o AS (SELECT DISTINCT x.userId, x.sessionId FROM s x JOIN s y
      ON x.userId = y.userId AND x.sessionId <> y.sessionId AND x.a <= y.b AND y.a <= x.b),
c AS (SELECT p.userId, p.t, count(*) AS n FROM (SELECT userId, a AS t FROM s UNION SELECT userId, b FROM s) p
      JOIN s ON s.userId = p.userId AND s.a <= p.t AND p.t <= s.b GROUP BY 1, 2),
g AS (SELECT userId, t, lead(t) OVER (PARTITION BY userId ORDER BY t) AS u FROM c),
w AS (SELECT g.userId, g.t, g.u, count(*) AS n FROM g JOIN s ON s.userId = g.userId AND s.a <= g.t AND g.u <= s.b GROUP BY 1, 2, 3)
SELECT o.userId, (SELECT count(*) FROM s WHERE s.userId = o.userId), count(*),
       (SELECT max(n) FROM c WHERE c.userId = o.userId),
       coalesce((SELECT CAST(sum(u - t) AS BIGINT) FROM w WHERE w.userId = o.userId AND n > 1), 0)
FROM o GROUP BY o.userId
"""
