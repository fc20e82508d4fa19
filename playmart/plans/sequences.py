"""Order-dependent reports: gap sessions, level stretches and page or song transitions.

All of them look at neighbouring rows of one listener or session.  They use
the bucketed operators of :mod:`playmart.operators.sequence`, so a listener
with a large share of the log is processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.time import MS_PER_HOUR, ms_to_timestamp
from playmart.operators.partitioning import meet_whole_rows
from playmart.operators.sequence import gap_sessions, neighbor_row
from playmart.operators.star import song_plays
from playmart.plans.activity import known_user
from playmart.sources.tables import listen_log

INACTIVITY_GAP_MS = 1_800_000


def sessionize_by_inactivity(log: DataFrame, gap_ms: int = INACTIVITY_GAP_MS,
                             bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Sessions rebuilt from event times: a gap of more than ``gap_ms`` starts a new one."""
    rows = log.where(known_user()).select("userId", "ts")
    s = gap_sessions(rows, ["userId"], "ts", gap_ms, bucket_ms)
    return s.select(F.col("userId").alias("user_id"), ms_to_timestamp("session_start").alias("session_start"),
                    ms_to_timestamp("session_end").alias("session_end"), "events")


def user_level_history(log: DataFrame, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Each listener's level as stretches of unchanged level with their start and the next stretch's start."""
    rows = log.where(known_user()).select("userId", "ts", "level")
    bucket = F.floor(F.col("ts") / F.lit(bucket_ms))
    d = neighbor_row(rows, ["userId"], ["ts", "level"], bucket, F.struct("level"), "_prev")
    starts = d.where(F.col("_prev").isNull() | ~F.col("_prev.level").eqNullSafe(F.col("level"))).select(
        "userId", "ts", "level")
    s = neighbor_row(starts, ["userId"], ["ts", "level"], bucket, F.struct("ts"), "_next", direction="next")
    return s.select(
        F.col("userId").alias("user_id"), "level",
        ms_to_timestamp("ts").alias("valid_from"), ms_to_timestamp(F.col("_next.ts")).alias("valid_to"))


def page_transition_counts(log: DataFrame, bucket_items: int = 1000) -> DataFrame:
    """How often one page directly follows another within a (userId, sessionId), repeats counted once."""
    rows = meet_whole_rows(log).distinct().select("userId", "sessionId", "itemInSession", "ts", "page")
    bucket = F.floor(F.col("itemInSession") / F.lit(bucket_items))
    d = neighbor_row(rows, ["userId", "sessionId"], ["itemInSession", "ts", "page"], bucket,
                     F.struct("page"), "_next", direction="next")
    return d.where(F.col("_next").isNotNull()).groupBy(
        F.col("page").alias("from_page"), F.col("_next.page").alias("to_page")
    ).agg(F.count(F.lit(1)).alias("transitions"))


def song_transition_counts(log: DataFrame, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """How often one (song, artist) is played right after another in a listener's session."""
    plays = song_plays(log).where(known_user() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    rows = meet_whole_rows(plays).distinct().select("userId", "sessionId", "ts", "itemInSession", "song", "artist")
    bucket = F.floor(F.col("ts") / F.lit(bucket_ms))
    d = neighbor_row(rows, ["userId", "sessionId"], ["ts", "itemInSession"], bucket,
                     F.struct("song", "artist"), "_next", direction="next")
    return d.where(F.col("_next").isNotNull()).groupBy(
        F.col("song").alias("from_song"), F.col("artist").alias("from_artist"),
        F.col("_next.song").alias("to_song"), F.col("_next.artist").alias("to_artist"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


def session_gap_histogram(log: DataFrame, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Gaps between a logged-in listener's consecutive events, in power-of-two second buckets.

    Bucket b holds gaps g (whole seconds, truncated) with 2^(b-1) <= g < 2^b
    (bucket 0 holds g = 0).  It shows where activity pauses cluster, to choose
    the inactivity threshold of gap sessions.
    """
    rows = log.where(known_user()).select("userId", "ts")
    bucket = F.floor(F.col("ts") / F.lit(bucket_ms))
    d = neighbor_row(rows, ["userId"], ["ts"], bucket, F.struct("ts"), "_prev")
    secs = F.floor((F.col("ts") - F.col("_prev.ts")) / 1000)
    b = F.when(secs == 0, F.lit(0)).otherwise(F.length(F.bin(secs.cast("long")))).cast("int")  # exact bit length
    gaps = d.where(F.col("_prev").isNotNull()).groupBy(b.alias("gap_bucket")).agg(F.count(F.lit(1)).alias("gaps"))
    low = F.when(F.col("gap_bucket") == 0, F.lit(0)).otherwise(F.pow(F.lit(2), F.col("gap_bucket") - 1))
    return gaps.select("gap_bucket", low.cast("long").alias("from_seconds"),
                       F.pow(F.lit(2), F.col("gap_bucket")).cast("long").alias("to_seconds"), "gaps")


def session_gap_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gap histogram over ``listen_log`` in ``folder``."""
    return session_gap_histogram(listen_log(spark, folder))


def sessionize_by_inactivity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gap sessions over ``listen_log`` in ``folder``."""
    return sessionize_by_inactivity(listen_log(spark, folder))


def user_level_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Level stretches over ``listen_log`` in ``folder``."""
    return user_level_history(listen_log(spark, folder))


def page_transition_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Page transitions over ``listen_log`` in ``folder``."""
    return page_transition_counts(listen_log(spark, folder))


def song_transition_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Song transitions over ``listen_log`` in ``folder``."""
    return song_transition_counts(listen_log(spark, folder))


# --- equivalent SQL (DuckDB) over listen_log ---------------------------------------------------

SESSION_GAP_HISTOGRAM_SQL = """
WITH g AS (SELECT (ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts)) // 1000 AS secs
           FROM listen_log WHERE userId IS NOT NULL AND userId <> ''),
b AS (SELECT CAST(CASE WHEN secs = 0 THEN 0 ELSE length(bin(secs)) END AS INTEGER) AS gap_bucket
      FROM g WHERE secs IS NOT NULL)
SELECT gap_bucket, CAST(CASE WHEN gap_bucket = 0 THEN 0 ELSE pow(2, gap_bucket - 1) END AS BIGINT) AS from_seconds,
       CAST(pow(2, gap_bucket) AS BIGINT) AS to_seconds, count(*) AS gaps
FROM b GROUP BY 1
"""

SESSIONIZE_BY_INACTIVITY_SQL = """
WITH r AS (SELECT userId, ts FROM listen_log WHERE userId IS NOT NULL AND userId <> ''),
g AS (SELECT userId, ts, CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                               OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000
                              THEN 1 ELSE 0 END AS st FROM r),
s AS (SELECT userId, ts, sum(st) OVER (PARTITION BY userId ORDER BY ts, st DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT userId AS user_id, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp(max(ts) * 1000) AS session_end, count(*) AS events
FROM s GROUP BY userId, sid
"""

USER_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT userId, ts, level,
                  lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev
           FROM listen_log WHERE userId IS NOT NULL AND userId <> ''),
s AS (SELECT userId, ts, level FROM r WHERE prev IS NULL OR prev IS DISTINCT FROM level)
SELECT userId AS user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY userId ORDER BY ts, level) * 1000) AS valid_to
FROM s
"""

PAGE_TRANSITION_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log),
t AS (SELECT page AS from_page,
             lead(page) OVER (PARTITION BY userId, sessionId ORDER BY itemInSession, ts, page) AS to_page
      FROM d)
SELECT from_page, to_page, count(*) AS transitions FROM t WHERE to_page IS NOT NULL GROUP BY 1, 2
"""

SONG_TRANSITION_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log
           WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
             AND userId IS NOT NULL AND userId <> ''),
t AS (SELECT song AS from_song, artist AS from_artist,
             lead(song) OVER w AS to_song, lead(artist) OVER w AS to_artist,
             lead(ts) OVER w AS nts
      FROM d WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession))
SELECT from_song, from_artist, to_song, to_artist, count(*) AS transitions
FROM t WHERE nts IS NOT NULL GROUP BY 1, 2, 3, 4
"""
