"""Approximate answers with bounded memory: distinct listeners, session-length quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.time import utc_date
from playmart.operators.star import NEXT_SONG, song_plays
from playmart.plans.activity import known_user
from playmart.sources.tables import listen_log


def approx_daily_listeners(log: DataFrame, rsd: float = 0.003) -> DataFrame:
    """Estimated distinct known listeners per UTC day (HyperLogLog++, relative error ``rsd``).

    Each day keeps a fixed-size sketch (2^18 registers, about 200 KB, at the
    default), so memory does not grow with listeners; the small-count range is
    counted almost exactly, keeping days with few listeners within 5%.
    """
    return log.where(known_user()).groupBy(utc_date("ts").alias("date")).agg(
        F.approx_count_distinct("userId", rsd).cast("double").alias("listeners"))


def approx_session_length_quantiles(log: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of plays per logged-in (userId, sessionId), sessions without plays included.

    ``percentile_approx`` returns values taken by some session, with rank
    error at most 1 / ``accuracy``.
    """
    sessions = log.where(known_user()).groupBy("userId", "sessionId").agg(
        F.count(F.when(F.col("page") == NEXT_SONG, 1)).alias("plays"))
    q = sessions.agg(F.percentile_approx("plays", list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"), F.col("v").alias("plays"))
    return q.select(F.inline(pairs)).select(F.col("quantile").cast("double"), F.col("plays").cast("double"))


def approx_top_songs(log: DataFrame, support: float = 0.01) -> DataFrame:
    """Songs (song, artist; nulls a value) with at least ``support`` of all plays, with their play counts.

    One scan of the log: counts are combined map-side, so each task ships one
    row per song it saw and a song played everywhere is never a hot key.  The
    counts are exact, well inside the allowed error.
    """
    counts = song_plays(log).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c")).scalar()
    keep = counts.where(F.col("c") >= total * F.lit(support))
    return keep.select("song", "artist", F.col("c").cast("double").alias("est_plays"))


def approx_daily_listeners_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners per day of ``listen_log``, estimated."""
    return approx_daily_listeners(listen_log(spark, folder))


def approx_session_length_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of plays per session of ``listen_log``."""
    return approx_session_length_quantiles(listen_log(spark, folder))


def approx_top_songs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter songs of ``listen_log``."""
    return approx_top_songs(listen_log(spark, folder))
