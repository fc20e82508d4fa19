"""Sets of songs that are often played in the same session."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.star import song_plays
from playmart.plans.activity import known_user
from playmart.session import scratch_root
from playmart.sources.tables import listen_log


def frequent_song_sets(log: DataFrame, least_sessions: int = 5, least_share: float = 0.01, least_songs: int = 3) -> DataFrame:
    """All sets of ``least_songs`` or more songs that at least that many sessions and that share of all sessions hold.

    Songs that are not frequent themselves are dropped first.  As every kept song is in ``least_share`` of the sessions,
    there are at most (songs in an average session / ``least_share``) of them, however large the catalog is.  FP-growth then
    finds the sets without comparing sessions or trying combinations that do not occur.
    """
    scratch_root(log.sparkSession)
    song = F.struct("song", "artist")
    plays = song_plays(log).where(known_user() & F.col("song").isNotNull() & F.col("artist").isNotNull()).select(
        "userId", "sessionId", song.alias("item")).distinct().checkpoint()
    sessions = plays.select("userId", "sessionId").distinct().count()
    needed = max(least_sessions, -(-round(sessions * least_share * 1e6) // 10**6))
    singles = plays.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed).select(
        F.xxhash64("item").alias("id"), "item", (F.col("n") / sessions).alias("share")).checkpoint()
    baskets = plays.join(singles, "item").groupBy("userId", "sessionId").agg(F.collect_set("id").alias("items")).where(
        F.size("items") >= least_songs).select("items").checkpoint()
    count = max(1, baskets.count())
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / count), minConfidence=1.0).fit(baskets).freqItemsets
    found = found.where((F.size("items") >= least_songs) & (F.col("freq") >= needed)).withColumn("set", F.monotonically_increasing_id())
    named = found.select("set", "freq", F.explode("items").alias("id")).join(singles, "id").groupBy("set", "freq").agg(
        F.array_sort(F.collect_list("item")).alias("items"), F.product("share").alias("expected"))
    return named.select(F.col("items.song").alias("songs"), F.col("items.artist").alias("artists"), F.col("freq").alias("sessions"),
                        (F.col("freq") / sessions / F.col("expected")).alias("lift"))


def frequent_song_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of three or more songs that at least 5 sessions and 1% of all sessions in ``listen_log`` share."""
    return frequent_song_sets(listen_log(spark, folder))
