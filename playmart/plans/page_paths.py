"""Page sequences that are typical of the sessions in which listeners cancel."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans.subscriptions import CANCELLED
from playmart.session import scratch_root
from playmart.sources.tables import read_table


def session_paths(log: DataFrame) -> DataFrame:
    """Each session's pages in order, as (path, left): a page that follows itself counts once.

    ``left`` tells whether the listener cancels in the session.  The pages of cancelling itself are left out.
    """
    visits = log.where("page IS NOT NULL").select("userId", "sessionId", "itemInSession", "ts", "page").distinct()
    sessions = visits.groupBy("userId", "sessionId").agg(
        F.array_sort(F.collect_list(F.when(~F.col("page").isin("Cancel", CANCELLED), F.struct("itemInSession", "ts", "page")))).alias("v"),
        F.bool_or(F.col("page") == CANCELLED).alias("left"))
    return sessions.select("left", F.col("v.page").alias("pages")).select(
        "left", F.filter("pages", lambda page, i: (i == 0) | (page != F.get("pages", i - 1))).alias("path"))


def page_paths_before_cancel(log: DataFrame, least_share: float = 0.05, longest: int = 3) -> DataFrame:
    """Paths of two to ``longest`` pages in at least that share of the cancelling sessions, and how much rarer they are elsewhere.

    A session holds a path if it visits its pages in that order, with any others between them.  PrefixSpan finds the paths
    in the cancelling sessions alone.  Only these are then looked for in all other sessions; their number depends on the
    site's pages, not on the log's size.  ``lift`` is null for a path that no other session holds.
    """
    scratch_root(log.sparkSession)
    sessions = session_paths(log).checkpoint()
    counts = {r["left"]: r["count"] for r in sessions.groupBy("left").count().collect()}
    last = sessions.where("left").select(F.transform("path", lambda page: F.array(page)).alias("sequence"))
    schema = "path array<string>, leavers long, leavers_share double, others_share double, lift double"
    if not counts.get(True):
        return log.sparkSession.createDataFrame([], schema)
    found = PrefixSpan(minSupport=least_share, maxPatternLength=longest).findFrequentSequentialPatterns(last)
    found = found.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("path"), F.col("freq").alias("leavers")).checkpoint()
    paths = [r["path"] for r in found.collect()]
    if not paths:
        return log.sparkSession.createDataFrame([], schema)

    # Where each page of a wanted path is first visited after the page before it; null once one is missing.
    wanted = F.array(*[F.array(*map(F.lit, path)) for path in paths])
    visited = sessions.where("NOT left").select("path", wanted.alias("wanted")).select(F.explode(F.expr("""
        filter(wanted, w -> aggregate(w, 0, (at, page) ->
            at + int(nullif(array_position(slice(path, at + 1, size(path)), page), 0))) IS NOT NULL)""")).alias("path"))
    others = visited.groupBy("path").agg(F.count(F.lit(1)).alias("others"))
    share = F.coalesce("others", F.lit(0)) / F.lit(max(1, counts.get(False, 0)))
    return found.join(others, "path", "left").select(
        "path", "leavers", (F.col("leavers") / counts[True]).alias("leavers_share"), share.alias("others_share")).withColumn(
        "lift", F.try_divide("leavers_share", "others_share"))


def page_paths_before_cancel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Paths in at least one in twenty of the sessions in which listeners of ``subscriber_log`` cancel."""
    return page_paths_before_cancel(read_table(spark, folder, "subscriber_log"))
