"""Periods with unusually many errors, and the plays that they may have disturbed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.star import song_plays
from playmart.plans.activity import known_user
from playmart.session import scratch_root
from playmart.sources.tables import listen_log

SPAN_MS = 3_600_000


def error_bursts(requests: DataFrame, span: int = SPAN_MS, least_errors: int = 3, deviations: float = 3.0) -> DataFrame:
    """Runs of neighbouring time spans with more errors than chance explains: (first, last, requests, errors), spans by number.

    A span counts if its errors exceed what its requests bring at the log's overall error rate by ``deviations`` standard
    deviations.  The rule looks at rates, so it finds the same periods in a small log and in a busy one.
    """
    spans = requests.where("ts IS NOT NULL").groupBy(F.floor(F.col("ts") / span).alias("span")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("status") >= 400, 1)).alias("errors"))
    # One row for each span from here on: as many as the log's time holds, however many requests it has.
    rate = F.sum("errors").over(Window.partitionBy()) / F.sum("requests").over(Window.partitionBy())
    expected = F.col("requests") * F.col("rate")
    crowded = spans.withColumn("rate", rate).where(
        (F.col("errors") >= least_errors) & (F.col("errors") > expected + deviations * F.sqrt(expected)))
    run = F.col("span") - F.row_number().over(Window.orderBy("span"))
    return crowded.withColumn("run", run).groupBy("run").agg(
        F.min("span").alias("first"), F.max("span").alias("last"), F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors")).drop("run")


def plays_during_error_bursts(log: DataFrame, span: int = SPAN_MS) -> DataFrame:
    """Per burst of errors: its time, requests and errors, and the plays and listeners with a song running in it.

    A play runs from ``ts`` for ``length`` seconds and meets a burst through the time spans that both touch.  Plays of one
    listener that touch the same spans are counted before they are joined.  Repeated log records count once.
    """
    scratch_root(log.sparkSession)
    log = log.select("userId", "sessionId", "itemInSession", "ts", "page", "status", "length").distinct()
    bursts = error_bursts(log, span).checkpoint()
    end = F.col("ts") + F.greatest(F.coalesce("length", F.lit(0.0)), F.lit(0.0)) * 1000
    plays = song_plays(log).where(known_user() & F.col("ts").isNotNull()).groupBy(
        "userId", F.floor(F.col("ts") / span).alias("from"), F.floor(end / span).alias("to")).agg(F.count(F.lit(1)).alias("n"))
    touched = plays.withColumn("span", F.explode(F.sequence("from", "to")))
    spans = bursts.select("first", F.explode(F.sequence("first", "last")).alias("span"))
    met = touched.join(spans, "span").select("first", "userId", "from", "to", "n").distinct()
    met = met.groupBy("first", "userId").agg(F.sum("n").alias("n")).groupBy("first").agg(
        F.sum("n").alias("plays"), F.count("userId").alias("listeners"))
    return bursts.join(met, "first", "left").select(
        (F.col("first") * span).alias("burst_start"), ((F.col("last") + 1) * span).alias("burst_end"), "requests", "errors",
        F.coalesce("plays", F.lit(0)).alias("plays"), F.coalesce("listeners", F.lit(0)).alias("listeners"))


def plays_during_error_bursts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of errors in ``listen_log``, in spans of an hour, with the plays in them."""
    return plays_during_error_bursts(listen_log(spark, folder))


PLAYS_DURING_ERROR_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT userId, sessionId, itemInSession, ts, page, status, length FROM listen_log WHERE ts IS NOT NULL),
s AS (SELECT ts // 3600000 AS w, count(*) AS n, count(*) FILTER (status >= 400) AS e FROM r GROUP BY 1),
x AS (SELECT *, n * (SELECT sum(e) / sum(n) FROM s) AS usual FROM s),
c AS (SELECT *, w - row_number() OVER (ORDER BY w) AS g FROM x WHERE e >= 3 AND e > usual + 3 * sqrt(usual)),
b AS (SELECT min(w) * 3600000 AS a, (max(w) + 1) * 3600000 AS z, sum(n) AS n, sum(e) AS e FROM c GROUP BY g)
SELECT a, z, CAST(any_value(b.n) AS BIGINT), CAST(any_value(b.e) AS BIGINT), count(r.ts), count(DISTINCT r.userId)
FROM b LEFT JOIN r ON r.page = 'NextSong' AND r.userId <> '' AND r.ts < z AND r.ts + greatest(coalesce(length, 0), 0) * 1000 >= a
GROUP BY a, z
"""
