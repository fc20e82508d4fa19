"""Distinct listeners over any range of days, from small summaries that are stored once for each day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.time import utc_date
from playmart.plans.activity import known_user
from playmart.session import new_folder
from playmart.sources.tables import listen_log, read_written

DAY = "date date, sketch binary"


class DailyListeners:
    """One HyperLogLog sketch of listeners for each day, under one folder.

    Sketches merge without counting anybody twice, so files may come in any order, late or again.  Each delivery writes
    all days' sketches (some kilobytes each) as a new version and then lists it; a stopped run changes nothing and can
    be repeated.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, precision: int = 14):
        self.spark = spark
        self.root = root.rstrip("/")
        self.precision = precision  # 2**precision counters: a standard error of 0.8% at 14

    def summaries(self) -> DataFrame:
        """The stored (date, sketch) rows, one for each day."""
        latest = read_written(self.spark, f"{self.root}/versions", "number long, folder string").orderBy(F.desc("number")).first()
        return self.spark.read.schema(DAY).parquet(f"{self.root}/{latest.folder}") if latest else self.spark.createDataFrame([], DAY)

    def add(self, log: DataFrame) -> None:
        """Take in more of the log; only these rows are read, and each joins the summary of its own day."""
        new = log.where(known_user()).groupBy(utc_date("ts").alias("date")).agg(
            F.hll_sketch_agg("userId", self.precision).alias("sketch"))
        merged = self.summaries().unionByName(new).groupBy("date").agg(F.hll_union_agg("sketch").alias("sketch"))
        folder = f"days-{uuid.uuid4().hex}"
        merged.coalesce(1).write.parquet(f"{self.root}/{folder}")
        number = read_written(self.spark, f"{self.root}/versions", "number long, folder string").count()
        self.spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1).write.mode("append").parquet(
            f"{self.root}/versions")

    def between(self, first: str, last: str) -> float:
        """Estimated distinct listeners from the first to the last date, both included."""
        days = self.summaries().where(F.col("date").between(first, last))
        return float(days.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0] or 0)

    def rolling(self, *lengths: int) -> DataFrame:
        """For each stored day the estimated listeners of the ``length`` days up to it, as ``listeners_<length>``."""
        days = self.summaries()
        ahead = F.explode(F.sequence(F.lit(0), F.lit(max(lengths) - 1))).alias("_ahead")
        spans = days.select("date", "sketch", ahead).select(F.date_add("date", F.col("_ahead")).alias("date"), "sketch", "_ahead")
        estimates = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_ahead") < n, F.col("sketch")))).cast("double").alias(f"listeners_{n}")
                     for n in lengths]
        return spans.join(days.select("date"), "date", "left_semi").groupBy("date").agg(*estimates)


def stored_listener_sketches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the log's files in three parts, the latest first and the first again at the end; weekly and monthly listeners."""
    store = DailyListeners(spark, new_folder(spark, "daily-listeners"))
    log = listen_log(spark, folder)
    late, middle = F.col("log_file") >= "log_data/2024/02", F.col("log_file") >= "log_data/2024/01"
    for part in (late, ~middle, middle & ~late, late):
        store.add(log.where(part))
    return store.rolling(7, 28)


STORED_LISTENER_SKETCHES_SQL = """
WITH l AS (SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS d, userId FROM listen_log WHERE userId <> '')
SELECT d, (SELECT count(DISTINCT userId) FROM l p WHERE p.d BETWEEN l.d - 6 AND l.d) AS listeners_7,
       (SELECT count(DISTINCT userId) FROM l p WHERE p.d BETWEEN l.d - 27 AND l.d) AS listeners_28 FROM l GROUP BY d
"""
