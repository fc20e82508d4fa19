"""Structured Streaming over files landing in a folder, with exactly-once micro-batch outputs.

Each micro-batch takes up to ``files_per_batch`` whole landed files in arrival
order; rules that depend on arrival order (lateness) are applied per file
inside a batch, with the files ordered by name.  Every output of batch ``b`` is
written to its own ``batch_id=b`` folder with overwrite: when a restart
replays a batch (Spark logs a batch's files before running it), the replay
replaces that batch's output instead of adding to it.  Progress lives in the
stream's checkpoint; per-batch state (largest event time seen, open sessions,
current dimension rows) lives in these folders, so nothing is lost when
executors or the driver restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


FILES_PER_BATCH = 16


def landed_files(spark: SparkSession, landing: str, schema: T.StructType,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A streaming DataFrame over Parquet files landing anywhere under ``landing``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything landed so far, batch by batch, then stop; a rerun resumes from the checkpoint."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write (or, on replay, rewrite) output ``name`` of one batch."""
    df.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")


def read_output(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All batches of an output, with their ``batch_id``; empty when nothing was written yet."""
    try:
        return spark.read.parquet(f"{root}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch_id int")


def before(df: DataFrame, batch_id: int) -> DataFrame:
    """Rows of batches earlier than ``batch_id`` (later ones may exist when a stopped run is replayed)."""
    return df.where(F.col("batch_id") < batch_id)


def write_numbered(rows: DataFrame, root: str, name: str, batch_id: int, columns: list[str], key: str) -> None:
    """Write one batch of an output with distinct ids in ``key``, after those of all earlier batches.

    Ids are given in the writing pass; the next free one is stored with the batch, so a replayed batch gives its own again.
    """
    spark = rows.sparkSession
    ranges = read_output(spark, root, "id_ranges", "next_id long")
    start = before(ranges, batch_id).agg(F.max("next_id")).first()[0] or 0
    write_batch(rows.withColumn(key, F.monotonically_increasing_id() + F.lit(start)).select(*columns), root, name, batch_id)
    top = spark.read.parquet(f"{root}/{name}/batch_id={batch_id}").agg(F.max(key)).first()[0]
    write_batch(spark.createDataFrame([(start if top is None else top + 1,)], "next_id long"), root, "id_ranges", batch_id)


def max_seen(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The largest event time (epoch ms) of all rows in batches before ``batch_id``."""
    progress = read_output(spark, root, "progress", "max_ts long, rows long")
    return before(progress, batch_id).agg(F.max("max_ts")).first()[0]


def record_progress(batch: DataFrame, root: str, batch_id: int) -> None:
    """Store the batch's largest event time, used for the lateness rule of later batches."""
    write_batch(batch.agg(F.max("ts").alias("max_ts"), F.count(F.lit(1)).alias("rows")), root, "progress", batch_id)


def on_time(batch: DataFrame, watermark_ms: int | None, delay_ms: int, file_col: str = "log_file") -> DataFrame:
    """Rows not more than ``delay_ms`` below the largest event time of all files that arrived before theirs.

    Earlier batches contribute ``watermark_ms``; earlier files of the same
    batch (by name) contribute through a per-file table whose size is bounded
    by the files per batch, so it is broadcast.
    """
    per_file = batch.groupBy(file_col).agg(F.max("ts").alias("_m"))
    earlier = F.max("_m").over(Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1))
    prev = earlier if watermark_ms is None else F.greatest(F.coalesce(earlier, F.lit(watermark_ms)),
                                                            F.lit(watermark_ms))
    per_file = per_file.select(F.col(file_col).alias("_f"), prev.alias("_prev"))
    joined = batch.join(F.broadcast(per_file), F.col(file_col) == F.col("_f"))
    keep = F.col("_prev").isNull() | (F.col("ts") >= F.col("_prev") - F.lit(delay_ms))
    return joined.where(keep).drop("_f", "_prev")
