"""Where a whole load loses or multiplies records: every log line accounted for, file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.partitioning import join_per_key, spread
from playmart.operators.star import NEXT_SONG
from playmart.sources.events import parse_log_lines, read_path_map
from playmart.sources.songs import stage_song_files
from playmart.sources.tables import listen_log_lines, log_json_paths, song_file_texts


def reconcile_load(lines: DataFrame, song_files: DataFrame, path_map: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per log file: lines, staged and rejected ones, plays, plays with a catalog match, and the songplays rows they give.

    Lines are parsed once and counted for each file and song before they meet the catalog.
    """
    staged, play = F.col("reason").isNull(), F.col("page") == NEXT_SONG
    counted = parse_log_lines(spread(lines), path_map).groupBy(
        "log_file", staged.alias("staged"), F.when(staged & play, F.struct("song", "artist")).alias("pair")).agg(F.count(F.lit(1)).alias("n"))
    records = stage_song_files(spread(song_files))[0].where("title IS NOT NULL AND artist_name IS NOT NULL").groupBy(
        F.struct(F.col("title").alias("song"), F.col("artist_name").alias("artist")).alias("pair")).agg(F.count(F.lit(1)).alias("records"))
    found = join_per_key(counted, records, "pair", "log_file", "left")

    def total(of, condition=None):
        return F.coalesce(F.sum(of if condition is None else F.when(condition, of)), F.lit(0)).cast("long")

    n = F.col("n")
    return found.groupBy("log_file").agg(
        total(n).alias("lines"), total(n, F.col("staged")).alias("staged"), total(n, ~F.col("staged")).alias("rejected"),
        total(n, F.col("pair").isNotNull()).alias("plays"), total(n, F.col("records").isNotNull()).alias("matched_plays"),
        total(n * F.col("records")).alias("songplays_rows"))


def reconcile_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Account for ``listen_log_lines`` against ``song_file_texts``."""
    return reconcile_load(listen_log_lines(spark, folder), song_file_texts(spark, folder), read_path_map(log_json_paths(spark, folder)))
