"""Ingestion jobs: staging raw log lines and catalog files, quarantine, compaction, incremental loads.

Every incremental load or reload writes its rows into folders of its own and then adds an entry for each
file to a ledger.  A file's rows are those of its latest entry.  So a reload replaces all earlier
rows of its file, also if the new ones are fewer or none, and rows of a run that stopped before its
ledger entry are never seen: the run can simply be repeated.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.partitioning import spread
from playmart.plans.warehouse import (
    REJECTED_FILES, REJECTED_LINES, Warehouse, persist_parse, stage_events, stage_songs,
)
from playmart.session import new_folder
from playmart.sources.events import parse_log_lines, read_log_folder, read_path_map, split_parsed_lines
from playmart.sources.songs import parse_song_files, read_song_folder, split_parsed_files
from playmart.sources.tables import listen_log_lines, log_json_paths, read_written, song_file_texts
from playmart.specs import LOG_FIELDS, STAGING_EVENTS, STAGING_SONGS

STAGED = "staging_events"
QUARANTINE = "quarantine"
LEDGER = "loaded_files"


STAGED_SCHEMA = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in STAGING_EVENTS.columns) + ", log_file string"
REJECTED_SCHEMA = "log_file string, line_no int, reason string, line string"
LEDGER_SCHEMA = "log_file string, staged_rows bigint, rejected_rows bigint, load_no int, load string"


def _latest(spark: SparkSession, root: str) -> DataFrame:
    """Each loaded file's latest ledger entry."""
    entries = read_written(spark, f"{root}/{LEDGER}", LEDGER_SCHEMA)
    newest = F.max_by(F.struct("staged_rows", "rejected_rows", "load"), F.struct("load_no", "load"))
    return entries.groupBy("log_file").agg(newest.alias("_e")).select("log_file", "_e.*")


def _rows_of_latest(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    rows = read_written(spark, f"{root}/{name}", f"{schema}, load string")
    return rows.join(_latest(spark, root).select("log_file", "load"), ["log_file", "load"], "left_semi").drop("load")


def stage_files(lines: DataFrame, path_map: list[tuple[str, str]] | None, root: str,
                file: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Stage the given files' lines in a new load; (ledger entries to add, kept parse to unpersist).

    ``file`` names a file that gets an entry even if it has no lines.
    """
    spark = lines.sparkSession
    number = (read_written(spark, f"{root}/{LEDGER}", LEDGER_SCHEMA).agg(F.max("load_no")).first()[0] or 0) + 1
    load = f"load-{uuid.uuid4().hex[:12]}"
    parsed = persist_parse(parse_log_lines(lines, path_map))
    last_key = read_written(spark, f"{root}/{STAGED}", STAGED_SCHEMA).agg(F.max("event_key")).first()[0]
    staged, rejected = split_parsed_lines(parsed, keep_file=True, first_key=0 if last_key is None else last_key + 1)
    staged.write.parquet(f"{root}/{STAGED}/load={load}")
    rejected.write.parquet(f"{root}/{QUARANTINE}/load={load}")
    counted = parsed.select("log_file", F.col("reason").isNull().cast("int").alias("_ok"), F.lit(1).alias("_n"))
    if file is not None:
        counted = counted.unionByName(spark.createDataFrame([(file, 0, 0)], "log_file string, _ok int, _n int"))
    counts = counted.groupBy("log_file").agg(F.sum("_ok").alias("staged_rows"), F.sum(F.col("_n") - F.col("_ok")).alias("rejected_rows"))
    return counts.withColumns({"load_no": F.lit(number), "load": F.lit(load)}), parsed


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per loaded file with the staged and rejected line counts of its latest load."""
    return _latest(spark, root).drop("load")


def incremental_log_load(lines: DataFrame, path_map: list[tuple[str, str]] | None, root: str) -> DataFrame:
    """Stage only files that are not in the ledger yet; return the ledger of all files loaded so far."""
    spark = lines.sparkSession
    new = spread(lines).join(loaded_files(spark, root).select("log_file"), "log_file", "left_anti")
    entries, parsed = stage_files(new, path_map, root)
    entries.write.mode("append").parquet(f"{root}/{LEDGER}")
    parsed.unpersist()
    return loaded_files(spark, root)


def reload_log_day(lines: DataFrame, path_map: list[tuple[str, str]] | None, root: str, day: str) -> DataFrame:
    """Replace the staged and rejected rows of one daily file with a fresh load of its lines; other files stay."""
    spark = lines.sparkSession
    y, m, _ = day.split("-")
    name = f"log_data/{y}/{m}/{day}-events.json"
    entries, parsed = stage_files(lines.where(F.col("log_file") == name), path_map, root, name)
    entries.write.mode("append").parquet(f"{root}/{LEDGER}")
    parsed.unpersist()
    return staged_rows(spark, root).where(F.col("log_file") == name)


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged log rows with their file, each file as of its latest load."""
    return _rows_of_latest(spark, root, STAGED, STAGED_SCHEMA)


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines set aside, with the reason, each file as of its latest load."""
    return _rows_of_latest(spark, root, QUARANTINE, REJECTED_SCHEMA)


def compact_song_files(files: DataFrame, path: str, rows_per_file: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Validate catalog files once and write the valid records, with their file, as a few large Parquet files.

    Returns (compacted rows read back, rejected files).  The number of output
    files follows the number of valid records, not the number of input files.
    """
    parsed = persist_parse(parse_song_files(spread(files)))
    staged, rejected = split_parsed_files(parsed, keep_file=True)
    n = staged.count()
    staged.repartition(max(1, math.ceil(n / rows_per_file))).write.mode("overwrite").parquet(f"{path}/records")
    rejected.write.mode("overwrite").parquet(f"{path}/rejected")
    parsed.unpersist()
    spark = files.sparkSession
    return spark.read.parquet(f"{path}/records"), spark.read.parquet(f"{path}/rejected")


# --- jobs over the source tables -------------------------------------------------------------


def _staged_events(spark: SparkSession, folder: str) -> Warehouse:
    wh = Warehouse.fresh(spark, "staging")
    stage_events(wh, listen_log_lines(spark, folder), read_path_map(log_json_paths(spark, folder)))
    return wh


def _staged_songs(spark: SparkSession, folder: str) -> Warehouse:
    wh = Warehouse.fresh(spark, "staging")
    stage_songs(wh, song_file_texts(spark, folder))
    return wh


def stage_log_folder(spark: SparkSession, log_root: str, path_map: list[tuple[str, str]]) -> Warehouse:
    """Read every daily file under a nested log folder and stage its lines into a new warehouse."""
    wh = Warehouse.fresh(spark, "staging")
    stage_events(wh, read_log_folder(spark, log_root), path_map)
    return wh


def stage_song_folder(spark: SparkSession, song_root: str) -> Warehouse:
    """Read every catalog file under a nested catalog folder and stage it into a new warehouse."""
    wh = Warehouse.fresh(spark, "staging")
    stage_songs(wh, read_song_folder(spark, song_root))
    return wh


def load_staging_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage ``listen_log_lines`` by the JSON path map; the staged rows."""
    return _staged_events(spark, folder).table(STAGING_EVENTS.name)


def quarantine_bad_log_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of ``listen_log_lines`` that cannot be staged, with the reason."""
    return _staged_events(spark, folder).table(REJECTED_LINES).select("log_file", "line_no", "reason")


def load_staging_songs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage ``song_file_texts`` by key name; the staged rows."""
    return _staged_songs(spark, folder).table(STAGING_SONGS.name)


def quarantine_bad_song_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files of ``song_file_texts`` that cannot be staged, with the reason."""
    return _staged_songs(spark, folder).table(REJECTED_FILES).select("song_file", "reason")


def compact_song_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compact ``song_file_texts`` into large Parquet files; the compacted rows read back."""
    return compact_song_files(song_file_texts(spark, folder), new_folder(spark, "compact"))[0]


def incremental_log_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``listen_log_lines`` incrementally: first the files of 2023, then all; the ledger."""
    lines = listen_log_lines(spark, folder)
    path_map = read_path_map(log_json_paths(spark, folder))
    root = new_folder(spark, "incremental")
    incremental_log_load(lines.where(F.col("log_file") < "log_data/2024"), path_map, root)
    incremental_log_load(lines, path_map, root)
    return incremental_log_load(lines, path_map, root)


def reload_log_day_job(spark: SparkSession, folder: str, day: str = "2024-01-01") -> DataFrame:
    """Load all files, then reload one day's file twice; that file's staged rows."""
    lines = listen_log_lines(spark, folder)
    path_map = read_path_map(log_json_paths(spark, folder))
    root = new_folder(spark, "reload")
    incremental_log_load(lines, path_map, root)
    reload_log_day(lines, path_map, root, day)
    out = reload_log_day(lines, path_map, root, day)
    return out.select("log_file", *[c.name for c in LOG_FIELDS])
