"""Reading the source tables the jobs start from."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Source tables as delivered: typed log and catalog, raw log lines, raw catalog files, JSON path map.
LISTEN_LOG = "listen_log"
SONG_CATALOG = "song_catalog"
LISTEN_LOG_LINES = "listen_log_lines"
SONG_FILE_TEXTS = "song_file_texts"
LOG_JSON_PATHS = "log_json_paths"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by earlier runs, or an empty one if there was none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def listen_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTEN_LOG)


def song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SONG_CATALOG)


def listen_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTEN_LOG_LINES)


def song_file_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SONG_FILE_TEXTS)


def log_json_paths(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_JSON_PATHS)
