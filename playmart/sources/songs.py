"""Staging the song catalog: one JSON object per file, mapped to columns by key name.

A file is staged when its body is exactly one JSON object (on one or several
lines) and every known key holds a value of its column's JSON type or null.
Unknown keys are ignored; ``num_songs`` is checked but not stored.  Invalid
files are rejected with ``not_json`` or ``wrong_type``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.sources.events import NOT_JSON, WRONG_TYPE, one_object, typed_values, types_ok
from playmart.specs import SONG_FIELDS

# Keys checked for type: the staging columns plus num_songs, which is not stored.
CHECKED_SONG_KEYS = tuple((c.name, c.dtype) for c in SONG_FIELDS) + (("num_songs", T.IntegerType()),)


def parse_song_files(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Add the nine typed staging columns and ``reason`` (null for valid files)."""
    v, is_obj = one_object(F.col(body_col))
    type_ok = types_ok(F.col("_v"), list(CHECKED_SONG_KEYS))
    reason = F.when(~F.col("_obj"), F.lit(NOT_JSON)).when(~type_ok, F.lit(WRONG_TYPE))
    values = typed_values(F.col(body_col), [(c.name, c.name, c.dtype) for c in SONG_FIELDS])
    staged = files.select("*", v.alias("_v"), is_obj.alias("_obj"))
    return staged.select(*files.columns, *values, reason.alias("reason"))


def split_parsed_files(parsed: DataFrame, keep_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """(staged rows, rejected files) of files parsed by :func:`parse_song_files`."""
    cols = (["song_file"] if keep_file else []) + [c.name for c in SONG_FIELDS]
    staged = parsed.where(F.col("reason").isNull()).select(*cols)
    rejected = parsed.where(F.col("reason").isNotNull()).select("song_file", "reason", "body")
    return staged, rejected


def stage_song_files(files: DataFrame, keep_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """(staged rows, rejected files) from a DataFrame of ``song_file, body``."""
    return split_parsed_files(parse_song_files(files), keep_file)


def read_song_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog file under a nested folder as ``song_file, body``, one row per file."""
    files = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    base = root.rstrip("/").rsplit("/", 1)[0].split(":", 1)[-1]
    path = F.col("_metadata.file_path")
    rel = F.regexp_replace(path, "^.*?" + base.replace(".", "\\.") + "/", "")
    return files.select(rel.alias("song_file"), F.col("value").alias("body"))
