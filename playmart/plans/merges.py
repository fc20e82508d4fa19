"""Jobs that upsert one-row-per-key users and songs tables batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.merge import merge_songs, merge_users, user_candidates
from playmart.plans.warehouse import Warehouse
from playmart.session import new_folder
from playmart.sources.tables import listen_log, song_catalog


def merge_into(wh: Warehouse, table: str, batch: DataFrame, merge) -> DataFrame:
    """Upsert one batch into ``table`` of the warehouse and return the table."""
    existing = wh.table(table) if wh.exists(table) else None
    wh.swap(table, merge(existing, batch))
    return wh.table(table)


def _batches(df: DataFrame, key) -> list[DataFrame]:
    """Split input into batches by the distinct values of ``key`` (a few values, e.g. months)."""
    values = [r[0] for r in df.select(key.alias("_b")).distinct().orderBy("_b").collect()]
    return [df.where(key.eqNullSafe(F.lit(v))) for v in values]


def merge_users_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the log into a users table month by month, newest month first and one month twice.

    The log is read once, to store what it says about listeners by month; each upsert reads its own month.
    """
    wh = Warehouse.fresh(spark, "users_merge")
    month = F.regexp_extract("log_file", r"(\d{4}-\d{2})-\d{2}-events", 1).alias("month")
    arrived = new_folder(spark, "users-by-month")
    user_candidates(listen_log(spark, folder), month).write.partitionBy("month").parquet(arrived)
    batches = _batches(spark.read.parquet(arrived), F.col("month"))[::-1]
    for b in batches + batches[:1]:
        merge_into(wh, "users", b, merge_users)
    return wh.table("users")


def merge_songs_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert catalog records into a songs table in three batches by folder letter, in reverse, one twice."""
    cat = song_catalog(spark, folder)
    wh = Warehouse.fresh(spark, "songs_merge")
    letter = F.regexp_extract("song_file", r"^song_data/([^/]+)/", 1)
    group = F.when(letter < "J", 0).when(letter < "S", 1).otherwise(2)
    batches = _batches(cat, group)[::-1]
    for b in batches + batches[:1]:
        merge_into(wh, "songs", b, merge_songs)
    return wh.table("songs")


MERGE_USERS_DIMENSION_SQL = """
SELECT user_id, first_name, last_name, gender, level, updated_at FROM (
  SELECT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         make_timestamp(ts * 1000) AS updated_at,
         row_number() OVER (PARTITION BY CAST(userId AS INTEGER)
                            ORDER BY ts DESC, level DESC NULLS LAST, firstName NULLS LAST, lastName NULLS LAST,
                                     gender NULLS LAST) AS r
  FROM listen_log WHERE page = 'NextSong' AND regexp_full_match(userId, '[+-]?[0-9]+'))
WHERE r = 1
"""

MERGE_SONGS_DIMENSION_SQL = """
SELECT song_id, title, artist_id, year, duration, song_file FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY song_file DESC) AS r
  FROM song_catalog WHERE song_id IS NOT NULL)
WHERE r = 1
"""
