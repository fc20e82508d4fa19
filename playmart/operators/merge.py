"""Upserts of one-row-per-key dimensions by an order-independent, idempotent rule.

Each rule picks, per key, the greatest row by a fixed ordering.  Picking the
greatest is associative, commutative and idempotent, so merging batches in
any order, or one batch twice, gives the table the rule gives for all input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import whole_int
from playmart.functions.time import ms_to_timestamp
from playmart.operators.star import song_plays

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level", "updated_at"]
SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration", "song_file"]


def user_candidates(log: DataFrame, *more: Column) -> DataFrame:
    """Play rows with a whole-number user id, shaped as users-table rows, with ``more`` columns of the log."""
    uid = whole_int("userId")
    return song_plays(log).where(uid.isNotNull()).select(
        uid.alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", ms_to_timestamp("ts").alias("updated_at"), *more)


def latest_users(rows: DataFrame) -> DataFrame:
    """Per user_id the row with the latest updated_at; ties: level descending, then names and gender
    ascending with nulls last.

    Rows are first cut to those at each user's latest time with an aggregate
    and an equi-join on (user_id, updated_at), so a busy listener's history is
    spread over many tasks; the tie-break window then sees only the tied rows.
    """
    latest = rows.groupBy("user_id").agg(F.max("updated_at").alias("updated_at"))
    tied = rows.join(latest, ["user_id", "updated_at"])
    w = Window.partitionBy("user_id").orderBy(
        F.desc_nulls_last("level"), F.asc_nulls_last("first_name"), F.asc_nulls_last("last_name"),
        F.asc_nulls_last("gender"))
    return tied.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(*USER_COLUMNS)


def merge_users(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The users table after upserting a batch of candidate rows."""
    rows = batch.select(*USER_COLUMNS)
    if existing is not None:
        rows = existing.select(*USER_COLUMNS).unionByName(rows)
    return latest_users(rows)


def latest_songs(rows: DataFrame) -> DataFrame:
    """Per song_id the record of the greatest song_file (binary order)."""
    return rows.groupBy("song_id").agg(F.max_by(F.struct(*SONG_COLUMNS), "song_file").alias("r")).select("r.*")


def merge_songs(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The songs table after upserting catalog records that carry a song id."""
    rows = batch.where(F.col("song_id").isNotNull()).select(*SONG_COLUMNS)
    if existing is not None:
        rows = existing.select(*SONG_COLUMNS).unionByName(rows)
    return latest_songs(rows)
