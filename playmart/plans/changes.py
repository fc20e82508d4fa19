"""What differs between two states of the star tables, so that copies elsewhere can follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.time import file_date
from playmart.operators.star import star_tables
from playmart.sources.tables import listen_log, song_catalog


def change_key(table: str) -> Column:
    """The unit in which a copy of the table is brought up to date, as text: a day of plays, or a dimension's key."""
    return {
        "songplays": lambda: F.date_format("sp_start_time", "yyyy-MM-dd"),
        "users": lambda: F.col("u_user_id").cast("string"),
        "songs": lambda: F.col("s_song_id"),
        "artists": lambda: F.col("a_artist_id"),
        "time": lambda: F.date_format("t_start_time", "yyyy-MM-dd HH:mm:ss"),
    }[table]()


def changed_keys(before: DataFrame, after: DataFrame, key: Column) -> DataFrame:
    """Keys whose rows differ between two tables with the same columns: (key_value, change, rows_before, rows_after).

    A key's rows are compared exactly, with their numbers of repeats and in any order.  Equal rows are counted before
    they are shuffled by their whole content, so neither a key with most of the rows nor a row with many
    repeats fills one task.
    """
    rows = _both(before, after).groupBy(*before.columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    return _changed(rows, key, F.bool_or(F.col("_before") != F.col("_after")))


def changed_groups(before: DataFrame, after: DataFrame, key: Column) -> DataFrame:
    """The same as :func:`changed_keys` for keys with very many rows each: only sums are shuffled, not the rows.

    Each row of plain columns gives four 32-bit hashes of its whole content, and a key's rows are the same if their
    number and the sums of their hashes are.  Different rows pass for the same with a chance of about 1 in 2**128.
    """
    cells = [cell for name in before.columns for cell in (F.col(name).isNull(), F.col(name))]  # a null alone leaves a hash as it is
    hashes = [F.xxhash64(F.lit(seed), *cells) for seed in (1, 2)]
    halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]  # a long holds the sum of 2**31
    differs = [F.sum((F.col("_before") - F.col("_after")) * half) != 0 for half in halves]
    return _changed(_both(before, after), key, reduce(Column.__or__, differs, F.sum("_before") != F.sum("_after")))


def _both(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of two tables, each counted in _before or _after."""
    return before.select("*", F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select("*", F.lit(0).alias("_before"), F.lit(1).alias("_after")))


def _changed(rows: DataFrame, key: Column, differs: Column) -> DataFrame:
    """The keys for whose rows the aggregate ``differs`` holds, with their numbers of rows."""
    keys = rows.groupBy(key.alias("key_value")).agg(
        F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"), differs.alias("_changed"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return keys.where("_changed").select("key_value", change.alias("change"), "rows_before", "rows_after")


def star_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Changed keys of all star tables; the songplays' ids do not count, as they are new with every build."""
    compare = {"songplays": changed_groups}  # a day has very many plays, a dimension's key few rows
    found = [compare.get(name, changed_keys)(
        before[name].drop("sp_songplay_id"), after[name].drop("sp_songplay_id"), change_key(name)).select(
        F.lit(name).alias("table_name"), "*") for name in before]
    return reduce(DataFrame.unionByName, found)


def star_changes_job(spark: SparkSession, folder: str, log_until: str = "2024-02-01", without_songs: str = "song_data/Z/") -> DataFrame:
    """What the log files from a date on and one folder of catalog files changed in the star tables."""
    log, catalog = listen_log(spark, folder), song_catalog(spark, folder)
    earlier = log.where(~F.coalesce(file_date("log_file") >= F.lit(log_until).cast("date"), F.lit(False)))
    fewer = catalog.where(~F.coalesce(F.col("song_file").startswith(without_songs), F.lit(False)))
    return star_changes(star_tables(earlier, fewer, with_ids=False), star_tables(log, catalog, with_ids=False))
