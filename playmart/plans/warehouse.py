"""The warehouse: seven catalog tables, their creation, validated writes, layout and pipelines.

Tables live in one Spark catalog database.  Every table is created from its
spec in :mod:`playmart.specs` as an external Parquet table, so a validated
replacement can be written to a new folder first and then switched to with
``ALTER TABLE ... SET LOCATION``: a failed check never leaves a half-replaced
table.  Tables with a distribution key are bucketed by it, all into the same
number of buckets, so they join on it without a shuffle; every file is sorted by
its table's sort key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.text import whole_int
from playmart.operators.partitioning import meet_whole_rows, spread
from playmart.operators.quality import enforce_columns
from playmart.operators.star import (
    dim_artists, dim_songs, dim_time, dim_users, fact_songplays, matched_play_times, songplay_counts, songplay_rows,
    star_tables,
)
from playmart.plans.star_queries import STAR_SQL
from playmart.session import new_folder, scratch_root
from playmart.specs import (
    ALL_TABLES, ARTISTS, BY_NAME, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, STAR_TABLES, TIME, USERS,
    TableSpec,
)
from playmart.sources.events import parse_log_lines, read_path_map, split_parsed_lines
from playmart.sources.songs import parse_song_files, split_parsed_files
from playmart.sources.tables import listen_log, listen_log_lines, log_json_paths, song_catalog, song_file_texts

ROWS_PER_BUCKET = 4_000_000  # plays: some hundred megabytes of songplays in a bucket

REJECTED_LINES = "rejected_log_lines"
REJECTED_FILES = "rejected_song_files"


class Warehouse:
    """One catalog database holding the staging, star and quarantine tables."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.buckets = 1  # of each bucketed table, until fit_buckets chooses a number for the data
        self._written: set[str] = set()  # table folders that this object made, so that it may delete them
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Warehouse:
        """A new, empty database in the shared scratch folder."""
        return cls(spark, f"pm_{label}_{uuid.uuid4().hex[:10]}", new_folder(spark, label))

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _new_location(self, table: str) -> str:
        return f"{self.location}/{table}/{uuid.uuid4().hex[:12]}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def _described(self, name: str, detail: str) -> str:
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where(F.col("col_name") == detail).first()[1]

    def _folder(self, name: str) -> str:
        """Where a table's files are."""
        return self._described(name, "Location")

    def _bucketed(self) -> list[TableSpec]:
        """The specs of the bucketed tables that exist."""
        return [spec for spec in ALL_TABLES if spec.distkey and self.exists(spec.name)]

    def fit_buckets(self, rows: int) -> None:
        """Choose the number of buckets for a warehouse with about that many plays.

        Bucketed tables join without a shuffle only if all have the same number.  They are made anew with it while they are
        empty; once one has rows, the number stays.
        """
        tables = self._bucketed()
        if any(not self.table(spec.name).isEmpty() for spec in tables):
            return
        self.buckets = max(1, -(-rows // ROWS_PER_BUCKET))
        for spec in tables:
            self.drop(spec.name)
        for spec in tables:
            self.create(spec)

    def _discard(self, folder: str) -> None:
        """Delete a table folder that is no longer in use, if this object made it."""
        if folder in self._written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(folder)

    def create(self, spec: TableSpec) -> None:
        """Create an empty table with its columns, buckets and sort order, unless it exists."""
        if self.exists(spec.name):
            return
        layout = ""
        if spec.distkey:
            others = self._bucketed()
            buckets = self._described(others[0].name, "Num Buckets") if others else self.buckets
            layout = f"CLUSTERED BY ({spec.distkey}) SORTED BY ({', '.join(spec.sortkey)}) INTO {buckets} BUCKETS"
        self.spark.sql(f"CREATE TABLE {self.qualified(spec.name)} ({spec.ddl()}) USING parquet {layout} "
                       f"LOCATION '{self._new_location(spec.name)}'")
        self._written.add(self._folder(spec.name))

    def drop(self, name: str) -> None:
        """Drop a table if it exists, with its files if this object wrote them."""
        if self.exists(name):
            folder = self._folder(name)
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
            self._discard(folder)

    def reset(self) -> DataFrame:
        """Drop and recreate the seven tables; all exist and are empty afterwards."""
        for spec in ALL_TABLES:
            self.drop(spec.name)
        for spec in ALL_TABLES:
            self.create(spec)
        return self.counts([t.name for t in ALL_TABLES])

    def counts(self, names: list[str]) -> DataFrame:
        """(table_name, row_count) for the named tables, 0 for empty ones."""
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def prepare(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Columns aligned to the spec by name, cast to its types, with its constraints enforced and its layout.

        Rows go to the tasks of their buckets; with adaptive execution a bucket with very many rows is split
        over several tasks.  A generated column that the rows lack is null here.
        """
        given = {c.name: F.col(c.name) if c.name in df.columns or c.name not in spec.generated else F.lit(None)
                 for c in spec.columns}
        rows = enforce_columns(df.select(*[given[c.name].cast(c.dtype).alias(c.name) for c in spec.columns]), spec)
        if spec.distkey:
            return rows.hint("rebalance", int(self._described(spec.name, "Num Buckets")), spec.distkey)
        return rows.sortWithinPartitions(*spec.sortkey)

    def append(self, spec: TableSpec, df: DataFrame, table: str | None = None) -> None:
        """Append rows; a row breaking a constraint fails the write before anything commits.

        A generated column that the rows lack gets distinct ids after all stored ones, in the task that
        writes the rows: a repeated task replaces its whole output, so no id comes twice.
        """
        self.create(spec)
        rows = self.prepare(spec, df)
        for column in set(spec.generated) - set(df.columns):
            rows = rows.withColumn(column, F.monotonically_increasing_id() + self.next_id(table or spec.name, column))
        rows.write.insertInto(self.qualified(table or spec.name))

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace a table's rows: write and validate into a new folder, then switch the table to it.

        The rows may come from the table itself.  Its earlier files are deleted if this object wrote them.
        """
        self.create(spec)
        old, new, name = self._folder(spec.name), self._new_location(spec.name), f"{spec.name}_{uuid.uuid4().hex[:12]}"
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} LIKE {self.qualified(spec.name)} LOCATION '{new}'")
        new = self._folder(name)
        self._written.add(new)
        try:
            self.append(spec, df, name)
        except Exception:
            self.drop(name)
            raise
        self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self._switch(spec.name, old, new)

    def _switch(self, name: str, old: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{new}'")
        self.spark.catalog.refreshTable(self.qualified(name))
        self._discard(old)

    def swap(self, name: str, df: DataFrame) -> None:
        """Write rows to a new folder, then point table ``name`` at it (creating the table if absent).

        The rows may be computed from the table's current contents: those files are deleted only afterwards,
        and only if this object wrote them.
        """
        target = self._new_location(name)
        df.write.parquet(target)
        if self.exists(name):
            self._switch(name, self._folder(name), target)
        else:
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION '{target}'")
        self._written.add(self._folder(name))

    def next_id(self, table: str, column: str) -> int:
        """One past the largest id stored (0 for an empty table), so appended ids never repeat."""
        top = self.table(table).agg(F.max(column)).first()[0]
        return 0 if top is None else int(top) + 1


# --- pipelines -----------------------------------------------------------------------------------


def reset_warehouse(wh: Warehouse) -> DataFrame:
    """Leave the two staging and five star tables present, empty and with their declared columns."""
    return wh.reset()


def stage_events(wh: Warehouse, lines: DataFrame, path_map: list[tuple[str, str]] | None) -> None:
    """Validate and append log lines to staging_events; invalid lines go to the quarantine table.

    Event keys are given when the rows are written, after all stored ones, so loading the same lines again gives new keys.
    """
    parsed = persist_parse(parse_log_lines(spread(lines), path_map))
    staged, bad = split_parsed_lines(parsed)
    wh.append(STAGING_EVENTS, staged.drop("event_key"))
    bad.write.mode("append").saveAsTable(wh.qualified(REJECTED_LINES))
    parsed.unpersist()


def stage_songs(wh: Warehouse, song_files: DataFrame) -> None:
    """Validate and append catalog files to staging_songs; invalid files go to the quarantine table."""
    parsed = persist_parse(parse_song_files(spread(song_files)))
    staged, bad = split_parsed_files(parsed)
    wh.append(STAGING_SONGS, staged)
    bad.write.mode("append").saveAsTable(wh.qualified(REJECTED_FILES))
    parsed.unpersist()


def fill_star(wh: Warehouse, write: Callable[[TableSpec, DataFrame], None]) -> DataFrame:
    """Write the five star tables that the staging tables define, time from all of songplays; count all tables."""
    events, songs = wh.table(STAGING_EVENTS.name), wh.table(STAGING_SONGS.name)
    wh.fit_buckets(events.count())
    write(SONGPLAYS, songplay_rows(events, songs))
    write(USERS, dim_users(events))
    write(SONGS, dim_songs(songs))
    write(ARTISTS, dim_artists(songs))
    write(TIME, dim_time(wh.table(SONGPLAYS.name)))
    return wh.counts([t.name for t in ALL_TABLES])


def run_etl(wh: Warehouse, lines: DataFrame, song_files: DataFrame,
            path_map: list[tuple[str, str]] | None = None) -> DataFrame:
    """Stage raw lines and files, then append songplays, users, songs, artists and time; count all seven.

    The appended rows come from everything that staging holds, earlier runs included.  A second run on the
    same input therefore finds each play and each song twice and adds four times the first run's songplays.
    """
    for spec in ALL_TABLES:
        wh.create(spec)
    stage_events(wh, lines, path_map)
    stage_songs(wh, song_files)
    return fill_star(wh, wh.append)


def rebuild_star(wh: Warehouse) -> DataFrame:
    """Replace the five star tables with what the kept staging tables define; staging is only read.

    Each table is validated before it replaces the old one; on a failed check
    the job stops and that table keeps its previous rows.
    """
    return fill_star(wh, wh.replace).where(F.col("table_name").isin([t.name for t in STAR_TABLES]))


def write_star_layout(wh: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Store the star tables co-located and sorted, then count them as read back.

    songplays, songs and artists are bucketed by artist id into the same number
    of buckets, so joins on artist id read matching buckets without a shuffle;
    each is sorted within its files by its sort key.  users and time are only
    sorted.
    """
    for name, df in tables.items():
        wh.append(BY_NAME[name], df)
    return wh.counts(list(tables))


def erase_listener(wh: Warehouse, user_id: int) -> DataFrame:
    """Remove one listener's events, plays and user rows, and the times that no other play has.

    Returns (table_name, removed_rows, remaining_rows) for all seven tables.  The four tables are written anew
    without the listener, and their earlier files are deleted if ``wh`` wrote them; files written by an
    earlier process are no longer used, but deleting them is left to their owner.  Text in ``userId`` that
    is no whole number never names a listener.  A stopped run can be repeated.
    """
    scratch_root(wh.spark)
    names = [t.name for t in ALL_TABLES]
    before = wh.counts(names).select("table_name", F.col("row_count").alias("_before")).checkpoint()
    for spec, column in ((STAGING_EVENTS, whole_int("userId")), (SONGPLAYS, F.col("sp_user_id")), (USERS, F.col("u_user_id"))):
        wh.replace(spec, wh.table(spec.name).where(~column.eqNullSafe(F.lit(user_id))))
    played = wh.table(SONGPLAYS.name).select(F.col("sp_start_time").alias("t_start_time")).distinct()
    wh.replace(TIME, wh.table(TIME.name).join(played, "t_start_time", "left_semi"))
    return wh.counts(names).join(before, "table_name").select(
        "table_name", (F.col("_before") - F.col("row_count")).alias("removed_rows"), F.col("row_count").alias("remaining_rows"))


def export_songplays_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact as Parquet folders by year and month of play, replacing earlier output.

    Returns (year, month, play_count) read back from the written folders.
    Tasks write their own rows into each month folder, so a busy month is not
    funnelled through one task.
    """
    spark = fact.sparkSession
    out = fact.withColumn("year", F.year("sp_start_time")).withColumn("month", F.month("sp_start_time"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year", "month").parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("play_count"))


def deduplicate_table(wh: Warehouse, name: str) -> DataFrame:
    """Replace a table with its distinct rows (all columns, nulls equal); a rerun changes nothing."""
    spec = BY_NAME.get(name)
    rows = meet_whole_rows(wh.table(name)).distinct()
    if spec is not None:
        wh.replace(spec, rows)
    else:
        wh.swap(name, rows)
    return wh.table(name)


def persist_parse(df: DataFrame) -> DataFrame:
    """Keep a parsed input for its two consumers (staged rows and rejects) without parsing twice."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# --- jobs over the source tables -------------------------------------------------------------
#
# Each job builds its own database in the shared scratch folder, so jobs never disturb one another.
# ``listen_log`` and ``song_catalog`` stand for kept staging tables (their file columns dropped);
# ``listen_log_lines``, ``song_file_texts`` and ``log_json_paths`` are the raw inputs.


def _kept_staging(spark: SparkSession, folder: str, wh: Warehouse) -> None:
    """Register the given log and catalog as the kept staging tables, without copying them.

    They are external tables over the source files with the staging columns
    (``log_file`` / ``song_file`` are not among them and ``event_key`` reads as
    null); dropping them later removes only the table entries, never the files.
    """
    for spec, name in ((STAGING_EVENTS, "listen_log"), (STAGING_SONGS, "song_catalog")):
        path = f"{folder.rstrip('/')}/{name}.parquet"
        wh.spark.sql(f"CREATE TABLE {wh.qualified(spec.name)} ({spec.ddl()}) USING parquet LOCATION '{path}'")


def reset_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fill staging from the kept tables, then reset: all seven tables exist and are empty."""
    wh = Warehouse.fresh(spark, "reset")
    _kept_staging(spark, folder, wh)
    return reset_warehouse(wh)


def run_etl_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole load from raw log lines and catalog files into an empty warehouse; row counts of all seven."""
    wh = Warehouse.fresh(spark, "etl")
    wh.reset()
    path_map = read_path_map(log_json_paths(spark, folder))
    return run_etl(wh, listen_log_lines(spark, folder), song_file_texts(spark, folder), path_map)


def rebuild_star_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the five star tables from kept staging tables; row counts after the rebuild."""
    wh = Warehouse.fresh(spark, "rebuild")
    _kept_staging(spark, folder, wh)
    return rebuild_star(wh)


def write_star_layout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star tables bucketed by artist id and sorted; row counts as read back."""
    wh = Warehouse.fresh(spark, "layout")
    wh.fit_buckets(listen_log(spark, folder).count())
    return write_star_layout(wh, star_tables(listen_log(spark, folder), song_catalog(spark, folder), with_ids=False))


def erase_listener_job(spark: SparkSession, folder: str, user_id: int = 49) -> DataFrame:
    """Fill a warehouse from the log and the catalog, then erase one listener from it; what each table lost."""
    wh = Warehouse.fresh(spark, "erase")
    wh.append(STAGING_EVENTS, listen_log(spark, folder))
    wh.append(STAGING_SONGS, song_catalog(spark, folder))
    fill_star(wh, wh.append)
    return erase_listener(wh, user_id)


def table_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the seven tables: the two kept staging tables and the five star tables they define.

    The star counts come from pre-aggregated plays, so no fact rows are
    materialized to count them.
    """
    log, cat = listen_log(spark, folder), song_catalog(spark, folder)

    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    fact = songplay_counts(log, cat, []).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"))
    parts = [
        count_of("staging_events", log),
        count_of("staging_songs", cat),
        fact.select(F.lit("songplays").alias("table_name"), "row_count"),
        count_of("users", dim_users(log)),
        count_of("songs", dim_songs(cat)),
        count_of("artists", dim_artists(cat)),
        count_of("time", matched_play_times(log, cat)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_preview_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Up to n arbitrary rows of each of the seven tables, each row as JSON text."""
    log, cat = listen_log(spark, folder).drop("log_file"), song_catalog(spark, folder).drop("song_file")
    tables = {"staging_events": log, "staging_songs": cat, **star_tables(log, cat, with_ids=False)}
    parts = [df.limit(n).select(F.lit(name).alias("table_name"), F.to_json(F.struct("*")).alias("row"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_songplays_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the fact by year and month; the plays of each month as written."""
    fact = fact_songplays(listen_log(spark, folder), song_catalog(spark, folder))
    return export_songplays_by_month(fact, new_folder(spark, "export"))


def deduplicate_staging_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the log with its file names, then remove exact repeats; the rows left."""
    wh = Warehouse.fresh(spark, "dedup")
    wh.swap("staging_events_with_file", listen_log(spark, folder))
    return deduplicate_table(wh, "staging_events_with_file")


# --- equivalent SQL (DuckDB) over the source tables ----------------------------------------------

RESET_WAREHOUSE_SQL = """
SELECT * FROM (VALUES ('staging_events', 0::BIGINT), ('staging_songs', 0::BIGINT), ('songplays', 0::BIGINT),
  ('users', 0::BIGINT), ('songs', 0::BIGINT), ('artists', 0::BIGINT), ('time', 0::BIGINT)) t(table_name, row_count)
"""


def _star_counts_sql(with_staging: bool) -> str:
    staging = """
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM listen_log UNION ALL
SELECT 'staging_songs', count(*) FROM song_catalog UNION ALL""" if with_staging else ""
    return STAR_SQL + staging + """
SELECT 'songplays' AS table_name, count(*) AS row_count FROM songplays UNION ALL
SELECT 'users', count(*) FROM users UNION ALL
SELECT 'songs', count(*) FROM songs UNION ALL
SELECT 'artists', count(*) FROM artists UNION ALL
SELECT 'time', count(DISTINCT sp_start_time) FROM songplays
"""


TABLE_COUNTS_SQL = _star_counts_sql(True)
STAR_COUNTS_SQL = _star_counts_sql(False)

EXPORT_SONGPLAYS_BY_MONTH_SQL = """
WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong')
SELECT CAST(year(make_timestamp((p.ts // 1000) * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp((p.ts // 1000) * 1000000)) AS INTEGER) AS month, count(*) AS play_count
FROM plays p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name GROUP BY 1, 2
"""

DEDUPLICATE_STAGING_EVENTS_SQL = "SELECT DISTINCT * FROM listen_log"
