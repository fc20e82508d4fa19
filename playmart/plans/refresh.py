"""Star tables that grow with every delivery of log and catalog files, in whatever order the files come.

Each run writes its additions to all tables into folders of its own and then lists itself in a ledger.  The
tables are the additions of the listed runs, so a run that fails or stops changes none of them and can
simply be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.quality import enforce_columns
from playmart.operators.star import dim_artists, dim_songs, dim_time, dim_users, song_plays, songplay_rows
from playmart.session import new_folder
from playmart.sources.tables import listen_log, read_written, song_catalog
from playmart.specs import ARTISTS, LOG_FIELDS, SONG_FIELDS, SONGPLAYS, SONGS, STAR_TABLES, TIME, USERS

PLAYS, RECORDS, FILES, RUNS = "plays", "catalog_records", "held_files", "runs"

SCHEMAS = {spec.name: spec.ddl() for spec in STAR_TABLES} | {
    PLAYS: ", ".join(f"{c.name} {c.ddl_type}" for c in LOG_FIELDS),
    RECORDS: ", ".join(f"{c.name} {c.ddl_type}" for c in SONG_FIELDS),
    FILES: "file string",
}


class GrowingStar:
    """The star tables under one folder, with the plays, catalog records and file names they were made from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """A table's rows from all finished runs."""
        runs = [r.run for r in read_written(self.spark, f"{self.root}/{RUNS}", "run string").collect()]
        if not runs:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(*[f"{self.root}/{name}/{run}" for run in runs])

    def add(self, log: DataFrame, catalog: DataFrame) -> None:
        """Take in whole log files (``log_file``) and catalog files (``song_file``); those held already add nothing.

        New plays are matched with all catalog records and new records with the earlier plays.  Every column
        constraint is checked before the run is listed, so a bad row fails the run and changes no table.
        Rows without a file name count as one file.
        """
        run = uuid.uuid4().hex
        held = self.table(FILES).select(F.col("file").alias("_file"))

        def write(name: str, rows: DataFrame) -> DataFrame:
            path = f"{self.root}/{name}/{run}"
            rows.write.parquet(path)
            return self.spark.read.schema(SCHEMAS[name]).parquet(path)

        def unseen(rows: DataFrame, column: str) -> DataFrame:
            return rows.withColumn("_name", F.concat(F.lit(f"{column}:"), F.coalesce(column, F.lit("")))).join(
                held, F.col("_name") == F.col("_file"), "left_anti")

        new_log, new_catalog = unseen(log, "log_file"), unseen(catalog, "song_file")
        write(FILES, new_log.select(F.col("_name").alias("file")).union(new_catalog.select("_name")).distinct())
        plays = write(PLAYS, song_plays(new_log).select(*[c.name for c in LOG_FIELDS]))
        records = write(RECORDS, new_catalog.select(*[c.name for c in SONG_FIELDS]))

        earlier = self.table(RECORDS)
        matched = songplay_rows(plays, earlier.unionByName(records)).unionByName(songplay_rows(self.table(PLAYS), records))
        top = self.table(SONGPLAYS.name).agg(F.max("sp_songplay_id")).first()[0]
        numbered = enforce_columns(matched, SONGPLAYS).withColumn(
            "sp_songplay_id", F.monotonically_increasing_id() + (0 if top is None else top + 1))
        added = write(SONGPLAYS.name, numbered.select(*SONGPLAYS.names))
        for spec, rows in ((USERS, dim_users(plays)), (SONGS, dim_songs(records)), (ARTISTS, dim_artists(records)),
                           (TIME, dim_time(added))):
            write(spec.name, enforce_columns(rows.subtract(self.table(spec.name)), spec))
        self.spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{self.root}/{RUNS}")


def refresh_star_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the log and the catalog in two parts, the later log files with the earlier catalog files; all songplays."""
    log, catalog = listen_log(spark, folder), song_catalog(spark, folder)
    late_log = F.coalesce(F.col("log_file") >= "log_data/2024/01/15", F.lit(False))
    late_songs = F.coalesce(F.col("song_file") >= "song_data/M", F.lit(False))
    star = GrowingStar(spark, new_folder(spark, "growing-star"))
    star.add(log.where(late_log), catalog.where(~late_songs))
    star.add(log.where(~late_log), catalog.where(late_songs))
    return star.table(SONGPLAYS.name)
