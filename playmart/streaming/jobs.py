"""Streaming jobs over daily log files as they land: per-minute plays, gap sessions, fact appends,
user upserts, upgrades with the adverts before them, and staging of raw lines.

Lateness: a row is dropped when its event time is more than the allowed delay
below the largest event time of all rows in files that arrived before its
file.  Spark's built-in watermark drops rows by the end of their window rather
than by their own time, so the rule is applied exactly from the per-batch
progress records (see :mod:`playmart.streaming.batches`).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.time import MS_PER_HOUR, ms_to_timestamp
from playmart.operators.merge import USER_COLUMNS, merge_users, user_candidates
from playmart.operators.quality import enforce_columns
from playmart.operators.sequence import gap_sessions
from playmart.operators.star import NEXT_SONG, songplay_rows
from playmart.plans.activity import known_user
from playmart.sources.events import parse_log_lines, split_parsed_lines
from playmart.specs import LOG_FIELDS, SONGPLAYS
from playmart.streaming.batches import (
    before, landed_files, max_seen, on_time, read_output, record_progress, run_until_caught_up, write_batch, write_numbered,
)

ALLOWED_DELAY_MS = 4 * 86_400_000
SESSION_GAP_MS = 1_800_000
MINUTE_MS = 60_000

LOG_SCHEMA = T.StructType([T.StructField("log_file", T.StringType())] +
                          [T.StructField(c.name, c.dtype) for c in LOG_FIELDS])
VISITS_SCHEMA = T.StructType([T.StructField("userId", T.LongType()), T.StructField("ts", T.LongType()),
                              T.StructField("page", T.StringType())])
LINES_SCHEMA = T.StructType([T.StructField("log_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
                             T.StructField("line", T.StringType())])


def _last_batch_before(spark: SparkSession, work: str, batch_id: int) -> int | None:
    progress = read_output(spark, work, "progress", "max_ts long, rows long")
    return before(progress, batch_id).agg(F.max("batch_id")).first()[0]


def _state(spark: SparkSession, work: str, name: str, schema: str, batch_id: int) -> DataFrame | None:
    last = _last_batch_before(spark, work, batch_id)
    if last is None:
        return None
    return read_output(spark, work, name, schema).where(F.col("batch_id") == last).drop("batch_id")


def _final_and_open(spark: SparkSession, work: str, final: str, still_open: str, schema: str) -> DataFrame:
    """What all batches finished, and what was still open after the last one."""
    done = read_output(spark, work, final, schema).drop("batch_id")
    last = _state(spark, work, still_open, schema, 1 << 62)
    return done if last is None else done.unionByName(last)


def stream_plays_per_minute(spark: SparkSession, landing: str, work: str,
                            delay_ms: int = ALLOWED_DELAY_MS) -> DataFrame:
    """Plays per UTC minute of event time; late plays dropped.

    A minute is final once the lateness threshold passes its end; it is then
    written to ``final_minutes``.  Between batches only the open minutes are
    kept.  Returns the counts after all landed files.
    """
    schema = "minute long, plays long"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        seen = max_seen(spark, work, batch_id)
        plays = on_time(batch, seen, delay_ms).where(F.col("page") == NEXT_SONG)
        minute = F.col("ts") - F.pmod(F.col("ts"), F.lit(MINUTE_MS))
        counts = plays.groupBy(minute.alias("minute")).agg(F.count(F.lit(1)).alias("plays"))
        previous = _state(spark, work, "open_minutes", schema, batch_id)
        if previous is not None:
            counts = previous.unionByName(counts).groupBy("minute").agg(F.sum("plays").alias("plays"))
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
        known = [x for x in (batch.agg(F.max("ts")).first()[0], seen) if x is not None]
        done = (F.col("minute") + MINUTE_MS <= F.lit(max(known) - delay_ms)) if known else F.lit(False)
        write_batch(counts.where(done), work, "final_minutes", batch_id)
        write_batch(counts.where(~done), work, "open_minutes", batch_id)
        record_progress(batch, work, batch_id)
        counts.unpersist()
        batch.unpersist()

    run_until_caught_up(landed_files(spark, landing, LOG_SCHEMA), handle, f"{work}/checkpoint")
    return _final_and_open(spark, work, "final_minutes", "open_minutes", schema).select(
        ms_to_timestamp("minute").alias("window_start"), F.col("plays").alias("play_count"))


def merge_session_pieces(pieces: DataFrame, gap_ms: int) -> DataFrame:
    """Join session pieces (userId, session_start, session_end, events) closer than ``gap_ms`` into sessions."""
    w = Window.partitionBy("userId").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.withColumn("_new", (prev_end.isNull() | (F.col("session_start") - prev_end > gap_ms)).cast("int"))
    ids = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return ids.groupBy("userId", "_sid").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events")).drop("_sid")


def stream_session_windows(spark: SparkSession, landing: str, work: str, gap_ms: int = SESSION_GAP_MS,
                           delay_ms: int = ALLOWED_DELAY_MS) -> DataFrame:
    """Inactivity-gap sessions of logged-in listeners over the landed log, late rows dropped.

    Open sessions are kept as state per batch; a session is final, and moves
    to ``final_sessions``, once no row that can still arrive on time could
    extend it.
    """
    piece_schema = "userId string, session_start long, session_end long, events long"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        seen = max_seen(spark, work, batch_id)
        rows = on_time(batch, seen, delay_ms).where(known_user()).select("userId", "ts")
        pieces = gap_sessions(rows, ["userId"], "ts", gap_ms, MS_PER_HOUR)
        previous = _state(spark, work, "open_sessions", piece_schema, batch_id)
        if previous is not None:
            pieces = previous.unionByName(pieces)
        merged = merge_session_pieces(pieces, gap_ms).persist(StorageLevel.MEMORY_AND_DISK)
        known = [x for x in (batch.agg(F.max("ts")).first()[0], seen) if x is not None]
        done = (F.col("session_end") + gap_ms < F.lit(max(known) - delay_ms)) if known else F.lit(False)
        write_batch(merged.where(done), work, "final_sessions", batch_id)
        write_batch(merged.where(~done), work, "open_sessions", batch_id)
        record_progress(batch, work, batch_id)
        merged.unpersist()
        batch.unpersist()

    run_until_caught_up(landed_files(spark, landing, LOG_SCHEMA), handle, f"{work}/checkpoint")
    out = _final_and_open(spark, work, "final_sessions", "open_sessions", piece_schema)
    return out.select(F.col("userId").alias("user_id"), ms_to_timestamp("session_start").alias("session_start"),
                      ms_to_timestamp("session_end").alias("session_end"), "events")


def stream_songplays_append(spark: SparkSession, landing: str, catalog: DataFrame, work: str) -> DataFrame:
    """Append fact rows for each landed file's plays, matched against a fixed catalog.

    Ids are numbered in the writing pass from the next free id recorded by the
    previous batch, so they are distinct across batches; a replayed batch
    rewrites its own rows and id range.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = enforce_columns(songplay_rows(batch, catalog), SONGPLAYS)
        write_numbered(rows, work, "songplays", batch_id, SONGPLAYS.names, "sp_songplay_id")
        record_progress(batch.select("ts"), work, batch_id)

    run_until_caught_up(landed_files(spark, landing, LOG_SCHEMA), handle, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/songplays").select(*SONGPLAYS.names)


def stream_user_level_upserts(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Keep a one-row-per-listener users table current as files land; late rows never win over newer ones."""
    schema = "user_id int, first_name string, last_name string, gender string, level string, updated_at timestamp_ntz"

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = _state(spark, work, "users", schema, batch_id)
        write_batch(merge_users(previous, user_candidates(batch)), work, "users", batch_id)
        record_progress(batch.select("ts"), work, batch_id)

    run_until_caught_up(landed_files(spark, landing, LOG_SCHEMA), handle, f"{work}/checkpoint")
    last = _last_batch_before(spark, work, 1 << 62)
    return read_output(spark, work, "users", schema).where(F.col("batch_id") == last).select(*USER_COLUMNS)


def upgrades_with_adverts(upgrades: DataFrame, adverts: DataFrame, within_ms: int) -> DataFrame:
    """Each upgrade (userId, ts) with the number and the latest of its listener's adverts in the time up to it.

    Both sides meet in time ranges as long as ``within_ms``, an upgrade in its own range and the one before, so a
    listener's upgrades are not compared with all of the listener's adverts.
    """
    span = F.floor(F.col("ts") / within_ms)
    heard = adverts.select(F.col("userId").alias("_user"), F.col("ts").alias("_heard"), span.alias("_span"))
    looked = upgrades.select("userId", "ts", F.explode(F.array(span, span - 1)).alias("span"))
    near = F.col("_heard").between(F.col("ts") - within_ms, F.col("ts"))
    return looked.join(heard, (F.col("userId") == F.col("_user")) & (F.col("span") == F.col("_span")) & near, "left").groupBy(
        "userId", "ts").agg(F.count("_heard").alias("adverts"), F.max("_heard").alias("last_advert"))


def advert_to_upgrade_stream(spark: SparkSession, landing: str, work: str, within_ms: int = MS_PER_HOUR) -> DataFrame:
    """Each upgrade with the adverts that its listener heard in the hour before, from files that arrive in time order.

    An upgrade is reported once, as soon as a later row shows that no advert of its moment can follow.  Between batches
    only the last hour's adverts and the upgrades of the latest moment are kept.
    """
    upgrade, advert = F.col("page") == "Submit Upgrade", F.col("page") == "Roll Advert"
    kept, reported = "userId long, ts long, upgrade boolean", "userId long, ts long, adverts long, last_advert long"

    def report(rows: DataFrame, upgrades: DataFrame) -> DataFrame:
        return upgrades_with_adverts(upgrades.where("upgrade"), rows.where("NOT upgrade"), within_ms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        known = [x for x in (batch.agg(F.max("ts")).first()[0], max_seen(spark, work, batch_id)) if x is not None]
        now = F.lit(max(known) if known else None).cast("long")
        rows = batch.where(upgrade | advert).select("userId", "ts", upgrade.alias("upgrade"))
        previous = _state(spark, work, "recent", kept, batch_id)
        rows = (rows if previous is None else rows.unionByName(previous)).distinct()
        write_batch(report(rows, rows.where(F.col("ts") < now)), work, "upgrades", batch_id)
        write_batch(rows.where(F.col("ts") >= F.when(F.col("upgrade"), now).otherwise(now - within_ms)), work, "recent", batch_id)
        record_progress(batch, work, batch_id)
        batch.unpersist()

    run_until_caught_up(landed_files(spark, landing, VISITS_SCHEMA), handle, f"{work}/checkpoint")
    done = read_output(spark, work, "upgrades", reported).drop("batch_id")
    last = _state(spark, work, "recent", kept, 1 << 62)
    out = done if last is None else done.unionByName(report(last, last))
    return out.select(F.col("userId").alias("user_id"), ms_to_timestamp("ts").alias("upgraded_at"), "adverts",
                      ms_to_timestamp("last_advert").alias("last_advert_at"))


def stream_log_to_staging(spark: SparkSession, landing: str, path_map: list[tuple[str, str]] | None,
                          work: str) -> DataFrame:
    """Stage raw log lines as their files land; invalid lines go to the quarantine output."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_log_lines(batch, path_map).persist(StorageLevel.MEMORY_AND_DISK)
        staged, rejected = split_parsed_lines(parsed)
        write_numbered(staged.drop("event_key"), work, "staging_events", batch_id, staged.columns, "event_key")
        write_batch(rejected, work, "quarantine", batch_id)
        write_batch(parsed.agg(F.lit(None).cast("long").alias("max_ts"), F.count(F.lit(1)).alias("rows")),
                    work, "progress", batch_id)
        parsed.unpersist()

    run_until_caught_up(landed_files(spark, landing, LINES_SCHEMA), handle, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/staging_events").drop("batch_id")
