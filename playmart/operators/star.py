"""Star-schema transforms: the songplays fact and the users, songs, artists and time dimensions.

Inputs are the staging tables (or any DataFrames with their columns): the
event log (``staging_events`` / ``listen_log``) and the song catalog
(``staging_songs`` / ``song_catalog``).  Extra columns such as ``log_file``
or ``song_file`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import whole_int
from playmart.functions.time import calendar_parts, ms_to_second
from playmart.operators.keys import assign_ids
from playmart.operators.quality import enforce_columns
from playmart.specs import ARTISTS, SONGPLAYS, SONGS, TIME, USERS

NEXT_SONG = "NextSong"


def song_plays(log: DataFrame) -> DataFrame:
    """Log records of song plays: page exactly ``NextSong``, repeats kept."""
    return log.where(F.col("page") == NEXT_SONG)


def strict_user_id(user_id: Column | str = "userId") -> Column:
    """userId read as an int; the job fails on a present value that is not a whole number in int range."""
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    value = whole_int(u)
    return F.when(u.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit("userId is not a whole number: "), u))).otherwise(value)


# Fact columns that come from the play record, as expressions over the log.
PLAY_COLUMNS = {
    "sp_start_time": lambda: ms_to_second("ts"),
    "sp_user_id": lambda: strict_user_id("userId"),
    "sp_level": lambda: F.col("level"),
    "sp_session_id": lambda: F.col("sessionId"),
    "sp_location": lambda: F.col("location"),
    "sp_user_agent": lambda: F.col("userAgent"),
}


def _catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist_name"),
        F.col("song_id").alias("sp_song_id"),
        F.col("artist_id").alias("sp_artist_id"),
    )


def _match(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner equi-join on title and artist name; exact binary equality, nulls never match."""
    cat = _catalog_keys(catalog)
    return plays.join(
        cat, (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist_name")), "inner"
    )


def songplay_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play paired with each catalog record of the same title and artist name, without ids.

    Repeated log rows and repeated catalog records each multiply the pairs;
    unmatched plays give nothing; duration is not compared.
    """
    plays = song_plays(log).select("ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist")
    m = _match(plays, catalog)
    cols = [PLAY_COLUMNS[c]().alias(c) for c in ("sp_start_time", "sp_user_id", "sp_level")]
    cols += [F.col("sp_song_id"), F.col("sp_artist_id")]
    cols += [PLAY_COLUMNS[c]().alias(c) for c in ("sp_session_id", "sp_location", "sp_user_agent")]
    return m.select(*cols)


def fact_songplays(log: DataFrame, catalog: DataFrame, consecutive_ids: bool = False,
                   first_id: int = 0) -> DataFrame:
    """The songplays fact with its surrogate ids and its column constraints enforced.

    By default ids are distinct non-negative numbers from
    ``monotonically_increasing_id`` (plus ``first_id``), computed in the same
    pass that writes the rows: a retried task rewrites its whole output, so ids
    stay distinct without materializing the fact first.  With
    ``consecutive_ids`` they are exactly ``first_id .. first_id + n - 1``
    (see :func:`assign_ids`), at the cost of one checkpoint of the rows.
    """
    rows = enforce_columns(songplay_rows(log, catalog), SONGPLAYS)
    if consecutive_ids:
        return assign_ids(rows, "sp_songplay_id", start=first_id).select(*SONGPLAYS.names)
    ids = F.monotonically_increasing_id() + F.lit(first_id)
    return rows.withColumn("sp_songplay_id", ids).select(*SONGPLAYS.names)


def songplay_counts(log: DataFrame, catalog: DataFrame, keys: list[str]) -> DataFrame:
    """The fact collapsed to one row per distinct ``keys`` with weight ``n`` (its number of fact rows).

    Plays are first counted per (song, artist, play keys) with map-side partial
    aggregation, so the join to the catalog sees one row per group instead of
    one per play; popular songs no longer form hot join keys.  Summing ``n``
    over any grouping gives exactly the count of fact rows.
    """
    play_keys = [k for k in keys if k in PLAY_COLUMNS]
    grouped = (
        song_plays(log)
        .select("song", "artist", *[PLAY_COLUMNS[k]().alias(k) for k in play_keys])
        .groupBy("song", "artist", *play_keys)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    m = _match(grouped, catalog)
    return m.groupBy(*keys).agg(F.sum("n").alias("n"))


def matched_play_times(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct start times of plays with at least one catalog match (the fact's start times).

    A semi join gives the same times as the fact without its catalog fan-out.
    """
    plays = song_plays(log).select(ms_to_second("ts").alias("sp_start_time"), "song", "artist").distinct()
    cat = catalog.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a"))
    return plays.join(cat, (F.col("song") == F.col("_t")) & (F.col("artist") == F.col("_a")), "left_semi").select(
        "sp_start_time").distinct()


def dim_users(log: DataFrame) -> DataFrame:
    """Distinct (id, first name, last name, gender, level) over plays with a user id, matched or not."""
    return (
        song_plays(log)
        .where(F.col("userId").isNotNull())
        .select(
            strict_user_id("userId").alias("u_user_id"),
            F.col("firstName").alias("u_first_name"),
            F.col("lastName").alias("u_last_name"),
            F.col("gender").alias("u_gender"),
            F.col("level").alias("u_level"),
        )
        .distinct()
    )


def dim_songs(catalog: DataFrame) -> DataFrame:
    """Distinct song records that carry a song id; year 0 stays 0."""
    return (
        catalog.where(F.col("song_id").isNotNull())
        .select(
            F.col("song_id").alias("s_song_id"),
            F.col("title").alias("s_title"),
            F.col("artist_id").alias("s_artist_id"),
            F.col("year").alias("s_year"),
            F.col("duration").alias("s_duration"),
        )
        .distinct()
    )


def dim_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist records with an artist id, keeping name and place variants."""
    return (
        catalog.where(F.col("artist_id").isNotNull())
        .select(
            F.col("artist_id").alias("a_artist_id"),
            F.col("artist_name").alias("a_name"),
            F.col("artist_location").alias("a_location"),
            F.col("artist_latitude").alias("a_latitude"),
            F.col("artist_longitude").alias("a_longitude"),
        )
        .distinct()
    )


def dim_time(start_times: DataFrame, column: str = "sp_start_time") -> DataFrame:
    """Each distinct start time with hour, day, ISO week, month, calendar year and Sunday-0 weekday."""
    ts = F.col("t_start_time")
    parts = calendar_parts(ts, "smallint")
    return start_times.select(F.col(column).alias("t_start_time")).distinct().select(
        ts, *[parts[p].alias(f"t_{p}") for p in ("hour", "day", "week", "month", "year", "weekday")]
    )


STAR_SPECS = {"songplays": SONGPLAYS, "users": USERS, "songs": SONGS, "artists": ARTISTS, "time": TIME}


def star_tables(log: DataFrame, catalog: DataFrame, with_ids: bool = True) -> dict[str, DataFrame]:
    """The five star tables as lazy DataFrames over one log and one catalog."""
    fact = fact_songplays(log, catalog) if with_ids else songplay_rows(log, catalog)
    return {
        "songplays": fact,
        "users": dim_users(log),
        "songs": dim_songs(catalog),
        "artists": dim_artists(catalog),
        "time": dim_time(matched_play_times(log, catalog)),
    }
