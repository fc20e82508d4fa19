"""Declarative table specifications of the listening warehouse.

One spec per table holds its columns, declared limits, declared key and
physical layout.  Everything that creates, checks, lays out or audits a table
reads it from here, so the schema lives in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    not_null: bool = False
    max_bytes: int | None = None

    @property
    def ddl_type(self) -> str:
        return self.dtype.simpleString()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    distkey: str | None = None
    diststyle: str = "even"  # even | key | all | auto
    sortkey: tuple[str, ...] = ()
    generated: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.ddl_type}" for c in self.columns)


S, I, L, D, SH = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.ShortType()
TS = T.TimestampNTZType()
REGISTRATION = T.DecimalType(15, 1)

# The 18 log fields in staging column order.
LOG_FIELDS = (
    ColumnSpec("artist", S),
    ColumnSpec("auth", S),
    ColumnSpec("firstName", S),
    ColumnSpec("gender", S),
    ColumnSpec("itemInSession", I),
    ColumnSpec("lastName", S),
    ColumnSpec("length", D),
    ColumnSpec("level", S),
    ColumnSpec("location", S),
    ColumnSpec("method", S),
    ColumnSpec("page", S),
    ColumnSpec("registration", REGISTRATION),
    ColumnSpec("sessionId", I),
    ColumnSpec("song", S),
    ColumnSpec("status", I),
    ColumnSpec("ts", L),
    ColumnSpec("userAgent", S),
    ColumnSpec("userId", S, max_bytes=22),
)

STAGING_EVENTS = TableSpec(
    "staging_events",
    (ColumnSpec("event_key", L),) + LOG_FIELDS,
    sortkey=("ts", "userId"),
    generated=("event_key",),
)

# Catalog fields in staging column order; num_songs is read for validation only.
SONG_FIELDS = (
    ColumnSpec("song_id", S),
    ColumnSpec("artist_id", S),
    ColumnSpec("artist_latitude", D),
    ColumnSpec("artist_longitude", D),
    ColumnSpec("artist_location", S),
    ColumnSpec("artist_name", S),
    ColumnSpec("title", S),
    ColumnSpec("duration", D),
    ColumnSpec("year", I),
)

STAGING_SONGS = TableSpec("staging_songs", SONG_FIELDS, sortkey=("title",))

SONGPLAYS = TableSpec(
    "songplays",
    (
        ColumnSpec("sp_songplay_id", L, not_null=True),
        ColumnSpec("sp_start_time", TS, not_null=True),
        ColumnSpec("sp_user_id", I, not_null=True),
        ColumnSpec("sp_level", S, not_null=True, max_bytes=8),
        ColumnSpec("sp_song_id", S, not_null=True, max_bytes=22),
        ColumnSpec("sp_artist_id", S, not_null=True, max_bytes=22),
        ColumnSpec("sp_session_id", I, not_null=True),
        ColumnSpec("sp_location", S),
        ColumnSpec("sp_user_agent", S),
    ),
    key=("sp_songplay_id",),
    distkey="sp_artist_id",
    diststyle="key",
    sortkey=("sp_start_time", "sp_user_id"),
    generated=("sp_songplay_id",),
)

USERS = TableSpec(
    "users",
    (
        ColumnSpec("u_user_id", I, not_null=True),
        ColumnSpec("u_first_name", S, not_null=True),
        ColumnSpec("u_last_name", S, not_null=True),
        ColumnSpec("u_gender", S, max_bytes=8),
        ColumnSpec("u_level", S, not_null=True, max_bytes=8),
    ),
    key=("u_user_id",),
    diststyle="all",
    sortkey=("u_user_id",),
)

SONGS = TableSpec(
    "songs",
    (
        ColumnSpec("s_song_id", S, not_null=True, max_bytes=22),
        ColumnSpec("s_title", S, not_null=True),
        ColumnSpec("s_artist_id", S, not_null=True, max_bytes=22),
        ColumnSpec("s_year", I),
        ColumnSpec("s_duration", D),
    ),
    key=("s_song_id",),
    distkey="s_artist_id",
    diststyle="key",
    sortkey=("s_song_id",),
)

ARTISTS = TableSpec(
    "artists",
    (
        ColumnSpec("a_artist_id", S, not_null=True, max_bytes=22),
        ColumnSpec("a_name", S, not_null=True),
        ColumnSpec("a_location", S),
        ColumnSpec("a_latitude", D),
        ColumnSpec("a_longitude", D),
    ),
    key=("a_artist_id",),
    distkey="a_artist_id",
    diststyle="key",
    sortkey=("a_artist_id",),
)

TIME = TableSpec(
    "time",
    (
        ColumnSpec("t_start_time", TS, not_null=True),
        ColumnSpec("t_hour", SH, not_null=True),
        ColumnSpec("t_day", SH, not_null=True),
        ColumnSpec("t_week", SH, not_null=True),
        ColumnSpec("t_month", SH, not_null=True),
        ColumnSpec("t_year", SH, not_null=True),
        ColumnSpec("t_weekday", SH, not_null=True),
    ),
    key=("t_start_time",),
    diststyle="auto",
    sortkey=("t_start_time",),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
BY_NAME = {t.name: t for t in ALL_TABLES}

# Relationships of the star diagram: (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("songplays", "sp_start_time", "time", "t_start_time"),
    ("songplays", "sp_user_id", "users", "u_user_id"),
    ("songplays", "sp_song_id", "songs", "s_song_id"),
    ("songplays", "sp_artist_id", "artists", "a_artist_id"),
    ("songs", "s_artist_id", "artists", "a_artist_id"),
)
