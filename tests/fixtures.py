"""Small hand-made staging inputs with repeated, unmatched, re-cased and null rows (made up for the tests)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from playmart.specs import LOG_FIELDS, SONG_FIELDS

CATALOG_LINES = [
    '{"num_songs":1,"song_id":"S1","artist_id":"A1","artist_name":"Ana","artist_location":"","title":"Dawn",'
    '"duration":200.5,"year":0}',
    '{"num_songs":1,"song_id":"S1","artist_id":"A1","artist_name":"Ana","artist_location":"","title":"Dawn",'
    '"duration":200.5,"year":0}',
    '{"song_id":"S2","artist_id":"A1","artist_name":"Ana feat. Bo","title":"Dusk","duration":180.0,"year":1999}',
    '{"song_id":"S3","artist_id":"A2","artist_name":"Cy","artist_latitude":1.5,"artist_longitude":-2.5,'
    '"title":"Dawn","year":2005}',
    '{"artist_id":"A3","artist_name":"Di","title":"Lost"}',
    '{"artist_name":"Nobody","title":"Void"}',
]

EVENT_LINES = [
    '{"page":"NextSong","userId":"49","firstName":"Ari","lastName":"Lane","level":"free","sessionId":139,'
    '"ts":1541375999999,"song":"Dawn","artist":"Ana","length":1.0}',
    '{"page":"NextSong","userId":"49","firstName":"Ari","lastName":"Lane","level":"paid","sessionId":139,'
    '"ts":1541376000500,"song":"Dusk","artist":"Ana feat. Bo"}',
    '{"page":"NextSong","userId":"7","firstName":"Kit","lastName":"Moss","level":"free","sessionId":5,'
    '"ts":1541376000900,"song":"Dawn","artist":"Cy"}',
    '{"page":"NextSong","userId":"7","firstName":"Kit","lastName":"Moss","level":"free","sessionId":6,'
    '"ts":1546214400000,"song":"Dawn","artist":"Cy"}',
    '{"page":"NextSong","userId":"7","firstName":"Kit","lastName":"Moss","level":"free","sessionId":6,'
    '"ts":1546214400000,"song":"Dawn","artist":"Cy"}',
    '{"page":"NextSong","userId":"8","firstName":"Lou","lastName":"Park","level":"free","sessionId":9,'
    '"ts":1541462400000,"song":"dawn","artist":"Cy"}',
    '{"page":"Home","userId":"","level":"free","sessionId":10,"ts":1541462401000}',
    '{"page":"NextSong","level":"free","sessionId":11,"ts":1541462402000}',
]


def _rows(lines: list[str], fields) -> list[tuple]:
    out = []
    for line in lines:
        obj = json.loads(line)
        out.append(tuple(obj.get(f.name) for f in fields))
    return out


def staging_songs(spark: SparkSession, lines: list[str] = CATALOG_LINES) -> DataFrame:
    from playmart.specs import STAGING_SONGS

    return spark.createDataFrame(_rows(lines, SONG_FIELDS), STAGING_SONGS.schema)


def staging_events(spark: SparkSession, lines: list[str] = EVENT_LINES) -> DataFrame:
    from decimal import Decimal

    from playmart.specs import STAGING_EVENTS

    rows = []
    for i, r in enumerate(_rows(lines, LOG_FIELDS)):
        r = list(r)
        for j, f in enumerate(LOG_FIELDS):
            if r[j] is not None and f.dtype.simpleString() == "double":
                r[j] = float(r[j])
            if r[j] is not None and f.dtype.simpleString().startswith("decimal"):
                r[j] = Decimal(str(r[j]))
        rows.append((i, *r))
    return spark.createDataFrame(rows, STAGING_EVENTS.schema)
