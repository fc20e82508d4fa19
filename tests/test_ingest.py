"""Staging raw log lines and catalog files: strict validation, quarantine reasons and folder reads."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playmart.sources import events, songs
from playmart.sources.tables import read_table

INTS = {"itemInSession": 2**31, "sessionId": 2**31, "status": 2**31, "ts": 2**63}
NUMBERS = {"length", "registration"}


def _reject_constant(x):
    raise ValueError(x)


def _no_duplicates(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise ValueError("duplicate key")
        out[k] = v
    return out


def brute_force_reason(line, keys):
    """Plain-Python classification of one log line, as the staging rules state it."""
    try:
        obj = json.loads(line, parse_constant=_reject_constant, object_pairs_hook=_no_duplicates)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if any(k not in keys for k in obj):
        return "unknown_key"
    for k, v in obj.items():
        if v is None:
            continue
        if k in INTS:
            ok = isinstance(v, int) and not isinstance(v, bool) and -INTS[k] <= v < INTS[k]
        elif k in NUMBERS:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        else:
            ok = isinstance(v, str)
        if not ok:
            return "wrong_type"
    return None


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_line_reasons_match_brute_force(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    path_map = events.read_path_map(read_table(spark, folder, "log_json_paths"))
    keys = {k for _, k in path_map}
    parsed = events.parse_log_lines(read_table(spark, folder, "listen_log_lines"), path_map)
    rows = parsed.select("line", "reason", "userId", "ts", "song").collect()
    for r in rows:
        assert r.reason == brute_force_reason(r.line, keys), r.line
        if r.reason is None:
            obj = json.loads(r.line)
            assert (obj.get("userId"), obj.get("ts"), obj.get("song")) == (r.userId, r.ts, r.song)


# Lines made up for the test: valid, blank, cut short, doubled, unknown key, wrong types, out of range.
ODD_LINES = [
    ('{"page":"NextSong","userId":"1","ts":5,"sessionId":2,"song":"A\\/B \\u00dc","length":1}', None),
    ("", "not_json"),
    ("   ", "not_json"),
    ('{"page":"NextSong","userId":"1"', "not_json"),
    ('{"page":"Home"}{"page":"Home"}', "not_json"),
    ('{"page":"Home"},{"page":"Home"}', "not_json"),
    ("[1, 2]", "not_json"),
    ('{"page":"Home","UserId":"1"}', "unknown_key"),
    ('{"page":"Home","sessionId":"12"}', "wrong_type"),
    ('{"page":"Home","ts":"1541375999999"}', "wrong_type"),
    ('{"page":"Home","sessionId":3000000000}', "wrong_type"),
    ('{"page":"Home","itemInSession":1.0}', "wrong_type"),
    ('{"page":"Home","userId":49}', "wrong_type"),
    ('{"page":"Home","length":"1.5"}', "wrong_type"),
    ('{"page":null,"userId":null,"ts":null}', None),
]


def test_odd_lines_get_the_documented_reason(spark):
    df = spark.createDataFrame([("log_data/2024/01/2024-01-02-events.json", i + 1, line)
                                for i, (line, _) in enumerate(ODD_LINES)], "log_file string, line_no int, line string")
    got = [r.reason for r in events.parse_log_lines(df).orderBy("line_no").collect()]
    assert got == [reason for _, reason in ODD_LINES]
    staged, rejected = events.stage_log_lines(df)
    first = staged.orderBy("event_key").first()
    assert first.song == "A/B Ü" and first.length == 1.0
    assert staged.count() + rejected.count() == len(ODD_LINES)
    keys = [r.event_key for r in staged.collect()]
    assert len(set(keys)) == len(keys) and min(keys) >= 0


# Catalog files made up for the test.
ODD_FILES = [
    ('{"num_songs": 1, "song_id": "S1", "artist_id": "A1", "title": "T", "duration": 1.5, "year": 0}', None),
    ('{\n  "song_id": "S2",\n  "artist_id": "A1",\n  "title": "U",\n  "extra": [1]\n}', None),
    ('{"song_id": "S3", "year": "x"}', "wrong_type"),
    ('{"song_id": "S4", "num_songs": "1"}', "wrong_type"),
    ('{"song_id": "S5", "duration": "3"}', "wrong_type"),
    ('{"song_id": "S6", "title": "V"', "not_json"),
    ('{"song_id": "S7"} {"song_id": "S8"}', "not_json"),
]


def test_catalog_files_validity(spark):
    df = spark.createDataFrame([(f"song_data/A/B/C/TR{i}.json", body) for i, (body, _) in enumerate(ODD_FILES)],
                               "song_file string, body string")
    got = [r.reason for r in songs.parse_song_files(df).orderBy("song_file").collect()]
    assert got == [reason for _, reason in ODD_FILES]
    staged, _ = songs.stage_song_files(df)
    assert staged.columns == ["song_id", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
                              "artist_name", "title", "duration", "year"]
    assert sorted(r.song_id for r in staged.collect()) == ["S1", "S2"]


def test_nested_log_folder_round_trip(spark, data_dir):
    lines = read_table(spark, f"{data_dir}/sf0.001", "listen_log_lines")
    root = tempfile.mkdtemp(prefix="logs-")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.log_file, []).append((r.line_no, r.line))
    for name, rows in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            for _, line in sorted(rows):
                fh.write(line + "\n")
    back = events.read_log_folder(spark, os.path.join(root, "log_data"))
    got = sorted((r.log_file, r.line_no, r.line) for r in back.collect())
    want = []
    for name, rows in by_file.items():
        want += [(name, i + 1, line) for i, (_, line) in enumerate(sorted(rows))]
    assert got == sorted(want)


def test_nested_catalog_folder_round_trip(spark, data_dir):
    from playmart.sources.tables import song_file_texts

    files = song_file_texts(spark, f"{data_dir}/sf0.01")
    root = tempfile.mkdtemp(prefix="songs-")
    rows = [(r.song_file, r.body) for r in files.collect()]
    for name, body in rows:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body)
    back = songs.read_song_folder(spark, os.path.join(root, "song_data"))
    assert sorted((r.song_file, r.body) for r in back.collect()) == sorted(rows)


def test_path_map_keys():
    assert events.path_key("$['userId']") == "userId"
    assert events.path_key("$.ts") == "ts"
    with pytest.raises(ValueError):
        events.path_key("$..x")


def test_staged_rows_plus_rejects_cover_every_line(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lines = read_table(spark, folder, "listen_log_lines")
    staged, rejected = events.stage_log_lines(lines, events.read_path_map(read_table(spark, folder, "log_json_paths")))
    assert staged.count() + rejected.count() == lines.count()
    assert staged.select("event_key").distinct().count() == staged.count()
    assert rejected.where(F.col("reason").isNull()).count() == 0
