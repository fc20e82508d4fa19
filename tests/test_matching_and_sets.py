"""Near song matches, stored listener sketches, frequent song sets and table changes against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F
from playmart.plans import changes, sketches, song_sets


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_stored_sketches_are_near_the_exact_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.date: (r.listeners_7, r.listeners_28) for r in sketches.stored_listener_sketches_job(spark, folder).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listen_log AS SELECT * FROM '{folder}/listen_log.parquet'")
    want = {d: (a, b) for d, a, b in con.execute(sketches.STORED_LISTENER_SKETCHES_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(x - y) <= 0.05 * y for d in want for x, y in zip(got[d], want[d]))


def test_sketches_answer_ranges_and_ignore_repeats(spark, tmp_path):
    store = sketches.DailyListeners(spark, str(tmp_path / "days"))
    day = 86_400_000
    rows = [(str(i % 90), (i % 10) * day) for i in range(900)] + [("", 0), (None, 0)]
    log = spark.createDataFrame(rows, "userId string, ts long")
    for part in (log.where("ts > 300000000"), log, log.where("ts < 300000000")):
        store.add(part)
    assert store.summaries().count() == 10
    exact = len({u for u, t in rows if u and day <= t <= 3 * day})
    assert abs(store.between("1970-01-02", "1970-01-04") - exact) <= 0.05 * exact
    assert store.between("1980-01-01", "1980-02-01") == 0


def test_frequent_song_sets(spark):
    rng = random.Random(3)
    sessions = [[s for s in "abcdefgh" if rng.random() < 0.5] for _ in range(60)] + [["x"]] * 20
    log = [("NextSong", str(i % 7), i, s, s.upper()) for i, songs in enumerate(sessions) for s in songs * 2]
    log += [("Home", "1", 0, "a", "A"), ("NextSong", "", 1, "a", "A"), ("NextSong", "1", 1, None, "A")]
    table = spark.createDataFrame(log, "page string, userId string, sessionId int, song string, artist string")
    got = {tuple(r.songs): (r.artists, r.sessions, round(r.lift, 9)) for r in song_sets.frequent_song_sets(table, 5, 0.1).collect()}
    held = [set(s) for s in sessions if s]
    want = {}
    for size in range(3, 9):
        for songs in combinations("abcdefgh", size):
            n = sum(set(songs) <= s for s in held)
            if n >= max(5, 0.1 * len(held)):
                expected = 1.0
                for s in songs:
                    expected *= sum(s in h for h in held) / len(held)
                want[songs] = ([s.upper() for s in songs], n, round(n / len(held) / expected, 9))
    assert got == want and want
    assert song_sets.frequent_song_sets(table.where("false")).count() == 0


def test_changed_keys_compare_bags_exactly(spark):
    before = [("a", 1), ("a", 1), ("b", 1), ("c", None), ("d", 1), (None, 2), ("e", 1), ("e", 2)]
    after = [("a", 1), ("b", 1), ("c", None), ("f", 5), (None, 2), ("e", 2), ("e", 3)]
    tables = [spark.createDataFrame(rows, "k string, v int") for rows in (before, after)]
    got = {tuple(r) for r in changes.changed_keys(*tables, F.col("k")).collect()}
    assert got == {("a", "changed", 2, 1), ("d", "removed", 1, 0), ("f", "added", 0, 1), ("e", "changed", 2, 2)}


def test_changed_groups_compare_like_changed_keys(spark):
    same = [("same", "x", None, 0.0), ("same", "x", None, 0.0), ("same", None, "x", float("nan")), (None, None, None, None)]
    before = [*same, ("moved", "x", None, 1.0), ("cut", "xy", "z", 1.0), ("repeats", "x", "x", 1.0), ("repeats", "x", "x", 1.0),
              ("repeats", "y", "y", 1.0), ("case", "X", "x", 1.0), ("gone", "x", "x", 1.0), ("fewer", "x", "x", 1.0), ("fewer", "x", "x", 1.0)]
    after = [*same[::-1], ("moved", None, "x", 1.0), ("cut", "x", "yz", 1.0), ("repeats", "x", "x", 1.0), ("repeats", "y", "y", 1.0),
             ("repeats", "y", "y", 1.0), ("case", "x", "x", 1.0), ("new", "x", "x", 1.0), ("fewer", "x", "x", 1.0)]
    after[3] = ("same", "x", None, -0.0)
    tables = [spark.createDataFrame(rows, "k string, a string, b string, v double") for rows in (before, after)]
    got, want = ({tuple(r) for r in find(*tables, F.col("k")).collect()} for find in (changes.changed_groups, changes.changed_keys))
    assert got == want == {("moved", "changed", 1, 1), ("cut", "changed", 1, 1), ("repeats", "changed", 3, 3), ("case", "changed", 1, 1),
                           ("gone", "removed", 1, 0), ("new", "added", 0, 1), ("fewer", "changed", 2, 1)}


def test_star_changes_do_not_shuffle_whole_songplays(spark, capsys):
    """A play can match very many catalog records, so its songplays may be far more than the log's rows."""
    row = "timestamp '2024-01-01 10:00:00' sp_start_time, 1 sp_user_id, 'free' sp_level, 'S' sp_song_id, 'here' sp_location"
    before, after = ({"songplays": spark.range(n).selectExpr(*row.split(", "))} for n in (2, 3))
    found = changes.star_changes(before, after)
    assert [tuple(r) for r in found.collect()] == [("songplays", "2024-01-01", "changed", 2, 3)]
    capsys.readouterr()
    found.explain()
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert keys and not any("sp_" in k for k in keys)


def test_star_changes_against_plain_bags(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {(r.table_name, r.key_value): (r.change, r.rows_before, r.rows_after) for r in changes.star_changes_job(spark, folder).collect()}
    from playmart.operators.star import star_tables
    from playmart.sources.tables import listen_log, song_catalog
    log, catalog = listen_log(spark, folder), song_catalog(spark, folder)
    old = star_tables(log.where("NOT regexp_extract(log_file, '[^/]*$', 0) >= '2024-02-01'"), catalog.where("song_file NOT LIKE 'song_data/Z/%'"), with_ids=False)
    new = star_tables(log, catalog, with_ids=False)
    keys = {"songplays": 0, "users": 0, "songs": 0, "artists": 0, "time": 0}
    want = {}
    for name in keys:
        bags = {}
        for side, tables in enumerate((old, new)):
            for r in tables[name].collect():
                value = r[0]
                key = value.strftime("%Y-%m-%d") if name == "songplays" else str(value)
                bags.setdefault(key, (Counter(), Counter()))[side][tuple(r)] += 1
        for key, (a, b) in bags.items():
            if a != b:
                n, m = a.total(), b.total()
                want[name, key] = ("added" if not n else "removed" if not m else "changed", n, m)
    assert got == want and want
