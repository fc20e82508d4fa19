"""Graph reports against plain-Python versions on the smallest tables."""

import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from playmart.plans import graph


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def _plays(folder):
    con = duckdb.connect()
    return con.execute(f"""
        SELECT DISTINCT * FROM '{folder}/listen_log.parquet'
        WHERE page = 'NextSong' AND artist IS NOT NULL AND userId IS NOT NULL AND userId <> ''""").df()


def test_similar_songs_matches_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listen_log AS SELECT * FROM '{folder}/listen_log.parquet'")
    norm = lambda rows: sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows)
    assert norm(graph.similar_songs_job(spark, folder).collect()) == norm(con.execute(graph.SIMILAR_SONGS_SQL).fetchall())


def test_pagerank_matches_power_iteration(spark, folder):
    plays = _plays(folder)
    weights = defaultdict(float)
    for _, g in plays.sort_values(["ts", "itemInSession"]).groupby(["userId", "sessionId"]):
        arts = list(g["artist"])
        for a, b in zip(arts, arts[1:]):
            if a != b:
                weights[(a, b)] += 1
    names = sorted(set(plays["artist"]))
    idx = {a: i for i, a in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    for (a, _), w in weights.items():
        out[idx[a]] += w
    pr = np.full(n, 1.0 / n)
    for _ in range(3000):
        new = np.full(n, 0.15 / n) + 0.85 * pr[out == 0].sum() / n
        for (a, b), w in weights.items():
            new[idx[b]] += 0.85 * pr[idx[a]] * w / out[idx[a]]
        done = np.abs(new - pr).max() < 1e-16
        pr = new
        if done:
            break
    got = {r.artist: r.rank for r in graph.artist_pagerank_job(spark, folder).collect()}
    assert set(got) == set(names)
    assert max(abs(got[a] - pr[idx[a]]) / pr[idx[a]] for a in names) < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_communities_match_union_find(spark, folder):
    plays = _plays(folder)
    sessions = defaultdict(set)
    for r in plays.itertuples():
        sessions[(r.userId, r.sessionId)].add(r.artist)
    shared = defaultdict(int)
    for arts in sessions.values():
        arts = sorted(arts)
        for i, a in enumerate(arts):
            for b in arts[i + 1:]:
                shared[(a, b)] += 1
    parent = {a: a for a in set(plays["artist"])}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), c in shared.items():
        if c >= 3:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    want = {a: min(m, key=lambda s: s.encode()) for m in members.values() for a in m}
    got = {r.artist: r.community for r in graph.artist_communities_job(spark, folder).collect()}
    assert got == want


def test_pairs_of_items_travel_as_numbers_in_the_order_of_their_names(spark):
    plays = spark.createDataFrame([("1", 1, "b"), ("1", 1, "a"), ("1", 2, "é"), ("1", 2, "a"), ("1", 1, "a"), ("2", 2, "Z")],
                                  "userId string, sessionId int, artist string")
    known, items = graph.number_items(plays, ["artist"], 1)
    assert [(r.artist, r.n) for r in known.sort("item").collect()] == [("Z", 1), ("a", 2), ("b", 1), ("é", 1)]
    pairs = graph.co_session_counts(items, 1)
    assert dict(pairs.dtypes) == {"a": "bigint", "b": "bigint", "co": "bigint"}
    assert {tuple(r) for r in pairs.collect()} == {(1, 2, 1), (1, 3, 1)}


def test_pairs_of_items_are_formed_after_the_shuffle(spark, capsys):
    items = spark.createDataFrame([("1", i, 2) for i in range(5)] + [("2", i, 2) for i in range(5)], "session string, item long, n long")
    pairs = graph.co_session_counts(items, 2)
    assert {tuple(r) for r in pairs.collect()} == {(a, b, 2) for b in range(5) for a in range(b)}
    pairs.explain()
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert keys and all(k.count("#") == 1 for k in keys)


def test_transitions_ignore_repeated_rows_without_reading_whole_rows(spark):
    rows = [("1", 1, t, t, a, "NextSong", "browser") for t, a in [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, "b"), (4, "a"), (5, "b")]]
    plays = spark.createDataFrame(rows, "userId string, sessionId int, ts long, itemInSession long, artist string, page string, "
                                        "userAgent string").repartition(2)
    found = graph.artist_transitions(plays)
    assert {tuple(r) for r in found.collect()} == {("a", "b", 2.0), ("b", "a", 1.0)}
    assert "userAgent" not in found._jdf.queryExecution().optimizedPlan().toString().split("Repartition")[0]
