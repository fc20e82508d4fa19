"""Bucketed neighbour rows and gap sessions against plain windows; consecutive ids without a global sort."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from playmart.operators.sequence import gap_sessions, neighbor_row
from playmart.plans.activity import duplicate_log_records


def _events(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        user = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None])
        rows.append((user, rnd.randrange(0, 20_000), rnd.choice(["x", "y"])))
    rows += [("hot", 500, "x")] * 5  # repeated rows share a time
    return spark.createDataFrame(rows, "u string, t long, v string")


def test_previous_and_next_match_plain_window(spark):
    df = _events(spark).dropDuplicates()
    w = Window.partitionBy("u").orderBy("t", "v")
    want = df.select("u", "t", "v", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"))
    got = neighbor_row(df, ["u"], ["t", "v"], F.floor(F.col("t") / 700), F.struct("v"), "_p")
    got = neighbor_row(got, ["u"], ["t", "v"], F.floor(F.col("t") / 700), F.struct("v"), "_n", "next")
    got = got.select("u", "t", "v", F.col("_p.v").alias("p"), F.col("_n.v").alias("n"))
    assert sorted(map(tuple, got.collect()), key=lambda r: (str(r[0]), r[1], r[2])) == \
        sorted(map(tuple, want.collect()), key=lambda r: (str(r[0]), r[1], r[2]))


def _sessions_brute_force(rows, gap):
    out = []
    by_user = {}
    for u, t, _ in rows:
        by_user.setdefault(u, []).append(t)
    for u, ts in by_user.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if t - last > gap:
                out.append((u, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        out.append((u, start, last, n))
    return sorted(out, key=lambda r: (str(r[0]), r[1]))


def test_gap_sessions_match_brute_force(spark):
    df = _events(spark)
    rows = [tuple(r) for r in df.collect()]
    for bucket in (50, 997, 100_000):
        got = gap_sessions(df.select("u", "t"), ["u"], "t", 120, bucket)
        got = sorted(map(tuple, got.collect()), key=lambda r: (str(r[0]), r[1]))
        assert got == _sessions_brute_force(rows, 120)


def test_whole_rows_meet_before_they_are_kept_in_memory(spark):
    """Reading a file keeps no table of its rows: nothing is aggregated before rows are shuffled by all columns."""
    rows = spark.createDataFrame([("a", 1, 0.0), ("a", 1, -0.0), (None, 1, float("nan")), (None, 1, float("nan")), ("b", None, None)],
                                 "log_file string, n int, x double")
    counted = duplicate_log_records(rows)
    assert {tuple(r) for r in counted.collect()} == {("a", 2, 1, 1), (None, 2, 1, 1), ("b", 1, 1, 0)}
    plan = counted._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan[plan.index("REPARTITION_BY_COL"):] and plan.count("REPARTITION_BY_COL") == 1
