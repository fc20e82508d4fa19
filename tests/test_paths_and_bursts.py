"""Page paths before cancelling and plays during error bursts, against plain versions."""

import random
from itertools import product

from playmart.plans import bursts, page_paths


def holds(path, wanted):
    rest = iter(path)
    return all(page in rest for page in wanted)


def test_page_paths_before_cancel(spark):
    rng = random.Random(5)
    sessions = [(rng.choices("abcd", k=rng.randrange(0, 7)), i % 3 == 0) for i in range(60)]
    log = []
    for i, (pages, left) in enumerate(sessions):
        visited = pages + ["Cancel", "Cancellation Confirmation"] * left or ["z"]
        log += [(i % 9, i, at, 1000 * at, page) for at, page in enumerate(visited)] * 2  # repeated records count once
    table = spark.createDataFrame(log, "userId long, sessionId long, itemInSession int, ts long, page string")
    got = {tuple(r.path): (r.leavers, round(r.leavers_share, 9), round(r.others_share, 9), r.lift and round(r.lift, 9))
           for r in page_paths.page_paths_before_cancel(table, 0.25).collect()}

    plain = [([p for i, p in enumerate(pages) if not i or pages[i - 1] != p], left) for pages, left in sessions]
    leavers, others = [p for p, left in plain if left], [p for p, left in plain if not left]
    want = {}
    for wanted in [*product("abcd", repeat=2), *product("abcd", repeat=3)]:
        n, m = (sum(holds(p, wanted) for p in side) for side in (leavers, others))
        if n >= 0.25 * len(leavers):
            a, b = n / len(leavers), m / len(others)
            want[wanted] = (n, round(a, 9), round(b, 9), round(a / b, 9) if b else None)
    assert got == want and want
    assert page_paths.page_paths_before_cancel(table.where("page <> 'Cancellation Confirmation'")).count() == 0
    assert page_paths.page_paths_before_cancel(table.where("false")).count() == 0


def test_page_paths_on_given_tables(spark, data_dir):
    found = page_paths.page_paths_before_cancel_job(spark, f"{data_dir}/sf0.001").collect()
    assert found and all(r.leavers_share >= 0.05 and 2 <= len(r.path) <= 3 for r in found)


def test_plays_that_reach_into_a_burst(spark):
    span = 600_000
    quiet = [("1", i, 0, i * span, "Home", 200, None) for i in range(100)]
    errors = [("2", 1, i, at * span + i, "Home", 404, None) for at in (20, 21, 50) for i in range(5)]
    plays = [("3", 2, 0, 20 * span - 1000, "NextSong", 200, 1500.0),  # starts before and runs through both spans
             ("3", 2, 1, 20 * span - 5000, "NextSong", 200, 1.0),  # ends before
             ("4", 2, 2, 22 * span - 1, "NextSong", 200, None), ("4", 2, 3, 22 * span, "NextSong", 200, 9.0),
             ("", 2, 4, 21 * span, "NextSong", 200, 9.0), (None, 2, 5, None, "NextSong", None, 9.0)]
    log = spark.createDataFrame((quiet + errors + plays) * 2, "userId string, sessionId int, itemInSession int, ts long, page string, status int, length double")
    got = {tuple(r) for r in bursts.plays_during_error_bursts(log, span).collect()}
    assert got == {(20 * span, 22 * span, 14, 10, 2, 2), (50 * span, 51 * span, 6, 5, 0, 0)}
    assert bursts.plays_during_error_bursts(log.where("false")).count() == 0
