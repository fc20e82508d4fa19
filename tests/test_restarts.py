"""Restarted loads and streams: no lost or doubled rows."""

import datetime as dt
import os
import random
import tempfile
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playmart.plans import ingest
from playmart.sources.events import read_path_map, stage_log_lines
from playmart.sources.tables import listen_log, listen_log_lines, log_json_paths
from playmart.streaming import jobs

DELAY = 4 * 86_400_000


def _land(df, folder, files, t0):
    """Write each listed daily file as its own Parquet file, modification times rising in name order."""
    for i, name in enumerate(files):
        path = os.path.join(folder, f"f{t0 + i:06d}")
        df.where(F.col("log_file") == name).coalesce(1).write.parquet(path)
        stamp = time.time() - 10_000 + 10 * (t0 + i)
        for part in os.listdir(path):
            if part.endswith(".parquet"):
                os.utime(os.path.join(path, part), (stamp, stamp))


@pytest.fixture(scope="module")
def log(spark, data_dir):
    log = listen_log(spark, f"{data_dir}/sf0.001").cache()
    yield log
    log.unpersist()


def _files(df):
    return sorted(r.log_file for r in df.select("log_file").distinct().collect())


def test_plays_per_minute_survive_restarts(spark, log):
    rows = [(r.log_file, r.ts, r.page) for r in log.select("log_file", "ts", "page").collect()]
    by_file = defaultdict(list)
    for f, ts, page in rows:
        by_file[f].append((ts, page))
    want, seen = Counter(), None
    for f in sorted(by_file):
        for ts, page in by_file[f]:
            if page == "NextSong" and (seen is None or ts >= seen - DELAY):
                want[ts - ts % 60_000] += 1
        top = max(ts for ts, _ in by_file[f])
        seen = top if seen is None else max(seen, top)
    landing, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    files = _files(log)
    half = len(files) // 2
    _land(log, landing, files[:half], 0)
    jobs.stream_plays_per_minute(spark, landing, work)
    _land(log, landing, files[half:], half)
    out = jobs.stream_plays_per_minute(spark, landing, work)
    epoch = dt.datetime(1970, 1, 1)
    got = {round((r.window_start - epoch).total_seconds() * 1000): r.play_count for r in out.collect()}
    assert got == dict(want)


def test_user_upserts_survive_restarts(spark, log):
    from playmart.operators.merge import merge_users, user_candidates

    landing, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    files = _files(log)
    third = len(files) // 3
    _land(log, landing, files[:third], 0)
    jobs.stream_user_level_upserts(spark, landing, work)
    _land(log, landing, files[third:], third)
    got = jobs.stream_user_level_upserts(spark, landing, work)
    want = merge_users(None, user_candidates(log))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_incremental_load_resumes_after_a_stop(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lines = listen_log_lines(spark, folder)
    path_map = read_path_map(log_json_paths(spark, folder))
    root = tempfile.mkdtemp(prefix="inc-")
    first = sorted(r.log_file for r in lines.select("log_file").distinct().collect())[:3]
    # A run that staged three files and stopped before recording them in the ledger.
    counts, parsed = ingest.stage_files(lines.where(F.col("log_file").isin(first)), path_map, root)
    parsed.unpersist()
    ledger = ingest.incremental_log_load(lines, path_map, root)
    ingest.incremental_log_load(lines, path_map, root)
    staged = ingest.staged_rows(spark, root)
    want, rejected = stage_log_lines(lines, path_map, keep_file=True)
    cols = [c for c in want.columns if c != "event_key"]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, staged.select(*cols).collect()), key=key) == \
        sorted(map(tuple, want.select(*cols).collect()), key=key)
    per_file = {r.log_file: (r.staged_rows, r.rejected_rows) for r in ledger.collect()}
    assert sum(s for s, _ in per_file.values()) == want.count()
    assert sum(r for _, r in per_file.values()) == rejected.count()


def test_session_windows_survive_restarts(spark, log):
    rows = [(r.log_file, r.userId, r.ts) for r in log.select("log_file", "userId", "ts").collect()]
    by_file = defaultdict(list)
    for f, u, ts in rows:
        by_file[f].append((u, ts))
    kept, seen = defaultdict(list), None
    for f in sorted(by_file):
        for u, ts in by_file[f]:
            if (seen is None or ts >= seen - DELAY) and u not in (None, ""):
                kept[u].append(ts)
        top = max(ts for _, ts in by_file[f])
        seen = top if seen is None else max(seen, top)
    want = set()
    for u, ts in kept.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if t - last > 1_800_000:
                want.add((u, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        want.add((u, start, last, n))
    landing, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    files = _files(log)
    cut = len(files) // 2
    _land(log, landing, files[:cut], 0)
    jobs.stream_session_windows(spark, landing, work)
    _land(log, landing, files[cut:], cut)
    out = jobs.stream_session_windows(spark, landing, work)
    epoch = dt.datetime(1970, 1, 1)
    ms = lambda t: round((t - epoch).total_seconds() * 1000)
    got = {(r.user_id, ms(r.session_start), ms(r.session_end), r.events) for r in out.collect()}
    assert got == want


def test_fact_stream_survives_restarts(spark, log, data_dir):
    from playmart.operators.star import songplay_rows
    from playmart.sources.tables import song_catalog

    catalog = song_catalog(spark, f"{data_dir}/sf0.001")
    landing, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    files = _files(log)
    cut = len(files) // 2
    _land(log, landing, files[:cut], 0)
    jobs.stream_songplays_append(spark, landing, catalog, work)
    _land(log, landing, files[cut:], cut)
    out = jobs.stream_songplays_append(spark, landing, catalog, work)
    ids = [r[0] for r in out.select("sp_songplay_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) >= 0
    key = lambda r: tuple((x is None, str(x)) for x in r)
    want = songplay_rows(log, catalog)
    got = out.select(*want.columns)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_upgrades_with_adverts_survive_restarts(spark):
    hour, rng = 3_600_000, random.Random(2)
    pages = ["Roll Advert", "Submit Upgrade", "Home"]
    rows = [(rng.randrange(4), rng.randrange(60) * hour // 6, pages[rng.randrange(3)]) for _ in range(500)]
    rows += rows[:20] + [(9, 59 * hour // 6, "Submit Upgrade")]
    table = spark.createDataFrame([(f"{t // (2 * hour):03d}", u, t, p) for u, t, p in rows], "log_file string, userId long, ts long, page string")
    landing, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    files = _files(table)
    for first in (0, 2, 4):
        _land(table, landing, files[first:first + 2], first)
        out = jobs.advert_to_upgrade_stream(spark, landing, work).collect()
    adverts = {(u, t) for u, t, p in rows if p == pages[0]}
    epoch, want = dt.datetime(1970, 1, 1), set()
    for u, t in {(u, t) for u, t, p in rows if p == pages[1]}:
        heard = [a for v, a in adverts if v == u and t - hour <= a <= t]
        want.add((u, epoch + dt.timedelta(milliseconds=t), len(heard), epoch + dt.timedelta(milliseconds=max(heard)) if heard else None))
    assert len(out) == len(want) and {tuple(r) for r in out} == want
