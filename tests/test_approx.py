"""Approximate answers against exact brute-force values and their stated error bounds."""

import duckdb
import pytest

from playmart.plans import approx


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _con(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listen_log AS SELECT * FROM '{folder}/listen_log.parquet'")
    return con


def test_daily_listeners_within_five_percent(spark, folder):
    exact = dict(_con(folder).execute(
        "SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(DISTINCT userId) FROM listen_log "
        "WHERE userId IS NOT NULL AND userId <> '' GROUP BY 1").fetchall())
    got = {r.date: r.listeners for r in approx.approx_daily_listeners_job(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_session_quantiles_meet_rank_bounds(spark, folder):
    plays = [r[0] for r in _con(folder).execute(
        "SELECT count(*) FILTER (WHERE page = 'NextSong') FROM listen_log "
        "WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId, sessionId").fetchall()]
    n = len(plays)
    got = {r.quantile: r.plays for r in approx.approx_session_length_quantiles_job(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        assert v in plays
        assert sum(p < v for p in plays) / n <= q + 0.01
        assert sum(p > v for p in plays) / n <= 1 - q + 0.01


def test_heavy_hitters(spark, folder):
    con = _con(folder)
    total = con.execute("SELECT count(*) FROM listen_log WHERE page = 'NextSong'").fetchall()[0][0]
    counts = {(s, a): c for s, a, c in con.execute(
        "SELECT song, artist, count(*) FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2").fetchall()}
    got = {(r.song, r.artist): r.est_plays for r in approx.approx_top_songs_job(spark, folder).collect()}
    for key, c in counts.items():
        if c >= 0.01 * total:
            assert key in got
        if c < 0.005 * total:
            assert key not in got
    assert all(abs(est - counts[key]) <= 0.001 * total for key, est in got.items())
