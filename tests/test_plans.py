"""Physical plans: no Cartesian or nested-loop joins, no row-at-a-time Python, filters pushed to the scan."""

import pytest

from playmart.plans import activity, approx, catalog, graph, sequences, star_jobs, star_queries

QUERIES = [
    star_queries.top_songs_job, star_queries.top_users_job, star_queries.top_user_ids_job,
    star_queries.top_sessions_job, star_queries.top_artists_job, star_queries.plays_by_release_decade_job,
    star_jobs.enforce_columns_job, star_jobs.audit_foreign_keys_job,
    activity.daily_active_users_job, activity.paid_conversions_job, activity.monthly_artist_rank_job,
    activity.retention_by_registration_week_job, activity.favorite_artist_per_user_job,
    sequences.sessionize_by_inactivity_job, sequences.user_level_history_job, sequences.page_transition_counts_job,
    catalog.catalog_quality_report_job, catalog.ambiguous_play_matches_job, catalog.normalized_song_match_job,
    approx.approx_top_songs_job, graph.similar_songs_job,
]
PYTHON_ALLOWED = {"normalized_song_match_job"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad
    if job.__name__ not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan


def test_play_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(star_queries.top_songs_job(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "listen_log" in line]
    assert scans and all("EqualTo(page,NextSong)" in line for line in scans)
    assert all("log_file" not in line.split("ReadSchema")[-1] for line in scans)
