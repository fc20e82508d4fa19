"""Each query against its equivalent SQL run by DuckDB over the same Parquet tables."""

import importlib
import math

import duckdb
import pytest

SOURCES = ["listen_log", "song_catalog", "subscriber_log"]

# (module, job, equivalent SQL constant, rows compared in order)
CASES = [
    ("star_queries", "top_songs_job", "TOP_SONGS_SQL", True),
    ("star_queries", "top_users_job", "TOP_USERS_SQL", True),
    ("star_queries", "top_user_ids_job", "TOP_USER_IDS_SQL", False),
    ("star_queries", "top_sessions_job", "TOP_SESSIONS_SQL", True),
    ("star_queries", "user_plays_by_level_job", "USER_PLAYS_BY_LEVEL_SQL", False),
    ("star_queries", "session_time_parts_job", "SESSION_TIME_PARTS_SQL", False),
    ("star_queries", "top_artists_job", "TOP_ARTISTS_SQL", True),
    ("star_queries", "plays_by_release_decade_job", "PLAYS_BY_RELEASE_DECADE_SQL", False),
    ("star_queries", "layout_replicated_job", "LAYOUT_REPLICATED_SQL", False),
    ("star_jobs", "dim_users_job", "DIM_USERS_SQL", False),
    ("star_jobs", "dim_songs_job", "DIM_SONGS_SQL", False),
    ("star_jobs", "dim_artists_job", "DIM_ARTISTS_SQL", False),
    ("star_jobs", "dim_time_job", "DIM_TIME_SQL", False),
    ("star_jobs", "enforce_columns_job", "ENFORCE_COLUMNS_SQL", False),
    ("star_jobs", "audit_primary_keys_job", "AUDIT_PRIMARY_KEYS_SQL", False),
    ("star_jobs", "audit_foreign_keys_job", "AUDIT_FOREIGN_KEYS_SQL", False),
    ("warehouse", "reset_warehouse_job", "RESET_WAREHOUSE_SQL", False),
    ("warehouse", "rebuild_star_job", "STAR_COUNTS_SQL", False),
    ("warehouse", "write_star_layout_job", "STAR_COUNTS_SQL", False),
    ("warehouse", "table_counts_job", "TABLE_COUNTS_SQL", False),
    ("warehouse", "export_songplays_by_month_job", "EXPORT_SONGPLAYS_BY_MONTH_SQL", False),
    ("warehouse", "deduplicate_staging_events_job", "DEDUPLICATE_STAGING_EVENTS_SQL", False),
    ("merges", "merge_users_dimension_job", "MERGE_USERS_DIMENSION_SQL", False),
    ("merges", "merge_songs_dimension_job", "MERGE_SONGS_DIMENSION_SQL", False),
    ("sequences", "sessionize_by_inactivity_job", "SESSIONIZE_BY_INACTIVITY_SQL", False),
    ("sequences", "user_level_history_job", "USER_LEVEL_HISTORY_SQL", False),
    ("sequences", "page_transition_counts_job", "PAGE_TRANSITION_COUNTS_SQL", False),
    ("sequences", "song_transition_counts_job", "SONG_TRANSITION_COUNTS_SQL", False),
    ("sequences", "session_gap_histogram_job", "SESSION_GAP_HISTOGRAM_SQL", False),
    ("catalog", "artist_name_variants_job", "ARTIST_NAME_VARIANTS_SQL", False),
    ("catalog", "duplicate_catalog_records_job", "DUPLICATE_CATALOG_RECORDS_SQL", False),
    ("catalog", "catalog_quality_report_job", "CATALOG_QUALITY_REPORT_SQL", False),
    ("catalog", "unmatched_plays_job", "UNMATCHED_PLAYS_SQL", False),
    ("catalog", "ambiguous_play_matches_job", "AMBIGUOUS_PLAY_MATCHES_SQL", False),
    ("catalog", "normalized_song_match_job", "NORMALIZED_SONG_MATCH_SQL", False),
    ("catalog", "play_length_vs_duration_job", "PLAY_LENGTH_VS_DURATION_SQL", False),
    ("bursts", "plays_during_error_bursts_job", "PLAYS_DURING_ERROR_BURSTS_SQL", False),
    ("payouts", "artist_payouts_job", "ARTIST_PAYOUTS_SQL", False),
    ("subscriptions", "churn_warning_signs_job", "CHURN_WARNING_SIGNS_SQL", False),
    ("subscriptions", "subscription_survival_job", "SUBSCRIPTION_SURVIVAL_SQL", False),
] + [
    ("activity", f"{name}_job", f"{name.upper()}_SQL", False)
    for name in [
        "daily_active_users", "plays_per_hour", "plays_by_weekday", "error_rate_by_page", "logged_out_activity",
        "plays_by_state", "top_songs_by_state", "user_agent_families", "user_listening_time", "session_summary",
        "sessions_crossing_midnight", "new_users_per_day", "late_log_records", "duplicate_log_records",
        "favorite_artist_per_user", "repeat_listens", "monthly_artist_rank", "retention_by_registration_week",
        "paid_conversions", "peak_concurrent_sessions", "late_play_report", "plays_cube",
    ]
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("module,job,sql,ordered", CASES, ids=[c[1] for c in CASES])
def test_query_matches_equivalent_sql(spark, data_dir, module, job, sql, ordered):
    folder = f"{data_dir}/sf0.01"
    mod = importlib.import_module(f"playmart.plans.{module}")
    got = [tuple(_norm(x) for x in r) for r in getattr(mod, job)(spark, folder).collect()]
    con = duckdb.connect()
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    want = [tuple(_norm(x) for x in r) for r in con.execute(getattr(mod, sql)).fetchall()]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert got == want
