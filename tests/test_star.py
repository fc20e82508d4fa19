"""Star transforms and star queries on small hand-made inputs with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playmart.operators.quality import audit_primary_key
from playmart.operators.star import (
    dim_artists, dim_songs, dim_time, dim_users, fact_songplays, matched_play_times, songplay_counts, songplay_rows,
)
from playmart.plans import star_queries as sq
from tests.fixtures import staging_events, staging_songs


@pytest.fixture(scope="module")
def star(spark):
    ev, so = staging_events(spark), staging_songs(spark)
    fact = fact_songplays(ev, so).cache()
    return ev, so, fact, dim_users(ev), dim_songs(so), dim_artists(so)


def test_fact_pairs_plays_with_every_matching_record(star):
    ev, so, fact, *_ = star
    assert fact.count() == 6
    ids = [r[0] for r in fact.select("sp_songplay_id").collect()]
    assert len(set(ids)) == 6 and min(ids) >= 0
    exact = sorted(r[0] for r in fact_songplays(ev, so, consecutive_ids=True).select("sp_songplay_id").collect())
    assert exact == list(range(6))


def test_users_keep_one_row_per_level(star):
    _, _, _, users, _, _ = star
    got = sorted((r.u_user_id, r.u_level) for r in users.collect())
    assert got == [(7, "free"), (8, "free"), (49, "free"), (49, "paid")]


def test_songs_and_artists(star):
    _, _, _, _, songs, artists = star
    assert sorted(r.s_song_id for r in songs.collect()) == ["S1", "S2", "S3"]
    assert sorted(r.a_artist_id for r in artists.collect()) == ["A1", "A1", "A2", "A3"]


def test_time_truncates_and_counts_sunday_as_zero(spark, star):
    ev, so, *_ = star
    rows = dim_time(matched_play_times(ev, so)).orderBy("t_start_time").collect()
    got = [(r.t_start_time, r.t_week, r.t_weekday) for r in rows]
    assert got == [
        (dt.datetime(2018, 11, 4, 23, 59, 59), 44, 0),
        (dt.datetime(2018, 11, 5, 0, 0, 0), 45, 1),
        (dt.datetime(2018, 12, 31, 0, 0, 0), 1, 1),
    ]


def test_top_songs_order_and_fan_out(star):
    _, _, fact, _, songs, artists = star
    got = [tuple(r) for r in sq.top_songs(fact, songs, artists).collect()]
    assert got == [("Dawn", "Cy", 3), ("Dawn", "Ana", 2), ("Dawn", "Ana feat. Bo", 2), ("Dusk", "Ana", 1),
                   ("Dusk", "Ana feat. Bo", 1)]


def test_weighted_fact_gives_same_answers(star):
    ev, so, fact, users, songs, artists = star
    weighted = songplay_counts(ev, so, ["sp_song_id", "sp_artist_id"])
    assert sq.top_songs(weighted, songs, artists).collect() == sq.top_songs(fact, songs, artists).collect()


def test_top_users_join_on_level(star):
    _, _, fact, users, _, _ = star
    got = [tuple(r) for r in sq.top_users(fact, users).collect()]
    assert got == [("Ari Lane", 49, 3), ("Kit Moss", 7, 3)]


def test_top_user_ids_returns_all_ties(star):
    _, _, fact, users, _, _ = star
    assert sorted(r.top_user for r in sq.top_user_ids(fact, users).collect()) == [7, 49]


def test_top_sessions_split_at_midnight(star):
    _, _, fact, users, songs, _ = star
    got = [tuple(r) for r in sq.top_sessions(fact, users, songs, 49).collect()]
    assert got == [("Ari Lane", 139, "2018-11-4", 2), ("Ari Lane", 139, "2018-11-5", 1)]


def test_user_plays_by_level(star):
    _, _, fact, *_ = star
    got = sorted(tuple(r) for r in sq.user_plays_by_level(fact, 49).collect())
    assert got == [(49, "free", 2), (49, "paid", 1)]


def test_session_time_parts(star):
    _, _, fact, *_ = star
    rows = sq.session_time_parts(fact, 139).orderBy("date").collect()
    assert [(r.date, r.week, r.weekday) for r in rows] == [
        (dt.datetime(2018, 11, 4, 23, 59, 59), 44, 0), (dt.datetime(2018, 11, 5, 0, 0, 0), 45, 1)]


def test_primary_key_audit_reports_repeats(star):
    _, _, _, users, _, artists = star
    assert [tuple(r) for r in audit_primary_key(users, "users", "u_user_id").collect()] == [("users", "49", 2)]
    assert [tuple(r) for r in audit_primary_key(artists, "artists", "a_artist_id").collect()] == [
        ("artists", "A1", 2)]


def test_results_do_not_depend_on_time_zone_or_partitions(spark, star):
    ev, so, *_ = star
    base = sorted(map(tuple, songplay_rows(ev, so).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = sorted(map(tuple, songplay_rows(ev.repartition(5), so.repartition(3)).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == base


def test_non_numeric_user_id_fails_the_users_build(spark):
    bad = ['{"page":"NextSong","userId":"","firstName":"A","lastName":"B","level":"free","sessionId":1,"ts":1}']
    with pytest.raises(Exception):
        dim_users(staging_events(spark, bad)).collect()


def test_weighted_counts_sum_to_fact_rows(star):
    ev, so, fact, *_ = star
    total = songplay_counts(ev, so, []).agg(F.sum("n")).first()[0]
    assert total == fact.count()
