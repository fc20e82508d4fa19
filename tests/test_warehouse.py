"""Warehouse behaviour: reset, appends, validated replacement, reruns, merges and layout plans."""

import pytest
from pyspark.sql import functions as F

from playmart.operators.merge import merge_users, user_candidates
from playmart.operators.quality import constraint_report
from playmart.operators.star import star_tables
from playmart.plans import warehouse as w
from playmart.specs import ALL_TABLES, ARTISTS, SONGS
from playmart.sources.events import read_path_map
from playmart.sources.tables import listen_log, listen_log_lines, log_json_paths, song_file_texts
from tests.fixtures import EVENT_LINES, staging_events, staging_songs


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_reset_leaves_seven_empty_tables_with_declared_columns(spark):
    wh = w.Warehouse.fresh(spark, "t_reset")
    wh.append(ARTISTS, staging_songs(spark).select(
        F.col("artist_id").alias("a_artist_id"), F.col("artist_name").alias("a_name"),
        F.col("artist_location").alias("a_location"), F.col("artist_latitude").alias("a_latitude"),
        F.col("artist_longitude").alias("a_longitude")).where("a_artist_id is not null"))
    for _ in range(2):
        counts = _counts(w.reset_warehouse(wh))
        assert counts == {t.name: 0 for t in ALL_TABLES}
    for spec in ALL_TABLES:
        assert wh.table(spec.name).schema.simpleString() == spec.schema.simpleString()


def test_a_second_etl_run_builds_from_all_staged_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wh = w.Warehouse.fresh(spark, "t_etl")
    wh.reset()
    args = (listen_log_lines(spark, folder), song_file_texts(spark, folder),
            read_path_map(log_json_paths(spark, folder)))
    first = _counts(w.run_etl(wh, *args))
    second = _counts(w.run_etl(wh, *args))
    assert second == {k: (5 if k == "songplays" else 2) * v for k, v in first.items()}
    ids = wh.table("songplays").select("sp_songplay_id")
    assert ids.distinct().count() == ids.count()


def test_rebuild_keeps_staging_and_refuses_bad_tables(spark):
    wh = w.Warehouse.fresh(spark, "t_rebuild")
    wh.reset()
    wh.append(w.STAGING_EVENTS, staging_events(spark))
    wh.append(w.STAGING_SONGS, staging_songs(spark))
    assert _counts(w.rebuild_star(wh)) == _counts(w.rebuild_star(wh))
    assert wh.table("staging_events").count() == 8
    before = sorted(map(tuple, wh.table("songs").collect()))
    bad = wh.table("songs").withColumn("s_title", F.lit(None).cast("string"))
    with pytest.raises(Exception):
        wh.replace(SONGS, bad)
    assert sorted(map(tuple, wh.table("songs").collect())) == before


def test_append_refuses_overlong_ids(spark):
    wh = w.Warehouse.fresh(spark, "t_limits")
    rows = staging_songs(spark).select(
        F.lit("A" * 23).alias("a_artist_id"), F.lit("x").alias("a_name"), F.lit(None).cast("string").alias("a_location"),
        F.lit(None).cast("double").alias("a_latitude"), F.lit(None).cast("double").alias("a_longitude"))
    report = {(r.column_name, r.rule): r.violations for r in constraint_report(rows, ARTISTS).collect()}
    assert report[("a_artist_id", "max_bytes")] == 6
    with pytest.raises(Exception):
        wh.append(ARTISTS, rows)
    assert wh.table("artists").count() == 0


def test_user_merge_is_order_independent_and_idempotent(spark, data_dir):
    log = listen_log(spark, f"{data_dir}/sf0.001")
    cand = user_candidates(log)
    a, b = cand.where(F.col("user_id") % 2 == 0), cand.where(F.col("user_id") % 2 == 1)
    halves = [cand.where(F.col("updated_at") < F.lit("2024-01-10").cast("timestamp_ntz")),
              cand.where(F.col("updated_at") >= F.lit("2024-01-10").cast("timestamp_ntz"))]
    once = sorted(map(tuple, merge_users(None, cand).collect()))
    forward = merge_users(merge_users(None, halves[0]), halves[1])
    backward = merge_users(merge_users(merge_users(None, halves[1]), halves[0]), halves[1])
    assert sorted(map(tuple, forward.collect())) == once
    assert sorted(map(tuple, backward.collect())) == once
    assert a.count() + b.count() == cand.count()


def test_bucketed_layout_joins_on_artist_id_without_exchange(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wh = w.Warehouse.fresh(spark, "t_layout")
    tables = star_tables(listen_log(spark, folder), spark.read.parquet(f"{folder}/song_catalog.parquet"), with_ids=False)
    counts = _counts(w.write_star_layout(wh, tables))
    assert set(counts) == {"songplays", "users", "songs", "artists", "time"}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact, art = wh.table("songplays"), wh.table("artists")
        plan = fact.join(art, fact.sp_artist_id == art.a_artist_id)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


# Inputs made up for the test; each must make one star table's write fail and leave it empty.
REJECTED = [
    ("songplays", [], ['{"page":"NextSong","firstName":"A","lastName":"B","level":"free","sessionId":1,'
                       '"ts":1541375999999,"song":"Dawn","artist":"Ana"}']),
    ("songplays", [], ['{"page":"NextSong","userId":"5","firstName":"A","lastName":"B","level":"free","sessionId":1,'
                       '"ts":1541375999999,"song":"Lost","artist":"Di"}']),
    ("songs", ['{"song_id":"S9","artist_name":"Eve","title":"Noon"}'], []),
    ("users", [], ['{"page":"NextSong","userId":"5","firstName":"A","lastName":"B","level":"nine-byte","sessionId":1,'
                   '"ts":1541375999999,"song":"Dawn","artist":"Ana"}']),
]


@pytest.mark.parametrize("table,extra_songs,events", REJECTED, ids=[f"{t}-{i}" for i, (t, _, _) in enumerate(REJECTED)])
def test_constraint_violations_stop_the_write(spark, table, extra_songs, events):
    from playmart.operators.star import dim_songs, dim_users, fact_songplays
    from playmart.specs import SONGPLAYS, USERS
    from tests.fixtures import CATALOG_LINES

    wh = w.Warehouse.fresh(spark, "t_reject")
    ev = staging_events(spark, events or ['{"page":"Home","level":"free","sessionId":1,"ts":1}'])
    so = staging_songs(spark, CATALOG_LINES + extra_songs)
    build = {"songplays": (SONGPLAYS, lambda: fact_songplays(ev, so)), "songs": (SONGS, lambda: dim_songs(so)),
             "users": (USERS, lambda: dim_users(ev))}
    spec, rows = build[table]
    with pytest.raises(Exception):
        wh.append(spec, rows())
    assert wh.table(table).count() == 0


def test_erasing_a_listener_leaves_no_file_with_their_rows(spark):
    wh = w.Warehouse.fresh(spark, "t_erase")
    odd = ['{"page":"Home","userId":"49 ","level":"free"}', '{"page":"Home","userId":"x","level":"free"}']  # made up
    wh.append(w.STAGING_EVENTS, staging_events(spark, EVENT_LINES + odd))
    wh.append(w.STAGING_SONGS, staging_songs(spark))
    before = _counts(w.fill_star(wh, wh.append))
    others = sorted(map(tuple, wh.table("songplays").where("sp_user_id <> 49").collect()))
    erased = {r.table_name: (r.removed_rows, r.remaining_rows) for r in w.erase_listener(wh, 49).collect()}
    lost = {"staging_events": 2, "songplays": 3, "users": 2, "time": 1}
    assert erased == {name: (lost.get(name, 0), n - lost.get(name, 0)) for name, n in before.items()}
    assert sorted(map(tuple, wh.table("songplays").collect())) == others
    files = spark.read.option("recursiveFileLookup", "true").schema("userId string, sp_user_id int, u_user_id int")
    stored = files.parquet(*[f"{wh.location}/{name}" for name in ("staging_events", "songplays", "users")])
    assert stored.where("userId = '49' or sp_user_id = 49 or u_user_id = 49").count() == 0
    assert {r.removed_rows for r in w.erase_listener(wh, 49).collect()} == {0}


def test_buckets_follow_the_data(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"

    def files(wh, name):
        return len(wh.table(name).inputFiles())

    small = w.Warehouse.fresh(spark, "t_small")
    small.reset()
    small.append(w.STAGING_EVENTS, listen_log(spark, folder))
    small.append(w.STAGING_SONGS, spark.read.parquet(f"{folder}/song_catalog.parquet"))
    w.fill_star(small, small.append)
    assert [files(small, name) for name in ("songplays", "songs", "artists")] == [1, 1, 1]
    monkeypatch.setattr(w, "ROWS_PER_BUCKET", 500)
    w.rebuild_star(small)
    assert files(small, "songs") == 1  # filled tables keep their number
    large = w.Warehouse.fresh(spark, "t_large")
    large.append(w.STAGING_EVENTS, small.table("staging_events"))
    large.append(w.STAGING_SONGS, small.table("staging_songs"))
    w.fill_star(large, large.append)
    assert large._described("songs", "Num Buckets") == str(-(-large.table("staging_events").count() // 500))
    assert _counts(large.counts(["songplays", "songs", "artists"])) == _counts(small.counts(["songplays", "songs", "artists"]))


def test_stored_tables_are_audited_for_repeated_keys(spark):
    from playmart.plans.star_jobs import audit_primary_keys

    wh = w.Warehouse.fresh(spark, "t_audit")
    wh.append(w.STAGING_EVENTS, staging_events(spark))
    wh.append(w.STAGING_SONGS, staging_songs(spark))
    w.fill_star(wh, wh.append)
    wh.append(w.TIME, wh.table("time").limit(1))
    found = {(r.table_name, r.key_value, r.row_count) for r in audit_primary_keys({t.name: wh.table(t.name) for t in w.STAR_TABLES}).collect()}
    assert sorted(t for t, _, _ in found) == ["artists", "time", "users"] and all(n == 2 for _, _, n in found)


def test_previews_show_rows_of_their_table(spark, data_dir):
    from playmart.operators.star import star_tables as build

    folder = f"{data_dir}/sf0.001"
    log, songs = listen_log(spark, folder).drop("log_file"), spark.read.parquet(f"{folder}/song_catalog.parquet").drop("song_file")
    shown = {}
    for r in w.table_preview_job(spark, folder).collect():
        shown.setdefault(r.table_name, []).append(r.row)
    tables = {"staging_events": log, "staging_songs": songs, **build(log, songs, with_ids=False)}
    assert shown.keys() == tables.keys()
    for name, table in tables.items():
        rows = {r[0] for r in table.select(F.to_json(F.struct("*"))).collect()}
        assert len(shown[name]) == min(10, table.count()) and rows.issuperset(shown[name])


def test_every_line_is_accounted_for(spark, data_dir):
    from playmart.plans.reconcile import reconcile_load_job

    folder = f"{data_dir}/sf0.001"
    found = reconcile_load_job(spark, folder).collect()
    lines = spark.read.parquet(f"{folder}/listen_log_lines.parquet")
    assert {r.log_file: r.lines for r in found} == {r[0]: r[1] for r in lines.groupBy("log_file").count().collect()}
    assert all(r.lines == r.staged + r.rejected and r.matched_plays <= r.plays <= r.staged for r in found)
    loaded = _counts(w.run_etl_job(spark, folder))
    assert sum(r.staged for r in found) == loaded["staging_events"]
    assert sum(r.songplays_rows for r in found) == loaded["songplays"] > 0


def test_removing_repeats_again_changes_nothing(spark):
    wh = w.Warehouse.fresh(spark, "repeats")
    wh.swap("events", spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, "a"), (2, "a")], "n int, page string"))
    for _ in range(2):
        left = w.deduplicate_table(wh, "events").collect()
        assert sorted(map(tuple, left), key=str) == [(1, "a"), (1, None), (2, "a")]
