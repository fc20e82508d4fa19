"""Cases with known answers: strict JSON, reloads that replace, keys over several loads, hot listeners."""

import json
import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from playmart.functions.text import state_of
from playmart.operators.partitioning import join_per_key
from playmart.plans import activity, ingest, warehouse
from playmart.session import LARGE_CLUSTER_CONF, new_folder
from playmart.sources.events import parse_log_lines, read_log_folder
from playmart.sources.songs import parse_song_files
from playmart.sources.tables import listen_log_lines, song_file_texts

DAY = "log_data/2024/01/2024-01-02-events.json"


def _lines(spark, texts, file=DAY):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)], "log_file string, line_no int, line string")


def test_only_one_whole_object_is_staged(spark):
    # Deliberately corrupted lines.
    texts = ['{"page":"Home"}', '{"page":"Home"}]', '{"page":"Home"}],[1]', '{"page":"Home"},{}', '{"registration":1e30}',
             '{"registration":1541.5}', '{"sessionId":"7"}']
    got = [r.reason for r in parse_log_lines(_lines(spark, texts)).orderBy("line_no").collect()]
    assert got == [None, "not_json", "not_json", "not_json", "wrong_type", None, "wrong_type"]


def test_types_of_nested_keys_do_not_matter(spark):
    bodies = ['{"title":"t","extra":{"year":"x"}}', '{"title":"t","year":"x"}', '{"title":"t","extra":[{"duration":"x"}],"year":3}']
    files = spark.createDataFrame(list(enumerate(bodies)), "song_file string, body string")
    assert [r.reason for r in parse_song_files(files).orderBy("song_file").collect()] == [None, "wrong_type", None]


def test_a_reload_replaces_all_earlier_rows_of_its_file(spark):
    root = tempfile.mkdtemp(prefix="reload-")
    good, bad = '{"page":"Home"}', '{"page":'
    other = _lines(spark, [good], "log_data/2024/01/2024-01-03-events.json")
    ingest.incremental_log_load(_lines(spark, [good, good, bad]).union(other), None, root)
    state = lambda: {r.log_file: (r.staged_rows, r.rejected_rows) for r in ingest.loaded_files(spark, root).collect()}
    held = lambda: (ingest.staged_rows(spark, root).where(F.col("log_file") == DAY).count(), ingest.rejected_rows(spark, root).count())
    assert (state()[DAY], held()) == ((2, 1), (2, 1))
    for texts, want in (([good], (1, 0)), ([bad], (0, 1)), ([], (0, 0))):
        assert ingest.reload_log_day(_lines(spark, texts), None, root, "2024-01-02").count() == want[0]
        assert (state()[DAY], held()) == (want, want)
    assert state()["log_data/2024/01/2024-01-03-events.json"] == (1, 0)


def test_event_keys_stay_distinct_over_two_loads(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wh = warehouse.Warehouse.fresh(spark, "keys")
    for _ in range(2):
        warehouse.run_etl(wh, listen_log_lines(spark, folder), song_file_texts(spark, folder))
    keys = wh.table("staging_events").agg(F.count("event_key"), F.count_distinct("event_key"), F.min("event_key")).first()
    assert keys[0] == keys[1] > 0 and keys[2] >= 0


def test_files_of_one_date_and_repeated_lines_have_their_own_event_keys(spark):
    line = '{"page":"Home","userId":"1","ts":5}'
    files = ["log_data/2024/01/2024-01-05-events.json", "log_data/2024/01/eu/2024-01-05-events.json", "log_data/no-date.json"]
    lines = spark.createDataFrame([(f, n, line) for f in files for n in (1, 1, 2)], "log_file string, line_no int, line string")
    wh = warehouse.Warehouse.fresh(spark, "keys")
    warehouse.stage_events(wh, lines, None)
    root = new_folder(spark, "keys")
    ingest.incremental_log_load(lines.where("log_file LIKE '%eu%'"), None, root)
    ingest.incremental_log_load(lines, None, root)
    for staged in (wh.table("staging_events"), ingest.staged_rows(spark, root)):
        assert staged.agg(F.count("event_key"), F.count_distinct("event_key")).first() == (9, 9)


def test_lines_are_staged_into_a_warehouse_without_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    staged, rejected = ingest.load_staging_events_job(spark, folder), ingest.quarantine_bad_log_lines_job(spark, folder)
    assert staged.count() > 0 and staged.count() + rejected.count() == listen_log_lines(spark, folder).count()


def test_a_large_log_file_is_numbered_over_its_splits(spark):
    root = f"{tempfile.mkdtemp(prefix='log-')}/log_data"
    os.makedirs(f"{root}/2024/01")
    texts = [json.dumps({"n": i}) for i in range(3000)]
    with open(f"{root}/2024/01/2024-01-02-events.json", "w") as out:
        out.write("\n".join(texts) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_log_folder(spark, root)
        assert spark.read.text(root, recursiveFileLookup=True).rdd.getNumPartitions() > 3
        assert [(r.log_file, r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == [
            (DAY, i + 1, t) for i, t in enumerate(texts)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_an_export_drops_months_that_are_gone(spark):
    fact = spark.sql("SELECT timestamp'2024-01-05' AS sp_start_time UNION ALL SELECT timestamp'2024-02-05'")
    path, key = new_folder(spark, "export"), "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(key, LARGE_CLUSTER_CONF[key])
    try:
        warehouse.export_songplays_by_month(fact, path)
        assert [tuple(r) for r in warehouse.export_songplays_by_month(fact.where("month(sp_start_time) = 2"), path).collect()] == [(2024, 2, 1)]
    finally:
        spark.conf.unset(key)


def test_state_with_a_line_break(spark):
    rows = spark.createDataFrame([("A\nB, NY-NJ",), ("A, B, C\nD",), ("none",)], "loc string")
    assert [r[0] for r in rows.select(state_of("loc")).collect()] == ["NY-NJ", "C\nD", None]


def test_hot_key_join_keeps_every_row(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, 1).otherwise(F.col("id")).alias("k"), F.col("id").alias("t"))
    small = spark.createDataFrame([(1, "a"), (950, "b")], "k long, v string")
    assert join_per_key(rows, small, "k", "t").count() == 901
    assert join_per_key(rows, small, "k", "t", "left").count() == 1000


def test_paid_conversion_with_known_answer(spark):
    rows = [("7", "paid", 500, "NextSong"), ("7", "free", 1000, "NextSong"), ("7", "free", 2000, "NextSong"), ("7", "paid", 3000, "Home"),
            ("7", "paid", 4000, "NextSong"), ("8", "free", 1000, "NextSong"), ("9", "paid", 10, "Home"), ("", "free", 1, "Home")]
    got = activity.paid_conversions(spark.createDataFrame(rows, "userId string, level string, ts long, page string")).collect()
    assert [(r.user_id, r.converted_at.second, r.plays_before) for r in got] == [("7", 3, 3)]


def test_jobs_run_where_the_package_is_not_installed(data_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = (f"import sys; sys.path.insert(0, {root!r})\n"
            "from playmart.session import local_session\nfrom playmart.plans.catalog import unmatched_plays_job\n"
            f"print('rows', unmatched_plays_job(local_session(2, 2), {data_dir + '/sf0.001'!r}).count())")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tempfile.mkdtemp(), env=env, capture_output=True, text=True)
    assert "rows" in done.stdout, done.stderr[-2000:]
