"""Scalar column functions on hand-picked values, including boundaries and odd inputs."""

import datetime as dt

from pyspark.sql import functions as F

from playmart.functions import (
    agent_family, calendar_parts, date_label, full_name, loose_key, monday_of, ms_to_second, ms_to_timestamp,
    state_of, utc_date, whole_int,
)


def _one(spark, value, schema, expr):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_epoch_milliseconds(spark):
    cases = [
        (1541375999999, dt.datetime(2018, 11, 4, 23, 59, 59, 999000), dt.datetime(2018, 11, 4, 23, 59, 59)),
        (1546214400000, dt.datetime(2018, 12, 31), dt.datetime(2018, 12, 31)),
        (-1, dt.datetime(1969, 12, 31, 23, 59, 59, 999000), dt.datetime(1969, 12, 31, 23, 59, 59)),
        (0, dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1)),
    ]
    for ms, exact, seconds in cases:
        assert _one(spark, ms, "t long", ms_to_timestamp("t")) == exact
        assert _one(spark, ms, "t long", ms_to_second("t")) == seconds
    assert _one(spark, 1546214400000, "t long", utc_date("t")) == dt.date(2018, 12, 31)


def test_calendar_parts_and_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 5), ), (dt.datetime(2023, 12, 31, 23),),
                                (dt.datetime(2024, 1, 5, 0),)], "t timestamp_ntz")
    parts = calendar_parts("t", "int")
    rows = df.select(parts["week"].alias("w"), parts["weekday"].alias("d"), parts["year"].alias("y"),
                     date_label("t").alias("label")).collect()
    assert [(r.w, r.d, r.y, r.label) for r in rows] == [
        (1, 1, 2018, "2018-12-31"), (52, 0, 2023, "2023-12-31"), (1, 5, 2024, "2024-1-5")]


def test_monday_of(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 15)]
    got = [r.m for r in spark.createDataFrame([(d,) for d in days], "d date").select(monday_of("d").alias("m")).collect()]
    assert got == [dt.date(2024, 1, 1)] * 7 + [dt.date(2024, 1, 8)] * 7


def test_text_functions(spark):
    rows = [("Ab-Cd, NY-NJ-PA",), ("Galzi, TX",), ("Nowhere",), (None,), ("A, B, C",)]
    got = [r.s for r in spark.createDataFrame(rows, "l string").select(state_of("l").alias("s")).collect()]
    assert got == ["NY-NJ-PA", "TX", None, None, "C"]
    agents = [("Mozilla/5.0 (iPad; CPU OS 7_1_2 like Mac OS X)",), ("(Windows NT 6.1) Android",),
              ("X11; Linux x86_64",), ("Macintosh; Intel Mac OS X",), ("curl",), ("windows",)]
    fams = [r.f for r in spark.createDataFrame(agents, "a string").select(agent_family("a").alias("f")).collect()]
    assert fams == ["iOS", "Android", "Linux", "Mac", "Other", "Other"]
    names = spark.createDataFrame([("Ari", "Lane"), ("Ari", None)], "a string, b string")
    assert [r.n for r in names.select(full_name("a", "b").alias("n")).collect()] == ["Ari Lane", None]


def test_whole_int(spark):
    rows = [("49",), ("-3",), ("+7",), ("",), ("4.0",), (" 5",), ("2147483648",), (None,), ("x1",)]
    got = [r.v for r in spark.createDataFrame(rows, "u string").select(whole_int("u").alias("v")).collect()]
    assert got == [49, -3, 7, None, None, None, None, None, None]


def test_loose_key(spark):
    # Made-up titles: decomposed accents, outer blanks, mixed case and a null.
    rows = [("Cafe\u0301 ",), ("  CAF\u00c9",), ("caf\u00e9",), (None,), ("\tU\u0308ber\n",)]
    got = [r.k for r in spark.createDataFrame(rows, "s string").select(loose_key(F.col("s")).alias("k")).collect()]
    assert got == ["caf\u00e9", "caf\u00e9", "caf\u00e9", None, "\u00fcber"]
