"""Band join, keyed upsert, latest row per key, and the merge of reading sources.

The bands, stations and readings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.functions.parsing import truncate_to_long
from airshed.operators import bands as band_ops
from airshed.operators.keys import DuplicateKeyError, latest_per_key, require_unique_keys, upsert_by_key
from airshed.plans import marts, readings

BANDS = [(1, 0, 25, "very good"), (2, 26, 50, "good"), (3, 51, 100, "moderate"), (4, 101, 200, "poor"), (5, 201, 400, "very poor")]


def _bands(spark, rows=BANDS):
    return spark.createDataFrame(rows, "level bigint, min bigint, max bigint, description string")


def test_band_join_truncates_and_keeps_unmatched(spark):
    df = spark.createDataFrame([(1, 25.9), (2, 26.0), (3, -0.5), (4, 500.0), (5, None), (6, -1.0)], "id int, value double")
    out = band_ops.band_join(df, truncate_to_long("value"), _bands(spark), {"level": "level"})
    got = {r.id: r.level for r in out.collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: None, 5: None, 6: None}


def test_band_join_overlap_repeats_rows(spark):
    bands = _bands(spark, [(1, 0, 30, "a"), (2, 26, 50, "b"), (3, 60, None, "open"), (4, 80, 70, "inverted")])
    df = spark.createDataFrame([(28.0,), (65.0,), (75.0,)], "value double")
    out = band_ops.band_join(df, truncate_to_long("value"), bands, {"level": "level"}).collect()
    assert sorted((r.value, r.level) for r in out if r.value == 28.0) == [(28.0, 1), (28.0, 2)]
    assert [(r.value, r.level) for r in out if r.value != 28.0] == [(65.0, None), (75.0, None)] or sorted(
        [(r.value, r.level) for r in out if r.value != 28.0]
    ) == [(65.0, None), (75.0, None)]


def test_bucketed_band_join_matches_broadcast(spark, monkeypatch):
    bands = _bands(spark, [(1, 0, 30, "a"), (2, 26, 50, "b"), (3, 51, 10_000, "c"), (4, -20, -1, "d")])
    df = spark.createDataFrame([(float(v),) for v in range(-30, 200, 3)] + [(None,)], "value double")
    expected = sorted(map(tuple, band_ops.band_join(df, truncate_to_long("value"), bands, {"level": "level"}).collect()), key=str)
    monkeypatch.setattr(band_ops, "MAX_BROADCAST_BANDS", 0)
    got = sorted(map(tuple, band_ops.band_join(df, truncate_to_long("value"), bands, {"level": "level"}).collect()), key=str)
    assert got == expected


def test_station_summary_fixture(spark):
    rows = [
        ("01t", 10.0), ("01t", 25.9), ("01t", 40.0), ("02t", 25.5), ("02t", 50.5),
        ("03t", None), ("04t", -1.0), ("04t", 500.0), ("99t", -0.5),
    ]
    df = spark.createDataFrame([(dt.date(2024, 2, 27), s, v) for s, v in rows], "date date, station_code string, value double")
    out = {r.station_code: tuple(r)[1:] for r in marts.station_summary(df, _bands(spark)).collect()}
    assert out == {
        "01t": (25, 1, 40.0, 2, 10.0, 1),
        "02t": (38, 2, 51.0, 3, 26.0, 2),
        "03t": (None, None, None, None, None, None),
        "04t": (249, 5, 500.0, None, -1.0, None),
        "99t": (-1, None, -1.0, None, -1.0, None),
    }


def test_upsert_fixture(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep"), (4, "set"), (None, "n0")], "k int, v string")
    source = spark.createDataFrame([(1, "new"), (3, "add"), (4, None), (None, "n1")], "k int, v string")
    got = sorted(map(tuple, upsert_by_key(target, source, ["k"]).collect()), key=str)
    assert got == sorted([(1, "new"), (2, "keep"), (3, "add"), (4, None), (None, "n0"), (None, "n1")], key=str)


def test_repeated_source_key_raises(spark):
    source = spark.createDataFrame([(1, "a"), (1, "b"), (None, "x"), (None, "y")], "k int, v string")
    with pytest.raises(DuplicateKeyError):
        require_unique_keys(source, ["k"], "test source")
    require_unique_keys(source.where("k IS NULL"), ["k"], "NULL keys may repeat")


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 6), st.text(max_size=2)), max_size=8, unique_by=lambda t: t[0]),
    st.lists(st.tuples(st.integers(0, 6), st.text(max_size=2)), max_size=8, unique_by=lambda t: t[0]),
)
def test_upsert_is_idempotent(spark, target_rows, source_rows):
    schema = "k int, v string"
    target = spark.createDataFrame(target_rows, schema)
    source = spark.createDataFrame(source_rows, schema)
    once = upsert_by_key(target, source, ["k"])
    twice = upsert_by_key(once, source, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r.k for r in once.collect()} == {k for k, _ in target_rows} | {k for k, _ in source_rows}


def test_latest_per_key(spark):
    ts = dt.datetime(2026, 7, 1)
    df = spark.createDataFrame(
        [("a", ts, 1, "x"), ("a", ts, 2, "y"), ("a", ts - dt.timedelta(1), 9, "z"), ("b", ts, 3, None)],
        "k string, t timestamp, id int, v string",
    )
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "id"], ["v"]).collect()}
    assert got == {"a": "y", "b": None}


def test_merge_priority(spark):
    d1, d2, d3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
    schema = "date date, station_code string, value double"
    live = spark.createDataFrame([(d2, "01t", 40.0), (d3, "01t", None), (d3, "01t", None), (None, "01t", 1.0)], schema)
    history = spark.createDataFrame([(d1, "01t", 10.0), (d2, "01t", 20.0), (d3, "01t", 99.0), (d1, "01T", 5.0), (d1, "01T", 7.0)], schema)
    stored = spark.createDataFrame([(d1, "01t", 11.0), (d1, "02t", 3.0), (d1, "02t", 3.0)], schema)
    got = sorted(map(tuple, readings.refresh(live, history, stored).collect()), key=str)
    assert got == sorted([(d1, "01t", 10.0), (d2, "01t", 40.0), (d3, "01t", None), (d1, "01T", 7.0), (d1, "02t", 3.0)], key=str)
    reload = {(r.date, r.station_code) for r in readings.full_reload(live, history).collect()}
    assert (d1, "02t") not in reload


def test_calendar_includes_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 27),), (dt.date(2024, 3, 2),), (None,)], "date date")
    cal = marts.reading_calendar(df.withColumn("station_code", F.lit("x")).withColumn("value", F.lit(1.0)))
    assert [r.date for r in cal.orderBy("date").collect()] == [dt.date(2024, 2, d) for d in (27, 28, 29)] + [
        dt.date(2024, 3, 1),
        dt.date(2024, 3, 2),
    ]


def test_cluster_by_puts_each_key_in_one_partition(spark):
    from airshed.operators.layout import cluster_by

    df = spark.range(2000).select((F.col("id") % 37).alias("k"), F.col("id"))
    parts = cluster_by(df, "k").rdd.glom().collect()
    seen = {}
    for i, rows in enumerate(parts):
        keys = [r.k for r in rows]
        assert keys == sorted(keys)
        for k in set(keys):
            assert seen.setdefault(k, i) == i
    assert sum(len(p) for p in parts) == 2000


def test_band_overlaps_with_and_without_broadcast(spark, monkeypatch):
    bands = _bands(spark, [(1, 0, 30, "a"), (2, 26, 50, "b"), (3, 51, 60, "c"), (4, 60, 10_000, "d"), (5, 5, 1, "inverted")])
    expected = {(1, 2), (3, 4)}
    assert {tuple(r) for r in band_ops.overlapping_pairs(bands).collect()} == expected
    monkeypatch.setattr(band_ops, "MAX_BROADCAST_BANDS", 0)
    assert {tuple(r) for r in band_ops.overlapping_pairs(bands).collect()} == expected
