"""Reports, roll-ups and fixes of raw input, with expected rows worked out by hand.

All stations, readings, areas and answers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from airshed.operators import bands as band_ops
from airshed.operators.components import connected_components, star_edges
from airshed.operators.keys import upsert_by_key
from airshed.plans import areas, marts, quality, reports
from airshed.sources.payloads import parse_payloads
from airshed.storage import warehouse
from airshed.storage.warehouse import Warehouse


def day(n: int, month: int = 1, year: int = 2024) -> dt.date:
    return dt.date(year, month, n)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def table(spark, schema: str, *data: tuple):
    return spark.createDataFrame(list(data), schema)


@pytest.fixture
def readings(spark):
    return table(
        spark, "date date, station_code string, value double",
        (day(1), "a", 10.0), (day(2), "a", 60.0), (day(3), "a", 70.0), (day(5), "a", 80.0), (day(1), "b", 30.0), (day(2), "b", None), (day(1), "x", 20.0), (day(1, year=2023), "b", 15.0),
    )


@pytest.fixture
def stations(spark):
    return table(spark, "station_code string, province_id long", ("a", 1), ("b", 2), ("c", 1), (None, 9))


@pytest.fixture
def provinces(spark):
    return table(spark, "province_id long, province_name string, region_id long", (1, "One", 7), (2, "Two", None), (3, "Three", 7))


@pytest.fixture
def levels(spark):
    return table(spark, "level long, min long, max long, description string", (1, 0, 25, "good"), (2, 26, 50, "fair"), (3, 51, 100, "bad"), (4, 101, None, "open"))


@pytest.fixture
def enriched(readings, stations, provinces, levels):
    return marts.enriched_readings(readings, stations, provinces, levels)


def test_enrichment_adds_place_and_level_to_every_reading(enriched, readings):
    assert enriched.count() == readings.count()
    found = {(r["station_code"], r["date"]): (r["province_id"], r["region_id"], r["level"]) for r in enriched.collect()}
    assert found[("a", day(2))] == (1, 7, 3)
    assert found[("b", day(1))] == (2, None, 2)
    assert found[("b", day(2))] == (2, None, None)
    assert found[("x", day(1))] == (None, None, 1)


def test_enrichment_compares_values_with_bands_only(enriched):
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and plan.count("BroadcastNestedLoopJoin") == 1


def test_value_levels(readings, levels):
    assert rows(marts.value_levels(readings, levels)) == sorted(
        [(10.0, 1, "good"), (15.0, 1, "good"), (20.0, 1, "good"), (30.0, 2, "fair"), (60.0, 3, "bad"), (70.0, 3, "bad"), (80.0, 3, "bad")], key=str
    )


def test_trends(enriched):
    monthly = {tuple(r)[:3]: tuple(r)[3:] for r in reports.monthly_trend_by_province(enriched).collect()}
    assert monthly == {(1, 2024, 1): (4, 1, 55.0, 10.0, 80.0), (2, 2024, 1): (1, 1, 30.0, 30.0, 30.0), (2, 2023, 1): (1, 1, 15.0, 15.0, 15.0), (None, 2024, 1): (1, 1, 20.0, 20.0, 20.0)}
    assert {tuple(r)[:3] for r in reports.yearly_trend_by_region(enriched).collect()} == {(7, 2024, 4), (None, 2024, 2), (None, 2023, 1)}
    assert {tuple(r) for r in reports.level_distribution(enriched).collect()} == {(1, 1, 1), (1, 3, 3), (2, 2, 1), (2, None, 1), (2, 1, 1), (None, 1, 1)}
    assert [tuple(r) for r in reports.year_over_year(enriched).where("province_id = 2 and year = 2024").select("avg_value", "prev_avg").collect()] == [(30.0, 15.0)]


def test_runs_of_high_days_break_at_gaps(enriched):
    found = [(r["station_code"], r["start_date"], r["end_date"]) for r in reports.pollution_episodes(enriched).collect()]
    assert sorted(found) == [("a", day(2), day(3)), ("a", day(5), day(5))]
    changes = {(r["from_level"], r["to_level"]): tuple(r)[-1] for r in reports.level_transitions(enriched).collect()}
    assert changes.get((1, 3)) == 1 and (2, 1) not in changes


def test_rolling_mean_counts_calendar_days(readings):
    found = {(r["station_code"], r["date"]): (r["window_count"], r["mean_7d"]) for r in reports.rolling_mean(readings, 3).collect()}
    assert found[("a", day(3))] == (3, pytest.approx(140 / 3))
    assert found[("a", day(5))] == (2, 75.0)
    assert found[("b", day(2))] == (1, 30.0)


def test_anomaly_needs_enough_days_and_distance(spark):
    history = [(day(i), "a", 10.0 + i % 2) for i in range(1, 13)] + [(day(13), "a", 99.0), (day(1), "b", 10.0), (day(2), "b", 12.0), (day(3), "b", 99.0)]
    flagged = reports.anomaly_flags(table(spark, "date date, station_code string, value double", *history))
    assert [(r["station_code"], r["date"]) for r in flagged.where(F.col(flagged.columns[-1])).collect()] == [("a", day(13))]


def test_stale_and_orphan_stations(readings, stations):
    assert {r["station_code"] for r in reports.stale_stations(stations, readings, 3).collect()} == {"b", "c", None}
    assert rows(reports.orphan_readings(readings, stations)) == [("x", 1, day(1), day(1))]


def test_areas_by_region_and_side_by_side(spark, enriched, provinces):
    money = Decimal
    burned = table(spark, "year long, province_id long, burned_area decimal(18,4)", (2567, 1, money("1.5")), (2567, 3, money("2")), (2024, 1, money("4")), (2567, None, money("8")), (2567, 2, None))
    assert rows(areas.conform_burned(burned, provinces))[0][2] == 7 and areas.conform_burned(burned, provinces).count() == 5
    assert {tuple(r) for r in areas.burned_by_region_year(burned, provinces).collect()} == {(7, 2024, money("7.5"), 2, 3), (None, 2024, money("8"), 0, 2)}
    factories = table(spark, "factory_type_id long, province_id long, province_factory_area decimal(18,4)", (5, 1, money("3")), (5, 3, money("4")), (6, 1, None))
    types = table(spark, "factory_type_id long, factory_type_name string", (5, "Mill"))
    assert {tuple(r) for r in areas.factory_by_region_type(factories, provinces, types).collect()} == {(7, 5, "Mill", money("7"), 2), (7, 6, None, None, 0)}
    together = areas.pm_fire_factory(enriched, burned, factories)
    assert together.agg(F.sum("burned_area")).first()[0] == money("7.5")  # rows without a province have no place here
    assert [r["avg_value"] for r in together.where("province_id = 1 and year = 2024").collect()] == [55.0]


def test_quality_checks(spark):
    typed = table(spark, "date date, station_code string, value double", (day(1), "a", 1.0), (day(1), "a", 2.0), (day(1), "b", 3.0), (day(1), "b", 3.0), (None, "c", 1.0))
    assert [(r["date"], r["station_code"]) for r in quality.conflicting_days(typed).collect()] == [(day(1), "a")]
    raw = table(spark, "date string, station_code string, value string", ("1", "a", None), ("1", "a", None), ("1", "a", "2"))
    assert rows(quality.duplicate_rows(raw)) == [("1", "a", None, 2)]


def test_mistyped_year_has_no_date(spark):
    burned = table(spark, "year long, province_id long, burned_area decimal(18,4)", (25620000000, 1, None), (2562, 1, None))
    assert {r["date"] for r in marts.burned_areas_dated(burned).collect()} == {None, day(1, year=2019)}


@pytest.mark.parametrize(
    ("body", "outcome", "value"),
    [
        ('{"stationID":"1t","AQILast":{"date":"2024-01-02","PM25":{"aqi":"7"}}}', "accepted", 7.0),
        ('{"stationID":"1t","AQILast":"N/A"}', "accepted", None),
        ('{"stationID":"1t","AQILast":""}', "accepted", None),
        ('{"stationID":"1t","AQILast":[]}', "accepted", None),
        ('{"stationID":"1t","AQILast":{"PM25":"-"}}', "accepted", None),
        ("{}", "accepted", None),
        (' \n{"stationID":"1t"} ', "accepted", None),
        ("{'stationID':'1t'}", "not_json", None),
        ('{"stationID":"1t"} trailing', "not_json", None),
        ('{"stationID":"1t"},{"stationID":"2t"}', "not_json", None),
        ('{"stationID":"1t"}{"stationID":"2t"}', "not_json", None),
        ('{"stationID":"1t","AQ', "not_json", None),
        ('[{"stationID":"1t"}]', "not_json", None),
        ("null", "not_json", None),
        ("5", "not_json", None),
        ("", "not_json", None),
        ("<html>", "not_json", None),
        ('{"stationID":"1t"}] junk', "not_json", None),
        ('{"stationID":"1t"}]', "not_json", None),
        ('{"stationID":"1t"}], [1', "not_json", None),
        ('{"stationID":"1t","_end":"end of body"}', "accepted", None),
        ('{"_end":"end of body"},{"_end":"end of body"}', "not_json", None),
        ('{"stationID":"1t","AQILast":{"date":20240102,"PM25":{"aqi":7.50}}}', "accepted", 7.5),
        ('{"AQILast":{"date":{"day":1},"PM25":{"aqi":"8"}},"stationID":["1t"]}', "accepted", 8.0),
        ('{"stationID":"1t","AQILast":"{\\"PM25\\":{\\"aqi\\":\\"9\\"}}"}', "accepted", None),
        (None, "no_response", None),
    ],
)
def test_accepts_exactly_the_json_objects(spark, body, outcome, value):
    landed = table(spark, "fetch_id long, http_status int, body string", (1, 200, body))
    assert [(r["outcome"], r["value"]) for r in parse_payloads(landed).collect()] == [(outcome, value)]


def test_mean_does_not_depend_on_the_order_of_rows(spark):
    levels = table(spark, "level long, min long, max long, description string", (1, 0, 20, "good"), (2, 21, 90, "poor"))
    for values in sorted(set(itertools.permutations([22.2, 20.4, 20.4]))):
        readings = spark.createDataFrame([("1t", v) for v in values], "station_code string, value double").coalesce(1)
        found = marts.station_summary(readings, levels).first()
        assert (found["avg"], found["avg_level"]) == (21, 2)


def test_upsert_again_changes_nothing(spark):
    source = table(spark, "id long, name string", (1, "new"), (None, "blank"), (None, "blank"), (None, None))
    once = upsert_by_key(table(spark, "id long, name string", (1, "old"), (2, "stays"), (None, "blank"), (None, "other")), source, ["id"])
    assert rows(once) == sorted([(1, "new"), (2, "stays"), (None, "blank"), (None, "blank"), (None, "other"), (None, None)], key=str)
    assert rows(upsert_by_key(once, source, ["id"])) == rows(once)


def test_overlaps_are_equal_in_both_plans(spark, monkeypatch):
    bands = table(spark, "level long, min long, max long", (1, 0, 10), (1, 5, 500), (2, 8, 30), (3, 31, 40), (2, 8, 30))
    expected = rows(band_ops.overlapping_pairs(bands))
    assert expected.count((1, 2)) == 4
    monkeypatch.setattr(band_ops, "MAX_BROADCAST_BANDS", 0)
    assert rows(band_ops.overlapping_pairs(bands)) == expected


def test_long_chain_is_one_component_after_few_rounds(spark):
    chain = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    stars, rounds = star_edges(chain)
    assert rounds <= 20
    assert stars.count() == 2000 and stars.where("b != 0").isEmpty()
    vertices = spark.range(2003)
    assert rows(connected_components(vertices, chain).groupBy("component").count()) == sorted([(0, 2001), (2001, 1), (2002, 1)], key=str)


def test_only_a_missing_commit_log_means_a_new_warehouse(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    assert wh.tables() == []
    wh.replace("numbers", spark.range(3), "run")
    assert Warehouse(spark, scratch).tables() == ["numbers"]
    monkeypatch.setattr(warehouse, "LOG_SCHEMA", "table string")  # a log that cannot be understood
    with pytest.raises(AnalysisException):
        Warehouse(spark, scratch)
