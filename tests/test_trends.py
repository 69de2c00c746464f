"""Trends, pollutants, backtests, gap filling, haze events, tab import and polling, with results worked out by hand.

All readings, stations, answers and tab cells below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from airshed.jobs.tabs import TAB_RANGES, import_tabs, tab_cells
from airshed.plans import readings, trends
from airshed.sources import fetch

READING = "date date, station_code string, value double"


def day(n: int, month: int = 1, year: int = 2024) -> dt.date:
    return dt.date(year, month, n)


def test_region_means_and_exceedance_shares(spark):
    rows = [("a", 1, day(1), 10.0, 1, 7), ("a", 1, day(1), 10.0, 4, 7), ("b", 1, day(1), 30.0, 2, 7), ("b", 1, day(2), None, None, 7), ("x", None, day(1), 5.0, None, None)]
    enriched = spark.createDataFrame(rows, "station_code string, province_id long, date date, value double, level long, region_id long")
    # Station a has two bands on one day, which is still one station-day.
    assert {tuple(r) for r in trends.exceedance_share_by_month(enriched).collect()} == {(1, 2024, 1, 2, 1, 0.5), (None, 2024, 1, 1, 0, 0.0)}
    placed = enriched.where("level is null or level != 4")
    assert {tuple(r) for r in trends.region_daily_mean(placed).collect()} == {(7, day(1), 2, 20.0), (7, day(2), 0, None), (None, day(1), 1, 5.0)}


def test_trend_of_one_calendar_month(spark):
    rows = [(1, day(1, 1, year), float(value)) for year, value in ((2019, 10), (2020, 12), (2021, 14), (2022, 16), (2023, 18), (2024, 20))]
    rows += [(2, day(1, 1, 2020), 5.0), (2, day(1, 1, 2022), 5.0), (3, day(1, 1, 2020), 5.0), (3, day(1, 2, 2021), 9.0), (None, day(1), 1.0)]
    found = {r["province_id"]: tuple(r)[1:] for r in trends.trend_significance(spark.createDataFrame(rows, "province_id long, date date, value double")).collect()}
    assert found == {1: (15, 2.0, 15, pytest.approx(14 / math.sqrt(6 * 5 * 17 / 18)), "rising"), 2: (1, 0.0, 0, 0.0, "none")}


def test_replay_prefers_the_last_day_then_history_then_earlier_days(spark):
    live = spark.createDataFrame(
        [(day(1), "a", 1.0, day(5)), (day(1), "a", 2.0, day(6)), (day(2), "a", 3.0, day(4)), (day(2), "a", None, day(5)), (day(3), "a", 4.0, day(5)), (None, "a", 9.0, day(6))],
        READING + ", landed_on date",
    )
    history = spark.createDataFrame([(day(1), "a", 50.0), (day(3), "a", 60.0)], READING)
    stored = spark.createDataFrame([(day(2), "a", 70.0), (day(4), "a", 80.0)], READING)
    once = readings.replay(live, history, stored, day(6))
    expected = {(day(1), "a", 2.0), (day(2), "a", None), (day(3), "a", 60.0), (day(4), "a", 80.0)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in readings.replay(live, history, once, day(6)).collect()} == expected


def most_rows(df) -> int:
    """The largest number of rows that any step of the plan of ``df`` makes."""
    df.collect()
    most, todo = 0, [df._jdf.queryExecution().executedPlan()]
    while todo:
        step = todo.pop()
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(step.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(step.plan())
        else:
            rows = step.metrics().get("numOutputRows")
            most = max(most, rows.get().value() if rows.isDefined() else 0)
            todo += [step.children().apply(i) for i in range(step.children().size())]
    return most


def test_exported_tabs_keep_their_text(spark, tmp_path):
    for tab, cell_range in TAB_RANGES.items():
        width = ord(cell_range[-1]) - ord("A") + 1
        header = ",".join([f"c{i}" for i in range(width)] + ["note"])
        (tmp_path / f"{tab}.csv").write_text(header + "\n" + "," * width + "x\n", encoding="utf-8")
    (tmp_path / "region_sheet.csv").write_text('id,name,note\n 1 ,"North, ""upper""\nhalf",x\n2, East ,\n', encoding="utf-8")
    import_tabs(spark, str(tmp_path), str(tmp_path / "raw"))
    cells = tab_cells(spark, str(tmp_path / "raw"))
    assert [r.cells for r in cells.where("tab = 'region_sheet'").orderBy(F.col("cells")[0]).collect()] == [[" 1 ", 'North, "upper"\nhalf'], ["2", " East "]]
    assert [r.cells for r in cells.where("tab = 'level_sheet'").collect()] == [[None] * 4]


def test_polling_uses_all_slots_and_the_lower_cased_id(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda request, timeout: asked.append(request.full_url) or 1 / 0)
    status, body, error = fetch.HttpTransport("https://stations.example/get?id=")("07T")
    assert asked == ["https://stations.example/get?id=07t"] and (status, body) == (None, None) and "ZeroDivisionError" in error
    ids = spark.range(40).selectExpr("concat(id, 't') AS requested_id").coalesce(1)
    landed = fetch.fetch_snapshots(ids, lambda station: (200, "{}", None), slots=4)
    assert landed.select(F.spark_partition_id()).distinct().count() == 4 and landed.count() == 40
