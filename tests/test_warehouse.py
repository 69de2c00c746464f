"""The daily refresh: two days of runs, reruns, corrections, failures and restarts.

All input rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from airshed.jobs.views import create_views
from airshed.jobs.warehouse import RefreshInterrupted, refresh_warehouse
from airshed.operators.keys import DuplicateKeyError
from airshed.plans import marts
from airshed.storage.warehouse import LISTING_TASKS_KEY, MAX_LISTING_TASKS, Warehouse
from rawdata import answer, body, write_folder

T0 = dt.datetime(2024, 3, 2, 9, 0, tzinfo=dt.timezone.utc)
ADDR_BKK = "Ward A, District A, Bangkok"
ADDR_NEW = "Ward N, District N, Nakhon Nayok Province"


def readings_of(wh: Warehouse, station: str = "01t") -> dict:
    rows = wh.read("readings").where(F.col("station_code") == station).collect()
    return {r.date: r.value for r in rows}


def table_rows(wh: Warehouse, name: str) -> list:
    return sorted(map(tuple, wh.read(name).collect()), key=str)


def expected_views(wh: Warehouse) -> dict:
    """The rows that the published views have to show."""
    r, levels = wh.read("readings"), wh.read("levels")
    return {
        "enriched_readings": marts.enriched_readings(r, wh.read("stations"), wh.read("provinces"), levels),
        "station_summary": marts.station_summary(r, levels),
        "reading_calendar": marts.reading_calendar(r),
        "burned_areas_dated": marts.burned_areas_dated(wh.read("burned_areas")),
    }


def awkward_day(folder):
    """Overlapping and open bands, values on their borders, a mean just below a whole number, and years of both eras."""
    values = ["22.2", "20.4", "20.4", "-0.5", "N/A", "25.9", "1e3", "26"]
    return write_folder(
        folder,
        history=[(f"{n + 1:02}-05-2024", "01t" if n < 3 else f"0{n}t", v) for n, v in enumerate(values)],
        answers=[answer(9, "05t", T0, body("05t", ADDR_BKK, "01-01-2020", "30"))],
        burned_areas=[("2562", "1", "3.25"), ("2019", "9", "x"), ("", "1", "1"), ("2500", None, "2")],
        levels=[("1", "0", "20", "a"), ("2", "21", "25", "b"), ("3", "20", "26", "c"), ("4", "26", "", "d"), ("5", "50", "40", "e")],
    )


def day1(folder):
    return write_folder(
        folder,
        history=[("01-03-2024", "01t", "10"), ("02-03-2024", "01t", "20")],
        answers=[answer(1, "01t", T0, body("01t", ADDR_BKK, "02-03-2024", "40"))],
    )


def day2(folder, correction: bool = False):
    history = [("01-03-2024", "01t", "10")] + ([("02-03-2024", "01t", "20")] if correction else [])
    return write_folder(
        folder,
        history=history,
        answers=[
            answer(2, "01t", T0 + dt.timedelta(days=1), body("01t", ADDR_BKK, "03-03-2024", "28")),
            answer(3, "02t", T0 + dt.timedelta(days=1), body("02t", ADDR_NEW, "03-03-2024", "12")),
        ],
        provinces=[("1", "Bangkok", "1"), ("2", "Rayong", "2"), ("3", "Nakhon Nayok", "1")],
        levels=[("1", "0", "30", "very good"), ("2", "31", "50", "good")],
    )


def test_two_day_refresh(spark, scratch):
    root = os.path.join(scratch, "warehouse")
    d1 = day1(os.path.join(scratch, "day1"))
    d2 = day2(os.path.join(scratch, "day2"))

    wh = refresh_warehouse(spark, d1, root, "day1")
    assert readings_of(wh) == {dt.date(2024, 3, 1): 10.0, dt.date(2024, 3, 2): 40.0}

    wh = refresh_warehouse(spark, d2, root, "day2")
    assert readings_of(wh) == {dt.date(2024, 3, 1): 10.0, dt.date(2024, 3, 2): 40.0, dt.date(2024, 3, 3): 28.0}
    levels = {(r.station_code, r.date): r.level for r in expected_views(wh)["enriched_readings"].collect()}
    assert levels[("01t", dt.date(2024, 3, 3))] == 1
    stations = {r.station_code: r.province_id for r in wh.read("stations").collect()}
    assert stations["02t"] == 3

    before = {t: table_rows(wh, t) for t in ("readings", "stations", "provinces", "levels", "burned_areas")}
    wh = refresh_warehouse(spark, d2, root, "day2-again")
    assert {t: table_rows(wh, t) for t in before} == before


def test_only_days_with_changes_are_rewritten(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "warehouse")

    def run(name: str, *history: tuple) -> tuple[dict, dict, set]:
        """Readings, the file of each day, and the changes of one daily run."""
        data = write_folder(os.path.join(scratch, name), history=list(history))
        wh = refresh_warehouse(spark, data, root, name)
        table = wh.read("readings")
        changes = wh.read("reading_changes").collect() if wh.exists("reading_changes") else []
        files = {f.split("date=")[1][:10]: f for f in table.inputFiles()}
        return {(r.date.isoformat(), r.station_code): r.value for r in table.collect()}, files, {(r.date.isoformat(), r.station_code, r.change, r.old_value, r.new_value) for r in changes}

    start = [("01-01-2022", "01t", "1"), ("31-12-2024", "01t", "3"), ("31-12-2024", "02t", "N/A"), ("01-01-2025", "01t", "6")]
    first, first_files, _ = run("first", *start)
    assert run("same", *start) == (first, first_files, set())

    second, second_files, changes = run("second", ("31-12-2024", "01t", "4"), ("05-01-2025", "03t", "5"))
    assert changes == {("2024-12-31", "01t", "update", 3.0, 4.0), ("2025-01-05", "03t", "insert", None, 5.0)}
    assert second == first | {("2024-12-31", "01t"): 4.0, ("2025-01-05", "03t"): 5.0}
    assert {day for day, file in second_files.items() if first_files.get(day) != file} == {"2024-12-31", "2025-01-05"}

    # The run stops while days are being replaced: its day is gone. The next run, whatever its name, finishes it.
    def stop(self, table, df, run_id, sort_by=()):
        day = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/readings/{self.current(table).snapshot}/date=2024-12-31")
        day.getFileSystem(spark._jsc.hadoopConfiguration()).delete(day, True)
        raise RefreshInterrupted("stopped while replacing days")

    with monkeypatch.context() as patched, pytest.raises(RefreshInterrupted):
        patched.setattr(Warehouse, "overwrite_partitions", stop)
        run("third", ("31-12-2024", "01t", "N/A"))
    assert run("fourth", ("31-12-2024", "01t", "N/A"))[0] == second | {("2024-12-31", "01t"): None}


def test_views_serve_other_sessions_and_follow_the_refresh(spark, scratch):
    root = os.path.join(scratch, "warehouse")
    for name, folder in (("day1", day1), ("day2", day2), ("awkward", awkward_day)):
        wh = refresh_warehouse(spark, folder(os.path.join(scratch, name)), root, name)
        other = spark.newSession()
        for view, df in expected_views(wh).items():
            published = other.table(view)
            assert published.dtypes == df.dtypes
            assert sorted(map(tuple, published.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_many_day_folders_are_listed_with_few_tasks(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "warehouse"))
    days = spark.range(MAX_LISTING_TASKS + 20).selectExpr("date_add(DATE'2024-01-01', int(id)) AS date", "'01t' AS station_code", "double(id) AS value")
    wh.replace("readings", days.coalesce(1), "run", partition_by=["date"])
    wh.replace("stations", spark.createDataFrame([("01t", 1)], "station_code string, province_id long"), "run")
    wh.replace("provinces", spark.createDataFrame([(1, 1)], "province_id long, region_id long"), "run")
    wh.replace("levels", spark.createDataFrame([(1, 0, 50)], "level long, min long, max long"), "run")
    wh.replace("burned_areas", spark.createDataFrame([(2024, 1, 2.5)], "year long, province_id long, burned_area double"), "run")
    before = spark.conf.get(LISTING_TASKS_KEY)

    group = "list-day-folders"
    spark.sparkContext.setJobGroup(group, "list the day folders")
    try:
        rows = wh.read("readings")
        create_views(wh, ["reading_calendar"], wh.select_sql("readings"), wh.select_sql("stations"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    tasks = [status.getStageInfo(stage).numTasks for job in status.getJobIdsForGroup(group) for stage in status.getJobInfo(job).stageIds]
    assert tasks and max(tasks) == MAX_LISTING_TASKS
    assert rows.count() == spark.table("reading_calendar").count() == MAX_LISTING_TASKS + 20
    assert spark.conf.get(LISTING_TASKS_KEY) == before


def test_rows_without_an_id_are_not_added_again(spark, scratch):
    data = write_folder(os.path.join(scratch, "data"), history=[("01-03-2024", "01t", "5")], provinces=[("1", "Bangkok", "1"), ("", "Nowhere", "1")])
    root = os.path.join(scratch, "warehouse")
    runs = [table_rows(refresh_warehouse(spark, data, root, f"run{i}"), "provinces") for i in range(3)]
    assert len(runs[0]) == 2 and runs[0] == runs[1] == runs[2]


def test_history_correction_beats_stored_value(spark, scratch):
    root = os.path.join(scratch, "warehouse")
    refresh_warehouse(spark, day1(os.path.join(scratch, "d1")), root, "day1")
    wh = refresh_warehouse(spark, day2(os.path.join(scratch, "d2"), correction=True), root, "day2")
    assert readings_of(wh) == {dt.date(2024, 3, 1): 10.0, dt.date(2024, 3, 2): 20.0, dt.date(2024, 3, 3): 28.0}


def test_repeated_dimension_key_fails_before_any_change(spark, scratch):
    root = os.path.join(scratch, "warehouse")
    wh = refresh_warehouse(spark, day1(os.path.join(scratch, "d1")), root, "day1")
    before = {t: table_rows(wh, t) for t in wh.tables()}
    bad = write_folder(
        os.path.join(scratch, "bad"),
        history=[("05-03-2024", "01t", "99")],
        provinces=[("1", "Bangkok", "1"), (" 1", "Bangkok again", "1")],
    )
    with pytest.raises(DuplicateKeyError):
        refresh_warehouse(spark, bad, root, "bad-day")
    after = Warehouse(spark, root)
    assert {t: table_rows(after, t) for t in after.tables()} == before


@pytest.mark.parametrize("stop_after", ["parsed_payloads", "provinces", "stations", "readings"])
def test_restart_after_stop_equals_one_run(spark, scratch, stop_after):
    data = day2(os.path.join(scratch, "data"))
    whole = refresh_warehouse(spark, data, os.path.join(scratch, "whole"), "run")
    root = os.path.join(scratch, "stopped")
    with pytest.raises(RefreshInterrupted):
        refresh_warehouse(spark, data, root, "run", stop_after=stop_after)
    resumed = refresh_warehouse(spark, data, root, "run")
    for t in whole.tables():
        assert table_rows(resumed, t) == table_rows(whole, t), t


def test_command_line_refresh_and_listing(spark, scratch, capsys):
    from airshed.__main__ import main

    data = day1(os.path.join(scratch, "d1"))
    root = os.path.join(scratch, "wh")
    main(["refresh", data, root, "cli-day1"])
    main(["tables", root])
    out = capsys.readouterr().out
    assert "readings\tseq=1\trun=cli-day1\trows=2" in out
