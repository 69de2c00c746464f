"""Row accounts of a refresh, pollutant indices and the reporting model, with results worked out by hand.

All input rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from airshed.jobs.quality import refresh_reconciliation
from airshed.jobs.trends import pollutant_index_by_station_day
from airshed.jobs.warehouse import publish_reporting_model
from rawdata import answer, body, write_folder

T0 = dt.datetime(2024, 3, 2, 9, 0, tzinfo=dt.timezone.utc)
DAY1, DAY2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
AREA = "Ward A, District A, Bangkok"


def test_every_row_of_a_refresh_is_accounted_for(spark, scratch):
    folder = write_folder(
        scratch,
        answers=[
            answer(1, "01t", T0, body("01t", AREA, "02-03-2024", "40")),
            answer(2, "01t", T0, "no json"),
            answer(3, "01t", T0, body("01t", AREA, "no date", "5")),
            answer(4, "01t", T0, body("01t", AREA, "01-03-2024", "N/A")),
        ],
        history=[("01-03-2024", "01t", "20"), ("01-03-2024", "01t", "25"), ("02-03-2024", "01t", "40"), (None, "01t", "5"), ("01-03-2024", "02t", "7")],
        stored_readings=[(DAY1, "01t", 10.0), (DAY1, "02t", 7.0), (DAY1, "03t", 1.0)],
    )
    # Input, unreadable, rejected, keys, used, overridden, changed. The live value without a number beats both others.
    assert {r[0]: tuple(r)[1:] for r in refresh_reconciliation(spark, folder).collect()} == {
        "live": (4, 1, 1, 2, 2, 0, 0),
        "history": (5, 0, 1, 3, 1, 2, 1),
        "stored": (3, 0, 0, 3, 1, 2, 1),
    }
    empty = write_folder(f"{scratch}/empty")
    assert {tuple(r) for r in refresh_reconciliation(spark, empty).collect()} == {(s, 0, 0, 0, 0, 0, 0, 0) for s in ("live", "history", "stored")}


def test_highest_index_of_each_pollutant(spark, scratch):
    def measured(number: int, station: str, **indices: str) -> tuple:
        last = {"date": "02-03-2024"} | {name: {"aqi": value} for name, value in indices.items()}
        return answer(number, station, T0, json.dumps({"stationID": station, "AQILast": last}))

    answers = [measured(1, "01t", PM25="40", PM10="40", O3="-1", CO="N/A"), measured(2, "01t", PM10="30", NO2="12.5"), measured(3, "02t"), measured(4, "03t", SO2="-3", CO="-2")]
    found = pollutant_index_by_station_day(spark, write_folder(scratch, answers=answers)).collect()
    assert {tuple(r) for r in found} == {
        ("01t", DAY2, 40.0, 40.0, -1.0, None, 12.5, None, "pm25"),
        ("02t", DAY2, None, None, None, None, None, None, None),
        ("03t", DAY2, None, None, None, -2.0, None, -3.0, "co"),
    }


def test_pollutants_are_read_in_one_pass(spark, scratch):
    plan = pollutant_index_by_station_day(spark, write_folder(scratch))._jdf.queryExecution().optimizedPlan().toString()
    # The answer, its latest measurement, and all pollutants of that.
    assert plan.count("get_json_object(") + plan.count("from_json(") == 3


def test_reporting_model_counts_repeated_and_missing_keys(spark, scratch):
    folder = write_folder(
        scratch,
        history=[("01-03-2024", "01t", "20"), ("02-03-2024", "01t", "30")],
        provinces=[("1", "Bangkok", "1"), ("1", "Bangkok", "2"), (None, "Nowhere", "1")],
    )
    # The station is unknown, and the province is listed in two regions, so readings and areas have no region.
    assert {r[0]: tuple(r)[1:] for r in publish_reporting_model(spark, folder).collect()} == {
        "pm2_5": (2, 0, 2),
        "dates": (2, 0, 0),
        "provinces": (3, 1, 1),
        "regions": (2, 0, 0),
        "factory_types": (1, 0, 0),
        "level": (4, 0, 0),
        "stations": (0, 0, 0),
        "burned_areas": (1, 0, 1),
        "province_factories": (1, 0, 1),
        "station_summary": (1, 0, 0),
    }
