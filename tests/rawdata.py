"""Builds small raw-table folders for scenario tests.

All rows are made up for the tests: station ids, provinces, readings and the
JSON answers of the station service.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from airshed.sources.tables import RAW_SCHEMAS

_ARROW = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "date": pa.date32(), "timestamp": pa.timestamp("us", tz="UTC")}


def _arrow_schema(name: str) -> pa.Schema:
    return pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in RAW_SCHEMAS[name].fields])


def write_table(folder: str, name: str, rows: list[tuple]) -> None:
    schema = _arrow_schema(name)
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def body(station: str, area: str, date: str, aqi: str, lat: str = "13.75", long: str = "100.5") -> str:
    return json.dumps(
        {"stationID": station, "nameEN": "Site", "areaEN": area, "lat": lat, "long": long,
         "AQILast": {"date": date, "time": "09:00", "PM25": {"aqi": aqi}}}
    )


def answer(fetch_id: int, station: str, when: dt.datetime, text: str | None, status: int | None = 200, error: str | None = None):
    return (fetch_id, station, when, when + dt.timedelta(seconds=30), status, text, error)


DEFAULT_LEVELS = [("1", "0", "25", "very good"), ("2", "26", "50", "good"), ("3", "51", "100", "moderate"), ("4", "101", "200", "poor")]
DEFAULT_PROVINCES = [("1", "Bangkok", "1"), ("2", "Rayong", "2")]


def write_folder(
    folder: str,
    *,
    history: list[tuple] = (),
    answers: list[tuple] = (),
    stored_readings: list[tuple] = (),
    stored_stations: list[tuple] = (),
    provinces: list[tuple] = DEFAULT_PROVINCES,
    regions: list[tuple] = (("1", "North"), ("2", "East")),
    factory_types: list[tuple] = (("1", "Steel"),),
    factory_areas: list[tuple] = (("1", "1", "10.5"),),
    burned_areas: list[tuple] = (("2562", "1", "3.25"),),
    levels: list[tuple] = DEFAULT_LEVELS,
) -> str:
    write_table(folder, "pm25_sheet", list(history))
    write_table(folder, "station_payloads", list(answers))
    write_table(folder, "stored_readings", list(stored_readings))
    write_table(folder, "stored_stations", list(stored_stations))
    write_table(folder, "province_sheet", list(provinces))
    write_table(folder, "region_sheet", list(regions))
    write_table(folder, "factory_type_sheet", list(factory_types))
    write_table(folder, "factory_area_sheet", list(factory_areas))
    write_table(folder, "burned_area_sheet", list(burned_areas))
    write_table(folder, "level_sheet", list(levels))
    return folder
