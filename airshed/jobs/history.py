"""Queries that keep what was true on a day: places of stations, totals of all levels, and daily summaries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.base_sql import BASE_SQL, PROVINCE_TEXT_SQL
from airshed.jobs.inputs import Inputs
from airshed.plans import cube, places, stations, summaries
from airshed.session import new_scratch_path
from airshed.storage.warehouse import Warehouse


def readings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the province and region its station stood in on that day, by the written history of places."""
    i = Inputs(spark, data_dir)
    wh = Warehouse(spark, new_scratch_path(spark, "places"))
    wh.replace("station_places", places.station_places(i.parsed_payloads, i.province_rows, i.stored_stations), uuid.uuid4().hex[:8])
    return places.readings_as_of(i.readings, wh.read("station_places"), i.provinces)


def suggest_province_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province names nearest to each misspelt one in station addresses."""
    i = Inputs(spark, data_dir)
    return stations.suggest_names(stations.unmatched_names(i.station_rejects), i.province_rows)


def reading_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals of every level of area and period in one table."""
    return cube.reading_cube(Inputs(spark, data_dir).placed)


def reading_sketches(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Usual readings and reporting stations of the last ``days`` days per region and day, from written daily summaries alone."""
    wh = Warehouse(spark, new_scratch_path(spark, "summaries"))
    wh.replace("daily_summaries", summaries.daily_summaries(Inputs(spark, data_dir).placed), uuid.uuid4().hex[:8])
    return summaries.trailing_spans(wh.read("daily_summaries"), days)


# -- reference SQL (DuckDB) -------------------------------------------------------

READINGS_AS_OF_SQL = BASE_SQL + f""",
addressed AS (
  SELECT station_code, fetched_at, fetch_id, rtrim(string_split(area, ', ')[3], ' ') AS raw_province FROM parsed_payloads
  WHERE outcome = 'accepted' AND station_code IS NOT NULL AND len(string_split(area, ', ')) >= 3
),
placings AS (
  SELECT a.station_code, CAST(a.fetched_at AS DATE) AS day, arg_max(n.province_id, (a.fetched_at, a.fetch_id)) AS province_id
  FROM addressed a JOIN province_names n ON n.province_name = {PROVINCE_TEXT_SQL} GROUP BY 1, 2
),
first_placing AS (SELECT station_code, arg_min(province_id, day) AS province_id FROM placings GROUP BY 1),
stood AS (
  SELECT r.date, r.station_code, r.value, coalesce(p.province_id, s.province_id, f.province_id) AS province_id
  FROM readings r
  ASOF LEFT JOIN placings p ON r.station_code = p.station_code AND r.date >= p.day
  LEFT JOIN stored_stations s ON r.station_code = s.station_code
  LEFT JOIN first_placing f ON r.station_code = f.station_code
)
SELECT s.date, s.station_code, s.value, s.province_id, p.region_id FROM stood s LEFT JOIN provinces p ON s.province_id = p.province_id"""

READING_CUBE_SQL = BASE_SQL + """,
dated AS (SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM placed)
SELECT
  CASE WHEN grouping(station_code) = 0 THEN 'station' WHEN grouping(province_id) = 0 THEN 'province' WHEN grouping(region_id) = 0 THEN 'region' ELSE 'country' END AS area_level,
  region_id, province_id, station_code,
  CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS period_level,
  year, month, count(value) AS reading_count, count(DISTINCT station_code) FILTER (WHERE value IS NOT NULL) AS station_count,
  avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM dated GROUP BY GROUPING SETS (
  (), (year), (year, month), (region_id), (region_id, year), (region_id, year, month),
  (region_id, province_id), (region_id, province_id, year), (region_id, province_id, year, month),
  (region_id, province_id, station_code), (region_id, province_id, station_code, year), (region_id, province_id, station_code, year, month)
)
HAVING count(*) > 0"""
