"""Queries on regions, harmful days, pollutants and long-term trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.base_sql import BASE_SQL, number_sql
from airshed.jobs.inputs import Inputs
from airshed.plans import trends


def region_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean reading and number of reporting stations per region."""
    return trends.region_daily_mean(Inputs(spark, data_dir).placed)


def province_exceedance_share_by_month(spark: SparkSession, data_dir: str, threshold: int = 4) -> DataFrame:
    """Per province and month, the share of station-days at or above a harmful level."""
    return trends.exceedance_share_by_month(Inputs(spark, data_dir).enriched, threshold)


def province_trend_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the readings of each province rise or fall over the years, seasons aside."""
    return trends.trend_significance(Inputs(spark, data_dir).placed)


def pollutant_index_by_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pollutant's highest index per station and day, and which one dominates."""
    return trends.pollutant_index(Inputs(spark, data_dir).parsed_payloads)


# -- reference SQL (DuckDB) -------------------------------------------------------

REGION_DAILY_MEAN_SQL = BASE_SQL + """
SELECT region_id, date, count(DISTINCT CASE WHEN value IS NOT NULL THEN station_code END) AS station_count, avg(value) AS avg_value
FROM placed GROUP BY 1, 2"""

PROVINCE_EXCEEDANCE_SHARE_BY_MONTH_SQL = BASE_SQL + """,
per_day AS (SELECT province_id, station_code, date, max(level) AS level FROM enriched WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT province_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS station_days,
  count(*) FILTER (WHERE level >= 4) AS exceedance_days, count(*) FILTER (WHERE level >= 4) / count(*) AS exceedance_share
FROM per_day GROUP BY 1, 2, 3"""

PROVINCE_TREND_SIGNIFICANCE_SQL = BASE_SQL + """,
means AS (
  SELECT province_id, year(date) AS y, month(date) AS m, avg(value) AS v FROM placed
  WHERE province_id IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3
),
pairs AS (
  SELECT a.province_id, CASE WHEN abs(b.v - a.v) < 0.000001 THEN CAST(0 AS DOUBLE) ELSE (b.v - a.v) / (b.y - a.y) END AS slope
  FROM means a JOIN means b ON a.province_id = b.province_id AND a.m = b.m AND a.y < b.y
),
spread AS (
  SELECT province_id, sqrt(sum(n * (n - 1) * (2 * n + 5) / 18)) AS d
  FROM (SELECT province_id, m, count(*) AS n FROM means GROUP BY 1, 2) GROUP BY 1
),
tested AS (
  SELECT province_id, count(*) AS pair_count, median(slope) AS slope_per_year, CAST(sum(sign(slope)) AS BIGINT) AS s FROM pairs GROUP BY 1
),
scored AS (
  SELECT t.*, CASE WHEN s > 0 THEN (s - 1) / d WHEN s < 0 THEN (s + 1) / d ELSE CAST(0 AS DOUBLE) END AS z
  FROM tested t JOIN spread USING (province_id)
)
SELECT *, CASE WHEN z >= 1.96 THEN 'rising' WHEN z <= -1.96 THEN 'falling' ELSE 'none' END AS trend FROM scored"""


def _index_sql(name: str, field: str) -> str:
    text = f"json_extract_string(p.body, '$.AQILast.{field}.aqi')"
    return f"max({number_sql(text)}) AS {name}"


POLLUTANT_INDEX_BY_STATION_DAY_SQL = BASE_SQL + f""",
indexed AS (
  SELECT l.station_code, l.date, {", ".join(_index_sql(name, field) for name, field in trends.POLLUTANTS.items())}
  FROM live l JOIN station_payloads p USING (fetch_id) WHERE l.station_code IS NOT NULL AND l.date IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE greatest({", ".join(trends.POLLUTANTS)}) {" ".join(f"WHEN {name} THEN '{name}'" for name in trends.POLLUTANTS)} END AS dominant
FROM indexed"""
