"""Queries that explain levels: factors, shifts of single stations, seasons, and provinces among their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.base_sql import BASE_SQL
from airshed.jobs.inputs import Inputs
from airshed.plans import areas, areas_in_space, factors, reports, series


def province_factor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """What wildfire, nearby wildfire and factory area add to levels, lasting differences between areas and years aside."""
    i = Inputs(spark, data_dir)
    return factors.factor_panel(factors.panel_observations(areas.pm_fire_factory(i.placed, i.burned, i.factories), i.provinces))


def station_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a station's level jumped against its region."""
    return series.level_shifts(series.station_ratios(Inputs(spark, data_dir).placed))


def seasonal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, season and remainder of each province's monthly means."""
    return series.seasonal_components(reports.monthly_trend_by_province(Inputs(spark, data_dir).placed))


def province_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where provinces with much wildfire lie together, year by year."""
    i = Inputs(spark, data_dir)
    return areas_in_space.hot_spots(areas.burned_by_province_year(i.burned), areas_in_space.province_centres(i.stations))


def measure_effect_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far levels changed per province and year beyond the rest of the region."""
    return areas_in_space.measure_effects(Inputs(spark, data_dir).placed)


def haze_lead_lag(spark: SparkSession, data_dir: str, longest_lag: int = 5) -> DataFrame:
    """In which provinces haze tends to rise days before it does in another."""
    return areas_in_space.haze_lead_lag(reports.province_daily_mean(Inputs(spark, data_dir).placed), longest_lag)


# -- reference SQL (DuckDB) -------------------------------------------------------

MEASURE_EFFECT_BY_PROVINCE_SQL = BASE_SQL + """,
monthly AS (
  SELECT region_id, province_id, CAST(year(date) AS INTEGER) AS year, month(date) AS month, avg(value) AS mean
  FROM placed WHERE region_id IS NOT NULL AND province_id IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3, 4
),
changes AS (
  SELECT m.*, m.mean - b.mean AS change FROM monthly m JOIN monthly b ON m.province_id = b.province_id AND m.year = b.year + 1 AND m.month = b.month
),
compared AS (
  SELECT a.province_id, a.year, a.month, any_value(a.change) AS own, avg(o.change) AS others
  FROM changes a JOIN changes o ON a.region_id = o.region_id AND a.year = o.year AND a.month = o.month AND a.province_id <> o.province_id GROUP BY 1, 2, 3
),
effects AS (
  SELECT province_id, year, count(*) AS month_count, avg(own) AS own_change, avg(others) AS region_change, avg(own) - avg(others) AS effect FROM compared GROUP BY 1, 2
)
SELECT *, (SELECT count(*) FILTER (WHERE abs(o.effect) > abs(e.effect) - 0.000001) / count(*) FROM effects o WHERE o.year = e.year) AS chance_share FROM effects e"""

HAZE_LEAD_LAG_SQL = BASE_SQL + """,
daily AS (SELECT province_id, date, avg(value) AS v FROM placed WHERE province_id IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2),
changes AS (SELECT a.province_id, a.date, a.v - b.v AS c FROM daily a JOIN daily b ON a.province_id = b.province_id AND a.date = b.date + 1),
lagged AS (
  SELECT s.province_id AS source_province_id, t.province_id AS target_province_id, CAST(t.date - s.date AS INTEGER) AS lag_days, s.c AS x, t.c AS y
  FROM changes t JOIN changes s ON s.date BETWEEN t.date - 5 AND t.date AND s.province_id <> t.province_id
),
found AS (
  SELECT source_province_id, target_province_id, lag_days, corr(x, y) AS correlation, count(*) AS day_count FROM lagged
  GROUP BY 1, 2, 3 HAVING count(*) >= 30 AND min(x) < max(x) AND min(y) < max(y)
),
best AS (SELECT *, max(correlation) OVER (PARTITION BY source_province_id, target_province_id) AS most FROM found)
SELECT source_province_id, target_province_id, lag_days, correlation, day_count FROM best WHERE correlation > most - 0.000001
QUALIFY row_number() OVER (PARTITION BY source_province_id, target_province_id ORDER BY lag_days) = 1"""
