"""Reporting queries over a folder of raw tables.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.base_sql import BASE_SQL, trunc_sql
from airshed.jobs.inputs import Inputs
from airshed.plans import areas, marts, reports


def enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merged reading with its air-quality level, province and region."""
    return Inputs(spark, data_dir).enriched


def value_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The air-quality level of every distinct value of the readings history."""
    i = Inputs(spark, data_dir)
    return marts.value_levels(i.history, i.levels)


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: floored mean, rounded maximum and minimum, each with its level."""
    i = Inputs(spark, data_dir)
    return marts.station_summary(i.readings, i.levels)


def reading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily calendar over the span of reading dates."""
    return marts.reading_calendar(Inputs(spark, data_dir).readings)


def burned_areas_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Burned-area rows with the Common Era start of their year."""
    return marts.burned_areas_dated(Inputs(spark, data_dir).burned)


def conform_burned_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return areas.conform_burned(i.burned, i.provinces)


def conform_factory_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return areas.conform_factories(i.factories, i.provinces)


def monthly_trend_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend_by_province(Inputs(spark, data_dir).placed)


def yearly_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_trend_by_region(Inputs(spark, data_dir).placed)


def station_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_monthly_trend(Inputs(spark, data_dir).readings)


def level_distribution_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.level_distribution(Inputs(spark, data_dir).enriched)


def province_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.province_daily_mean(Inputs(spark, data_dir).placed)


def worst_day_per_province_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.worst_day(reports.province_daily_mean(Inputs(spark, data_dir).placed))


def latest_reading_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_reading(Inputs(spark, data_dir).readings)


def exceedance_days_by_station_year(spark: SparkSession, data_dir: str, threshold: int = 4) -> DataFrame:
    return reports.exceedance_days(Inputs(spark, data_dir).enriched, threshold)


def rolling_7day_mean(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    return reports.rolling_mean(Inputs(spark, data_dir).readings, days)


def reading_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.anomaly_flags(Inputs(spark, data_dir).readings)


def pollution_episodes(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    return reports.pollution_episodes(Inputs(spark, data_dir).enriched, threshold)


def year_over_year_province_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.year_over_year(Inputs(spark, data_dir).placed)


def top_stations_by_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_stations_by_month(reports.station_monthly_trend(Inputs(spark, data_dir).readings), k)


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.level_transitions(Inputs(spark, data_dir).enriched)


def calendar_reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Inputs(spark, data_dir).readings
    return reports.calendar_coverage(marts.reading_calendar(r), r)


def approx_value_quantiles_by_province_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.value_quantiles_by_province_month(Inputs(spark, data_dir).placed)


def approx_distinct_stations_by_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stations_by_region_day(Inputs(spark, data_dir).placed)


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.coverage_gaps(Inputs(spark, data_dir).readings)


def stale_stations(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.stale_stations(i.stations, i.readings, days)


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.orphan_readings(i.readings, i.stations)


def burned_area_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return areas.burned_by_region_year(i.burned, i.provinces)


def factory_area_by_region_type(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return areas.factory_by_region_type(i.factories, i.provinces, i.factory_types)


def factory_type_share_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.factory_type_share(Inputs(spark, data_dir).factories)


def province_rank_by_burned_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.province_rank_by_burned(Inputs(spark, data_dir).burned)


def pm_fire_factory_by_province_year(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return areas.pm_fire_factory(i.placed, i.burned, i.factories)


def pm_burned_area_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return areas.pm_burned_correlation(areas.pm_fire_factory(i.placed, i.burned, i.factories), i.provinces)


# -- reference SQL (DuckDB) -------------------------------------------------------
# Each constant states one query in plain SQL over the raw tables; the tests
# compare it with the DataFrame result.

ENRICHED_READINGS_SQL = BASE_SQL + "SELECT station_code, province_id, date, value, level, region_id FROM enriched"

STATION_SUMMARY_SQL = BASE_SQL + f""",
stats AS (
  SELECT station_code, CAST(floor(round(avg(value), 9)) AS BIGINT) AS avg, round(max(value)) AS max, round(min(value)) AS min
  FROM readings GROUP BY station_code
)
SELECT s.station_code, s.avg, a.level AS avg_level, s.max, x.level AS max_level, s.min, n.level AS min_level
FROM stats s
LEFT JOIN usable_levels a ON s.avg BETWEEN a.min AND a.max
LEFT JOIN usable_levels x ON {trunc_sql('s.max')} BETWEEN x.min AND x.max
LEFT JOIN usable_levels n ON {trunc_sql('s.min')} BETWEEN n.min AND n.max"""

READING_CALENDAR_SQL = BASE_SQL + """,
span AS (SELECT min(date) AS lo, max(date) AS hi FROM readings),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span WHERE lo IS NOT NULL)
SELECT date, strftime(date, '%b') AS month_name, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_number
FROM days"""

BURNED_AREAS_DATED_SQL = BASE_SQL + "SELECT year, province_id, burned_area, date_string, date FROM burned_dated"

CONFORM_BURNED_AREAS_SQL = BASE_SQL + """
SELECT b.year, b.province_id, p.region_id, b.burned_area
FROM burned b LEFT JOIN (SELECT * FROM provinces WHERE province_id IS NOT NULL) p ON b.province_id = p.province_id"""

CONFORM_FACTORY_AREAS_SQL = BASE_SQL + """
SELECT f.factory_type_id, f.province_id, p.region_id, f.province_factory_area
FROM factories f LEFT JOIN (SELECT * FROM provinces WHERE province_id IS NOT NULL) p ON f.province_id = p.province_id"""

_STATS = """count(value) AS reading_count,
  count(DISTINCT CASE WHEN value IS NOT NULL THEN station_code END) AS station_count,
  avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value"""

MONTHLY_TREND_BY_PROVINCE_SQL = BASE_SQL + f"""
SELECT province_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, {_STATS}
FROM placed GROUP BY 1, 2, 3"""

YEARLY_TREND_BY_REGION_SQL = BASE_SQL + f"""
SELECT region_id, CAST(year(date) AS INTEGER) AS year, {_STATS}
FROM placed GROUP BY 1, 2"""

STATION_MONTHLY_TREND_SQL = BASE_SQL + """
SELECT station_code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  count(value) AS reading_count, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM readings GROUP BY 1, 2, 3"""

LEVEL_DISTRIBUTION_BY_PROVINCE_SQL = BASE_SQL + "SELECT province_id, level, count(*) AS reading_count FROM enriched GROUP BY 1, 2"

PROVINCE_DAILY_MEAN_SQL = BASE_SQL + """
SELECT province_id, date, count(value) AS reading_count, avg(value) AS avg_value FROM placed GROUP BY 1, 2"""

WORST_DAY_PER_PROVINCE_YEAR_SQL = BASE_SQL + """,
daily AS (SELECT province_id, date, avg(value) AS avg_value FROM placed GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY province_id, year(date) ORDER BY avg_value DESC, date ASC) AS rn
  FROM daily WHERE province_id IS NOT NULL AND avg_value IS NOT NULL
)
SELECT province_id, CAST(year(date) AS INTEGER) AS year, date AS worst_date, avg_value AS daily_mean FROM ranked WHERE rn = 1"""

LATEST_READING_PER_STATION_SQL = BASE_SQL + """
SELECT station_code, max(date) AS latest_date, arg_max(value, date) AS value
FROM readings WHERE value IS NOT NULL GROUP BY station_code"""

EXCEEDANCE_DAYS_BY_STATION_YEAR_SQL = BASE_SQL + """,
per_day AS (
  SELECT station_code, date, bool_or(value IS NOT NULL) AS has, bool_or(level >= 4) AS high FROM enriched GROUP BY 1, 2
)
SELECT station_code, CAST(year(date) AS INTEGER) AS year, count(*) AS reading_days,
  count(*) FILTER (WHERE high) AS exceedance_days,
  count(*) FILTER (WHERE high) / count(*) AS exceedance_share
FROM per_day WHERE has GROUP BY 1, 2"""

ROLLING_7DAY_MEAN_SQL = BASE_SQL + """
SELECT station_code, date, value,
  count(value) OVER w AS window_count, avg(value) OVER w AS mean_7d
FROM readings
WINDOW w AS (PARTITION BY station_code ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

READING_ANOMALY_FLAGS_SQL = BASE_SQL + """,
scored AS (
  SELECT station_code, date, value,
    count(value) OVER w AS window_count, avg(value) OVER w AS m, stddev_samp(value) OVER w AS sd
  FROM readings WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY station_code ORDER BY date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT station_code, date, value, window_count,
  CASE WHEN window_count >= 2 AND sd <> 0 THEN (value - m) / sd END AS z_score,
  coalesce(window_count >= 10 AND abs(CASE WHEN window_count >= 2 AND sd <> 0 THEN (value - m) / sd END) >= 3, false) AS is_anomaly
FROM scored"""

POLLUTION_EPISODES_SQL = BASE_SQL + """,
per_day AS (
  SELECT station_code, date, bool_or(level >= 3) AS high, max(value) AS peak FROM enriched GROUP BY 1, 2
),
islands AS (
  SELECT *, date_diff('day', DATE '1970-01-01', date) - row_number() OVER (PARTITION BY station_code ORDER BY date) AS island
  FROM per_day WHERE high
)
SELECT station_code, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days, max(peak) AS peak_value
FROM islands GROUP BY station_code, island"""

YEAR_OVER_YEAR_PROVINCE_CHANGE_SQL = BASE_SQL + """,
yearly AS (
  SELECT province_id, CAST(year(date) AS INTEGER) AS year, avg(value) AS avg_value
  FROM placed WHERE province_id IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2
)
SELECT y.province_id, y.year, y.avg_value, p.avg_value AS prev_avg,
  CASE WHEN p.avg_value IS NOT NULL AND p.avg_value <> 0 THEN y.avg_value / p.avg_value - 1 END AS change_ratio
FROM yearly y LEFT JOIN yearly p ON p.province_id = y.province_id AND p.year = y.year - 1"""

TOP_STATIONS_BY_MONTH_SQL = BASE_SQL + """,
monthly AS (
  SELECT station_code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    count(value) AS reading_count, avg(value) AS avg_value
  FROM readings GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY avg_value DESC, station_code ASC) AS INTEGER) AS rank
  FROM monthly WHERE reading_count >= 1
)
SELECT year, month, rank, station_code, avg_value FROM ranked WHERE rank <= 10"""

LEVEL_TRANSITIONS_SQL = BASE_SQL + """,
per_day AS (SELECT station_code, date, min(level) AS level FROM enriched WHERE level IS NOT NULL GROUP BY 1, 2)
SELECT a.station_code, a.level AS from_level, b.level AS to_level, count(*) AS transitions
FROM per_day a JOIN per_day b ON a.station_code = b.station_code AND b.date = a.date + 1
GROUP BY 1, 2, 3"""

CALENDAR_READING_COVERAGE_SQL = BASE_SQL + """,
span AS (SELECT min(date) AS lo, max(date) AS hi FROM readings),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span WHERE lo IS NOT NULL),
per_day AS (SELECT date, count(*) AS n FROM readings WHERE value IS NOT NULL GROUP BY date)
SELECT d.date, CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month_number,
  coalesce(p.n, 0) AS station_count
FROM days d LEFT JOIN per_day p ON d.date = p.date"""

APPROX_VALUE_QUANTILES_BY_PROVINCE_MONTH_SQL = BASE_SQL + """,
valued AS (
  SELECT province_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, value,
    row_number() OVER (PARTITION BY province_id, year(date), month(date) ORDER BY value) AS pos,
    count(*) OVER (PARTITION BY province_id, year(date), month(date)) AS n
  FROM placed WHERE value IS NOT NULL
)
SELECT province_id, year, month, max(n) AS reading_count,
  max(value) FILTER (WHERE pos = greatest(1, ceil(0.5 * n))) AS p50,
  max(value) FILTER (WHERE pos = greatest(1, ceil(0.9 * n))) AS p90,
  max(value) FILTER (WHERE pos = greatest(1, ceil(0.99 * n))) AS p99
FROM valued GROUP BY 1, 2, 3"""

APPROX_DISTINCT_STATIONS_BY_REGION_DAY_SQL = BASE_SQL + """
SELECT region_id, date, count(DISTINCT station_code) AS station_count FROM placed WHERE value IS NOT NULL GROUP BY 1, 2"""

STATION_COVERAGE_GAPS_SQL = BASE_SQL + """
SELECT station_code, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days_present,
  CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS days_missing
FROM readings WHERE value IS NOT NULL GROUP BY station_code"""

STALE_STATIONS_SQL = BASE_SQL + """,
newest AS (SELECT max(date) AS d FROM readings WHERE value IS NOT NULL),
latest AS (SELECT station_code, max(date) AS latest_date FROM readings WHERE value IS NOT NULL GROUP BY station_code)
SELECT s.station_code, s.province_id, l.latest_date, CAST(date_diff('day', l.latest_date, n.d) AS INTEGER) AS days_since
FROM stations s LEFT JOIN latest l ON s.station_code = l.station_code CROSS JOIN newest n
WHERE l.latest_date IS NULL OR l.latest_date < n.d - 7"""

ORPHAN_READINGS_SQL = BASE_SQL + """
SELECT station_code, count(*) AS reading_count, min(date) AS first_date, max(date) AS last_date
FROM readings WHERE station_code NOT IN (SELECT station_code FROM stations WHERE station_code IS NOT NULL)
GROUP BY station_code"""

BURNED_AREA_BY_REGION_YEAR_SQL = BASE_SQL + """,
conformed AS (
  SELECT b.*, p.region_id FROM burned_dated b
  LEFT JOIN (SELECT * FROM provinces WHERE province_id IS NOT NULL) p ON b.province_id = p.province_id
)
SELECT region_id, CAST(year(date) AS INTEGER) AS ce_year, CAST(sum(burned_area) AS DECIMAL(38,4)) AS total_burned_area,
  count(DISTINCT CASE WHEN burned_area IS NOT NULL THEN province_id END) AS province_count, count(*) AS row_count
FROM conformed GROUP BY 1, 2"""

FACTORY_AREA_BY_REGION_TYPE_SQL = BASE_SQL + """,
conformed AS (
  SELECT f.*, p.region_id FROM factories f
  LEFT JOIN (SELECT * FROM provinces WHERE province_id IS NOT NULL) p ON f.province_id = p.province_id
),
agg AS (
  SELECT region_id, factory_type_id, CAST(sum(province_factory_area) AS DECIMAL(38,4)) AS total_area,
    count(DISTINCT CASE WHEN province_factory_area IS NOT NULL THEN province_id END) AS province_count
  FROM conformed GROUP BY 1, 2
)
SELECT a.region_id, a.factory_type_id, t.factory_type_name, a.total_area, a.province_count
FROM agg a LEFT JOIN (SELECT * FROM factory_types WHERE factory_type_id IS NOT NULL) t ON a.factory_type_id = t.factory_type_id"""

FACTORY_TYPE_SHARE_BY_PROVINCE_SQL = BASE_SQL + """,
per AS (
  SELECT province_id, factory_type_id, CAST(sum(province_factory_area) AS DECIMAL(38,4)) AS area FROM factories
  WHERE province_id IS NOT NULL AND factory_type_id IS NOT NULL AND province_factory_area IS NOT NULL GROUP BY 1, 2
)
SELECT province_id, factory_type_id, area,
  CASE WHEN sum(area) OVER (PARTITION BY province_id) <> 0
       THEN CAST(area AS DOUBLE) / CAST(sum(area) OVER (PARTITION BY province_id) AS DOUBLE) END AS share
FROM per"""

PROVINCE_RANK_BY_BURNED_AREA_SQL = BASE_SQL + """,
per AS (
  SELECT CAST(year(date) AS INTEGER) AS ce_year, province_id, CAST(sum(burned_area) AS DECIMAL(38,4)) AS total_burned_area
  FROM burned_dated WHERE province_id IS NOT NULL AND year IS NOT NULL AND burned_area IS NOT NULL GROUP BY 1, 2
)
SELECT ce_year, province_id, total_burned_area,
  CAST(dense_rank() OVER (PARTITION BY ce_year ORDER BY total_burned_area DESC) AS INTEGER) AS rank
FROM per"""

PM_FIRE_FACTORY_CTE = """,
reading_side AS (
  SELECT province_id, CAST(year(date) AS INTEGER) AS year, avg(value) AS avg_value, count(value) AS reading_count
  FROM placed WHERE province_id IS NOT NULL GROUP BY 1, 2
),
fire_side AS (
  SELECT province_id, CAST(year(date) AS INTEGER) AS year, CAST(sum(burned_area) AS DECIMAL(38,4)) AS burned_area
  FROM burned_dated WHERE province_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
),
factory_side AS (
  SELECT province_id, CAST(sum(province_factory_area) AS DECIMAL(38,4)) AS factory_area
  FROM factories WHERE province_id IS NOT NULL GROUP BY 1
),
side_by_side AS (
  SELECT coalesce(r.province_id, f.province_id) AS province_id, coalesce(r.year, f.year) AS year,
    r.avg_value, coalesce(r.reading_count, 0) AS reading_count, f.burned_area, x.factory_area
  FROM reading_side r FULL JOIN fire_side f ON r.province_id = f.province_id AND r.year = f.year
  LEFT JOIN factory_side x ON coalesce(r.province_id, f.province_id) = x.province_id
)"""

PM_FIRE_FACTORY_BY_PROVINCE_YEAR_SQL = BASE_SQL + PM_FIRE_FACTORY_CTE + """
SELECT province_id, year, avg_value, reading_count, burned_area, factory_area FROM side_by_side"""

PM_BURNED_AREA_CORRELATION_SQL = BASE_SQL + PM_FIRE_FACTORY_CTE + """,
pairs AS (
  SELECT p.region_id, s.avg_value AS x, CAST(s.burned_area AS DOUBLE) AS y
  FROM side_by_side s JOIN provinces p ON s.province_id = p.province_id
  WHERE s.avg_value IS NOT NULL AND s.burned_area IS NOT NULL AND p.region_id IS NOT NULL
)
SELECT region_id, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY region_id"""
