"""Data-quality queries over the raw tabs, landed answers and loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.base_sql import BASE_SQL, date_sql, number_sql
from airshed.jobs.inputs import Inputs
from airshed.plans import quality, readings, sheets


def sheet_quality_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, bad-date, bad-value and repeated-row counts per raw station code."""
    return quality.sheet_quality_by_station(Inputs(spark, data_dir).raw("pm25_sheet"))


def sheet_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows occurring more than once, with their number of copies."""
    return quality.duplicate_rows(Inputs(spark, data_dir).raw("pm25_sheet"))


def conflicting_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """History station-days carrying two or more distinct values."""
    return quality.conflicting_days(Inputs(spark, data_dir).history)


def fetch_health_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the fetches of each requested station ended."""
    return quality.fetch_health(Inputs(spark, data_dir).parsed_payloads)


def fact_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact ids that no dimension row carries (NULL ids included)."""
    i = Inputs(spark, data_dir)
    provinces, types = i.province_rows, i.factory_type_rows
    return (
        quality.missing_references(i.burned, "burned_areas", "province_id", provinces, "province_id")
        .unionByName(quality.missing_references(i.factories, "factory_areas", "province_id", provinces, "province_id"))
        .unionByName(quality.missing_references(i.factories, "factory_areas", "factory_type_id", types, "factory_type_id"))
    )


def band_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, inverted and overlapping air-quality bands."""
    return quality.band_problems(sheets.levels(Inputs(spark, data_dir).raw("level_sheet")))


def refresh_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input row of a readings refresh accounted for: unreadable, rejected, used or overridden."""
    i = Inputs(spark, data_dir)
    return readings.reconcile(i.parsed_payloads, i.history, i.stored_readings)


# -- reference SQL (DuckDB) -------------------------------------------------------

SHEET_QUALITY_BY_STATION_SQL = f"""
WITH rows AS (
  SELECT date, station_code, value,
    row_number() OVER (PARTITION BY date, station_code, value) AS copy_no
  FROM pm25_sheet
)
SELECT station_code, count(*) AS row_count,
  count(*) FILTER (WHERE {date_sql('date')} IS NULL) AS bad_date_count,
  count(*) FILTER (WHERE {number_sql('value')} IS NULL) AS bad_value_count,
  count(*) FILTER (WHERE copy_no > 1) AS duplicate_count
FROM rows GROUP BY station_code"""

SHEET_DUPLICATE_ROWS_SQL = """
SELECT date, station_code, value, count(*) AS copies FROM pm25_sheet GROUP BY ALL HAVING count(*) >= 2"""

CONFLICTING_STATION_DAYS_SQL = BASE_SQL + """
SELECT date, station_code, count(DISTINCT value) AS distinct_values, count(*) AS row_count,
  min(value) AS min_value, max(value) AS max_value
FROM typed_history WHERE date IS NOT NULL AND station_code IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2"""

FETCH_HEALTH_BY_STATION_SQL = BASE_SQL + """
SELECT requested_id, count(*) AS fetch_count,
  count(*) FILTER (WHERE outcome = 'accepted') AS accepted_count,
  count(*) FILTER (WHERE outcome = 'no_response') AS no_response_count,
  count(*) FILTER (WHERE outcome = 'http_error') AS http_error_count,
  count(*) FILTER (WHERE outcome = 'not_json') AS not_json_count,
  count(*) FILTER (WHERE outcome = 'accepted') / count(*) AS success_ratio,
  max(fetched_at) FILTER (WHERE outcome = 'accepted') AS last_accepted_at
FROM parsed_payloads GROUP BY requested_id"""

FACT_REFERENCE_CHECK_SQL = BASE_SQL + """,
known_provinces AS (SELECT DISTINCT province_id FROM provinces WHERE province_id IS NOT NULL),
known_types AS (SELECT DISTINCT factory_type_id FROM factory_types WHERE factory_type_id IS NOT NULL)
SELECT 'burned_areas' AS fact, 'province_id' AS id_column, province_id AS id, count(*) AS row_count FROM burned
WHERE province_id IS NULL OR province_id NOT IN (SELECT province_id FROM known_provinces) GROUP BY 3
UNION ALL
SELECT 'factory_areas', 'province_id', province_id, count(*) FROM factories
WHERE province_id IS NULL OR province_id NOT IN (SELECT province_id FROM known_provinces) GROUP BY 3
UNION ALL
SELECT 'factory_areas', 'factory_type_id', factory_type_id, count(*) FROM factories
WHERE factory_type_id IS NULL OR factory_type_id NOT IN (SELECT factory_type_id FROM known_types) GROUP BY 3"""

BAND_TABLE_CHECK_SQL = BASE_SQL + """,
bands AS (SELECT * FROM levels WHERE level IS NOT NULL),
good AS (SELECT * FROM bands WHERE min IS NOT NULL AND max IS NOT NULL AND min <= max)
SELECT 'open_bound' AS kind, level AS level_a, CAST(NULL AS BIGINT) AS level_b FROM bands WHERE min IS NULL OR max IS NULL
UNION ALL SELECT 'inverted', level, NULL FROM bands WHERE min > max
UNION ALL SELECT 'overlap', a.level, b.level FROM good a JOIN good b
  ON a.level < b.level AND a.min <= b.max AND b.min <= a.max"""


REFRESH_RECONCILIATION_SQL = BASE_SQL + """,
names AS (SELECT * FROM (VALUES (0, 'live'), (1, 'history'), (2, 'stored')) AS t(r, source)),
held AS (SELECT r, date, station_code, max(value) AS value FROM sources WHERE date IS NOT NULL AND station_code IS NOT NULL GROUP BY 1, 2, 3),
judged AS (
  SELECT h.r, h.r > m.best AS beaten, h.value IS DISTINCT FROM f.value AS differs
  FROM held h JOIN merged m USING (date, station_code) JOIN readings f USING (date, station_code)
)
SELECT source,
  CASE r WHEN 0 THEN (SELECT count(*) FROM station_payloads) ELSE (SELECT count(*) FROM sources s WHERE s.r = n.r) END AS input_count,
  CASE r WHEN 0 THEN (SELECT count(*) FROM parsed_payloads WHERE outcome <> 'accepted') ELSE 0 END AS unreadable_count,
  (SELECT count(*) FROM sources s WHERE s.r = n.r AND (date IS NULL OR station_code IS NULL)) AS rejected_count,
  (SELECT count(*) FROM judged j WHERE j.r = n.r) AS key_count,
  (SELECT count(*) FROM judged j WHERE j.r = n.r AND NOT beaten) AS used_count,
  (SELECT count(*) FROM judged j WHERE j.r = n.r AND beaten) AS overridden_count,
  (SELECT count(*) FROM judged j WHERE j.r = n.r AND beaten AND differs) AS changed_count
FROM names n"""
