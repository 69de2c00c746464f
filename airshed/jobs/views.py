"""The reporting views as SQL over the tables of a warehouse.

The views outlive the session and store nothing: each report derives the rows it
asks for from the base tables. They show the same rows as the DataFrames of
``airshed.plans.marts``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import functions as F

from airshed.operators.bands import MAX_BUCKETS_PER_BAND, usable_bands
from airshed.plans.marts import MEAN_DECIMALS
from airshed.storage.warehouse import Warehouse, few_listing_tasks

# The rows that the views share. ``{width}`` is the width of the buckets that bands are looked up by.
SHARED_SQL = """WITH readings AS ({readings}),
stations AS ({stations}),
provinces AS (
  SELECT province_id, IF(count(region_id) = count(*) AND min(region_id) = max(region_id), min(region_id), NULL) AS region_id
  FROM ({provinces}) GROUP BY province_id
),
bands AS (
  SELECT level, min, max, explode(sequence(min DIV {width}, max DIV {width})) AS bucket
  FROM ({levels}) WHERE min <= max
)
"""


def _band_of(value: str, alias: str) -> str:
    """A join to the bands that hold ``value``, cut to an integer."""
    cut = f"try_cast({value} AS BIGINT)"
    return f"LEFT JOIN bands {alias} ON {alias}.bucket = {cut} DIV {{width}} AND {cut} BETWEEN {alias}.min AND {alias}.max"


VIEWS_SQL = {
    "enriched_readings": f"""SELECT r.station_code, s.province_id, r.date, r.value, b.level, p.region_id
FROM readings r
LEFT JOIN stations s ON r.station_code = s.station_code
LEFT JOIN provinces p ON s.province_id = p.province_id
{_band_of("r.value", "b")}""",
    "station_summary": f"""SELECT station_code, avg, a.level AS avg_level, t.max, h.level AS max_level, t.min, l.level AS min_level
FROM (
  SELECT station_code, floor(round(avg(value), {MEAN_DECIMALS})) AS avg, round(max(value), 0) AS max, round(min(value), 0) AS min
  FROM readings GROUP BY station_code
) t
{_band_of("t.avg", "a")}
{_band_of("t.max", "h")}
{_band_of("t.min", "l")}""",
    "reading_calendar": """SELECT date, date_format(date, 'MMM') AS month_name, year(date) AS year, month(date) AS month_number
FROM (SELECT explode(sequence(min(date), max(date))) AS date FROM readings)""",
    "burned_areas_dated": """SELECT year, province_id, burned_area, concat(ce, '-1-1') AS date_string, CAST(try_make_timestamp(try_cast(ce AS INT), 1, 1, 0, 0, 0) AS DATE) AS date
FROM (SELECT *, IF(year > 2500, year - 543, year) AS ce FROM ({burned_areas}))""",
}
VIEW_NAMES = tuple(VIEWS_SQL)
#: The views whose rows change with the station service's answers.
ANSWER_VIEWS = ("enriched_readings", "station_summary", "reading_calendar")


def create_views(wh: Warehouse, names: Iterable[str], readings_sql: str, stations_sql: str) -> None:
    """Create the named views in the catalog, over the given readings and stations."""
    widest = usable_bands(wh.read("levels")).agg(F.max(F.col("max") - F.col("min") + 1)).first()[0] or 1
    tables = {name: wh.select_sql(name) for name in ("provinces", "levels", "burned_areas") if wh.exists(name)}
    for name in names:
        text = (SHARED_SQL + VIEWS_SQL[name]).format(readings=readings_sql, stations=stations_sql, width=-(-widest // MAX_BUCKETS_PER_BAND), **tables)
        with few_listing_tasks(wh.spark):
            wh.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {text}")


def publish_warehouse_views(wh: Warehouse) -> None:
    """Point all reporting views at the current tables of the warehouse."""
    create_views(wh, VIEW_NAMES, wh.select_sql("readings"), wh.select_sql("stations"))
