"""All totals of readings by level of area and period, from one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.plans.reports import with_year_month

AREAS = {"country": [], "region": ["region_id"], "province": ["region_id", "province_id"], "station": ["region_id", "province_id", "station_code"]}
PERIODS = {"all": [], "year": ["year"], "month": ["year", "month"]}


def _level(levels: dict[str, list[str]]) -> Column:
    """The finest level whose columns a row is grouped by."""
    name = F.lit(None).cast("string")
    for level, columns in levels.items():
        name = F.when(F.grouping(columns[-1]) == 0, F.lit(level)).otherwise(name) if columns else F.lit(level)
    return name


def reading_cube(placed: DataFrame) -> DataFrame:
    """Counts, distinct stations, mean, minimum and maximum for every pairing of area and period level.

    Readings are first summed up per station and month, so that only those sums
    are spread over the twelve pairings. Columns that a level lacks are NULL; an
    unknown region or province is a group of its own.
    """
    keys = ["region_id", "province_id", "station_code", "year", "month"]
    monthly = with_year_month(placed).groupBy(*keys).agg(
        F.count("value").alias("n"), F.sum("value").alias("total"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    pairings = [area + period for area in AREAS.values() for period in PERIODS.values()]
    cube = monthly.groupingSets(pairings, *keys).agg(
        _level(AREAS).alias("area_level"),
        _level(PERIODS).alias("period_level"),
        F.sum("n").alias("reading_count"),
        F.count_distinct(F.when(F.col("n") > 0, F.col("station_code"))).alias("station_count"),
        F.sum("total").alias("total"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )
    mean = F.when(F.col("reading_count") > 0, F.col("total") / F.col("reading_count"))
    return cube.select("area_level", *keys[:3], "period_level", "year", "month", "reading_count", "station_count", mean.alias("avg_value"), "min_value", "max_value")
