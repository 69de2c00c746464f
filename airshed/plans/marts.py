"""The reporting marts: enriched readings, station summary, calendar and dated fires.

These four are published as views for reporting clients. Each is a pure
function of warehouse tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import common_era_year, month_abbreviation, year_start_date, year_start_text
from airshed.functions.parsing import truncate_to_long
from airshed.operators.bands import BandTable, band_join

#: A mean is rounded to this before its floor is taken, since its last digits depend on the order of the rows.
MEAN_DECIMALS = 9


def station_places(stations: DataFrame, provinces: DataFrame) -> DataFrame:
    """station_code -> province_id, region_id for stations with a code.

    Stations and provinces are both dimension tables keyed on their ids, so
    the result holds at most one row per station code.
    """
    prov = provinces.where(F.col("province_id").isNotNull()).select("province_id", "region_id")
    st = stations.where(F.col("station_code").isNotNull()).select("station_code", "province_id")
    return st.join(prov, "province_id", "left").select("station_code", "province_id", "region_id")


def placed_readings(readings: DataFrame, stations: DataFrame, provinces: DataFrame) -> DataFrame:
    """Readings with the province and region of their station (NULL when unknown).

    One row per reading: station codes are matched exactly.
    """
    return readings.join(station_places(stations, provinces), "station_code", "left").select(
        "station_code", "province_id", "date", "value", "region_id"
    )


def enriched_readings(readings: DataFrame, stations: DataFrame, provinces: DataFrame, levels: DataFrame) -> DataFrame:
    """Readings with level, province and region.

    The band probe is the value truncated toward zero (25.9 -> 25,
    -0.5 -> 0). No band or a NULL value gives one row with NULL level;
    overlapping bands give one row per band.
    """
    placed = placed_readings(readings, stations, provinces)
    banded = band_join(placed, truncate_to_long("value"), levels, {"level": "level"})
    return banded.select("station_code", "province_id", "date", "value", "level", "region_id")


def value_levels(readings: DataFrame, levels: DataFrame) -> DataFrame:
    """Each distinct reading value with the level and description of its band (NULL where none matches)."""
    values = readings.where(F.col("value").isNotNull()).select("value").distinct()
    return band_join(values, truncate_to_long("value"), levels, {"level": "level", "description": "description"})


def station_summary(readings: DataFrame, levels: DataFrame) -> DataFrame:
    """Per station: floored mean, rounded extremes, and the band of each.

    One aggregation pass over the readings, then three band lookups against
    the broadcast band table on the per-station rows.
    """
    stats = readings.groupBy("station_code").agg(
        F.floor(F.round(F.avg("value"), MEAN_DECIMALS)).alias("avg"),
        F.round(F.max("value"), 0).alias("max"),
        F.round(F.min("value"), 0).alias("min"),
    )
    bands = BandTable(levels)
    with_avg = band_join(stats, F.col("avg"), bands, {"level": "avg_level"})
    with_max = band_join(with_avg, truncate_to_long("max"), bands, {"level": "max_level"})
    with_min = band_join(with_max, truncate_to_long("min"), bands, {"level": "min_level"})
    return with_min.select("station_code", "avg", "avg_level", "max", "max_level", "min", "min_level")


def reading_calendar(readings: DataFrame) -> DataFrame:
    """One row per day between the first and last reading date, both included.

    The span is one aggregate row; the generated days number at most the
    days of the span, independent of the reading volume.
    """
    span = readings.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        "date",
        month_abbreviation("date").alias("month_name"),
        F.year("date").alias("year"),
        F.month("date").alias("month_number"),
    )


def burned_areas_dated(burned: DataFrame) -> DataFrame:
    """Burned-area rows with the Common Era start of their year."""
    ce = common_era_year(F.col("year"))
    return burned.select(
        "year",
        "province_id",
        "burned_area",
        year_start_text(ce).alias("date_string"),
        year_start_date(ce).alias("date"),
    )


def conform_to_region(fact: DataFrame, provinces: DataFrame, columns: list[str]) -> DataFrame:
    """Fact rows with the region of their province, NULL when unknown.

    The province dimension has one row per id, so the row count is kept.
    """
    prov = provinces.where(F.col("province_id").isNotNull()).select("province_id", "region_id")
    return fact.join(prov, "province_id", "left").select(*columns)
