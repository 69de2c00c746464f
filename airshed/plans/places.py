"""Where each station stood when: validity intervals from landed answers, and readings placed by them.

Every answer whose address names a known province places its station there. The
intervals of a station cover all days without gap or overlap: the first one is
open to the past, the last one to the future.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.plans.stations import resolve_stations, split_addresses
from airshed.sources.payloads import ACCEPTED

SECONDS_PER_DAY = 86_400


def utc_date(instant: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int"))


def daily_places(parsed: DataFrame, provinces: DataFrame) -> DataFrame:
    """The province of each station on the days with a placing answer, by the day's last one: station_code, day, province_id."""
    accepted = parsed.where((F.col("outcome") == ACCEPTED) & F.col("station_code").isNotNull())
    resolved = resolve_stations(split_addresses(accepted.withColumnRenamed("area", "station_address")), provinces)
    last = F.max(F.struct("fetched_at", "fetch_id", "province_id")).alias("_last")
    return (
        resolved.where(F.col("province_id").isNotNull())
        .groupBy("station_code", utc_date("fetched_at").alias("day"))
        .agg(last)
        .select("station_code", "day", F.col("_last.province_id").alias("province_id"))
    )


def station_places(parsed: DataFrame, provinces: DataFrame, stored_stations: DataFrame) -> DataFrame:
    """The province of each station over time: station_code, province_id, first_day, last_day, both included.

    Before its first placing answer a station stood where ``stored_stations``
    says, or, if that is unknown, where it is first seen. A NULL day means that
    the interval is open. Stations without any known place have no row.
    """
    before = stored_stations.where(F.col("station_code").isNotNull() & F.col("province_id").isNotNull())
    start = before.groupBy("station_code").agg(F.lit(None).cast("date").alias("day"), F.min("province_id").alias("province_id"))
    # One row per station and day at most, so the hottest station sorts no more rows than the record has days.
    in_order = Window.partitionBy("station_code").orderBy(F.col("day").asc_nulls_first())
    seen = start.unionByName(daily_places(parsed, provinces)).withColumn("_before", F.lag("province_id").over(in_order))
    moves = seen.where(F.col("_before").isNull() | (F.col("_before") != F.col("province_id")))
    return moves.select(
        "station_code",
        "province_id",
        F.when(F.col("_before").isNotNull(), F.col("day")).alias("first_day"),
        F.date_sub(F.lead("day").over(in_order), 1).alias("last_day"),
    )


def readings_as_of(readings: DataFrame, places: DataFrame, provinces: DataFrame) -> DataFrame:
    """Each reading with the province, and its region, that its station stood in on that day (NULL if unknown).

    Intervals of a station do not overlap, so every reading keeps one row.
    """
    held = places.select(F.col("station_code").alias("_station"), "province_id", "first_day", "last_day")
    in_force = (
        (F.col("station_code") == F.col("_station"))
        & (F.col("first_day").isNull() | (F.col("date") >= F.col("first_day")))
        & (F.col("last_day").isNull() | (F.col("date") <= F.col("last_day")))
    )
    regions = provinces.select("province_id", "region_id")
    return readings.join(held, in_force, "left").join(regions, "province_id", "left").select("date", "station_code", "value", "province_id", "region_id")
