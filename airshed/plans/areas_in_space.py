"""Provinces among their neighbours: clusters of fires, effects of measures, and haze that travels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import day_number
from airshed.plans.areas import correlation
from airshed.plans.reports import with_year_month

SPOTS = "province_id bigint, year int, burned_area double, z double, spot string"
#: Figures closer than this are equal.
ROUNDING = 1e-6


def province_centres(stations: DataFrame) -> DataFrame:
    """The mean position of each province's stations."""
    located = stations.where("province_id IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL")
    return located.groupBy("province_id").agg(F.avg("lat").alias("lat"), F.avg("long").alias("long"))


def nearest_places(lat: np.ndarray, long: np.ndarray, k: int) -> np.ndarray:
    """For each place the ``k`` nearest others, itself first; the earlier one among equals."""
    p, q = np.radians(lat), np.radians(long)
    found = np.empty((len(p), k + 1), np.int64)
    for i in range(len(p)):
        h = np.sin((p - p[i]) / 2) ** 2 + np.cos(p) * np.cos(p[i]) * np.sin((q - q[i]) / 2) ** 2
        h[i] = -1
        found[i] = np.argsort(np.round(h, 15), kind="stable")[: k + 1]
    return found


def hot_spots(side_by_side: DataFrame, centres: DataFrame, neighbours: int = 5, limit: float = 1.96) -> DataFrame:
    """Getis-Ord Gi* of the burned area of each province and year, over itself and its nearest neighbours.

    A year holds one row per province, so it is worked on as a whole.
    """
    burned = side_by_side.where(F.col("burned_area").isNotNull()).select("province_id", "year", F.col("burned_area").cast("double").alias("burned_area"))

    def spots(year: pd.DataFrame) -> pd.DataFrame:
        year = year.sort_values("province_id")
        x, n, w = year["burned_area"].to_numpy(), len(year), neighbours + 1
        z = np.full(n, np.nan)
        if n > w and x.min() < x.max():
            total = x[nearest_places(year["lat"].to_numpy(), year["long"].to_numpy(), neighbours)].sum(axis=1)
            z = (total - w * x.mean()) / (x.std() * np.sqrt(w * (n - w) / (n - 1)))
        spot = np.where(z >= limit, "hot", np.where(z <= -limit, "cold", "none"))
        return pd.DataFrame({"province_id": year["province_id"], "year": year["year"], "burned_area": x, "z": z, "spot": spot})

    return burned.join(centres, "province_id").groupBy("year").applyInPandas(spots, SPOTS)


def with_value_before(rows: DataFrame, series: list[str], step: str, value: str) -> DataFrame:
    """Each row with the ``value`` one ``step`` earlier in its series as ``_before``; rows without one are left out.

    A window rather than a join of the rows with themselves, which would derive
    them twice. ``step`` is a whole number and never NULL. A row that meets
    several earlier ones comes once for each.
    """
    earlier = Window.partitionBy(*series).orderBy(step).rangeBetween(-1, -1)
    return rows.withColumn("_before", F.collect_list(value).over(earlier)).withColumn("_before", F.explode("_before"))


def measure_effects(placed: DataFrame) -> DataFrame:
    """Per province and year, the change against the year before beyond that of the region's other provinces."""
    known = with_year_month(placed.where("province_id IS NOT NULL AND region_id IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL"))
    monthly = known.groupBy("region_id", "province_id", "year", "month").agg(F.avg("value").alias("mean"))
    changes = with_value_before(monthly, ["province_id", "month"], "year", "mean").withColumn("change", F.col("mean") - F.col("_before"))
    region = Window.partitionBy("region_id", "year", "month")
    compared = changes.withColumns({"_sum": F.sum("change").over(region), "_n": F.count("change").over(region)}).where("_n > 1")
    others = (F.col("_sum") - F.col("change")) / (F.col("_n") - 1)
    effects = compared.groupBy("province_id", "year").agg(
        F.count(F.lit(1)).alias("month_count"), F.avg("change").alias("own_change"), F.avg(others).alias("region_change")
    )
    effects = effects.withColumn("effect", F.col("own_change") - F.col("region_change")).withColumn("_size", F.abs("effect"))
    # A year holds one row per province. The range also takes in sizes that are smaller by rounding only.
    as_far = F.expr(f"count(1) OVER (PARTITION BY year ORDER BY _size RANGE BETWEEN {ROUNDING}D PRECEDING AND UNBOUNDED FOLLOWING)")
    share = as_far / F.count(F.lit(1)).over(Window.partitionBy("year"))
    return effects.select("province_id", "year", "month_count", "own_change", "region_change", "effect", share.alias("chance_share"))


def haze_lead_lag(daily: DataFrame, longest_lag: int = 5, fewest_days: int = 30) -> DataFrame:
    """For each pair of provinces the lag in days at which the source's daily changes go best with the target's later ones.

    ``daily`` has province_id, date and avg_value. Pairs meet on days, and a day
    holds one row per province, so the rows grow with the days of the record.
    """
    known = daily.where("province_id IS NOT NULL AND date IS NOT NULL AND avg_value IS NOT NULL").select("province_id", day_number("date").alias("day"), "avg_value")
    changes = with_value_before(known, ["province_id"], "day", "avg_value").select("province_id", "day", (F.col("avg_value") - F.col("_before")).alias("change"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(longest_lag))).alias("lag_days")
    sources = changes.select(F.col("province_id").alias("source_province_id"), F.col("day").alias("_day"), F.col("change").alias("_x"), lags)
    sources = sources.select("source_province_id", (F.col("_day") + F.col("lag_days")).alias("day"), "_x", "lag_days")
    pairs = changes.withColumnRenamed("province_id", "target_province_id").join(sources, "day").where("source_province_id != target_province_id")
    x, y = F.col("_x"), F.col("change")
    found = pairs.groupBy("source_province_id", "target_province_id", "lag_days").agg(
        correlation(x, y).alias("correlation"), F.count(F.lit(1)).alias("day_count")
    ).where((F.col("day_count") >= fewest_days) & F.col("correlation").isNotNull())
    lag = F.struct("lag_days", "correlation", "day_count")
    best = found.groupBy("source_province_id", "target_province_id").agg(F.max("correlation").alias("_most"), F.collect_list(lag).alias("_lags"))
    shortest = F.array_min(F.filter("_lags", lambda each: each["correlation"] > F.col("_most") - ROUNDING))
    return best.select("source_province_id", "target_province_id", shortest.alias("_best")).select("source_province_id", "target_province_id", "_best.*")
