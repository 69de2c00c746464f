"""Wildfire and factory area roll-ups, and their comparison with readings.

Areas are exact decimals. Facts of different grain (daily readings, yearly
fires, undated factories) are aggregated to the common grain first and only
then joined, so no measure is multiplied by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import common_era_year, year_start_date
from airshed.plans.marts import burned_areas_dated, conform_to_region

AREA_SUM = "decimal(38,4)"


def _exact_sum(c: str):
    return F.sum(F.col(c)).cast(AREA_SUM)


def conform_burned(burned: DataFrame, provinces: DataFrame) -> DataFrame:
    return conform_to_region(burned, provinces, ["year", "province_id", "region_id", "burned_area"])


def conform_factories(factories: DataFrame, provinces: DataFrame) -> DataFrame:
    return conform_to_region(
        factories, provinces, ["factory_type_id", "province_id", "region_id", "province_factory_area"]
    )


def burned_by_region_year(burned: DataFrame, provinces: DataFrame) -> DataFrame:
    conformed = conform_burned(burned, provinces)
    # ce_year is the year of the Common Era year start of each row.
    rows = conformed.withColumn("ce_year", F.year(year_start_date(common_era_year(F.col("year")))))
    has_area = F.col("burned_area").isNotNull()
    return rows.groupBy("region_id", "ce_year").agg(
        _exact_sum("burned_area").alias("total_burned_area"),
        F.count_distinct(F.when(has_area, F.col("province_id"))).alias("province_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


def factory_by_region_type(factories: DataFrame, provinces: DataFrame, types: DataFrame) -> DataFrame:
    conformed = conform_factories(factories, provinces)
    has_area = F.col("province_factory_area").isNotNull()
    agg = conformed.groupBy("region_id", "factory_type_id").agg(
        _exact_sum("province_factory_area").alias("total_area"),
        F.count_distinct(F.when(has_area, F.col("province_id"))).alias("province_count"),
    )
    names = types.where(F.col("factory_type_id").isNotNull()).select("factory_type_id", "factory_type_name")
    out = agg.join(names, "factory_type_id", "left")
    return out.select("region_id", "factory_type_id", "factory_type_name", "total_area", "province_count")


def factory_type_share(factories: DataFrame) -> DataFrame:
    rows = factories.where(
        F.col("province_id").isNotNull() & F.col("factory_type_id").isNotNull() & F.col("province_factory_area").isNotNull()
    )
    per = rows.groupBy("province_id", "factory_type_id").agg(_exact_sum("province_factory_area").alias("area"))
    # A province's partition holds one row per factory type: bounded by the type list.
    total = F.sum("area").over(Window.partitionBy("province_id"))
    share = F.when(total != 0, F.col("area").cast("double") / total.cast("double"))
    return per.select("province_id", "factory_type_id", "area", share.alias("share"))


def province_rank_by_burned(burned: DataFrame) -> DataFrame:
    dated = burned_areas_dated(burned).where(
        F.col("province_id").isNotNull() & F.col("year").isNotNull() & F.col("burned_area").isNotNull()
    )
    per = dated.groupBy(F.year("date").alias("ce_year"), "province_id").agg(
        _exact_sum("burned_area").alias("total_burned_area")
    )
    w = Window.partitionBy("ce_year").orderBy(F.col("total_burned_area").desc())
    return per.select("ce_year", "province_id", "total_burned_area", F.dense_rank().over(w).alias("rank"))


def burned_by_province_year(burned: DataFrame) -> DataFrame:
    """Total burned area per province and Common Era year."""
    dated = burned_areas_dated(burned).where(F.col("province_id").isNotNull() & F.col("year").isNotNull())
    return dated.groupBy("province_id", F.year("date").alias("year")).agg(_exact_sum("burned_area").alias("burned_area"))


def pm_fire_factory(placed: DataFrame, burned: DataFrame, factories: DataFrame) -> DataFrame:
    """Readings, fires and factories per province and year, each pre-aggregated."""
    reading_side = (
        placed.where(F.col("province_id").isNotNull())
        .groupBy("province_id", F.year("date").alias("year"))
        .agg(F.avg("value").alias("avg_value"), F.count("value").alias("reading_count"))
    )
    fire_side = burned_by_province_year(burned)
    factory_side = (
        factories.where(F.col("province_id").isNotNull())
        .groupBy("province_id")
        .agg(_exact_sum("province_factory_area").alias("factory_area"))
    )
    both = reading_side.join(fire_side, ["province_id", "year"], "full")
    out = both.join(factory_side, "province_id", "left")
    return out.select(
        "province_id",
        "year",
        "avg_value",
        F.coalesce("reading_count", F.lit(0)).alias("reading_count"),
        "burned_area",
        "factory_area",
    )


def correlation(x: Column, y: Column) -> Column:
    """Pearson's correlation, NULL where a side never varies."""
    varies = (F.max(x) > F.min(x)) & (F.max(y) > F.min(y))
    return F.when(varies, F.covar_pop(x, y) / F.sqrt(F.var_pop(x) * F.var_pop(y)))


def pm_burned_correlation(side_by_side: DataFrame, provinces: DataFrame) -> DataFrame:
    """Pearson correlation per region of province-year mean reading and fire area."""
    pairs = side_by_side.where(F.col("avg_value").isNotNull() & F.col("burned_area").isNotNull())
    prov = provinces.where(F.col("province_id").isNotNull()).select("province_id", "region_id")
    placed = pairs.join(prov, "province_id", "inner").where(F.col("region_id").isNotNull())
    x, y = F.col("avg_value"), F.col("burned_area").cast("double")
    return placed.groupBy("region_id").agg(F.count(F.lit(1)).alias("n"), correlation(x, y).alias("correlation"))
