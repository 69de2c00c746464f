"""Regional means, exceedance shares, pollutant indices and the significance of trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.parsing import parse_reading_number
from airshed.operators.evaluate import evaluate_once
from airshed.plans.reports import with_year_month

# Name of each pollutant's column and of its field in a station's answer, in order of precedence.
POLLUTANTS = {"pm25": "PM25", "pm10": "PM10", "o3": "O3", "co": "CO", "no2": "NO2", "so2": "SO2"}


def region_daily_mean(placed: DataFrame) -> DataFrame:
    """Mean reading and number of reporting stations per region and day.

    A station has one placed reading a day, so its readings with a value count the stations.
    """
    return placed.groupBy("region_id", "date").agg(F.count("value").alias("station_count"), F.avg("value").alias("avg_value"))


def exceedance_share_by_month(enriched: DataFrame, threshold: int = 4) -> DataFrame:
    """Per province and month: the share of station-days at or above the threshold level.

    Overlapping bands give a station-day several rows; they are joined into one first.
    """
    valued = enriched.where(F.col("value").isNotNull())
    per_day = valued.groupBy("province_id", "station_code", "date").agg(F.max(F.col("level") >= threshold).alias("_high"))
    out = with_year_month(per_day).groupBy("province_id", "year", "month").agg(
        F.count(F.lit(1)).alias("station_days"), F.count(F.when(F.col("_high"), F.lit(1))).alias("exceedance_days")
    )
    return out.withColumn("exceedance_share", F.col("exceedance_days") / F.col("station_days"))


def trend_significance(placed: DataFrame, z_limit: float = 1.96, tolerance: float = 1e-6) -> DataFrame:
    """Seasonal Mann-Kendall test and Sen's slope of the monthly means of each province.

    Means are compared only with means of the same calendar month, so seasons
    cancel out. A calendar month of a province holds one mean per year, which
    bounds the lists that are compared pair by pair.
    """
    known = placed.where(F.col("province_id").isNotNull() & F.col("value").isNotNull())
    monthly = with_year_month(known).groupBy("province_id", "month", "year").agg(F.avg("value").alias("mean"))
    seasons = monthly.groupBy("province_id", "month").agg(F.collect_list(F.struct("year", "mean")).alias("means"))

    def slope(earlier: Column, later: Column) -> Column:
        change = later["mean"] - earlier["mean"]
        return F.when(F.abs(change) < tolerance, F.lit(0.0)).otherwise(change / (later["year"] - earlier["year"]))

    def slopes_from(earlier: Column) -> Column:
        return F.transform(F.filter("means", lambda m: m["year"] > earlier["year"]), lambda later: slope(earlier, later))

    n = F.size("means")
    pairs = seasons.select(
        "province_id", (n * (n - 1) * (2 * n + 5) / 18).alias("variance"), F.posexplode(F.flatten(F.transform("means", slopes_from))).alias("pair", "slope")
    )
    tested = pairs.groupBy("province_id").agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.median("slope").alias("slope_per_year"),
        F.sum(F.signum("slope")).cast("bigint").alias("s"),
        # A calendar month's variance counts once, with its first pair.
        F.sqrt(F.sum(F.when(F.col("pair") == 0, F.col("variance")))).alias("deviation"),
    )
    scored = tested.withColumn("z", (F.col("s") - F.signum("s")) / F.col("deviation"))
    trend = F.when(F.col("z") >= z_limit, "rising").when(F.col("z") <= -z_limit, "falling").otherwise("none")
    return scored.select("province_id", "pair_count", "slope_per_year", "s", "z", trend.alias("trend"))


def pollutant_index(parsed: DataFrame) -> DataFrame:
    """Largest index of each pollutant per station and day of the accepted answers, and the dominant pollutant."""
    keyed = parsed.where(F.col("station_code").isNotNull() & F.col("date").isNotNull())
    # All pollutants come from one pass over the text, however often their rules look at them.
    fields = ", ".join(f"{field} struct<aqi: string>" for field in POLLUTANTS.values())
    read = evaluate_once(keyed.select("station_code", "date", "measurements"), {"_read": F.from_json("measurements", fields)})
    indices = [parse_reading_number(f"_read.{field}.aqi").alias(name) for name, field in POLLUTANTS.items()]
    out = read.select("station_code", "date", *indices).groupBy("station_code", "date").agg(*[F.max(name).alias(name) for name in POLLUTANTS])
    top = F.greatest(*POLLUTANTS)
    return out.withColumn("dominant", F.coalesce(*[F.when(F.col(name) == top, F.lit(name)) for name in POLLUTANTS]))
