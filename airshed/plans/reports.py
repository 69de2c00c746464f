"""Trend and ranking reports over readings.

Every report is a reading aggregation. Groups keep NULL keys as their own
group, means are always means of readings (never means of means), and
windows run over the merged readings table, which holds one row per station
and day, so a window partition per station is bounded by the number of days
in the record rather than by how many raw answers a station sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import day_number

# Relative error of the quantile sketch: 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def reading_stats(df: DataFrame, keys: list, with_stations: bool = True) -> DataFrame:
    """Count, distinct stations, mean, min and max of non-NULL values per group."""
    has = F.col("value").isNotNull()
    aggs = [F.count("value").alias("reading_count")]
    if with_stations:
        aggs.append(F.count_distinct(F.when(has, F.col("station_code"))).alias("station_count"))
    aggs += [F.avg("value").alias("avg_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value")]
    return df.groupBy(*keys).agg(*aggs)


def with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date")).withColumn("month", F.month("date"))


def monthly_trend_by_province(placed: DataFrame) -> DataFrame:
    out = reading_stats(with_year_month(placed), ["province_id", "year", "month"])
    return out.select("province_id", "year", "month", "reading_count", "station_count", "avg_value", "min_value", "max_value")


def yearly_trend_by_region(placed: DataFrame) -> DataFrame:
    out = reading_stats(placed.withColumn("year", F.year("date")), ["region_id", "year"])
    return out.select("region_id", "year", "reading_count", "station_count", "avg_value", "min_value", "max_value")


def station_monthly_trend(readings: DataFrame) -> DataFrame:
    out = reading_stats(with_year_month(readings), ["station_code", "year", "month"], with_stations=False)
    return out.select("station_code", "year", "month", "reading_count", "avg_value", "min_value", "max_value")


def province_daily_mean(placed: DataFrame) -> DataFrame:
    return placed.groupBy("province_id", "date").agg(
        F.count("value").alias("reading_count"), F.avg("value").alias("avg_value")
    )


def level_distribution(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("province_id", "level").agg(F.count(F.lit(1)).alias("reading_count"))


def value_quantiles_by_province_month(placed: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile per province and month from a mergeable sketch."""
    valued = with_year_month(placed.where(F.col("value").isNotNull()))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = valued.groupBy("province_id", "year", "month").agg(F.count(F.lit(1)).alias("reading_count"), q.alias("_q"))
    return out.select(
        "province_id",
        "year",
        "month",
        "reading_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def stations_by_region_day(placed: DataFrame) -> DataFrame:
    """Reporting stations per region and day.

    Placed readings hold one row per (date, station_code), so counting the
    rows with a value counts distinct stations exactly, with no sketch and
    no extra shuffle of station codes.
    """
    valued = placed.where(F.col("value").isNotNull())
    return valued.groupBy("region_id", "date").agg(F.count(F.lit(1)).alias("station_count"))


def latest_reading(readings: DataFrame) -> DataFrame:
    valued = readings.where(F.col("value").isNotNull())
    return valued.groupBy("station_code").agg(
        F.max("date").alias("latest_date"), F.max_by("value", "date").alias("value")
    )


def worst_day(daily: DataFrame) -> DataFrame:
    """Per province and year, the day of the highest daily mean (earliest on ties)."""
    d = daily.where(F.col("province_id").isNotNull() & F.col("avg_value").isNotNull())
    best = F.max(F.struct(F.col("avg_value"), (-day_number("date")).alias("_neg"), F.col("date"))).alias("_best")
    out = d.groupBy("province_id", F.year("date").alias("year")).agg(best)
    return out.select("province_id", "year", F.col("_best.date").alias("worst_date"), F.col("_best.avg_value").alias("daily_mean"))


def exceedance_days(enriched: DataFrame, threshold: int = 4) -> DataFrame:
    """Per station and year: days with a value and days at or above the threshold level."""
    per_day = enriched.groupBy("station_code", "date").agg(
        F.max(F.col("value").isNotNull()).alias("_has"),
        F.max(F.col("level") >= threshold).alias("_high"),
    )
    out = (
        per_day.where(F.col("_has"))
        .groupBy("station_code", F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("reading_days"),
            F.count(F.when(F.col("_high"), F.lit(1))).alias("exceedance_days"),
        )
    )
    return out.withColumn("exceedance_share", F.col("exceedance_days") / F.col("reading_days"))


def _station_days(readings: DataFrame) -> Window:
    return Window.partitionBy("station_code").orderBy(day_number("date"))


def rolling_mean(readings: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean over the last ``days`` calendar days, the current day included."""
    w = _station_days(readings).rangeBetween(-(days - 1), 0)
    return readings.select(
        "station_code",
        "date",
        "value",
        F.count("value").over(w).alias("window_count"),
        F.avg("value").over(w).alias("mean_7d"),
    )


def anomaly_flags(readings: DataFrame, lookback_days: int = 30, min_count: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Z-score of each reading against the station's previous ``lookback_days`` days."""
    valued = readings.where(F.col("value").isNotNull())
    w = _station_days(valued).rangeBetween(-lookback_days, -1)
    n = F.count("value").over(w)
    mean = F.avg("value").over(w)
    sd = F.stddev_samp("value").over(w)
    z = F.when((n >= 2) & (sd != 0), (F.col("value") - mean) / sd)
    out = valued.select("station_code", "date", "value", n.alias("window_count"), z.alias("z_score"))
    flag = (F.col("window_count") >= min_count) & (F.abs(F.col("z_score")) >= z_limit)
    return out.withColumn("is_anomaly", F.coalesce(flag, F.lit(False)))


def pollution_episodes(enriched: DataFrame, threshold: int = 3) -> DataFrame:
    """Maximal runs of consecutive high days per station (gaps and islands)."""
    per_day = enriched.groupBy("station_code", "date").agg(
        F.max(F.col("level") >= threshold).alias("_high"), F.max("value").alias("_peak")
    )
    high = per_day.where(F.col("_high"))
    w = Window.partitionBy("station_code").orderBy("date")
    island = day_number("date") - F.row_number().over(w)
    runs = high.withColumn("_island", island).groupBy("station_code", "_island").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("_peak").alias("peak_value"),
    )
    return runs.select("station_code", "start_date", "end_date", "days", "peak_value")


def level_transitions(enriched: DataFrame) -> DataFrame:
    """Counts of level changes between consecutive calendar days per station."""
    per_day = enriched.where(F.col("level").isNotNull()).groupBy("station_code", "date").agg(
        F.min("level").alias("level")
    )
    w = Window.partitionBy("station_code").orderBy("date")
    nxt = per_day.select(
        "station_code",
        "date",
        F.col("level").alias("from_level"),
        F.lead("date").over(w).alias("_next_date"),
        F.lead("level").over(w).alias("to_level"),
    )
    pairs = nxt.where(F.col("_next_date") == F.date_add("date", 1))
    return pairs.groupBy("station_code", "from_level", "to_level").agg(F.count(F.lit(1)).alias("transitions"))


def year_over_year(placed: DataFrame) -> DataFrame:
    yearly = (
        placed.where(F.col("province_id").isNotNull() & F.col("value").isNotNull())
        .groupBy("province_id", F.year("date").alias("year"))
        .agg(F.avg("value").alias("avg_value"))
    )
    w = Window.partitionBy("province_id").orderBy("year")
    prev_year, prev_avg = F.lag("year").over(w), F.lag("avg_value").over(w)
    out = yearly.select(
        "province_id", "year", "avg_value", F.when(prev_year == F.col("year") - 1, prev_avg).alias("prev_avg")
    )
    ratio = F.when(F.col("prev_avg").isNotNull() & (F.col("prev_avg") != 0), F.col("avg_value") / F.col("prev_avg") - 1)
    return out.withColumn("change_ratio", ratio)


def top_stations_by_month(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the highest monthly mean, ties by station code.

    ``row_number() <= k`` lets Spark apply a per-partition group limit before
    the shuffle, so only k rows per month and partition move.
    """
    ranked = monthly.where(F.col("reading_count") >= 1)
    w = Window.partitionBy("year", "month").orderBy(F.col("avg_value").desc(), F.col("station_code").asc())
    out = ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return out.select("year", "month", "rank", "station_code", "avg_value")


def calendar_coverage(calendar: DataFrame, readings: DataFrame) -> DataFrame:
    """Stations reporting on each calendar day, zero on empty days."""
    per_day = readings.where(F.col("value").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("station_count"))
    out = calendar.join(per_day, "date", "left")
    return out.select("date", "year", "month_number", F.coalesce("station_count", F.lit(0)).alias("station_count"))


def coverage_gaps(readings: DataFrame) -> DataFrame:
    valued = readings.where(F.col("value").isNotNull())
    out = valued.groupBy("station_code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days_present")
    )
    span = F.datediff("last_date", "first_date") + 1
    return out.withColumn("days_missing", (span - F.col("days_present")).cast("bigint"))


def stale_stations(stations: DataFrame, readings: DataFrame, days: int = 7) -> DataFrame:
    """Stations whose latest reading is older than ``days`` before the newest reading date."""
    valued = readings.where(F.col("value").isNotNull())
    latest = valued.groupBy("station_code").agg(F.max("date").alias("latest_date"))
    newest = valued.agg(F.max("date").alias("_newest")).withColumn("_one", F.lit(1))
    st = stations.select("station_code", "province_id").withColumn("_one", F.lit(1))
    # The newest date is a single aggregate row, broadcast to every station.
    joined = st.join(latest, "station_code", "left").join(F.broadcast(newest), "_one", "left")
    cutoff = F.date_sub("_newest", days)
    stale = F.col("latest_date").isNull() | (F.col("latest_date") < cutoff)
    return joined.where(stale).select(
        "station_code",
        "province_id",
        "latest_date",
        F.datediff("_newest", "latest_date").alias("days_since"),
    )


def orphan_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Station codes with readings but no station row (aggregated before the anti-join)."""
    per_code = readings.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("reading_count"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    known = stations.where(F.col("station_code").isNotNull()).select("station_code")
    return per_code.join(known, "station_code", "left_anti")
