"""Small daily summaries of readings that answer questions about any span of days.

A summary holds the number of readings of a region and day, a KLL sketch of
their values and an HLL sketch of their stations. Sketches of many days merge
into one without the readings, and the errors do not grow with merging.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import day_number

#: Size of the sketches: ranks are off by some 0.3 % of the readings, station counts by about 1 %; few values are held exactly.
VALUE_SKETCH, STATION_SKETCH = 1000, 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(placed: DataFrame) -> DataFrame:
    """One row per region and day with a value: region_id, date, reading_count, value_sketch, station_sketch."""
    return placed.where(F.col("value").isNotNull()).groupBy("region_id", "date").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.kll_sketch_agg_double("value", VALUE_SKETCH).alias("value_sketch"),
        F.hll_sketch_agg("station_code", STATION_SKETCH).alias("station_sketch"),
    )


def _merged(over: Callable[[Column], Column] = lambda column: column) -> list[Column]:
    return [
        over(F.sum("reading_count")).alias("reading_count"),
        over(F.kll_merge_agg_double("value_sketch")).alias("value_sketch"),
        over(F.hll_union_agg("station_sketch")).alias("station_sketch"),
    ]


def _answers(merged: DataFrame, *keys: str) -> DataFrame:
    quantiles = [F.kll_sketch_get_quantile_double("value_sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select(*keys, "reading_count", F.hll_sketch_estimate("station_sketch").alias("station_count"), *quantiles)


def trailing_spans(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per region and day with readings, what the ``days`` days that end with it hold.

    A region has one summary per day, so its window stays as small as the record is long.
    """
    span = Window.partitionBy("region_id").orderBy(day_number("date")).rangeBetween(1 - days, 0)
    return _answers(summaries.select("region_id", "date", *_merged(lambda column: column.over(span))), "region_id", "date")


def period_totals(summaries: DataFrame, *periods: Column | str) -> DataFrame:
    """The same answers per region and period, such as ``F.year("date").alias("year")``."""
    merged = summaries.groupBy("region_id", *periods).agg(*_merged())
    return _answers(merged, *[c for c in merged.columns if c not in ("reading_count", "value_sketch", "station_sketch")])
