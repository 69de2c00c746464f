"""Merging of reading sources into one reading per station and day.

Sources, in priority order: live answers of the station service, the
readings history tab, and the readings stored by an earlier run. A key
(date, station_code) takes its value from the highest-priority source that
holds it, even when that source's value is NULL; within a source the largest
value wins, NULL only if all are NULL. Rows with a NULL key are quarantined.

The merge is one hash aggregation over the union of the sources. Spark
combines rows map-side before the shuffle, so a station that sends many
answers a day (or a third of all rows) ships one partial row per key and
partition, not its raw rows.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.sources.payloads import ACCEPTED

KEY = ["date", "station_code"]
LIVE, HISTORY, STORED = "live", "history", "stored"
PRIORITY = (LIVE, HISTORY, STORED)


def tag_source(df: DataFrame, source: str) -> DataFrame:
    return df.select("date", "station_code", F.col("value").cast("double").alias("value"), F.lit(source).alias("source"))


def stacked(live: DataFrame, history: DataFrame) -> DataFrame:
    """History rows then live rows, all kept, each with its origin."""
    return tag_source(history, HISTORY).unionByName(tag_source(live, LIVE))


def null_key_rows(rows: DataFrame) -> DataFrame:
    """Rows that cannot be keyed: NULL date or NULL station code."""
    return rows.where(F.col("date").isNull() | F.col("station_code").isNull())


def _by_key(sources: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per key: its first and last source (``_best``, ``_worst``), each source's value (``_v0`` ...) and the first one's (``value``)."""
    parts = [df.select(*KEY, F.col("value").cast("double").alias("value"), F.lit(rank).alias("_rank")) for rank, (_, df) in enumerate(sources)]
    keyed = reduce(DataFrame.unionByName, parts).where(F.col("date").isNotNull() & F.col("station_code").isNotNull())
    per_source = [F.max(F.when(F.col("_rank") == i, F.col("value"))).alias(f"_v{i}") for i in range(len(sources))]
    agg = keyed.groupBy(*KEY).agg(F.min("_rank").alias("_best"), F.max("_rank").alias("_worst"), *per_source)
    value = F.lit(None).cast("double")
    for i in reversed(range(len(sources))):
        value = F.when(F.col("_best") == i, F.col(f"_v{i}")).otherwise(value)
    return agg.withColumn("value", value)


def merge_sources(sources: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per (date, station_code) across prioritised sources.

    ``sources`` is a sequence of (name, frame) in priority order, highest
    first; each frame has date, station_code and value.
    """
    return _by_key(sources).select("date", "station_code", "value")


def refresh(live: DataFrame, history: DataFrame, stored: DataFrame) -> DataFrame:
    """Live beats history beats stored."""
    return merge_sources([(LIVE, live), (HISTORY, history), (STORED, stored)])


def refresh_changes(live: DataFrame, history: DataFrame, stored: DataFrame) -> DataFrame:
    """What ``refresh`` changes in ``stored``: one row per key that is new ('insert') or gets another value ('update').

    NULL equals NULL and differs from every number. A refresh keeps every stored
    key, so nothing is deleted. One aggregation, like the refresh itself.
    """
    merged = _by_key([(LIVE, live), (HISTORY, history), (STORED, stored)])
    held = F.col("_worst") == 2
    changed = merged.where(~held | ((F.col("_best") < 2) & ~F.col("value").eqNullSafe(F.col("_v2"))))
    change = F.when(held, F.lit("update")).otherwise(F.lit("insert"))
    return changed.select(*KEY, change.alias("change"), F.col("_v2").alias("old_value"), F.col("value").alias("new_value"))


def apply_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """All rows of the days that ``changes`` touches, as they are after the changes."""
    days = changes.select("date").distinct()  # at most the days of the record
    untouched = stored.join(days, "date", "left_semi").join(changes, KEY, "left_anti")
    return untouched.select(*KEY, "value").unionByName(changes.select(*KEY, F.col("new_value").alias("value")))


def full_reload(live: DataFrame, history: DataFrame) -> DataFrame:
    """Live beats history; stored readings are discarded."""
    return merge_sources([(LIVE, live), (HISTORY, history)])


def replay(live: DataFrame, history: DataFrame, stored: DataFrame, last_day: datetime.date | None) -> DataFrame:
    """The table that one refresh per landing day would leave, as a single aggregation.

    ``live`` also has ``landed_on``. Every run reads the whole history, so for a
    key live rows of the last day come first, then history, then the latest
    earlier day with live rows, then the stored reading.
    """
    earlier = F.lit(last_day).cast("date") > F.col("landed_on")
    tagged = (
        live.select(*KEY, "value", "landed_on", F.when(earlier, 2).otherwise(0).alias("_rank"))
        .unionByName(history.select(*KEY, "value", F.lit(None).cast("date").alias("landed_on"), F.lit(1).alias("_rank")))
        .unionByName(stored.select(*KEY, "value", F.lit(None).cast("date").alias("landed_on"), F.lit(3).alias("_rank")))
    )
    keyed = tagged.where(F.col("date").isNotNull() & F.col("station_code").isNotNull())
    # The smallest rank wins, then the latest day, then the largest value.
    first = F.max(F.struct((-F.col("_rank")).alias("rank"), "landed_on", "value"))
    return keyed.groupBy(*KEY).agg(first.alias("_first")).select(*KEY, F.col("_first.value").alias("value"))


def reconcile(parsed: DataFrame, history: DataFrame, stored: DataFrame) -> DataFrame:
    """What a refresh does with the rows of each source: one row per source, empty ones included.

    ``parsed`` holds all landed answers. One aggregation by key over the three
    sources, and one over its result.
    """
    sources = [parsed.withColumn("_bad", F.col("outcome") != ACCEPTED), history.withColumn("_bad", F.lit(False)), stored.withColumn("_bad", F.lit(False))]
    tagged = reduce(DataFrame.unionByName, [df.select(*KEY, "value", "_bad", F.lit(i).alias("_rank")) for i, df in enumerate(sources)])
    per_source = []
    for i in range(len(sources)):
        own = F.col("_rank") == i
        per_source += [F.count_if(own).alias(f"_n{i}"), F.count_if(own & F.col("_bad")).alias(f"_bad{i}"), F.max(F.when(own, F.col("value"))).alias(f"_v{i}")]
    keyed = F.col("date").isNotNull() & F.col("station_code").isNotNull()
    final = F.when(F.col("_n0") > 0, F.col("_v0")).when(F.col("_n1") > 0, F.col("_v1")).otherwise(F.col("_v2"))
    by_key = tagged.groupBy(*KEY).agg(*per_source).select("*", keyed.alias("_keyed"), final.alias("_final"))
    rows = []
    for i, name in enumerate(PRIORITY):
        held = F.col("_keyed") & (F.col(f"_n{i}") > 0)
        beaten = held & reduce(or_, [F.col(f"_n{j}") > 0 for j in range(i)], F.lit(False))
        rows.append(F.struct(
            F.lit(name).alias("source"),
            F.coalesce(F.sum(f"_n{i}"), F.lit(0)).alias("input_count"),
            F.coalesce(F.sum(f"_bad{i}"), F.lit(0)).alias("unreadable_count"),
            F.coalesce(F.sum(F.when(~F.col("_keyed"), F.col(f"_n{i}") - F.col(f"_bad{i}"))), F.lit(0)).alias("rejected_count"),
            F.count_if(held).alias("key_count"),
            F.count_if(held & ~beaten).alias("used_count"),
            F.count_if(beaten).alias("overridden_count"),
            F.count_if(beaten & ~F.col(f"_v{i}").eqNullSafe(F.col("_final"))).alias("changed_count"),
        ))
    return by_key.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))


def per_key_max(df: DataFrame) -> DataFrame:
    """Largest value per non-NULL key (NULL only when all values are NULL)."""
    keyed = df.where(F.col("date").isNotNull() & F.col("station_code").isNotNull())
    return keyed.groupBy(*KEY).agg(F.max("value").alias("value"))


def live_history_differences(live: DataFrame, history: DataFrame) -> DataFrame:
    """Keys on both sides whose per-key maxima differ (NULL differs from a number)."""
    lv = per_key_max(live).withColumnRenamed("value", "live_value")
    hv = per_key_max(history).withColumnRenamed("value", "history_value")
    both = lv.join(hv, KEY, "inner")
    return both.where(~F.col("live_value").eqNullSafe(F.col("history_value"))).select(
        "date", "station_code", "live_value", "history_value"
    )
