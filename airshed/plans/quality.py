"""Data-quality checks over the raw tabs, landed answers and loaded tables.

Checks on the readings history aggregate twice: first by the exact raw row
(date, station, value), which collapses copies map-side and lets each rule
run once per distinct text, then by the reporting key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.parsing import parse_reading_date, parse_reading_number
from airshed.operators.bands import overlapping_pairs
from airshed.sources.payloads import ACCEPTED, HTTP_ERROR, NO_RESPONSE, NOT_JSON


def raw_row_counts(sheet: DataFrame) -> DataFrame:
    """Copies of each distinct raw (date, station_code, value); NULLs group together."""
    return sheet.groupBy("date", "station_code", "value").agg(F.count(F.lit(1)).alias("copies"))


def duplicate_rows(sheet: DataFrame) -> DataFrame:
    return raw_row_counts(sheet).where(F.col("copies") >= 2).select("date", "station_code", "value", "copies")


def sheet_quality_by_station(sheet: DataFrame) -> DataFrame:
    rows = raw_row_counts(sheet)
    bad_date = parse_reading_date("date").isNull()
    bad_value = parse_reading_number("value").isNull()
    return rows.groupBy("station_code").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(bad_date, F.col("copies")).otherwise(0)).alias("bad_date_count"),
        F.sum(F.when(bad_value, F.col("copies")).otherwise(0)).alias("bad_value_count"),
        F.sum(F.col("copies") - 1).alias("duplicate_count"),
    )


def conflicting_days(typed: DataFrame) -> DataFrame:
    """Station-days of the typed history with two or more distinct values."""
    rows = typed.where(F.col("date").isNotNull() & F.col("station_code").isNotNull() & F.col("value").isNotNull())
    per_value = rows.groupBy("date", "station_code", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_value.groupBy("date", "station_code").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("_n").alias("row_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return per_key.where(F.col("distinct_values") >= 2)


def fetch_health(parsed: DataFrame) -> DataFrame:
    """How the fetches of each requested station ended, from one pass over landed answers."""
    outcome = F.col("outcome")
    accepted = outcome == ACCEPTED
    out = parsed.groupBy("requested_id").agg(
        F.count(F.lit(1)).alias("fetch_count"),
        F.count(F.when(accepted, F.lit(1))).alias("accepted_count"),
        F.count(F.when(outcome == NO_RESPONSE, F.lit(1))).alias("no_response_count"),
        F.count(F.when(outcome == HTTP_ERROR, F.lit(1))).alias("http_error_count"),
        F.count(F.when(outcome == NOT_JSON, F.lit(1))).alias("not_json_count"),
        F.max(F.when(accepted, F.col("fetched_at"))).alias("last_accepted_at"),
    )
    return out.select(
        "requested_id",
        "fetch_count",
        "accepted_count",
        "no_response_count",
        "http_error_count",
        "not_json_count",
        (F.col("accepted_count") / F.col("fetch_count")).alias("success_ratio"),
        "last_accepted_at",
    )


def missing_references(fact: DataFrame, fact_name: str, column: str, dimension: DataFrame, dim_column: str) -> DataFrame:
    """Ids of ``fact.column`` that are NULL or absent from the dimension, with row counts."""
    per_id = fact.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("row_count"))
    known = dimension.where(F.col(dim_column).isNotNull()).select(F.col(dim_column).alias("id")).distinct()
    missing = per_id.join(known, "id", "left_anti")
    return missing.select(F.lit(fact_name).alias("fact"), F.lit(column).alias("id_column"), "id", "row_count")


def band_problems(levels: DataFrame) -> DataFrame:
    """Open, inverted and overlapping bands of the level table.

    The overlap test is a range self-join on the interval bounds, broadcast
    only after the band table's size is checked.
    """
    bands = levels.where(F.col("level").isNotNull())
    open_bound = bands.where(F.col("min").isNull() | F.col("max").isNull()).select(
        F.lit("open_bound").alias("kind"), F.col("level").alias("level_a"), F.lit(None).cast("bigint").alias("level_b")
    )
    inverted = bands.where(F.col("min") > F.col("max")).select(
        F.lit("inverted").alias("kind"), F.col("level").alias("level_a"), F.lit(None).cast("bigint").alias("level_b")
    )
    overlap = overlapping_pairs(bands).select(F.lit("overlap").alias("kind"), "level_a", "level_b")
    return open_bound.unionByName(inverted).unionByName(overlap)
