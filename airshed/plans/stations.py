"""Station rows derived from landed answers, with province resolution.

For each station id among accepted answers the latest answer (by fetch time,
then fetch id) supplies the address and coordinates. The address's third
piece, cleaned, must equal a province name exactly; the smallest province id
among equal names wins. Stations whose address is too short or whose
province is unknown are rejected with a reason, so accepted plus rejected
stations always cover every station id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.address import address_tokens, clean_province_name, raw_province, station_label
from airshed.functions.parsing import parse_reading_number
from airshed.operators.keys import latest_per_key
from airshed.operators.near_texts import near_texts
from airshed.sources.payloads import ACCEPTED

SHORT_ADDRESS = "short_address"
UNKNOWN_PROVINCE = "unknown_province"


def latest_station_answers(parsed: DataFrame) -> DataFrame:
    """Each station's latest accepted answer: station_code, fetched_at, fetch_id, station_address, lat_text, long_text."""
    accepted = parsed.where((F.col("outcome") == ACCEPTED) & F.col("station_code").isNotNull())
    latest = latest_per_key(
        accepted,
        keys=["station_code"],
        order=["fetched_at", "fetch_id"],
        columns=["fetched_at", "fetch_id", "area", "lat_text", "long_text"],
    )
    return latest.withColumnRenamed("area", "station_address")


def split_addresses(latest: DataFrame) -> DataFrame:
    """Address pieces of each station: token_count, station_name, raw_province, province_text."""
    tokens = address_tokens("station_address")
    raw = raw_province(tokens)
    return latest.select(
        "station_code",
        "station_address",
        F.size(tokens).alias("token_count"),
        station_label(tokens).alias("station_name"),
        raw.alias("raw_province"),
        clean_province_name(raw).alias("province_text"),
        "lat_text",
        "long_text",
        "fetched_at",
        "fetch_id",
    )


def province_name_ids(provinces: DataFrame) -> DataFrame:
    """One row per exact province name: the smallest province id carrying it."""
    return (
        provinces.where(F.col("province_name").isNotNull() & F.col("province_id").isNotNull())
        .groupBy("province_name")
        .agg(F.min("province_id").alias("province_id"))
    )


def resolve_stations(split: DataFrame, provinces: DataFrame) -> DataFrame:
    """Split addresses with ``province_id`` of the matching name (NULL when none).

    The name table holds one row per province name, which is a fixed,
    human-maintained list; it is joined by equality and Spark broadcasts it
    when its measured size is under the broadcast threshold.
    """
    names = province_name_ids(provinces).withColumnRenamed("province_name", "province_text")
    return split.join(names, "province_text", "left")


def accepted_stations(resolved: DataFrame) -> DataFrame:
    """Station dimension rows: the resolved stations."""
    return resolved.where(F.col("province_id").isNotNull()).select(
        "station_code",
        "station_name",
        "station_address",
        parse_reading_number("lat_text").alias("lat"),
        parse_reading_number("long_text").alias("long"),
        "province_id",
    )


def rejected_stations(resolved: DataFrame) -> DataFrame:
    """Station quarantine rows: code, address, cleaned province text and reason."""
    short = F.col("station_address").isNull() | (F.col("token_count") < 3)
    return resolved.where(F.col("province_id").isNull()).select(
        "station_code",
        "station_address",
        F.when(~short, F.col("province_text")).alias("province_text"),
        F.when(short, F.lit(SHORT_ADDRESS)).otherwise(F.lit(UNKNOWN_PROVINCE)).alias("reason"),
    )


def rejected_with_position(resolved: DataFrame) -> DataFrame:
    """Rejected stations with coordinates parsed from their latest answer."""
    return resolved.where(F.col("province_id").isNull()).select(
        "station_code",
        parse_reading_number("lat_text").alias("lat"),
        parse_reading_number("long_text").alias("long"),
    )


def unmatched_names(rejected: DataFrame) -> DataFrame:
    """Cleaned province texts that matched no province, with station counts."""
    return (
        rejected.where(F.col("reason") == UNKNOWN_PROVINCE)
        .groupBy("province_text")
        .agg(F.count(F.lit(1)).alias("station_count"))
    )


def comparable_name(name: Column | str) -> Column:
    """A name in lower case without white space at its ends, no-break spaces included."""
    return F.lower(F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def suggest_names(unmatched: DataFrame, provinces: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each unmatched province text, the province names with the fewest edits, all of them if several are equally near.

    A text without a name within ``max_edits`` keeps one row with NULLs.
    """
    texts = unmatched.withColumn("_text", comparable_name("province_text"))
    names = province_name_ids(provinces).withColumn("_name", comparable_name("province_name"))
    near = near_texts(texts, names, "_text", "_name", max_edits)
    least = near.groupBy("_text").agg(F.min("distance").alias("distance"))
    nearest = near.join(least, ["_text", "distance"]).join(names, "_name")
    return texts.join(nearest, "_text", "left").select("province_text", "province_name", "province_id", "distance", "station_count")


def station_changes(today: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare today's station rows with the stored ones by station code."""
    cols = ["station_name", "station_address", "lat", "long", "province_id"]
    t = today.select("station_code", *[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_in_today"))
    s = stored.where(F.col("station_code").isNotNull()).select(
        "station_code", *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_in_stored")
    )
    both = t.join(s, "station_code", "full")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    in_t, in_s = F.col("_in_today").isNotNull(), F.col("_in_stored").isNotNull()
    change = (
        F.when(in_t & ~in_s, F.lit("new"))
        .when(~in_t & in_s, F.lit("absent_today"))
        .when(F.size(diffs) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return both.select(
        "station_code",
        change.alias("change"),
        F.when(in_t & in_s, diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
