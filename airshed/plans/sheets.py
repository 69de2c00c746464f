"""Typing of the spreadsheet tabs into warehouse rows.

Tabs are exported as text, exactly as typed by people. Each function keeps
one output row per tab row (nothing is trimmed away or de-duplicated here)
and applies the integer, decimal, date and number rules of
``airshed.functions.parsing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.parsing import (
    parse_reading_date,
    parse_reading_number,
    parse_sheet_decimal,
    parse_sheet_integer,
    truncate_to_long,
)
from airshed.operators.evaluate import evaluate_once


def _col_ci(df: DataFrame, name: str):
    """Column of ``df`` whose name equals ``name`` ignoring case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return F.col(f"`{c}`")
    raise KeyError(f"no column {name!r} in {df.columns}")


def typed_readings(sheet: DataFrame) -> DataFrame:
    """Readings tab rows typed: date (DATE), station_code as written, value (DOUBLE).

    The text rules run once per row even when later filters test the results.
    """
    typed = evaluate_once(
        sheet.select(F.col("date").alias("_date_text"), "station_code", F.col("value").alias("_value_text")),
        {"date": parse_reading_date("_date_text"), "value": parse_reading_number("_value_text")},
    )
    return typed.select("date", "station_code", "value")


def regions(tab: DataFrame) -> DataFrame:
    return tab.select(parse_sheet_integer("region_id").alias("region_id"), F.col("region_name"))


def provinces(tab: DataFrame) -> DataFrame:
    return tab.select(
        parse_sheet_integer("province_id").alias("province_id"),
        F.col("province_name"),
        parse_sheet_integer("region_id").alias("region_id"),
    )


def factory_types(tab: DataFrame) -> DataFrame:
    return tab.select(parse_sheet_integer("factory_type_id").alias("factory_type_id"), F.col("factory_type_name"))


def levels(tab: DataFrame) -> DataFrame:
    """Band rows: level, min, max (BIGINT; an empty bound is NULL) and description."""
    return tab.select(
        parse_sheet_integer(_col_ci(tab, "Level")).alias("level"),
        parse_sheet_integer(_col_ci(tab, "Min")).alias("min"),
        parse_sheet_integer(_col_ci(tab, "Max")).alias("max"),
        _col_ci(tab, "description").alias("description"),
    )


def burned_areas(tab: DataFrame) -> DataFrame:
    """Wildfire area per year (as written, either era) and province."""
    return tab.select(
        parse_sheet_integer("year").alias("year"),
        parse_sheet_integer("province_id").alias("province_id"),
        parse_sheet_decimal("burned_area").alias("burned_area"),
    )


def factory_areas(tab: DataFrame) -> DataFrame:
    """Undated factory area per factory type and province."""
    return tab.select(
        parse_sheet_integer("factory_type_id").alias("factory_type_id"),
        parse_sheet_integer("province_id").alias("province_id"),
        parse_sheet_decimal("province_factory_area").alias("province_factory_area"),
    )


def reading_date_map(sheet: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw date text with the date it reads as."""
    raw = sheet.select(F.col("date").alias("raw_date")).where(F.col("raw_date").isNotNull()).distinct()
    return raw.select("raw_date", parse_reading_date("raw_date").alias("date"))


def reading_value_map(sheet: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw value text with its number and band integer."""
    raw = sheet.select(F.col("value").alias("raw_value")).where(F.col("raw_value").isNotNull()).distinct()
    value = parse_reading_number("raw_value")
    return raw.select("raw_value", value.alias("value"), truncate_to_long(value).alias("value_int"))
