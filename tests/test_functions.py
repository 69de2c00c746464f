"""Column rules: dates, numbers, integers, decimals, addresses and years.

The texts and addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from airshed.functions import address, calendar, parsing


def _one_col(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_reading_dates(spark):
    values = ["27-02-2024", "2024-02-27", "5-3-2024", "31-02-2024", "29-02-2023", "2024/03/05", "", None, " 27-02-2024", "29-02-2024", "n.d."]
    got = _one_col(spark, values, parsing.parse_reading_date)
    d = dt.date(2024, 2, 27)
    assert got == [d, d, None, None, None, None, None, None, None, dt.date(2024, 2, 29), None]


def test_reading_numbers(spark):
    values = ["42", " 42", "42 ", "25.9", "-0.5", "-1", "1e3", "1,234", "12,5", "N/A", "-", "", "NaN", "Infinity", "1e400", None]
    got = _one_col(spark, values, parsing.parse_reading_number)
    assert got == [42.0, 42.0, 42.0, 25.9, -0.5, -1.0, 1000.0, None, None, None, None, None, None, None, None, None]


def test_truncation_toward_zero(spark):
    got = _one_col(spark, [25.9, -0.5, -12.7, None, 1e300], parsing.truncate_to_long, "double")
    assert got == [25, 0, -12, None, None]


def test_sheet_integers(spark):
    values = ["12", " 12", "12.7", "-12.7", "4.0", "1,234", "", "abc", "+5", None]
    got = _one_col(spark, values, parsing.parse_sheet_integer)
    assert got == [12, 12, 12, -12, 4, None, None, None, 5, None]


def test_sheet_decimals(spark):
    values = ["1.23455", "-1.23455", "7531", " 35676.4001 ", "73,013.98", "", "1e3", None]
    got = _one_col(spark, values, parsing.parse_sheet_decimal)
    assert got == [Decimal("1.2346"), Decimal("-1.2346"), Decimal("7531.0000"), Decimal("35676.4001"), None, None, None, None]


def test_address_rules(spark):
    nbsp = "\u00a0"
    rows = [
        "Ward A, District A, Bangkok",
        "Ward B, District B, Rayong Province",
        "Ward C, District C, Chang Wat Chon Buri ",
        f"Ward D, District D, Samut Prakan{nbsp}",
        f"Ward E, District E, Rayong{nbsp}",
        "District F, Bangkok",
        "Road G, Ward G, District G, Bangkok",
        "",
        None,
    ]
    df = spark.createDataFrame([(r,) for r in rows], "a string")
    tokens = address.address_tokens("a")
    out = df.select(
        F.size(tokens).alias("n"),
        address.station_label(tokens).alias("label"),
        address.clean_province_name(address.raw_province(tokens)).alias("province"),
    ).collect()
    assert [r.province for r in out] == [
        "Bangkok", "Rayong", "Chon buri", "Samut Prakan", f"Rayong{nbsp}", None, "District G", None, None
    ]
    assert out[0].label == "Ward A, District A"
    assert [r.n for r in out][-2:] == [1, None]


def test_buddhist_years(spark):
    df = spark.createDataFrame([(2562,), (2019,), (2501,), (2500,), (None,)], "year bigint")
    ce = calendar.common_era_year(F.col("year"))
    out = df.select(calendar.year_start_text(ce).alias("s"), calendar.year_start_date(ce).alias("d")).collect()
    assert [r.s for r in out] == ["2019-1-1", "2019-1-1", "1958-1-1", "2500-1-1", None]
    assert [r.d for r in out] == [dt.date(2019, 1, 1), dt.date(2019, 1, 1), dt.date(1958, 1, 1), dt.date(2500, 1, 1), None]


def test_cast_by_name_skips_absent_and_ignores_case(spark):
    df = spark.createDataFrame([("12.7", "x", "27-02-2024")], "Level string, name string, day string")
    out = parsing.cast_by_name(df, ["level", "missing"], "long")
    assert out.columns == ["Level", "name", "day"]
    assert out.first()["Level"] == 12
    assert parsing.cast_by_name(df, ["DAY"], "date").first()["day"] == dt.date(2024, 2, 27)


def test_sheet_export_reads_a_column_range(spark, tmp_path):
    from airshed.sources.sheets import read_sheet_export

    # A made-up exported tab with an extra column beyond the range.
    path = tmp_path / "provinces.csv"
    path.write_text("province_id,province_name,region_id,note\n 12,Yai Kaeo,3,x\n13,,4.0,y\n")
    df = read_sheet_export(spark, str(path), "A:C")
    assert df.columns == ["province_id", "province_name", "region_id"]
    assert [tuple(r) for r in df.collect()] == [(" 12", "Yai Kaeo", "3"), ("13", None, "4.0")]
    path.write_text('province_id,province_name,region_id\n12,"Yai\nKaeo ""Old""",3\n')
    assert [tuple(r) for r in read_sheet_export(spark, str(path), "B:C", ["name", "region"]).collect()] == [('Yai\nKaeo "Old"', "3")]
