"""Column rules that turn exported sheet and payload text into typed values.

Every rule is a pure ``Column -> Column`` expression built from Spark's
built-in functions, so it runs inside whole-stage codegen and never leaves the
JVM. None of them raises under ANSI mode: text that does not fit a rule
becomes NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters treated as surrounding white space by the number rules.
WHITESPACE = " \t\n\r\f\u000b"

# Reading dates are written day-month-year; ISO dates are accepted second.
DAY_MONTH_YEAR = r"^\d{2}-\d{2}-\d{4}$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"

# An optional sign, digits, an optional fraction and an optional exponent.
NUMBER_TEXT = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"
# Plain decimal notation: no exponent, no thousands separators.
DECIMAL_TEXT = r"^[+-]?\d+(\.\d+)?$"
LEADING_INTEGER = r"^([+-]?\d+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs and line breaks)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_reading_date(c: Column | str) -> Column:
    """Read a date written exactly as ``dd-MM-yyyy``, else exactly as ``yyyy-MM-dd``.

    Unpadded days or months, other separators, impossible calendar days and
    any surrounding white space give NULL.
    """
    text = _col(c)
    return (
        F.when(text.rlike(DAY_MONTH_YEAR), F.try_to_date(text, "dd-MM-yyyy"))
        .when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    )


def parse_reading_number(c: Column | str) -> Column:
    """Read a finite number: sign, digits, optional fraction and exponent.

    Surrounding white space is ignored. ``N/A``, ``NaN``, ``Infinity``,
    thousands separators and decimal commas give NULL.
    """
    text = strip_whitespace(c)
    value = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
    # An exponent can overflow to infinity; only finite numbers are readings.
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def truncate_to_long(c: Column | str) -> Column:
    """Truncate a double toward zero (25.9 -> 25, -0.5 -> 0); NULL stays NULL."""
    return _col(c).try_cast("bigint")


def parse_sheet_integer(c: Column | str) -> Column:
    """Integer rule for sheet ids and bounds.

    A plain decimal number, white space ignored, truncated toward zero
    ('12.7' -> 12, '-12.7' -> -12, '4.0' -> 4). Anything else is NULL.
    """
    text = strip_whitespace(c)
    return F.when(
        text.rlike(DECIMAL_TEXT),
        F.regexp_extract(text, LEADING_INTEGER, 1).try_cast("bigint"),
    )


def cast_by_name(df: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    """Apply one text rule to every listed column that ``df`` has.

    Names match case-insensitively and names the frame lacks are skipped.
    ``kind`` is ``'long'`` (the sheet integer rule), ``'double'`` (the
    reading number rule) or ``'date'`` (the reading date rule).
    """
    rules = {"long": parse_sheet_integer, "double": parse_reading_number, "date": parse_reading_date}
    rule = rules[kind]
    wanted = {c.lower() for c in columns}
    return df.select(*[(rule(F.col(f"`{c}`")) if c.lower() in wanted else F.col(f"`{c}`")).alias(c) for c in df.columns])


def parse_sheet_decimal(c: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Decimal rule for area columns: plain notation, rounded half away from zero."""
    text = strip_whitespace(c)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))
