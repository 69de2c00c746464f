"""Calendar helpers: Buddhist Era years and date attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thai Buddhist Era years run 543 ahead of the Common Era; any year above
# 2500 is taken to be Buddhist Era.
BUDDHIST_ERA_OFFSET = 543
BUDDHIST_ERA_FLOOR = 2500


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def common_era_year(c: Column | str) -> Column:
    """Year less 543 when above 2500, else unchanged; NULL stays NULL."""
    y = _col(c)
    return F.when(y > BUDDHIST_ERA_FLOOR, y - BUDDHIST_ERA_OFFSET).otherwise(y)


def year_start_text(year: Column) -> Column:
    """Unpadded ``<year>-1-1`` text; NULL stays NULL."""
    return F.concat(year.cast("string"), F.lit("-1-1"))


def year_start_date(year: Column) -> Column:
    """1 January of the year, or NULL."""
    return F.try_make_timestamp(year.try_cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")


def month_abbreviation(d: Column | str) -> Column:
    """English three-letter month name with a capital first letter."""
    return F.date_format(_col(d), "MMM")


def day_number(d: Column | str) -> Column:
    """Days since 1970-01-01; lets range windows step in calendar days."""
    return F.unix_date(_col(d))
