"""Reading spreadsheet tabs exported as CSV files.

An exported tab has its header in the first row and every cell as text.
``read_sheet_export`` keeps a column range by position (``B:C`` is the second
and third column), names the columns from the header or from the caller, and
types nothing: typing is the job of the sheet rules in ``airshed.plans.sheets``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def column_positions(cell_range: str) -> tuple[int, int]:
    """First position and end of a range such as ``A:C`` (0, 3) or ``B:C`` (1, 3)."""

    def number(letters: str) -> int:
        n = 0
        for letter in letters.strip().upper():
            n = n * 26 + (ord(letter) - ord("A") + 1)
        return n

    first, last = map(number, cell_range.split(":"))
    return first - 1, last


def read_sheet_export(spark: SparkSession, path: str, cell_range: str, names: Sequence[str] | None = None) -> DataFrame:
    """The columns of a range of an exported tab as strings, one row per data row.

    Cells may hold line breaks and doubled quotes inside quotes.
    """
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    first, end = column_positions(cell_range)
    cols = raw.columns[first:end]
    return raw.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(cols, names or cols, strict=True)])
