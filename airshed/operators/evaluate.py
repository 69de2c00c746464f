"""Evaluate costly column expressions exactly once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting each column by its defining expression. For cheap
expressions that is a win; for a JSON parse or a text rule it means the
parse runs once in the filter and again in the projection (and once more
for every further reference). Producing the columns from a generator stops
that: a filter on generated columns stays above the generator, so each row
is parsed once however many later filters and projections use the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added, each computed once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
