"""Size checks that guard every broadcast.

A side is broadcast only after its row count has been measured against a
bound. Beyond the bound the callers fall back to an equi-join plan, so a
table that grows past expectations slows a query down instead of
exhausting executor memory. Joins on equality keys are left to Spark, which
broadcasts only sides whose measured size is under its threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. Counted where the rows lie: none is moved."""
    return df.count() <= max_rows
