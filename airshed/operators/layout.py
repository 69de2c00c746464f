"""Physical layout of rows: clustering equal keys together before a write.

``cluster_by`` puts equal keys in one partition and sorts each partition by
them, without a global order. Written Parquet files then carry tight
min/max statistics on those columns, so filters on them skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def cluster_by(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition by ``cols`` and sort within each partition by them."""
    return df.repartition(*cols).sortWithinPartitions(*cols)
