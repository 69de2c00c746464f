"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.sizing import fits_broadcast
from airshed.session import new_scratch_path

#: Rows of a few short columns that are broadcast: some hundred megabytes at most.
MAX_BROADCAST_KEYS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Cuts the lineage: a lost executor costs no recomputation, and a later join
    sees a plain scan of known size.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def shipped(keys: DataFrame) -> DataFrame:
    """A narrow table, broadcast if its measured size allows, so that a join with texts does not shuffle them."""
    return F.broadcast(keys) if fits_broadcast(keys, MAX_BROADCAST_KEYS) else keys
