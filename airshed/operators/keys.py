"""Key handling: uniqueness checks, keyed upsert and latest-row-per-key.

Upsert follows slowly-changing-dimension type 1: a matched row is replaced
whole, new keys are inserted, rows only in the target stay. Rows with a NULL
key match only a row that equals them whole, so a rerun adds none again. The
result is written as a new snapshot by the storage layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A source meant to hold one row per key holds a key twice."""


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-NULL keys that occur more than once, with their count."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return df.where(not_null).groupBy(*keys).count().where(F.col("count") > 1)


def require_unique_keys(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise ``DuplicateKeyError`` when a non-NULL key repeats in ``df``."""
    dups = repeated_keys(df, keys).limit(5).collect()
    if dups:
        sample = ", ".join(str(tuple(r[k] for k in keys)) for r in dups)
        raise DuplicateKeyError(f"{what}: repeated key {list(keys)}: {sample}")


def upsert_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str], keyed_source: bool = False) -> DataFrame:
    """Rows of ``source`` plus the rows of ``target`` whose key no source row has.

    Target rows with a NULL key always stay, and a source row with one is added
    only as far as the target does not hold it already. The result has the
    source's column order. Uniqueness of the source keys is the caller's to
    check (see ``require_unique_keys``). ``keyed_source`` states that no source
    row has a NULL key, which saves a second read of the source.

    One full outer join on the key; a matched pair keeps the source row whole.
    """
    cols = list(source.columns)
    keyed = reduce(and_, [F.col(k).isNotNull() for k in keys])
    unkeyed = target.select(*cols).where(~keyed)
    if not keyed_source:
        unkeyed = unkeyed.unionByName(source.where(~keyed).exceptAll(unkeyed))
        source = source.where(keyed)
    target = target.where(keyed)
    t = target.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.struct(*cols).alias("_t"))
    s = source.select(*[F.col(k).alias(f"_j{i}") for i, k in enumerate(keys)], F.struct(*cols).alias("_s"))
    cond = F.lit(True)
    for i in range(len(keys)):
        cond = cond & (F.col(f"_k{i}") == F.col(f"_j{i}"))
    merged = t.join(s, cond, "full")
    row = F.when(F.col("_s").isNotNull(), F.col("_s")).otherwise(F.col("_t"))
    return merged.select(row.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols]).unionByName(unkeyed)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """For each key, the ``columns`` of the row with the greatest ``order``.

    An aggregate of ``max(struct(order..., columns...))``, so Spark combines
    partial results map-side before the shuffle: a key holding a large share
    of the rows costs no more shuffle volume than any other key.
    """
    packed = F.max(F.struct(*order, *[c for c in columns if c not in order])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def one_row_per_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Collapse rows sharing a non-NULL ``key`` into one row.

    Each column keeps its value when all rows of the key agree on it (a
    NULL counts as a value), and is NULL when they disagree: an attribute
    that a hand-kept tab states two ways is unknown. Lookups by key through
    the result never multiply rows.
    """
    aggs = []
    for c in columns:
        agree = (F.count(F.col(c)) == F.count(F.lit(1))) & (F.min(c) == F.max(c))
        aggs.append(F.when(agree, F.min(c)).alias(c))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs).select(key, *columns)
