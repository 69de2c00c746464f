"""Closed-interval band matching (range join) of values against a band table.

Air-quality levels are closed integer intervals ``[min, max]``. A value is
truncated toward zero and matched against every band; no match gives one row
with NULL band columns, overlapping bands give one row per band.

With a band table of checked, small size the join is a broadcast nested-loop
join: each value row is compared with a handful of bands, no shuffle of the
value side. A large band table instead goes through an equi-join on integer
buckets, so the plan stays a hash join whatever the band count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.sizing import fits_broadcast

# Band tables up to this size are broadcast, and each value is compared with every band; larger ones are bucketed.
MAX_BROADCAST_BANDS = 1_000
# Bucket count per band in the bucketed plan is bounded by this many.
MAX_BUCKETS_PER_BAND = 64


def usable_bands(bands: DataFrame) -> DataFrame:
    """Bands that can match: both bounds present and not inverted."""
    return bands.where(F.col("min").isNotNull() & F.col("max").isNotNull() & (F.col("min") <= F.col("max")))


class BandTable:
    """A band table with its size checked once, for use in several band joins."""

    def __init__(self, bands: DataFrame):
        self.frame = usable_bands(bands)
        self.broadcastable = fits_broadcast(self.frame, MAX_BROADCAST_BANDS)


def band_join(
    df: DataFrame,
    probe: Column,
    bands: DataFrame | BandTable,
    band_columns: dict[str, str],
) -> DataFrame:
    """Left-join ``df`` to the band containing ``probe``.

    ``probe`` must be an integer column expression over ``df``;
    ``bands`` has ``min`` and ``max`` plus the columns named as keys of
    ``band_columns``, which are added to ``df`` under the mapped names.
    """
    table = bands if isinstance(bands, BandTable) else BandTable(bands)
    renamed = table.frame.select(
        F.col("min").alias("_band_min"),
        F.col("max").alias("_band_max"),
        *[F.col(src).alias(dst) for src, dst in band_columns.items()],
    )
    probed = df.withColumn("_probe", probe)
    if table.broadcastable:
        cond = (F.col("_probe") >= F.col("_band_min")) & (F.col("_probe") <= F.col("_band_max"))
        joined = probed.join(F.broadcast(renamed), cond, "left")
    else:
        joined = _bucketed_band_join(probed, renamed)
    return joined.drop("_probe", "_band_min", "_band_max")


def overlapping_pairs(bands: DataFrame) -> DataFrame:
    """Pairs (level_a < level_b) of usable bands whose integer ranges share an integer.

    A band table of checked size is compared with itself through a
    broadcast; a larger one is matched through integer buckets so the plan
    stays an equi-join.
    """
    good = usable_bands(bands).select("level", "min", "max")
    a = good.select(F.col("level").alias("level_a"), F.col("min").alias("a_min"), F.col("max").alias("a_max"))
    b = good.select(F.col("level").alias("level_b"), F.col("min").alias("b_min"), F.col("max").alias("b_max"))
    cond = (F.col("level_a") < F.col("level_b")) & (F.col("a_min") <= F.col("b_max")) & (F.col("b_min") <= F.col("a_max"))
    if fits_broadcast(b, MAX_BROADCAST_BANDS):
        return a.join(F.broadcast(b), cond, "inner").select("level_a", "level_b")
    width = good.agg(F.max(F.col("max") - F.col("min") + 1)).first()[0] or 1
    w = F.lit(max(1, -(-int(width) // MAX_BUCKETS_PER_BAND)))
    ab = a.withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("a_min") / w), F.floor(F.col("a_max") / w))))
    bb = b.withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("b_min") / w), F.floor(F.col("b_max") / w))))
    # A pair meets in every bucket that both cover; it counts in the first of them.
    first = F.greatest(F.floor(F.col("a_min") / w), F.floor(F.col("b_min") / w))
    return ab.join(bb, "_bucket").where(cond & (F.col("_bucket") == first)).select("level_a", "level_b")


def _bucketed_band_join(probed: DataFrame, bands: DataFrame) -> DataFrame:
    """Exact band join as an equi-join on integer buckets.

    The bucket width is the widest band divided by ``MAX_BUCKETS_PER_BAND``
    (at least 1), so each band is copied into a bounded number of buckets and
    each value probes exactly one bucket.
    """
    width = bands.agg(F.max(F.col("_band_max") - F.col("_band_min") + 1)).first()[0] or 1
    width = max(1, -(-int(width) // MAX_BUCKETS_PER_BAND))
    w = F.lit(width)
    exploded = bands.withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(F.col("_band_min") / w), F.floor(F.col("_band_max") / w))),
    )
    probed = probed.withColumn("_bucket", F.floor(F.col("_probe") / w))
    cond = (
        (probed["_bucket"] == exploded["_bucket"])
        & (F.col("_probe") >= F.col("_band_min"))
        & (F.col("_probe") <= F.col("_band_max"))
    )
    return probed.join(exploded, cond, "left").drop(exploded["_bucket"]).drop(probed["_bucket"])
