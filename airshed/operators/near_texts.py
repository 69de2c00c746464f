"""Pairs of texts that are few edits apart, without comparing all pairs.

A text is cut into one segment more than edits are allowed. Whatever the edits
touch, at least one segment stays whole and moves by no more places than there
are edits. Texts are therefore joined on equal segments at nearly equal places,
and only the pairs found are measured. The keys of a text grow with its length,
not with the number of ways to edit it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment_start(length: Column, segment: Column, segments: int) -> Column:
    return F.floor(length * segment / segments)


def near_texts(left: DataFrame, right: DataFrame, column: str, other: str, max_edits: int = 2) -> DataFrame:
    """Distinct pairs of ``left[column]`` and ``right[other]`` within ``max_edits`` edits, with their ``distance``.

    An edit inserts, deletes or replaces one code point. NULL is near nothing.
    """
    segments = max_edits + 1
    length, segment = F.col("_length"), F.col("_segment")
    start = _segment_start(length, segment, segments)
    size = _segment_start(length, segment + 1, segments) - start

    texts = right.select(F.col(other).alias("_right")).where(F.col("_right").isNotNull()).distinct()
    whole = texts.select("_right", F.length("_right").alias("_length"), F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("_segment"))
    indexed = whole.select("_right", "_length", "_segment", F.substring(F.col("_right"), start + 1, size).alias("_part"))

    probes = left.select(F.col(column).alias("_left")).where(F.col("_left").isNotNull()).distinct()
    own = F.length("_left")
    probes = probes.select("_left", F.explode(F.sequence(F.greatest(own - max_edits, F.lit(0)), own + max_edits)).alias("_length"))
    probes = probes.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("_segment"))
    probes = probes.select("*", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("_moved"))
    place = start + F.col("_moved")
    probes = probes.where((place >= 0) & (place + size <= own))
    parts = probes.select("_left", "_length", "_segment", F.substring(F.col("_left"), place + 1, size).alias("_part")).distinct()

    pairs = parts.join(indexed, ["_length", "_segment", "_part"]).select("_left", "_right").distinct()
    measured = pairs.select(F.col("_left").alias(column), F.col("_right").alias(other), F.levenshtein("_left", "_right").alias("distance"))
    return measured.where(F.col("distance") <= max_edits)
