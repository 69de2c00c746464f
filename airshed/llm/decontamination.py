"""Benchmark decontamination: find test passages inside training documents.

Benchmark items are cut into windows of ten normalised words (a shorter item is
one window). The distinct windows form a hash set that is broadcast once its
size has been checked; beyond the bound the same join runs as a shuffle. Every
word window of every document is looked up in it by its full text, so a hit
needs no further check. Only built-in functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import let, shipped, stored
from airshed.operators.sizing import fits_broadcast

WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A window is about a hundred bytes, so the broadcast set stays below some fifty megabytes.
MAX_BROADCAST_WINDOWS = 500_000


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) runs of ASCII letters, digits and all characters beyond ASCII."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lowered, SEPARATORS), lambda w: w != "")


def windows_of(words: Column, length: int) -> Column:
    """Every run of ``length`` words with its position, as structs of at, length and gram."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts,
        lambda i: F.struct(i.alias("at"), F.lit(length).alias("length"), F.array_join(F.slice(words, i, length), " ").alias("gram")),
    )


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Distinct windows of the benchmark with their length and the ids of the items that hold them."""
    words = items.where(F.col("text").isNotNull()).select("item_id", words_of(F.col("text")).alias("words"))
    short = F.array(F.struct(F.lit(1).alias("at"), F.size("words").alias("length"), F.array_join("words", " ").alias("gram")))
    grams = F.when(F.size("words") < WINDOW, short).otherwise(windows_of(F.col("words"), WINDOW))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", F.inline(grams))
        .groupBy("gram", "length")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )


def find_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document with a hit: doc_id, text_key, n_hit (words inside hits) and the sorted ids of the items.

    ``text_key`` is a hash of the text, so that rows which share a doc_id but
    not their text stay apart and repeated rows share one result.
    """
    known = stored(benchmark_windows(items), "benchmark-windows")
    lengths = [r[0] for r in known.select("length").distinct().collect()]  # at most ten values
    if not lengths:
        lengths = [WINDOW]
    small = fits_broadcast(known, MAX_BROADCAST_WINDOWS)
    looked_up = let(
        words_of(F.col("text")),
        lambda words: F.concat(*[windows_of(words, n) for n in sorted(lengths)]),
    )
    found = (
        docs.where(F.col("text").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("text_key"), F.inline(looked_up))
        .join(F.broadcast(known) if small else known, ["gram", "length"])
    )
    spans = F.sort_array(F.collect_set(F.struct(F.col("at"), F.col("length"))))

    def covered(hits: Column) -> Column:
        """Words inside the union of the hits, which come in order of their start."""
        start = F.struct(F.lit(0).alias("total"), F.lit(1).alias("next"))

        def add(seen: Column, hit: Column) -> Column:
            end = hit["at"] + hit["length"]
            fresh = F.greatest(F.lit(0), end - F.greatest(hit["at"], seen["next"]))
            return F.struct((seen["total"] + fresh).alias("total"), F.greatest(end, seen["next"]).alias("next"))

        return F.aggregate(hits, start, add, lambda seen: seen["total"].cast("long"))

    return (
        found.groupBy("doc_id", "text_key")
        .agg(spans.alias("spans"), F.collect_set("items").alias("item_lists"))
        .select(
            "doc_id",
            "text_key",
            covered(F.col("spans")).alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten("item_lists"))).alias("items"),
        )
    )


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, n_items, items and contaminated.

    A null or wordless text has no words and no hits; a null item id counts as
    no item; repeated rows get equal results; an empty benchmark hits nothing.
    """
    hits = stored(find_hits(docs, items), "benchmark-hits").withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
    counted = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.coalesce(F.size(words_of(F.col("text"))), F.lit(0)).cast("long").alias("n_words"),
    )
    same = counted["doc_id"].eqNullSafe(hits["hit_id"]) & (counted["text_key"] == hits["hit_key"])
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    found = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, same, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"), found.alias("items"), (n_hit > 0).alias("contaminated")
    )


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with the columns they came with."""
    hits = shipped(stored(find_hits(docs, items).select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")), "benchmark-hits"))
    same = docs["doc_id"].eqNullSafe(hits["hit_id"]) & (F.xxhash64(docs["text"]) == hits["hit_key"])
    return docs.join(hits, same, "left_anti")
