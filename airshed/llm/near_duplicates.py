"""Similarity join of documents on their word 5-grams, by MinHash bands.

1. Every text becomes its set of hashed 5-grams; texts with equal sets are
   collapsed to one. Its MinHash signature is cut into bands, whose number
   follows from the rows per band and the recall wanted at the threshold.
2. Only band hashes are shuffled. Texts that share a band are linked to the
   smallest text of that bucket, never to each other, and connected links make a
   cluster of candidates.
3. Clusters are dealt to tasks in blocks of bounded size, and each pair of blocks
   compares its texts on their full 5-gram sets. Only counts and one link per
   text leave a task, so no pairs are written however many copies a text has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import shipped, stored
from airshed.operators.components import star_edges

GRAM = 5
#: Texts are linked from this Jaccard similarity on, as a fraction of whole numbers.
THRESHOLD = (4, 5)
BAND_ROWS, RECALL = 5, 0.999
#: A block of texts to compare: at most so many texts and 5-grams on average.
BLOCK_TEXTS, BLOCK_GRAMS = 128, 500_000

_random = np.random.default_rng(2024)
_BYTES = _random.integers(0, 1 << 64, 256, np.uint64)
_PLACES = _random.integers(0, 1 << 64, GRAM, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """The fewest bands of ``rows`` rows that find a pair of this similarity with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads differences over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def grams_of(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of the text's word 5-grams; a shorter text is one gram, one without words has none.

    Words are lower-cased runs of ASCII letters and digits and of characters beyond ASCII.
    """
    data = np.frombuffer((text or "").lower().encode(), np.uint8)
    inside = _WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Horner's rule on all words at once: byte k of every word that is long enough.
    words, lengths = np.zeros(len(starts), np.uint64), ends - starts
    order = np.argsort(-lengths, kind="stable")
    sorted_starts, sorted_lengths = starts[order], lengths[order]
    live, hashes = len(starts), np.zeros(len(starts), np.uint64)
    for k in range(min(int(sorted_lengths[0]), 64)):
        live = int(np.searchsorted(-sorted_lengths[:live], -k, "left"))
        hashes[:live] = hashes[:live] * _STEP + _BYTES[data[sorted_starts[:live] + k]]
    words[order] = hashes
    for i in np.flatnonzero(lengths > 64):  # rare: whole long words get a hash of their own
        words[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    words = mixed(words)
    size = min(GRAM, len(words))
    grams = sum(words[k : len(words) - size + 1 + k] * _PLACES[k] for k in range(size))
    return np.unique(mixed(grams))


def _signatures(bands: int, rows: int):
    multipliers = np.random.default_rng(7).integers(0, 1 << 64, (bands * rows, 1), np.uint64) | np.uint64(1)

    def band_hashes(grams: np.ndarray) -> np.ndarray:
        smallest = np.full(bands * rows, np.iinfo(np.uint64).max)
        for i in range(0, len(grams), 2048):
            np.minimum(smallest, (grams[i : i + 2048] * multipliers).min(1), out=smallest)
        banded = smallest.reshape(bands, rows)
        combined = np.arange(bands, dtype=np.uint64)
        for k in range(rows):
            combined = mixed(combined * _STEP + banded[:, k])
        return combined.view(np.int64)

    return band_hashes


def sign(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, text_key (a hash of the text), content (a 128-bit hash of its 5-gram set; null without words), n_grams and band hashes."""
    band_hashes = _signatures(bands := bands_for(THRESHOLD[0] / THRESHOLD[1], BAND_ROWS, RECALL), BAND_ROWS)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, sizes, hashes = [], [], [np.zeros(0, np.int64)]
            for text in batch.column(1):
                grams = grams_of(text.as_py())
                contents.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                sizes.append(len(grams))
                hashes.append(band_hashes(grams) if len(grams) else np.zeros(0, np.int64))
            offsets = np.cumsum([0, *(bands if n else 0 for n in sizes)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(contents, pa.binary()), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(hashes))],
                ["doc_id", "text_key", "content", "n_grams", "bands"],
            )

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return keyed.mapInArrow(signed, f"doc_id {dict(docs.dtypes)['doc_id']}, text_key long, content binary, n_grams long, bands array<long>")


def candidate_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) from each text to the smallest text of every band bucket it shares."""
    banded = distinct.select("content", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("content").alias("first"), F.count("*").alias("texts")).where("texts > 1").drop("texts"), "shared-bands")
    return banded.join(shared, "band").where("content != first").select(F.col("content").alias("a"), F.col("first").alias("b")).distinct()


def _with_grams(docs: DataFrame) -> DataFrame:
    """content and grams of every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                sets = [grams_of(text.as_py()) for text in batch.column(0)[start : start + 500]]
                offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
                contents = pa.array([xxhash.xxh3_128_digest(g.tobytes()) for g in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([contents, pa.ListArray.from_arrays(offsets, values)], ["content", "grams"])

    return docs.select("text").mapInArrow(read, "content binary, grams array<long>")


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sorted sets reach the threshold, as a symmetric matrix without its diagonal."""
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = max(1, 4_000_000 // len(sets))  # columns at a time: 16 MB
    for start in range(0, int(column[-1]) + 1, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None] - common
    linked = common * THRESHOLD[1] >= union * THRESHOLD[0]
    np.fill_diagonal(linked, False)
    return linked


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by pair of blocks; per text of a pair: the documents it links to, and the first text it reaches."""

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        own = np.array([r[1] for r in rows])
        linked = similar([r[4] for r in rows])
        if rows[0][0][1] != rows[0][0][2]:  # texts of one block are compared where it meets itself
            linked &= own[:, None] != own[None]
        copies = np.array([r[3] for r in rows], np.int64)
        contents = [r[2] for r in rows]
        first = np.arange(len(rows))
        while True:
            reached = np.minimum(first, np.where(linked, first[None], len(rows)).min(1))
            if (reached == first).all():
                break
            first = reached
        columns = [pa.array(contents, pa.binary()), pa.array(linked @ copies, pa.int64()), pa.array([contents[i] for i in first], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["content", "links", "reached"])

    group: list[tuple] = []
    for batch in batches:
        grams = batch.column("grams")
        values, offsets = grams.values.to_numpy(), grams.offsets.to_numpy()
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("cluster", "x", "y")), strict=True))
        rest = zip(*(batch.column(c).to_pylist() for c in ("block", "content", "copies")), strict=True)
        for i, (key, (block, content, copies)) in enumerate(zip(keys, rest, strict=True)):
            if group and group[0][0] != key:
                yield compared(group)
                group = []
            group.append((key, block, content, copies, values[offsets[i] : offsets[i + 1]].copy()))
    if group:
        yield compared(group)


def verified_links(docs: DataFrame, distinct: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per text of a cluster and pair of blocks: content, links (documents at the threshold or above) and reached."""
    members = stored(distinct.select("content", "first_id", "copies", "n_grams").join(clusters, "content"), "cluster-members")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("texts"), F.sum("n_grams").alias("grams"))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("grams") / BLOCK_GRAMS)).cast("int")
    sizes = stored(sizes.select("cluster", blocks.alias("blocks")), "cluster-sizes")
    wanted = shipped(stored(members.select(F.col("first_id").alias("wanted_id")).distinct(), "candidate-ids"))
    texts = _with_grams(docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["wanted_id"]), "left_semi"))
    block = F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    dealt = (
        members.join(sizes, "cluster")
        .select("content", "cluster", "copies", block.alias("block"), "blocks")
        .join(stored(texts, "candidate-grams").dropDuplicates(["content"]), "content")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "content", "copies", "grams")
    )
    keys = ["cluster", "x", "y"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare_blocks, "content binary, links long, reached binary")


def classify(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, head (of its class; null where the text has no copy or link), class_id and n_links."""
    signed = stored(sign(docs), "signatures")
    distinct = stored(
        signed.where(F.col("content").isNotNull())
        .groupBy("content")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("n_grams").alias("n_grams"), F.min("bands").alias("bands")),
        "distinct-texts",
    )
    stars, _ = star_edges(candidate_links(distinct))
    clusters = stars.select(F.col("a").alias("content"), F.col("b").alias("cluster")).unionByName(stars.select(F.col("b").alias("content"), F.col("b").alias("cluster")).distinct())
    links = stored(verified_links(docs, distinct, clusters), "verified-links")
    joined, _ = star_edges(links.select(F.col("content").alias("a"), F.col("reached").alias("b")))
    counts = links.groupBy("content").agg(F.sum("links").alias("links"))
    # Only texts with copies or links need a look-up; every other document is its own class.
    known = (
        distinct.select("content", "first_id", "copies")
        .join(counts, "content", "left")
        .where("copies > 1 or links > 0")
        .join(joined.withColumnsRenamed({"a": "content", "b": "head"}), "content", "left")
        .withColumn("head", F.coalesce("head", "content"))
    )
    known = stored(known, "linked-texts")
    heads = stored(known.groupBy("head").agg(F.min("first_id").alias("class_id")), "class-heads")
    classes = stored(known.join(heads, "head").select("content", "head", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "classes")
    looked_up = signed.select("doc_id", "text_key", "content").join(classes, "content", "left")
    return looked_up.select("doc_id", "text_key", "head", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, class_id and n_links.

    ``class_id`` is the smallest doc_id among the documents connected by links,
    ``n_links`` the number of other rows whose 5-gram set has a similarity of 0.8
    or more. A text without words (null, empty) has no links and is its own
    class; rows that repeat are links of each other.
    """
    return classify(docs).select("doc_id", "class_id", "n_links")


def one_per_class(docs: DataFrame) -> DataFrame:
    """One row of each class, that with the smallest doc_id, with the columns ``docs`` came with.

    Texts without words have no class to share and all stay.
    """
    members = stored(classify(docs).where(F.col("head").isNotNull()).groupBy("head", "doc_id", "text_key").agg(F.count("*").alias("repeats")), "class-members")
    first = stored(members.groupBy("head").agg(F.min(F.struct("doc_id", "text_key")).alias("first")), "class-firsts")
    judged = members.join(first, "head").withColumn("stays", F.struct("doc_id", "text_key").eqNullSafe(F.col("first")))
    judged = stored(judged.select(F.col("doc_id").alias("member_id"), F.col("text_key").alias("member_key"), "stays", "repeats"), "class-verdicts")

    def same(rows: DataFrame):
        return docs["doc_id"].eqNullSafe(rows["member_id"]) & (F.xxhash64(docs["text"]) == rows["member_key"])

    repeated = judged.where("stays and repeats > 1")
    if repeated.isEmpty():
        surplus = shipped(judged.where("not stays"))
        return docs.join(surplus, same(surplus), "left_anti")
    # Equal rows share every key, so of those that stay all but one go by the row's whole content.
    surplus = shipped(judged.where("not stays or repeats > 1"))
    return docs.join(surplus, same(surplus), "left_anti").unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
