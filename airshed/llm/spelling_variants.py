"""Group spelling variants: words one edit apart from a far more frequent word.

Every word of the vocabulary generates the words that one deletion, or one
replacement by a later letter, makes of it; insertions and replacements by
earlier letters are the same pairs seen from the other word. Most of the
generated words do not exist. They are probed against Bloom filters of the
vocabulary, one per word length, in which all bits of a word lie in one 64-bit
block. Only the positives are built as strings and shuffled to an exact join
with the vocabulary, which removes the false ones.

A word's hash is the exclusive or of one key per position and letter, so the
hash of an edited word follows from the original's without building it.

The filters are built by Spark in segments and take four bytes a word. A
vocabulary whose filters exceed ``MAX_FILTER_BYTES`` is probed in parts, one
broadcast after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import stored

#: Filters that are broadcast at once; more are sent in parts.
MAX_FILTER_BYTES = 128 * 2**20
WORDS_PER_BLOCK = 2
PROBE_BITS = 5
#: Blocks of a filter that one group builds.
SEGMENT_BLOCKS = 2**13
#: Edited words that are probed at once.
MAX_PROBES = 2**20

LATIN_RUN = "([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Filters = dict[int, np.ndarray]  # word length -> blocks


def letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Every maximal run of Latin letters of every text: doc_id and word, with A to Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LATIN_RUN), 1)
    return docs.select("doc_id", F.explode(runs).alias("word")).where(F.length("word") >= min_length)


def vocabulary(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """The distinct values of ``word`` with their number ``n``, short and rare ones left out."""
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def position_keys(positions: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """A pseudo-random 64-bit key per position and letter."""
    x = (positions.astype(np.uint64) << np.uint64(21)) | letters.astype(np.uint64)
    x = (x + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letters_of(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, length)


def words_of(letters: np.ndarray) -> list[str]:
    length, text = letters.shape[1], letters.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    return [text[i : i + length] for i in range(0, len(text), length)]


def word_hashes(letters: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(position_keys(np.arange(letters.shape[1])[None, :], letters), axis=1)


def block_numbers(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)


def block_bits(hashes: np.ndarray) -> np.ndarray:
    """The bits that a word sets in its block."""
    bits = np.zeros(hashes.shape, np.uint64)
    for i in range(PROBE_BITS):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return bits


def probe(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Indices of the hashes whose words the filter may hold."""
    found = blocks[block_numbers(hashes, len(blocks))]
    maybe = np.flatnonzero((found >> (hashes & np.uint64(63))) & np.uint64(1))  # one bit rules most out
    bits = block_bits(hashes[maybe])
    return maybe[(found[maybe] & bits) == bits]


def near_candidates(letters: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edited words that the filters may hold: row numbers of ``letters``, and the edited words' letters."""
    length = letters.shape[1]
    places = np.arange(length)[None, :]
    keys = position_keys(places, letters)
    whole = np.bitwise_xor.reduce(keys, axis=1)
    if length in filters:
        for place in range(length):
            rows, choice = np.nonzero(alphabet[None, :] > letters[:, place, None])
            new_keys = position_keys(np.array([place]), alphabet)
            hits = probe(filters[length], (whole ^ keys[:, place])[rows] ^ new_keys[choice])
            edited = letters[rows[hits]]
            edited[:, place] = alphabet[choice[hits]]
            yield rows[hits], edited
    if length - 1 in filters:
        shifted = position_keys(np.maximum(places - 1, 0), letters)
        before, after = np.zeros_like(whole), np.bitwise_xor.reduce(shifted, axis=1)
        for place in range(length):
            after = after ^ shifted[:, place]
            # Of equal letters in a row, deleting the first is enough.
            rows = np.flatnonzero(letters[:, place] != letters[:, place - 1]) if place else np.arange(len(letters))
            hits = rows[probe(filters[length - 1], (before ^ after)[rows])]
            yield hits, np.delete(letters[hits], place, axis=1)
            before = before ^ keys[:, place]


def by_length(words: list[str]) -> Iterator[tuple[int, list[int]]]:
    """The positions of the words of each length."""
    groups: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        groups.setdefault(len(word), []).append(i)
    yield from groups.items()


def build_filters(words: DataFrame, sizes: dict[int, int]) -> Filters:
    """A filter of the given number of blocks per length of ``words``, built in segments by Spark."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for length, rows in by_length(texts):
                hashes = word_hashes(letters_of([texts[i] for i in rows], length))
                block = block_numbers(hashes, sizes[length]).astype(np.int64)
                columns = [np.full(len(rows), length), block // SEGMENT_BLOCKS, block % SEGMENT_BLOCKS, block_bits(hashes).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["length", "segment", "block", "bits"])

    def segment(rows: pa.Table) -> pa.Table:
        blocks = np.zeros(SEGMENT_BLOCKS, np.int64)
        np.bitwise_or.at(blocks, rows["block"].to_numpy(), rows["bits"].to_numpy())
        return pa.table({"length": rows["length"][:1], "segment": rows["segment"][:1], "blocks": pa.array([blocks.tobytes()])})

    bits = words.select("word").mapInArrow(hashed, "length long, segment long, block long, bits long")
    filters = {length: np.zeros(-(-size // SEGMENT_BLOCKS) * SEGMENT_BLOCKS, np.uint64) for length, size in sizes.items()}
    for row in bits.groupBy("length", "segment").applyInArrow(segment, "length long, segment long, blocks binary").toLocalIterator():
        start = row.segment * SEGMENT_BLOCKS
        filters[row.length][start : start + SEGMENT_BLOCKS] = np.frombuffer(row.blocks, np.uint64)
    return {length: blocks[: sizes[length]] for length, blocks in filters.items()}


def probed(words: DataFrame, alphabet: np.ndarray, filters: Filters) -> DataFrame:
    """The words with each edited word that the filters may hold: word, n, near."""
    sent = words.sparkSession.sparkContext.broadcast(filters)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_at_once = max(1, MAX_PROBES // max(1, len(alphabet)))
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for length, members in by_length(texts):
                for start in range(0, len(members), rows_at_once):
                    some = np.array(members[start : start + rows_at_once])
                    for rows, edited in near_candidates(letters_of([texts[i] for i in some], length), alphabet, sent.value):
                        if len(rows):
                            found = batch.take(pa.array(some[rows]))
                            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(words_of(edited), pa.string())], ["word", "n", "near"])

    return words.select("word", "n").mapInArrow(candidates, "word string, n long, near string")


def near_pairs(words: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Both directions of every pair of ``words`` that are one edit apart: word, near, near_n.

    ``words`` has one row per word and is read several times.
    """
    counts = words.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()
    alphabet = np.array(sorted(ord(r.letter) for r in words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct().collect()), np.uint32)
    parts = max(1, math.ceil(sum(8 * r.n / WORDS_PER_BLOCK for r in counts) / max_filter_bytes))
    sizes = {r.length: max(1, math.ceil(r.n / parts / WORDS_PER_BLOCK)) for r in counts}
    found = None
    for part in range(parts):
        # A filter of another part may take a word for its own, so each candidate counts in its own part only.
        held, own = (F.pmod(F.xxhash64(column), F.lit(parts)) == part for column in ("word", "near"))
        hits = stored(probed(words, alphabet, build_filters(words.where(held), sizes)).where(own), "near-words")
        found = hits if found is None else found.unionByName(hits)
    real = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    there, back = F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return real.select(F.inline(F.array(there, back)))


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word of a vocabulary with the frequent word that it is a variant of.

    ``words`` has one row per ``word`` with its number ``n`` (see
    ``vocabulary``); other columns are ignored. Returns word, form, root, n,
    n_near and form_n. Near words differ by one inserted, deleted or replaced
    code point. The form is the near word with the largest n (the first in
    code-point order among equals) if it is at least ``ratio`` times as frequent,
    else NULL. The root is where following the forms ends; a word without a form
    is its own root. An empty vocabulary gives no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants: ratio must be 2 or more")
    words = stored(words.where(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    formed = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")
        ),
        "word-forms",
    )
    # Each step multiplies n by the ratio, which bounds the way to a root; each round doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    links, steps = formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), 1
    while ratio**steps <= most:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "word-roots")
        steps *= 2
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
