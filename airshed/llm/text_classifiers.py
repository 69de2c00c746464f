"""Quality and language of documents by byte convolution.

Both learn from a bounded sample of labelled documents, of which the driver
gets a few evenly spaced excerpts each; every document is then scored over its
whole text inside the tasks that read it, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.byte_conv import ByteConvNet, train

#: Bounds of the training sample: documents per class, fewer where there are many classes, excerpts of each and their length in characters.
SAMPLE_PER_CLASS, SAMPLE, LEAST_PER_CLASS = 1000, 20_000, 50
EXCERPTS = 3
EXCERPT_CHARS = 400
UNDETERMINED = "und"


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_excerpts(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[list[bytes], np.ndarray, list]:
    """Excerpts of about ``per_class`` documents of each label, the labels' indices, and the labels. Every label takes part.

    ``labels`` has doc_id and label. Documents are drawn from it by a hash of
    the id, the same in every run, before any text is read. Null labels and
    texts teach nothing, nor do ids with several labels.
    """
    agreed = labels.groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other")).where("doc_id is not null and label = other").drop("other")
    sizes = agreed.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    classes = sizes.count()
    per_class = min(per_class, max(LEAST_PER_CLASS, SAMPLE // max(classes, 1)))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    # A class drawn by hash has its expected size give or take a few per cent; the limit makes the bound strict.
    most = 2 * per_class * classes
    drawn = F.broadcast(agreed.join(sizes, "label").where(draw < per_class / F.col("size")).select("doc_id", "label").limit(most))
    room = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0))
    starts = F.array_distinct(F.array(*[(room * i / (EXCERPTS - 1)).cast("int") + 1 for i in range(EXCERPTS)]))
    excerpts = F.transform(starts, lambda start: F.substring("text", start, F.lit(EXCERPT_CHARS)))
    texts = documents.select("doc_id", "text").where(F.length("text") > 0).join(drawn, "doc_id")
    rows = texts.select("doc_id", "label", excerpts.alias("excerpts")).limit(most).collect()
    rows.sort(key=lambda row: (row["doc_id"], row["excerpts"]))
    names = sorted({row["label"] for row in rows})
    parts = [part.encode() for row in rows for part in row["excerpts"]]
    return parts, np.array([names.index(row["label"]) for row in rows for _ in row["excerpts"]]), names


def learn_quality(documents: DataFrame, labels: DataFrame) -> ByteConvNet | None:
    """A network for the probability of ``quality`` 1; None where one of the two labels is missing."""
    texts, targets, names = training_excerpts(documents, labels.select("doc_id", F.col("quality").alias("label")))
    if names != [0, 1]:
        return None
    return train(texts, targets, 2, widths=(4,), filters=16, window=256)


def learn_languages(documents: DataFrame) -> tuple[ByteConvNet | None, list[str]]:
    """A network over the values of ``lang`` and those values in the order of its classes."""
    texts, targets, names = training_excerpts(documents, documents.select("doc_id", F.col("lang").alias("label")))
    if not names:
        return None, []
    # More languages need more features to be told apart.
    return train(texts, targets, len(names), widths=(2, 3, 4), filters=max(8, len(names) // 4), window=256), names


def score_quality(documents: DataFrame, net: ByteConvNet | None) -> DataFrame:
    """Per row: doc_id, score (probability of good quality) and predicted (1 from a score of 0.5 on).

    A null text is scored as an empty one; without a network every score is 0.5.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text or "").encode() for text in batch.column(1).to_pylist()]
            scores = net.predict(texts)[:, 1] if net and texts else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {dict(documents.dtypes)['doc_id']}, score double, predicted int")


def identify_languages(documents: DataFrame, net: ByteConvNet | None, names: list[str]) -> DataFrame:
    """Per row: doc_id, lang_pred and score (its probability).

    A text that is null or has no letter is ``und`` with score 0, as is every text where nothing was learned.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [i for i, text in enumerate(texts) if net and text and any(map(str.isalpha, text))]
            languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if found:
                chances = net.predict([texts[i].encode() for i in found])
                scores[found] = chances.max(1)
                for i, best in zip(found, chances.argmax(1), strict=True):
                    languages[i] = names[best]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(identified, f"doc_id {dict(documents.dtypes)['doc_id']}, lang_pred string, score double")
