"""One function per text query; each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import decontamination, host_quality, main_text, near_duplicates, packing, surrogates, text_classifiers, token_counts, warc
from airshed.llm import vector_clusters as clusters
from airshed.llm.common import read_table
from airshed.session import new_scratch_path

#: The setting that holds the secret from which surrogates are derived. Without it they are stable but not secret.
SURROGATE_KEY = "spark.airshed.surrogateKey"
QUALITY_FOLDS, QUALITY_HELD_OUT = 3, 1
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY, "unset")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule measures of every document, whether it fails them, and whether it is kept given its host's record."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    measured = host_quality.judge(documents)
    return measured.select("doc_id", *host_quality.MEASURES, "base_failed", "kept", "host_failure_rate")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by consistent surrogates."""
    return surrogates.pseudonymize(read_table(spark, data_dir, "documents"), surrogate_key(spark))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document under the unigram model."""
    pieces = token_counts.load_pieces(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), pieces)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of good quality of every document, learned outside the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    held_out = text_classifiers.fold(F.col("doc_id"), QUALITY_FOLDS) == QUALITY_HELD_OUT
    net = text_classifiers.learn_quality(documents.where(~held_out), read_table(spark, data_dir, "labels"))
    scores = text_classifiers.score_quality(documents, net)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned outside the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    held_out = text_classifiers.fold(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    net, names = text_classifiers.learn_languages(documents.where(~held_out))
    found = text_classifiers.identify_languages(documents, net, names)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    folder = new_scratch_path(spark, "warc")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_records(index, folder).drop("url", "payload")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and the number of documents it is linked to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding after three rounds of k-means with 16 centroids."""
    return clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))
