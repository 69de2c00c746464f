"""The stages from raw documents to packed sequences, one after another. All texts are made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, lang string, Document string, stays boolean"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioubdklmnrst", k=draw.randint(3, 8))) for _ in range(n))


@pytest.fixture
def folder(spark, scratch):
    def write(documents: list[tuple], benchmark: list[tuple]) -> str:
        spark.createDataFrame([(*row, "en", None, True) for row in documents], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch

    return write


def test_each_stage_works_on_what_the_one_before_kept(spark, folder):
    passage = prose(1, 30)
    copied = prose(2, 80)
    documents = [
        (1, prose(3, 60), "a"),
        (2, "too short", "a"),
        (3, copied, "a"),
        (4, copied, "b"),
        (5, f"{copied} changed", "b"),
        (6, f"{prose(4, 40)} {passage} {prose(5, 40)}", "b"),
        (7, f"{prose(6, 40)} write to ann.lee@mail8.example.org now", "b"),
        (8, None, "b"),
        (9, "", None),
        (10, prose(7, 3000), None),
        (10, prose(7, 3000), None),
    ]
    data_dir = folder(documents, [(1, passage), (2, None)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, kept = docs.columns, {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/stage{i}")
        docs = spark.read.parquet(f"{data_dir}/stage{i}")
        kept[name] = sorted(r["doc_id"] for r in docs.select("doc_id").collect())
        assert docs.columns == columns or name == "packing"
    assert kept["quality rules"] == [1, 3, 4, 5, 6, 7, 10, 10]
    assert kept["near duplicates"] == [1, 3, 6, 7, 10]
    assert kept["benchmark decontamination"] == kept["personal data"] == [1, 3, 7, 10]
    assert {*kept["packing"]} == {1, 3, 7, 10}
    assert spark.read.parquet(f"{data_dir}/stage3").where("text like '%ann.lee%'").isEmpty()
    whole = corpus_pipeline.run(spark, data_dir)
    assert sorted(map(tuple, whole.select("doc_id", "start", "length").collect())) == sorted(map(tuple, docs.select("doc_id", "start", "length").collect()))


def test_no_documents_give_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).isEmpty()
