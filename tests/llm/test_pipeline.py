import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tablesync.llm.steps import finish
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

VOCABULARY = "the a of river town old bridge walks sees near under green house small bird".split()


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def write_tables(spark, folder, rows, benchmark_text: str) -> str:
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    with_conflicting_columns(docs).write.parquet(str(folder / "documents.parquet"))
    benchmark = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Input texts with a test case for each stage, and each stage's output rows sorted by ID."""
    passage = generate_text(60, 0)
    benchmark_text = generate_text(18, 1)
    texts = {
        101: generate_text(300, 2),
        102: generate_text(300, 2),
        103: generate_text(300, 2) + " bird",
        104: f"{generate_text(100, 3)} one\n{passage}",
        105: f"{generate_text(100, 4)} two\n{passage}",
        106: f"{generate_text(50, 5)} {benchmark_text} {generate_text(50, 6)}",
        107: generate_text(20_000, 7),
        None: generate_text(40, 8),
    }
    rows = [
        *((n, text, "en") for n, text in texts.items()),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    folder = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows + rows[:1], benchmark_text
    )
    docs, rows_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = finish(stage(spark, docs, folder))
        rows = [row for row in docs.collect() if row.doc_id in texts or row.doc_id < 4]
        rows_by_stage[name] = sorted(rows, key=lambda row: row.doc_id or 999)
    return texts, rows_by_stage


def test_each_stage_removes_expected_documents(planted):
    _, rows_by_stage = planted
    assert {
        name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()
    } == {
        "language_id": [101, 101, 102, 103, 104, 105, 106, 107, None],
        "jaccard_join": [101, 104, 105, 106, 107, None],
        "substring_dedup": [101, 104, 105, 106, 107, None],
        "decontamination": [101, 104, 105, 107, None],
        "bpe": [101, 104, 105, 107, None],
    }


def test_preserves_text_except_for_duplicate_passage(planted):
    texts, rows_by_stage = planted
    for row in rows_by_stage["decontamination"]:
        expected = (
            texts[105].partition("\n")[0] if row.doc_id == 105 else texts[row.doc_id]
        )
        assert (row.text, row.n_chars, row.score) == (expected, len(expected), "extra")
    assert all(row.n_tokens == len(row.ids) > 0 for row in rows_by_stage["bpe"])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], "item")).collect()
        == []
    )
