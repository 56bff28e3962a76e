"""Corpus preprocessing: language filtering, deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All stages except the last preserve their input
columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tablesync.llm.decontamination import decontaminate
from tablesync.llm.jaccard_join import drop_near_duplicates
from tablesync.llm.language_id import filter_identified_languages, train_language_model
from tablesync.llm.queries import read_table, round_trip
from tablesync.llm.steps import finish
from tablesync.llm.substring_dedup import remove_duplicate_spans
from tablesync.sources.scratch import Scratch


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is identified by a model trained on the ``lang`` labels.

    Null texts and texts without letters are dropped. Classification uses only the text, so rows
    with a null ``lang`` or id can be kept. If no row is labeled, the result is empty.
    """
    return filter_identified_languages(docs, train_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group and one row per id.

    Rows with a null id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that occur earlier in the corpus and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null and empty texts are unchanged.
    """
    return remove_duplicate_spans(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row, with digests of the ids and decoded text. Null texts have none."""
    return round_trip(docs)


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = finish(stage(spark, docs, sf_dir), scratch)
        _, last_stage = STAGES[-1]
        return finish(last_stage(spark, docs, sf_dir))
