"""Predefined corpus reports, each applying one operator to a full table under ``data_dir``.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url), each stored as ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from tablesync.llm import bpe
from tablesync.llm.batches import BATCH_BYTES
from tablesync.llm.decontamination import find_leaks
from tablesync.llm.jaccard_join import jaccard_join
from tablesync.llm.language_id import identify_languages, train_language_model
from tablesync.llm.quality import evaluate_quality
from tablesync.llm.sharding import assign_shards
from tablesync.llm.substring_dedup import remove_duplicate_spans_with_stats
from tablesync.llm.token_counts import PieceCounter, count_tokens
from tablesync.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from tablesync.sources.layout import estimate_size_in_bytes

BPE_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if the scan is too small to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if estimate_size_in_bytes(docs) < parallelism * 2 * BATCH_BYTES
        else docs
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's local path; the directory defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def shuffled_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 8, seed: int = 0
) -> DataFrame:
    """Return a shuffle manifest with each document's shard, slot, size and checksum.

    The size includes one separator byte. The sharding strategy (``law``) is ``rows``, meaning equal
    row counts. Adding a shard moves most rows under this strategy, so ``grown_shard`` is null.
    """
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("bigint") + 1).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(manifest, n_shards, seed).select(
        *manifest.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third as a test set (``held_out``)."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, train_language_model(docs.where("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text."""
    codec = bpe.BpeCodec(get_tokenizer_path(BPE_VOCABULARY, tokenizer_dir))
    return bpe.round_trip(docs.select("doc_id", "text"), codec).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests for verifying its encoding and decoding."""
    return round_trip(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the context length ``limit``."""
    counter = PieceCounter(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    counts = count_tokens(read_documents(spark, data_dir), counter)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return evaluate_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination, with the match count, closest item and its edit distance."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    closest_match = get("leaks", 0)
    return find_leaks(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        closest_match.item_id.alias("item_id"),
        closest_match.distance.alias("distance"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans, returning removed word counts and remaining text digests."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return remove_duplicate_spans_with_stats(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )
