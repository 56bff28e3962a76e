"""Quality filtering: two fixed rules, then an isolation forest on the rules' statistics.

The forest is trained unsupervised; labels are only used to tune the anomaly score threshold.
Texts are scanned once, and all later steps use a few numeric features per document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, struct, xxhash64

from tablesync.llm.batches import batch_udf
from tablesync.llm.isolation_forest import IsolationForest
from tablesync.llm.steps import finish
from tablesync.llm.text_statistics import STATISTICS, text_statistics

_SCORE_STEPS = 10_000
# Upper bound used to scale mean word length to [0, 1], the range of the ratio features.
_EXTREME_WORD_LENGTH = 50


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and isolation forest hyperparameters.

    The forest is fitted on a hash-based sample of at most ``n_trees * docs_per_tree`` documents.
    Trees are small because low-quality documents form large clusters that would otherwise cause
    masking. When tuning the threshold, rejecting a good document costs ``loss_weight`` times as
    much as keeping a bad one.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    n_trees: int = 300
    docs_per_tree: int = 32
    loss_weight: float = 2.0
    seed: int = 0

    def base_failed(self) -> Column:
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | is_repetitive


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``anomaly_score`` per row.

    A document is kept if it passes the base rules and scores below a threshold tuned on all
    labelled documents that pass them. ``labels`` has a ``doc_id`` and a ``quality`` of 1 (good) or
    0 (bad). Null labels are ignored, and conflicting labels resolve to bad. Without any labels,
    the forest rejects nothing.

    Null texts have no words and fail the base rules. Duplicate rows and null ids are evaluated
    like any other row, and extra columns are ignored.
    """
    spark = docs.sparkSession
    stats_df = docs.select("doc_id", text_statistics(spark, col("text")).alias("of"))
    stats_df = finish(stats_df.select("doc_id", "of.*"))
    stats_df = stats_df.withColumn("base_failed", rules.base_failed())
    passed_df = stats_df.where("NOT base_failed")

    train_features = _to_feature_matrix(
        _sample_features(passed_df, rules.n_trees * rules.docs_per_tree, rules.seed)
    )
    forest = IsolationForest.fit(
        train_features, rules.n_trees, rules.docs_per_tree, rules.seed
    )
    broadcast_forest = spark.sparkContext.broadcast(forest)

    def anomaly_score(features: pa.StructArray) -> np.ndarray:
        return broadcast_forest.value.scores(_to_feature_matrix(features))

    score = batch_udf(spark, anomaly_score, "double")(_build_features())
    score_bin = floor(score * _SCORE_STEPS)
    is_kept = ~col("base_failed") & (
        score_bin
        < _find_rejection_threshold(passed_df, score_bin, labels, rules.loss_weight)
    )
    return stats_df.withColumns({"kept": is_kept, "anomaly_score": score})


def _build_features() -> Column:
    """Normalize statistics by word count to [0, 1], so text length alone is not anomalous."""

    def normalize(name: str) -> Column:
        scale = _EXTREME_WORD_LENGTH if name == "word_chars" else 1
        return least(col(name) / greatest("n_words", lit(1)) / scale, lit(1.0))

    return struct(
        *(normalize(name).alias(name) for name in STATISTICS if name != "n_words")
    )


def _to_feature_matrix(features: pa.StructArray | pa.ChunkedArray) -> np.ndarray:
    return np.column_stack(features.flatten())


def _sample_features(
    stats_df: DataFrame, sample_size: int, seed: int
) -> pa.ChunkedArray:
    """Collect features of the ``sample_size`` rows with the lowest hashes, avoiding a full sort."""
    normalized_hash = xxhash64(lit(seed), *stats_df.columns) / 2.0**64 + 0.5
    candidates_df = stats_df.where(
        normalized_hash * stats_df.count() <= 2 * sample_size
    )
    return (
        candidates_df.orderBy(normalized_hash)
        .limit(sample_size)
        .select(_build_features())
        .toArrow()
        .column(0)
    )


def _find_rejection_threshold(
    passed_df: DataFrame, score_bin: Column, labels: DataFrame, loss_weight: float
) -> int:
    """Return the first score bin to reject, minimizing weighted error on per-label histograms."""
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("is_good")).dropna()
    )
    labelled_df = passed_df.join(doc_labels, "doc_id").select(
        "is_good", score_bin.alias("step")
    )
    bad_counts, good_counts = counts = np.zeros((2, _SCORE_STEPS + 2))
    for is_good, bin_index, n in (
        labelled_df.groupBy("is_good", "step").count().collect()
    ):
        counts[int(is_good), bin_index + 1] = n
    costs = bad_counts.cumsum() + loss_weight * (
        good_counts.sum() - good_counts.cumsum()
    )
    best_bins = np.flatnonzero(costs == costs.min())
    return int(
        best_bins[len(best_bins) // 2]
        if good_counts.any() and bad_counts.any()
        else best_bins[-1]
    )
