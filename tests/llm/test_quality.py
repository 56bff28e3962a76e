import re
from collections import Counter

import numpy as np
import pytest

from tablesync.llm.isolation_forest import IsolationForest
from tablesync.llm.quality import QualityRules, evaluate_quality
from tablesync.llm.queries import quality_verdicts, read_table
from tablesync.llm.queries_sql import QUALITY_BASE_RULES_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import Result, assert_matches_sql, collect_row_counts

SMALL_FOREST_RULES = QualityRules(n_trees=30)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def plain_statistics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    return len(words), len("".join(words)), n_symbols, n_dup_lines, len(repeated)


def test_statistics_match_reference_and_only_base_rules_apply_without_labels(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<a> #1 & $2\n \n \nx\nx\nx ",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8",
    ]
    texts += [
        " ".join(generate_random_words(n, n, variety=2 + n % 3)) for n in range(90)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "x"), (None, "x")])
    )
    scored_df = evaluate_quality(docs, create_labels_df(spark, []), SMALL_FOREST_RULES)
    counts = collect_row_counts(
        scored_df, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert counts == Counter(map(plain_statistics, [*texts, "x", "x"]))
    assert set(collect_row_counts(scored_df, "base_failed", "kept")) == {
        (True, False),
        (False, True),
    }


def test_threshold_generalizes_to_unlabelled_low_quality_documents(spark):
    high_quality = [(n, " ".join(generate_random_words(60, n))) for n in range(200)]
    # Synthetic low-quality text: words are separated by symbols.
    low_quality = [
        (n, "### ".join(generate_random_words(60, n))) for n in range(200, 210)
    ]
    labels = [*((n, 1) for n in range(150)), *((n, 0) for n in range(200, 204))]
    labels += [(200, 1), (None, 0), (160, None), (999, 0)]
    scored_df = evaluate_quality(
        documents(spark, high_quality + low_quality), create_labels_df(spark, labels)
    )
    rejected = {row.doc_id for row in scored_df.collect() if not row.kept}
    assert (
        len(rejected & set(range(204, 210))) >= 3
        and len(rejected & set(range(200))) <= 4
    )


def test_empty_input_returns_no_rows(spark):
    labels = create_labels_df(spark, [(1, 1)])
    assert (
        evaluate_quality(documents(spark, []), labels, SMALL_FOREST_RULES).collect()
        == []
    )


def test_isolation_forest_detects_outlier_and_scores_identical_points_as_normal():
    points = np.vstack([np.random.default_rng(0).normal(size=(500, 3)), [[9, 9, 0]]])
    scores = IsolationForest.fit(points, 50, 256).scores(points)
    assert scores.argmax() == 500 and scores[500] > 0.65 > 0.5 > np.median(scores)
    identical = np.ones((40, 3))
    assert IsolationForest.fit(identical, 5, 16).scores(identical) == pytest.approx(0.5)


def test_held_out_accuracy(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), t) for t in ("documents", "labels")
    )
    scored_df = evaluate_quality(docs, labels.where("doc_id % 2 = 0")).where(
        "NOT base_failed"
    )
    outcomes = collect_row_counts(
        scored_df.join(labels.where("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    assert outcomes[1, False] < 0.01 * outcomes[1, True]
    assert outcomes[0, True] < 0.1 * outcomes[0, False]


def test_base_rules_match_reference_sql(spark, data_root):
    verdicts = quality_verdicts(spark, str(data_root / "sf0.01"))
    result = Result(verdicts.drop("kept", "anomaly_score"))
    assert_matches_sql(result, QUALITY_BASE_RULES_SQL, data_root / "sf0.01")
    assert verdicts.where("base_failed AND kept").isEmpty()
