import random
from itertools import combinations

import numpy as np
import pytest

from tablesync.llm import tiles
from tablesync.llm.chosen_path import (
    SIGNATURE_SIZE,
    ChosenPathSearch,
    compute_minhash_signature,
)
from tablesync.llm.components import connected_components
from tablesync.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tablesync.llm.queries import near_duplicate_classes
from tablesync.llm.queries_sql import NEAR_DUPLICATE_CLASSES_SQL
from tablesync.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import Result, assert_matches_sql


def reference_jaccard_join(
    texts: list[str | None], threshold: float = 0.8
) -> list[tuple]:
    def get_shingles(words: list[str]) -> set:
        return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}

    shingle_sets = [get_shingles(words_of(text)) for text in texts]
    classes, n_links = list(range(len(texts))), [0] * len(texts)
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b)
        if overlap and overlap / (len(set_a) + len(set_b) - overlap) >= threshold:
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            if classes[a] != classes[b]:
                low, high = sorted((classes[a], classes[b]))
                classes = [low if label == high else label for label in classes]
    return list(zip(range(len(texts)), classes, n_links))


def joined(spark, texts, *options) -> list[tuple]:
    return sorted(
        map(tuple, jaccard_join(documents(spark, enumerate(texts)), *options).collect())
    )


def edited(words: list[str], num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_large_clusters_chains_and_shared_passages_match_brute_force(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_NODES", 40)
    base = generate_random_words(200, 1)
    chain_words = generate_random_words(700, 2)
    passage = generate_random_words(70, 3)
    texts = [edited(base, n % 4, n) for n in range(240)]
    texts += [" ".join(chain_words[8 * n : 8 * n + 150]) for n in range(60)]
    texts += [
        " ".join(passage + generate_random_words(25, 100 + n)) for n in range(150)
    ]
    texts += EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    search = ChosenPathSearch(recall=0.9999, bucket_limit=16)
    assert joined(strained_spark, texts, search) == reference_jaccard_join(texts)


def test_meets_recall_at_threshold_and_links_no_pairs_below_it(spark):
    texts = []
    for seed in range(600):
        words = generate_random_words(104, seed)
        texts += [" ".join(words), " ".join(words[: 84 if seed < 500 else 83])]
    n_links = [row[2] for row in joined(spark, texts)]
    assert sum(n_links[:1000]) >= 990 and not any(n_links[1000:])


def test_custom_threshold_matches_brute_force(spark):
    texts = [edited(generate_random_words(80, n % 20), n % 7, n) for n in range(120)]
    assert joined(
        spark, texts, ChosenPathSearch(0.5, 0.9999)
    ) == reference_jaccard_join(texts, 0.5)


def test_signatures_estimate_similarity_without_bias_or_excess_variance():
    rng, estimates = np.random.default_rng(0), []
    for _ in range(400):
        elements = rng.integers(0, 2**64, 2000, np.uint64)
        sig_a, sig_b = (
            np.frombuffer(compute_minhash_signature(s), "<u2")
            for s in (elements, elements[:1600])
        )
        estimates.append((sig_a == sig_b).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.006)
    assert np.var(estimates) < 1.25 * 0.8 * 0.2 / SIGNATURE_SIZE


def test_runs_needed_increases_with_recall_and_depth():
    assert ChosenPathSearch().runs_needed(3) < ChosenPathSearch().runs_needed(12)
    assert ChosenPathSearch().runs_needed(3) < ChosenPathSearch(
        recall=0.9999
    ).runs_needed(3)


def test_deduplication_keeps_one_unmodified_row_per_class(spark):
    text, other = (" ".join(generate_random_words(100, seed)) for seed in (1, 2))
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (-2, other),
        (3, other),
        (4, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, text), (7, "a"), (7, "b")])
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    deduped = deduped.collect()
    assert sorted((row.doc_id for row in deduped), key=str) == [-2, 4, 5, 6, 7, None]
    assert set(deduped) <= set(docs.collect())


def test_drop_near_duplicates_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_NODES", 6)
    base = generate_random_words(200, 1)
    chain_words = generate_random_words(500, 2)
    texts = [edited(base, n % 6, n) for n in range(120)]
    texts += [" ".join(chain_words[15 * n : 15 * n + 150]) for n in range(24)]
    deduped = drop_near_duplicates(
        documents(spark, enumerate(texts)), ChosenPathSearch(recall=0.9999)
    )
    assert {row.doc_id for row in deduped.collect()} == {
        row[1] for row in reference_jaccard_join(texts)
    }


def test_empty_input_returns_no_classes(spark):
    assert joined(spark, []) == []


def test_connected_components_on_shuffled_chain_and_star_graph(strained_spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((5000, n) for n in range(1000, 1300)), (77, 77)]
    edges_df = strained_spark.createDataFrame(edges, "node long, other long")
    with Scratch(strained_spark) as scratch:
        roots = dict(connected_components(edges_df, scratch).collect())
    star_roots = dict.fromkeys([*range(1001, 1300), 5000], 1000)
    assert roots == dict.fromkeys(range(-19, 20), -20) | star_roots


def test_report_matches_reference_sql(spark, data_root):
    result = Result(near_duplicate_classes(spark, str(data_root / "sf0.01")))
    assert_matches_sql(result, NEAR_DUPLICATE_CLASSES_SQL, data_root / "sf0.01")
