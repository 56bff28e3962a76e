import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablesync.llm import decontamination
from tablesync.llm.decontamination import (
    find_closest_passage,
    decontaminate,
    find_leaks,
)
from tablesync.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import fetch_sql_rows

# A synthetic benchmark question.
QUESTION = "Which river flows through the old town of Examplia, and where does it end?"


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def reference_closest_match(pattern: list, text: list) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev, column = column, [0]
        for n, expected in enumerate(pattern):
            column.append(
                min(prev[n] + (expected != symbol), prev[n + 1] + 1, column[n] + 1)
            )
        best = min(best, (column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_passage(pattern, text) == reference_closest_match(pattern, text)


@pytest.mark.parametrize(
    ("rate", "block_bytes"), [(0.2, 1 << 20), (0.35, 300), (0, 1 << 20)]
)
def test_find_leaks_matches_brute_force(spark, monkeypatch, rate, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(0)
    items = [
        generate_random_words(length, length, 6)
        for length in (8, 9, 10, 14, 15, 21, 40, 70)
    ]
    items.append(["w1"] * 12)
    texts = [["w1"] * 300]
    for seed in range(90):
        passage = list(items[seed % len(items)])
        for _ in range(rng.randint(0, len(passage) // 3)):
            pos = rng.randrange(len(passage))
            passage[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        texts.append(
            generate_random_words(seed % 7, seed, 6)
            + passage
            + generate_random_words(seed % 30, -seed, 6)
        )

    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = create_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    results = find_leaks(docs, benchmark, rate).collect()
    assert len(results) == len(texts)
    for row in results:
        closest = [
            (reference_closest_match(item, texts[row.doc_id]), len(item))
            for item in items
        ]
        leaks = [
            (distance, n, size, end)
            for n, ((distance, end), size) in enumerate(closest)
        ]
        assert row.leaks == sorted(
            leak for leak in leaks if leak[0] <= round(leak[2] * rate, 9)
        )


def test_ignores_case_and_punctuation_and_preserves_edge_case_rows(spark):
    obfuscated = "So: “WHICH river—flows\nthrough the (old) city of examplia… and where does it end”"
    contaminated = [
        (100, obfuscated),
        (None, QUESTION),
        (101, "前文。东京是日本的首都和最大的城市。"),
    ]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Yes"),
        (100, "Which river flows?"),
        (4, "x"),
    ]
    items = [(1, QUESTION), (1, QUESTION), (None, "东京是日本的首都和最大城市")]
    benchmark = create_benchmark_df(spark, [*items, (2, None), (3, ""), (4, "Yes")])
    docs = with_conflicting_columns(documents(spark, clean + contaminated))
    decontaminated_df = decontaminate(docs, with_conflicting_columns(benchmark))
    assert decontaminated_df.collect() == docs.collect()[: len(clean)]
    assert find_leaks(docs, benchmark).collect()[len(clean)].leaks == [(1, 1, 14, 15)]


def test_empty_tables(spark):
    docs = documents(spark, [(1, QUESTION)])
    benchmark = create_benchmark_df(spark, [(1, QUESTION)])
    assert decontaminate(docs, benchmark.limit(0)).collect() == docs.collect()
    assert find_leaks(docs.limit(0), benchmark).collect() == []


def test_report_flags_all_verbatim_matches_and_few_others(spark, data_root):
    folder = data_root / "sf0.01"
    verbatim_sql = (
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    verbatim = {doc_id for (doc_id,) in fetch_sql_rows(verbatim_sql, folder)}
    rows = benchmark_leaks(spark, str(folder)).collect()
    flagged = {row.doc_id for row in rows if row.contaminated}
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.1 * len(verbatim)
