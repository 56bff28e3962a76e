import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tablesync.llm.queries import repeated_passages
from tablesync.llm.queries_sql import REPEATED_PASSAGES_SQL
from tablesync.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    remove_duplicate_spans,
    remove_duplicate_spans_with_stats,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    create_uncoalesced_session,
    with_conflicting_columns,
    words_of,
)
from tests.support import Result, assert_matches_sql, collect_row_counts


def reference_removed_positions(texts: list[str | None], window: int) -> list[set[int]]:
    seen, removed = set(), []
    for words in map(words_of, texts):
        removed.append(set())
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed[-1].update(range(start, start + window))
            seen.add(ngram)
    return removed


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [3, 20, 50])
def test_dedup_matches_brute_force_across_span_lengths_and_offsets(spark, window):
    rng = random.Random(window)
    texts = EDGE_CASE_TEXTS * 2
    for n in range(500):
        passage = generate_random_words(window + rng.choice([-1, 0, 0, 1, 9]), n)
        for copy_index in range(2):
            prefix = generate_random_words(
                rng.randrange(32), 10_000 + 2 * n + copy_index
            )
            texts.append(" ".join(prefix + passage + prefix[: rng.randrange(3)]))
    texts += ["\n".join(generate_random_words(200, n, variety=2)) for n in range(20)]
    rng.shuffle(texts)

    expected = reference_removed_positions(texts, window)
    actual = remove_duplicate_spans_with_stats(
        documents(spark, enumerate(texts, -50)), window
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        text, removed = texts[row.doc_id + 50], expected[row.doc_id + 50]
        words = words_of(text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert {n for span in row.removed_spans for n in range(*span)} == removed
        assert words_of(row.text) == [
            word for n, word in enumerate(words) if n not in removed
        ]
        assert removed or row.text == text


def test_preserves_whitespace_and_drops_rows_emptied_by_dedup(strained_spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\na  b\tc y\nz a b c\n"),
        (3, "a b c"),
        (4, None),
    ]
    rows += [(None, "p q r end"), (5, " p q r "), (5, "another text"), (6, "")]
    docs_df = with_conflicting_columns(documents(strained_spark, rows))
    deduplicated_df = remove_duplicate_spans(docs_df, window=3)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [*rows[:2], (2, "x\n\ny\nz"), (4, None), (None, "end"), *rows[-3:]]
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(expected)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_distinguishes_texts_with_same_id_on_checksum_collision(spark, doc_id):
    words = [f"w{n}" for n in range(100)]
    long_text = " ".join(["2a912ac1", *words])
    short_text = " ".join(["0cca4a4c", *words[:3]])
    assert zlib.crc32(long_text.encode()) == zlib.crc32(short_text.encode())
    rows = [(1, " ".join(words[40:70])), (doc_id, long_text), (doc_id, short_text)]
    result_df = remove_duplicate_spans_with_stats(documents(spark, rows))
    assert collect_row_counts(result_df, "n_words", "n_removed") == Counter(
        [(30, 0), (101, 30), (4, 0)]
    )


def test_skewed_duplicates_are_distributed_across_partitions(spark):
    session = create_uncoalesced_session(spark)
    passage = " ".join(generate_random_words(25, 0))
    rows = [(n, " ".join(generate_random_words(25, n))) for n in range(600)] + [
        (900, f"{passage} x")
    ] * 3000
    result_df = remove_duplicate_spans_with_stats(documents(session, rows)).withColumn(
        "task", spark_partition_id()
    )
    duplicates = [row for row in result_df.collect() if row.doc_id == 900]
    assert Counter(row.text for row in duplicates) == {"x": 3000}
    assert max(Counter(row.task for row in duplicates).values()) < 2000


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans_with_stats(documents(spark, [])).collect() == []


def test_repeated_passages_matches_reference_sql(spark, data_root):
    result = Result(repeated_passages(spark, str(data_root / "sf0.01")))
    assert_matches_sql(result, REPEATED_PASSAGES_SQL, data_root / "sf0.01")
