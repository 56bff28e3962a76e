import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablesync.llm import language_id
from tablesync.llm.language_id import (
    identify_languages,
    filter_identified_languages,
    train_language_model,
)
from tablesync.llm.queries import predicted_languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    with_conflicting_columns,
)

TEXTS = {
    "de": [
        "der schnelle Fuchs springt über den müden Hund",
        "die Häuser sind schön und größer",
    ],
    "en": [
        "the quick fox jumps over the lazy dog",
        "the houses are lovely and they are larger",
    ],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, text, lang) for lang, texts in TEXTS.items() for text in texts]
    edge_cases = [(None, None, "fr"), (2, "", "es"), (3, "unlabelled", None)]
    return train_language_model(
        with_conflicting_columns(documents(spark, rows + edge_cases)), order=3
    )


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusions."""

    def get_context_byte_pairs(text: str):
        data = b"\xff" * order + text.encode()
        return [(data[n - order : n], data[n]) for n in range(order, len(data))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for start in range(order + 1):
            counts = {
                b: n
                for b, n in context_counts[context[start:]].items()
                if b not in excluded
            }
            if counts:
                total = sum(counts.values()) + len(counts)
                bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("batch_bytes", [1 << 20, 500])
def test_code_lengths_match_reference_regardless_of_batch_size(
    model, monkeypatch, batch_bytes
):
    monkeypatch.setattr(language_id, "BATCH_BYTES", batch_bytes)
    texts = [*EDGE_CASE_TEXTS, "the dog jumps", "über die Hunde"]
    expected = [
        [reference_code_length(TEXTS[lang], t or "", 3) for t in texts]
        for lang in TEXTS
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"the", b"e l", b"zzz", b"zhe", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-model.trees["en"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_marks_texts_without_letters_undetermined_and_preserves_all_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "the dog"), (None, "the dog")]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in TEXTS and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


def test_filter_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    rows = [
        (1, "the lazy fox"),
        (2, "日本語のテキスト"),
        (3, "123"),
        (4, None),
        (5, "der Hund"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert (
        filter_identified_languages(docs, model).collect()
        == docs.where("doc_id IN (1, 5)").collect()
    )


def test_breaks_ties_alphabetically_by_language(spark):
    docs = documents(spark, [(1, "same text", "zz"), (2, "same text", "aa")])
    predictions_df = identify_languages(docs, train_language_model(docs))
    assert {(row.lang_pred, row.score) for row in predictions_df.collect()} == {
        ("aa", 0.5)
    }


def test_identifies_rare_language_after_sampling_and_pruning(spark):
    rows = [(n, " ".join(generate_random_words(50, n)), "large") for n in range(300)]
    docs = documents(spark, [*rows, (300, TEXTS["de"][0], "small")])
    pruned_model = train_language_model(docs, docs_per_language=100, max_grams=500)
    assert identify_languages(docs, pruned_model).where("lang_pred != lang").isEmpty()


def test_empty_model_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.01")
    predictions_df = predicted_languages(spark, folder).where("held_out")
    rows = predictions_df.join(
        read_table(spark, folder, "documents"), "doc_id"
    ).collect()
    assert (
        len(rows) > 250 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    )
