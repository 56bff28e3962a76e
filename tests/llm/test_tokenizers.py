import hashlib
import json
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablesync.llm import bpe
from tablesync.llm.merge_table import MergeTable
from tablesync.llm.queries import (
    BPE_VOCABULARY,
    PIECE_MODEL,
    bpe_digests,
    token_counts,
    get_tokenizer_path,
)
from tablesync.llm.token_counts import PieceCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, fetch_sql_rows

FRAGMENTS = [
    *" \n\t\r.,'s-=0é▁à",
    "  ",
    "\u00a0",
    "\u0301",
    "the",
    "ing",
    "<|endoftext|>",
    "Σ",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=40).map(
    "".join
)


@pytest.fixture(scope="module", params=[BPE_VOCABULARY, "byte_bpe_50k.json"])
def codecs(request):
    path = get_tokenizer_path(request.param)
    return bpe.BpeCodec(path), Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def counters():
    path = get_tokenizer_path(PIECE_MODEL)
    return PieceCounter(path), SentencePieceProcessor(model_file=str(path))


def reference_bpe_merge(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    for left, right, merged in merges:
        i = 0
        while i < len(word) - 1:
            if word[i : i + 2] == [left, right]:
                word = [*word[:i], merged, *word[i + 2 :]]
            i += 1
    return word


def split_into_words(values: np.ndarray, lengths: np.ndarray) -> list[list[int]]:
    return [list(word) for word in np.split(values, lengths.cumsum())[:-1]]


@pytest.mark.parametrize("seed", range(20))
def test_only_incorrect_proposals_fall_back_to_stepwise_merge(seed, monkeypatch):
    """Use random merges over three symbols to produce many ties and unreachable tokens."""
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 25:
        vocab_size = 3 + len(pairs)
        pair = tuple(
            min(rng.randrange(vocab_size), rng.randrange(vocab_size)) for _ in range(2)
        )
        pairs.setdefault(pair, vocab_size)
    merges = [(*pair, merged) for pair, merged in pairs.items()]
    table = MergeTable(merges, 28)
    words = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(300)]
    expected = [reference_bpe_merge(word, merges) for word in words]
    symbols = np.concatenate(words)
    lengths = np.array([len(word) for word in words])
    monkeypatch.setattr(table, "merge_in_step", Mock(wraps=table.merge_in_step))
    for encode in (table.merge_singly, table.merge_in_step, table.encode):
        assert split_into_words(*encode(symbols, lengths)) == expected

    proposed_ids, word_indices = table.propose(symbols, lengths)
    mismatched_words = [
        word
        for n, word in enumerate(words)
        if list(proposed_ids[word_indices == n]) != expected[n]
    ]
    assert split_into_words(*table.merge_in_step.call_args.args) == mismatched_words


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_and_decode_match_reference_tokenizer(codecs, texts):
    codec, reference = codecs
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids) == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_encodes_and_decodes_edge_case_rows(spark, codecs):
    codec, reference = codecs
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = bpe.decode(bpe.encode(docs_df, codec), codec).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)
    assert bpe.round_trip(docs_df, codec).drop("packed_ids").collect() == actual
    assert bpe.round_trip(documents(spark, []), codec).collect() == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(codecs):
    codec, reference = codecs
    token_ids = pa.array(
        [[500, 10**6, None, -1, 127, 600], None, []], pa.list_(pa.int32())
    )
    assert codec.decode(token_ids) == [reference.decode([500, 127, 600]), "", ""]


def test_rejects_vocabulary_with_dropout(tmp_path):
    vocabulary = json.loads(get_tokenizer_path(BPE_VOCABULARY).read_text())
    vocabulary["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(vocabulary))
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeCodec(tmp_path / "random.json")


def test_bpe_digests_match_reference_tokenizer(spark, data_root):
    reference = Tokenizer.from_file(str(get_tokenizer_path(BPE_VOCABULARY)))
    expected = Counter()
    for doc_id, text in fetch_sql_rows(
        "SELECT doc_id, text FROM documents", data_root / "sf0.01"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4"),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents)
        ] += 1
    assert collect_row_counts(bpe_digests(spark, str(data_root / "sf0.01"))) == expected


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_pre_token_piece_counts_sum_to_reference_count(counters, text):
    counter, reference = counters
    pre_tokens = counter.pre_tokens(pa.array([text]))
    assert counter.count_pieces(pre_tokens.distinct)[pre_tokens.ids].sum() == len(
        reference.encode(text)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 500, 1 << 20])
def test_token_counts_are_independent_of_broadcast_size(
    strained_spark, counters, broadcast_bytes
):
    counter, reference = counters
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, "same id"),
        *[(77, "a copy")] * 3,
    ]
    rows += [
        (100 + n, "hot " + " ".join(generate_random_words(8, n, 50)))
        for n in range(150)
    ]
    docs_df = with_conflicting_columns(documents(strained_spark, rows))
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = Counter(
        (n, len(text.encode()), len(reference.encode(text))) for n, text in texts
    )
    assert (
        collect_row_counts(count_tokens(docs_df, counter, broadcast_bytes)) == expected
    )


def test_empty_input_returns_no_token_counts(spark, counters):
    assert count_tokens(documents(spark, []), counters[0]).collect() == []


def test_token_counts_match_reference_tokenizer(spark, data_root, counters):
    counts_df = token_counts(spark, str(data_root / "sf0.01"))
    expected = Counter()
    for doc_id, text in fetch_sql_rows(
        "SELECT doc_id, text FROM documents", data_root / "sf0.01"
    ):
        n_tokens = len(counters[1].encode(text))
        expected[doc_id, len(text.encode()), n_tokens, n_tokens > 4096] += 1
    assert [dtype for _, dtype in counts_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert collect_row_counts(counts_df) == expected
