"""Document-level text statistics used by the quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from tablesync.llm.arrays import range_mask, segment_sums
from tablesync.llm.batches import to_struct_array, batch_udf
from tablesync.llm.words import (
    IS_CONTINUATION,
    IS_WHITESPACE,
    Words,
    build_byte_mask,
    split_words,
    concat_text_bytes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
    "n_letterless_words",
)

_IS_SYMBOL = build_byte_mask(SYMBOLS)
_IS_LINE_BREAK = build_byte_mask(b"\n")


def text_statistics(spark: SparkSession, text: Column) -> Column:
    """Return a struct of counts, all 0 for a null text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: words, and the code points in them.
    - ``n_symbols``: characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any 8-gram that occurs more than once in the text.
    - ``n_upper_words`` and ``n_letterless_words``: uppercase words, and words with no letters.
    """
    return_type = f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>"
    return batch_udf(spark, _compute_batch_statistics, return_type)(text)


def _compute_batch_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = split_words(texts, _IS_LINE_BREAK)

    def sum_per_text(values_by_word_id: np.ndarray | pa.Array) -> np.ndarray:
        return segment_sums(np.asarray(values_by_word_id)[words.ids], words.offsets)

    def match_words(pattern: str) -> np.ndarray:
        return np.asarray(
            pc.match_substring_regex(words.distinct.view(pa.large_string()), pattern)
        )

    has_word = (_count_bytes(lines.distinct, ~IS_WHITESPACE) > 0)[lines.ids]
    is_duplicate = pd.Index(lines.owners << 32 | lines.ids).duplicated()
    return to_struct_array(
        n_words=words.counts,
        word_chars=sum_per_text(_count_bytes(words.distinct, ~IS_CONTINUATION)),
        n_symbols=sum_per_text(_count_bytes(words.distinct, _IS_SYMBOL)),
        n_dup_lines=segment_sums(has_word & is_duplicate, lines.offsets),
        n_repeat_words=segment_sums(_in_repeated_window(words), words.offsets),
        n_upper_words=sum_per_text(match_words(r"^\P{Ll}*\p{Lu}\P{Ll}*$")),
        n_letterless_words=sum_per_text(~match_words(r"\pL")),
    )


def _count_bytes(strings: pa.Array, byte_mask: np.ndarray) -> np.ndarray:
    data, offsets = concat_text_bytes(strings)
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask.take(data)), offsets))


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words in any n-gram that repeats within its text.

    Each n-gram id is built from the ids of its two halves, which rules out hash collisions.
    """
    ngram_ids, width = words.ids, 1
    while width < REPEAT_WINDOW:
        ngram_ids = pd.factorize(ngram_ids[:-width] << 32 | ngram_ids[width:])[0]
        width *= 2
    starts = np.flatnonzero(words.begins_window(REPEAT_WINDOW))
    starts = starts[
        pd.Index(words.owners[starts] << 32 | ngram_ids[starts]).duplicated(keep=False)
    ]
    return range_mask(len(words), starts, starts + REPEAT_WINDOW)
