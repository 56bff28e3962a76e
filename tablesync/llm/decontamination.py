"""Benchmark contamination detection using approximate word-level matching.

An item that allows up to ``k`` word edits is split into ``k + 1`` pieces. By the pigeonhole
principle, any passage within that edit distance contains at least one piece unchanged. Documents
are scanned for exact piece matches, and only the region around each hit is verified, using the
bit-parallel edit distance of Myers (1999). There are no false negatives within that distance.

The benchmark is broadcast in blocks of bounded size. With one block, no documents are shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    make_valid_utf8,
    md5,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tablesync.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from tablesync.llm.batches import batch_udf
from tablesync.llm.steps import finish
from tablesync.llm.words import Words, build_byte_mask, split_words, window_hashes
from tablesync.operators.skew import lookup

BLOCK_BYTES = 16 << 20

# Longer pieces are looked up by a prefix of this many words, which cannot lose any matches.
_LONGEST_PROBE = 8
_CANDIDATES_AT_ONCE = 1 << 20
_IS_SEPARATOR = build_byte_mask(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_LEAKS = (
    "array<struct<distance: int, item_id: bigint, item_words: int, end_word: bigint>>"
)


class Leak(NamedTuple):
    """An item's best match in a text (the first on ties), with edit distance and end word offset."""

    distance: int
    item_id: int | None
    item_words: int
    end_word: int


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Each column of the edit-distance matrix is encoded as two bit vectors: its +1 and -1 deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _split_normalized_words(texts: pa.Array) -> Words:
    """Split into lowercase alphanumeric words, or single characters for scripts without spaces."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " ")
    return split_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 "), _IS_SEPARATOR
    )


class _PieceIndex:
    """Inverted index from piece hashes to the benchmark items in one block."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        words = _split_normalized_words(items["text"].combine_chunks())
        self._item_ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._offsets = words.offsets
        self._lengths = words.counts
        self._budgets = np.floor(np.round(words.counts * error_rate, 9)).astype(
            np.int64
        )

        n_pieces = np.where(words.counts >= min_words, self._budgets + 1, 0)
        piece_items = lengths_to_segment_ids(n_pieces)
        ordinals = (
            np.arange(len(piece_items)) - lengths_to_offsets(n_pieces)[piece_items]
        )
        widths = words.counts[piece_items] // n_pieces[piece_items]
        starts = ordinals * widths
        widths = widths.clip(max=_LONGEST_PROBE)
        hashes = np.zeros(len(piece_items), np.uint64)
        self._widths = np.unique(widths).tolist()
        for width in self._widths:
            window_starts = (words.offsets[piece_items] + starts)[widths == width]
            hashes[widths == width] = window_hashes(self._words, window_starts, width)

        order = np.argsort(hashes)
        distinct_hashes, piece_counts = np.unique(hashes, return_counts=True)
        self._hashes = pd.Index(distinct_hashes)
        self._first_pieces = lengths_to_offsets(piece_counts)
        self._piece_items = piece_items[order]
        self._piece_starts = starts[order]
        self._hits_at_once = max(1, _CANDIDATES_AT_ONCE // piece_counts.max(initial=1))

    def find_leaks(self, texts: pa.Array) -> list[list[Leak]]:
        words = _split_normalized_words(texts)
        hashes = words.hashes()
        best_matches: list[dict[int, Leak]] = [{} for _ in range(len(texts))]
        for row, item, start, stop in self._regions(words, hashes):
            pattern = self._words[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            distance, end = find_closest_passage(pattern, hashes[start:stop].tolist())
            if distance <= self._budgets[item]:
                end_word = start + end - words.offsets[row]
                leak = Leak(distance, self._item_ids[item], len(pattern), end_word)
                best_matches[row][item] = min(leak, best_matches[row].get(item, leak))
        return [list(leaks.values()) for leaks in best_matches]

    def _regions(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, item, start, stop)`` for the candidate word ranges around piece hits."""
        hits = [np.zeros(0, np.int64)]
        hash_indices = [np.zeros(0, np.int64)]
        for width in self._widths:
            starts = np.flatnonzero(words.begins_window(width))
            indexer = self._hashes.get_indexer(window_hashes(hashes, starts, width))
            hits.append(starts[indexer >= 0])
            hash_indices.append(indexer[indexer >= 0])
        hits = np.concatenate(hits)
        hash_indices = np.concatenate(hash_indices)
        for batch_start in range(0, len(hits), self._hits_at_once):
            batch = slice(batch_start, batch_start + self._hits_at_once)
            yield from self._surroundings(words, hits[batch], hash_indices[batch])

    def _surroundings(
        self, words: Words, hits: np.ndarray, hash_indices: np.ndarray
    ) -> list[list[int]]:
        """Expand hits into regions, merging overlaps so repetitive text is verified only once."""
        piece_counts = (
            self._first_pieces[hash_indices + 1] - self._first_pieces[hash_indices]
        )
        hit_ids = lengths_to_segment_ids(piece_counts)
        pieces = (
            self._first_pieces[hash_indices][hit_ids]
            + np.arange(len(hit_ids))
            - lengths_to_offsets(piece_counts)[hit_ids]
        )
        rows = words.owners[hits[hit_ids]]
        items = self._piece_items[pieces]
        aligned_starts = hits[hit_ids] - self._piece_starts[pieces]
        order = np.lexsort((aligned_starts, items, rows))
        rows = rows[order]
        items = items[order]
        aligned_starts = aligned_starts[order]

        max_edits = self._budgets[items]
        starts = np.maximum(aligned_starts - max_edits, words.offsets[rows])
        stops = np.minimum(
            aligned_starts + self._lengths[items] + max_edits, words.offsets[rows + 1]
        )
        is_boundary = (
            (rows[1:] != rows[:-1])
            | (items[1:] != items[:-1])
            | (starts[1:] > stops[:-1])
        )
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        return np.column_stack(
            [rows[is_first], items[is_first], starts[is_first], stops[is_last]]
        ).tolist()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2, min_words: int = 8
) -> DataFrame:
    """Add a ``leaks`` column with one ``Leak`` per matching item, sorted by edit distance.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item of ``n`` words matches if a
    passage is within ``floor(n * error_rate)`` word insertions, deletions or substitutions of it.
    Case and punctuation are ignored. Items with fewer than ``min_words`` words, including null and
    empty ones, are never reported because they match by chance. Items are deduplicated.

    All rows are preserved, including duplicates, and a null text gets an empty list. Only ``text``
    is read; an existing ``leaks`` column is replaced.
    """
    annotated = _with_leaks(docs, benchmark, error_rate, min_words)
    return annotated.withColumn(
        "row", col("row").withField("leaks", col("leaks"))
    ).select("row.*")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2, min_words: int = 8
) -> DataFrame:
    """Drop rows in which ``find_leaks`` finds a benchmark item, and return the rest unchanged."""
    annotated = _with_leaks(docs, benchmark, error_rate, min_words)
    return annotated.where(size("leaks") == 0).select("row.*")


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, error_rate: float, min_words: int
) -> DataFrame:
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError("Expected 0 <= error_rate < 1 and min_words >= 1")
    spark = docs.sparkSession
    text = make_valid_utf8("text")
    items = benchmark.select(
        col("item_id").cast("bigint"), text.alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / BLOCK_BYTES)

    def find_block_leaks(block: int) -> Column:
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), n_blocks) == block
        ).toArrow()
        broadcast_index = spark.sparkContext.broadcast(
            _PieceIndex(block_items, error_rate, min_words)
        )

        def match_pieces(texts: pa.Array) -> list[list[Leak]]:
            return broadcast_index.value.find_leaks(texts)

        return batch_udf(spark, match_pieces, _LEAKS)(text)

    rows = docs.select(struct("*").alias("row"), "text", md5("text").alias("digest"))
    leaks = find_block_leaks(0)
    if n_blocks > 1:
        # Run a separate scan per additional block so a worker holds only one block at a time.
        extra_leaks = spark.createDataFrame([], f"digest string, leaks {_LEAKS}")
        for block in range(1, n_blocks):
            block_leaks = rows.select(
                "digest", explode(find_block_leaks(block)).alias("leak")
            ).distinct()
            extra_leaks = extra_leaks.union(
                finish(block_leaks.select("digest", array("leak").alias("leaks")))
            )
        extra_leaks = extra_leaks.groupBy("digest").agg(
            flatten(collect_list("leaks")).alias("further")
        )
        rows = lookup(rows, extra_leaks, ["digest"])
        leaks = concat(leaks, coalesce("further", array()))
    return rows.select("row", sort_array(leaks).alias("leaks"))
