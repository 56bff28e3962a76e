"""Exact substring deduplication across a corpus, using difference-cover sampling.

A *window* is a word n-gram of the minimum length that counts as a duplicate. An *anchor* is a shorter
n-gram whose start position, modulo a period, is in a difference cover. For any two positions, some
shift smaller than the period puts both in the cover, so two equal windows share an anchor at the
same offset (Burkhardt and Kärkkäinen 2003). The algorithm has three steps:

1. Hash and count only the anchors: 4 of every 13 positions for windows of 20 words.
2. Extend each anchor that occurs more than once to the candidate windows that contain it.
3. Keep the first occurrence of each candidate's word sequence and remove the others.

Steps 1 and 2 are plain aggregations that return only *unique* anchors and *first* occurrences; the
duplicates are inferred per document. Content is never a join key, which avoids skew: a passage in a
third of all documents sends a reducer one row per map task. Windows are compared by a 128-bit hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from tablesync.llm.arrays import (
    range_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
)
from tablesync.llm.batches import (
    Columns,
    to_list_array,
    to_struct_array,
    batch_udf,
    get_lengths,
    map_batches,
)
from tablesync.llm.steps import finish
from tablesync.llm.words import WHITESPACE, Words, split_words, window_hashes
from tablesync.operators.skew import lookup
from tablesync.sources.scratch import Scratch

# Perfect difference sets by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors repeat by chance, so they fail to prune candidates.
_MIN_ANCHOR_WORDS = 8
_MAX_DOC_ID = 2**63 - 1
# Identifies a document. The variant distinguishes different texts with the same id.
_DOCUMENT_KEY = ["doc_id", "variant"]
_POSITION_SCHEMA = "doc_id long, variant long, position int"
_RESULT_SCHEMA = """struct<
    n_words: bigint,
    n_removed: bigint,
    removed_spans: array<struct<start_word: bigint, end_word: bigint>>,
    text: binary
>"""


def remove_duplicate_spans_with_stats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the text. Words are split on ASCII
    whitespace and compared without normalisation, and all duplicates are detected on the original
    input. Each word is removed with its trailing whitespace, and the remaining text is trimmed.
    A text with nothing to remove is returned unchanged, byte for byte.

    Every row is returned with its ``text`` rewritten, and with ``n_words``, ``n_removed`` and
    ``removed_spans`` (half-open ranges of word positions) added or replaced. A null text has no
    words and stays null. Rows with the same id and text are one document and get the same result;
    different texts with the same id are ordered by a 64-bit hash. Null ids sort last.
    """
    return _apply_dedup_results(
        _with_dedup_result(docs, window), "n_words", "n_removed", "removed_spans"
    )


def remove_duplicate_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove duplicate spans and drop the rows whose words are all removed.

    Follows the same rules as ``remove_duplicate_spans_with_stats``, but adds no columns.
    """
    results = _with_dedup_result(docs, window)
    return _apply_dedup_results(
        results.where("outcome.n_removed < greatest(outcome.n_words, 1)")
    )


def _apply_dedup_results(results: DataFrame, *stat_columns: str) -> DataFrame:
    row = col("row").withField("text", col("outcome.text").cast("string"))
    for name in stat_columns:
        row = row.withField(name, col("outcome")[name])
    return results.select(row.alias("row")).select("row.*")


def _with_dedup_result(docs: DataFrame, window: int) -> DataFrame:
    anchoring = _Anchoring.for_window(window)
    keyed_docs = _with_document_key(docs)
    texts = keyed_docs.select(*_DOCUMENT_KEY, "text")
    position_key = [*_DOCUMENT_KEY, "position"]

    anchors = map_batches(texts, anchoring.anchors, f"anchor long, {_POSITION_SCHEMA}")
    position_aggs = (F.min(name).alias(name) for name in position_key)
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(*position_aggs, count("*").alias("n"))
        .where("n = 1")
    )
    with Scratch(docs.sparkSession) as scratch:
        unique_anchors = finish(
            _build_position_bitmaps(unique_anchors, "lone"), scratch
        )
        anchored_texts = lookup(texts, unique_anchors, _DOCUMENT_KEY)
        windows = map_batches(
            anchored_texts,
            anchoring.extend_anchors,
            f"high long, low long, {_POSITION_SCHEMA}",
        )
        first_seen = windows.groupBy("high", "low").agg(
            F.min(struct(*position_key)).alias("first")
        )
        bitmaps = finish(
            unique_anchors.join(
                _build_position_bitmaps(first_seen.select("first.*"), "first"),
                _DOCUMENT_KEY,
                "full",
            )
        )

    dedup_udf = batch_udf(docs.sparkSession, anchoring.cut_repeats, _RESULT_SCHEMA)
    # Wrap the UDF in a generator so it runs once, even if its result is both filtered on and selected.
    result = explode(array(dedup_udf("text", "lone", "first"))).alias("outcome")
    return lookup(keyed_docs, bitmaps, _DOCUMENT_KEY).select("row", result)


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Pair each ``row`` with its document key. If ids are unique, no text hash has to be shuffled."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("doc_id")
    has_unique_ids = docs.groupBy(doc_id).count().where("count > 1").count() == 0
    return docs.select(
        doc_id,
        (lit(0).cast("bigint") if has_unique_ids else xxhash64("text")).alias(
            "variant"
        ),
        "text",
        struct("*").withField("text", lit(None).cast("string")).alias("row"),
    )


def _build_position_bitmaps(positions: DataFrame, output_column: str) -> DataFrame:
    """Pack each document's positions into a bitmap of 64-bit blocks, to be joined to its text."""
    return (
        positions.repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY, shiftright("position", 6).alias("block"))
        .agg(bit_or(expr("shiftleft(1L, position & 63)")).alias("bits"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_list(struct("block", "bits")).alias(output_column))
    )


def _bitmaps_to_word_mask(words: Words, bitmaps: pa.ListArray) -> np.ndarray:
    """Return a mask of the words whose position is set in their text's bitmap."""
    blocks, bits = (field.to_numpy() for field in bitmaps.flatten().flatten())
    block_starts = words.offsets[lengths_to_segment_ids(get_lengths(bitmaps))] + (
        blocks << 6
    )
    set_bits = np.flatnonzero(
        np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little")
    )
    mask = np.zeros(len(words), bool)
    mask[block_starts[set_bits >> 6] + (set_bits & 63)] = True
    return mask


def _build_position_columns(
    words: Words, starts: np.ndarray, doc_ids: pa.Array, variants: pa.Array
) -> Columns:
    row_indices = words.owners[starts]
    positions = words.positions[starts]
    return {
        "doc_id": doc_ids.take(row_indices),
        "variant": variants.take(row_indices),
        "position": positions,
    }


@dataclass(frozen=True)
class _Anchoring:
    """Per-batch implementation of the three deduplication steps."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "_Anchoring":
        if window < 1:
            raise ValueError("A window has at least one word")
        max_period = max(1, window + 1 - _MIN_ANCHOR_WORDS)
        return cls(
            window, max(period for period in DIFFERENCE_COVERS if period <= max_period)
        )

    @property
    def anchor_words(self) -> int:
        return self.window + 1 - self.period

    def anchors(
        self, doc_ids: pa.Array, variants: pa.Array, texts: pa.Array
    ) -> Columns:
        words = split_words(texts)
        starts = np.flatnonzero(self._begins_anchor(words))
        hashes = window_hashes(words.hashes(), starts, self.anchor_words)
        return {
            "anchor": hashes.view(np.int64),
            **_build_position_columns(words, starts, doc_ids, variants),
        }

    def extend_anchors(
        self,
        doc_ids: pa.Array,
        variants: pa.Array,
        texts: pa.Array,
        unique_anchors: pa.ListArray,
    ) -> Columns:
        words = split_words(texts)
        starts = np.flatnonzero(self._begins_candidate(words, unique_anchors))
        hashes = {
            half: window_hashes(words.hashes(seed), starts, self.window).view(np.int64)
            for seed, half in enumerate(("high", "low"))
        }
        return {**hashes, **_build_position_columns(words, starts, doc_ids, variants)}

    def cut_repeats(
        self, texts: pa.Array, unique_anchors: pa.ListArray, first_seen: pa.ListArray
    ) -> pa.Array:
        words = split_words(texts)
        dup_starts = np.flatnonzero(
            self._begins_candidate(words, unique_anchors)
            & ~_bitmaps_to_word_mask(words, first_seen)
        )
        return _remove_words(
            texts, words, range_mask(len(words), dup_starts, dup_starts + self.window)
        )

    def _begins_anchor(self, words: Words) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        return in_cover[words.positions % self.period] & words.begins_window(
            self.anchor_words
        )

    def _begins_candidate(
        self, words: Words, unique_anchors: pa.ListArray
    ) -> np.ndarray:
        dup_anchors = np.flatnonzero(
            self._begins_anchor(words) & ~_bitmaps_to_word_mask(words, unique_anchors)
        )
        has_dup_anchor = range_mask(
            len(words), (dup_anchors + 1 - self.period).clip(0), dup_anchors + 1
        )
        return has_dup_anchor & words.begins_window(self.window)


def _remove_words(
    texts: pa.Array, words: Words, is_removed: np.ndarray
) -> pa.StructArray:
    """Remove the masked words and return each text with its word counts and removed spans."""
    continues_span = is_removed & np.roll(is_removed, 1) & (words.positions > 0)
    first_words = np.flatnonzero(is_removed & ~continues_span)
    last_words = np.flatnonzero(is_removed & ~np.roll(continues_span, -1))
    span_counts = np.bincount(words.owners[first_words], minlength=len(texts))
    span_offsets = lengths_to_offsets(span_counts)

    texts, rewritten = texts.cast(pa.binary()), []
    for row in np.flatnonzero(span_counts):
        text, spans = texts[row].as_py(), slice(*span_offsets[row : row + 2])
        next_words = (
            last_words[spans][last_words[spans] + 1 < words.offsets[row + 1]] + 1
        )
        retained_ranges = zip(
            [0, *words.first_bytes[next_words]],
            [*words.first_bytes[first_words[spans]], None],
        )
        rewritten.append(
            b"".join(text[start:end] for start, end in retained_ranges).strip(
                WHITESPACE
            )
        )

    spans = to_struct_array(
        start_word=words.positions[first_words],
        end_word=words.positions[last_words] + 1,
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=segment_sums(is_removed, words.offsets),
        removed_spans=to_list_array(spans, span_offsets),
        text=pc.replace_with_mask(
            texts, span_counts > 0, pa.array(rewritten, pa.binary())
        ),
    )
