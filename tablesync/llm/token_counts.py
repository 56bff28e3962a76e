"""Count SentencePiece tokens per document without encoding whole documents.

A text is split into *pre-tokens* at boundaries that no vocabulary piece can span, so its token count
is the sum of their counts. Pieces are counted once for each distinct pre-token in the corpus, joined
to the per-document pre-token frequencies, and summed.

Word frequencies are heavily skewed, so the most frequent pre-tokens, up to a size limit, are
broadcast and aggregated map-side. Only the long tail is shuffled, with hot keys salted.
"""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)
from sentencepiece import SentencePieceProcessor

from tablesync.llm.batches import Columns, batch_udf, map_batches
from tablesync.llm.bpe import read_vocabulary
from tablesync.llm.frequent import select_most_frequent
from tablesync.llm.steps import finish
from tablesync.llm.words import IS_CONTINUATION, Words, split_at_boundaries
from tablesync.operators.skew import join_null_safe, lookup
from tablesync.sources.scratch import Scratch

BROADCAST_BYTES = 24 << 20

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
_BROADCAST_ROW_OVERHEAD = 48
_MAX_BROADCAST_PRE_TOKEN_LENGTH = 256
_PROBE_TEXT = " ﬁ É  Ａ\t\n"
_DOCUMENT_KEY = ["doc_id", "checksum"]


class PieceCounter:
    """Splits texts into pre-tokens and counts their SentencePiece pieces.

    The model must use byte fallback, add a leading space and apply no other normalisation.
    """

    def __init__(self, path: str | Path):
        self._model = read_vocabulary(path)
        model = SentencePieceProcessor(model_proto=self._model)
        piece_ids = range(model.get_piece_size())
        preserves_text = model.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
            " ", _SPACE_MARKER
        )
        if not preserves_text or not any(map(model.is_byte, piece_ids)):
            raise ValueError(
                "Expected byte fallback, a dummy prefix and no other normalisation"
            )

        self._may_cut = np.ones((256, 256), bool)
        for piece_id in piece_ids:
            if not (model.is_byte(piece_id) or model.is_control(piece_id)):
                piece = list(
                    model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ").encode()
                )
                self._may_cut[piece[:-1], piece[1:]] = False
        # Use a character that never merges as a sentinel between the dummy prefix and a pre-token.
        never_merges = self._may_cut[:, :0x80].all(axis=0) & self._may_cut[:0x80].all(
            axis=1
        )
        if not never_merges.any():
            raise ValueError(
                "Expected an ASCII character that is part of no longer piece"
            )
        self._shield = bytes([np.flatnonzero(never_merges)[-1]])
        self._may_cut[:, IS_CONTINUATION] = False

    def pre_tokens(self, texts: pa.Array) -> Words:
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
        )
        return split_at_boundaries(
            pc.if_else(pc.equal(texts, ""), texts, prefixed), self._may_cut
        )

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        prefixed = [
            self._shield,
            *(self._shield + text for text in pre_tokens.to_pylist()),
        ]
        lengths = np.array(
            list(map(len, self._processor.encode(prefixed, num_threads=1)))
        )
        return lengths[1:] - lengths[0]

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)


def count_tokens(
    docs: DataFrame, counter: PieceCounter, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 size of the full text) and ``n_tokens`` for every row.

    BOS and EOS tokens are not counted, and control token strings are treated as plain text. A null
    text counts as empty. Rows with a duplicate or null id each get their own count, distinguished by
    a checksum of the text. Other columns are ignored. ``broadcast_bytes`` only affects the query plan.
    """
    spark = docs.sparkSession
    broadcast_counter = spark.sparkContext.broadcast(counter)

    def corpus_frequencies(texts: pa.Array) -> Columns:
        words = broadcast_counter.value.pre_tokens(texts)
        return {"pre_token": words.distinct, "n": np.bincount(words.ids)}

    def count_pieces(pre_tokens: pa.Array) -> np.ndarray:
        return broadcast_counter.value.count_pieces(pre_tokens)

    def document_frequencies(
        doc_ids: pa.Array, checksums: pa.Array, texts: pa.Array
    ) -> Columns:
        words = broadcast_counter.value.pre_tokens(texts)
        packed_keys, counts = np.unique(
            words.owners << 32 | words.ids, return_counts=True
        )
        return {
            "doc_id": doc_ids.take(packed_keys >> 32),
            "checksum": checksums.take(packed_keys >> 32),
            "pre_token": words.distinct.take(packed_keys % 2**32),
            "n": counts,
        }

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS checksum", "text"
    )
    vocabulary = (
        map_batches(
            texts.select("text"), corpus_frequencies, "pre_token binary, n long"
        )
        .groupBy("pre_token")
        .agg(F.sum("n").alias("occurrences"))
        .withColumn("n_pieces", batch_udf(spark, count_pieces, "bigint")("pre_token"))
    )
    frequencies = map_batches(
        texts,
        document_frequencies,
        "doc_id long, checksum long, pre_token binary, n long",
    )
    row_counts = texts.groupBy(
        *_DOCUMENT_KEY, expr("coalesce(octet_length(text), 0L) AS n_bytes")
    ).count()
    with Scratch(spark) as scratch:
        token_totals = _sum_token_counts(
            frequencies, finish(vocabulary, scratch), broadcast_bytes, scratch
        )
        # Duplicate rows were summed together, so divide by the row count.
        token_counts = finish(
            join_null_safe(row_counts, token_totals, _DOCUMENT_KEY, "left").selectExpr(
                "doc_id", "n_bytes", "zeroifnull(n) DIV count AS n_tokens", "count"
            )
        )
    return token_counts.withColumn("count", explode(sequence(lit(1), "count"))).drop(
        "count"
    )


def _sum_token_counts(
    frequencies: DataFrame,
    vocabulary: DataFrame,
    broadcast_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Compute each document's ``n``: the sum of frequency times piece count over its pre-tokens."""
    length = F.length("pre_token")
    frequent = select_most_frequent(
        vocabulary.where(length <= _MAX_BROADCAST_PRE_TOKEN_LENGTH),
        col("occurrences"),
        length + _BROADCAST_ROW_OVERHEAD,
        broadcast_bytes,
    )
    # Aggregate a document's frequent pre-tokens into one row; each rare one keeps its own row.
    partial_sums = finish(
        frequencies.join(broadcast(frequent.drop("occurrences")), "pre_token", "left")
        .withColumn("pre_token", when(isnull("n_pieces"), col("pre_token")))
        .groupBy(*_DOCUMENT_KEY, "pre_token")
        .agg(expr("sum(n * coalesce(n_pieces, 1)) AS n")),
        scratch,
    )
    rare = lookup(
        partial_sums.where(isnotnull("pre_token")), vocabulary, ["pre_token"], "inner"
    )
    return (
        rare.selectExpr(*_DOCUMENT_KEY, "n * n_pieces AS n")
        .union(partial_sums.where(isnull("pre_token")).select(*_DOCUMENT_KEY, "n"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sum("n").alias("n"))
    )
