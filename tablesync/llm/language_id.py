"""Compression-based language identification: predict the language with the shortest code length.

Spark counts byte n-grams in labelled documents. The counts are capped in size, built into one
context tree per language and broadcast, so prediction requires no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from tablesync.llm.batches import (
    BATCH_BYTES,
    to_struct_array,
    batch_udf,
    get_lengths,
    map_batches,
)
from tablesync.llm.frequent import select_most_frequent
from tablesync.llm.ppm import MAX_ORDER, PADDING, ContextTree, extract_ngrams
from tablesync.llm.steps import finish
from tablesync.llm.words import concat_text_bytes
from tablesync.sources.scratch import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_PREDICTION = "struct<lang_pred: string, score: double, bits_per_byte: double>"
_SAMPLING_RANGE = 1 << 52


@dataclass(frozen=True)
class LanguageModel:
    """One PPM context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with a row per language and a column per text."""
        data, offsets = concat_text_bytes(texts, prefix=bytes([PADDING] * self.order))
        bits = np.zeros((len(self.trees), len(texts)))
        chunk_size = 2 * BATCH_BYTES
        for start in range(self.order, len(data), chunk_size):
            stop = min(start + chunk_size, len(data))
            ngram_ids, ngrams = pd.factorize(
                extract_ngrams(data[start - self.order : stop], self.order)
            )
            bounds = offsets.clip(start, stop) - start
            text_indices = np.flatnonzero(np.diff(bounds))
            for lang_bits, tree in zip(bits, self.trees.values()):
                costs = np.where(ngrams & 0xFF == PADDING, 0, tree.code_lengths(ngrams))
                lang_bits[text_indices] += np.add.reduceat(
                    costs.take(ngram_ids), bounds[text_indices]
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=0)
        return to_struct_array(
            lang_pred=pa.array(list(self.trees)).take(bits.argmin(axis=0)),
            score=1 / np.exp2(min_bits - bits).sum(axis=0),
            bits_per_byte=min_bits / get_lengths(texts).clip(1),
        )


def train_language_model(
    docs: DataFrame,
    order: int = 4,
    docs_per_language: int = 5000,
    max_grams: int = 2_000_000,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null language or empty text.

    Languages with more than ``docs_per_language`` documents are hash-sampled to roughly that many.
    If there are more than ``max_grams`` n-gram counts in total, those with the lowest frequency
    within their language are pruned. This bounds the model size, which is about 100 bytes per
    n-gram in a Python worker.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    labelled_df = docs.where(isnotnull("lang") & (col("text") != ""))
    sample_df = _sample_by_language(labelled_df, docs_per_language).select(
        "lang", "text"
    )
    batch_counts = map_batches(
        sample_df, partial(_count_grams, order), "lang string, gram long, n long"
    )
    with Scratch(docs.sparkSession) as scratch:
        counts = finish(
            batch_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), scratch
        )
        # Safe to broadcast: at most MAX_LANGUAGES rows.
        totals = broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))
        top_ngrams = select_most_frequent(
            counts.join(totals, "lang"), expr("n / total"), lit(1), max_grams
        )
        top_ngrams = top_ngrams.drop("total").toArrow().to_pandas()
    trees = {
        lang: ContextTree(group["gram"].to_numpy(), group["n"].to_numpy(), order)
        for lang, group in top_ngrams.groupby("lang")
    }
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``bits_per_byte`` columns.

    Reads only ``text``, without truncation, and preserves all rows. The score is the predicted
    language's posterior probability under a uniform prior, with ties broken alphabetically.
    Null texts and texts without letters get ``und``, a score of 0 and null ``bits_per_byte``, as
    do all texts if the model has no languages.
    """
    return docs.withColumns(_build_prediction_columns(docs, model))


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Filter to rows whose text is in one of the model's languages, leaving columns unchanged.

    Drops texts that are ``und``, score below ``min_score``, or exceed ``max_bits_per_byte`` under
    the predicted language, as happens with scripts not seen in training.
    """
    prediction = _build_prediction_columns(docs, model)
    return docs.where(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _build_prediction_columns(
    docs: DataFrame, model: LanguageModel
) -> dict[str, Column]:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_language(texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return pc.if_else(has_letter, broadcast_model.value.predict(texts), None)

    if model.trees:
        prediction = batch_udf(docs.sparkSession, predict_language, _PREDICTION)("text")
    else:
        prediction = lit(None).cast(_PREDICTION)
    return {
        "lang_pred": coalesce(prediction.lang_pred, lit(UNDETERMINED)),
        "score": coalesce(prediction.score, lit(0.0)),
        "bits_per_byte": prediction.bits_per_byte,
    }


def _sample_by_language(labelled_df: DataFrame, size: int) -> DataFrame:
    counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
    fractions = create_map(
        *(lit(entry) for lang, n in counts for entry in (lang, size / n))
    )
    normalized_hash = (
        pmod(xxhash64("doc_id", "text"), _SAMPLING_RANGE) / _SAMPLING_RANGE
    )
    return labelled_df.where(
        normalized_hash < fractions.cast("map<string, double>")[col("lang")]
    )


def _count_grams(order: int, langs: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    batches = []
    for lang in langs.unique():
        data, _ = concat_text_bytes(
            texts.filter(pc.equal(langs, lang)), prefix=bytes([PADDING] * order)
        )
        ngrams, counts = np.unique(extract_ngrams(data, order), return_counts=True)
        batch = pa.record_batch(
            {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
        )
        batches.append(batch.filter(ngrams & 0xFF != PADDING))
    return pa.concat_batches(batches)
