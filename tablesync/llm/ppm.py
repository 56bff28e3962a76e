"""Prediction by partial matching (Cleary and Witten 1984; escape method C of Moffat 1990).

An n-gram is a byte and its preceding bytes, packed into an integer with the predicted byte in the
lowest bits. ``ngram >> 8`` gives its context, and masking off high bytes shortens the context.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

MAX_ORDER = 6
# Prepended to each text so that every byte has a full context. Never occurs in valid UTF-8.
PADDING = 0xFF


def extract_ngrams(data: np.ndarray, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte, skipping the first ``order`` bytes."""
    ngrams = np.zeros(len(data) - order, np.int64)
    for offset in range(order + 1):
        ngrams <<= 8
        ngrams |= data[offset : offset + len(ngrams)]
    return ngrams


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


@dataclass(frozen=True)
class _Level:
    """Counts for all contexts of one length. Each array ends in a 0 sentinel for lookup misses."""

    grams: pd.Index
    gram_counts: np.ndarray
    contexts: pd.Index
    totals: np.ndarray
    varieties: np.ndarray
    # Total count, in the next shorter context, of the bytes seen in each context.
    parent_totals: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int, parent: "_Level | None"
    ):
        ngrams, ngram_ids = np.unique(
            _last_bytes(ngrams, order + 1), return_inverse=True
        )
        counts = np.bincount(ngram_ids, counts)
        contexts, context_ids = np.unique(ngrams >> 8, return_inverse=True)
        parent_counts = (
            parent.count(_last_bytes(ngrams, order))
            if parent
            else np.zeros(len(ngrams))
        )
        sums = (
            np.bincount(context_ids, w, len(contexts) + 1)
            for w in (counts, None, parent_counts)
        )
        return cls(pd.Index(ngrams), np.append(counts, 0), pd.Index(contexts), *sums)

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        return self.gram_counts[self.grams.get_indexer(ngrams)]


class ContextTree:
    """Static next-byte counts for each context of up to ``order`` bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_Level] = []
        for length in range(order + 1):
            parent = self._levels[-1] if length else None
            self._levels.append(_Level.of(ngrams, counts, length, parent))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the arithmetic code length, in bits, of the last byte of each n-gram.

        If the byte is unseen in a context, an escape is encoded, weighted by the context's number
        of distinct bytes. Those bytes are then excluded when backing off to shorter contexts,
        ending with a uniform distribution over unseen bytes, so all 256 probabilities sum to one.
        """
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_total = excluded_distinct = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            context_ids = level.contexts.get_indexer(suffixes >> 8)
            counts = level.count(suffixes)
            n_distinct = level.varieties[context_ids] - excluded_distinct
            total_weight = level.totals[context_ids] - excluded_total + n_distinct
            # Escaping from a context with no remaining candidate bytes costs zero bits.
            bits[pending] += np.log2(
                total_weight.clip(1) / np.where(counts > 0, counts, n_distinct).clip(1)
            )
            pending = pending[counts == 0]
            context_ids = context_ids[counts == 0]
            excluded_total = level.parent_totals[context_ids]
            excluded_distinct = level.varieties[context_ids]
        bits[pending] += np.log2(256 - excluded_distinct)
        return bits
