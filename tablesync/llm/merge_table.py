"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's text alone yields the same two tokens (Berglund and van der Merwe 2023). A
greedy longest match proposes tokens, all adjacent pairs are validated in one batch, and only words
with an incompatible pair fall back to applying the merge rules in order.

Words are sequences of *symbols*: the ids of base tokens, which no merge produces.
"""

import heapq
from itertools import chain, pairwise

import numpy as np
import pandas as pd

from tablesync.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

_NONE = -1
# Vectorized merging takes up to one iteration per symbol of the longest word.
_MAX_VECTORIZED_LENGTH = 64

# Concatenated tokens of all words, and the token count per word.
Encoded = tuple[np.ndarray, np.ndarray]


def _pack_pair(first: np.ndarray | int, second: np.ndarray | int) -> np.ndarray | int:
    return first << 32 | second


class MergeTable:
    """BPE merge rules ``(left, right, merged)`` in rank order, for a vocabulary of ``size`` ids."""

    def __init__(self, merges: list[tuple[int, int, int]], size: int):
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._rank, self._left, self._right = np.full((3, size), _NONE)
        self._rank[merged] = ranks = np.arange(len(merges))
        self._left[merged], self._right[merged] = left, right
        has_forward_ref = np.maximum(self._rank[left], self._rank[right]) >= ranks
        if has_forward_ref.any() or len(np.unique(merged)) < len(merged):
            raise ValueError("Every merge must make a new token out of earlier ones")
        self._pairs = pd.Index(_pack_pair(left, right))
        self._rank_of_pair = dict(zip(self._pairs.tolist(), ranks.tolist()))
        self._merged = merged
        self._build_trie(merges, self.compatible(left, right, ranks))

    def encode(self, symbols: np.ndarray, lengths: np.ndarray) -> Encoded:
        """Encode non-empty words from their concatenated symbols and lengths."""
        tokens, word_ids = self.propose(symbols, lengths)
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        is_compatible = self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
        needs_fallback = np.zeros(len(lengths), bool)
        needs_fallback[word_ids[pair_starts[~is_compatible]]] = True

        parts = [
            (tokens[~needs_fallback[word_ids]], word_ids[~needs_fallback[word_ids]])
        ]
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        for word_mask, merge_fn in (
            (~is_long, self.merge_in_step),
            (is_long, self.merge_singly),
        ):
            word_mask = word_mask & needs_fallback
            tokens, counts = merge_fn(
                symbols[np.repeat(word_mask, lengths)], lengths[word_mask]
            )
            parts.append((tokens, np.repeat(np.flatnonzero(word_mask), counts)))
        tokens, word_ids = map(np.concatenate, zip(*parts))
        counts = np.bincount(word_ids, minlength=len(lengths))
        return tokens[np.argsort(word_ids, kind="stable")], counts

    def propose(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match and return the tokens with their word indices."""
        offsets = lengths_to_offsets(lengths)
        word_ends = np.repeat(offsets[1:], lengths)
        starts = np.arange(len(symbols))
        longest_matches = symbols.copy()
        match_ends = starts + 1
        nodes, ends = symbols, starts + 1
        while len(starts):
            edges = self._edges.get_indexer(
                _pack_pair(nodes, symbols.take(ends, mode="clip"))
            )
            is_active = (edges != _NONE) & (ends < word_ends[starts])
            starts = starts[is_active]
            edges = edges[is_active]
            ends = ends[is_active] + 1
            nodes = edges + len(self._rank)
            tokens = self._edge_tokens[edges]
            matched = tokens != _NONE
            longest_matches[starts[matched]], match_ends[starts[matched]] = (
                tokens[matched],
                ends[matched],
            )

        is_start = np.zeros(len(symbols), bool)
        starts = offsets[:-1]
        while len(starts):
            is_start[starts] = True
            starts = match_ends[starts][match_ends[starts] < word_ends[starts]]
        return longest_matches[is_start], lengths_to_segment_ids(lengths)[is_start]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of pairs whose boundary no merge (ranked below ``rank_limit``) crosses.

        Undoes the merges that built the two tokens in reverse order. At each step, a merge across
        the boundary would have applied if it has priority over the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        limit = (
            np.full(len(left), len(self._pairs)) if rank_limit is None else rank_limit
        )
        while len(pair_ids):
            crosses_boundary = self._ranks_of(left, right) < limit
            is_compatible[pair_ids[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._rank[left], self._rank[right]) != _NONE
            )
            pair_ids = pair_ids[is_active]
            left = left[is_active]
            right = right[is_active]
            # Rank ties resolve leftmost first, so a boundary merge precedes the right token's.
            undo_left = self._rank[left] > self._rank[right]
            limit = np.where(undo_left, self._rank[left], self._rank[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> Encoded:
        """Run exact BPE on short words, merging each word's first lowest-rank pair per iteration."""
        # Separate words with a sentinel that never merges.
        tokens = np.insert(symbols, lengths.cumsum(), _NONE)
        sizes = lengths + 1
        ranks = self._ranks_of(tokens, np.roll(tokens, -1))
        while len(tokens):
            candidates = _pack_pair(ranks, np.arange(len(ranks)))
            best = np.minimum.reduceat(candidates, lengths_to_offsets(sizes)[:-1])
            can_merge = best >> 32 < len(self._pairs)
            if not can_merge.any():
                break
            pos = best[can_merge] % 2**32
            tokens[pos] = self._merged[ranks[pos]]
            ranks[pos - 1] = self._ranks_of(tokens[pos - 1], tokens[pos])
            ranks[pos] = self._ranks_of(tokens[pos], tokens[pos + 2])
            tokens = np.delete(tokens, pos + 1)
            ranks = np.delete(ranks, pos + 1)
            sizes = sizes - can_merge
        return tokens[tokens != _NONE], sizes - 1

    def merge_singly(self, symbols: np.ndarray, lengths: np.ndarray) -> Encoded:
        """Run exact BPE on long words, each in O(n log n) using a priority queue of pairs."""
        words = [
            self._merge(symbols[start:end].tolist())
            for start, end in pairwise(lengths_to_offsets(lengths))
        ]
        return np.fromiter(chain(*words), np.int64), np.fromiter(
            map(len, words), np.int64
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum rank plus one if it has no merge rule."""
        ranks = self._pairs.get_indexer(_pack_pair(left, right))
        return np.where(ranks == _NONE, len(self._pairs), ranks)

    def _merge(self, symbols: list[int]) -> list[int]:
        get_rank = self._rank_of_pair.get
        tokens = [*symbols, _NONE]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(symbols)))
        ranks = map(get_rank, map(_pack_pair, symbols, symbols[1:]))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(tokens[pos] << 32 | tokens[right_pos]) != rank:
                continue
            tokens[pos], tokens[right_pos] = int(self._merged[rank]), _NONE
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for start, end in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank(tokens[start] << 32 | tokens[end])) is not None:
                    heapq.heappush(heap, (rank, start))
        return [token for token in tokens if token != _NONE]

    def _build_trie(
        self, merges: list[tuple[int, int, int]], applicable_mask: np.ndarray
    ) -> None:
        """Build a trie of tokens whose text encodes back to them; only these may be proposed.

        A symbol's node id is the symbol itself. Edge ``n`` leads to node ``size + n``.
        """
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._rank == _NONE).tolist()
        }
        edges: dict[int, int] = {}
        edge_tokens: dict[int, int] = {}
        for (left, right, merged), is_applicable in zip(merges, applicable_mask):
            if is_applicable and left in token_symbols and right in token_symbols:
                node, *rest = token_symbols[merged] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in rest:
                    edge = edges.setdefault(_pack_pair(node, symbol), len(edges))
                    node = len(self._rank) + edge
                edge_tokens[edge] = merged
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._edge_tokens = np.array(
            [edge_tokens.get(n, _NONE) for n in edges.values()], np.int64
        )
