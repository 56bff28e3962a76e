"""Chosen Path candidate search for set similarity joins (Christiani, Pagh and Sivertsen 2018).

Each set is represented by a MinHash signature of ``SIGNATURE_SIZE`` tokens. The fraction of tokens
that two sets share approximates their Jaccard similarity. A *run* starts with all sets in one
bucket and splits it recursively: each bucket samples ``1 / threshold`` token positions on average,
and for each position, sets with the same token form a child bucket. Similar sets in a bucket are
therefore expected to share at least one child, while dissimilar sets are quickly separated. Small
buckets are compared by brute force, and runs are repeated until a pair at the threshold is found
with the target probability.

Large buckets are randomly partitioned into parts of bounded size, so no task processes an entire
group of duplicates. A set with high average similarity to its part would never be separated from
it, so it is linked to the bucket's hub (its smallest node) and removed from the recursion. Tasks
emit spanning edges rather than all pairs.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    isnotnull,
    pmod,
    struct,
    xxhash64,
)

from tablesync.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from tablesync.llm.batches import Columns, get_lengths, map_batches
from tablesync.llm.components import compute_local_components
from tablesync.llm.steps import finish
from tablesync.llm.words import concat_text_bytes
from tablesync.operators.skew import lookup
from tablesync.sources.scratch import Scratch

SIGNATURE_SIZE = 128

_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
        np.uint32
    )
    | 1
)
_ELEMENTS_PER_STEP = 1024
# Only computing bucket sizes requires a shuffle, so apply several splits between shuffles.
_SPLITS_PER_SHUFFLE = 3
_EXPECTED_DEPTH = 3 * _SPLITS_PER_SHUFFLE


def compute_minhash_signature(elements: np.ndarray) -> bytes:
    """Return the MinHash signature of a set of 64-bit hashes, keeping 16 bits of each minimum."""
    elements = (elements >> 32).astype(np.uint32) | 1
    min_hashes = np.full(SIGNATURE_SIZE, 2**32 - 1, np.uint32)
    for start in range(0, len(elements), _ELEMENTS_PER_STEP):
        hashes = _MULTIPLIERS[:, None] * elements[start : start + _ELEMENTS_PER_STEP]
        np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
    return (min_hashes >> 1).astype("<u2").tobytes()


def _tokens(signatures: pa.Array) -> np.ndarray:
    return concat_text_bytes(signatures)[0].view("<u2").reshape(-1, SIGNATURE_SIZE)


@dataclass(frozen=True)
class ChosenPathSearch:
    """Finds pairs with a similarity of at least ``threshold``, each with probability ``recall``."""

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 128
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit >= 4
        ):
            raise ValueError(
                "Expected 0 < threshold <= 1, 0 < recall < 1 and bucket_limit >= 4"
            )
        if self.min_shared < 1:
            raise ValueError(
                "The signatures are too short for this recall at so low a threshold"
            )

    @property
    def min_shared(self) -> int:
        """Minimum shared tokens per candidate pair. Uses a tenth of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._shared_odds()), (1 - self.recall) / 10, "right"
            )
        )

    def runs_needed(self, depth: int) -> int:
        """Return the run count needed to reach ``recall`` at the threshold after ``depth`` splits."""
        similarity = np.arange(SIGNATURE_SIZE + 1) / SIGNATURE_SIZE
        min_children, extra_child_prob = divmod(1 / self.threshold, 1)
        survival = np.ones_like(similarity)
        for _ in range(depth):
            survival = 1 - (1 - similarity * survival) ** min_children * (
                1 - extra_child_prob * similarity * survival
            )
        survival[: self.min_shared] = 0
        shared_pmf = self._shared_odds()
        return next(
            n_runs
            for n_runs in count(1)
            if shared_pmf @ (1 - (1 - survival) ** n_runs) >= self.recall
        )

    def candidate_edges(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Return ``node, other`` edges connecting the candidates among ``node, signature`` rows."""
        sets = sets.select("node", "signature")
        edges = []
        completed_runs = 0
        max_depth = _EXPECTED_DEPTH
        while (required_runs := self.runs_needed(max_depth)) > completed_runs:
            start_runs = partial(self._start_runs, range(completed_runs, required_runs))
            members = finish(
                map_batches(sets, start_runs, "node long, path long"), scratch
            )
            for depth in count(_SPLITS_PER_SHUFFLE, _SPLITS_PER_SHUFFLE):
                parts = self._bucket_parts(members, sets)
                results = map_batches(
                    parts, self._visit_buckets, "node long, other long, path long"
                )
                results = finish(results, scratch)
                edges.append(results.where(isnotnull("other")).select("node", "other"))
                members = results.where(isnotnull("path")).select("node", "path")
                if members.isEmpty():
                    break
            completed_runs = required_runs
            max_depth = max(max_depth, depth)
        return reduce(DataFrame.union, edges)

    def _bucket_parts(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Group members into one row per small bucket and one row per part of a large bucket."""
        buckets = members.groupBy("path").agg(
            F.count("*").alias("n"), F.min("node").alias("hub")
        )
        n_parts = ceil(col("n") / self.bucket_limit)
        return (
            lookup(members, buckets.where("n > 1"), ["path"], "inner")
            .join(sets, "node")
            .withColumn("part", pmod(xxhash64("node", "path"), n_parts))
            .groupBy("path", "part", "hub", (n_parts > 1).alias("is_large"))
            .agg(collect_list(struct("node", "signature")).alias("members"))
            .drop("part")
        )

    def _shared_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of tokens shared by a pair at the threshold."""
        p, n = self.threshold, SIGNATURE_SIZE
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )

    def _start_runs(
        self, run_ids: range, nodes: pa.Array, signatures: pa.Array
    ) -> Columns:
        root_paths = mix64(
            mix64(np.array(run_ids, np.uint64) + GOLDEN_RATIO_64)
            + np.uint64(self.seed % 2**64)
        )
        rows = np.repeat(np.arange(len(nodes)), len(root_paths))
        rows, paths = self._split(
            rows, np.tile(root_paths, len(nodes)), _tokens(signatures)
        )
        return {"node": nodes.take(rows), "path": paths}

    def _split(self, rows: np.ndarray, paths: np.ndarray, tokens: np.ndarray):
        """Assign sets to descendant buckets. Each bucket's sampling is seeded by its path."""
        min_children, extra_child_prob = divmod(1 / self.threshold, 1)
        for _ in range(_SPLITS_PER_SHUFFLE):
            n_children = int(min_children) + (mix64(paths) / 2**64 < extra_child_prob)
            parents = lengths_to_segment_ids(n_children)
            ordinals = (
                np.arange(1, len(parents) + 1) - lengths_to_offsets(n_children)[parents]
            )
            rows = rows[parents]
            child_seeds = mix64(
                paths[parents] + ordinals.astype(np.uint64) * GOLDEN_RATIO_64
            )
            paths = mix64(child_seeds + tokens[rows, child_seeds % SIGNATURE_SIZE])
        return rows, paths.view(np.int64)

    def _visit_buckets(
        self,
        paths: pa.Array,
        hubs: pa.Array,
        large_flags: pa.Array,
        members: pa.ListArray,
    ) -> Columns:
        """Compare sets within each part. Return edges, plus new paths for the sets that recurse."""
        nodes, signatures = members.flatten().flatten()
        nodes = nodes.to_numpy()
        tokens = _tokens(signatures)
        sizes = get_lengths(members)
        pairs, min_shared = [], self.min_shared
        links_to_hub, should_recurse = np.zeros((2, len(nodes)), bool)
        for (start, stop), is_large in zip(
            pairwise(lengths_to_offsets(sizes)), large_flags.to_pylist()
        ):
            n_shared = (tokens[start:stop, None] == tokens[start:stop]).sum(
                axis=2, dtype=np.uint8
            )
            pairs.append(np.argwhere(n_shared >= min_shared) + start)
            if is_large:
                mean_shared = (n_shared.sum(axis=1) - SIGNATURE_SIZE) / max(
                    stop - start - 1, 1
                )
                should_recurse[start:stop] = mean_shared < min_shared
                # By the triangle inequality, this links every match of a set that stops recursing.
                if mean_shared.max() >= min_shared:
                    links_to_hub[start:stop] = (
                        mean_shared >= 2 * min_shared - SIGNATURE_SIZE
                    )

        part_ids = lengths_to_segment_ids(sizes)
        pairs = nodes[np.concatenate(pairs)]
        hub_edges = np.column_stack([nodes, hubs.to_numpy()[part_ids]])[links_to_hub]
        linked_nodes, roots = compute_local_components(
            *np.concatenate([pairs[pairs[:, 0] < pairs[:, 1]], hub_edges]).T
        )
        rows = np.flatnonzero(should_recurse)
        rows, next_paths = self._split(
            rows, paths.to_numpy().view(np.uint64)[part_ids[rows]], tokens
        )
        return {
            "node": np.concatenate([linked_nodes, nodes[rows]]),
            "other": pa.concat_arrays(
                [pa.array(roots), pa.nulls(len(rows), pa.int64())]
            ),
            "path": pa.concat_arrays(
                [pa.nulls(len(linked_nodes), pa.int64()), pa.array(next_paths)]
            ),
        }
