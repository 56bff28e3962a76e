"""Exact verification for a similarity join, over candidate groups of any size.

Each group is hash-partitioned into *blocks* of bounded size, and a *tile* compares two blocks. Tiles
are distributed across all tasks and return link counts and spanning edges instead of every pair.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    struct,
)

from tablesync.llm.arrays import lengths_to_offsets
from tablesync.llm.batches import BATCH_BYTES, Columns, get_lengths, map_batches
from tablesync.llm.components import connected_components, compute_local_components
from tablesync.llm.shingles import shingle_sets, jaccard_similarities
from tablesync.llm.steps import finish
from tablesync.operators.skew import lookup
from tablesync.sources.scratch import Scratch

BLOCK_NODES = 512

# Which blocks to compare each block with: itself and its two ring neighbours, or every block,
# skipping pairs where both are settled (already in the group's largest connected component).
_RING = (
    "array_distinct(array(block, pmod(block - 1, n_blocks), pmod(block + 1, n_blocks)))"
)
_ALL_OPEN_PAIRS = (
    "if(n_open > 0, sequence(0, if(block < n_open, n_blocks, n_open) - 1), NULL)"
)
_BLOCKS_COVERED_BY_RING = 3


@dataclass(frozen=True)
class TiledJaccardVerifier:
    """Verifies near-duplicate candidates by exact Jaccard similarity.

    ``members`` has columns ``node, root, copies, n_bytes``, and ``texts`` has ``node, text``.

    Results are materialised in ``scratch`` as ``node, other, n_links``. Each row connects ``node``
    to ``other``. Summing a node's ``n_links`` gives the number of documents it was found to match.
    """

    members: DataFrame
    texts: DataFrame
    threshold: float
    shingle_words: int
    scratch: Scratch

    def all_links(self) -> DataFrame:
        """Find every link. Exact counts need all pairs, so this is quadratic in the group size."""
        return self._verified(self._blocks(self.members), _ALL_OPEN_PAIRS)

    def connecting_links(self) -> DataFrame:
        """Find enough links to produce the same connected components as ``all_links``.

        Takes linear time on a large group of near-duplicates, because comparing adjacent blocks
        already connects nearly all of it. The largest component is then marked as *settled*, and
        only the nodes outside it are compared with all others.
        """
        blocks = self._blocks(self.members)
        large_groups = blocks.where(col("n_blocks") > _BLOCKS_COVERED_BY_RING)
        if large_groups.isEmpty():
            return self._verified(blocks, _RING)

        texts = finish(self.texts.join(blocks, "node", "left_semi"), self.scratch)
        verifier = replace(self, texts=texts)
        links = verifier._verified(blocks, _RING)
        components = connected_components(links, self.scratch).withColumnRenamed(
            "root", "part"
        )
        labelled_nodes = large_groups.join(components, "node", "left").withColumn(
            "part", coalesce("part", "node")
        )
        component_sizes = labelled_nodes.groupBy("root", "part").count()
        largest = component_sizes.groupBy("root").agg(
            F.max(struct("count", "part")).part.alias("largest")
        )
        flagged_members = lookup(
            labelled_nodes, largest, ["root"], like=large_groups
        ).select(*self.members.columns, expr("part = largest AS is_settled"))
        blocks = self._blocks(finish(flagged_members, self.scratch), "is_settled")
        return links.union(verifier._verified(blocks, _ALL_OPEN_PAIRS))

    def _blocks(self, members: DataFrame, is_settled: str = "false") -> DataFrame:
        """Assign each member a ``block``. The first ``n_open`` of ``n_blocks`` hold unsettled nodes."""

        def block_count_sql(condition: str) -> str:
            n_nodes = f"count_if({condition})"
            n_bytes = f"sum(if({condition}, n_bytes, 0))"
            fractional_blocks = (
                f"greatest({n_nodes} / {BLOCK_NODES}, {n_bytes} / {BATCH_BYTES})"
            )
            return f"least({n_nodes}, ceil({fractional_blocks}))"

        n_open = block_count_sql(f"NOT {is_settled}")
        block_counts = members.groupBy("root").agg(
            expr(f"{n_open} AS n_open"),
            expr(f"{n_open} + {block_count_sql(is_settled)} AS n_blocks"),
        )
        settled_block = "n_open + pmod(xxhash64(node), n_blocks - n_open)"
        block = expr(f"if({is_settled}, {settled_block}, pmod(xxhash64(node), n_open))")
        assignments = lookup(members, block_counts, ["root"], "inner").withColumn(
            "block", block
        )
        return finish(assignments, self.scratch)

    def _verified(self, blocks: DataFrame, partners_sql: str) -> DataFrame:
        member = struct("node", "copies", expr("block > partner AS in_second"), "text")
        tile_key = {
            "low": least("block", "partner"),
            "high": greatest("block", "partner"),
        }
        tiles = (
            blocks.join(self.texts, "node")
            .withColumn("partner", explode(expr(partners_sql)))
            .withColumns(tile_key)
            .repartition("root", *tile_key)
            .groupBy("root", *tile_key)
            .agg(collect_list(member).alias("members"))
            .selectExpr("low = high AS is_diagonal", "members")
        )
        verify = partial(_verify_tiles, self.threshold, self.shingle_words)
        links = map_batches(tiles, verify, "node long, other long, n_links long")
        return finish(links, self.scratch)


def _verify_tiles(
    threshold: float, width: int, are_diagonal: pa.Array, tiles: pa.ListArray
) -> Columns:
    *member_fields, texts = tiles.flatten().flatten()
    nodes, copies, in_second = (
        column.to_numpy(zero_copy_only=False) for column in member_fields
    )
    shingles = list(shingle_sets(texts, width))
    pairs = []
    for span, is_diagonal in zip(
        pairwise(lengths_to_offsets(get_lengths(tiles))), are_diagonal.to_pylist()
    ):
        tile = slice(*span)
        first_block = np.flatnonzero(~in_second[tile])
        second_block = first_block if is_diagonal else np.flatnonzero(in_second[tile])
        is_linked = (
            jaccard_similarities(shingles[tile], first_block, second_block) >= threshold
        )
        rows, columns = np.nonzero(np.triu(is_linked, 1) if is_diagonal else is_linked)
        pairs.append(np.stack([first_block[rows], second_block[columns]]) + tile.start)

    left, right = np.concatenate(pairs, axis=1)
    linked_nodes, roots = compute_local_components(nodes[left], nodes[right])
    n_links = np.zeros(len(linked_nodes), np.int64)
    for src, dst in ((left, right), (right, left)):
        np.add.at(n_links, np.searchsorted(linked_nodes, nodes[src]), copies[dst])
    return {"node": linked_nodes, "other": roots, "n_links": n_links}
