"""Near-duplicate detection using a self-join on the Jaccard similarity of word n-grams (shingles).

1. Group documents with identical shingle sets into one *node*, so exact duplicates add no pairs.
2. Run a Chosen Path search to connect potentially similar nodes into candidate groups.
3. Compute exact similarities from the shingles within each group to eliminate false positives.
4. Cluster the documents by taking the connected components of the verified links.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    octet_length,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from tablesync.llm.batches import to_struct_array, batch_udf
from tablesync.llm.chosen_path import ChosenPathSearch, compute_minhash_signature
from tablesync.llm.components import connected_components
from tablesync.llm.shingles import shingle_sets
from tablesync.llm.steps import finish
from tablesync.llm.tiles import TiledJaccardVerifier
from tablesync.operators.skew import lookup
from tablesync.sources.scratch import Scratch

_SKETCH_SCHEMA = "struct<set_key: binary, has_words: boolean, signature: binary>"


def jaccard_join(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` per document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``search.threshold``. ``n_links`` counts a document's matches, including exact duplicates, and
    ``class_id`` is the smallest ``doc_id`` in its connected component.

    Words are split on ASCII whitespace and are not normalised. A text with fewer than
    ``shingle_words`` words forms a single shingle; null texts and texts without words have no
    links. Rows are deduplicated by id, keeping the text with the lowest hash. Rows with a null id
    are dropped, and other columns are ignored.
    """
    return _run_similarity_join(
        docs, search, shingle_words, TiledJaccardVerifier.all_links
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` in each ``jaccard_join`` cluster, unchanged.

    Links are not counted, so cost is linear in cluster size even for very large clusters. At most
    one row is kept per id. Rows with a null id are not compared and are all kept.
    """
    clusters = _run_similarity_join(
        docs, search, shingle_words, TiledJaccardVerifier.connecting_links
    )
    canonical_ids = clusters.where("doc_id = class_id").select("doc_id")
    unique_docs = _deduplicate_by_id(docs.where(isnotnull("doc_id")), xxhash64("text"))
    canonical_docs = unique_docs.join(canonical_ids, "doc_id", "left_semi").select(
        "row.*"
    )
    return canonical_docs.union(docs.where(isnull("doc_id")))


def _run_similarity_join(
    docs: DataFrame,
    search: ChosenPathSearch,
    width: int,
    verify: Callable[[TiledJaccardVerifier], DataFrame],
) -> DataFrame:
    if width < 1:
        raise ValueError("A shingle has at least one word")
    docs = docs.where(isnotnull("doc_id")).select(col("doc_id").cast("bigint"), "text")
    texts = _deduplicate_by_id(docs, xxhash64("text")).selectExpr(
        "doc_id AS node", "row.text"
    )
    with Scratch(docs.sparkSession) as scratch:
        sketches = finish(_compute_sketches(docs, width), scratch)
        nodes = finish(_group_identical_sets(sketches), scratch)
        candidates = connected_components(
            search.candidate_edges(nodes, scratch), scratch
        )
        candidate_nodes = finish(_get_candidate_nodes(candidates, nodes), scratch)
        links = verify(
            TiledJaccardVerifier(
                candidate_nodes, texts, search.threshold, width, scratch
            )
        )
        clusters = connected_components(links, scratch)

        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        node_results = nodes.join(link_counts, "node", "left").join(
            clusters, "node", "left"
        )
        return finish(
            lookup(
                sketches.select("doc_id", "set_key"), node_results, ["set_key"]
            ).select(
                "doc_id",
                coalesce("root", "node", "doc_id").alias("class_id"),
                (zeroifnull(col("copies") - 1) + zeroifnull("n_links")).alias(
                    "n_links"
                ),
            )
        )


def _deduplicate_by_id(df: DataFrame, order_by: Column) -> DataFrame:
    """Keep the first ``row`` per ``doc_id``. Spark prunes duplicate ids before the shuffle."""
    rank = row_number().over(Window.partitionBy("doc_id").orderBy(order_by))
    ranked = df.select("doc_id", struct("*").alias("row"), rank.alias("rank"))
    return ranked.where("rank = 1").drop("rank")


def _compute_sketches(docs: DataFrame, width: int) -> DataFrame:
    sketch = batch_udf(
        docs.sparkSession, partial(_sketch_batch, width), _SKETCH_SCHEMA
    )("text")
    sketches = docs.select(
        "doc_id",
        xxhash64("text").alias("hash"),
        octet_length("text").alias("n_bytes"),
        sketch.alias("sketch"),
    )
    return _deduplicate_by_id(sketches, col("hash")).select(
        "doc_id", "row.n_bytes", "row.sketch.*"
    )


def _sketch_batch(width: int, texts: pa.Array) -> pa.StructArray:
    sets = list(shingle_sets(texts, width))
    return to_struct_array(
        set_key=[xxhash.xxh3_128_digest(shingles) for shingles in sets],
        has_words=[len(shingles) > 0 for shingles in sets],
        signature=[compute_minhash_signature(shingles) for shingles in sets],
    )


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    n_copies = count("*").alias("copies")
    max_bytes = F.max("n_bytes").alias("n_bytes")
    by_set = sketches.where("has_words").groupBy("set_key", "signature")
    return by_set.agg(F.min("doc_id").alias("node"), n_copies, max_bytes)


def _get_candidate_nodes(candidates: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node that has a candidate match, with the ``root`` of its candidate group."""
    roots = candidates.select("root").distinct().selectExpr("root AS node", "root")
    return candidates.union(roots).join(
        nodes.select("node", "copies", "n_bytes"), "node"
    )
