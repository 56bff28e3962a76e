"""Cluster free-text error messages by cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from tablesync.operators.graphs import find_roots
from tablesync.operators.skew import lookup
from tablesync.sources.scratch import materialize

# The parts that vary between messages with the same cause: quoted values, and any token that
# looks like a number, identifier, path or host name.
_QUOTED = r"""(?<!\p{L})'[^'\n]*+'|"[^"\n]*+"|„[^„“\n]*+“"""
_VARIABLE_TOKEN = r"(?<![!-~\p{IsLatin}])(?=[!-~\p{IsLatin}]*?(?:[0-9_/\\]|\.\p{L}))[!-~\p{IsLatin}]++"
_STOP_WORDS = (
    "a after an and are as at be by for from has have in is it its of on or out such that the to "
    "up was were while with"
)
_MIN_SHARED_WORDS = 2


def wording(message: Column) -> Column:
    """Normalize a full message to a template of its distinct words, in order.

    Quoted values, variable tokens and stop words are removed.
    """
    stripped = regexp_replace(
        regexp_replace(message, _QUOTED, " "), _VARIABLE_TOKEN, " "
    )
    words = regexp_extract_all(lower(stripped), lit(r"\p{L}++(?:'\p{L}++)?"), 0)
    keywords = array_except(words, split(lit(_STOP_WORDS), " "))
    return coalesce(array_join(keywords, " "), lit(""))


def cluster_errors(errors_df: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Replace each row's ``message`` with its template (``wording``) and cluster assignment.

    Each template is compared only with the most frequent template containing each of its unigrams
    and bigrams, so comparisons scale with the number of terms rather than template pairs. It is
    linked to the most similar candidate if their cosine similarity is at least ``min_similarity``.
    A root template is the ``cause`` for itself and all its descendants. Messages without words
    share the empty cause.
    """
    normalized_df = materialize(
        errors_df.withColumn("wording", wording(col("message"))).drop("message")
    )
    templates_df = materialize(
        normalized_df.groupBy("wording").agg(count("*").alias("uses"))
    )
    edges_df = templates_df.join(
        _find_parent_templates(templates_df, min_similarity), "wording", "left"
    )
    roots_df = find_roots(
        edges_df.selectExpr("wording AS node", "parent", "wording AS label")
    )
    causes_df = roots_df.selectExpr("node AS wording", "label AS cause").join(
        templates_df, "wording"
    )
    sizes_df = causes_df.groupBy("cause").agg(F.sum("uses").alias("cluster_size"))
    clusters_df = materialize(lookup(causes_df, sizes_df, ["cause"]))
    return lookup(normalized_df, clusters_df, ["wording"]).select(
        *normalized_df.columns,
        xxhash64("cause").alias("cluster_id"),
        "cause",
        "cluster_size"
    )


def _find_parent_templates(templates_df: DataFrame, min_similarity: float) -> DataFrame:
    """Find each template's ``parent``, which always ranks higher by frequency to prevent cycles."""
    words = split("wording", " ")
    bigrams = zip_with(
        words, F.slice(words, 2, size(words)), lambda a, b: concat_ws(" ", a, b)
    )
    # Shuffle hashes instead of text, since a long template would be repeated for each of its terms.
    hashed_df = templates_df.select(xxhash64("wording").alias("id"), "wording", "uses")
    terms_df = hashed_df.select(
        "id", "uses", explode(array_union(words, bigrams)).alias("term")
    )
    top_templates_df = terms_df.groupBy("term").agg(
        max_by("id", struct("uses", "id")).alias("leader_id")
    )
    candidates_df = (
        lookup(terms_df, top_templates_df, ["term"], "inner")
        .where("id != leader_id")
        .select("id", "leader_id")
        .distinct()
        .join(hashed_df, "id")
    )
    candidate_texts_df = hashed_df.selectExpr("id AS leader_id", "wording AS leader")
    candidate_words = split("leader", " ")
    shared_count = size(array_intersect(words, candidate_words))
    similarity = shared_count / sqrt(size(words).cast("double") * size(candidate_words))
    return (
        lookup(candidates_df, candidate_texts_df, ["leader_id"], "inner")
        .where((shared_count >= _MIN_SHARED_WORDS) & (similarity >= min_similarity))
        .groupBy("wording")
        .agg(max_by("leader", struct(similarity, "leader")).alias("parent"))
    )
