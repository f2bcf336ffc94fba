"""Near-duplicate detection using bottom-k MinHash sketches (Broder 1997), verified on full shingle sets.

1. Convert each text to a set of hashed word shingles, and keep the k smallest hashes as its sketch.
   Identical sets collapse into one node, so exact duplicates add no further cost.
2. Generate candidate pairs from inverted lists of sketch values. Similar sketches share many values, so
   a node can be omitted from the lists of its most frequent ones (prefix filtering), which excludes boilerplate.
3. Estimate similarity from the k smallest values of both sketches, which sample the union of the sets.
   Prune pairs that share too few of these, and add an edge where the full sets meet the threshold.
4. Avoid all-pairs expansion of long lists. Their members are compared with a single leader, and
   :mod:`ridgebeam.llm.crowds` finds the remaining edges exactly.
"""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from ridgebeam.llm.batches import to_list_array, map_texts
from ridgebeam.llm.crowds import find_large_bucket_edges
from ridgebeam.llm.keys import prefilter, row_key, drop_rows_by_key
from ridgebeam.llm.words import WordHasher, mix64
from ridgebeam.operators.components import connected_components
from ridgebeam.operators.joins import join_lookup
from ridgebeam.sources.folders import materialize


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate criteria (the first two fields) and tuning parameters for the candidate search."""

    shingle_words: int = 5
    # Minimum Jaccard similarity of the shingle sets.
    percent: int = 80
    sketch_size: int = 64
    # False negative probability for a pair exactly at the threshold. It drops steeply as similarity increases.
    miss_chance: float = 1e-9
    short_list: int = 16
    block_shingles: int = 200_000

    @property
    def shared_values(self) -> int:
        """Minimum overlap of a similar pair within a full union sketch, except with probability ``miss_chance``."""
        k, p = self.sketch_size, self.percent / 100
        binomial_cdf = accumulate(
            comb(k, hits) * p**hits * (1 - p) ** (k - hits) for hits in range(k)
        )
        return max(
            1, sum(probability <= self.miss_chance for probability in binomial_cdf)
        )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group documents by connected component of the similarity graph. Reads only ``doc_id`` and ``text``.

    For each input row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group),
    ``kept`` (whether it is the first row in the group) and ``row_key``.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle width
    yields one shingle. A null or blank text yields none and forms its own group. Duplicate rows get the
    same result. Null ids sort last, and ``row_key`` breaks ties between different texts with the same id.
    Texts are never truncated, the threshold is inclusive, and empty input produces empty output.
    """
    sketched = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        _shingle_sketch(settings, settings.sketch_size),
    )
    doc_sketches = materialize(sketched.select("doc_id", "row_key", "shingles.*"))
    first_row = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    ).alias("first")
    distinct_sets = (
        doc_sketches.where("size > 0")
        .groupBy("fingerprint", "size", "hashes")
        .agg(first_row)
    )
    nodes = materialize(distinct_sets.withColumn("node", monotonically_increasing_id()))

    components = materialize(
        connected_components(_find_similarity_edges(docs, nodes, settings))
    )
    node_components = nodes.select("node", "fingerprint", "first").join(
        components, "node", "left"
    )
    representatives = (
        node_components.where("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("first").alias("head"))
    )
    labeled_nodes = node_components.withColumn(
        "component", coalesce("component", "node")
    )
    set_representatives = join_lookup(
        labeled_nodes, representatives, "component", "left"
    ).select("fingerprint", coalesce("head", "first").alias("head"))
    return join_lookup(
        doc_sketches.drop("hashes"), set_representatives, "fingerprint", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("head.doc_id", "doc_id").alias("component_id"),
        (coalesce("head.row_key", "row_key") == col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the first row of each group, with all columns. Rows with the same id and text are deduplicated."""
    groups = find_near_duplicate_groups(docs, settings)
    duplicate_keys = materialize(
        groups.groupBy("row_key", "kept").count().where("NOT kept OR count > 1")
    )
    repeated_kept_keys = duplicate_keys.where("kept").select(
        col("row_key").alias("_repeated_key")
    )
    deduplicated_docs = docs.join(
        repeated_kept_keys, row_key() == repeated_kept_keys["_repeated_key"]
    ).dropDuplicates(["_repeated_key"])
    unique_docs = drop_rows_by_key(docs, duplicate_keys.select("row_key"))
    return (
        unique_docs
        if repeated_kept_keys.isEmpty()
        else unique_docs.union(deduplicated_docs.drop("_repeated_key"))
    )


def _find_similarity_edges(
    docs: DataFrame, nodes: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return enough verified ``(left, right)`` edges to preserve the similarity graph's connected components."""
    inverted_lists = _build_inverted_lists(nodes, settings)
    is_long = col("length") > settings.short_list
    node_leaders = materialize(
        inverted_lists.where(is_long)
        .groupBy("node")
        .agg(F.max("leader")["node"].alias("home"))
    )
    leader_pairs = node_leaders.where("node != home").selectExpr(
        "least(node, home) AS left", "greatest(node, home) AS right"
    )
    candidates = (
        _generate_candidate_pairs(inverted_lists.where(~is_long))
        .union(leader_pairs)
        .distinct()
    )
    pairs = materialize(
        _with_hashes(candidates, nodes)
        .where(_may_be_similar(settings))
        .select("left", "right")
    )

    candidate_nodes = pairs.select(explode(array("left", "right")).alias("node")).union(
        node_leaders.select("node")
    )
    shingle_sets = _compute_full_shingle_sets(
        docs, nodes.join(candidate_nodes.distinct(), "node"), settings
    )
    overlap = size(array_intersect("left_hashes", "right_hashes")).cast("long")
    is_similar = (100 + settings.percent) * overlap >= settings.percent * (
        col("left_size") + col("right_size")
    )
    edges = materialize(
        _with_hashes(pairs, shingle_sets).where(is_similar).select("left", "right")
    )
    if node_leaders.isEmpty():
        return edges
    long_lists = inverted_lists.where(is_long).select("value", "node")
    return edges.union(
        find_large_bucket_edges(
            long_lists,
            node_leaders,
            shingle_sets,
            edges,
            settings.percent,
            settings.block_shingles,
        )
    )


def _shingle_sketch(
    settings: SimilaritySettings, max_hashes: int | None = None
) -> Column:
    """Compute the ``size``, ``fingerprint`` and ``max_hashes`` smallest ``hashes`` of each text's shingle set."""
    width = settings.shingle_words
    hasher = WordHasher(
        lambda char: (
            "" if char in " \t\n\v\f\r" else char.lower() if char.isascii() else char
        )
    )

    def sketch_batch(texts: list[str]) -> pa.Array:
        words = hasher(texts)
        # ngram_hashes[n][i] is the hash of the n + 1 words starting at word i.
        ngram_hashes = [mix64(words.hashes)]
        for offset in range(1, width):
            ngram_hashes.append(mix64(ngram_hashes[-1][:-1] + words.hashes[offset:]))
        shingle_sets = []
        for span in words.by_text:
            offset = max(0, min(width, span.stop - span.start) - 1)
            sorted_hashes = np.sort(
                ngram_hashes[offset][span.start : span.stop - offset].view(np.int64)
            )
            shingle_sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
        columns = {
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "fingerprint": pa.array(
                blake2b(hashes, digest_size=16).digest() for hashes in shingle_sets
            ),
            "hashes": to_list_array([hashes[:max_hashes] for hashes in shingle_sets]),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())

    return map_texts(
        "text",
        sketch_batch,
        "struct<size: long, fingerprint: binary, hashes: array<long>>",
    ).alias("shingles")


def _build_inverted_lists(nodes: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return the ``(value, node)`` postings of all multi-node lists, with each list's ``length`` and ``leader``."""
    # A sketch below capacity holds the entire set, so the similarity percentage applies to it directly.
    min_overlap = least(
        lit(settings.shared_values), ceil(size("hashes") * settings.percent / 100)
    )
    postings = nodes.select(
        "node", min_overlap.alias("needed"), explode("hashes").alias("value")
    )
    value_counts = materialize(postings.groupBy("value").count().where("count > 1"))
    shared_postings = prefilter(postings, value_counts, "value").join(
        value_counts, "value"
    )

    node_window = Window.partitionBy("node")
    ranked = shared_postings.select(
        "*",
        row_number()
        .over(node_window.orderBy(desc("count"), "value"))
        .alias("commonness"),
        # A text with many variants has the most frequent values and matches most of them, so it is a good leader.
        avg(log("count")).over(node_window).alias("typicality"),
    )
    prefix_postings = materialize(
        ranked.where("commonness >= needed").select("value", "node", "typicality")
    )
    leader = F.max(struct("typicality", "node")).alias("leader")
    list_stats = (
        prefix_postings.groupBy("value")
        .agg(count("*").alias("length"), leader)
        .where("length > 1")
    )
    return materialize(
        join_lookup(prefix_postings.drop("typicality"), list_stats, "value")
    )


def _generate_candidate_pairs(short_lists: DataFrame) -> DataFrame:
    members = short_lists.groupBy("value").agg(
        sort_array(collect_list("node")).alias("members")
    )
    right_nodes = (
        members.select("members")
        .distinct()
        .select("members", posexplode("members").alias("before", "right"))
    )
    return right_nodes.select(
        explode(F.slice("members", 1, col("before"))).alias("left"), "right"
    )


def _with_hashes(pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        pairs = join_lookup(
            pairs,
            shingle_sets.select("node", "size", "hashes").toDF(
                side, f"{side}_size", f"{side}_hashes"
            ),
            side,
        )
    return pairs


def _may_be_similar(settings: SimilaritySettings) -> Column:
    """Return a predicate for pairs that pass both the size filter and the union sketch similarity estimate."""
    size_columns = ("left_size", "right_size")
    union_sketch = F.slice(
        sort_array(array_union("left_hashes", "right_hashes")), 1, settings.sketch_size
    )
    overlap = size(
        array_intersect(array_intersect("left_hashes", "right_hashes"), union_sketch)
    )
    passes_estimate = (overlap >= settings.shared_values) | (
        100 * overlap >= settings.percent * size(union_sketch)
    )
    return (
        100 * least(*size_columns) >= settings.percent * greatest(*size_columns)
    ) & passes_estimate


def _compute_full_shingle_sets(
    docs: DataFrame, nodes: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Recompute full shingle sets for ``nodes`` only; storing all sets up front would take twice the corpus size."""
    node_keys = materialize(nodes.select("node", "first.row_key"))
    candidate_docs = prefilter(
        docs.select(row_key().alias("row_key"), "text"), node_keys, "row_key"
    )
    texts = candidate_docs.join(node_keys, "row_key").select("node", "text").distinct()
    return materialize(
        texts.select("node", _shingle_sketch(settings)).select(
            "node", "shingles.size", "shingles.hashes"
        )
    )
