"""Exact similarity edges within large inverted-index buckets, without enumerating all pairs.

Each member has already been compared with a leader (the ``home`` column). Members that matched the same
leader are connected and need no pairwise comparison. Members with too many shingles unique to them
cannot reach the similarity threshold. These two rules prune most candidates among near-duplicates or
pages built from one template. The rest are compared block by block, in tasks of bounded size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ridgebeam.operators.joins import join_lookup
from ridgebeam.sources.folders import materialize

# Fixed overhead per member, measured in shingles. Limits the number of tiny sets in a block.
_MEMBER_WEIGHT = 64
# Full blocks minimise shuffle, but small ones improve parallelism. Each side gets this many before they grow.
_SMALL_BLOCKS = 12


def find_large_bucket_edges(
    buckets: DataFrame,
    leaders: DataFrame,
    shingle_sets: DataFrame,
    edges: DataFrame,
    percent: int,
    block_shingles: int,
) -> DataFrame:
    """Return edges ``(left, right)`` that, with ``edges``, connect all bucket members at least ``percent`` similar.

    The inputs are ``buckets`` (``value``, ``node``), ``leaders`` (``node``, ``home``), ``shingle_sets`` (``node``,
    ``size``, ``hashes``) and the ``edges`` verified so far, with the smaller node on the left.
    """
    members = materialize(
        _build_members(leaders, shingle_sets, edges).where(
            100 * col("shared") >= percent * col("size")
        )
    )
    assignments = materialize(_assign_bucket_pairs(members, buckets, percent))

    weight = col("size") + _MEMBER_WEIGHT
    sides = {"asking_blocks": col("asks"), "answering_blocks": ~col("asks")}
    count_exprs = (
        _block_count(F.sum(when(side, weight)), block_shingles).alias(name)
        for name, side in sides.items()
    )
    block_counts = assignments.groupBy("meeting").agg(*count_exprs).dropna()
    block_pairs = (
        join_lookup(assignments, block_counts, "meeting")
        .withColumn("row", explode(_blocks_to_join(col("asks"), col("asking_blocks"))))
        .withColumn(
            "column", explode(_blocks_to_join(~col("asks"), col("answering_blocks")))
        )
        .select("meeting", "row", "column", "asks", "node", "group")
    )

    def find_block_pair_edges(block_pair: pa.Table) -> pa.Table:
        return _find_spanning_edges(block_pair, percent)

    with_shingles = block_pairs.join(shingle_sets, "node")
    return with_shingles.groupBy("meeting", "row", "column").applyInArrow(
        find_block_pair_edges, "left long, right long"
    )


def _build_members(
    leaders: DataFrame, shingle_sets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each member with its known ``group`` and the number of shingles ``shared`` with other members."""
    members = leaders.join(shingle_sets, "node")
    shingles = members.select("node", explode("hashes").alias("shingle"))
    doc_frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("owners"), F.min("node").alias("node")
    )
    singleton_counts = (
        doc_frequencies.where("owners = 1")
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    is_leader_edge = (col("left") == least("node", "home")) & (
        col("right") == greatest("node", "home")
    )
    return (
        members.drop("hashes")
        .join(singleton_counts, "node", "left")
        .join(edges, is_leader_edge, "left")
        .selectExpr(
            "node",
            "home",
            "size",
            "size - nvl(private, 0) AS shared",
            "nvl2(left, home, node) AS group",
        )
    )


def _assign_bucket_pairs(
    members: DataFrame, buckets: DataFrame, percent: int
) -> DataFrame:
    """Assign members to each leader pair (``meeting``) that shares a bucket. ``asks`` marks the probe side."""
    bucket_leaders = buckets.join(members, "node").select("value", "home").distinct()
    leader_pairs = (
        bucket_leaders.join(bucket_leaders.toDF("value", "other"), "value")
        .select("home", "other")
        .distinct()
    )
    min_sizes = members.groupBy(col("home").alias("other")).agg(
        F.min("size").alias("smallest")
    )
    candidates = join_lookup(
        members, join_lookup(leader_pairs, min_sizes, "other"), "home"
    )

    min_union_size = col("size") + greatest(col("smallest") - col("shared"), lit(0))
    unmatched_in_self_pair = (col("home") == col("other")) & (
        col("group") != col("home")
    )
    sides = when(unmatched_in_self_pair, lit([True, False])).otherwise(
        array(col("home") < col("other"))
    )
    return candidates.where(100 * col("shared") >= percent * min_union_size).select(
        concat_ws("-", least("home", "other"), greatest("home", "other")).alias(
            "meeting"
        ),
        explode(sides).alias("asks"),
        "node",
        "group",
        "size",
    )


def _block_count(weight: Column, block_shingles: int) -> Column:
    full_blocks = weight / block_shingles
    return ceil(
        when(full_blocks < 1, full_blocks * _SMALL_BLOCKS).otherwise(
            full_blocks + _SMALL_BLOCKS - 1
        )
    )


def _blocks_to_join(is_own_side: Column, num_blocks: Column) -> Column:
    """Return a member's block ids: one hash-assigned block on its own side, or every block on the other side."""
    return when(is_own_side, array(pmod(xxhash64("node"), num_blocks))).otherwise(
        sequence(lit(0), num_blocks - 1)
    )


def _find_spanning_edges(block_pair: pa.Table, percent: int) -> pa.Table:
    """Compare the probe and build sides by Jaccard similarity, returning only edges that merge two groups."""
    nodes, sizes, is_probe = (
        block_pair[name].to_numpy() for name in ("node", "size", "asks")
    )
    groups = block_pair["group"].to_numpy().copy()
    build_indices = np.flatnonzero(~is_probe)
    shingles, codes = np.unique(
        block_pair["hashes"].combine_chunks().flatten().to_numpy(), return_inverse=True
    )
    codes_by_member = np.split(codes, np.cumsum(sizes))
    build_codes = codes[np.repeat(~is_probe, sizes)]
    build_sizes = sizes[build_indices]
    build_offsets = np.cumsum(build_sizes) - build_sizes

    left, right = [], []
    for probe_idx in np.flatnonzero(is_probe):
        has_shingle = np.zeros(len(shingles), bool)
        has_shingle[codes_by_member[probe_idx]] = True
        overlaps = np.add.reduceat(
            has_shingle.take(build_codes), build_offsets, dtype=np.int64
        )
        matches = build_indices[
            100 * overlaps >= percent * (sizes[probe_idx] + build_sizes - overlaps)
        ]
        for match_idx in matches[np.unique(groups[matches], return_index=True)[1]]:
            if groups[match_idx] != groups[probe_idx]:
                groups[groups == groups[match_idx]] = groups[probe_idx]
                left.append(probe_idx)
                right.append(match_idx)
    return pa.table({"left": nodes[left], "right": nodes[right]})
