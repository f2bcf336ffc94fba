"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ridgebeam.operators.joins import join_lookup
from ridgebeam.sources.folders import materialize


def connected_components(
    edges_df: DataFrame, max_local_edges: int = 100_000
) -> DataFrame:
    """Find the connected components of undirected ``(left, right)`` edges between non-null integer ids.

    Returns ``node``, ``component`` (its lowest node id) and ``component_size``. To include an
    isolated node, give it a self-loop.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. The
    graph shrinks by a constant factor on average, so even a long chain takes few iterations. Once at
    most ``max_local_edges`` remain, a single task finishes with union-find, which avoids about ten
    more iterations over a tiny graph.
    """
    merge_mappings = []
    remaining_df = materialize(edges_df.toDF("left", "right"))
    while not merge_mappings or remaining_df.count() > max_local_edges:
        merge_mappings.append(
            _choose_merge_targets(remaining_df, salt=len(merge_mappings))
        )
        remaining_df = materialize(_contract_edges(remaining_df, merge_mappings[-1]))

    labels_df = _run_union_find(remaining_df)
    while merge_mappings:
        resolved_df = labels_df.toDF("target", "final")
        labels_df = join_lookup(
            merge_mappings.pop(), resolved_df, "target", "left"
        ).select("node", coalesce("final", "target").alias("target"))
    labels_df = materialize(labels_df)
    components_df = labels_df.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_lookup(labels_df, components_df, "target").drop("target")


def _choose_merge_targets(edges_df: DataFrame, salt: int) -> DataFrame:
    left_has_lower_hash = xxhash64(lit(salt), "left") < xxhash64(lit(salt), "right")
    candidates_df = edges_df.select(
        explode(array("left", "right")).alias("node"),
        when(left_has_lower_hash, col("left")).otherwise(col("right")).alias("target"),
    )
    return candidates_df.groupBy("node").agg(
        min_by("target", xxhash64(lit(salt), "target")).alias("target")
    )


def _contract_edges(edges_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        edges_df = join_lookup(
            edges_df, targets_df.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    return (
        edges_df.where(col("new_left") != col("new_right"))
        .select(
            least("new_left", "new_right").alias("left"),
            greatest("new_left", "new_right").alias("right"),
        )
        .distinct()
    )


def _run_union_find(edges_df: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for left, right in zip(*batch.to_pydict().values(), strict=True):
                parents[find_root(left)] = find_root(right)
        nodes = list(parents)
        yield pa.record_batch(
            {
                "node": pa.array(nodes, pa.int64()),
                "target": pa.array(map(find_root, nodes), pa.int64()),
            }
        )

    return edges_df.coalesce(1).mapInArrow(union_find, "node long, target long")
