"""Exact top-k inner-product search on a bit-sliced index (Rinfret, O'Neil and O'Neil 2001).

Each index block stores one bitmap over its rows for every bit of every attribute. Query scores are
accumulated in this bit-sliced form, 64 rows per machine word, and the top rows are selected by scanning
from the most significant slice down. Only the selected rows' scores are decoded to integers.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from ridgebeam.sources.folders import materialize

_INDEX_SCHEMA = (
    "block long, ids binary, lowest long, dimensions int, depth int, slices binary"
)
_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each component x of ``embedding`` to floor(scale * x), returning ``vec_id`` and ``vector``.

    Drops rows with a null id or vector, a null or non-finite component, or a norm large enough that a
    score could overflow 64 bits. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Other columns are not read.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_embeddings = embeddings.where(
        isnotnull("vec_id") & (squared_norm_bound < 2.0**63)
    )
    vectors = valid_embeddings.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build_index(vectors: DataFrame, block_values: int = 1 << 21) -> DataFrame:
    """Build a materialized index of quantised ``vectors``, one row per block of about ``block_values`` components."""
    n_rows, dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
    n_blocks = max(1, ceil(n_rows * (dimensions or 1) / block_values))
    blocks = vectors.select(
        _hash_to_block("vec_id", n_blocks).alias("block"), "vec_id", "vector"
    ).groupBy("block")
    return materialize(blocks.applyInArrow(_bit_slice_block, _INDEX_SCHEMA))


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, queries_per_task: int = 256
) -> DataFrame:
    """Find the top ``k`` indexed vectors by inner product for each quantised query, excluding its own id.

    Returns ``query_id``, one-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and shorter
    vectors are zero-padded. If fewer than ``k`` other rows exist, all are returned. An empty index or
    query set produces no hits. Each pair of query group and index block is searched independently.
    """
    last_block = index.agg(F.max("block")).first()[0] or 0
    n_groups = max(1, ceil(queries.count() / queries_per_task))
    blocks = index.withColumn(
        "group", explode(sequence(lit(0).cast("long"), lit(n_groups - 1)))
    )
    replicated_queries = queries.select(
        explode(sequence(lit(0).cast("long"), lit(last_block))).alias("block"),
        _hash_to_block("vec_id", n_groups).alias("group"),
        "vec_id",
        "vector",
    )

    def search_block(index_rows: pa.Table, query_group: pa.Table) -> pa.Table:
        hits = [
            {"query_id": query["vec_id"], "vec_id": vec_id, "score": score}
            for block in map(BitSlicedBlock, index_rows.to_pylist())
            for query in query_group.to_pylist()
            for vec_id, score in block.top(query["vector"], k, query["vec_id"])
        ]
        return pa.Table.from_pylist(hits, _HITS_SCHEMA)

    # Repartition explicitly: AQE coalesces partitions by data size, which greatly underestimates the compute cost.
    n_partitions = min(
        (last_block + 1) * n_groups,
        int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    blocks, replicated_queries = (
        df.repartition(n_partitions, "block", "group").groupBy("block", "group")
        for df in (blocks, replicated_queries)
    )
    hits = blocks.cogroup(replicated_queries).applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class BitSlicedBlock:
    """A searchable block deserialized from one index row. Its vectors are sorted by id."""

    def __init__(self, index_row: dict):
        self.ids = np.frombuffer(index_row["ids"], "<i8")
        self.lowest = index_row["lowest"]
        self.dimensions = index_row["dimensions"]
        self.depth = index_row["depth"]
        slices = np.frombuffer(index_row["slices"], "<u8").reshape(
            self.dimensions * self.depth, ceil(len(self.ids) / 64)
        )
        # Negative weights add the attribute's complement, which is equivalent to subtraction up to a constant offset.
        self.bitmaps = np.concatenate([slices, ~slices])

    def top(self, query: list[int], k: int, exclude_id: int) -> list[tuple[int, int]]:
        """Return the ids and scores of the block's top ``k`` rows, skipping ``exclude_id``."""
        slices, score_offset = self._weighted_sum(
            np.array(query[: self.dimensions], np.int64)
        )
        tied = _to_bitmap(np.packbits(self.ids != exclude_id, bitorder="little"))
        selected = 0
        for bitmap in reversed(slices):
            higher_scoring = tied & bitmap
            if (selected | higher_scoring).bit_count() > k:
                tied = higher_scoring
            else:
                selected = selected | higher_scoring
                tied = tied ^ higher_scoring
        # Rows that are still tied have identical scores, so fill the remaining results with the lowest ids.
        rows = _first_set_bits(selected, k) + _first_set_bits(
            tied, k - selected.bit_count()
        )
        scores = (
            score_offset
            + sum((bitmap >> row & 1) << bit for bit, bitmap in enumerate(slices))
            for row in rows
        )
        return list(zip(self.ids[rows].tolist(), scores, strict=True))

    def _weighted_sum(self, weights: np.ndarray) -> tuple[list[int], int]:
        """Return the bit slices of all row scores, least significant first, and an offset to add to each score."""
        max_value = (1 << self.depth) - 1
        magnitudes = np.abs(weights)
        is_negative = weights < 0
        # Shift-and-add multiplication: each set bit of a weight adds the attribute's slices, shifted by its position.
        shifts, attributes = np.nonzero(magnitudes >> np.arange(63)[:, None] & 1)
        slice_offsets = (
            is_negative[attributes] * self.dimensions + attributes
        ) * self.depth
        slices, carries = [], []
        for bit in range((int(magnitudes.sum()) * max_value).bit_length()):
            in_range = (shifts <= bit) & (bit < shifts + self.depth)
            addends = np.concatenate(
                [self.bitmaps[(slice_offsets + bit - shifts)[in_range]], *carries]
            )
            sum_slice, carries = _add_bitmaps(addends)
            slices.append(_to_bitmap(sum_slice))
        return slices, self.lowest * int(weights.sum()) - max_value * int(
            magnitudes[is_negative].sum()
        )


def _hash_to_block(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bit_slice_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = np.zeros((64 * ceil(len(rows) / 64), lengths.max()), np.int64)
    values[: len(rows)][
        np.arange(lengths.max()) < lengths[:, None]
    ] = vectors.flatten().to_numpy()
    min_value = int(values.min(initial=0))
    attributes = np.ascontiguousarray(values.T) - min_value
    bit_depth = max(1, int(attributes.max(initial=0)).bit_length())
    slices = np.stack(
        [
            np.packbits(attributes >> bit & 1, axis=1, bitorder="little")
            for bit in range(bit_depth)
        ],
        axis=1,
    )
    block = {
        "block": rows["block"][0].as_py(),
        "ids": rows["vec_id"].to_numpy().astype("<i8").tobytes(),
    }
    metadata = {
        "lowest": min_value,
        "dimensions": np.int32(len(attributes)),
        "depth": np.int32(bit_depth),
    }
    return pa.Table.from_pylist([block | metadata | {"slices": slices.tobytes()}])


def _add_bitmaps(addends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum the bitmaps for one bit position in place using full adders. Return the sum slice and the carries."""
    carries = []
    while n_adders := len(addends) // 3:
        a = addends[:n_adders]
        b = addends[n_adders : 2 * n_adders]
        c = addends[2 * n_adders : 3 * n_adders]
        b ^= a
        a ^= c
        c ^= b
        a |= b
        a ^= c
        carries.append(a)
        addends = addends[2 * n_adders :]
    if len(addends) == 2:
        carries.append(addends[:1] & addends[1:])
    return np.bitwise_xor.reduce(addends), carries


def _to_bitmap(words: np.ndarray) -> int:
    return int.from_bytes(words.tobytes(), "little")


def _first_set_bits(bitmap: int, limit: int) -> list[int]:
    positions = []
    while bitmap and len(positions) < limit:
        positions.append((bitmap & -bitmap).bit_length() - 1)
        bitmap &= bitmap - 1
    return positions
