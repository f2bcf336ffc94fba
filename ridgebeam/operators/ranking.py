"""Deduplication, top-k and ranking operators that avoid shuffling an entire group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    max_by,
    min_by,
    row_number,
    struct,
)

from ridgebeam.sources.folders import materialize
from ridgebeam.sources.tables import create_small_table

Ordering = Sequence[Column | str]


def round_score(score: Column | str) -> Column:
    """Round a score to six decimals so that floating-point error does not break ties in rankings."""
    return F.round(score, 6)


def first_per_key(df: DataFrame, key: str, order_by: Ordering) -> DataFrame:
    """Return the row with the lowest ``order_by`` values per key, including the null key. Nulls sort first."""
    return _select_one_per_key(df, key, order_by, min_by)


def last_per_key(df: DataFrame, key: str, order_by: Ordering) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key, including the null key."""
    return _select_one_per_key(df, key, order_by, max_by)


def _select_one_per_key(
    df: DataFrame, key: str, order_by: Ordering, agg_func: Callable[..., Column]
) -> DataFrame:
    # An aggregate is combined map-side before the shuffle, and also works on streaming DataFrames.
    value_cols = [name for name in df.columns if name != key]
    deduplicated_df = df.groupBy(key).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(key, "_row.*").select(*df.columns)


def top_k(
    df: DataFrame, groups: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Spark applies the limit within each task first, so a group receives at most ``k`` rows per task.
    """
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    )
    return ranked_df.where(col("rank") <= k).withColumn(
        "rank", col("rank").cast("bigint")
    )


def with_rank(
    df: DataFrame, order_by: Ordering, groups: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` should leave no ties.

    A window would sort each group in one task. Instead, rows are sorted across all partitions, and a
    row's rank is its position in its partition plus the sizes of the preceding partitions. The sorted
    rows are materialized so that sizes and positions come from the same sort. Group keys must be non-null.
    """
    sorted_df = df.orderBy(*groups, *order_by)
    indexed_df = materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() _part", "monotonically_increasing_id() _place"
        )
    )
    partition_stats_df = indexed_df.groupBy(*groups, "_part").agg(
        count("*").alias("_size"), F.min("_place").alias("_start")
    )
    offsets_df = (
        _compute_group_offsets(partition_stats_df, groups)
        if groups
        else broadcast(_compute_global_offsets(partition_stats_df))
    )
    return indexed_df.join(offsets_df, [*groups, "_part"]).select(
        *df.columns, expr("_place + _shift").alias(name)
    )


def _compute_global_offsets(partition_stats_df: DataFrame) -> DataFrame:
    offsets, next_rank = [], 1
    for partition_id, size, start in sorted(partition_stats_df.collect()):
        offsets.append((partition_id, next_rank - start))
        next_rank += size
    return create_small_table(
        partition_stats_df.sparkSession, offsets, "_part int, _shift bigint"
    )


def _compute_group_offsets(
    partition_stats_df: DataFrame, groups: Sequence[str]
) -> DataFrame:
    preceding_rows = F.sum("_size").over(
        Window.partitionBy(*groups).orderBy("_part")
    ) - col("_size")
    return partition_stats_df.select(
        *groups, "_part", (preceding_rows + 1 - col("_start")).alias("_shift")
    )
