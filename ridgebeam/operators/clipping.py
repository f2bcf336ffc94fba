"""Outlier bounds computed by iterative sigma clipping."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, sqrt

from ridgebeam.sources.folders import materialize

# Prevents floating-point error from dropping a value that lies exactly on the bound.
_TOLERANCE = 1e-9


def sigma_clip(
    df: DataFrame, group_cols: Sequence[str], value_col: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Drop values more than ``num_stddevs`` standard deviations from their group mean until convergence.

    Returns the group columns, ``start_rows``, ``kept_rows``, ``passes`` (iterations that dropped
    rows), ``mean_kept``, ``lowest_kept`` and ``highest_kept``. Only finite values are included.

    The input is aggregated once into counts per distinct value, and each iteration is one aggregation
    of those counts. Every iteration collects one row per group to the driver, so ``group_cols`` must
    be non-null, low-cardinality columns, not ids.
    """
    if num_stddevs < 1:
        raise ValueError(
            "With fewer than one deviation a pass could drop a whole group"
        )
    finite_df = df.where(F.abs(value_col) < math.inf)
    counts_df = materialize(
        finite_df.groupBy(*group_cols, col(value_col).alias("value")).count()
    )
    spark = df.sparkSession
    weight = col("count")
    deviation = col("value") - col("mean_kept")

    # Compute moments around the previous mean to keep the variance numerically stable.
    row_count = F.sum(weight)
    mean_shift = F.sum(weight * deviation) / row_count
    variance = greatest(
        F.sum(weight * deviation * deviation) / row_count - mean_shift * mean_shift,
        lit(0.0),
    )
    state_aggs = [
        F.max("start_rows").alias("start_rows"),
        row_count.alias("kept_rows"),
        (F.max("passes") + (row_count < F.max("kept_rows")).cast("bigint")).alias(
            "passes"
        ),
        (F.max("mean_kept") + mean_shift).alias("mean_kept"),
        F.min("value").alias("lowest_kept"),
        F.max("value").alias("highest_kept"),
        (num_stddevs * sqrt(variance) + _TOLERANCE).alias("reach"),
    ]
    is_inlier = col("value").between(col("lowest_kept"), col("highest_kept")) & (
        F.abs(deviation) <= col("reach")
    )

    state_df = counts_df.groupBy(*group_cols).agg(
        row_count.alias("start_rows"),
        row_count.alias("kept_rows"),
        lit(0).alias("passes"),
        (F.sum(weight * col("value")) / row_count).alias("mean_kept"),
        F.min("value").alias("lowest_kept"),
        F.max("value").alias("highest_kept"),
        lit(math.inf).alias("reach"),
    )
    while True:
        inliers_df = counts_df.join(broadcast(state_df), list(group_cols)).where(
            is_inlier
        )
        summary = inliers_df.groupBy(*group_cols).agg(*state_aggs).toArrow()
        state_df = spark.createDataFrame(summary)
        if all(_has_converged(group_stats) for group_stats in summary.to_pylist()):
            return state_df.drop("reach")


def _has_converged(group_stats: dict) -> bool:
    mean = group_stats["mean_kept"]
    return (
        max(mean - group_stats["lowest_kept"], group_stats["highest_kept"] - mean)
        <= group_stats["reach"]
    )
