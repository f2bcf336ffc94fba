"""Regression and ranking metrics, computed for many splits and models in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt, var_pop, when

from ridgebeam.functions.aggregates import root_mean_square


def average_precision(
    ranked_df: DataFrame,
    relevant_df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    k: int,
) -> DataFrame:
    """Compute average precision at ``k`` per ranking, returning the group columns, ``hits`` and ``ap``.

    ``ranked_df`` contains the group columns, ``rank`` and the item. ``relevant_df`` contains the item
    and the group columns that the ground truth depends on. Only an item's first occurrence can be a hit.
    The precisions at the hits are summed and divided by ``k``, even if a ranking has fewer items.
    """
    join_keys = [
        *(name for name in group_cols if name in relevant_df.columns),
        item_col,
    ]
    ground_truth_df = (
        relevant_df.select(*join_keys).distinct().withColumn("_hit", lit(True))
    )
    deduplicated_df = (
        ranked_df.where(col("rank") <= k)
        .groupBy(*group_cols, item_col)
        .agg(F.min("rank").alias("rank"))
    )
    cumulative_hits = count("_hit").over(
        Window.partitionBy(*group_cols).orderBy("rank")
    )
    return (
        deduplicated_df.join(ground_truth_df, join_keys, "left")
        .withColumn(
            "_precision",
            when(col("_hit"), cumulative_hits / col("rank")).otherwise(0.0),
        )
        .groupBy(*group_cols)
        .agg(count("_hit").alias("hits"), (F.sum("_precision") / k).alias("ap"))
    )


def holdout_errors(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    prediction_col: str | None = None,
) -> DataFrame:
    """Compute row counts and RMSE for each split that has both train and test rows.

    ``baseline_rmse`` is the test error of always predicting ``train_mean``. If ``prediction_col``
    is given, its ``train_rmse`` and ``test_rmse`` are also computed.
    """
    is_test = col("is_test")
    actual = col(label_col)
    train_mean = avg(when(~is_test, actual))
    test_label = when(is_test, actual)
    # The MSE of a constant prediction is the variance plus the squared bias, so no second pass is needed.
    baseline_rmse = sqrt(var_pop(test_label) + F.pow(avg(test_label) - train_mean, 2))
    metrics = [
        count_if(~is_test).alias("n_train"),
        count_if(is_test).alias("n_test"),
        train_mean.alias("train_mean"),
        baseline_rmse.alias("baseline_rmse"),
    ]
    if prediction_col:
        error = col(prediction_col) - actual
        metrics.append(root_mean_square(when(~is_test, error)).alias("train_rmse"))
        metrics.append(root_mean_square(when(is_test, error)).alias("test_rmse"))
    return (
        df.groupBy(*group_cols)
        .agg(*metrics)
        .where((col("n_train") > 0) & (col("n_test") > 0))
    )
