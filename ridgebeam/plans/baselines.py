"""Jobs that generate the holdout splits and evaluate the baselines on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from ridgebeam.config import (
    DEFAULT_HOLDOUT,
    DEFAULT_RULES,
    DEFAULT_SEED,
    HoldoutSettings,
    Rules,
)
from ridgebeam.contractors.features import LABEL
from ridgebeam.functions.aggregates import root_mean_square
from ridgebeam.model import baselines
from ridgebeam.operators.holdout import generate_splits
from ridgebeam.operators.metrics import holdout_errors
from ridgebeam.operators.ranking import top_k
from ridgebeam.plans.inputs import Inputs


def holdout_splits(
    spark: SparkSession,
    input_dir: str,
    rules: Rules = DEFAULT_RULES,
    holdout: HoldoutSettings = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Return each split's train/test assignment for the contractors in the training cohort."""
    return _split_cohort(spark, input_dir, rules, holdout).select(
        "rep", "license_no", "is_test"
    )


def holdout_top_ten(
    spark: SparkSession,
    input_dir: str,
    rules: Rules = DEFAULT_RULES,
    holdout: HoldoutSettings = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Return the ground-truth top k for each split: the fastest contractors in its test set."""
    return baselines.get_actual_top_k(
        _split_cohort(spark, input_dir, rules, holdout).where("is_test"), holdout.top_k
    )


def baseline_rankings(
    spark: SparkSession,
    input_dir: str,
    rules: Rules = DEFAULT_RULES,
    holdout: HoldoutSettings = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Return the top k test-set contractors for each baseline ranker and split."""
    return baselines.compute_rankings(
        _split_cohort(spark, input_dir, rules, holdout).where("is_test"), holdout.top_k
    )


def random_ranking(
    spark: SparkSession,
    input_dir: str,
    seed: int = DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
    holdout: HoldoutSettings = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Rank each split's test-set contractors in random order."""
    return baselines.rank_randomly(
        _split_cohort(spark, input_dir, rules, holdout).where("is_test"), seed
    )


def baseline_average_precision(
    spark: SparkSession,
    input_dir: str,
    rules: Rules = DEFAULT_RULES,
    holdout: HoldoutSettings = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Compute the average precision for each baseline ranker and split."""
    return baselines.compute_precision_at_k(
        _split_cohort(spark, input_dir, rules, holdout).where("is_test"), holdout.top_k
    )


def baseline_mean_average_precision(
    spark: SparkSession,
    input_dir: str,
    rules: Rules = DEFAULT_RULES,
    holdout: HoldoutSettings = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Rank the baselines by mean average precision across splits."""
    ap_stats = _aggregate_over_splits(
        baseline_average_precision(spark, input_dir, rules, holdout), "ranker", "ap"
    )
    return top_k(
        ap_stats, [], [F.round("mean_ap", 9).desc(), "ranker"], len(baselines.RANKERS)
    )


def mean_baseline_rmse(
    spark: SparkSession,
    input_dir: str,
    rules: Rules = DEFAULT_RULES,
    holdout: HoldoutSettings = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Compute each split's test RMSE for a baseline that always predicts the training mean."""
    return holdout_errors(
        _split_cohort(spark, input_dir, rules, holdout), ["rep"], LABEL
    )


def track_record_rmse(
    spark: SparkSession,
    input_dir: str,
    rules: Rules = DEFAULT_RULES,
    holdout: HoldoutSettings = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Compute train and test RMSE using each contractor's weighted non-ADU pace as the predicted ADU pace."""
    rmse = root_mean_square(col("w_avg_time_per_insp") - col(LABEL))
    split_metrics = (
        _split_cohort(spark, input_dir, rules, holdout)
        .groupBy("rep", "is_test")
        .agg(rmse.alias("rmse"))
    )
    return _aggregate_over_splits(split_metrics, "is_test", "rmse")


def _split_cohort(
    spark: SparkSession, input_dir: str, rules: Rules, holdout: HoldoutSettings
) -> DataFrame:
    ranking_cols = sorted({ranker.column for ranker in baselines.RANKERS})
    cohort = Inputs(spark, input_dir, rules).store_training_cohort(ranking_cols)
    return generate_splits(cohort, "license_no", holdout).assign(cohort)


def _aggregate_over_splits(
    split_metrics: DataFrame, group_col: str, metric_col: str
) -> DataFrame:
    return split_metrics.groupBy(group_col).agg(
        count("*").alias("splits"),
        avg(metric_col).alias(f"mean_{metric_col}"),
        F.min(metric_col).alias(f"min_{metric_col}"),
        F.max(metric_col).alias(f"max_{metric_col}"),
    )
