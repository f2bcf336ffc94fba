"""Evaluate random forests with repeated holdout validation."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc, greatest, least

from ridgebeam.config import ForestSettings, HoldoutSettings
from ridgebeam.contractors.features import LABEL
from ridgebeam.model import baselines, forests, growing
from ridgebeam.operators.holdout import Splits
from ridgebeam.operators.metrics import average_precision, holdout_errors
from ridgebeam.operators.overlap import run_concurrently
from ridgebeam.operators.ranking import top_k
from ridgebeam.sources.folders import materialize, create_scratch_folder
from ridgebeam.sources.tables import create_small_table

_PREDICTIONS_SCHEMA = f"license_no bigint, is_test boolean, {LABEL} double, prediction double, trial bigint, rep bigint"


class Trial(NamedTuple):
    """A feature set and hyperparameters to evaluate. In results, the ``trial`` column numbers trials from 1."""

    inputs: Sequence[str]
    forest: ForestSettings


class HoldoutResults(NamedTuple):
    """Every contractor's prediction per trial and split, and the model of the last trial and split."""

    predictions: DataFrame
    last_model: PipelineModel


def fit_holdouts(
    cohort: DataFrame,
    splits: Splits,
    trials: Sequence[Trial],
    seed: int,
    parallel_fits: int,
) -> HoldoutResults:
    """Fit every trial on the training rows of every split, and score the whole materialized cohort.

    The cohort is shuffled and sorted once for all fits. If it needs more than one task, all forests are
    trained together. Otherwise each fit is a chain of short stages that leaves most of the cluster idle,
    so ``parallel_fits`` fits run concurrently, and each model is released once its predictions are written.
    """
    spark = cohort.sparkSession
    scratch_dir = create_scratch_folder(spark)
    reader = spark.read.schema(_PREDICTIONS_SCHEMA)
    if not splits.train_rows:
        return HoldoutResults(
            reader.parquet(scratch_dir),
            forests.train(cohort.limit(0), trials[-1].inputs),
        )
    label_stats = (
        splits.assign(cohort)
        .where("NOT is_test")
        .groupBy("rep")
        .agg(F.min(LABEL), F.max(LABEL))
    )
    label_ranges = {rep: label_range for rep, *label_range in label_stats.collect()}
    if not forests.fits_one_task(splits.train_rows, trials[0].forest):
        return _fit_holdouts_distributed(cohort, splits, trials, seed, label_ranges)
    # Parameter grids list their largest forests last. Submitting those first keeps the pool busy until the end.
    fit_keys = [
        (trial_id, rep)
        for trial_id in range(len(trials), 0, -1)
        for rep in reversed(range(len(splits)))
    ]
    partitioned_cohort = forests.partition_by_license(
        cohort, splits.train_rows, trials[0].forest
    ).persist()

    def fit_and_predict(trial_id: int, rep: int) -> PipelineModel | None:
        trial = trials[trial_id - 1]
        split_rows = partitioned_cohort.withColumn("is_test", splits.is_test(rep))
        model = forests.fit(
            split_rows.where("NOT is_test"),
            trial.inputs,
            trial.forest,
            seed + rep,
            label_ranges[rep],
        )
        scored_rows = forests.predict(model, split_rows).withColumnRenamed(
            forests.PREDICTION, "prediction"
        )
        predictions = scored_rows.select("license_no", "is_test", LABEL, "prediction")
        predictions.write.parquet(f"{scratch_dir}/trial={trial_id}/rep={rep}")
        return model if (trial_id, rep) == fit_keys[0] else None

    try:
        last_model, *_ = run_concurrently(
            spark, [partial(fit_and_predict, *key) for key in fit_keys], parallel_fits
        )
    finally:
        partitioned_cohort.unpersist()
    return HoldoutResults(reader.parquet(scratch_dir), last_model)


def _fit_holdouts_distributed(
    cohort: DataFrame,
    splits: Splits,
    trials: Sequence[Trial],
    seed: int,
    label_ranges: dict[int, Sequence[float]],
) -> HoldoutResults:
    spark = cohort.sparkSession
    fit_specs = [
        growing.FitSpec(trial.inputs, trial.forest, seed + rep, rep)
        for trial in trials
        for rep in range(len(splits))
    ]
    rows = [
        (fit_id, fit_id // len(splits) + 1, spec.rep, *label_ranges[spec.rep])
        for fit_id, spec in enumerate(fit_specs)
    ]
    fit_lookup = create_small_table(
        spark, rows, "fit int, trial bigint, rep bigint, lowest double, highest double"
    )
    clipped_prediction = least(greatest("prediction", "lowest"), "highest").alias(
        "prediction"
    )
    with growing.grow(
        cohort,
        cohort.count(),
        fit_specs,
        [splits.is_test(rep) for rep in range(len(splits))],
    ) as trained_forests:
        scored_rows = trained_forests.predictions().join(broadcast(fit_lookup), "fit")
        predictions = materialize(
            scored_rows.select(
                "license_no", "is_test", LABEL, clipped_prediction, "trial", "rep"
            )
        )
        last_forest = trained_forests.forest(len(fit_specs) - 1)
    return HoldoutResults(
        predictions,
        forests.from_distributed_forest(
            spark, last_forest, fit_specs[-1], label_ranges[fit_specs[-1].rep]
        ),
    )


def compute_metrics(predictions: DataFrame, settings: HoldoutSettings) -> DataFrame:
    """Compute row counts, train/test/baseline RMSE and average precision (``ap_model``) per trial and split."""
    group_cols, k = ["trial", "rep"], settings.top_k
    test_rows = predictions.where("is_test")
    ranked = top_k(test_rows, group_cols, ["prediction", "license_no"], k)
    ground_truth = baselines.get_actual_top_k(test_rows.where(col("trial") == 1), k)
    precision = average_precision(
        ranked, ground_truth, group_cols, "license_no", k
    ).withColumnRenamed("ap", "ap_model")
    metrics = holdout_errors(predictions, group_cols, LABEL, "prediction").join(
        precision, group_cols
    )
    return metrics.select(
        *group_cols,
        "n_train",
        "n_test",
        "train_rmse",
        "test_rmse",
        "baseline_rmse",
        "ap_model",
    )


def average_metrics(metrics: DataFrame, trial_cols: Sequence[str]) -> DataFrame:
    """Return the number of splits and the unweighted mean of each metric across them, per trial."""
    mean_errors = (
        avg(name).alias(f"mean_{name}")
        for name in ("train_rmse", "test_rmse", "baseline_rmse")
    )
    # Average as decimals so the result is independent of row order and ties are preserved.
    mean_ap = avg(col("ap_model").cast("decimal(18,14)")).cast("double")
    return metrics.groupBy(*trial_cols).agg(
        count("*").alias("splits"), mean_ap.alias("mean_ap"), *mean_errors
    )


def select_best_trial(mean_metrics: DataFrame, id_col: str) -> int | None:
    """Return the ID of the trial with the highest ``mean_ap`` (lowest ID on ties), or None if there are no trials."""
    best = mean_metrics.orderBy(desc("mean_ap"), id_col).first()
    return best[id_col] if best else None
