"""Jobs that train and evaluate the random forest model."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, when

from ridgebeam.config import (
    DEFAULT_FOREST,
    DEFAULT_HOLDOUT,
    DEFAULT_RULES,
    DEFAULT_SEED,
    ForestSettings,
    HoldoutSettings,
    Rules,
)
from ridgebeam.contractors import cohorts, features
from ridgebeam.contractors.profiles import REVIEW_COLUMNS
from ridgebeam.model import baselines, evaluation, forests
from ridgebeam.model.evaluation import Trial
from ridgebeam.operators.holdout import generate_splits
from ridgebeam.operators.ranking import with_rank
from ridgebeam.plans.inputs import Inputs
from ridgebeam.sources.folders import OutputFolder, materialize
from ridgebeam.sources.schemas import PROFILES
from ridgebeam.sources.tables import create_small_table

log = logging.getLogger(__name__)

_REPORTED_RANKERS = ("experience", "project_count", "slowest_first")


def train_performance_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    refit: bool = True,
    rules: Rules = DEFAULT_RULES,
    forest: ForestSettings = DEFAULT_FOREST,
    holdout: HoldoutSettings = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Fit a random forest on each holdout split, compare it with the baselines, and save a model.

    Returns one row of metrics per split. Writes ``holdout_predictions.parquet``,
    ``holdout_measures.parquet``, the mean metrics as ``training_summary.csv``, the last split's
    ``feature_importances.csv``, and ``model``. If ``refit`` is true, the saved model is fitted on the
    full cohort; otherwise it is the last split's model.
    """
    output = OutputFolder(spark, output_dir)
    trial = Trial(cohorts.get_input_columns(rules), forest)
    cohort = Inputs(spark, input_dir, rules).store_training_cohort(trial.inputs)
    splits = generate_splits(cohort, "license_no", holdout)
    fit_results = evaluation.fit_holdouts(
        cohort, splits, [trial], seed, holdout.parallel_fits
    )
    predictions = output.save_table("holdout_predictions", fit_results.predictions)

    rankers = tuple(
        ranker for ranker in baselines.RANKERS if ranker.name in _REPORTED_RANKERS
    )
    baseline_metrics = (
        baselines.compute_precision_at_k(
            splits.assign(cohort).where("is_test"), holdout.top_k, rankers
        )
        .groupBy("rep")
        .agg(
            *(
                F.max(when(col("ranker") == name, col("ap"))).alias(f"ap_{name}")
                for name in _REPORTED_RANKERS
            )
        )
    )
    metrics = (
        evaluation.compute_metrics(predictions, holdout)
        .drop("trial")
        .join(baseline_metrics, "rep")
    )
    metrics = output.save_table("holdout_measures", metrics)

    mean_exprs = (
        avg(name).alias(f"mean_{name}")
        for name in metrics.drop("rep", "n_train", "n_test").columns
    )
    summary = metrics.agg(count("*").alias("splits"), *mean_exprs)
    output.save_csv("training_summary", summary)
    log.info("Holdout results: %s", summary.first().asDict())
    output.save_csv(
        "feature_importances",
        forests.get_feature_importances(spark, fit_results.last_model),
    )
    model = (
        forests.train(cohort, trial.inputs, forest, seed)
        if refit
        else fit_results.last_model
    )
    forests.save(model, output.path("model"))
    return metrics


def forest_holdout_predictions(
    spark: SparkSession,
    input_dir: str,
    seed: int = DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
    forest: ForestSettings = DEFAULT_FOREST,
    holdout: HoldoutSettings = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Return predicted and actual scores for the first split, and rank its held-out contractors."""
    trial = Trial(cohorts.get_input_columns(rules), forest)
    cohort = Inputs(spark, input_dir, rules).store_training_cohort(trial.inputs)
    first_split = generate_splits(cohort, "license_no", replace(holdout, splits=1))
    predictions = evaluation.fit_holdouts(
        cohort, first_split, [trial], seed, parallel_fits=1
    ).predictions
    ranked = with_rank(
        predictions.drop("trial", "rep"), [desc("is_test"), "prediction", "license_no"]
    )
    return ranked.withColumn("test_rank", when(col("is_test"), col("rank"))).drop(
        "rank"
    )


def forest_feature_importances(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Return the feature importances of a random forest fitted on the full cohort.

    Writes ``feature_importances.csv``, sorted by ascending importance.
    """
    feature_cols = cohorts.get_input_columns(rules)
    model = forests.train(
        Inputs(spark, input_dir, rules).store_training_cohort(feature_cols),
        feature_cols,
        forest,
        seed,
    )
    importances = forests.get_feature_importances(spark, model)
    OutputFolder(spark, output_dir).save_csv("feature_importances", importances)
    return importances


def forest_grid_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    depths: Sequence[int] = (3, 5, 6, 7, 9, 11),
    tree_counts: Sequence[int] = (10, 100),
    leaf_sizes: Sequence[int] = (),
    rules: Rules = DEFAULT_RULES,
    forest: ForestSettings = DEFAULT_FOREST,
    holdout: HoldoutSettings = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Run a grid search for the depth and number of trees that best rank held-out contractors.

    The defaults require 1,200 fits: 12 configurations on each of 100 splits. If ``leaf_sizes`` is given,
    also tunes ``min_leaf_rows``. Writes ``grid_measures.parquet`` and ``model``, which is refitted on
    the full cohort using the best hyperparameters and saved along with them.
    """
    output = OutputFolder(spark, output_dir)
    feature_cols = cohorts.get_input_columns(rules)
    cohort = Inputs(spark, input_dir, rules).store_training_cohort(feature_cols)
    param_grid = {"max_depth": depths, "num_trees": tree_counts} | (
        {"min_leaf_rows": leaf_sizes} if leaf_sizes else {}
    )
    configs = list(product(*param_grid.values()))
    trials = [
        Trial(
            feature_cols, replace(forest, **dict(zip(param_grid, config, strict=True)))
        )
        for config in configs
    ]

    metrics = _compare_trials(
        cohort,
        trials,
        configs,
        ", ".join(f"{param} bigint" for param in param_grid),
        seed,
        holdout,
    )
    metrics = output.save_table(
        "grid_measures", metrics.withColumnRenamed("trial", "config_no")
    )
    report = evaluation.average_metrics(metrics, ["config_no", *param_grid])
    best_config_no = evaluation.select_best_trial(report, "config_no")
    is_best = col("config_no") == lit(best_config_no)
    model = forests.train(
        cohort,
        feature_cols,
        trials[best_config_no - 1].forest if best_config_no else forest,
        seed,
    )
    forests.save(
        model,
        output.path("model"),
        report.where(is_best).select("config_no", *param_grid, "splits", "mean_ap"),
    )
    return report.withColumn("is_best", is_best)


def forest_input_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
    forest: ForestSettings = DEFAULT_FOREST,
    holdout: HoldoutSettings = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Evaluate the random forest on three feature sets: standard, standard plus reviews, and non-ADU only.

    Writes ``input_set_measures.parquet``.
    """
    inputs = Inputs(spark, input_dir, rules)
    standard_cols = cohorts.get_input_columns(rules)
    profiles = inputs.read(PROFILES)
    facts = materialize(inputs.facts)
    non_adu_aliases = {name: f"{name}_without_adus" for name in standard_cols}
    non_adu_features = cohorts.build_model_inputs(
        facts, rules, count_adus=False
    ).select("license_no", *standard_cols)
    training_features = features.build_features(facts, profiles, rules).where(
        cohorts.in_training(rules)
    )
    cohort = materialize(
        training_features.join(
            non_adu_features.withColumnsRenamed(non_adu_aliases), "license_no"
        )
    )

    feature_sets = {
        "standard": standard_cols,
        "with_reviews": [*standard_cols, *REVIEW_COLUMNS],
        "non_adu_only": list(non_adu_aliases.values()),
    }
    trials = [Trial(feature_cols, forest) for feature_cols in feature_sets.values()]
    labels = [
        (set_name, len(feature_cols)) for set_name, feature_cols in feature_sets.items()
    ]
    metrics = _compare_trials(
        cohort, trials, labels, "input_set string, inputs bigint", seed, holdout
    ).drop("trial")
    metrics = OutputFolder(spark, output_dir).save_table("input_set_measures", metrics)
    return evaluation.average_metrics(metrics, ["input_set", "inputs"]).drop(
        "mean_train_rmse"
    )


def _compare_trials(
    cohort: DataFrame,
    trials: Sequence[Trial],
    labels: Sequence[tuple],
    label_schema: str,
    seed: int,
    holdout: HoldoutSettings,
) -> DataFrame:
    """Evaluate all trials on the same splits and join the metrics to each trial's descriptive labels."""
    splits = generate_splits(cohort, "license_no", holdout)
    fit_results = evaluation.fit_holdouts(
        cohort, splits, trials, seed, holdout.parallel_fits
    )
    label_rows = [(trial_no, *label) for trial_no, label in enumerate(labels, start=1)]
    trial_metadata = create_small_table(
        cohort.sparkSession, label_rows, f"trial bigint, {label_schema}"
    )
    return trial_metadata.join(
        evaluation.compute_metrics(fit_results.predictions, holdout), "trial"
    )
