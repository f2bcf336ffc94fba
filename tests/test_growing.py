"""Tests for distributed random forest training on cohorts that span multiple tasks."""

from contextlib import contextmanager
from dataclasses import replace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, expr, sqrt, when

from ridgebeam.config import ForestSettings, HoldoutSettings
from ridgebeam.contractors.features import LABEL
from ridgebeam.model import evaluation, forests, growing
from ridgebeam.model.evaluation import Trial
from ridgebeam.model.forests import PREDICTION
from ridgebeam.operators.holdout import generate_splits
from ridgebeam.sources.folders import materialize

INPUTS = ["noise", "signal", "step", "constant"]
MULTI_BLOCK_FOREST = ForestSettings(num_trees=10, max_depth=3, rows_per_task=50)


@pytest.fixture(scope="module")
def cohort(spark):
    df = spark.range(2_000, numPartitions=1).selectExpr(
        "id AS license_no",
        "rand(1) AS noise",
        "10 + 30 * rand(20) AS signal",
        "id % 3 AS step",
        "1 AS constant",
    )
    return materialize(df.withColumn(LABEL, expr("signal + 5 * step + randn(300)")))


@pytest.fixture(autouse=True)
def several_blocks(monkeypatch):
    monkeypatch.setattr(growing, "BLOCK_ROWS", 1_000)


@contextmanager
def work_done(spark):
    """Yield a dict that is populated on exit with the block's Spark job count and shuffle write bytes."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    metrics.update(
        jobs=len(job_ids),
        shuffled=sum(
            store.lastStageAttempt(stage_id).shuffleWriteBytes()
            for stage_id in stage_ids
        ),
    )


def test_splits_share_spark_jobs_and_last_model_reproduces_predictions(spark, cohort):
    splits = generate_splits(cohort, "license_no", HoldoutSettings(splits=12))
    with work_done(spark) as metrics:
        result = evaluation.fit_holdouts(
            cohort, splits, [Trial(INPUTS, MULTI_BLOCK_FOREST)], 1, 4
        )
    assert metrics["jobs"] < 40
    assert (
        result.predictions.select("rep", "license_no").distinct().count()
        == result.predictions.count()
        == 24_000
    )
    rescored_df = forests.predict(result.last_model, cohort).select(
        "license_no", splits.is_test(11), LABEL, PREDICTION
    )
    assert sorted(rescored_df.collect()) == sorted(
        result.predictions.where("rep = 11").drop("trial", "rep").collect()
    )


def test_distributed_training_approximates_single_task_training(spark, cohort):
    settings = replace(MULTI_BLOCK_FOREST, num_trees=40, max_depth=5)
    models = [
        forests.train(cohort, INPUTS, config)
        for config in (settings, replace(settings, rows_per_task=2_000))
    ]
    rmse = sqrt(avg((col(PREDICTION) - col(LABEL)) ** 2))
    distributed, single_task = (
        forests.predict(model, cohort).agg(rmse).first()[0] for model in models
    )
    assert distributed == pytest.approx(single_task, rel=0.05)
    distributed, single_task = (
        dict(forests.get_feature_importances(spark, model).drop("position").collect())
        for model in models
    )
    assert distributed == pytest.approx(single_task, abs=0.01)


def test_grid_search_trials_share_spark_jobs_and_match_standalone_training(
    spark, cohort
):
    splits = generate_splits(cohort, "license_no", HoldoutSettings(splits=2))
    grid = [
        Trial(INPUTS, replace(MULTI_BLOCK_FOREST, num_trees=3, max_depth=depth))
        for depth in (1, 3, 5, 11)
    ]
    with work_done(spark) as metrics:
        grid_preds_df = evaluation.fit_holdouts(cohort, splits, grid, 1, 4).predictions
    assert metrics["jobs"] < 40
    standalone_preds_df = evaluation.fit_holdouts(
        cohort, splits, grid[1:2], 1, 4
    ).predictions
    assert sorted(grid_preds_df.where("trial = 2").drop("trial").collect()) == sorted(
        standalone_preds_df.drop("trial").collect()
    )
    train_mae_df = (
        grid_preds_df.where("NOT is_test")
        .groupBy("trial")
        .agg(avg(F.abs(col("prediction") - col(LABEL))))
    )
    assert [
        trial for trial, _ in sorted(train_mae_df.collect(), key=lambda row: row[1])
    ] == [4, 3, 2, 1]


def test_deep_forest_limits_shuffle_size_and_persists_hyperparameters(
    spark, cohort, tmp_path
):
    with work_done(spark) as metrics:
        model = forests.train(
            cohort,
            INPUTS,
            replace(MULTI_BLOCK_FOREST, num_trees=4, max_depth=9, min_leaf_rows=3),
        )
    assert metrics["shuffled"] < 1_000_000
    forests.save(model, str(tmp_path / "model"))
    loaded_model = forests.load(spark, str(tmp_path / "model"))
    forest = loaded_model.stages[1]
    assert (
        forest.getNumTrees,
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
    ) == (4, 9, 3)
    assert [tree.depth for tree in forest.trees] == [9] * 4
    assert (
        forests.predict(loaded_model, cohort).collect()
        == forests.predict(model, cohort).collect()
    )
    nodes_df = spark.read.parquet(*map(str, tmp_path.glob("model/stages/1_*/data")))
    assert nodes_df.agg(F.min("nodeData.rawCount")).first()[0] == 3


def test_feature_subsets_limit_shuffle_size_without_feature_or_label_leakage(
    spark, cohort
):
    splits = generate_splits(cohort, "license_no", HoldoutSettings(splits=1))
    trials = [
        Trial(feature_cols, MULTI_BLOCK_FOREST)
        for feature_cols in (INPUTS, ["step"], ["constant"])
    ]
    with work_done(spark) as metrics:
        clean_preds_df = evaluation.fit_holdouts(
            cohort, splits, trials, 1, 4
        ).predictions
    assert metrics["shuffled"] < 1_000_000
    distinct_counts = dict(
        clean_preds_df.groupBy("trial").agg(count_distinct("prediction")).collect()
    )
    assert distinct_counts[1] > 8 and (distinct_counts[2], distinct_counts[3]) == (3, 1)
    corrupted_df = cohort.withColumn(
        LABEL, when(splits.is_test(0), 999.0).otherwise(col(LABEL))
    ).repartition(3)
    corrupted_preds_df = evaluation.fit_holdouts(
        corrupted_df, splits, trials, 1, 4
    ).predictions
    assert sorted(corrupted_preds_df.drop(LABEL).collect()) == sorted(
        clean_preds_df.drop(LABEL).collect()
    )
