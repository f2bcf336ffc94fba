"""Tests for the random forest on small synthetic cohorts with a known signal."""

import random

import pytest
from pyspark.sql.functions import col, when

from ridgebeam.config import ForestSettings, HoldoutSettings
from ridgebeam.contractors.features import LABEL
from ridgebeam.model import evaluation, forests
from ridgebeam.model.forests import PREDICTION
from ridgebeam.operators.holdout import generate_splits
from ridgebeam.sources.folders import materialize
from ridgebeam.sources.schemas import InputError
from ridgebeam.sources.tables import create_small_table

INPUTS = ["noise", "signal", "constant"]
SMALL_FOREST = ForestSettings(num_trees=10, max_depth=4, rows_per_task=100)


@pytest.fixture(scope="module")
def cohort(spark):
    rng = random.Random(8)
    signals = [rng.uniform(10, 40) for _ in range(300)]
    rows = [
        (i, rng.random(), signal, 1, signal + rng.gauss(0, 1))
        for i, signal in enumerate(signals)
    ]
    schema = f"license_no bigint, noise double, signal double, constant bigint, {LABEL} double"
    return materialize(create_small_table(spark, rows, schema).coalesce(1))


def predictions(model, df):
    return dict(forests.predict(model, df).select("license_no", PREDICTION).collect())


def test_model_depends_only_on_data_and_seed(cohort):
    expected = predictions(forests.train(cohort, INPUTS, SMALL_FOREST), cohort)
    repartitioned_df = cohort.repartition(5, "noise").select(*reversed(cohort.columns))
    assert (
        predictions(
            forests.train(repartitioned_df, INPUTS, SMALL_FOREST), repartitioned_df
        )
        == expected
    )
    assert (
        predictions(forests.train(cohort, INPUTS, SMALL_FOREST, seed=1), cohort)
        != expected
    )


@pytest.mark.parametrize("size", [50, 20_000])
def test_label_rounding_and_target_partition_size_are_independent_of_cohort_size(
    spark, size
):
    settings = ForestSettings(num_trees=1, max_depth=2)
    df = spark.range(size).selectExpr(
        "id AS license_no", "id % 3 AS signal", f"id % 3 * 10.1D AS {LABEL}"
    )
    assert (
        predictions(forests.train(df, ["signal"], settings), df.limit(2))[1]
        == round(10.1 * 128) / 128
    )
    assert forests.partition_by_license(df, size, settings).rdd.getNumPartitions() == -(
        -size // settings.rows_per_task
    )


def test_default_forest_has_100_trees_and_uses_all_features(cohort):
    forest = forests.train(cohort, INPUTS).stages[1]
    assert len(forest.trees) == 100
    assert max(tree.depth for tree in forest.trees) == 7
    assert forest.getFeatureSubsetStrategy() == "all"


def test_signal_has_highest_feature_importance(spark, cohort):
    importances = forests.get_feature_importances(
        spark, forests.train(cohort, INPUTS, SMALL_FOREST)
    ).collect()
    assert [(row.feature, row.position) for row in importances] == [
        ("constant", 1),
        ("noise", 2),
        ("signal", 3),
    ]
    assert importances[0].importance == 0
    assert sum(row.importance for row in importances) == pytest.approx(1)


@pytest.mark.parametrize("size", [1, 2, 3])
def test_tiny_cohort_predictions_stay_within_label_range(cohort, size):
    train_df = cohort.where(col("license_no") < size)
    labels = [row[LABEL] for row in train_df.collect()]
    predicted = predictions(forests.train(train_df, INPUTS), cohort).values()
    assert all(min(labels) <= value <= max(labels) for value in predicted)


@pytest.mark.parametrize("size", [0, 300])
def test_save_and_load_preserve_predictions_and_feature_columns(
    spark, cohort, tmp_path, size
):
    model = forests.train(cohort.where(col("license_no") < size), INPUTS, SMALL_FOREST)
    forests.save(model, str(tmp_path / "model"))
    loaded_model = forests.load(spark, str(tmp_path / "model"))
    assert len(predictions(loaded_model, cohort)) == size
    assert predictions(loaded_model, cohort) == predictions(model, cohort)
    assert forests.get_feature_importances(spark, loaded_model).count() == (
        3 if size else 0
    )
    with pytest.raises(InputError, match="'signal'"):
        forests.predict(loaded_model, cohort.drop("signal"))


def test_holdout_labels_do_not_leak_into_training(cohort):
    settings = HoldoutSettings(splits=2)
    splits = generate_splits(cohort, "license_no", settings)
    trials = [evaluation.Trial(INPUTS, SMALL_FOREST)]
    corrupted_df = cohort.withColumn(
        LABEL, when(splits.is_test(0), 999.0).otherwise(col(LABEL))
    )
    clean_preds_df, corrupted_preds_df = (
        evaluation.fit_holdouts(df, splits, trials, 1, 2).predictions
        for df in (cohort, corrupted_df)
    )
    diff_df = clean_preds_df.drop(LABEL).exceptAll(corrupted_preds_df.drop(LABEL))
    assert {row.rep for row in diff_df.collect()} == {1}
    for metrics in evaluation.compute_metrics(clean_preds_df, settings).collect():
        assert metrics.test_rmse < metrics.baseline_rmse / 4
        assert metrics.ap_model > 0.6


def test_select_best_trial_breaks_ties_by_lowest_trial_number(spark):
    metrics_df = create_small_table(
        spark, [(3, 0.5), (1, 0.2), (2, 0.5)], "trial bigint, mean_ap double"
    )
    assert evaluation.select_best_trial(metrics_df, "trial") == 2
