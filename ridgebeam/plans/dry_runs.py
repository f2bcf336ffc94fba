"""Dry runs of the jobs that fit a thousand forests, using all steps and rows but only three holdout splits.

They smoke-test new inputs or settings in about a minute and give approximate results. Three splits
are too few for model selection, so dry runs do not accept an output directory for saving a model.
"""

from pyspark.sql import DataFrame, SparkSession

from ridgebeam.config import HoldoutSettings
from ridgebeam.plans import ranking, training
from ridgebeam.sources.folders import create_scratch_folder

DRY_RUN_HOLDOUT = HoldoutSettings(splits=3)


def forest_grid_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run the random forest grid search."""
    return training.forest_grid_search(
        spark, input_dir, create_scratch_folder(spark), holdout=DRY_RUN_HOLDOUT
    )


def forest_input_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run the feature set comparison."""
    return training.forest_input_comparison(
        spark, input_dir, create_scratch_folder(spark), holdout=DRY_RUN_HOLDOUT
    )


def rank_with_chosen_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run the grid search, then run a separate ranking job with the saved model."""
    scratch_dir = create_scratch_folder(spark)
    training.forest_grid_search(spark, input_dir, scratch_dir, holdout=DRY_RUN_HOLDOUT)
    return ranking.rank_with_chosen_model(
        spark, f"{scratch_dir}/model", input_dir, scratch_dir
    )
