"""The random forest regressor that predicts a contractor's ADU score.

A model is a standard MLlib ``PipelineModel``. Its first stage selects features by name, so training
and scoring stay consistent regardless of column order.
"""

import math
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rint

from ridgebeam.config import DEFAULT_FOREST, DEFAULT_SEED, ForestSettings
from ridgebeam.contractors.features import LABEL
from ridgebeam.model import export, growing
from ridgebeam.operators.ranking import with_rank
from ridgebeam.sources.folders import exists
from ridgebeam.sources.schemas import InputError, require_columns
from ridgebeam.sources.tables import create_small_table

PREDICTION = "adu_performance_prediction"
_VECTOR, _TREE_MEAN = "_inputs", "_tree_mean"
_MODEL_SELECTION_FILE = "choice.parquet"


class _LazyForestModel(RandomForestRegressionModel):
    """An MLlib forest model that creates the Python wrappers for its trees lazily.

    PySpark otherwise creates them while discovering the model's params. That costs thousands of
    JVM calls under the GIL, which forces concurrent fits to run one at a time.
    """

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees


class _LazyForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model: JavaObject) -> RandomForestRegressionModel:
        return _LazyForestModel(java_model)


def train(
    cohort: DataFrame,
    feature_cols: Sequence[str],
    settings: ForestSettings = DEFAULT_FOREST,
    seed: int = DEFAULT_SEED,
) -> PipelineModel:
    """Fit a forest on a materialized table with one row per license, containing the label and ``feature_cols``.

    The model depends only on the rows, settings and seed, not on partitioning, row order or the
    cluster. An empty cohort produces a model that returns no rows.
    """
    require_columns(
        cohort.columns, ["license_no", LABEL, *feature_cols], "The training cohort"
    )
    size, *label_range = cohort.agg(count("*"), F.min(LABEL), F.max(LABEL)).first()
    if not size:
        empty_result_sql = (
            f"SELECT *, CAST(NULL AS DOUBLE) AS {PREDICTION} FROM __THIS__ WHERE false"
        )
        return PipelineModel(
            [_build_assembler(feature_cols), SQLTransformer(statement=empty_result_sql)]
        )
    if fits_one_task(size, settings):
        return fit(
            partition_by_license(cohort, size, settings),
            feature_cols,
            settings,
            seed,
            label_range,
        )
    fit_spec = growing.FitSpec(feature_cols, settings, seed)
    with growing.grow(
        cohort, size, [fit_spec], held_out=[lit(False)]
    ) as trained_forests:
        return from_distributed_forest(
            cohort.sparkSession, trained_forests.forest(0), fit_spec, label_range
        )


def fits_one_task(size: int, settings: ForestSettings) -> bool:
    """Return whether ``size`` rows fit in one MLlib training task. Each extra task would shuffle a full set of statistics."""
    return size <= settings.rows_per_task


def partition_by_license(
    cohort: DataFrame, size: int, settings: ForestSettings
) -> DataFrame:
    """Repartition and sort ``size`` rows by license, since MLlib's bootstrap sample depends on partition and row order."""
    return cohort.repartition(
        math.ceil(size / settings.rows_per_task), "license_no"
    ).sortWithinPartitions("license_no")


def fit(
    partitioned_cohort: DataFrame,
    feature_cols: Sequence[str],
    settings: ForestSettings,
    seed: int,
    label_range: Sequence[float],
) -> PipelineModel:
    """Fit a forest on a non-empty cohort from :func:`partition_by_license`, given its minimum and maximum label."""
    examples = partitioned_cohort.withColumn(
        LABEL, rint(col(LABEL) / settings.label_step) * settings.label_step
    )
    forest = _LazyForestRegressor(**_build_forest_params(settings, seed)).fit(
        _build_assembler(feature_cols).transform(examples).select(_VECTOR, LABEL)
    )
    return _build_pipeline_model(forest, feature_cols, label_range)


def from_distributed_forest(
    spark: SparkSession,
    forest: growing.TreeBatch,
    wanted: growing.FitSpec,
    label_range: Sequence[float],
) -> PipelineModel:
    """Convert a forest from the distributed trainer to the same kind of model that :func:`fit` returns."""
    return _build_pipeline_model(
        export.to_mllib(
            spark, forest, _build_forest_params(wanted.settings, wanted.seed)
        ),
        wanted.inputs,
        label_range,
    )


def get_input_names(model: PipelineModel) -> list[str]:
    """Return the names of the model's feature columns."""
    return model.stages[0].getInputCols()


def predict(model: PipelineModel, contractors: DataFrame) -> DataFrame:
    """Add the predicted days per inspection to a batch or streaming DataFrame that has the model's features."""
    require_columns(contractors.columns, get_input_names(model), "The feature table")
    return model.transform(contractors).drop(_VECTOR, _TREE_MEAN)


def rank(model: PipelineModel, contractors: DataFrame) -> DataFrame:
    """Prepend ``rank`` and the prediction to each contractor's columns. The fastest has rank 1."""
    ranked = with_rank(predict(model, contractors), [PREDICTION, "license_no"])
    return ranked.select("rank", PREDICTION, *contractors.columns)


def get_feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's share of the total impurity reduction, from least to most important."""
    forests = [
        stage
        for stage in model.stages
        if isinstance(stage, RandomForestRegressionModel)
    ]
    importances = sorted(
        pair
        for forest in forests
        for pair in zip(
            forest.featureImportances.toArray().tolist(),
            get_input_names(model),
            strict=True,
        )
    )
    rows = [
        (name, importance, position)
        for position, (importance, name) in enumerate(importances, start=1)
    ]
    return create_small_table(
        spark, rows, "feature string, importance double, position bigint"
    ).coalesce(1)


def save(
    model: PipelineModel, model_dir: str, selection: DataFrame | None = None
) -> None:
    """Save the model and its feature names, overwriting any existing model. ``selection`` records why it was selected."""
    model.write().overwrite().save(model_dir)
    if selection is not None:
        selection.write.parquet(f"{model_dir}/{_MODEL_SELECTION_FILE}")


def load(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load a model written by :func:`save`."""
    if not exists(spark, f"{model_dir}/metadata"):
        raise InputError(f"{model_dir} holds no saved model")
    return PipelineModel.load(str(model_dir))


def load_selected_config(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load the ``selection`` table saved with a model."""
    if not exists(spark, f"{model_dir}/{_MODEL_SELECTION_FILE}"):
        raise InputError(f"{model_dir} holds no saved model that a search has chosen")
    return spark.read.parquet(f"{model_dir}/{_MODEL_SELECTION_FILE}")


def _build_forest_params(settings: ForestSettings, seed: int) -> dict:
    return {
        "featuresCol": _VECTOR,
        "labelCol": LABEL,
        "predictionCol": _TREE_MEAN,
        "numTrees": settings.num_trees,
        "maxDepth": settings.max_depth,
        "minInstancesPerNode": settings.min_leaf_rows,
        "maxBins": settings.max_bins,
        "featureSubsetStrategy": "all",
        "impurity": "variance",
        "seed": seed,
    }


def _build_pipeline_model(
    forest: RandomForestRegressionModel,
    feature_cols: Sequence[str],
    label_range: Sequence[float],
) -> PipelineModel:
    min_label, max_label = label_range
    # Clip to the label range: in a tiny cohort a tree can get an empty bootstrap sample and predict 0, which would look fast.
    clip_sql = f"SELECT *, least(greatest({_TREE_MEAN}, {min_label!r}D), {max_label!r}D) AS {PREDICTION} FROM __THIS__"
    return PipelineModel(
        [_build_assembler(feature_cols), forest, SQLTransformer(statement=clip_sql)]
    )


def _build_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_cols), outputCol=_VECTOR)
