"""Export trained trees as an MLlib model, so they can be scored, saved and loaded with the standard API."""

import json
import math
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from ridgebeam.model.growing import TreeBatch, Tree, compute_node_means
from ridgebeam.sources.folders import create_scratch_folder
from ridgebeam.sources.tables import create_small_table

# Per-node variance is unavailable and written as NaN. Neither predictions nor feature importances use it.
_NODE_STRUCT_SQL = """struct(
    int(id) AS id, prediction, double('NaN') AS impurity, array(weight, total, double('NaN')) AS impurityStats,
    bigint(weight) AS rawCount, IF(is_leaf, -1D, gain) AS gain,
    int(IF(is_leaf, -1, child)) AS leftChild, int(IF(is_leaf, -1, child + 1)) AS rightChild,
    struct(
        int(IF(is_leaf, -1, feature)) AS featureIndex,
        IF(is_leaf, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


def to_mllib(
    spark: SparkSession, forest: TreeBatch, params: dict
) -> RandomForestRegressionModel:
    """Convert the forest to an MLlib model with ``params``. MLlib accepts prebuilt trees only from a saved model."""
    scratch_dir = create_scratch_folder(spark)
    num_trees = len(forest.trees)

    def build_metadata(class_name: str, param_map: dict, **extra_fields: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": f"{class_name}_{uuid4().hex[:12]}",
        }
        version = {"sparkVersion": spark.version, "timestamp": 0}
        return json.dumps(
            identity
            | version
            | {"paramMap": param_map, "defaultParamMap": {}}
            | extra_fields
        )

    forest_metadata = build_metadata(
        "RandomForestRegressionModel",
        params,
        numFeatures=len(forest.columns),
        numTrees=num_trees,
    )
    create_small_table(spark, [(forest_metadata,)], "value string").coalesce(
        1
    ).write.text(f"{scratch_dir}/metadata")
    tree_metadata = [
        (tree_id, build_metadata("DecisionTreeRegressionModel", {}), 1.0)
        for tree_id in range(num_trees)
    ]
    create_small_table(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    ).write.parquet(f"{scratch_dir}/treesMetadata")
    thresholds = np.full((len(forest.columns), forest.max_bins + 1), math.inf)
    for row, feature_thresholds in zip(thresholds, forest.thresholds, strict=True):
        row[: len(feature_thresholds)] = feature_thresholds
    node_tables = [
        _build_node_table(tree_id, tree, thresholds, forest.label_step)
        for tree_id, tree in enumerate(forest.trees)
    ]
    spark.createDataFrame(pa.concat_tables(node_tables)).selectExpr(
        "treeID", _NODE_STRUCT_SQL
    ).write.parquet(f"{scratch_dir}/data")
    return RandomForestRegressionModel.load(scratch_dir)


def _build_node_table(
    tree_id: int, tree: Tree, thresholds: np.ndarray, label_step: float
) -> pa.Table:
    node_ids = np.arange(len(tree.left))
    return pa.table(
        {
            "treeID": np.full(len(node_ids), tree_id, np.int32),
            "id": node_ids,
            "prediction": compute_node_means(tree, label_step),
            "weight": tree.weight,
            "total": tree.total * label_step,
            "gain": tree.gain * label_step**2 / np.maximum(tree.weight, 1),
            "is_leaf": tree.left == node_ids,
            "child": tree.left,
            "feature": tree.feature,
            "threshold": thresholds[tree.feature, tree.cut],
        }
    )
