"""Distributed level-wise training of multiple random forests on a partitioned cohort.

MLlib's trainer shuffles dense statistics for every node per few thousand rows, and passes each row
through each tree whether or not it was sampled. Here a task builds histograms over a large block of
rows for a batch of trees, using only in-bag rows and the smaller of two siblings, and shuffles only
non-empty bins. Spark merges the block histograms per tree. Labels are quantized to integer multiples
of the label step, so all sums are exact.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, inline, xxhash64

from ridgebeam.config import ForestSettings
from ridgebeam.contractors.features import LABEL

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 100_000
# As in MLlib, candidate thresholds are quantiles of a sample. Training still uses every row.
_THRESHOLD_SAMPLE_ROWS = 20_000
_LEAVES_PER_TREE_BATCH = 1 << 14
_TREE_BATCHES_PER_TASK = 4


class FitSpec(NamedTuple):
    """Specification of one forest, trained on the rows that are not held out in split ``rep``."""

    inputs: Sequence[str]
    settings: ForestSettings
    seed: int
    rep: int = 0


class Tree(NamedTuple):
    """Per-node arrays of sample weight, label sum and split. Siblings are adjacent; a leaf is its own ``left``."""

    weight: np.ndarray
    total: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray


class TreeBatch(NamedTuple):
    """Consecutive trees of one fit, with the parameters a task needs to train them."""

    fit: int
    first: int
    rep: int
    seed: int
    columns: list[int]
    thresholds: list[np.ndarray]
    max_depth: int
    max_bins: int
    min_leaf_rows: int
    label_step: float
    trees: list[Tree]


class _Block(NamedTuple):
    number: int
    licenses: np.ndarray
    labels: np.ndarray
    inputs: np.ndarray
    held_out: np.ndarray


class TrainedForests(NamedTuple):
    """The cohort's row blocks and one ``TreeBatch`` per fit containing its entire forest."""

    spark: SparkSession
    blocks: RDD
    forests: RDD

    def forest(self, fit: int) -> TreeBatch:
        """Collect the forest for the given fit index."""
        return self.forests.filter(lambda batch: batch.fit == fit).collect()[0]

    def predictions(self) -> DataFrame:
        """Return ``is_test``, the label and ``prediction`` (the mean over trees) per ``fit`` and contractor."""
        element_types = {
            "license_no": "bigint",
            "is_test": "boolean",
            LABEL: "double",
            "prediction": "double",
        }
        schema = ", ".join(
            [
                "fit int",
                *(f"{name} array<{dtype}>" for name, dtype in element_types.items()),
            ]
        )
        block_predictions = self.blocks.cartesian(self.forests.glom()).flatMap(
            lambda pair: _predict(*pair)
        )
        packed_df = self.spark.createDataFrame(
            block_predictions, schema, verifySchema=False
        )
        return packed_df.select("fit", inline(arrays_zip(*element_types)))


@contextmanager
def grow(
    cohort: DataFrame, size: int, fits: Sequence[FitSpec], held_out: Sequence[Column]
) -> Iterator[TrainedForests]:
    """Train all fits on a cohort of ``size`` rows. ``held_out`` flags the rows excluded from training in each split."""
    sc = cohort.sparkSession.sparkContext
    feature_names = list(dict.fromkeys(name for fit in fits for name in fit.inputs))
    features = array(*(col(name).cast("double") for name in feature_names))
    partitioned_df = (
        cohort.select(
            "license_no",
            LABEL,
            features.alias("inputs"),
            array(*held_out).alias("held_out"),
        )
        .repartition(math.ceil(size / BLOCK_ROWS), "license_no")
        .sortWithinPartitions(xxhash64("license_no"), "license_no")
    )
    persisted_rdds = []

    def persist_eagerly(rows: RDD) -> RDD:
        persisted_rdds.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
        rows.count()
        return rows

    try:
        blocks = persist_eagerly(
            partitioned_df.rdd.mapPartitionsWithIndex(_rows_to_block)
        )
        initial_batches = list(
            _init_tree_batches(blocks, feature_names, fits, sc.defaultParallelism)
        )
        num_partitions = min(
            len(initial_batches),
            max(
                2 * sc.defaultParallelism,
                math.ceil(len(initial_batches) / _TREE_BATCHES_PER_TASK),
            ),
        )
        initial_states = [
            (key, (batch, [None] * len(batch.trees)))
            for key, batch in enumerate(initial_batches)
        ]
        states = persist_eagerly(
            sc.parallelize(initial_states, 1).partitionBy(num_partitions)
        )
        for depth in range(max(1, *(fit.settings.max_depth for fit in fits))):
            batches = states.mapValues(lambda state: state[0]).glom()
            histograms = (
                blocks.cartesian(batches)
                .flatMap(partial(_compute_block_histograms, depth))
                .reduceByKey(_merge_histograms, num_partitions)
            )
            previous_states, states = states, persist_eagerly(
                states.leftOuterJoin(histograms, num_partitions).mapValues(
                    partial(_grow_next_level, depth)
                )
            )
            previous_states.unpersist()
        batches_by_fit = (
            states.values()
            .map(lambda state: (state[0].fit, state[0]))
            .groupByKey(min(len(fits), num_partitions))
        )
        yield TrainedForests(
            cohort.sparkSession,
            blocks,
            persist_eagerly(batches_by_fit.values().map(_merge_tree_batches)),
        )
    finally:
        for rdd in persisted_rdds:
            rdd.unpersist()


def _rows_to_block(number: int, rows: Iterator[Row]) -> Iterator[_Block]:
    if columns := list(zip(*rows, strict=True)):
        dtypes = (np.int64, float, float, bool)
        block = _Block(
            number,
            *(
                np.array(column, dtype).T.copy()
                for column, dtype in zip(columns, dtypes, strict=True)
            ),
        )
        if not (np.isfinite(block.labels).all() and np.isfinite(block.inputs).all()):
            raise ValueError(
                "The training cohort holds a label or an input that is null or not finite"
            )
        yield block


def _init_tree_batches(
    blocks: RDD, names: list[str], fits: Sequence[FitSpec], num_cores: int
) -> Iterator[TreeBatch]:
    """Yield batches of root-only trees for all fits. Batching does not affect the trained trees."""
    samples_per_block = math.ceil(_THRESHOLD_SAMPLE_ROWS / blocks.getNumPartitions())
    samples = blocks.map(
        lambda block: (
            block.inputs[:, :samples_per_block],
            block.held_out[:, :samples_per_block],
        )
    ).collect()
    features, held_out = map(np.hstack, zip(*samples, strict=True))
    trees_per_core = math.ceil(sum(fit.settings.num_trees for fit in fits) / num_cores)
    for fit_index, (feature_names, settings, seed, rep) in enumerate(fits):
        columns = [names.index(name) for name in feature_names]
        thresholds = [
            _compute_thresholds(features[column, ~held_out[rep]], settings.max_bins)
            for column in columns
        ]
        tree_params = (
            settings.max_depth,
            settings.max_bins,
            settings.min_leaf_rows,
            settings.label_step,
        )
        batch_size = max(
            1, min(trees_per_core, _LEAVES_PER_TREE_BATCH >> settings.max_depth)
        )
        for first_tree in range(0, settings.num_trees, batch_size):
            roots = [_create_leaves(np.zeros((2, 1)), 0, settings.max_bins)] * min(
                batch_size, settings.num_trees - first_tree
            )
            yield TreeBatch(
                fit_index,
                first_tree,
                rep,
                seed % 2**64,
                columns,
                thresholds,
                *tree_params,
                roots,
            )


def _compute_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, selected by quantile if there are too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, max_bins) * len(values) / max_bins
    )
    return midpoints[np.unique(quantile_indices.clip(max=len(midpoints) - 1))]


def _create_leaves(node_stats: np.ndarray, start: int, max_bins: int) -> Tree:
    num_leaves = node_stats.shape[1]
    sentinel_cuts = np.full(num_leaves, max_bins, np.min_scalar_type(max_bins))
    return Tree(
        *node_stats,
        np.arange(start, start + num_leaves),
        np.zeros(num_leaves, int),
        sentinel_cuts,
        np.zeros(num_leaves),
    )


def _bin_features(features: np.ndarray, batch: TreeBatch) -> np.ndarray:
    bins = [
        np.searchsorted(thresholds, features[column])
        for column, thresholds in zip(batch.columns, batch.thresholds, strict=True)
    ]
    return np.array(bins, np.min_scalar_type(batch.max_bins))


def _traverse_tree(
    tree: Tree, bins: np.ndarray, rows: np.ndarray, depth: int
) -> np.ndarray:
    """Return the index of the node each row reaches after ``depth`` splits."""
    nodes = np.zeros(len(rows), int)
    feature_offsets = tree.feature * bins.shape[1]
    for _ in range(depth):
        nodes = tree.left.take(nodes) + (
            bins.take(feature_offsets.take(nodes) + rows) > tree.cut.take(nodes)
        )
    return nodes


def _get_nodes_at_depth(tree: Tree, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes at ``depth`` as (smaller siblings, larger siblings). The root counts as smaller."""
    smaller = np.zeros(1, int)
    larger = np.zeros(0, int)
    for _ in range(depth):
        nodes = np.concatenate([smaller, larger])
        left = tree.left[nodes][tree.left[nodes] != nodes]
        is_left_larger = tree.weight[left] > tree.weight[left + 1]
        smaller = left + is_left_larger
        larger = left + ~is_left_larger
    return smaller, larger


def _compute_block_histograms(
    depth: int, pair: tuple[_Block, list[tuple[int, TreeBatch]]]
) -> Iterator[tuple[int, list[tuple]]]:
    """Sum the block's bootstrap weights and weighted labels by node, feature and bin, per batch and tree."""
    block, batches = pair
    # Bootstrap weights are Poisson(1), sampled by indexing an inverse CDF table with a random 16-bit integer.
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    weight_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    for key, batch in batches:
        if depth >= max(batch.max_depth, 1):
            continue
        is_training = ~block.held_out[batch.rep]
        histograms = []
        bins = _bin_features(block.inputs, batch).compress(is_training, axis=1)
        labels = np.rint(block.labels[is_training] / batch.label_step)
        for tree_index, tree in enumerate(batch.trees, batch.first):
            random_ints = np.random.default_rng(
                [tree_index, block.number, batch.seed]
            ).integers(0, 2**16, len(labels), np.uint16)
            weights, (smaller_nodes, _) = weight_lookup.take(
                random_ints
            ), _get_nodes_at_depth(tree, depth)
            node_offsets = np.full(len(tree.left), -1)
            node_offsets[smaller_nodes] = np.arange(len(smaller_nodes)) * batch.max_bins
            in_bag_rows = np.flatnonzero(weights > 0)
            offsets = node_offsets[_traverse_tree(tree, bins, in_bag_rows, depth)]
            active_indices = np.flatnonzero(offsets >= 0)
            rows = in_bag_rows[active_indices]
            offsets = offsets[active_indices]
            # Pack the weight and weighted label into a complex number to accumulate both in one pass.
            row_stats = weights[rows] * (1 + 1j * labels[rows])
            histogram = np.zeros(
                (len(bins), len(smaller_nodes), batch.max_bins), complex
            )
            for feature_histogram, feature_bins in zip(histogram, bins, strict=True):
                np.add.at(
                    feature_histogram.ravel(),
                    offsets + feature_bins.take(rows),
                    row_stats,
                )
            histograms.append(
                _pack_histogram(
                    np.stack([histogram.real, histogram.imag]).swapaxes(1, 2)
                )
            )
        yield key, histograms


def _pack_histogram(histogram: np.ndarray) -> tuple:
    """Encode the weights and label sums of non-empty bins, each in the smallest dtype that fits."""
    is_nonempty = histogram[0] > 0
    nonempty_stats = (stat[is_nonempty] for stat in histogram)
    downcast_stats = [
        stat.astype(np.min_scalar_type(-1 - int(np.abs(stat).max(initial=0))))
        for stat in nonempty_stats
    ]
    return is_nonempty.shape, np.packbits(is_nonempty), downcast_stats


def _unpack_histogram(packed: tuple) -> np.ndarray:
    shape, bitmask, (weights, totals) = packed
    histogram = np.zeros((2, math.prod(shape)))
    indices = np.flatnonzero(np.unpackbits(bitmask).view(bool))
    histogram[0][indices], histogram[1][indices] = weights, totals
    return histogram.reshape(2, *shape)


def _merge_histograms(first: list[tuple], second: list[tuple]) -> list[tuple]:
    return [
        _pack_histogram(_unpack_histogram(a) + _unpack_histogram(b))
        for a, b in zip(first, second, strict=True)
    ]


def _grow_next_level(depth: int, joined: tuple) -> tuple[TreeBatch, Sequence[tuple]]:
    """Return the batch grown by one level, and each tree's histograms for the nodes just split."""
    (batch, parent_histograms), histograms = joined
    if histograms is None:
        return batch, ()
    trees, parent_histograms = zip(
        *(
            _split_nodes(batch, depth, *args)
            for args in zip(batch.trees, parent_histograms, histograms, strict=True)
        )
    )
    return batch._replace(trees=list(trees)), parent_histograms


def _split_nodes(
    batch: TreeBatch,
    depth: int,
    tree: Tree,
    parents: tuple | None,
    smaller_histogram: tuple,
) -> tuple[Tree, tuple | None]:
    """Apply the split that most reduces squared error to each node at ``depth``, if its gain is positive."""
    nodes = np.concatenate(_get_nodes_at_depth(tree, depth))
    histogram = _unpack_histogram(smaller_histogram)
    if depth:
        histogram = np.concatenate(
            [histogram, _unpack_histogram(parents) - histogram], axis=1
        )
    else:
        tree = _create_leaves(histogram[:, :, 0].sum(axis=-1), 0, batch.max_bins)
    cumulative = histogram.cumsum(axis=-1).reshape(
        2, len(nodes), len(batch.columns) * batch.max_bins
    )
    (left_weight, left_total), (weight, total) = cumulative, cumulative[:, :, -1:]
    is_valid_split = (
        np.minimum(left_weight, weight - left_weight) >= batch.min_leaf_rows
    ) & (depth < batch.max_depth)
    scaled_mean_diff = left_total * weight - total * left_weight
    denominator = weight * left_weight * (weight - left_weight)
    gains = np.divide(
        scaled_mean_diff**2,
        denominator,
        out=np.zeros_like(denominator),
        where=is_valid_split,
    )

    split_indices = np.flatnonzero(gains.max(axis=1) > 0)
    best_splits = gains.argmax(axis=1)[split_indices]
    split_nodes = nodes[split_indices]
    start = len(tree.left)
    left_stats = cumulative[:, split_indices, best_splits]
    child_stats = np.stack(
        [left_stats, cumulative[:, split_indices, -1] - left_stats], axis=-1
    ).reshape(2, 2 * len(split_nodes))
    tree = Tree(
        *map(
            np.concatenate,
            zip(tree, _create_leaves(child_stats, start, batch.max_bins), strict=True),
        )
    )
    tree.feature[split_nodes], tree.cut[split_nodes] = np.divmod(
        best_splits, batch.max_bins
    )
    tree.left[split_nodes], tree.gain[split_nodes] = (
        start + 2 * np.arange(len(split_nodes)),
        gains[split_indices, best_splits],
    )
    return tree, (
        _pack_histogram(histogram[:, split_indices])
        if depth + 1 < batch.max_depth
        else None
    )


def _merge_tree_batches(groves: Iterator[TreeBatch]) -> TreeBatch:
    sorted_batches = sorted(groves, key=lambda batch: batch.first)
    return sorted_batches[0]._replace(
        trees=[tree for batch in sorted_batches for tree in batch.trees]
    )


def compute_node_means(tree: Tree, label_step: float) -> np.ndarray:
    """Return each node's prediction, the weighted mean of its labels."""
    return tree.total * label_step / np.maximum(tree.weight, 1)


def _predict(block: _Block, forests: list[TreeBatch]) -> Iterator[tuple]:
    rows = np.arange(len(block.labels))
    for forest in forests:
        bins = _bin_features(block.inputs, forest)
        tree_predictions = (
            compute_node_means(tree, forest.label_step)[
                _traverse_tree(tree, bins, rows, forest.max_depth)
            ]
            for tree in forest.trees
        )
        columns = (
            block.licenses,
            block.held_out[forest.rep],
            block.labels,
            sum(tree_predictions) / len(forest.trees),
        )
        yield forest.fit, *(column.tolist() for column in columns)
