"""Shared classifier utilities: holdout splits, bounded training samples and the sigmoid function."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64


class Holdout(NamedTuple):
    """A split into ``folds`` by the CRC-32 of the document id as a string, with one ``fold`` excluded from training."""

    folds: int
    fold: int

    def holds(self) -> Column:
        """Return whether the row's ``doc_id`` is in the holdout fold. Null ids are never held out."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return (checksum % self.folds).eqNullSafe(self.fold)


def sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents, returning ``doc_id``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``. The ids with the lowest hashes are selected, so the sample does
    not depend on partitioning. Labels other than 0 and 1, null ids and labels without a document are
    ignored. Rows are deduplicated by id, taking the maximum label and text.
    """
    valid_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Convert log-odds to a probability without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
