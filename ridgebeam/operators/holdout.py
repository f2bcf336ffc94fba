"""Reproducible repeated train/test splits of exact size.

In each split every row gets a sort key based on the MD5 digest of ``seed:split:key``, and the rows with
the lowest sort keys are held out. A split is therefore defined by one cutoff, its highest test sort key.
Given the cutoff, membership is a simple filter that needs no shuffle, join or stored assignment.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    lpad,
    md5,
    split,
    when,
)

from ridgebeam.config import HoldoutSettings

# Sentinels that sort before and after every sort key.
_BELOW, _ABOVE = "", "~"


@dataclass(frozen=True)
class Splits:
    """Train/test splits of one table, numbered from 0 in the ``rep`` column. An empty table has none."""

    key: str
    seed: int
    train_rows: int
    highest_test_lots: tuple[str, ...]

    def __len__(self) -> int:
        return len(self.highest_test_lots)

    def is_test(self, rep: int) -> Column:
        """Return whether a row is held out in split ``rep``."""
        return (
            _build_sort_key(self.seed, lit(str(rep)), self.key)
            <= self.highest_test_lots[rep]
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per split, adding ``rep`` and ``is_test``."""
        cutoff = get(
            split(lit(",".join(self.highest_test_lots)), ","), col("rep").cast("int")
        )
        return _replicate_per_split(df, len(self)).withColumn(
            "is_test", _build_sort_key(self.seed, col("rep"), self.key) <= cutoff
        )


def generate_splits(
    df: DataFrame, key: str, settings: HoldoutSettings, num_stddevs: float = 7.0
) -> Splits:
    """Generate splits for a materialized table whose ``key`` is a unique, non-negative integer.

    Avoids a full sort. Sort keys are uniformly distributed, so the cutoff is expected within
    ``num_stddevs`` standard deviations of the test fraction. Keys below that range are only counted,
    and the roughly sqrt(n) keys inside it are sorted. The range is widened if it misses the cutoff.
    """
    row_count = df.count()
    if not row_count:
        return Splits(key, settings.seed, 0, ())
    test_rows = -(-row_count * settings.test_percent // 100)
    test_fraction = settings.test_percent / 100
    sort_key = _build_sort_key(settings.seed, col("rep"), key)
    sort_keys_df = _replicate_per_split(df.select(key), settings.splits).select(
        "rep", sort_key.alias("lot")
    )

    cutoffs, margin = {}, num_stddevs * math.sqrt(
        test_fraction * (1 - test_fraction) / row_count
    )
    while len(cutoffs) < settings.splits:
        cutoffs = _find_sort_keys_at_rank(
            sort_keys_df,
            test_rows,
            _estimate_sort_key_quantile(test_fraction - margin),
            _estimate_sort_key_quantile(test_fraction + margin),
        )
        margin *= 4
    return Splits(
        key,
        settings.seed,
        row_count - test_rows,
        tuple(cutoffs[rep] for rep in range(settings.splits)),
    )


def _find_sort_keys_at_rank(
    sort_keys_df: DataFrame, rank: int, low: str, high: str
) -> dict[int, str]:
    """Return each split's ``rank``-th lowest sort key, if it lies between ``low`` and ``high``."""
    sort_key = col("lot")
    clamped_key = (
        when(sort_key < low, _BELOW).when(sort_key > high, _ABOVE).otherwise(sort_key)
    )
    counts_df = sort_keys_df.groupBy("rep", clamped_key.alias("lot")).count()
    cumulative_df = counts_df.withColumn(
        "so_far", F.sum("count").over(Window.partitionBy("rep").orderBy("lot"))
    )
    cutoffs_df = (
        cumulative_df.where(col("so_far") >= rank).groupBy("rep").agg(F.min("lot"))
    )
    return {
        rep: cutoff
        for rep, cutoff in cutoffs_df.collect()
        if cutoff not in (_BELOW, _ABOVE)
    }


def _estimate_sort_key_quantile(fraction: float) -> str:
    """Return a string that sorts after approximately ``fraction`` of all sort keys."""
    return (
        _BELOW
        if fraction <= 0
        else _ABOVE if fraction >= 1 else f"{int(fraction * 16**12):012x}"
    )


def _replicate_per_split(df: DataFrame, num_splits: int) -> DataFrame:
    # sequence() cannot return an empty array, so generate one extra element and slice it off.
    return df.selectExpr(
        f"explode(slice(sequence(0L, {num_splits}L), 1, {num_splits})) AS rep", "*"
    )


def _build_sort_key(seed: int, rep: Column, key: str) -> Column:
    """Concatenate the MD5 digest with the zero-padded key as a tie-breaker."""
    key_str = col(key).cast("string")
    return concat(
        md5(concat_ws(":", lit(str(seed)), rep.cast("string"), key_str)),
        lpad(key_str, 19, "0"),
    )
