"""Joins that tolerate skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, isnotnull, xxhash64


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table just aggregated by ``join_key``. Key types must match.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. An aggregate on the join key does not: a plain join would reuse its partitioning, and a
    hot key would land in one task. Also joining on the key's hash forces a separate shuffle of the
    lookup side. It speeds up the sort too, which would otherwise compare ids with long common prefixes.
    Null keys never match.
    """
    # With plain equality, Spark would infer a null check and evaluate a derived key twice.
    keys_equal = equal_null(join_key, "_key") & isnotnull(join_key)
    join_condition = (xxhash64(join_key) == xxhash64("_key")) & keys_equal
    return df.join(
        lookup_df.withColumnRenamed(join_key, "_key"), join_condition, how
    ).drop("_key")


def semi_join(df: DataFrame, other_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``df`` whose join key occurs in ``other_df``. Either side may be skewed."""
    return join_lookup(df, other_df.select(join_key).distinct(), join_key, "left_semi")
