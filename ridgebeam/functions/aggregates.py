"""Aggregate expressions composed of Spark built-ins, so partial aggregation runs before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the mean of ``value`` with signed integer weights, or null if the weights sum to 0.

    Products are summed as decimals, so the result is bitwise identical regardless of row order.
    Random forest training needs this: floating-point error in a label can break a tie between splits.
    """
    weighted_sum = F.sum((weight * value).cast("decimal(28,14)")).cast("double")
    return try_divide(weighted_sum, F.sum(when(value.isNotNull(), weight)))


def root_mean_square(error: Column) -> Column:
    """Compute the root mean squared error (RMSE), ignoring nulls."""
    return sqrt(avg(error * error))


def correlation(left: Column, right: Column, decimals: int = 6) -> Column:
    """Compute the Pearson correlation, or null if either column is constant when rounded to ``decimals`` places."""

    def is_non_constant(value: Column) -> Column:
        return F.round(F.min(value), decimals) < F.round(F.max(value), decimals)

    # Spark's corr raises on a constant column in ANSI mode.
    pearson = try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right))
    return when(
        is_non_constant(left) & is_non_constant(right),
        greatest(lit(-1.0), least(lit(1.0), pearson)),
    )
