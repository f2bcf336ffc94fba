"""Diagnostic jobs that check the rules and model inputs against the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    year,
)

from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.contractors import cohorts
from ridgebeam.contractors.features import LABEL
from ridgebeam.functions.aggregates import correlation
from ridgebeam.operators.clipping import sigma_clip
from ridgebeam.permits import projects
from ridgebeam.plans.inputs import Inputs

_PROJECT_TYPE_COLUMNS = ("permit_type", "is_adu")
# The relative rank error of a percentile within its group is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# A theta sketch with 2^14 entries is exact up to that cardinality and has a 0.8% standard error above it.
_SKETCH_SIZE_LOG2 = 14


def approx_performance_quantiles(
    spark: SparkSession,
    input_dir: str,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute approximate pace percentiles per project type, before outlier removal."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        projects.measure_projects(Inputs(spark, input_dir, rules).parts, rules)
        .groupBy(*_PROJECT_TYPE_COLUMNS)
        .agg(
            lit(list(percentiles)).cast("array<bigint>").alias("percentile"),
            count("*").alias("permit_rows"),
            percentile_approx(
                "norm_construction_time", probabilities, _PERCENTILE_ACCURACY
            ).alias("days_per_inspection"),
        )
    )
    exploded = quantiles.select(
        *_PROJECT_TYPE_COLUMNS,
        "permit_rows",
        inline(arrays_zip("percentile", "days_per_inspection")),
    )
    return exploded.select(*quantiles.columns)


def converged_outlier_bounds(
    spark: SparkSession,
    input_dir: str,
    deviations: float = 3.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Derive pace outlier bounds per project type by sigma clipping, for comparison with the fixed bounds."""
    measured = projects.measure_projects(Inputs(spark, input_dir, rules).parts, rules)
    clipped = sigma_clip(
        measured, _PROJECT_TYPE_COLUMNS, "norm_construction_time", deviations
    )
    return clipped.withColumnsRenamed({"start_rows": "permit_rows", "passes": "rounds"})


def approx_active_contractors(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct counts of active contractors and ADU builders, per issue year and overall.

    The grand total row has a null ``issue_year``. Fixed-size sketches are shuffled instead of license
    numbers, and their estimates are unaffected by row order or duplicates.
    """

    def estimate_distinct_count(licenses: Column) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(licenses, _SKETCH_SIZE_LOG2))

    permits = Inputs(spark, input_dir, rules).tagged.withColumn(
        "issue_year", year("issue_date").cast("bigint")
    )
    return (
        permits.where(col("issue_year").isNotNull())
        .rollup("issue_year")
        .agg(
            count("*").alias("permit_rows"),
            count_if("is_adu").alias("adu_rows"),
            estimate_distinct_count(col("license_no")).alias("contractors"),
            estimate_distinct_count(when(col("is_adu"), col("license_no"))).alias(
                "adu_builders"
            ),
        )
    )


def input_label_correlations(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each feature's summary statistics and correlation with the label in the training cohort."""
    cohort = cohorts.build_model_inputs(
        Inputs(spark, input_dir, rules).facts, rules
    ).where("in_training")
    return (
        cohort.unpivot(LABEL, cohorts.get_input_columns(rules), "feature", "value")
        .groupBy("feature")
        .agg(
            count("*").alias("contractors"),
            count_if(col("value") != 0).alias("nonzero"),
            avg("value").alias("mean_value"),
            correlation(col("value"), col(LABEL)).alias("correlation"),
        )
    )
