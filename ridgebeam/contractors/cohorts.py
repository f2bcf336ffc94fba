"""Training and scoring cohorts and their model input features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when

from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.contractors import measures
from ridgebeam.contractors.features import (
    LABEL,
    fill_missing_features,
    aggregate_project_features,
)
from ridgebeam.contractors.profiles import get_first_profile_features
from ridgebeam.operators.joins import join_lookup


def get_input_columns(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the model's input columns, shared by training and scoring."""
    return [
        *measures.get_type_count_columns(rules),
        "avg_construction_time",
        *measures.get_yearly_columns("proj_count", rules),
        *measures.get_yearly_columns("avg_numb_insp", rules),
        "experience",
        "non_adu_proj_count",
        "non_adu_avg_insp",
        "w_avg_time_per_insp",
    ]


def in_training(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate for contractors with enough ADU projects to have a label."""
    return col("adu_proj_count") >= rules.training_min_adus


def in_scoring(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate for contractors with few ADU projects but enough non-ADU projects to be scored."""
    has_few_adus = col("adu_proj_count") <= rules.scoring_max_adus
    return has_few_adus & (
        col("non_adu_proj_count") >= rules.scoring_min_other_projects
    )


def build_model_inputs(
    facts: DataFrame, rules: Rules = DEFAULT_RULES, count_adus: bool = True
) -> DataFrame:
    """Return cohort flags, label and unscaled features for each cohort member. Only training rows have a label."""
    is_training = in_training(rules)
    is_scoring = in_scoring(rules)
    return (
        fill_missing_features(aggregate_project_features(facts, rules, count_adus))
        .where(is_training | is_scoring)
        .select(
            "license_no",
            is_training.alias("in_training"),
            is_scoring.alias("in_scoring"),
            when(is_training, col(LABEL)).alias(LABEL),
            *(
                expr(f"CAST({name} AS double) AS {name}")
                for name in get_input_columns(rules)
            ),
        )
    )


def join_registry(contractors: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join contractors to the registry on ``license_no``.

    Duplicate registry entries fan out contractor rows, so run this after training and ranking. Pass
    materialized contractors so that Spark can split a skewed join key across several tasks.
    """
    # Spark can only split skewed partitions on the left side of a left join, and the hot key is on the right.
    matched = contractors.join(registry, "license_no")
    unmatched = join_lookup(
        contractors, registry.select("license_no").distinct(), "license_no", "left_anti"
    )
    return unmatched.unionByName(matched, allowMissingColumns=True)


def compute_cohort_coverage(
    facts: DataFrame,
    profiles: DataFrame,
    registry: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the contractors in each cohort and how many have a match in the directory and in the registry."""
    contractors = fill_missing_features(
        measures.aggregate_by_contractor(
            facts, measures.adu_measures(rules) | measures.track_record_measures(rules)
        )
    )
    registry_counts = registry.groupBy("license_no").agg(count("*").alias("entries"))
    cohort = (
        when(col("non_adu_proj_count") == 0, "adu_only")
        .when(in_training(rules) & in_scoring(rules), "both")
        .when(in_training(rules), "training_only")
        .when(in_scoring(rules), "scoring_only")
        .otherwise("neither")
    )
    return (
        contractors.join(get_first_profile_features(profiles), "license_no", "left")
        .join(registry_counts, "license_no", "left")
        .groupBy(cohort.alias("cohort"))
        .agg(
            count("*").alias("contractors"),
            count("numb_revs").alias("with_profile"),
            count_if(col("numb_revs") > 0).alias("with_reviews"),
            count("entries").alias("in_registry"),
            count_if(col("entries") > 1).alias("repeated_in_registry"),
        )
    )
