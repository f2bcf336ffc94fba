"""The contractor feature table: the label and 46 features for each license."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.contractors import measures
from ridgebeam.contractors.profiles import (
    COUNT_COLUMNS,
    REVIEW_COLUMNS,
    get_first_profile_features,
)
from ridgebeam.operators.joins import join_lookup
from ridgebeam.permits.projects import with_freshness

LABEL = "adu_performance_score"


def get_feature_columns(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the feature table's column names in schema order."""
    return [
        "license_no",
        "is_adu_builder",
        LABEL,
        *measures.get_type_count_columns(rules),
        *(
            name
            for measure in measures.YEARLY_MEASURES
            for name in measures.get_yearly_columns(measure, rules)
        ),
        *REVIEW_COLUMNS,
        *COUNT_COLUMNS,
        "experience",
        "non_adu_proj_count",
        "non_adu_avg_insp",
        "w_avg_time_per_insp",
        "avg_construction_time",
        "non_adu_avg_time_per_insp",
        "adu_proj_count",
        "non_adu_avg_eval",
    ]


def aggregate_project_features(
    facts: DataFrame, rules: Rules = DEFAULT_RULES, count_adus: bool = True
) -> DataFrame:
    """Compute all permit-based features in a single aggregation, leaving missing values null.

    Contractors with only ADU projects are excluded because they have no non-ADU history to train on.
    If ``count_adus`` is false, ADU facts still determine the label but are excluded from the type
    counts, yearly columns and experience to prevent target leakage.
    """
    is_included = lit(True) if count_adus else ~col("is_adu")
    facts_with_year = facts.withColumn(
        "issue_year", when(is_included, measures.issue_year(rules))
    )
    all_measures = (
        measures.adu_measures(rules)
        | measures.track_record_measures(rules)
        | measures.portfolio_measures(is_included, rules)
        | measures.yearly_measures(col("issue_year"), rules)
    )
    return measures.aggregate_by_contractor(facts_with_year, all_measures).where(
        col("non_adu_proj_count") > 0
    )


def build_nullable_features(
    facts: DataFrame, profiles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the feature table without filling nulls."""
    joined = aggregate_project_features(facts, rules).join(
        get_first_profile_features(profiles), "license_no", "left"
    )
    return joined.select(*get_feature_columns(rules))


def fill_missing_features(features: DataFrame) -> DataFrame:
    """Fill missing numeric values with 0. A label of 0 then means unknown, not the best score."""
    return features.fillna(0)


def build_features(
    facts: DataFrame, profiles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the feature table, filling missing values with 0."""
    return fill_missing_features(build_nullable_features(facts, profiles, rules))


def build_adu_detail(
    nullable_features: DataFrame, facts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add recency weights to each materialized ADU fact and join it to its contractor's nullable features."""
    weighted_facts = with_freshness(facts.where("is_adu"), rules).drop("is_adu")
    fact_columns = [name for name in weighted_facts.columns if name != "license_no"]
    return join_lookup(
        weighted_facts, nullable_features.where("is_adu_builder"), "license_no"
    ).select(*nullable_features.columns, *fact_columns)
