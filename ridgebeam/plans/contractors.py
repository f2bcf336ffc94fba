"""Contractor-level jobs: scores, features and cohorts."""

from pyspark.sql import DataFrame, SparkSession

from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.contractors import cohorts, features, measures, profiles
from ridgebeam.operators.ranking import round_score, with_rank
from ridgebeam.plans.inputs import Inputs
from ridgebeam.sources.folders import OutputFolder, materialize
from ridgebeam.sources.schemas import LICENSE_REGISTRY, PROFILES


def adu_builder_scores(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the contractors who have built ADUs by their recency-weighted pace, fastest first."""
    scores = measures.compute_adu_scores(
        Inputs(spark, input_dir, rules).adu_facts, rules
    )
    return with_rank(
        scores, [round_score(features.LABEL).asc_nulls_last(), "license_no"]
    )


def non_adu_track_record(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate non-ADU project metrics per contractor."""
    return measures.compute_track_records(Inputs(spark, input_dir, rules).facts, rules)


def yearly_activity(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute project count, mean pace and mean inspection count per contractor and issue year."""
    return measures.compute_yearly_activity(
        Inputs(spark, input_dir, rules).facts, rules
    )


def contractor_portfolio(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each contractor's project counts by type and days of experience."""
    return measures.compute_portfolios(Inputs(spark, input_dir, rules).facts, rules)


def first_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate directory profiles by license, keeping the first in shard order."""
    return profiles.deduplicate_by_shard_order(Inputs(spark, input_dir).read(PROFILES))


def profile_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract numeric review and project count features from each license's first profile."""
    return profiles.get_first_profile_features(
        Inputs(spark, input_dir).read(PROFILES)
    ).drop(*profiles.SAVED_ORDER)


def contractor_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    profiles_dir: str | None = None,
) -> DataFrame:
    """Build the contractor feature table, including the label.

    If ``profiles_dir`` is set, profiles are read from the table that ``merge_crawled_profiles`` maintains there.
    Writes ``contractor_features.parquet``.
    """
    inputs = Inputs(spark, input_dir, rules)
    features_df = features.build_features(
        inputs.facts, inputs.read_profiles(profiles_dir), rules
    )
    return OutputFolder(spark, output_dir).save_table(
        "contractor_features", features_df
    )


def builder_permit_detail(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join the ADU projects that make up each label to their contractor's features, without zero-filling nulls."""
    inputs = Inputs(spark, input_dir, rules)
    saved_profiles = inputs.read(PROFILES)
    facts = materialize(inputs.facts)
    return features.build_adu_detail(
        features.build_nullable_features(facts, saved_profiles, rules), facts, rules
    )


def scoring_cohort(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the features of the contractors in the scoring cohort."""
    inputs = Inputs(spark, input_dir, rules)
    return features.build_features(inputs.facts, inputs.read(PROFILES), rules).where(
        cohorts.in_scoring(rules)
    )


def training_cohort_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the training cohort's features joined to the license registry, and return the saved table.

    Writes ``training_cohort.parquet`` and, for spreadsheets, ``training_cohort.csv``.
    """
    inputs = Inputs(spark, input_dir, rules)
    output = OutputFolder(spark, output_dir)
    registry = inputs.read(LICENSE_REGISTRY)
    features_df = features.build_features(inputs.facts, inputs.read(PROFILES), rules)
    training_cohort = materialize(features_df.where(cohorts.in_training(rules)))
    saved_cohort = output.save_table(
        "training_cohort", cohorts.join_registry(training_cohort, registry)
    )
    output.save_csv("training_cohort", saved_cohort)
    return saved_cohort


def model_inputs(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build model inputs for the training and scoring cohorts, with the label where available."""
    return cohorts.build_model_inputs(Inputs(spark, input_dir, rules).facts, rules)


def non_adu_model_inputs(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build model inputs with ADU projects used only for the label and excluded from the features."""
    return cohorts.build_model_inputs(
        Inputs(spark, input_dir, rules).facts, rules, count_adus=False
    )


def cohort_coverage(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the contractors in each cohort and how many have a profile or registry entry."""
    inputs = Inputs(spark, input_dir, rules)
    return cohorts.compute_cohort_coverage(
        inputs.facts, inputs.read(PROFILES), inputs.read(LICENSE_REGISTRY), rules
    )
