"""Jobs at the grain of permits and inspections."""

from pyspark.sql import DataFrame, SparkSession

from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.permits import adu, inspections, projects
from ridgebeam.plans.inputs import Inputs
from ridgebeam.sources.folders import OutputFolder, materialize
from ridgebeam.sources.schemas import FULL_DESCRIPTIONS, INSPECTION_REQUESTS


def eligible_permits(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return licensed contractors' completed permits for work on houses, with dates parsed."""
    return Inputs(spark, input_dir, rules).eligible


def adu_candidates(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return eligible permits whose short description matches the ADU keyword filter."""
    candidates = Inputs(spark, input_dir, rules).eligible.where(adu.is_candidate(rules))
    return candidates.select(
        "permit_id", "license_no", "issue_date", "work_description"
    )


def adu_permit_tags(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Tag each eligible permit as ADU or non-ADU."""
    tagged = Inputs(spark, input_dir, rules).tagged
    return tagged.select(
        "permit_id", "license_no", "permit_type", "issue_date", "is_adu"
    )


def adu_descriptions(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the full description supporting each ADU tag, with its source shard and row, for spot checks."""
    inputs = Inputs(spark, input_dir, rules)
    return adu.get_adu_descriptions(
        inputs.eligible, inputs.read(FULL_DESCRIPTIONS), rules
    )


def adu_tag_audit(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count permits by keyword filter result and ADU tag reason to show where the two disagree."""
    inputs = Inputs(spark, input_dir, rules)
    return adu.audit_tags(inputs.eligible, inputs.read(FULL_DESCRIPTIONS), rules)


def unified_inspections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the inspections from both feeds in a common schema."""
    return Inputs(spark, input_dir).inspections


def first_inspection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each permit's earliest inspection, which marks the start of construction."""
    return inspections.get_first_inspections(Inputs(spark, input_dir).inspections)


def inspection_summary(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each permit's first inspection date and its approved and total inspection counts."""
    return inspections.summarize(Inputs(spark, input_dir).inspections, rules)


def inspection_feed_overlap(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count, per permit, scraped inspections missing from the public feed and those double-counted across feeds."""
    inputs = Inputs(spark, input_dir)
    return inspections.compute_feed_overlap(
        inputs.inspections, inputs.read(INSPECTION_REQUESTS), rules
    )


def permit_performance(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the duration and days per approved inspection for each measurable project, including outliers."""
    return projects.measure_projects(Inputs(spark, input_dir, rules).parts, rules)


def permit_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the project fact table used to score contractors.

    Writes ``permit_facts.parquet``, partitioned by ``is_adu`` so ADU and non-ADU projects can be read separately.
    """
    facts = Inputs(spark, input_dir, rules).facts
    return OutputFolder(spark, output_dir).save_table(
        "permit_facts", facts, partition_by="is_adu"
    )


def freshness_weights(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each project's recency weight in its contractor's score. Newer projects get higher weights."""
    keys = ("permit_id", "license_no", "is_adu")
    facts = materialize(
        Inputs(spark, input_dir, rules).facts.select(
            *keys, "issue_date", "norm_construction_time"
        )
    )
    return projects.with_freshness(facts, rules).select(
        *keys, "freshness_days", "freshness_score", "proj_final_score"
    )


def permit_funnel(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the permits and contractors remaining after each filter."""
    return projects.compute_funnel(Inputs(spark, input_dir, rules).records, rules)
