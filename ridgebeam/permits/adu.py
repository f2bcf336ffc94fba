"""Identification of accessory dwelling unit (ADU) permits.

The city has no ADU category and truncates its descriptions. A broad keyword screen on the short
description therefore selects the candidate permits to crawl. The ADU tag is then derived from
the crawled full description, the issue date and the codes in the permit id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, lower, when

from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.functions.permit_ids import has_adu_code
from ridgebeam.functions.text import any_of, contains_any, has_text
from ridgebeam.operators.joins import join_lookup
from ridgebeam.operators.ranking import first_per_key

# Regex flags for screen patterns: a dot matches anything but a line feed, and \s matches Unicode whitespace.
_PATTERN_FLAGS = "(?dU)"


def is_candidate(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a permit's short description passes the keyword screen. Never null."""
    description = lower("work_description")
    matches_pattern = any_of(
        description.rlike(_PATTERN_FLAGS + pattern)
        for pattern in rules.candidate_patterns
    )
    suggests_adu = contains_any(description, rules.candidate_terms) | matches_pattern
    return (
        col("work_description").isNotNull()
        & suggests_adu
        & ~contains_any(description, rules.candidate_exclusions)
    )


def find_adu_permits(
    eligible_df: DataFrame, descriptions_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct ``permit_id`` of every ADU."""
    flags_df = _aggregate_permit_flags(
        eligible_df, descriptions_df, rules, screen=rules.require_keyword_screen
    )
    for requirement in _build_adu_requirements(rules).values():
        flags_df = flags_df.where(requirement)
    return flags_df.select("permit_id")


def tag_adus(
    eligible_df: DataFrame, descriptions_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``is_adu`` to every eligible row, preserving the row count. Rows with the same id get the same tag."""
    adus_df = find_adu_permits(eligible_df, descriptions_df, rules).withColumn(
        "is_adu", lit(True)
    )
    return join_lookup(eligible_df, adus_df, "permit_id", "left").withColumn(
        "is_adu", isnotnull("is_adu")
    )


def get_adu_descriptions(
    eligible_df: DataFrame, descriptions_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per ADU permit with its first qualifying description, by ``shard`` and ``row_no``."""
    valid_df = descriptions_df.where(_has_description() & _has_no_exclusions(rules))
    deduplicated_df = first_per_key(valid_df, "permit_id", ["shard", "row_no"])
    return deduplicated_df.join(
        find_adu_permits(eligible_df, descriptions_df, rules), "permit_id", "left_semi"
    )


def audit_tags(
    eligible_df: DataFrame, descriptions_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count eligible rows by ``is_candidate`` and ``verdict`` (the first failed requirement, or "adu")."""
    failure_reasons = (
        when(~requirement.eqNullSafe(True), name)
        for name, requirement in _build_adu_requirements(rules).items()
    )
    unpivoted_counts = expr(
        "stack(2, true, candidate_rows, false, other_rows) AS (is_candidate, rows)"
    )
    return (
        _aggregate_permit_flags(eligible_df, descriptions_df, rules, screen=True)
        .select(
            coalesce(*failure_reasons, lit("adu")).alias("verdict"), unpivoted_counts
        )
        .where(col("rows") > 0)
        .groupBy("is_candidate", "verdict")
        .agg(F.sum("rows").alias("permit_rows"))
    )


def _has_description() -> Column:
    return has_text(col("full_description"))


def _has_no_exclusions(rules: Rules) -> Column:
    return ~contains_any(lower("full_description"), rules.description_exclusions)


def _aggregate_permit_flags(
    eligible_df: DataFrame, descriptions_df: DataFrame, rules: Rules, screen: bool
) -> DataFrame:
    """Aggregate flags from both tables by permit id. Only the flags are shuffled, not the description text."""
    description_flags_df = descriptions_df.where(_has_description()).select(
        "permit_id", _has_no_exclusions(rules).alias("is_clean")
    )
    permit_flags_df = eligible_df.select(
        "permit_id",
        (col("issue_date") > lit(rules.adu_issued_after)).alias("is_recent"),
        (is_candidate(rules) if screen else lit(False)).alias("is_candidate"),
    )
    return (
        description_flags_df.unionByName(permit_flags_df, allowMissingColumns=True)
        .groupBy("permit_id")
        .agg(
            expr("bool_or(is_clean) AS is_clean"),
            expr("bool_or(is_recent) AS is_recent"),
            expr("count_if(is_candidate) AS candidate_rows"),
            expr("count_if(NOT is_candidate) AS other_rows"),
        )
    )


def _build_adu_requirements(rules: Rules) -> dict[str, Column]:
    """Return the conditions an ADU's flags must satisfy, keyed by failure verdict in order of precedence."""
    requirements = {
        "no_description": isnotnull("permit_id") & isnotnull("is_clean"),
        "issue_date": col("is_recent"),
        "permit_code": has_adu_code(col("permit_id"), rules),
        "excluded_term": col("is_clean"),
    }
    if rules.require_keyword_screen:
        requirements["keyword_screen"] = col("candidate_rows") > 0
    return requirements
