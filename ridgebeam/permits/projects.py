"""Project duration and pace metrics. A *fact* is a permit row whose pace is non-null and within the outlier bounds."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    equal_null,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.functions.dates import days_between
from ridgebeam.operators.joins import join_lookup
from ridgebeam.permits import adu, inspections, scope

_PERMIT_COLUMNS = (
    "permit_id",
    "license_no",
    "permit_type",
    "issue_date",
    "status_date",
    "valuation",
)


class PermitRecords(NamedTuple):
    """Source tables for project metrics: raw permits, full descriptions and unified inspections."""

    permits: DataFrame
    descriptions: DataFrame
    inspections: DataFrame


class ProjectParts(NamedTuple):
    """Intermediate tables: eligible permit rows, ADU permit IDs and per-permit inspection summaries.

    Incremental jobs substitute a persisted or filtered table before computing metrics.
    """

    eligible: DataFrame
    adu_permits: DataFrame
    summary: DataFrame


def reduce_records(
    records: PermitRecords, rules: Rules = DEFAULT_RULES
) -> ProjectParts:
    """Filter or pre-aggregate each input to keep raw inspections and descriptions out of downstream joins."""
    eligible = scope.select_eligible(records.permits, rules)
    adu_permits = adu.find_adu_permits(eligible, records.descriptions, rules)
    return ProjectParts(
        eligible, adu_permits, inspections.summarize(records.inspections, rules)
    )


def measure_projects(parts: ProjectParts, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute metrics for eligible rows with enough approved inspections and a plausible duration.

    ``construction_time`` is the number of days from the first inspection, when work is known to have
    begun, to the final status. ``norm_construction_time`` (the pace) divides it by the number of
    approved inspections, a proxy for project size.
    """
    return _with_pace(parts, "inner").where(_is_measurable(rules))


def select_facts(parts: ProjectParts, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the measured projects with pace outliers removed."""
    return measure_projects(parts, rules).where(_is_inlier(rules))


def freshness_days(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the recency weight: signed days from the ADU or non-ADU origin date to the issue date."""
    origin = when(col("is_adu"), lit(rules.adu_weight_origin)).otherwise(
        lit(rules.non_adu_weight_origin)
    )
    return days_between(origin, col("issue_date"))


def with_freshness(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the recency weight, that weight normalized by its ``is_adu`` group's maximum, and the weighted pace.

    ``facts`` is scanned twice, so pass a materialized DataFrame.
    """
    weighted = facts.withColumn("freshness_days", freshness_days(rules))
    max_weights = weighted.groupBy("is_adu").agg(
        F.max("freshness_days").alias("_newest")
    )
    score = try_divide("freshness_days", "_newest")
    return weighted.join(broadcast(max_weights), "is_adu").select(
        *weighted.columns,
        score.alias("freshness_score"),
        (score * col("norm_construction_time")).alias("proj_final_score"),
    )


def compute_funnel(records: PermitRecords, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the permit rows and distinct contractors remaining after each filter stage, in a single pass."""
    stage_filters = {
        "inspected": col("insp_count") >= 1,
        "measured": _is_measurable(rules),
        "trimmed": _is_inlier(rules),
        "adu": col("is_adu"),
    }
    stages = dict(
        enumerate(("raw", "licensed_building", "eligible", *stage_filters), start=1)
    )
    stage_nos = {stage: stage_no for stage_no, stage in stages.items()}

    is_building = scope.is_licensed_building(rules)
    out_of_scope = records.permits.where(
        ~scope.is_eligible(rules).eqNullSafe(True)
    ).select(
        "license_no",
        when(is_building, stage_nos["licensed_building"])
        .otherwise(stage_nos["raw"])
        .alias("reached"),
    )
    exit_stages = (
        when(~cond.eqNullSafe(True), stage_nos[stage] - 1)
        for stage, cond in stage_filters.items()
    )
    in_scope = _with_pace(reduce_records(records, rules), "left").select(
        "license_no", coalesce(*exit_stages, lit(len(stages))).alias("reached")
    )
    counts_by_license = (
        out_of_scope.unionByName(in_scope)
        .groupBy("license_no")
        .agg(
            *(
                count_if(col("reached") >= stage_no).alias(stage)
                for stage_no, stage in stages.items()
            )
        )
    )
    stage_totals = (
        struct(
            lit(stage_no).cast("bigint").alias("stage_no"),
            lit(stage).alias("stage"),
            coalesce(F.sum(stage), lit(0)).alias("permit_rows"),
            count_if(scope.is_licensed() & (col(stage) > 0)).alias("contractors"),
        )
        for stage_no, stage in stages.items()
    )
    return counts_by_license.agg(array(*stage_totals).alias("stages")).select(
        inline("stages")
    )


def _with_pace(parts: ProjectParts, how: str) -> DataFrame:
    # Both lookup tables are unique on permit ID, so join them first and shuffle the permit rows only once.
    joined = parts.summary.join(
        parts.adu_permits.toDF("adu_id"), expr("permit_id = adu_id"), "left"
    )
    # Deriving the flag from both sides keeps the join outer and prevents ID filter pushdown to the inspection scan.
    permit_lookup = joined.withColumn("is_adu", equal_null("permit_id", "adu_id"))
    duration_days = days_between(col("first_inspection_date"), col("status_date"))
    return join_lookup(
        parts.eligible.select(*_PERMIT_COLUMNS), permit_lookup, "permit_id", how
    ).select(
        *_PERMIT_COLUMNS,
        "is_adu",
        "first_inspection_date",
        "insp_count",
        duration_days.alias("construction_time"),
        try_divide(duration_days, col("insp_count")).alias("norm_construction_time"),
    )


def _is_measurable(rules: Rules) -> Column:
    return (col("insp_count") >= rules.min_inspections) & col(
        "construction_time"
    ).between(*rules.construction_days)


def _is_inlier(rules: Rules) -> Column:
    return col("norm_construction_time").between(*rules.days_per_inspection)
