"""Data quality checks to run on new inputs before ranking contractors."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from ridgebeam.contractors.profiles import COUNT_COLUMNS
from ridgebeam.functions.dates import parse_date
from ridgebeam.functions.permit_ids import normalize_permit_id
from ridgebeam.functions.text import any_of, has_text, parse_project_count
from ridgebeam.permits.scope import DATE_COLUMNS
from ridgebeam.plans.inputs import Inputs
from ridgebeam.sources import schemas
from ridgebeam.sources.folders import OutputFolder

MISSING_ID = "missing_id"
REPEATED_ID = "repeated_id"
UNKNOWN_PERMIT = "unknown_permit"


def input_validation_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows that downstream jobs would drop, misparse or double-count, per input table and rule.

    Fails fast if a declared column is missing or has the wrong type. Writes
    ``input_validation_report.parquet``.
    """
    inputs = Inputs(spark, input_dir)
    known_permits = (
        inputs.read(schemas.PERMITS)
        .selectExpr("permit_id AS id", "true AS is_known")
        .distinct()
    )

    def validate(
        table: schemas.Table,
        id_col: Column,
        id_rules: Sequence[str],
        **row_rules: Column
    ) -> DataFrame:
        failures = _count_failures(
            inputs.read(table), id_col, id_rules, row_rules, known_permits
        )
        return failures.select(lit(table.name).alias("table_name"), "*")

    permit_id = col("permit_id")
    license_no = col("license_no")
    reports = [
        validate(
            schemas.PERMITS,
            permit_id,
            [MISSING_ID, REPEATED_ID],
            bad_date=_has_invalid_date(*DATE_COLUMNS),
        ),
        validate(
            schemas.INSPECTIONS,
            normalize_permit_id(col("permit")),
            [MISSING_ID, UNKNOWN_PERMIT],
            bad_date=_has_invalid_date("inspection_date"),
        ),
        validate(
            schemas.INSPECTION_REQUESTS,
            permit_id,
            [UNKNOWN_PERMIT],
            bad_date=_has_invalid_date("request_date"),
        ),
        validate(
            schemas.FULL_DESCRIPTIONS,
            permit_id,
            [REPEATED_ID, UNKNOWN_PERMIT],
            missing_text=~has_text(col("full_description")),
        ),
        validate(
            schemas.PROFILES, license_no, [MISSING_ID], bad_count=_has_invalid_count()
        ),
        validate(schemas.LICENSE_REGISTRY, license_no, [MISSING_ID, REPEATED_ID]),
    ]
    report = reduce(lambda acc, df: acc.union(df), reports)
    return OutputFolder(spark, output_dir).save_table("input_validation_report", report)


def _count_failures(
    df: DataFrame,
    id_col: Column,
    id_rules: Sequence[str],
    row_rules: dict[str, Column],
    known_permits: DataFrame,
) -> DataFrame:
    """Count failures for all rules in a single table scan. Pre-aggregates by ID so hot keys do not skew the join."""
    counts_by_id = df.groupBy(id_col.alias("id")).agg(
        count("*").alias("rows"),
        *(count_if(is_invalid).alias(rule) for rule, is_invalid in row_rules.items())
    )
    if UNKNOWN_PERMIT in id_rules:
        # Use a sort-merge join: both sides are already partitioned by ID, and IDs compress too well for
        # Spark to estimate their size reliably.
        counts_by_id = counts_by_id.join(known_permits.hint("merge"), "id", "left")
    has_id = col("id").isNotNull()
    row_count = col("rows")
    failure_counts = {
        MISSING_ID: when(~has_id, row_count),
        REPEATED_ID: when(has_id, row_count - 1),
        UNKNOWN_PERMIT: when(has_id & col("is_known").isNull(), row_count),
    } | {rule: col(rule) for rule in row_rules}
    results = (
        struct(
            lit(rule).alias("rule_name"),
            coalesce(F.sum(row_count), lit(0)).alias("checked_rows"),
            coalesce(F.sum(failure_counts[rule]), lit(0)).alias("failed_rows"),
        )
        for rule in (*id_rules, *row_rules)
    )
    return counts_by_id.agg(array(*results).alias("results")).select(inline("results"))


def _has_invalid_date(*names: str) -> Column:
    return any_of(
        col(name).isNotNull() & parse_date(col(name)).isNull() for name in names
    )


def _has_invalid_count() -> Column:
    return any_of(
        col(name).isNotNull() & parse_project_count(col(name)).isNull()
        for name in COUNT_COLUMNS
    )
