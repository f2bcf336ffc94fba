"""Permit eligibility filters: completed work on dwellings by licensed contractors."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.operators.date_lookup import parse_date_column

DATE_COLUMNS = ("issue_date", "status_date")


def is_licensed() -> Column:
    """Return whether the permit has a licensed contractor; owner-builders have license number 0."""
    return col("license_no") > 0


def is_licensed_building(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a licensed contractor did building work, as opposed to a trade such as plumbing."""
    return is_licensed() & col("permit_type").isin(*rules.permit_types)


def is_completed_dwelling(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the permit is for a dwelling and has a completed status."""
    return (col("permit_sub_type") == rules.permit_sub_type) & col("status").isin(
        *rules.completed_statuses
    )


def is_eligible(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a permit row passes all eligibility filters."""
    return is_licensed_building(rules) & is_completed_dwelling(rules)


def with_parsed_dates(permits: DataFrame) -> DataFrame:
    """Parse the date string columns as dates. Unparseable values become null."""
    return reduce(parse_date_column, DATE_COLUMNS, permits)


def select_eligible(permits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return eligible permit rows with parsed dates. Duplicate rows and null IDs are preserved."""
    return with_parsed_dates(permits.where(is_eligible(rules)))
