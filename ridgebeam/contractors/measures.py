"""Per-contractor measures, defined as named aggregate expressions over project facts.

Each measure is a conditional aggregate, so any combination needs one ``groupBy`` and no joins, and
partial aggregation reduces skewed contractor keys before the shuffle. A measure with no matching
facts is null, even if it is a count.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    dayofyear,
    expr,
    isnotnull,
    lit,
    when,
)

from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.functions.aggregates import weighted_mean
from ridgebeam.functions.dates import days_between
from ridgebeam.permits.projects import freshness_days

Measures = dict[str, Column]

YEARLY_MEASURES = ("proj_count", "performance", "avg_numb_insp")
_NORM_CONSTRUCTION_TIME = "norm_construction_time"


def aggregate_by_contractor(
    facts: DataFrame, measures: Measures, *extra_keys: str
) -> DataFrame:
    """Compute the given measures, grouped by ``license_no`` and any ``extra_keys``."""
    keys = ("license_no", *extra_keys)
    return facts.groupBy(*keys).agg(*measures.values()).toDF(*keys, *measures)


def get_type_count_columns(rules: Rules = DEFAULT_RULES) -> list[str]:
    """The count columns by permit type: ``Bldg-Alter/Repair`` gives ``bldg_alter_repair_count``."""
    return [
        re.sub(r"\W+", "_", permit_type.lower()) + "_count"
        for permit_type in rules.permit_types
    ]


def get_yearly_columns(measure: str, rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the column names for one of the :data:`YEARLY_MEASURES`, e.g. ``proj_count_2019``."""
    return [f"{measure}_{year}" for year in rules.years]


def issue_year(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the issue year, or null if it is not in ``rules.years``. By default, 1 January also maps to null."""
    year = F.year("issue_date")
    is_included = year.isin(*rules.years) & (
        lit(rules.include_jan_1) | (dayofyear("issue_date") > 1)
    )
    return when(is_included, year.cast("bigint"))


def adu_measures(rules: Rules = DEFAULT_RULES) -> Measures:
    """Return aggregates for the ADU builder flag, the ADU count and the label (recency-weighted ADU pace)."""
    is_adu = col("is_adu")
    return {
        "is_adu_builder": bool_or(is_adu),
        "adu_proj_count": _count_if(is_adu),
        "adu_performance_score": weighted_mean(
            _value_if(is_adu, _NORM_CONSTRUCTION_TIME), freshness_days(rules)
        ),
    }


def track_record_measures(rules: Rules = DEFAULT_RULES) -> Measures:
    """Return aggregates for the count, inspections, duration, pace and valuation of non-ADU projects."""
    is_non_adu = ~col("is_adu")
    return {
        "non_adu_proj_count": _count_if(is_non_adu),
        "non_adu_avg_insp": avg(_value_if(is_non_adu, "insp_count")),
        "avg_construction_time": avg(_value_if(is_non_adu, "construction_time")),
        "non_adu_avg_time_per_insp": avg(
            _value_if(is_non_adu, _NORM_CONSTRUCTION_TIME)
        ),
        "non_adu_avg_eval": avg(_value_if(is_non_adu, "nanvl(valuation, NULL)")),
        "w_avg_time_per_insp": weighted_mean(
            _value_if(is_non_adu, _NORM_CONSTRUCTION_TIME), freshness_days(rules)
        ),
    }


def portfolio_measures(condition: Column, rules: Rules = DEFAULT_RULES) -> Measures:
    """Return counts by permit type and days since the earliest issue date for facts matching ``condition``."""
    type_counts = {
        name: _count_if(condition & (col("permit_type") == permit_type))
        for name, permit_type in zip(
            get_type_count_columns(rules), rules.permit_types, strict=True
        )
    }
    return type_counts | {
        "experience": days_between(
            F.min(_value_if(condition, "issue_date")), lit(rules.experience_as_of)
        )
    }


def activity_measures(condition: Column) -> Measures:
    """Return the :data:`YEARLY_MEASURES` (count, mean pace, mean inspections) for facts matching ``condition``."""
    aggregates = (
        _count_if(condition),
        avg(_value_if(condition, _NORM_CONSTRUCTION_TIME)),
        avg(_value_if(condition, "insp_count")),
    )
    return dict(zip(YEARLY_MEASURES, aggregates, strict=True))


def yearly_measures(year_col: Column, rules: Rules = DEFAULT_RULES) -> Measures:
    """Return the activity measures in wide format, with one column per measure and year."""
    return {
        f"{name}_{year}": measure
        for year in rules.years
        for name, measure in activity_measures(year_col == year).items()
    }


def compute_adu_scores(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the ADU count and score for each contractor with at least one ADU project."""
    return aggregate_by_contractor(facts.where("is_adu"), adu_measures(rules)).drop(
        "is_adu_builder"
    )


def compute_track_records(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the track record measures for each contractor with at least one non-ADU project."""
    return aggregate_by_contractor(
        facts.where(~col("is_adu")), track_record_measures(rules)
    )


def compute_portfolios(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each contractor's ADU count, counts by permit type and experience."""
    portfolios = aggregate_by_contractor(
        facts, adu_measures(rules) | portfolio_measures(lit(True), rules)
    )
    return portfolios.drop("adu_performance_score").fillna(
        0, ["adu_proj_count", *get_type_count_columns(rules)]
    )


def compute_yearly_activity(
    facts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the activity measures in long format: one row per contractor and year with at least one fact."""
    facts_with_year = facts.withColumn("issue_year", issue_year(rules)).where(
        isnotnull("issue_year")
    )
    return aggregate_by_contractor(
        facts_with_year, activity_measures(lit(True)), "issue_year"
    )


def _value_if(condition: Column, value_expr: str) -> Column:
    return when(condition, expr(value_expr))


def _count_if(condition: Column) -> Column:
    return F.sum(when(condition, 1))
