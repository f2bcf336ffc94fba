"""The contractor jobs under the default rules, in DuckDB SQL.

The feature table is stated as separate aggregates joined together, where the jobs make one pass.
"""

from ridgebeam.plans.permits_sql import PERMIT_FACTS_SQL

_YEARS = range(2020, 2012, -1)
_COUNT_TEXT_COLUMNS = (
    "home_additions",
    "new_constructions",
    "garage_constructions",
    "price_lt_5k",
    "price_5k_20k",
    "price_20k_50k",
    "price_50k_100k",
    "price_250k_500k",
)
_TYPE_COUNT_COLUMNS = (
    "bldg_new_count",
    "bldg_alter_repair_count",
    "bldg_addition_count",
)
_INPUT_COLUMNS = (
    *_TYPE_COUNT_COLUMNS,
    "avg_construction_time",
    *(
        f"{measure}_{year}"
        for measure in ("proj_count", "avg_numb_insp")
        for year in _YEARS
    ),
    "experience",
    "non_adu_proj_count",
    "non_adu_avg_insp",
    "w_avg_time_per_insp",
)
_WITH_FACTS = f"WITH facts AS MATERIALIZED ({PERMIT_FACTS_SQL})"
_IN_SCORING = "adu_proj_count < 2 AND non_adu_proj_count >= 2"


def project_count_sql(column: str) -> str:
    """SQL that reads a text such as ``9 projects``; null if it is unreadable."""
    bare = f"replace(replace({column}, ' projects', ''), ' project', '')"
    return (
        f"TRY_CAST(regexp_extract({bare}, '^ *([+-]?[0-9]{{1,18}}) *$', 1) AS BIGINT)"
    )


def _weighted_pace_sql(origin: str) -> str:
    weight = f"(issue_date - DATE '{origin}')"
    return f"sum({weight} * norm_construction_time) / nullif(sum({weight}), 0)"


_ADU_SCORES_SELECT_SQL = f"""
SELECT license_no, count(*) AS adu_proj_count, {_weighted_pace_sql("2017-01-01")} AS adu_performance_score
FROM facts WHERE is_adu GROUP BY license_no"""

_TRACK_RECORDS_SQL = f"""
SELECT license_no, count(*) AS non_adu_proj_count, avg(insp_count) AS non_adu_avg_insp,
       avg(construction_time) AS avg_construction_time, avg(norm_construction_time) AS non_adu_avg_time_per_insp,
       avg(valuation) FILTER (NOT isnan(valuation)) AS non_adu_avg_eval,
       {_weighted_pace_sql("2013-01-01")} AS w_avg_time_per_insp
FROM facts WHERE NOT is_adu GROUP BY license_no"""


def _portfolios_sql(counted: str) -> str:
    return f"""
    SELECT license_no, count(*) FILTER (permit_type = 'Bldg-New') AS bldg_new_count,
           count(*) FILTER (permit_type = 'Bldg-Alter/Repair') AS bldg_alter_repair_count,
           count(*) FILTER (permit_type = 'Bldg-Addition') AS bldg_addition_count,
           DATE '2020-07-01' - min(issue_date) AS experience
    FROM facts WHERE {counted} GROUP BY license_no"""


def _activity_sql(counted: str) -> str:
    return f"""
    SELECT license_no, year(issue_date) AS issue_year, count(*) AS proj_count,
           avg(norm_construction_time) AS performance, avg(insp_count) AS avg_numb_insp
    FROM facts
    WHERE {counted} AND issue_year BETWEEN 2013 AND 2020 AND issue_date > make_date(issue_year, 1, 1)
    GROUP BY ALL"""


def _project_features_sql(counted: str) -> str:
    by_year = ", ".join(
        f"max({measure}) FILTER (issue_year = {year}) AS {measure}_{year}"
        for measure in ("proj_count", "performance", "avg_numb_insp")
        for year in _YEARS
    )
    return f"""
    SELECT * FROM ({_TRACK_RECORDS_SQL})
    JOIN ({_portfolios_sql(counted)}) USING (license_no)
    LEFT JOIN ({_ADU_SCORES_SELECT_SQL}) USING (license_no)
    LEFT JOIN (SELECT license_no, {by_year} FROM ({_activity_sql(counted)}) GROUP BY license_no) USING (license_no)"""


def _model_inputs_sql(counted: str) -> str:
    return f"""{_WITH_FACTS}
    SELECT license_no, adu_proj_count >= 1 AS in_training, {_IN_SCORING} AS in_scoring,
           if(in_training, adu_performance_score, NULL) AS adu_performance_score,
           {", ".join(f"{name}::DOUBLE AS {name}" for name in _INPUT_COLUMNS)}
    FROM (SELECT coalesce(COLUMNS(*), 0) FROM ({_project_features_sql(counted)}))
    WHERE in_training OR in_scoring"""


ADU_SCORES_SQL = f"{_WITH_FACTS} {_ADU_SCORES_SELECT_SQL}"

ADU_BUILDER_SCORES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY round(adu_performance_score, 6) NULLS LAST, license_no) AS rank
FROM ({ADU_SCORES_SQL})"""

NON_ADU_TRACK_RECORD_SQL = f"{_WITH_FACTS} {_TRACK_RECORDS_SQL}"

YEARLY_ACTIVITY_SQL = f"{_WITH_FACTS} {_activity_sql('true')}"

CONTRACTOR_PORTFOLIO_SQL = f"""{_WITH_FACTS}
SELECT * FROM (SELECT license_no, bool_or(is_adu) AS is_adu_builder, count(*) FILTER (is_adu) AS adu_proj_count
               FROM facts GROUP BY license_no)
JOIN ({_portfolios_sql("true")}) USING (license_no)"""

FIRST_PROFILES_SQL = """
SELECT * FROM profiles QUALIFY row_number() OVER (PARTITION BY license_no ORDER BY shard, row_no) = 1"""

FIRST_PROFILE_NUMBERS_SQL = f"""
SELECT license_no, coalesce(numb_revs, 0) AS numb_revs, if(rate IS NULL OR isnan(rate), 0, rate) AS rate,
       {", ".join(f"coalesce({project_count_sql(name)}, 0) AS {name}" for name in _COUNT_TEXT_COLUMNS)}, shard, row_no
FROM ({FIRST_PROFILES_SQL})"""

PROFILE_COUNTS_SQL = (
    f"SELECT * EXCLUDE (shard, row_no) FROM ({FIRST_PROFILE_NUMBERS_SQL})"
)

_SPARSE_FEATURES_SQL = f"""
SELECT license_no, adu_proj_count IS NOT NULL AS is_adu_builder, adu_performance_score,
       {", ".join(f"nullif({name}, 0) AS {name}" for name in _TYPE_COUNT_COLUMNS)}, COLUMNS('_20[0-9][0-9]$'),
       numb_revs, rate, {", ".join(_COUNT_TEXT_COLUMNS)}, experience, non_adu_proj_count, non_adu_avg_insp,
       w_avg_time_per_insp, avg_construction_time, non_adu_avg_time_per_insp, adu_proj_count, non_adu_avg_eval
FROM ({_project_features_sql("true")}) LEFT JOIN ({PROFILE_COUNTS_SQL}) USING (license_no)"""

CONTRACTOR_FEATURES_SQL = f"""{_WITH_FACTS}
SELECT license_no, is_adu_builder, coalesce(COLUMNS(* EXCLUDE (license_no, is_adu_builder)), 0)
FROM ({_SPARSE_FEATURES_SQL})"""

BUILDER_PERMIT_DETAIL_SQL = f"""{_WITH_FACTS}
SELECT * FROM ({_SPARSE_FEATURES_SQL})
JOIN (SELECT * EXCLUDE (is_adu), issue_date - DATE '2017-01-01' AS freshness_days,
             freshness_days / nullif(max(freshness_days) OVER (), 0) AS freshness_score,
             freshness_score * norm_construction_time AS proj_final_score
      FROM facts WHERE is_adu) USING (license_no)"""

SCORING_COHORT_SQL = f"SELECT * FROM ({CONTRACTOR_FEATURES_SQL}) WHERE {_IN_SCORING}"

TRAINING_COHORT_EXPORT_SQL = f"""
SELECT * FROM ({CONTRACTOR_FEATURES_SQL}) LEFT JOIN license_registry USING (license_no) WHERE adu_proj_count >= 1"""

MODEL_INPUTS_SQL = _model_inputs_sql("true")

NON_ADU_MODEL_INPUTS_SQL = _model_inputs_sql("NOT is_adu")

COHORT_COVERAGE_SQL = f"""{_WITH_FACTS}
SELECT CASE WHEN non_adu_proj_count = 0 THEN 'adu_only'
            WHEN adu_proj_count >= 1 AND {_IN_SCORING} THEN 'both'
            WHEN adu_proj_count >= 1 THEN 'training_only'
            WHEN {_IN_SCORING} THEN 'scoring_only'
            ELSE 'neither' END AS cohort,
       count(*) AS contractors,
       count(*) FILTER (license_no IN (SELECT license_no FROM profiles)) AS with_profile,
       count(*) FILTER (license_no IN (SELECT license_no FROM ({PROFILE_COUNTS_SQL}) WHERE numb_revs > 0))
           AS with_reviews,
       count(*) FILTER (license_no IN (SELECT license_no FROM license_registry)) AS in_registry,
       count(*) FILTER (license_no IN (SELECT license_no FROM license_registry GROUP BY ALL HAVING count(*) > 1))
           AS repeated_in_registry
FROM (SELECT license_no, count(*) FILTER (is_adu) AS adu_proj_count,
             count(*) FILTER (NOT is_adu) AS non_adu_proj_count
      FROM facts GROUP BY license_no)
GROUP BY cohort"""
