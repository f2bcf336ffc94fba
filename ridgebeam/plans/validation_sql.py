"""The input validation report in DuckDB SQL, one statement per rule."""

from ridgebeam.contractors.profiles import COUNT_COLUMNS
from ridgebeam.plans.contractors_sql import project_count_sql
from ridgebeam.plans.permits_sql import date_sql


def _count_invalid_dates_sql(*columns: str) -> str:
    return f"count(*) FILTER ({' OR '.join(f'{name} IS NOT NULL AND {date_sql(name)} IS NULL' for name in columns)})"


def _count_unknown_permits_sql(permit_id: str) -> str:
    known_ids_sql = "SELECT permit_id FROM permits WHERE permit_id IS NOT NULL"
    return f"count({permit_id}) FILTER ({permit_id} NOT IN ({known_ids_sql}))"


_HAS_INVALID_COUNT = " OR ".join(
    f"{name} IS NOT NULL AND {project_count_sql(name)} IS NULL"
    for name in COUNT_COLUMNS
)

INPUT_VALIDATION_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS checked_rows, {failed_sql} AS failed_rows "
    f"FROM {table}"
    for table, rule, failed_sql in (
        ("permits", "missing_id", "count(*) - count(permit_id)"),
        ("permits", "repeated_id", "count(permit_id) - count(DISTINCT permit_id)"),
        ("permits", "bad_date", _count_invalid_dates_sql("issue_date", "status_date")),
        ("inspections", "missing_id", "count(*) - count(permit)"),
        ("inspections", "bad_date", _count_invalid_dates_sql("inspection_date")),
        (
            "inspections",
            "unknown_permit",
            _count_unknown_permits_sql("replace(permit, ' ', '-')"),
        ),
        ("inspection_requests", "bad_date", _count_invalid_dates_sql("request_date")),
        (
            "inspection_requests",
            "unknown_permit",
            _count_unknown_permits_sql("permit_id"),
        ),
        (
            "full_descriptions",
            "repeated_id",
            "count(permit_id) - count(DISTINCT permit_id)",
        ),
        (
            "full_descriptions",
            "unknown_permit",
            _count_unknown_permits_sql("permit_id"),
        ),
        (
            "full_descriptions",
            "missing_text",
            "count(*) - count(nullif(full_description, ''))",
        ),
        ("profiles", "missing_id", "count(*) - count(license_no)"),
        ("profiles", "bad_count", f"count(*) FILTER ({_HAS_INVALID_COUNT})"),
        ("license_registry", "missing_id", "count(*) - count(license_no)"),
        (
            "license_registry",
            "repeated_id",
            "count(license_no) - count(DISTINCT license_no)",
        ),
    )
)
