"""Test helpers for building small input directories and comparing results."""

import csv
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from ridgebeam.sources import schemas
from ridgebeam.sources.tables import create_small_table

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}
EXPORTED_TABLES = [
    "permits",
    "inspections",
    "inspection_requests",
    "full_descriptions",
    "profiles",
    "license_registry",
]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the table's declared schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table].schema)), path
    )


def write_tables(directory: Path, **rows_by_table: list[dict]) -> str:
    """Create an input directory with one Parquet file per table. Omitted tables are empty."""
    for name in TABLES:
        write_rows(directory / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(directory)


def write_exports(directory: Path, **rows_by_table: list[dict]) -> str:
    """Write tables as CSV with CRLF line endings and reversed column order to simulate an external export."""
    directory.mkdir(exist_ok=True)
    for name, rows in rows_by_table.items():
        table = TABLES[name]
        fields = (
            [*table.fields, schemas.ROW_NO][::-1]
            if table.shard_prefix
            else table.fields[::-1]
        )
        for shard in {row.get("shard") for row in rows}:
            file_name = (
                f"{table.shard_prefix}{shard}.csv"
                if table.shard_prefix
                else f"{name}.csv"
            )
            values = (
                [row.get(field.name) for field in fields]
                for row in rows
                if row.get("shard") == shard
            )
            with open(directory / file_name, "w", newline="", encoding="utf-8") as file:
                csv.writer(file).writerows(
                    [[field.header for field in fields], *values]
                )
    return str(directory)


def read_rows(directory: str, table: str) -> list[dict]:
    return pq.read_table(f"{directory}/{table}.parquet").to_pylist()


def read_csv_parts(directory: Path) -> list[dict]:
    """Read rows from CSV part files in file order, as an external consumer would."""
    rows = []
    for part in sorted(directory.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def make_permit(
    permit_id: str | None, license_no: int | None = 100, **overrides
) -> dict:
    """Build a permit row that is eligible by default."""
    return {
        "permit_id": permit_id,
        "license_no": license_no,
        "permit_type": "Bldg-New",
        "permit_sub_type": "1 or 2 Family Dwelling",
        "status": "Permit Finaled",
        "issue_date": "06/01/2018",
        "status_date": "12/01/2018",
        "work_description": "Kitchen remodel",
        "valuation": 1000.0,
    } | overrides


def make_project(
    permit_id: str,
    license_no: int,
    issue_date: str | None,
    duration_days: int,
    n_approved: int,
    text: str | None = None,
    **overrides,
) -> dict[str, list[dict]]:
    """Build rows for a completed project that took ``duration_days`` and passed ``n_approved`` inspections."""
    start_date = date(2019, 8, 1)
    end_date = (start_date + timedelta(duration_days)).isoformat()
    inspection = {
        "permit": permit_id.replace("-", " "),
        "inspection_date": str(start_date),
        "inspection_result": "Approved",
    }
    return {
        "permits": [
            make_permit(
                permit_id,
                license_no,
                issue_date=issue_date,
                status_date=end_date,
                **overrides,
            )
        ],
        "inspections": [inspection] * n_approved,
        "full_descriptions": (
            [{"permit_id": permit_id, "full_description": text, "shard": 0}]
            if text
            else []
        ),
    }


def merge_projects(*projects: dict[str, list[dict]]) -> dict[str, list[dict]]:
    return {
        table: [row for project in projects for row in project[table]]
        for table in projects[0]
    }


def make_page(page_id: int, url: str, html: str | None, minute: int = 0) -> dict:
    return {
        "page_id": page_id,
        "url": url,
        "html": html,
        "fetched_at": datetime(2021, 4, 1, 0, minute, tzinfo=UTC),
    }


def evaluate(spark: SparkSession, column_fn, texts: list[str | None]) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = create_small_table(
        spark, list(enumerate(texts)), "at int, text string"
    ).repartition(1)
    return [
        value for _, value in sorted(df.select("at", column_fn(col("text"))).collect())
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(directory: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the directory's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{directory}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        rows = cursor.fetchall()
    return pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )


def assert_matches_sql(df: DataFrame, directory: str, sql: str) -> None:
    expected = run_sql(directory, sql)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected.to_pylist())


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows (tuples, dicts or a DataFrame) match, ignoring row order and float rounding error."""
    actual = _to_sorted_tuples(actual)
    expected = _to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_sorted_tuples(rows: DataFrame | list) -> list[tuple]:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    tuples = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]

    def floats_last_sort_key(row: tuple) -> tuple:
        floats = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted(tuples, key=floats_last_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
