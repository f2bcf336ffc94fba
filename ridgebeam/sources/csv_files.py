"""Read CSV exports, resolving columns by header name.

Spark applies a declared schema by position, so it would silently misread a file with reordered
columns. This module takes column positions from each file's own header. A ``.csv`` path may be a file
or a folder of part files.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    lit,
    nullif,
    regexp_extract,
    struct,
)

from ridgebeam.functions.dates import parse_date
from ridgebeam.functions.text import parse_whole_number
from ridgebeam.sources.csv_records import file_key, read_records
from ridgebeam.sources.folders import list_visible_names
from ridgebeam.sources.schemas import (
    DATE,
    LONG,
    ROW_NO,
    SHARD,
    TEXT,
    Field,
    InputError,
    Table,
    require_columns,
)

LINE_ORDER = ("file_path", "file_block_start", "read_order")


def find_csv(spark: SparkSession, folder: str, table: Table) -> list[str]:
    """Return the table's CSV paths in ``folder``: ``<name>.csv``, or every numbered shard."""
    pattern = re.compile(_build_filename_pattern(table))
    return [
        f"{folder}/{name}"
        for name in list_visible_names(spark, folder)
        if pattern.fullmatch(name)
    ]


def read_csv_table(
    spark: SparkSession, folder: str, table: Table, pass_through: bool = False
) -> DataFrame:
    """Read a table's CSV files into its declared schema. Empty and unparseable values become null.

    Values may span lines, and a large file is still split across tasks unless it is gzipped. With
    ``pass_through``, only the table's first column is required, and undeclared columns are kept as strings.
    """
    paths = find_csv(spark, folder, table)
    if not paths:
        expected_name = (
            f"{table.shard_prefix}<N>.csv"
            if table.shard_prefix
            else f"{table.name}.csv"
        )
        raise InputError(f"{folder} holds no {expected_name}")
    headers, records = read_records(spark, paths)
    file_paths = spark.read.format("binaryFile").load(paths).select(file_key(), "path")
    file_shards = collect_list(struct("file", _extract_shard_number(table)))
    layouts = sorted(
        headers.join(file_paths, "file")
        .groupBy("fields")
        .agg(F.min("path"), file_shards)
        .collect()
    )

    fields = [*table.fields, ROW_NO] if table.shard_prefix else list(table.fields)
    required_headers = [
        field.header for field in (fields[:1] if pass_through else fields)
    ]
    for header, path, _ in layouts:
        require_columns(header, required_headers, path)
        if pass_through:
            known_names = {"", *table.schema.names, *(field.header for field in fields)}
            fields += [
                Field(name, TEXT)
                for name in dict.fromkeys(header)
                if name not in known_names
            ]

    positions_by_file = _get_column_positions(spark, layouts, fields)
    raw_values = (get("fields", col("positions")[i]) for i in range(len(fields)))
    columns = [
        _cast_field(value, field).alias(field.name)
        for value, field in zip(raw_values, fields, strict=True)
    ]
    if table.shard_prefix:
        columns.insert(len(table.fields), col(SHARD.name))
    return records.join(broadcast(positions_by_file), "file").select(*columns)


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read one row per line, with ``line_text`` (line feed removed) and the :data:`LINE_ORDER` columns."""
    return spark.read.text(list(paths), lineSep="\n").selectExpr(
        "value AS line_text",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS read_order",
    )


def _get_column_positions(
    spark: SparkSession, layouts: list[Row], fields: list[Field]
) -> DataFrame:
    """Return each file's shard and ``positions``: each field's first index in the header, or -1 if missing."""
    rows = []
    for header, _, file_shards in layouts:
        positions = [
            header.index(field.header) if field.header in header else -1
            for field in fields
        ]
        rows += [
            {"file": file, "positions": positions, SHARD.name: shard}
            for file, shard in file_shards
        ]
    schema = pa.schema(
        {"file": "int64", "positions": pa.list_(pa.int32()), SHARD.name: "int64"}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _build_filename_pattern(table: Table) -> str:
    stem = f"{table.shard_prefix}([0-9]+)" if table.shard_prefix else f"{table.name}()"
    return rf"{stem}\.csv(?:\.gz|\.bz2)?"


def _extract_shard_number(table: Table) -> Column:
    return regexp_extract(
        "path", rf".*/{_build_filename_pattern(table)}(?:/[^/]+)?\z", 1
    ).try_cast(LONG)


def _cast_field(raw_value: Column, field: Field) -> Column:
    if field.type == LONG:
        return parse_whole_number(raw_value)
    if field.type == DATE:
        return parse_date(raw_value)
    return nullif(raw_value, lit("")).try_cast(field.type)
