"""Batch and streaming readers that enforce the declared input table schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgebeam.sources.csv_files import find_csv, read_csv_table
from ridgebeam.sources.folders import exists, hadoop_path
from ridgebeam.sources.schemas import InputError, Table, require_columns

# Stored types that can be cast losslessly to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "double": ("float", "int"),
    "timestamp": ("timestamp_ntz",),
}


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``, falling back to the table's CSV files.

    Fails fast with an :class:`InputError` if a column is missing or has an incompatible type;
    Spark would otherwise read a missing Parquet column as nulls.
    """
    path = f"{folder}/{table.name}.parquet"
    if exists(spark, path):
        return conform_to_schema(spark.read.parquet(path), table.schema, path)
    if find_csv(spark, folder, table):
        return read_csv_table(spark, folder, table)
    raise InputError(
        f"{folder} holds the table {table.name} neither as Parquet nor as CSV"
    )


def append_to_table(rows: DataFrame, folder: str, table: Table) -> None:
    """Append ``rows`` as new part files to ``<name>.parquet`` in ``folder``."""
    file_system, location = hadoop_path(
        rows.sparkSession, path := f"{folder}/{table.name}.parquet"
    )
    if not file_system.isDirectory(location):
        raise InputError(
            f"{path} is no folder of part files to add to; load the table first"
        )
    rows.write.parquet(path, mode="append")


def stream_table(
    spark: SparkSession, folder: str, table: Table, max_files_per_trigger: int
) -> DataFrame:
    """Read the Parquet files arriving in the folder ``<name>.parquet`` as a stream.

    If files already exist, their schema is validated as in :func:`read_table`.
    """
    path = f"{folder}/{table.name}.parquet"
    if not exists(spark, path):
        raise InputError(f"There is no folder {path} for files to arrive in")
    try:
        schema = conform_to_schema(spark.read.parquet(path), table.schema, path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = table.schema
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # By default Spark skips files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def conform_to_schema(rows: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Validate ``rows`` against ``schema``, then select and cast the declared columns.

    Date columns declared as strings keep their date type if a load job has already parsed them.
    """
    actual_types = dict(rows.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    require_columns(actual_types, expected_types, source)
    expected_types |= {
        name: "date"
        for name in expected_types
        if name.endswith("_date") and actual_types[name] == "date"
    }
    type_mismatches = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in expected_types.items()
        if actual_types[name] not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
    ]
    if type_mismatches:
        raise InputError(
            f"{source} has columns of the wrong type: {'; '.join(type_mismatches)}"
        )
    return rows.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in expected_types.items()
        )
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a list of settings, whose size is known to the planner."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
