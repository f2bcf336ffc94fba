"""Streaming sinks: append to Parquet or upsert into a keyed table.

Checkpoints are stored under ``_progress`` in the output folder, so a run on the same folder
resumes where the last one stopped. No watermark is set, so late data is never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ridgebeam.config import StreamSettings
from ridgebeam.sources.folders import OutputFolder
from ridgebeam.sources.keyed_table import KeyedTable

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def append_rows(
    df: DataFrame, output: OutputFolder, name: str, settings: StreamSettings
) -> DataFrame:
    """Append a stream to ``<name>.parquet`` with exactly-once semantics and return all stored rows."""
    path = output.path(f"{name}.parquet")
    _run_query(
        df.writeStream.format("parquet").option("path", path), output, name, settings
    )
    return output.spark.read.schema(df.schema).parquet(path)


def upsert_rows(
    agg_df: DataFrame,
    key: str,
    output: OutputFolder,
    name: str,
    settings: StreamSettings,
) -> DataFrame:
    """Upsert a streaming aggregate into the keyed table ``name`` and return the table.

    Each micro-batch contains the new totals for its changed keys, not increments, so replays are idempotent.
    """
    table = KeyedTable(output.spark, output.path(name), key, agg_df.schema)
    process_changes(agg_df, table.merge, output, name, settings)
    return table.read()


def process_changes(
    agg_df: DataFrame,
    handler: Callable[[DataFrame], object],
    output: OutputFolder,
    name: str,
    settings: StreamSettings,
) -> None:
    """Call ``handler`` with the changed rows of a streaming aggregate, at least once per micro-batch."""
    _run_query(
        agg_df.writeStream.outputMode("update").foreachBatch(lambda df, _: handler(df)),
        output,
        name,
        settings,
    )


def _run_query(
    writer: DataStreamWriter, output: OutputFolder, name: str, settings: StreamSettings
) -> None:
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", output.path(f"_progress/{name}")
    ).trigger(**trigger)
    # A query copies the session config on start, so the original value can be restored immediately.
    conf = output.spark.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS_SETTING)
    conf.set(
        _SHUFFLE_PARTITIONS_SETTING, settings.state_partitions or original_partitions
    )
    try:
        query = writer.start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()
