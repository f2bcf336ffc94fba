"""Convert legacy ARC crawls to WARC, and read both formats as DataFrames.

Tasks stream entire files one record at a time; crawlers typically cap files at a few hundred megabytes.
Directories can be on any file system accessible to both Spark and PyArrow: a shared mount, HDFS, S3 or GCS.
"""

import gzip
import io
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgebeam.llm.archive_records import (
    ArcReader,
    ArcRecord,
    CorruptArchiveError,
    digest,
    read_warc_records,
    record_id,
    split_http,
    to_warc,
)
from ridgebeam.llm.batches import SLICE_BYTES
from ridgebeam.operators.joins import join_lookup
from ridgebeam.sources.folders import hadoop_path, materialize

_RECORD_SCHEMA = (
    "archive string, number long, record_id string, record_type string, url string, date timestamp,"
    "is_truncated boolean, http_headers string, payload_bytes long, payload_digest string"
)
_MANIFEST_SCHEMA = "archive string, warc string, n_records long, n_revisits long, skipped_bytes long, is_cut_off boolean"
_GZIP_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)
_BATCH_RECORDS = 1000


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``.arc`` and ``.arc.gz`` files into one row per record, excluding payloads."""
    return _read_records(
        _list_files(spark, folder, "arc"),
        _iter_arc_rows,
        f"{_RECORD_SCHEMA}, version int",
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``.warc`` and ``.warc.gz`` files into one row per record. A corrupt file fails the job.

    Revisit records have an empty ``payload``, the original payload's digest, and the original's ID in ``refers_to``.
    """
    return _read_records(
        _list_files(spark, folder, "warc"),
        _iter_warc_rows,
        f"{_RECORD_SCHEMA}, refers_to string, payload binary",
    )


def convert_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 100,
    precedence: Sequence[Column | str] = ("date",),
) -> DataFrame:
    """Convert each ``x.arc`` to ``x.warc`` and ``x.arc.gz`` to ``x.warc.gz``, returning one manifest row per file.

    Complete HTTP responses with payloads of at least ``min_revisit_bytes`` are deduplicated across files.
    The first by ``precedence`` (over the columns of :func:`read_arc`, then by file and record number) keeps
    its payload, and its duplicates become revisit records. Only digests are shuffled; files are read twice.

    Unparseable text is skipped and counted, and truncated files are converted up to the point of truncation.
    Each file is written atomically and deterministically, so task retries and reruns are idempotent.
    Empty and very large payloads are copied like any other, and an empty folder returns no rows.
    """
    files, output_folder = _list_files(spark, arc_folder, "arc"), ensure_directory(
        spark, warc_folder
    )
    responses_df = _read_records(files, _iter_arc_rows, _RECORD_SCHEMA).where(
        "record_type = 'response' AND NOT is_truncated"
    )
    sort_key = struct(
        struct(*precedence), "archive", "number", "record_id", "url", "date"
    ).alias("place")
    candidates_df = materialize(
        responses_df.where(col("payload_bytes") >= min_revisit_bytes).select(
            "payload_digest", sort_key
        )
    )
    originals_df = candidates_df.groupBy("payload_digest").agg(
        F.min("place").alias("original"), count("*").alias("copies")
    )
    revisits = (
        join_lookup(candidates_df, originals_df.where("copies > 1"), "payload_digest")
        .where("place.record_id != original.record_id")
        .select(
            "place.archive",
            "place.number",
            "original.record_id",
            "original.url",
            "original.date",
        )
    )

    def convert_file(file_table: pa.Table, revisits_table: pa.Table) -> pa.Table:
        original_by_number = {row["number"]: row for row in revisits_table.to_pylist()}
        return pa.Table.from_pylist(
            [
                _convert_arc_file(
                    file_table["archive"][0].as_py(), output_folder, original_by_number
                )
            ]
        )

    # Repartition explicitly: the file list is so small that AQE would coalesce it into a single task.
    num_partitions = max(1, files.count())
    files, revisits = (
        df.repartition(num_partitions, "archive").groupBy("archive")
        for df in (files, revisits)
    )
    return materialize(
        files.cogroup(revisits).applyInArrow(convert_file, _MANIFEST_SCHEMA)
    )


def ensure_directory(spark: SparkSession, folder: str) -> str:
    """Create the directory if needed and return a fully qualified URI that tasks can write to."""
    file_system, location = hadoop_path(spark, folder)
    file_system.mkdirs(location)
    return file_system.makeQualified(location).toString()


@contextmanager
def record_writer(path: str) -> Iterator[Callable[[bytes], int]]:
    """Write records to a hidden temp file, then rename it to ``path``. A ``.gz`` gets one gzip member per record."""
    file_system, location = _resolve_filesystem(path)
    temp_path = f"{location.rpartition('/')[0]}/.unfinished-{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as file:
        yield lambda record: file.write(
            gzip.compress(record, 1, mtime=0) if path.endswith(".gz") else record
        )
    file_system.move(temp_path, location)


def _list_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", f"*.{{{extension},{extension}.gz}}"
    )
    return reader.load(folder).select(col("path").alias("archive"))


def _read_records(
    files_df: DataFrame, read_rows: Callable[[str], Iterator[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_files(path_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in path_batches
            for path in batch["archive"].to_pylist()
            for row in read_rows(path)
        ):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= SLICE_BYTES or len(rows) == _BATCH_RECORDS:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files_df.mapInArrow(read_files, schema)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    uri_prefix, location = re.fullmatch(r"([^/]+:(?://[^/]*)?)(/.*)", path).groups()
    return FileSystem.from_uri(uri_prefix.replace("s3a:", "s3:") + quote(location))


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    file_system, location = _resolve_filesystem(path)
    with io.BufferedReader(
        file_system.open_input_stream(location, compression=None), SLICE_BYTES
    ) as stream:
        yield gzip.open(stream) if path.endswith(".gz") else stream


def _iter_arc_records(path: str, stats: Counter) -> Iterator[ArcRecord]:
    with _open_archive(path) as stream:
        reader = ArcReader(stream)
        try:
            for record in reader:
                stats.update(records=1, cut_off=record.is_truncated)
                yield record
        except _GZIP_ERRORS:
            stats["cut_off"] += 1
        stats["skipped_bytes"] = reader.skipped_bytes


def _iter_arc_rows(path: str) -> Iterator[dict]:
    for record in _iter_arc_records(path, Counter()):
        http_headers, payload = split_http(record.block)
        yield {
            "archive": path,
            "number": record.number,
            "record_id": record_id(_basename(path), record),
            "record_type": record.record_type,
            "url": record.url,
            "date": record.date,
            "is_truncated": record.is_truncated,
            "http_headers": http_headers.decode("latin-1"),
            "payload_bytes": len(payload),
            "payload_digest": digest(payload),
            "version": record.version,
        }


def _iter_warc_rows(path: str) -> Iterator[dict]:
    try:
        with _open_archive(path) as stream:
            for record_number, (fields, block) in enumerate(read_warc_records(stream)):
                http_headers, payload = split_http(block)
                yield {
                    "archive": path,
                    "number": record_number,
                    "record_id": fields["warc-record-id"],
                    "record_type": fields["warc-type"],
                    "url": fields.get("warc-target-uri"),
                    "date": datetime.fromisoformat(fields["warc-date"]),
                    "is_truncated": "warc-truncated" in fields,
                    "http_headers": http_headers.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload_digest": fields.get("warc-payload-digest"),
                    "refers_to": fields.get("warc-refers-to"),
                    "payload": payload,
                }
    except (KeyError, ValueError, *_GZIP_ERRORS) as error:
        raise CorruptArchiveError(f"{path} is damaged: {error!r}") from error


def _convert_arc_file(
    path: str, output_folder: str, original_by_number: dict[int, dict]
) -> dict:
    warc_path = f"{output_folder}/{'.warc'.join(_basename(path).rsplit('.arc', 1))}"
    stats = Counter()
    with record_writer(warc_path) as write:
        for record in _iter_arc_records(path, stats):
            write(
                to_warc(_basename(path), record, original_by_number.get(record.number))
            )
    return {
        "archive": path,
        "warc": warc_path,
        "n_records": stats["records"],
        "n_revisits": len(original_by_number),
        "skipped_bytes": stats["skipped_bytes"],
        "is_cut_off": stats["cut_off"] > 0,
    }


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
