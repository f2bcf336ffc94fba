"""Parallel reader for CSV files with multiline quoted values.

Spark reads such a file in one task, because a task that starts mid-file cannot tell whether it is
inside quotes. Here each task guesses its initial quote state, parses complete records with Python's
``csv.reader``, and records its split's final quote state for both possible initial states. These
transitions determine every split's actual initial state, and splits that were guessed wrong are
reparsed. Only the two record fragments at a split's boundaries are shuffled. All files use this code
path regardless of size.
"""

import csv
import io
import re
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from threading import Lock
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import broadcast, col, count_if, isnotnull, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ridgebeam.operators.overlap import run_concurrently
from ridgebeam.sources.folders import hadoop_path, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A longer record is treated as an unclosed quote, which would pull the rest of the file into one task.
LONGEST_RECORD = 1 << 26
# A wrong guess can make the rest of a split look like one record, so speculative parsing aborts much sooner.
_LONGEST_GUESSED_RECORD = 1 << 20

# A quote opens a value only at the start of a field. Anywhere else it is a literal character.
_QUOTES = r'(?<=[^,\r\n])"|"(?:[^"]++|"")*+"'
_BALANCED = re.compile(rf'(?:[^"]++|{_QUOTES})*+')
_RECORD = re.compile(rf'(?:[^"\r\n]++|{_QUOTES})*+[\r\n]')
_RECORDS = re.compile(f"(?:{_RECORD.pattern})*+")
# A chunk most likely starts inside quotes if its first unescaped quote ends a field and does not start one.
_FIRST_QUOTE_CLOSES = re.compile(r'(?:[^"]++|"")*+(?<![,\r\n])"(?![^,\r\n])')

_FIELDS = pa.list_(pa.string())
# A split's guessed initial quote state (null if aborted), and whether it ends inside quotes from each initial state.
_QUOTE_STATE_FIELDS = {"guess": "bool", "from_outside": "bool", "from_inside": "bool"}
# Each row holds a complete record's fields, a fragment's text and position in the file, or a split's quote states.
_PARSED_SCHEMA = pa.schema(
    {
        "file": "int64",
        "split": "int64",
        "fields": _FIELDS,
        "end": "int64",
        "text": "string",
    }
    | _QUOTE_STATE_FIELDS
)
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPLIT_CONFIG_LOCK = Lock()
_PEEKED_BYTES, _PEEKS_AT_ONCE = 4096, 32


class RecordTooLong(ValueError):
    """Raised when a CSV record exceeds the maximum length a task may buffer."""


def file_key() -> Column:
    """Return the ``file`` column, a hash of the path that identifies each source file."""
    return xxhash64("_metadata.file_path").alias("file")


def read_records(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the file headers and the data records (without blank lines), both as ``file`` and ``fields``.

    Records may end in LF, CRLF or CR, and line breaks inside quotes are preserved.
    """
    scan, separator = _scan(spark, paths)
    parsed = _parse_files(scan, separator)
    # A line-based scan strips each file's trailing line feed, which is part of the value if a quote is unclosed.
    trailing_newline = "\n" if separator == "\n" else ""
    merged = materialize(
        _merge_record_fragments(
            parsed.where(isnotnull("end")).select("file", "end", "text"),
            trailing_newline,
        )
    )
    boundary_records = merged.where("number > 0 AND size(fields) > 0").drop("number")
    complete_records = parsed.where(isnotnull("fields")).select(
        boundary_records.columns
    )
    return merged.where("number = 0").drop("number"), complete_records.union(
        boundary_records
    )


def _scan(spark: SparkSession, paths: Sequence[str]) -> tuple[DataFrame, str]:
    """Read the files as text, and return the DataFrame and the row separator used.

    Splitting on line feeds produces far fewer rows, but splitting on commas works with any line ending.
    """
    lines = spark.read.text(list(paths), lineSep="\n")
    line_feed_checks = [
        partial(_has_line_feeds, spark, unquote(uri)) for uri in lines.inputFiles()
    ]
    if all(run_concurrently(spark, line_feed_checks, _PEEKS_AT_ONCE)):
        return lines, "\n"
    return spark.read.text(list(paths), lineSep=","), ","


def _has_line_feeds(spark: SparkSession, path: str) -> bool:
    """Return whether the file is uncompressed and uses LF or CRLF for its last line and most lines near each end."""
    if not path.endswith(".csv"):
        return False
    file_system, location = hadoop_path(spark, path)
    size = file_system.getFileStatus(location).getLen()
    if not size:
        return True
    with closing(file_system.open(location)) as stream:
        head = stream.readNBytes(_PEEKED_BYTES)
        stream.seek(max(size - _PEEKED_BYTES, 0))
        tail = stream.readNBytes(_PEEKED_BYTES)
    return tail.endswith(b"\n") and all(
        2 * sample.count(b"\n") > sample.count(b"\r") for sample in (head, tail)
    )


def _parse_files(scan: DataFrame, separator: str) -> DataFrame:
    """Parse every split into complete records and boundary fragments, rescanning only after a failed guess."""
    spark = scan.sparkSession
    pieces = scan.select(
        file_key(),
        col("_metadata.file_block_start").alias("split"),
        col("value").cast("binary"),
    )
    # Limit Arrow batches by byte size so task memory does not grow with line length.
    with _pin_file_splits(spark), _override_setting(
        spark, _BATCH_BYTES_SETTING, "256k"
    ):
        parsed = _store_splits(pieces, separator, _parse_split_speculatively)
        quote_states = (
            parsed.where(isnotnull("from_outside"))
            .select("file", "split", *_QUOTE_STATE_FIELDS)
            .collect()
        )
        state_changes = _find_quote_state_changes(quote_states)

        def starts_in_quotes(file: int, split: int) -> bool:
            return bool(bisect_left(state_changes.get(file, []), split) % 2)

        def reparse_split(
            file: int, split: int, texts: Iterator[str]
        ) -> Iterator[pa.RecordBatch]:
            return _parse_split(
                file, split, texts, starts_in_quotes(file, split), LONGEST_RECORD
            )

        retry_keys = [
            (file, split)
            for file, split, guess, *_ in quote_states
            if guess != starts_in_quotes(file, split)
        ]
        if retry_keys:
            retry_splits = broadcast(
                spark.createDataFrame(retry_keys, "file long, split long")
            )
            reparsed = _store_splits(
                pieces.join(retry_splits, retry_splits.columns, "left_semi"),
                separator,
                reparse_split,
            )
            parsed = parsed.join(
                retry_splits, retry_splits.columns, "left_anti"
            ).unionByName(reparsed)
    return parsed


def _store_splits(
    pieces: DataFrame, separator: str, parse: Callable[..., Iterator[pa.RecordBatch]]
) -> DataFrame:
    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, split), texts in _group_texts_by_split(batches, separator):
            yield from parse(file, split, texts)

    # Use zstd because this is a full copy of the text, which is much larger with the default codec.
    return materialize(
        pieces.mapInArrow(parse_splits, from_arrow_schema(_PARSED_SCHEMA)),
        compression="zstd",
    )


@contextmanager
def _pin_file_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file split boundaries stable across passes.

    Spark sizes splits by the current core count, which changes as executors are added or removed.
    """
    with _SPLIT_CONFIG_LOCK:
        min_partitions = (
            spark.conf.get(_MIN_PARTITIONS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
        with _override_setting(spark, _MIN_PARTITIONS_SETTING, min_partitions):
            yield


@contextmanager
def _override_setting(
    spark: SparkSession, name: str, value: int | str
) -> Iterator[None]:
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


def _find_quote_state_changes(quote_states: list[Row]) -> dict[int, list[int]]:
    """Return, per file, the splits whose final quote state differs from their initial state."""
    state_changes: dict[int, list[int]] = {}
    for file, split, _, *ends_in_quotes in sorted(quote_states):
        starts_in_quotes = len(state_changes.get(file, [])) % 2
        if ends_in_quotes[starts_in_quotes] != starts_in_quotes:
            state_changes.setdefault(file, []).append(split)
    return state_changes


def _group_texts_by_split(
    batches: Iterator[pa.RecordBatch], separator: str
) -> Iterator[tuple[tuple[int, int], Iterator[str]]]:
    """Group text chunks by file and split. Each chunk includes its preceding separator, unless it starts the file."""

    def iter_chunks() -> Iterator[tuple[tuple[int, int], str]]:
        previous_key = None
        for batch in batches:
            files = batch["file"].to_numpy()
            splits = batch["split"].to_numpy()
            boundaries = (
                np.flatnonzero((files[1:] != files[:-1]) | (splits[1:] != splits[:-1]))
                + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                key = files.item(start), splits.item(start)
                pieces = pa.ListArray.from_arrays([start, stop], batch["value"])
                text = pc.binary_join(pieces, separator.encode())[0].as_py()
                yield key, separator * (
                    key == previous_key or key[1] > 0
                ) + text.decode(errors="replace")
                previous_key = key

    return (
        (key, map(itemgetter(1), chunks))
        for key, chunks in groupby(iter_chunks(), itemgetter(0))
    )


def _parse_split_speculatively(
    file: int, split: int, texts: Iterator[str]
) -> Iterator[pa.RecordBatch]:
    """Parse a split from its most likely initial quote state, then yield its quote state row."""
    first_chunk, states = next(texts), [False, True]
    guess = split > 0 and bool(_FIRST_QUOTE_CLOSES.match(first_chunk))

    def track_quote_state(text: str) -> str:
        transitions = {
            in_quotes: not _BALANCED.fullmatch('"' * in_quotes + text)
            for in_quotes in set(states)
        }
        states[:] = [transitions[in_quotes] for in_quotes in states]
        return text

    try:
        max_length = min(LONGEST_RECORD, _LONGEST_GUESSED_RECORD)
        yield from _parse_split(
            file,
            split,
            map(track_quote_state, chain([first_chunk], texts)),
            guess,
            max_length,
        )
    except (RecordTooLong, csv.Error):
        guess = None
        for text in texts:
            track_quote_state(text)
    yield _build_record_batch(
        file,
        split,
        [None],
        guess=guess,
        from_outside=states[False],
        from_inside=states[True],
    )


def _parse_split(
    file: int, split: int, texts: Iterator[str], in_quotes: bool, max_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield a split's complete records, followed by its boundary fragments.

    The head fragment runs through the first record terminator, and the tail follows the last one.
    """
    remainder, head = "", None
    for text in texts:
        chunk = '"' * in_quotes + text
        last_record_end = _RECORDS.match(chunk).end()
        if last_record_end:
            start = in_quotes
            if head is None:
                start = _RECORD.match(chunk).end()
                head = remainder + chunk[in_quotes:start]
                remainder = ""
            yield _build_record_batch(
                file,
                split,
                list(filter(None, _rows(remainder + chunk[start:last_record_end]))),
            )
        remainder = _check_record_length(
            chunk[last_record_end:] if last_record_end else remainder + text, max_length
        )
        in_quotes = not _BALANCED.fullmatch(chunk, last_record_end)
    # Store the fragments together so readers can skip the preceding Parquet pages.
    if head is not None:
        yield _build_record_batch(file, split, [None], end=2 * split, text=head)
    yield _build_record_batch(file, split, [None], end=2 * split + 1, text=remainder)


def _merge_record_fragments(fragments: DataFrame, trailing_newline: str) -> DataFrame:
    """Reassemble boundary fragments into records, indexed within each file by ``number``."""
    # A fragment with an even ``end`` terminates a record, so counting the preceding ones gives the record number.
    preceding_rows = (
        Window.partitionBy("file")
        .orderBy("end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = fragments.repartition("file").withColumn(
        "number", count_if(col("end") % 2 == 0).over(preceding_rows)
    )

    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (file, number), record_fragments in groupby(
            rows, itemgetter("file", "number")
        ):
            text = ""
            for fragment in record_fragments:
                text = _check_record_length(text + fragment["text"], LONGEST_RECORD)
            fields = pa.array([next(_rows(text + trailing_newline), [])], _FIELDS)
            yield pa.record_batch(
                {"file": [file], "number": [number], "fields": fields}
            )

    sorted_fragments = numbered.sortWithinPartitions("file", "end")
    return sorted_fragments.mapInArrow(
        assemble_records, "file long, number long, fields array<string>"
    )


def _check_record_length(record: str, max_length: int) -> str:
    if len(record) > max_length:
        raise RecordTooLong(
            f"A CSV record is longer than {max_length} characters; is a quote left open?"
        )
    return record


def _rows(text: str) -> Iterator[list[str]]:
    csv.field_size_limit(LONGEST_RECORD)
    return csv.reader(io.StringIO(text, newline=""))


def _build_record_batch(
    file: int, split: int, fields: list, **constant_columns: int | str | None
) -> pa.RecordBatch:
    values = {"file": file, "split": split, **constant_columns}

    def build_column(name: str, dtype: pa.DataType) -> pa.Array:
        return (
            pa.array(fields, dtype)
            if name == "fields"
            else pa.repeat(pa.scalar(values.get(name), dtype), len(fields))
        )

    return pa.record_batch(
        [build_column(field.name, field.type) for field in _PARSED_SCHEMA],
        schema=_PARSED_SCHEMA,
    )
