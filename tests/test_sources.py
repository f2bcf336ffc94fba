"""Tests for reading inputs: schema validation, header-based CSV parsing, and the load jobs."""

import csv
import gzip
import io
import random
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import input_file_name

from ridgebeam.plans import contractors, loads, permits
from ridgebeam.plans.contractors_sql import CONTRACTOR_FEATURES_SQL
from ridgebeam.sources import csv_records, folders, schemas
from ridgebeam.sources.csv_files import read_csv_table
from ridgebeam.sources.schemas import InputError
from ridgebeam.sources.tables import read_table, create_small_table
from tests import awkward
from tests.support import (
    EXPORTED_TABLES,
    TABLES,
    assert_matches_sql,
    assert_same_rows,
    read_csv_parts,
    session_settings,
    write_exports,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ARROW_MAX_RECORDS_PER_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
ARROW_MAX_BYTES_PER_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv export")
    write_exports(
        folder, **{name: awkward.generate_tables()[name] for name in EXPORTED_TABLES}
    )
    (folder / "details.csv").write_bytes((folder / "details2.csv").read_bytes())
    return str(folder)


@pytest.mark.parametrize("split_size", ["128m", "250"])
@pytest.mark.parametrize("name", EXPORTED_TABLES)
def test_csv_exports_round_trip(spark, export_dir, name, split_size):
    values = (
        [row.get(column) for column in TABLES[name].schema.names]
        for row in awkward.generate_tables()[name]
    )
    expected = [[None if value == "" else value for value in row] for row in values]
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: split_size}):
        assert_same_rows(read_table(spark, export_dir, TABLES[name]), expected)


def test_load_jobs_produce_valid_input_folder(spark, export_dir, awkward_dir, tmp_path):
    shard_load_jobs = (
        loads.load_inspection_files,
        loads.load_description_shards,
        loads.load_profile_shards,
    )
    for job in (*shard_load_jobs, loads.load_permits_csv, loads.load_permits_csv):
        job(spark, export_dir, str(tmp_path))
    assert ("issue_date", "date") in read_table(
        spark, str(tmp_path), schemas.PERMITS
    ).dtypes
    assert_matches_sql(
        contractors.contractor_features(spark, str(tmp_path)),
        awkward_dir,
        CONTRACTOR_FEATURES_SQL,
    )
    assert_same_rows(
        *(
            permits.inspection_feed_overlap(spark, folder)
            for folder in (str(tmp_path), export_dir)
        )
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "full_descriptions0.csv").write_bytes(
        "\ufeff,permit_ID,full_description\r\n0,a,first\r\n".encode()
    )
    (tmp_path / "full_descriptions1.csv").write_text(
        "full_description,Zone No.,x,X,permit_ID,\nsecond,1,2,3,b,5\n"
    )
    (tmp_path / "full_descriptions12.csv.gz").write_bytes(
        gzip.compress(b",permit_ID,full_description\n0,c,third\n")
    )
    (tmp_path / "full_descriptions3.csv").write_text("")
    (tmp_path / "full_descriptions_old4.csv").write_text("not,this,one\n")
    expected = [("a", "first", 0, 0), ("b", "second", 1, 5), ("c", "third", 12, 0)]
    for split_size in ("128m", "4"):
        with session_settings(spark, {MAX_PARTITION_BYTES_KEY: split_size}):
            assert_same_rows(
                read_csv_table(spark, str(tmp_path), schemas.FULL_DESCRIPTIONS),
                expected,
            )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {MAX_PARTITION_BYTES_KEY: "997", ARROW_MAX_RECORDS_PER_BATCH_KEY: "7"},
        {MAX_PARTITION_BYTES_KEY: "61"},
    ],
    ids=str,
)
def test_parsing_matches_csv_module_regardless_of_split_size(spark, tmp_path, settings):
    # Intentionally malformed: stray quotes, mixed line endings, ragged rows and an unterminated quote.
    rng = random.Random(3)
    tokens = ["a", "é", " ", "\\", ",", ",", '"', '"', '""', "\r", "\n", "\r\n"]
    malformed_rows = [
        '0,a,4" slab',
        '1,a 4","one\ntwo",6" x',
        '2,b,"one\r\ntwo"',
        "",
        "3",
        '4,"c"d,"e,\r""f"""',
    ]
    texts = []
    for newline in ("\n", "\r\n", "\r"):
        quoted_csv = io.StringIO()
        values = [
            (i, *("".join(rng.choices(tokens, k=size)) for size in (3, i**3)))
            for i in range(8)
        ]
        csv.writer(
            quoted_csv, lineterminator=newline, quoting=csv.QUOTE_NONNUMERIC
        ).writerows(values)
        bodies = (
            newline.join(malformed_rows),
            quoted_csv.getvalue(),
            "".join(rng.choices(tokens, k=500)) + ',"open',
        )
        texts += [f",permit_ID,full_description{newline}{body}" for body in bodies]

    expected = []
    for shard, text in enumerate(texts):
        (tmp_path / f"full_descriptions{shard}.csv").write_bytes(text.encode())
        _, *rows = (
            [*row, "", ""] for row in csv.reader(io.StringIO(text, newline="")) if row
        )
        expected += [
            (
                row[1] or None,
                row[2] or None,
                shard,
                int(row[0]) if row[0].isdigit() else None,
            )
            for row in rows
        ]
    with session_settings(spark, settings):
        assert_same_rows(
            read_csv_table(spark, str(tmp_path), schemas.FULL_DESCRIPTIONS), expected
        )


@pytest.mark.parametrize("end", ["\n", "\r"])
def test_large_file_is_split_across_tasks(spark, tmp_path, end):
    rows = [
        ",permit_ID,full_description",
        *(f'{i},a,"two,{end}lines"' for i in range(1000)),
    ]
    (tmp_path / "full_descriptions0.csv").write_bytes(end.join(rows).encode())
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "2000"}):
        _, records = csv_records.read_records(spark, [str(tmp_path)])
    rows_per_task = [
        row["count"] for row in records.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 1000
    assert max(rows_per_task) < 300


def test_unterminated_quote_raises_when_record_exceeds_max_length(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "LONGEST_RECORD", 1000)
    (tmp_path / "full_descriptions0.csv").write_text(
        ',permit_ID,full_description\n0,a,"open\n' + "1,b,c\n" * 500
    )
    for split_size in ("128m", "400"):
        with session_settings(
            spark, {MAX_PARTITION_BYTES_KEY: split_size}
        ), pytest.raises(PySparkException, match="left open"):
            read_csv_table(spark, str(tmp_path), schemas.FULL_DESCRIPTIONS)


def get_total_bytes_read(spark) -> int:
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def assert_records_match_csv_module(spark, path, text):
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    header, *rows = csv.reader(io.StringIO(text, newline=""))
    headers, records = csv_records.read_records(spark, [str(path)])
    assert [row.fields for row in headers.collect()] == [header]
    assert sorted(row.fields for row in records.collect()) == sorted(filter(None, rows))


def test_file_is_scanned_once_when_splits_start_inside_quotes(spark, tmp_path):
    description = "a line, and then another\n" * 40 + "the end"
    text = ",permit_ID,full_description\n" + f'0,a,"{description}"\n' * 6000
    (tmp_path / "full_descriptions0.csv").write_text(text)
    bytes_before = get_total_bytes_read(spark)
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "1m"}):
        df = read_csv_table(spark, str(tmp_path), schemas.FULL_DESCRIPTIONS)
    assert len(text) <= get_total_bytes_read(spark) - bytes_before < 1.5 * len(text)
    assert not any(name.endswith(".csv") for name in df.inputFiles())
    assert_same_rows(df.groupBy(*df.columns).count(), [("a", description, 0, 0, 6000)])


@pytest.mark.parametrize("longest_guess", [1000, 20])
def test_splits_are_reparsed_when_inferred_quote_state_is_wrong(
    spark, tmp_path, monkeypatch, longest_guess
):
    monkeypatch.setattr(csv_records, "_LONGEST_GUESSED_RECORD", longest_guess)
    # Adversarial input: inch marks that look like closing quotes, and a quoted field that looks like CSV records.
    rows = (
        ['1,slab 4",x'] * 20
        + ['2,"' + "not,a,record\n" * 30 + '",y', ",,", "", '3,"",']
        + ["4,plain,z"] * 20
    )
    with session_settings(
        spark, {MAX_PARTITION_BYTES_KEY: "100", ARROW_MAX_RECORDS_PER_BATCH_KEY: "3"}
    ):
        assert_records_match_csv_module(
            spark, tmp_path / "rows.csv", "\n".join(["id,text,more", *rows, *rows])
        )


@pytest.fixture
def scanned_rows(monkeypatch):
    """Record the row count of each CSV text scan."""
    counts = []
    store_splits = csv_records._store_splits

    def count_and_store_splits(fragments, *args):
        counts.append(fragments.count())
        return store_splits(fragments, *args)

    monkeypatch.setattr(csv_records, "_store_splits", count_and_store_splits)
    return counts


def test_permit_load_scans_by_line_and_preserves_duplicate_and_empty_rows(
    spark, tmp_path, scanned_rows
):
    text = ' a, "b"\r\nc\rd\n'
    row = {
        "permit_id": "1-2",
        "license_no": 5,
        "issue_date": "1/2/2019",
        "work_description": text,
    }
    input_dir = write_exports(
        tmp_path / "100% a+b", permits=[row, {"permit_id": ""}] * 50
    )
    loaded = loads.load_permits_csv(spark, input_dir)
    assert scanned_rows == [1 + 50 * 4]
    assert_same_rows(
        loaded,
        [("1-2", 5, None, None, None, date(2019, 1, 2), None, text, None), (None,) * 9]
        * 50,
    )
    assert spark.conf.get(ARROW_MAX_BYTES_PER_BATCH_KEY, None) is None


@pytest.mark.parametrize(
    "settings",
    [{}, {MAX_PARTITION_BYTES_KEY: "97", ARROW_MAX_RECORDS_PER_BATCH_KEY: "3"}],
    ids=str,
)
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_line_based_scan_preserves_line_breaks(
    spark, tmp_path, scanned_rows, end, settings
):
    # Intentionally malformed: stray quotes, blank lines, and an unterminated final quote.
    body = "".join(
        random.Random(5).choices(
            ["a", "é", ",", ",", '"', '""', "\r", end, end, end], k=600
        )
    )
    text = f'id,text{end}{body}x",{end}1,"open{end}{end}'
    with session_settings(spark, settings):
        assert_records_match_csv_module(spark, tmp_path / "rows.csv", text)
    assert scanned_rows[0] == text.count("\n")


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("rows.csv", "id,text\n" + "1,a\r" * 3000 + "2,b\n"),
        ("rows.csv", 'id,text\n1,a\n2,"open'),
        ("rows.csv.gz", 'id,text\n1,a\n2,"open\n'),
    ],
    ids=["mostly CR", "no last line feed", "compressed"],
)
def test_files_that_may_lack_line_feeds_are_split_on_commas(
    spark, tmp_path, scanned_rows, name, text
):
    # The files are synthetic and intentionally malformed.
    assert_records_match_csv_module(spark, tmp_path / name, text)
    assert scanned_rows == [text.count(",") + 1]


def test_long_lines_are_sent_to_python_in_small_batches(spark, tmp_path, monkeypatch):
    def emit_batch_length(text):
        return iter([[str(len(text))]])

    monkeypatch.setattr(csv_records, "_rows", emit_batch_length)
    (tmp_path / "rows.csv").write_text(("a," * 1000 + "\n") * 1000)
    _, records = csv_records.read_records(spark, [str(tmp_path)])
    assert max(int(row.fields[0]) for row in records.collect()) < 300_000


def test_inspection_load_keeps_duplicate_and_empty_rows_and_preserves_output_on_failure(
    spark, tmp_path
):
    input_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "tables")
    public_rows = [
        {
            "permit": "1 2",
            "inspection_date": "1/2/2019",
            "inspection_result": "Approved",
        },
        {},
    ] * 2
    write_exports(input_dir, inspections=public_rows)
    (input_dir / "inspection_requests1.csv").write_text(
        ",permit_ID,section,date,status,inspector,status\n" * 2
    )
    (input_dir / "inspection_requests2.csv").write_text(
        ",permit_ID,section,date,status,inspector\n"
    )
    day = date(2019, 1, 2)
    expected = [
        ("public", None, 4, 2, 2, 2, day, day),
        ("scraped", 1, 1, 0, 1, 0, None, None),
    ]
    assert_same_rows(
        loads.load_inspection_files(spark, str(input_dir), output_dir), expected
    )

    write_exports(input_dir, inspections=public_rows[:1])
    (input_dir / "inspection_requests3.csv").write_text(
        ",permit_ID,section,date,status\n"
    )
    with pytest.raises(
        InputError, match=r"inspection_requests3\.csv lacks .*'inspector'"
    ):
        loads.load_inspection_files(spark, str(input_dir), output_dir)
    assert read_table(spark, output_dir, schemas.INSPECTIONS).count() == 4


def test_inspection_load_report(spark, tmp_path):
    header = "Inspection Result,PERMIT,Inspection Date,Inspection Type\n"
    (tmp_path / "inspections.csv").write_text(
        f"{header}Approved,1 2 3,1/2/2019,Frame\n,,,\nApproved ,4,2020-05-06,\n"
    )
    shard_text = ",permit_ID,section,date,status,inspector\n0,1-2-3,Slab,soon,,\n"
    (tmp_path / "inspection_requests7.csv").write_text(shard_text)
    assert_same_rows(
        loads.load_inspection_files(spark, str(tmp_path)),
        [
            ("public", None, 3, 1, 1, 1, date(2019, 1, 2), date(2020, 5, 6)),
            ("scraped", 7, 1, 0, 1, 0, None, None),
        ],
    )


def test_registry_requires_only_key_column(spark, tmp_path):
    (tmp_path / "license_registry.csv").write_text(
        "county,LicenseNumber\nNorth,5\nSouth,5.0\nEast,\n"
    )
    registry = loads.load_license_registry(spark, str(tmp_path)).select(
        "license_no", "city", "county", "license_rows"
    )
    assert_same_rows(
        registry,
        [(5, None, "North", 2), (5, None, "South", 2), (None, None, "East", None)],
    )

    (tmp_path / "license_registry.csv").write_text("county,License\nNorth,5\n")
    with pytest.raises(
        InputError, match=r"license_registry\.csv lacks .*'LicenseNumber'"
    ):
        loads.load_license_registry(spark, str(tmp_path))


def test_listing_line_numbers_are_preserved_across_splits(spark, tmp_path):
    # The first lines are intentionally malformed.
    lines = [
        "name,bz_score,projects,link",
        "",
        "Long, Inc.,1,,x",
        '"Cut, In',
        '"A ""B"", C",-1,2 Decks & ,/a',
    ]
    lines += [f"n,{line_no},,/c" for line_no in range(6, 500)]
    (tmp_path / "listings.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "1000"}):
        loaded = loads.load_listings_csv(spark, str(tmp_path))
    expected = [
        (4, "Cut, In", None, None, None),
        (5, 'A "B", C', -1, "2 Decks & ", "/a"),
    ]
    assert_same_rows(
        loaded,
        expected + [(line_no, "n", line_no, None, "/c") for line_no in range(6, 500)],
    )


def test_parquet_tables_are_validated_against_declared_schema(spark, tmp_path):
    def write_and_read(**columns):
        pq.write_table(pa.table(columns), tmp_path / "listing_lines.parquet")
        return read_table(spark, str(tmp_path), schemas.LISTING_LINES)

    with pytest.raises(InputError, match="neither as Parquet nor as CSV"):
        read_table(spark, str(tmp_path), schemas.LISTING_LINES)
    with pytest.raises(InputError, match="lacks .*'line_text'"):
        write_and_read(line_no=[1])
    with pytest.raises(InputError, match="line_no is string, not bigint"):
        write_and_read(line_no=["1"], line_text=["a"])
    assert (
        write_and_read(
            extra=[0], line_text=["a"], line_no=pa.array([1], pa.int32())
        ).schema
        == schemas.LISTING_LINES.schema
    )


def test_csv_output_preserves_all_characters(spark, tmp_path):
    rows = list(enumerate(awkward.EDGE_CASE_TEXTS))
    folders.OutputFolder(spark, str(tmp_path)).save_csv(
        "texts", create_small_table(spark, rows, "at int, text string")
    )
    assert_same_rows(
        read_csv_parts(tmp_path / "texts.csv"),
        [(str(i), text or "") for i, text in rows],
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    files = folders.materialize(spark.range(3)).inputFiles()
    assert files and all(
        folders.get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        folders.get_shared_folder(
            SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "/x"})
        )
        == "/x"
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        folders.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_parsed_records_are_staged_with_zstd_compression(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(
        "id,text\n" + "".join(f"{i},row {i}\n" for i in range(100))
    )
    _, records = csv_records.read_records(spark, [str(tmp_path / "rows.csv")])
    assert sorted(row.fields for row in records.collect()) == sorted(
        [str(i), f"row {i}"] for i in range(100)
    )
    assert any(name.endswith(".zstd.parquet") for name in records.inputFiles())
