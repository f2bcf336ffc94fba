"""Tests that convert synthetic ARC files to WARC and read them back."""

import gzip
from datetime import UTC, datetime
from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from ridgebeam.llm.archives import convert_to_warc, read_arc, read_warc
from tests.support import assert_same_rows, collect_rows

HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# This payload contains bytes that resemble both ARC and WARC record headers.
PAGE = (
    b"\xff\x00\r\n\r\nWARC/1.1\r\n\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 5\n"
    * 3
)


def make_record(
    version: int, url: str, block: bytes, date: str = "19961104142103"
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_records(version: int, *contents: tuple) -> list[bytes]:
    file_header = (
        "filedesc://old.arc",
        f"{version} 0 Made up\nURL IP-address and so on\n".encode(),
    )
    return [make_record(version, *content) for content in (file_header, *contents)]


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    arc_dir = tmp_path_factory.mktemp("old crawl%20")
    warc_dir = tmp_path_factory.mktemp("new") / "warc files"
    v1_records = make_arc_records(
        1,
        ("http://a.example/a b", HTTP_OK_HEADER + PAGE),
        ("http://a.example/short", HTTP_OK_HEADER + b"x" * 99),
        ("dns:a.example", PAGE),
    )
    v2_records = make_arc_records(
        2,
        ("http://b.example/empty", HTTP_OK_HEADER),
        ("http://b.example/short", HTTP_OK_HEADER + b"x" * 99),
        ("http://b.example/earliest", b"HTTP/1.0 200 OK\n\n" + PAGE, "19950101000000"),
        ("http://b.example/again", HTTP_OK_HEADER + PAGE),
        ("http://b.example/again", HTTP_OK_HEADER + PAGE),
        ("http://b.example/long", HTTP_OK_HEADER + PAGE * 100_000),
    )
    (arc_dir / "one.arc").write_bytes(b"".join(v1_records))
    (arc_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    (arc_dir / "notes.txt").write_text("not an archive")
    manifest = collect_rows(
        convert_to_warc(spark, str(arc_dir), str(warc_dir)).orderBy("archive")
    )
    return (
        arc_dir,
        warc_dir,
        manifest,
        collect_rows(read_warc(spark, str(warc_dir)).orderBy("archive", "number")),
    )


def test_converts_each_file_record_by_record(spark, crawl):
    arc_dir, warc_dir, manifest, records = crawl
    assert sorted(path.name for path in warc_dir.iterdir()) == [
        "one.warc",
        "two.warc.gz",
    ]
    assert [tuple(row.values())[2:] for row in manifest] == [
        (4, 1, 0, False),
        (7, 2, 0, False),
    ]
    arc_records = collect_rows(
        read_arc(spark, str(arc_dir)).orderBy("archive", "number")
    )
    assert [row["version"] for row in arc_records] == [1] * 4 + [2] * 7
    for name in ("record_id", "date", "http_headers"):
        assert [row[name] for row in records] == [row[name] for row in arc_records]
    assert len({row["record_id"] for row in records}) == 11
    assert records[1]["url"] == "http://a.example/a%20b"
    assert records[1]["date"] == datetime(1996, 11, 4, 14, 21, 3, tzinfo=UTC)


def test_deduplicates_large_payloads_keeping_earliest(crawl):
    records = crawl[-1]
    stored = [
        (row["record_type"], row["payload"])
        for row in records
        if row["record_type"] != "warcinfo"
    ]
    revisit = ("revisit", b"")
    short_response = ("response", b"x" * 99)
    assert stored[:3] == [revisit, short_response, ("resource", PAGE)]
    assert stored[3:] == [
        ("response", b""),
        short_response,
        ("response", PAGE),
        revisit,
        revisit,
        ("response", PAGE * 100_000),
    ]
    for row in (row for row in records if row["record_type"] == "revisit"):
        assert row["refers_to"] == records[7]["record_id"]
        assert (
            row["payload_digest"]
            == records[7]["payload_digest"]
            == f"sha256:{sha256(PAGE).hexdigest()}"
        )


def test_conversion_is_idempotent(spark, crawl):
    arc_dir, warc_dir, *_ = crawl
    before = {path: path.read_bytes() for path in warc_dir.iterdir()}
    convert_to_warc(spark, str(arc_dir), str(warc_dir))
    assert {path: path.read_bytes() for path in warc_dir.iterdir()} == before
    assert before[warc_dir / "one.warc"].startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:"
    )


def test_reports_corruption_and_preserves_valid_records(spark, tmp_path):
    # These files are deliberately corrupted.
    file_header, first, second = make_arc_records(
        1,
        ("http://a.example/1", HTTP_OK_HEADER + b"one"),
        ("http://a.example/2", HTTP_OK_HEADER + PAGE),
    )
    invalid_bytes = (
        b"no header\n"
        + make_record(1, "http://a.example/bad-date", b"", "19961399000000")[:-1]
    )
    files = {
        "noisy.arc": file_header + first + invalid_bytes + second,
        "short.arc": file_header + first + second[:-50],
        "torn.arc.gz": gzip.compress(file_header + first) + gzip.compress(second)[:15],
        "void.arc": b"\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    manifest = convert_to_warc(spark, str(tmp_path), str(tmp_path / "new")).drop(
        "archive", "warc"
    )
    assert_same_rows(
        manifest,
        [
            (3, 0, len(invalid_bytes), False),
            (3, 0, 0, True),
            (2, 0, 0, True),
            (0, 0, 0, False),
        ],
    )
    truncated = read_warc(spark, str(tmp_path / "new")).where("is_truncated")
    assert_same_rows(
        truncated.select("url", "payload"), [("http://a.example/2", PAGE[:-49])]
    )


def test_corrupt_warc_error_includes_file_name(spark, crawl, tmp_path):
    (tmp_path / "cut.warc").write_bytes((crawl[1] / "one.warc").read_bytes()[:-20])
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert convert_to_warc(spark, str(tmp_path), str(tmp_path / "new")).isEmpty()
    assert read_warc(spark, str(tmp_path / "new")).isEmpty()
