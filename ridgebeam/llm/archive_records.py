"""Record-level parsing of ARC (versions 1 and 2) and WARC 1.1 files, and serialization to WARC."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# Version 1 header: URL, IP address, date, content type, length. Version 2 adds result code, checksum,
# location, offset and file name before the length. URLs from legacy crawlers may contain spaces.
_ARC_START = rb"(?P<url>.+?) (?P<ip>\S++) (?P<date>\d{14}) (?P<type>\S++) "
_ARC_HEADERS = {
    1: re.compile(_ARC_START + rb"(?P<length>\d{1,15})\r?\n"),
    2: re.compile(_ARC_START + rb"\S++ \S++ \S++ \d++ \S++ (?P<length>\d{1,15})\r?\n"),
}
_END_OF_HTTP_HEADERS = re.compile(rb"\n\r?\n")
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_READ_CHUNK_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or truncated."""


class ArcRecord(NamedTuple):
    """A single ARC record. Record 0 contains the file's metadata."""

    number: int
    version: int
    url: str
    ip_address: str
    date: datetime
    content_type: str
    block: bytes
    is_truncated: bool

    @property
    def record_type(self) -> str:
        """The equivalent WARC record type."""
        if self.url.startswith("filedesc:"):
            return "warcinfo"
        return "response" if self.block.startswith(b"HTTP/") else "resource"


class ArcReader:
    """Iterate over the records of an ARC stream. Invalid header lines are skipped and counted in ``skipped_bytes``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        versions, record_number = list(_ARC_HEADERS), 0
        for line in self._stream:
            candidates = (
                (version, _ARC_HEADERS[version].fullmatch(line)) for version in versions
            )
            version, header = next(
                (candidate for candidate in candidates if candidate[1]), (None, None)
            )
            if not header or not (date := _parse_date(header["date"])):
                self.skipped_bytes += len(line) if line.strip() else 0
                continue
            length = int(header["length"])
            block = _read_up_to(self._stream, length)
            url, ip_address, content_type = (
                quote(header[name], _URL_SAFE_CHARS) for name in ("url", "ip", "type")
            )
            yield ArcRecord(
                record_number,
                version,
                url,
                ip_address,
                date,
                content_type,
                block,
                len(block) < length,
            )
            # The first header uses the format of the version declared in its block; later headers must match it.
            versions, record_number = [version], record_number + 1


def read_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {line[:40]!r}")
        fields = {}
        while field := stream.readline().decode(errors="replace").strip():
            name, _, value = field.partition(":")
            fields[name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(
            block := _read_up_to(stream, int(length))
        ) < int(length):
            raise CorruptArchiveError(
                f"the record {fields.get('warc-record-id')} is cut off"
            )
        yield fields, block


def to_warc(archive: str, record: ArcRecord, original: dict | None = None) -> bytes:
    """Serialize an ARC record to WARC, as a revisit of ``original`` (``record_id``, ``url``, ``date``) if given."""
    http_headers, payload = split_http(record.block)
    record_type, block = (
        ("revisit", http_headers) if original else (record.record_type, record.block)
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id(archive, record),
        "WARC-Date": _format_date(record.date),
    }
    if record_type != "warcinfo":
        fields |= {
            "WARC-Target-URI": record.url,
            "WARC-Payload-Digest": digest(payload),
        }
        if record.ip_address.strip("0.-"):
            fields["WARC-IP-Address"] = record.ip_address
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": _format_date(original["date"]),
        }
    if record.is_truncated:
        fields["WARC-Truncated"] = "unspecified"
    content_type = (
        "application/http;msgtype=response" if http_headers else record.content_type
    )
    fields |= {
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def record_id(archive: str, record: ArcRecord) -> str:
    """Build a deterministic record ID from the archive name and the record's metadata."""
    return f"<{uuid5(NAMESPACE_URL, f'{archive} {record.number} {record.date} {record.url}').urn}>"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Non-HTTP blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _END_OF_HTTP_HEADERS.search(block)
    headers_end = blank_line.end() if blank_line else len(block)
    return block[:headers_end], block[headers_end:]


def digest(data: bytes) -> str:
    """Return the SHA-256 digest in the ``algorithm:value`` format used by WARC headers."""
    return f"sha256:{sha256(data).hexdigest()}"


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length field cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_date(digits: bytes) -> datetime | None:
    try:
        return datetime.fromisoformat(f"{digits[:8].decode()}T{digits[8:].decode()}Z")
    except ValueError:
        return None


def _format_date(date: datetime) -> str:
    return date.astimezone(UTC).isoformat().replace("+00:00", "Z")
