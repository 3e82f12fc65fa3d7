"""Convert legacy ARC archives (versions 1 and 2) to WARC.

An ARC record is a header line followed by the number of bytes it declares. The first record describes the file and
specifies the version, which determines the header fields. WARC also needs a record ID, a type, a date with a time zone
and digests. These are derived deterministically from the record and its location, so task retries write the same bytes.

Null and empty files yield no records, and payloads may be empty or of any size. Duplicate input files produce duplicate
records. Empty input produces an empty archive, and columns other than path and content are ignored.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    struct,
)

from aerolake.llm import warc
from aerolake.llm.batches import flat_map_rows
from aerolake.operators.joins import is_broadcastable
from aerolake.session import materialize_iteration

# Version 1: URL, IP address, date, content type, length. Old crawlers left spaces in URLs and content types.
# Version 2 adds result code, checksum, location, offset and file name before the length.
_HEADER_PREFIX = (
    rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}) (?P<mime>.*?)"
)
HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + rb" (?P<length>\d{1,10})\r?\n"),
    2: re.compile(
        _HEADER_PREFIX
        + rb" (?P<code>\d+|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ (?P<length>\d{1,10})\r?\n"
    ),
}

FILE_DESCRIPTION = "filedesc:"
UNKNOWN_VALUES = ("", "-", "0", "0.0.0.0", "no-type")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Below this payload size, a revisit record's extra headers cost more than deduplication saves.
MIN_REVISIT_BYTES = 100
MAX_BROADCAST_REVISITS = 100_000

INDEX_SCHEMA = (
    "path string, offset bigint, record_id string, record_type string, url string, date string, "
    "http_headers string, payload_bytes bigint, payload_digest string, problem string"
)


class ArcRecord(NamedTuple):
    """A valid ARC record. ``offset`` is in uncompressed bytes, and ``fields`` holds the known header values."""

    offset: int
    fields: dict[str, str]
    content: bytes

    @property
    def record_type(self) -> str:
        """The equivalent WARC record type."""
        url = self.fields["url"].lower()
        if url.startswith(FILE_DESCRIPTION):
            return "warcinfo"
        return (
            "response"
            if self.content.startswith(b"HTTP/") or url.startswith("dns:")
            else "resource"
        )

    @property
    def head_and_payload(self) -> tuple[bytes, bytes]:
        """The content split into HTTP headers (empty if absent) and payload."""
        return (
            warc.split_http(self.content)
            if self.content.startswith(b"HTTP/")
            else (b"", self.content)
        )


class CorruptSegment(NamedTuple):
    """A file segment that could not be parsed as a record."""

    offset: int
    problem: str


def convert_arc(
    files: DataFrame,
    destination: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert ARC files, given as ``path`` and ``content``, into WARC archives in the new folder ``destination``.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first keeps its payload
    and the rest become revisit records that refer to it. Records are ordered by ascending ``precedence``, an expression
    over the columns of :data:`INDEX_SCHEMA` (default: date), then by path and offset. A null path is treated as empty.

    Returns the index: one row per original ARC record, and one row with ``problem`` set per corrupt segment. The files
    are read twice so that only the index is aggregated, never the payloads.
    """
    files = files.select(coalesce("path", lit("")).alias("path"), "content")
    index = materialize_iteration(flat_map_rows(files, _index_entries, INDEX_SCHEMA))

    responses = index.filter(
        (col("record_type") == "response") & (col("payload_bytes") >= min_revisit_bytes)
    )
    rank = (col("date") if precedence is None else precedence).alias("rank")
    first_record = F.min(
        struct(rank, "path", "offset", "record_id", "url", "date")
    ).alias("first")
    duplicate_groups = (
        responses.groupBy("payload_digest")
        .agg(first_record, count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = responses.join(
        materialize_iteration(duplicate_groups), "payload_digest"
    ).filter("record_id <> first.record_id")
    revisits = materialize_iteration(
        duplicates.select(
            "path", "offset", "first.record_id", "first.url", "first.date"
        )
    )

    revisits_by_file = revisits.groupBy("path").agg(
        collect_list(struct("offset", "record_id", "url", "date"))
    )
    revisits_by_file = (
        broadcast(revisits_by_file)
        if is_broadcastable(revisits, MAX_BROADCAST_REVISITS)
        else revisits_by_file.hint("shuffle_hash")
    )
    warc.write_archives(
        flat_map_rows(
            files.join(revisits_by_file, "path", "left"),
            _convert_records,
            "member binary",
        ),
        destination,
    )
    return index


def parse_arc(content: bytes | None) -> Iterator[ArcRecord | CorruptSegment]:
    """Yield the records of a plain or gzipped ARC file. After a corrupt segment, resume at the next valid header."""
    stream = warc.open_archive(content)
    version = 1
    offset = 0
    in_corrupt_segment = False
    try:
        while line := stream.readline():
            if line.strip():
                record = _read_record(stream, line, offset, version)
                if isinstance(record, ArcRecord) and record.record_type == "warcinfo":
                    version = 2 if record.content.startswith(b"2 ") else 1
                if not (in_corrupt_segment and isinstance(record, CorruptSegment)):
                    yield record
                in_corrupt_segment = isinstance(record, CorruptSegment)
            offset = stream.tell()
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield CorruptSegment(offset, f"broken compression: {error}")


def _read_record(
    stream: BinaryIO, line: bytes, offset: int, version: int
) -> ArcRecord | CorruptSegment:
    # The filedesc header is read before the version is known, and the version 1 pattern matches both formats.
    header = HEADER_PATTERNS[
        1 if line.startswith(FILE_DESCRIPTION.encode()) else version
    ].fullmatch(line)
    if not header:
        return CorruptSegment(offset, f"no header line of version {version}")
    content = stream.read(int(header["length"]))
    if len(content) < int(header["length"]):
        return CorruptSegment(offset, "shorter than its declared length")

    # Percent-encode values to keep line breaks and bytes in unknown encodings out of the WARC headers.
    fields = {
        name: quote(value, safe=punctuation + " ")
        for name, value in header.groupdict().items()
    }
    fields["url"] = fields["url"].replace(" ", "%20")
    try:
        fields["date"] = (
            f"{datetime.fromisoformat(fields['date'][:8] + 'T' + fields['date'][8:]).isoformat()}Z"
        )
    except ValueError:
        return CorruptSegment(offset, "impossible date")
    record = ArcRecord(
        offset,
        {name: value for name, value in fields.items() if value not in UNKNOWN_VALUES},
        content,
    )
    # ARC writers differ on whether a filedesc record's length includes the trailing blank line.
    if record.record_type != "warcinfo" and stream.read(1) not in b"\r\n":
        return CorruptSegment(offset, "does not end at its declared length")
    return record


def _record_id(path: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}').urn}>"


def _index_entries(path: str, content: bytes | None) -> Iterator[dict]:
    for record in parse_arc(content):
        if isinstance(record, CorruptSegment):
            yield {"path": path, **record._asdict()}
            continue
        http_headers, payload = record.head_and_payload
        yield {
            "path": path,
            "offset": record.offset,
            "record_id": _record_id(path, record.offset),
            "record_type": record.record_type,
            "url": record.fields["url"],
            "date": record.fields["date"],
            "http_headers": http_headers.decode("latin-1"),
            "payload_bytes": len(payload),
            "payload_digest": warc.digest(payload),
        }


def _convert_records(
    path: str, content: bytes | None, revisits: list[dict] | None
) -> Iterator[dict]:
    originals_by_offset = {revisit["offset"]: revisit for revisit in revisits or ()}
    warcinfo_id = None
    for record in parse_arc(content):
        if isinstance(record, CorruptSegment):
            continue
        headers = {
            "WARC-Type": record.record_type,
            "WARC-Record-ID": _record_id(path, record.offset),
            "WARC-Date": record.fields["date"],
        }
        if record.record_type == "warcinfo":
            warcinfo_id = headers["WARC-Record-ID"]
            extra_headers, block = _build_warcinfo(record)
        else:
            extra_headers, block = _build_capture(
                record, originals_by_offset.get(record.offset)
            )
            extra_headers["WARC-Warcinfo-ID"] = warcinfo_id
        yield {
            "member": warc.compress_record(
                warc.build_warc_record(headers | extra_headers, block)
            )
        }


def _build_warcinfo(record: ArcRecord) -> tuple[dict, bytes]:
    """Build the extra headers and content block of a warcinfo record from an ARC filedesc record."""
    lines = [
        b"format: WARC File Format 1.1",
        f"converted-from: {record.fields['url']}".encode(),
    ]
    lines += [
        b"arc-description: " + line for line in record.content.splitlines() if line
    ]
    return {"Content-Type": "application/warc-fields"}, warc.LINE_END.join(
        [*lines, b""]
    )


def _build_capture(record: ArcRecord, original: dict | None) -> tuple[dict, bytes]:
    """Build the extra headers and content block for a captured document. A revisit block holds only HTTP headers."""
    http_headers, payload = record.head_and_payload
    headers = {
        "WARC-Target-URI": record.fields["url"],
        "WARC-IP-Address": record.fields.get("ip"),
        "WARC-Payload-Digest": warc.digest(payload),
        "Content-Type": (
            warc.HTTP_CONTENT
            if http_headers
            else record.fields.get("mime", "application/octet-stream")
        ),
        "ARC-Result-Code": record.fields.get("code"),
        "ARC-Checksum": record.fields.get("checksum"),
        "ARC-Location": record.fields.get("location"),
    }
    if original is None:
        return headers, record.content
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return headers | revisit_headers, http_headers
