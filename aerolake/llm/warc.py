"""Read and write web archives in the WARC 1.1 format, with one gzip member per record."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from functools import partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_extract,
    struct,
    substring,
    try_to_timestamp,
)

from aerolake.functions.columns import ColumnOrName
from aerolake.llm.batches import flat_map_rows
from aerolake.session import map_concurrently, materialize_iteration
from aerolake.sources.files import Folder

LINE_END = b"\r\n"
HTTP_CONTENT = "application/http;msgtype=response"
GZIP_LEVEL = 3

# A gzip member ends with the most significant byte of its uncompressed size, which is zero up to this limit.
MAX_MEMBER_BYTES = 2**24 - 1

# Maps the output columns of :func:`read_warc` to WARC header names.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}


def read_archive_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each archive in a directory as ``path`` and ``content``. Tasks load one file at a time, which must be under 2 GiB."""
    return spark.read.format("binaryFile").load(str(location)).select("path", "content")


def write_archives(
    members: DataFrame, location: str, extension: str = ".warc.gz"
) -> None:
    """Write a column of :func:`compress_record` output to a new directory, one archive per partition, in row order.

    Spark's text writer leaves bytes unchanged and commits files safely, but appends a line separator to each row. Each
    record's trailing zero byte is therefore stripped, and a NUL separator restores it.
    """
    member = col(members.columns[0])
    rows = members.select(substring(member, 1, F.length(member) - 1).cast("string"))
    rows.write.text(str(location), compression="none", lineSep="\0")
    folder = Folder(members.sparkSession, location)
    map_concurrently(
        members.sparkSession,
        lambda name: folder.rename(name, name.removesuffix(".txt") + extension),
        folder.glob("part-*.txt"),
    )


def read_warc(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Parse plain or gzipped files from :func:`read_archive_files` into one row per record.

    The columns are ``path``, the keys of :data:`HEADERS`, ``http_headers``, ``payload_bytes`` and optionally ``payload``.
    A truncated record or a SHA-256 block digest mismatch raises an error. Empty files produce no records.
    """
    fields = ", ".join(f"{name} string" for name in ("path", *HEADERS, "http_headers"))
    schema = f"{fields}, payload_bytes bigint" + (
        ", payload binary" if with_payload else ""
    )
    records = flat_map_rows(
        files.select("path", "content"), partial(_parse_records, with_payload), schema
    )
    return records.withColumn("date", try_to_timestamp("date"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record each revisit refers to, or null for other records."""
    records = materialize_iteration(records.drop("original"))
    originals = records.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    revisits = records.filter(col("refers_to").isNotNull()).join(
        originals, "refers_to", "left"
    )
    return records.filter(col("refers_to").isNull()).unionByName(
        revisits, allowMissingColumns=True
    )


def http_header(name: str, headers: ColumnOrName = "http_headers") -> Column:
    """Extract the value of an HTTP header, or null if it is missing or empty."""
    return nullif(
        regexp_extract(headers, rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def build_warc_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's length and digest and omitting headers set to ``None``."""
    headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
    ]
    return LINE_END.join([*(line.encode() for line in lines), block, LINE_END])


def compress_record(record: bytes) -> bytes:
    """Compress a record into one gzip member, or several if it exceeds the size limit. The last byte is always zero."""
    offsets = range(0, len(record), MAX_MEMBER_BYTES)
    return b"".join(
        gzip.compress(record[offset : offset + MAX_MEMBER_BYTES], GZIP_LEVEL, mtime=0)
        for offset in offsets
    )


def digest(content: bytes) -> str:
    """Return the SHA-256 digest of ``content`` as ``sha256:<hex>``."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def open_archive(content: bytes | None) -> BinaryIO:
    """Open file content as a binary stream, decompressing it on read if it is gzipped."""
    stream = io.BytesIO(content or b"")
    return (
        gzip.GzipFile(fileobj=stream)
        if content and content.startswith(b"\x1f\x8b")
        else stream
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers, including the terminating blank line, and its body."""
    separator = re.search(rb"\r?\n\r?\n", block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _parse_records(
    with_payload: bool, path: str, content: bytes | None
) -> Iterator[dict]:
    stream = open_archive(content)
    for version in filter(bytes.strip, stream):
        headers = _parse_headers(stream)
        length = headers.get("content-length", "")
        if not version.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError(
                f"{path} has no WARC record where it says {version[:40]!r}"
            )
        block = stream.read(int(length))
        expected_digest = headers.get("warc-block-digest", "")
        if (
            len(block) < int(length)
            or re.fullmatch("sha256:[0-9a-f]{64}", expected_digest)
            and expected_digest != digest(block)
        ):
            raise ValueError(
                f"Record {headers.get('warc-record-id')} of {path} is damaged"
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        http_headers, payload = split_http(block) if is_http else (b"", block)
        record = {column: headers.get(name) for column, name in HEADERS.items()}
        record |= {
            "path": path,
            "http_headers": http_headers.decode("latin-1"),
            "payload_bytes": len(payload),
        }
        yield record | {"payload": payload} if with_payload else record


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line, unfolding indented continuation lines."""
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            field, _, value = line.partition(":")
            name = field.lower()
            headers[name] = value.strip()
    return headers
