"""Round-trip tests for ARC to WARC conversion. All records, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from aerolake.llm import arc, warc
from tests.comparison import collect_sorted_rows

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
PAGE_BODY = (
    bytes(range(256))
    + b"\n\nhttp://decoy.test/ 0 19990101000000 text/html 1\nx\n\r\n\r\nWARC/1.1\r\n"
)


def make_arc_record(
    version: int,
    url: str,
    content: bytes,
    date: str = "19961104142103",
    mime: str = "text/html",
) -> bytes:
    v2_fields = " 200 0a1b - 209 made-up.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {mime}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_header(version: int) -> bytes:
    return make_arc_record(
        version,
        "filedesc://made-up.arc",
        f"{version} 0 Nobody\nURL IP-address\n".encode(),
    )


def make_binary_files_df(spark, **contents: bytes | None):
    return spark.createDataFrame(list(contents.items()), "path string, content binary")


def convert_and_read_warc(spark, output_dir, source_df, **options):
    index_df = arc.convert_arc(source_df, str(output_dir / "warc"), **options)
    return index_df, warc.read_warc(warc.read_archive_files(spark, output_dir / "warc"))


@pytest.mark.parametrize(("version", "pack"), [(1, bytes), (2, gzip.compress)])
def test_converts_each_arc_record_type_to_warc(spark, tmp_path, version, pack):
    arc_records = [
        make_arc_header(version),
        make_arc_record(
            version,
            "http://a.test/é b",
            HTTP_HEADERS + PAGE_BODY,
            mime="text/html; charset=x",
        ),
        make_arc_record(
            version, "http://a.test/empty", HTTP_HEADERS, date="199611041421"
        ),
        make_arc_record(
            version, "dns:a.test", b"a.test. IN A 192.0.2.7", mime="text/dns"
        ),
        make_arc_record(version, "ftp://a.test/file", b"\n", mime="no-type"),
    ]
    _, warc_df = convert_and_read_warc(
        spark,
        tmp_path,
        make_binary_files_df(
            spark, one=b"".join(map(pack, arc_records)), empty=b"", absent=None
        ),
    )
    captures_df = warc_df.filter("record_type <> 'warcinfo'")
    capture_time = datetime(1996, 11, 4, 14, 21, 3)
    assert collect_sorted_rows(
        captures_df, "target_uri", "record_type", "date", "content_type", "payload"
    ) == [
        ("dns:a.test", "response", capture_time, "text/dns", b"a.test. IN A 192.0.2.7"),
        (
            "ftp://a.test/file",
            "resource",
            capture_time,
            "application/octet-stream",
            b"\n",
        ),
        (
            "http://a.test/%C3%A9%20b",
            "response",
            capture_time,
            warc.HTTP_CONTENT,
            PAGE_BODY,
        ),
        (
            "http://a.test/empty",
            "response",
            capture_time.replace(second=0),
            warc.HTTP_CONTENT,
            b"",
        ),
    ]
    for payload, digest in collect_sorted_rows(
        captures_df, "payload", "payload_digest"
    ):
        assert digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"
    record_ids = {
        record_id for (record_id,) in collect_sorted_rows(warc_df, "record_id")
    }
    assert len(record_ids) == 5 and all(
        re.fullmatch(r"<urn:uuid:[-0-9a-f]{36}>", record_id) for record_id in record_ids
    )
    assert collect_sorted_rows(
        captures_df.select(warc.http_header("server")).distinct()
    ) == [(None,), ("made-up",)]


@pytest.mark.parametrize("max_broadcast", [10, 0])
def test_duplicates_across_files_become_revisits_of_earliest_capture(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(arc, "MAX_BROADCAST_REVISITS", max_broadcast)
    small_record = make_arc_record(1, "http://small.test/", HTTP_HEADERS + b"x" * 99)
    late_record = make_arc_record(1, "http://late.test/", HTTP_HEADERS + PAGE_BODY)
    early_record = make_arc_record(
        2,
        "http://early.test/",
        b"HTTP/1.1 200 OK\n\n" + PAGE_BODY,
        date="19950101000000",
    )
    source_df = make_binary_files_df(
        spark,
        a=make_arc_header(1) + late_record * 2 + small_record * 2,
        b=make_arc_header(2) + early_record,
    )
    resolved_df = warc.resolve_revisits(
        convert_and_read_warc(spark, tmp_path, source_df)[1], "target_uri", "payload"
    )
    original = {"target_uri": "http://early.test/", "payload": PAGE_BODY}
    assert collect_sorted_rows(
        resolved_df.dropna(subset="target_uri"),
        "target_uri",
        "record_type",
        "payload_bytes",
        "original",
    ) == [
        ("http://early.test/", "response", len(PAGE_BODY), None),
        *[("http://late.test/", "revisit", 0, original)] * 2,
        *[("http://small.test/", "response", 99, None)] * 2,
    ]


def test_archive_has_one_gzip_member_per_record_and_is_reproducible(spark, tmp_path):
    source_df = make_binary_files_df(
        spark,
        one=make_arc_header(1)
        + make_arc_record(1, "http://a.test/", HTTP_HEADERS + PAGE_BODY),
    )
    outputs = []
    for run_name in ("first", "second"):
        convert_and_read_warc(spark, tmp_path / run_name, source_df)
        outputs.append(
            b"".join(
                path.read_bytes()
                for path in (tmp_path / run_name).glob("warc/*.warc.gz")
            )
        )
    assert outputs[0] == outputs[1]
    remaining = outputs[0]
    for record_type in (b"warcinfo", b"response"):
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert header.startswith(
            b"WARC/1.1\r\nWARC-Type: " + record_type
        ) and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        remaining = decompressor.unused_data
    assert remaining == b""


@pytest.mark.parametrize("copies", [0, 2])
def test_file_is_converted_once_per_input_row(spark, tmp_path, copies):
    content = make_arc_header(1) + make_arc_record(
        1, "http://a.test/", HTTP_HEADERS + PAGE_BODY
    )
    source_df = spark.createDataFrame(
        [(None, content, 7)] * copies, "path string, content binary, offset int"
    )
    warc_df = convert_and_read_warc(spark, tmp_path, source_df)[1]
    assert (
        collect_sorted_rows(warc_df, "record_type")
        == [("response",)] * copies + [("warcinfo",)] * copies
    )


def test_oversized_payload_round_trips(spark, tmp_path):
    payload = PAGE_BODY * 60_000
    assert len(payload) > warc.MAX_MEMBER_BYTES
    compressed_arc = gzip.compress(
        make_arc_header(1)
        + make_arc_record(1, "http://a.test/", HTTP_HEADERS + payload)
    )
    responses_df = convert_and_read_warc(
        spark, tmp_path, make_binary_files_df(spark, one=compressed_arc)
    )[1].filter("record_type = 'response'")
    assert collect_sorted_rows(responses_df.selectExpr("sha2(payload, 256)")) == [
        (hashlib.sha256(payload).hexdigest(),)
    ]


def test_corrupt_records_are_reported_without_losing_valid_records(spark, tmp_path):
    valid_record = make_arc_record(1, "http://sound.test/", HTTP_HEADERS)
    corrupt_records = [
        b"two lines\nof rubbish\n",
        make_arc_record(1, "http://a.test/", HTTP_HEADERS, date="19961340000000"),
        b"http://a.test/ 0 19961104142103 text/html 2\nlonger\n",
        make_arc_record(1, "http://a.test/", HTTP_HEADERS)[:-9],
    ]
    truncated_gzip = (
        gzip.compress(make_arc_header(1) + valid_record)
        + gzip.compress(valid_record)[:20]
    )
    index_df, warc_df = convert_and_read_warc(
        spark,
        tmp_path,
        make_binary_files_df(
            spark,
            a=valid_record.join([make_arc_header(1), *corrupt_records]),
            b=truncated_gzip,
        ),
    )
    problems = collect_sorted_rows(
        index_df.dropna(subset="problem"), "path", "offset", "problem"
    )
    assert [problem.split(":")[0] for *_, problem in problems] == [
        "no header line of version 1",
        "impossible date",
        "does not end at its declared length",
        "shorter than its declared length",
        "broken compression",
    ]
    assert (
        collect_sorted_rows(warc_df.dropna(subset="target_uri"), "target_uri")
        == [("http://sound.test/",)] * 5
    )


def test_reader_accepts_third_party_archives_and_rejects_digest_mismatch(spark):
    third_party_record = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Type: a;\r\n b\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert (
        collect_sorted_rows(
            warc.read_warc(make_binary_files_df(spark, one=third_party_record * 2)),
            "content_type",
            "payload",
        )
        == [("a; b", b"hi")] * 2
    )
    corrupt_record = warc.build_warc_record(
        {"WARC-Type": "resource"}, b"right"
    ).replace(b"right", b"wrong")
    with pytest.raises(PythonException, match="is damaged"):
        warc.read_warc(make_binary_files_df(spark, one=corrupt_record)).collect()
