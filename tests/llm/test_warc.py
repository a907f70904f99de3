"""Round-trip tests for ARC-to-WARC conversion. All records, including the corrupt ones, are synthetic."""

import gzip
import re
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobloom.llm import warc
from jobloom.llm.archive_formats import arc_records, sha1_base32, warc_records
from tests.llm.corpora import create_documents_df

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
PAYLOAD_WITH_FAKE_HEADERS = (
    b"\xff\0\nhttp://fake.example/ 1.2.3.4 19990101000000 text/html 5\nWARC/1.1\r\n\r\n"
)


def make_arc_record(header_line: str, block: bytes, length: int | None = None) -> bytes:
    return (
        f"{header_line} {len(block) if length is None else length}\n".encode()
        + block
        + b"\n"
    )


ARC_V1_BYTES = b"".join(
    [
        make_arc_record(
            "filedesc://one.arc 0 19960923142103 text/plain",
            b"1 0 Test\nURL IP-address Archive-date\n",
        ),
        make_arc_record(
            "http://a.example/late 10.0.0.1 19991231235959 text/html",
            HTTP_HEADERS + PAYLOAD_WITH_FAKE_HEADERS,
        ),
        make_arc_record(
            "http://a.example/a b 10.0.0.1 199611041421 text/html; charset=x",
            HTTP_HEADERS,
        ),
        make_arc_record(
            "dns:a.example 10.0.0.2 19961104142103 text/dns",
            b"a.example. 60 IN A 10.0.0.1",
        ),
        make_arc_record(
            "ftp://a.example/f 0.0.0.0 19961399000000 no-type",
            PAYLOAD_WITH_FAKE_HEADERS,
        ),
    ]
)
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 two.arc",
        b"2 0 Test\nURL\n",
    ),
    make_arc_record(
        "http://b.example/early 10.0.0.3 19970102030405 text/html 200 abc123 - 99 two.arc",
        HTTP_HEADERS + PAYLOAD_WITH_FAKE_HEADERS,
    ),
    make_arc_record(
        "http://b.example/empty 10.0.0.3 19970102030406 text/html 302 - http://b.example/ 250 two.arc",
        HTTP_HEADERS,
    ),
]


def convert_archives(spark, output_dir, files, **options):
    warc.convert_arc_to_warc(
        create_documents_df(spark, files, "path string, content binary"),
        str(output_dir),
        **options,
    )
    return warc.read_warc(warc.load_archives(spark, str(output_dir))).collect()


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_arc_v1_and_v2_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(warc, "MAX_BROADCAST_BYTES", broadcast_bytes)
    files = [
        ("one.arc", ARC_V1_BYTES),
        (None, b"".join(map(gzip.compress, ARC_V2_RECORDS))),
        ("null", None),
        ("empty", b""),
    ]
    rows = convert_archives(spark, tmp_path / "out", files)
    rows_by_url = {row.headers.get("warc-target-uri"): row for row in rows}
    del rows_by_url[None]
    assert {
        url: (row.headers["warc-type"], row.headers["warc-date"], row.payload)
        for url, row in rows_by_url.items()
    } == {
        "http://a.example/late": ("revisit", "1999-12-31T23:59:59Z", b""),
        "http://a.example/a%20b": ("response", "1996-11-04T14:21:00Z", b""),
        "dns:a.example": (
            "response",
            "1996-11-04T14:21:03Z",
            b"a.example. 60 IN A 10.0.0.1",
        ),
        "ftp://a.example/f": (
            "resource",
            "1970-01-01T00:00:00Z",
            PAYLOAD_WITH_FAKE_HEADERS,
        ),
        "http://b.example/early": (
            "response",
            "1997-01-02T03:04:05Z",
            PAYLOAD_WITH_FAKE_HEADERS,
        ),
        "http://b.example/empty": ("revisit", "1997-01-02T03:04:06Z", b""),
    }
    revisit = rows_by_url["http://a.example/late"]
    original = rows_by_url["http://b.example/early"]
    assert (
        revisit.head == HTTP_HEADERS
        and revisit.headers["warc-refers-to"] == original.headers["warc-record-id"]
    )
    assert (
        revisit.headers["warc-payload-digest"]
        == original.headers["warc-payload-digest"]
        == f"sha1:{sha1_base32(PAYLOAD_WITH_FAKE_HEADERS)}"
    )
    record_ids = {row.headers["warc-record-id"] for row in rows}
    assert len(record_ids) == len(rows) == 8 and not any(row.problem for row in rows)
    assert all(
        re.fullmatch(r"<urn:uuid:\w{8}-\w{4}-5\w{3}-8\w{3}-\w{12}>", record_id)
        for record_id in record_ids
    )


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    large_record = make_arc_record(
        "http://a.example/ 10.0.0.1 19990101000000 text/html",
        HTTP_HEADERS + b"long " * 3_500_000,
    )
    rows = convert_archives(
        spark, tmp_path / "out", [("one.arc", ARC_V1_BYTES + large_record)]
    )
    assert max(len(row.payload) for row in rows) == 17_500_000
    remaining = b"".join(
        path.read_bytes() for path in Path(tmp_path, "out").glob("*.warc.gz")
    )
    members = []
    while remaining:
        members.append((decompressor := zlib.decompressobj(31)).decompress(remaining))
        remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members if member] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 6


def test_applies_custom_precedence_and_writes_duplicate_file_twice(spark, tmp_path):
    files = [
        ("one.arc", ARC_V1_BYTES),
        ("two.arc", b"".join(ARC_V2_RECORDS)),
        ("two.arc", b"".join(ARC_V2_RECORDS)),
    ]
    rows = convert_archives(spark, tmp_path / "out", files, precedence=F.col("url"))
    revisit_urls = [
        row.headers["warc-target-uri"]
        for row in rows
        if row.headers["warc-type"] == "revisit"
    ]
    assert (
        sorted(revisit_urls)
        == ["http://b.example/early"] * 2 + ["http://b.example/empty"] * 2
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert convert_archives(spark, tmp_path / "out", []) == []


def test_corrupt_records_do_not_affect_valid_records():
    header_line = "http://a.example/ 10.0.0.1 19990101000000 text/html"
    corrupt_arc = (
        make_arc_record(header_line, b"abcdef", 3)
        + b"junk\nmore junk\n"
        + make_arc_record(header_line, b"fine")
        + make_arc_record(header_line, b"cut", 10**14)
    )
    expected_problems = [
        "longer than declared",
        "unreadable header line",
        None,
        "cut short",
    ]
    assert [
        record.get("problem") for record in arc_records(corrupt_arc)
    ] == expected_problems
    truncated_gzip = b"".join(map(gzip.compress, ARC_V2_RECORDS))[:-20]
    assert [record.get("problem") for record in arc_records(truncated_gzip)] == [
        None,
        None,
        "broken compression",
    ]

    valid_warc = f"WARC/1.0\r\nWARC-Block-Digest: sha1:{sha1_base32(b'ab')}\r\ncontent-length: 2\r\n\r\nab\r\n\r\n".encode()
    records = warc_records(
        valid_warc.replace(b"\nab", b"\nxy")
        + b"junk\r\n"
        + valid_warc
        + valid_warc[:-5]
    )
    assert [record.get("problem") for record in records] == [
        "wrong digest",
        "unreadable header",
        None,
        "cut short",
    ]
