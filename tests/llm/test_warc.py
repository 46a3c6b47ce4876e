"""Test lossless WARC round trips and capture assembly. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from collections import Counter

import pytest

from linktally.llm.queries import web_archive
from linktally.llm.warc_captures import (
    archive_pages,
    assemble_captures,
    extract_page_id,
)
from linktally.llm.warc_files import (
    RECORD_SCHEMA,
    Record,
    parse_records,
    read_records,
    write_records,
)
from tests.llm.support import create_df, add_conflicting_columns
from tests.support import rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
RECORD_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
THIRD_PARTY_RECORD = (
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <a>\r\nWARC-Concurrent-To: <b>\r\nWARC-Concurrent-To: <c>\r\n"
    b"Content-Type: application/http;\r\n\tmsgtype=response\r\nContent-Length: 19\r\n\r\nHTTP/1.0 200 OK\n\nhi\r\n\r\n"
)


def make_record(record_id, record_type, *concurrent_to, **overrides):
    base_fields = {
        "record_id": record_id,
        "record_type": record_type,
        "concurrent_to": concurrent_to,
        "payload": b"",
    }
    return Record(**dict.fromkeys(Record._fields) | base_fields | overrides)


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


def test_records_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    http_fields = {
        "content_type": "application/http",
        "http_head": "HTTP/1.1 200 OK\r\nServer: x",
    }
    records = [
        make_record(
            "<1>",
            "response",
            "<2>",
            "<3>",
            payload=bytes(range(256)),
            target_uri="http://a.test/ü x",
            **http_fields,
        ),
        make_record("<2>", "resource", payload=b"x" * (1 << 24)),
        *(
            make_record(f"<{index}>", "metadata", payload=RECORD_LIKE_PAYLOAD.encode())
            for index in range(3, 10)
        ),
    ]
    write_records(
        create_df(spark, records, RECORD_SCHEMA), f"{tmp_path}/out", records_per_file=2
    )
    assert rows(read_records(spark, f"{tmp_path}/out")) == records

    files = list(tmp_path.glob("out/part-*.warc.gz"))
    members = [
        member
        for file in files
        for member in iter_gzip_members(file.read_bytes())
        if member
    ]
    assert len(files) >= 5 and sorted(members) == [
        record.encode() for record in records
    ]


def test_reads_third_party_files_and_reports_corrupt_files(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_RECORD)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_RECORD * 2))
    actual = rows(
        read_records(spark, str(tmp_path)),
        "concurrent_to",
        "content_type",
        "http_head",
        "payload",
    )
    assert (
        actual
        == [
            (
                ("<b>", "<c>"),
                "application/http; msgtype=response",
                "HTTP/1.0 200 OK",
                b"hi",
            )
        ]
        * 3
    )

    (tmp_path / "torn.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_RECORD)[:-12])
    with pytest.raises(Exception, match="torn.warc.gz is damaged"):
        read_records(spark, str(tmp_path)).count()
    for corrupt_record in (
        THIRD_PARTY_RECORD[:-6],
        THIRD_PARTY_RECORD[3:],
        THIRD_PARTY_RECORD.replace(b"Length", b"Width"),
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupt_record)))


def test_captures_resolve_forward_reverse_and_two_hop_references(spark):
    records = [
        *[make_record("a", "response", "a-request")] * 2,
        make_record("a-request", "request"),
        make_record("a-note2", "metadata", "a"),
        make_record("a-note1", "metadata", "a-request"),
        make_record("b", "revisit", refers_to="a"),
        make_record("b-request2", "request", "b"),
        make_record("b-request1", "request", "b", "c"),
        make_record("c", "revisit", refers_to="elsewhere"),
        make_record("d-request", "request", "lost"),
        make_record("d-note", "metadata", "lost"),
        make_record("e-request", "request")._replace(concurrent_to=None),
        make_record("info", "warcinfo"),
        make_record(None, "response"),
    ]
    captures = assemble_captures(
        add_conflicting_columns(create_df(spark, records, RECORD_SCHEMA))
    )
    id_cols = (
        captures[name]["record_id"].alias(name)
        for name in ("response", "request", "metadata", "original")
    )
    assert rows(captures.select("capture_id", *id_cols)) == [
        ("a", "a", "a-request", ("a-note1", "a-note2"), None),
        ("b", "b", "b-request1", (), "a"),
        ("c", "c", None, (), None),
        ("e-request", None, "e-request", (), None),
        ("lost", None, "d-request", ("d-note",), None),
    ]


def test_archive_preserves_all_pages_and_deduplicates_payloads(spark, tmp_path):
    pages_and_originals = [
        *(
            ((page_id, f"http://a.test/{page_id}", "<p>common</p>"), 99)
            for page_id in range(99)
        ),
        ((99, "http://a.test/99", "<p>common</p>"), None),
        ((None, None, "<p>common</p>"), 99),
        ((-1, "http://a.test/\r\nWARC-Type: revisit", RECORD_LIKE_PAYLOAD), None),
        ((101, "", None), 102),
        ((102, "no scheme", ""), None),
        ((103, "http://a.test/", "twice"), None),
        ((103, "http://a.test/", "twice"), 103),
        ((104, "http://a.test/", "long " * 1_000_000), None),
    ]
    expected = Counter()
    for (page_id, _, html), original_id in pages_and_originals:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        ] += 1

    pages = add_conflicting_columns(
        create_df(spark, [page for page, _ in pages_and_originals], PAGE_SCHEMA)
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert (
        Counter(rows(web_archive(spark, str(tmp_path), f"{tmp_path}/out"))) == expected
    )
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"<p>common")
            for file in tmp_path.glob("out/part-*")
        )
        == 1
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [
        (page_id, "https://a.test/x?y#z", html)
        for page_id, html in enumerate(["abc", "abc", "abcd", "abcd"])
    ]
    archive_pages(
        create_df(spark, pages, PAGE_SCHEMA), f"{tmp_path}/out", min_revisit_bytes=4
    )
    captures = assemble_captures(read_records(spark, f"{tmp_path}/out"))
    assert set(rows(captures, "request.http_head")) == {
        ("GET /x?y HTTP/1.1\r\nHost: a.test",)
    }
    payloads = captures.select(
        extract_page_id(captures.metadata[0]),
        "response.payload",
        captures.original["payload"],
    )
    assert rows(payloads) == [
        (0, b"abc", None),
        (1, b"abc", None),
        (2, b"", b"abcd"),
        (3, b"abcd", None),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert rows(web_archive(spark, str(tmp_path))) == []
