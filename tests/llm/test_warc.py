"""Tests for WARC parsing and revisit resolution. All records, hosts and pages are synthetic."""

import gzip
import random
import zlib

from pyspark.sql.functions import col, crc32

from hingeworks.llm.revisits import canonical_url, resolve_revisits
from hingeworks.llm.warc import parse_records, read_records
from hingeworks.operators import joins
from tests.support import create_df, settings

NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
HOME_URL = "http://example.com/"


def record(
    record_type, record_id, url, seconds, status, headers="", body=b"", extra=""
) -> bytes:
    block = f"HTTP/1.1 {status} X\r\n{headers}\r\n".encode() + body if status else b""
    date = (
        "soon"
        if seconds is None
        else f"2025-01-01T00:{seconds // 60:02}:{seconds % 60:02}Z"
    )
    warc_header = (
        f"WARC/1.1\r\nWARC-Type: {record_type}\r\nwarc-record-id: {record_id}\r\nWARC-Target-URI: {url}\r\n"
        f"WARC-Date: {date}\r\n{extra}Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block


def make_response_record(
    record_id, seconds, headers="", url=HOME_URL, status=200, extra=""
) -> bytes:
    return record(
        "response", record_id, url, seconds, status, headers, record_id.encode(), extra
    )


def make_revisit_record(
    record_id,
    seconds,
    headers="",
    url=HOME_URL,
    status=304,
    profile=NOT_MODIFIED_PROFILE,
) -> bytes:
    extra = f"WARC-Profile: {profile}\r\n"
    return record("revisit", record_id, url, seconds, status, headers, extra=extra)


def parse_raw_records(spark, records):
    return parse_records(create_df(spark, "record binary", [(raw,) for raw in records]))


def collect_resolved_records(spark, records) -> list:
    conflicting_columns_df = parse_raw_records(spark, records).selectExpr(
        "*", "1 AS original", "2 AS row"
    )
    return resolve_revisits(conflicting_columns_df).collect()


def test_splits_files_into_records_byte_for_byte(spark, tmp_path):
    warc_like_payload = (
        b"\xff\x00\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 50_000
    )
    records = [
        record("response", "a", HOME_URL, 1, 200, body=warc_like_payload),
        make_revisit_record("b", 2, status=None),
    ]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(raw + b"\r\n\r\n" for raw in records)
    )
    gzip_members = b"".join(gzip.compress(raw + b"\r\n\r\n") for raw in records)
    (tmp_path / "packed.warc.gz").write_bytes(gzip_members)
    (tmp_path / "cut.warc.gz").write_bytes(gzip_members[: len(gzip_members) // 2])

    raw_df = read_records(spark, str(tmp_path))
    is_truncated = col("file").endswith("cut.warc.gz")
    assert sorted(
        row.record for row in raw_df.filter(~is_truncated).collect()
    ) == sorted(records * 2)
    assert [
        row.complete for row in parse_records(raw_df.filter(is_truncated)).collect()
    ] == [False]
    assert (
        parse_records(raw_df.filter(~is_truncated))
        .filter("status = 200")
        .first()
        .payload
        == warc_like_payload
    )


def test_streams_large_file_with_special_characters_in_name(spark, tmp_path):
    records = [
        record("response", f"r{n}", HOME_URL, n, 200, body=b"x" * 2**20)
        for n in range(20)
    ]
    gzip_members = b"".join(gzip.compress(raw + b"\r\n\r\n") for raw in records)
    (tmp_path / "100% of a+b #1.warc.gz").write_bytes(gzip_members)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        rows = read_records(spark, str(tmp_path)).select(crc32("record")).collect()
    assert [checksum for (checksum,) in rows] == list(map(zlib.crc32, records))


def test_parsing_unfolds_headers_and_handles_malformed_records(spark):
    headers = "A: 1\r\nLong: x\r\n\t y:z \r\nA:2\r\n"
    url = "http://é.example/"
    records = [make_response_record("a", 61, headers, f"<{url}>"), None, b"", b"\xff"]
    valid, *malformed = parse_raw_records(spark, records).collect()
    assert (valid.record_id, valid.url, valid.status, valid.complete) == (
        "a",
        url,
        200,
        True,
    )
    assert [tuple(header) for header in valid.headers] == [
        ("A", "1"),
        ("Long", "x y:z"),
        ("A", "2"),
    ]
    assert valid.captured_at.timestamp() == 1_735_689_661
    assert all(set(row) == {None, False} for row in malformed)


def test_canonical_urls(spark):
    cases = {
        "HTTP://User@Example.COM:80": HOME_URL,
        " http://example.com/#top ": HOME_URL,
        "https://example.com:443/a/./b/../C/..": "https://example.com/a/",
        "https://example.com:80/../a//b": "https://example.com:80/a//b",
        "http://example.com/%7euser/%2f%e9%zz%": "http://example.com/~user/%2F%E9%zz%",
        "http://example.com?b=2&utm_source=x&a=%31&": "http://example.com/?a=1&b=2",
        "example.com/a": None,
        None: None,
    }
    urls_df = create_df(spark, "url string", [(url,) for url in cases])
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == cases


def test_revisit_resolution_outcomes(spark):
    etag = 'ETag: "1"\r\n'
    weak_etag = 'ETag: W/"1"\r\n'
    last_modified = "Last-Modified: Monday\r\n"
    weak_etag_url = "http://example.com/weak"
    records = [
        make_response_record("old", 5, 'ETag: "0"\r\n'),
        *[make_response_record("full", 10, etag + last_modified)] * 2,
        make_response_record("also-at-ten", 10, etag),
        make_response_record("partial", 11, status=206),
        make_response_record("cut", 12, extra="WARC-Truncated: length\r\n"),
        make_response_record("later", 90),
        make_response_record("weak", 10, weak_etag, weak_etag_url),
        make_revisit_record(
            "same-digest", 20, status=200, profile="identical-payload-digest"
        ),
        None,
    ]
    cases = [
        (
            make_revisit_record("a", 20, etag, "HTTP://EXAMPLE.COM#x"),
            "validated",
            "full",
        ),
        (make_revisit_record("b", 20, weak_etag), "validated", "full"),
        (make_revisit_record("c", 20, last_modified), "validated", "full"),
        (make_revisit_record("d", 20, status=None), "unverified", "full"),
        (
            make_revisit_record("e", 20, 'ETag: "2"\r\n' + last_modified),
            "validator_mismatch",
            "full",
        ),
        (
            make_revisit_record("f", 20, "Last-Modified: Friday\r\n"),
            "validator_mismatch",
            "full",
        ),
        (
            make_revisit_record("g", 20, etag, weak_etag_url),
            "validator_mismatch",
            "weak",
        ),
        (make_revisit_record("h", 10, 'ETag: "0"\r\n'), "validated", "old"),
        (make_revisit_record("i", 5), "no_original", None),
        (make_revisit_record("j", 20, url="http://example.org/"), "no_original", None),
        (make_revisit_record("k", None), "unusable", None),
        *[(make_revisit_record("l", 20, url=""), "unusable", None)] * 2,
    ]
    rows = sorted(
        collect_resolved_records(spark, records + [case[0] for case in cases]),
        key=lambda r: r.record_id,
    )
    assert [(row.outcome, row.original_id) for row in rows] == [
        case[1:] for case in cases
    ]
    for row in rows:
        is_restored = row.outcome in ("validated", "unverified")
        assert row.payload == (row.original_id.encode() if is_restored else None)


def test_only_permitted_headers_are_merged(spark):
    stored_headers = "Content-Length: 4\r\nDate: old\r\nLink: a\r\nlink: b\r\nServer: s\r\nX-Hop: kept\r\n"
    revisit_headers = "content-length: 0\r\nDATE: new\r\nLink: c\r\n"
    revisit_headers += "Connection: close, X-Hop\r\nX-Hop: 1\r\nAge: 3\r\n"
    (row,) = collect_resolved_records(
        spark,
        [
            make_response_record("full", 1, stored_headers),
            make_revisit_record("again", 2, revisit_headers),
        ],
    )
    assert [f"{name}: {value}" for name, value in row.headers] == [
        "Content-Length: 4",
        "Server: s",
        "X-Hop: kept",
        "DATE: new",
        "Link: c",
        "Age: 3",
    ]


def test_skewed_url_resolution_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    rng = random.Random(0)
    urls = [HOME_URL] * 6 + [f"{HOME_URL}{n}" for n in range(6)]
    fetches = [(rng.randrange(900), f"f{n}", rng.choice(urls)) for n in range(14)]
    revisits = [(rng.randrange(900), f"v{n}", rng.choice(urls)) for n in range(500)]
    records = [
        make_response_record(record_id, seconds, url=url)
        for seconds, record_id, url in fetches
    ]
    records += [
        make_revisit_record(record_id, seconds, url=url)
        for seconds, record_id, url in revisits
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = sorted(
            (row.record_id, row.original_id)
            for row in collect_resolved_records(spark, records)
        )
    assert actual == sorted(
        (
            record_id,
            max(
                (f for f in fetches if f[2] == url and f[0] < seconds),
                default=[None] * 2,
            )[1],
        )
        for seconds, record_id, url in revisits
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_resolved_records(spark, []) == []
