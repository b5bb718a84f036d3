"""Tests for WARC revisit resolution. All records, including malformed ones, are synthetic."""

import random
from datetime import UTC, datetime

from pyspark.sql.functions import col

from plantdesk.llm.revisits import resolve_revisits
from plantdesk.llm.warc import canonicalize_url, parse_records
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import table, with_clashing_columns

WARC_RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, captured_at timestamp, "
    "profile string, truncated boolean, payload_digest string, status int, "
    "headers array<struct<name: string, value: string>>, payload binary"
)
NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def epoch_to_datetime(epoch_seconds: int | None) -> datetime | None:
    return epoch_seconds and datetime.fromtimestamp(epoch_seconds, UTC)


def make_response_record(
    record_id,
    page,
    epoch_seconds,
    *headers,
    status=200,
    cut=False,
    digest=None,
    body=None,
):
    url = f"http://a/{page}"
    body = (record_id or "").encode() if body is None else body
    return (
        record_id,
        "response",
        url,
        epoch_to_datetime(epoch_seconds),
        None,
        cut,
        digest,
        status,
        headers,
        body,
    )


def make_revisit_record(
    record_id, page, epoch_seconds, *headers, digest=None, profile=NOT_MODIFIED_PROFILE
):
    url = page and f"HTTP://A:80/{page}#top"
    return (
        record_id,
        "revisit",
        url,
        epoch_to_datetime(epoch_seconds),
        profile,
        None,
        digest,
        304,
        headers or None,
        None,
    )


def test_canonicalizes_url_variants(spark):
    canonical_by_url = {
        "<HTTPS://Example.ORG:443>": "https://example.org/",
        "http://a:443/x/./y/../Z/?b=2&utm_source=f&a=1#c": "http://a:443/x/Z/?a=1&b=2",
        "http://a/../x//y/..?gclid=1": "http://a/x//",
        "no scheme": None,
        None: None,
    }
    urls = table(spark, [(url,) for url in canonical_by_url], "url string")
    assert (
        dict(
            collect_sorted_rows(
                urls.withColumn("canonical", canonicalize_url(col("url")))
            )
        )
        == canonical_by_url
    )


def test_records_are_parsed_byte_for_byte(spark):
    payload = b"\xff\x00body\r\n\r\nmore"
    block = (
        b'HTTP/1.1 200 OK\r\nETag:  "a" \r\nVary: a,\r\n\tb\r\nX-Empty:\r\n\r\n'
        + payload
    )
    record = (
        "WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <r>\r\nWARC-Target-URI: http://a/é\r\n"
        f"WARC-Date: 1970-01-01T00:00:05Z\r\nContent-Length: {len(block)}\r\n\r\n"
    ).encode() + block
    raw_rows = [
        (record + b"\r\n\r\n",),
        (record[:-3],),
        (b"\xfe junk",),
        (b"",),
        (None,),
    ]
    complete, truncated, *malformed = (
        parse_records(table(spark, raw_rows, "record binary")).toArrow().to_pylist()
    )
    headers = [tuple(header.values()) for header in complete.pop("headers")]
    assert headers == [("ETag", '"a"'), ("Vary", "a, b"), ("X-Empty", "")]
    expected = [
        "<r>",
        "response",
        "http://a/é",
        epoch_to_datetime(5),
        None,
        False,
        None,
        200,
        payload,
    ]
    assert list(complete.values()) == expected
    assert (
        truncated["truncated"]
        and [row["record_type"] for row in malformed] == [None] * 3
    )


def test_revisits_resolve_to_expected_outcomes(spark):
    strong_etag, weak_etag, other_etag = (
        ("ETag", tag) for tag in ('"1"', 'W/"1"', '"2"')
    )
    last_modified = ("Last-Modified", "Monday")
    large_payload = b"x" * 3_000_000
    records = [
        *[
            make_response_record(
                "p1", "p", 10, strong_etag, last_modified, digest="sha1:A"
            )
        ]
        * 2,
        make_response_record("cut", "p", 11, other_etag, cut=True),
        make_response_record("moved", "p", 12, other_etag, status=301),
        make_response_record(None, "p", 13, other_etag),
        make_response_record("timeless", "p", None, other_etag),
        make_response_record("p2", "p", 30, other_etag),
        make_response_record("q1", "q", 10, weak_etag),
        make_response_record("q2", "q", 10, weak_etag, body=large_payload),
        make_response_record("r1", "r", 10, body=b""),
        make_revisit_record(
            "other profile", "p", 20, profile="identical-payload-digest"
        ),
        (None,),
    ]
    cases = [
        (make_revisit_record(None, "p", 20, strong_etag), "p1", "resolved", b"p1"),
        *[(make_revisit_record("a", "p", 30, weak_etag), "p1", "resolved", b"p1")] * 2,
        (make_revisit_record("b", "p", 31, strong_etag), "p2", "etag_mismatch", None),
        (
            make_revisit_record("c", "p", 20, last_modified, digest="SHA1:a"),
            "p1",
            "resolved",
            b"p1",
        ),
        (
            make_revisit_record("d", "p", 20, ("last-modified", "Friday")),
            "p1",
            "date_mismatch",
            None,
        ),
        (
            make_revisit_record("e", "p", 20, strong_etag, digest="sha1:B"),
            "p1",
            "digest_mismatch",
            None,
        ),
        (make_revisit_record("f", "q", 20, strong_etag), "q2", "etag_mismatch", None),
        (make_revisit_record("g", "q", 20, weak_etag), "q2", "resolved", large_payload),
        (make_revisit_record("h", "r", 20), "r1", "resolved", b""),
        (make_revisit_record("i", "q", 10), None, "no_response", None),
        (make_revisit_record("j", "p", None), None, "no_response", None),
        (make_revisit_record("k", None, 20), None, "no_response", None),
    ]
    archive = with_clashing_columns(
        table(spark, records + [case[0] for case in cases], WARC_RECORD_SCHEMA)
    )
    actual = collect_sorted_rows(
        resolve_revisits(archive), "record_id", "response_id", "outcome", "payload"
    )
    assert actual == [(record[0], *result) for record, *result in cases]


def test_only_permitted_headers_are_replaced(spark):
    preserved_headers = [("Content-Length", "9"), ("Server", "old"), ("X-Hop", "old")]
    updated_headers = [("set-cookie", "c"), ("Set-Cookie", "d"), ("Age", "1")]
    ignored_headers = [
        ("content-length", "0"),
        ("Connection", "close, X-Hop"),
        ("X-Hop", "new"),
    ]
    records = [
        make_response_record(
            "r", "p", 1, ("Set-Cookie", "a"), *preserved_headers, ("Set-Cookie", "b")
        ),
        make_revisit_record(
            "v", "p", 2, *ignored_headers, *updated_headers, (None, None)
        ),
    ]
    (row,) = resolve_revisits(table(spark, records, WARC_RECORD_SCHEMA)).collect()
    assert list(map(tuple, row.headers)) == preserved_headers + updated_headers


def test_skewed_url_is_resolved_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    records = []
    latest_payloads = {}
    expected = []
    for epoch_seconds in range(1, 3000):
        page = rng.choice(["hot"] * 20 + ["a", "m", "z"])
        record_id = f"{epoch_seconds:04d}"
        if rng.random() < (0.001 if page == "hot" else 0.05):
            records.append(make_response_record(record_id, page, epoch_seconds))
            latest_payloads[page] = record_id.encode()
        else:
            records.append(make_revisit_record(record_id, page, epoch_seconds))
            expected.append((record_id, latest_payloads.get(page)))
    rng.shuffle(records)
    actual = resolve_revisits(table(spark, records, WARC_RECORD_SCHEMA))
    assert (
        "hot" in latest_payloads
        and collect_sorted_rows(actual, "record_id", "payload") == expected
    )


def test_empty_archive_returns_no_revisits(spark):
    assert resolve_revisits(parse_records(table(spark, [], "record binary"))).isEmpty()
