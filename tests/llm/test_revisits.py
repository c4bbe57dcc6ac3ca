"""Tests for reading WARC files and resolving revisit records. All crawl data is synthetic."""

import gzip
from datetime import datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from hiremill.llm.revisits import canonical_url, resolve_revisits
from hiremill.llm.warc import RECORD_SCHEMA, read_warc
from tests.compare import assert_same_rows, plain

PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def record(record_id, page, offset_seconds, headers=None, payload=None, **overrides):
    """Build a revisit record, or a response record if a payload is given."""
    return {
        "record_id": record_id,
        "warc_type": "revisit" if payload is None else "response",
        "target_uri": page and f"https://example.org/{page}",
        "warc_date": (
            None
            if offset_seconds is None
            else START + timedelta(seconds=offset_seconds)
        ),
        "profile": PROFILE if payload is None else None,
        "http_status": 304 if payload is None else 200,
        "http_headers": headers and list(headers.items()),
        "payload": payload,
        **overrides,
    }


def resolved(spark, records):
    colliding_columns = dict.fromkeys(
        ("url", "original", "outcome", "headers", "slice"), lit("x")
    )
    return resolve_revisits(
        spark.createDataFrame(records, RECORD_SCHEMA).withColumns(colliding_columns)
    )


def written(fields, block):
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_canonicalizes_url_variants(spark):
    cases = [
        (
            "<HTTP://me@WWW.Example.org:80?b=2&utm_source=x&a=1#top>",
            "example.org/?a=1&b=2",
        ),
        ("https://example.org.:443/A/b?", "example.org/A/b"),
        ("https://m.example.org:8080/a/", "m.example.org:8080/a/"),
        *(("dns:example.org", None), ("", None), (None, None)),
    ]
    urls = spark.createDataFrame(cases, "url STRING, expected STRING")
    assert_same_rows(urls.select("url", canonical_url(urls.url)), cases)


def test_resolves_revisit_across_files_and_merges_headers(spark, tmp_path):
    body = b"WARC/1.1\r\n\r\n" + bytes(range(256)) * 4000
    base_fields = {
        "WARC-Target-URI": "http://example.org/",
        "WARC-Date": "2026-03-01T10:00:00Z",
    }
    response_headers = b'HTTP/1.1 200 OK\r\nETag: "1"\r\nAge: 1\r\nage: 2\r\nContent-Type: a/b;\r\n c\r\n\r\n'
    revisit_headers = b'HTTP/1.1 304\r\netag: "1"\r\nAge: 9\r\nContent-Type: d\r\n'
    revisit_headers += b"Connection: Hop\r\nHop: 1\r\n"
    revisit_fields = {
        **base_fields,
        "WARC-Date": "2026-03-01T10:00:00.5Z",
        "WARC-Profile": PROFILE,
    }
    first_crawl = [
        written({"WARC-Type": "warcinfo"}, b"a"),
        written({"WARC-Type": "response", **base_fields}, response_headers + body),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, first_crawl)))
    (tmp_path / "b.warc").write_bytes(
        written({"WARC-Type": "revisit", **revisit_fields}, revisit_headers)
    )
    (page,) = resolve_revisits(read_warc(spark, str(tmp_path))).collect()
    assert page.outcome == "resolved" and page.payload == body
    assert plain(page.http_headers) == (
        ("Content-Type", "a/b; c"),
        ("etag", '"1"'),
        ("Age", "9"),
    )
    (tmp_path / "c.warc").write_bytes(first_crawl[1][:-100])
    with pytest.raises(PythonException, match="c.warc ends within a record"):
        read_warc(spark, str(tmp_path)).collect()


def test_revisit_outcomes_for_http_validators_and_edge_cases(spark):
    validators = {"ETag": '"1"', "Last-Modified": "Monday"}
    other_records = [
        *[record("a", "p", 0, validators, b"old")] * 2,
        record("b", "p", 0, validators, b"tied", payload_digest="sha1:AA"),
        record("partial", "p", 5, validators, b"pa", http_status=206),
        record("cut", "p", 6, validators, b"cu", truncated="length"),
        record("weak", "q", 0, {"ETag": 'W/"1"', None: None}, b""),
        record(None, None, 0, None, b"nowhere"),
        record(
            "by digest", "p", 9, profile="http://example.org/identical-payload-digest"
        ),
        dict.fromkeys(record("", "", 0)),
    ]
    cases = [
        *[
            (
                record("twice", "p", 9, validators, payload_digest="sha1:aa"),
                "resolved",
                b"tied",
            )
        ]
        * 2,
        (
            record("weakly", "p", 9, {"ETag": 'W/"1"', "Last-Modified": "x"}),
            "resolved",
            b"tied",
        ),
        (record("dated", "p", 9, {"Last-Modified": "Monday"}), "resolved", b"tied"),
        (record(None, "q", 9, profile=None), "resolved", b""),
        (
            record("changed", "p", 9, {"Last-Modified": "Friday"}),
            "validator_mismatch",
            None,
        ),
        (record("tagged", "p", 9, warc_etag='"2"'), "validator_mismatch", None),
        (record("stronger", "q", 9, {"ETag": '"1"'}), "validator_mismatch", None),
        (
            record("digest", "p", 9, validators, payload_digest="sha1:BB"),
            "digest_mismatch",
            None,
        ),
        (record("simultaneous", "p", 0, validators), "no_original", None),
        (record("undated", "p", None, validators), "no_original", None),
        (record("no url", None, 9), "no_original", None),
    ]
    result = resolved(spark, other_records + [case[0] for case in cases])
    expected = [(case[0]["record_id"], *case[1:]) for case in cases]
    assert_same_rows(result.select("record_id", "outcome", "payload"), expected)


def test_skewed_url_matches_brute_force_history_lookup(spark, nothing_is_small):
    random = Random(15)
    visits = [
        (
            f"{n:04}",
            random.choice("aaaabc"),
            random.randrange(-50, 50) * random.choice([1, 600]),
        )
        for n in range(600)
    ]
    responses, revisits = visits[:90], visits[90:]
    records = [record(*v, payload=b"x") for v in responses] + [
        record(*v) for v in revisits
    ]
    expected = [
        (
            record_id,
            max(
                ((t, n) for n, p, t in responses if p == page and t < revisit_time),
                default=(0, None),
            )[1],
        )
        for record_id, page, revisit_time in revisits
    ]
    assert_same_rows(
        resolved(spark, records).select("record_id", "original_id"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []).collect() == []
