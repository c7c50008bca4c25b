"""Test WARC reading and revisit resolution on a synthetic archive with a brute-force reference."""

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.llm.corpus import make_df, with_conflicting_columns
from tillsight.llm.revisits import resolve_revisits
from tillsight.llm.warc import canonical_url, parse_records, read_warc

NEW_YEAR = datetime(2024, 1, 1)
NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(name, kind, url, second, status, http=(), warc=(), payload=b""):
    block = "\r\n".join([f"HTTP/1.1 {status} Fine", *http, "", ""]).encode() + payload
    timestamp = (
        "never" if second is None else f"{NEW_YEAR + timedelta(seconds=second):%FT%TZ}"
    )
    fields = [
        f"WARC-Type: {kind}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {timestamp}",
        *warc,
    ]
    fields += [f"WARC-Record-ID: {name}"] * bool(name) + [
        f"Content-Length: {len(block)}"
    ]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block


def response(name, host, second, *http, status=200, **more):
    more.setdefault("payload", (name or "nameless").encode())
    return record(name, "response", f"http://{host}/", second, status, http, **more)


def revisit(name, host, second, *http, warc=()):
    return record(
        name, "revisit", f"http://{host}", second, 304, http, [NOT_MODIFIED, *warc]
    )


def collect_resolved_revisits(spark, records, **options):
    raw_df = with_conflicting_columns(
        make_df(spark, [(raw_record,) for raw_record in records], "record binary")
    )
    return resolve_revisits(
        with_conflicting_columns(parse_records(raw_df)), **options
    ).collect()


def test_resolves_to_latest_prior_response_across_periods(spark):
    rng = random.Random(6)
    captures = [
        (
            f"id{n:03}",
            rng.choice(["hot"] * 8 + ["a", "b"]),
            rng.randrange(400),
            rng.random() < 0.15,
        )
        for n in range(500)
    ]
    records = [
        (response if is_response else revisit)(*capture)
        for *capture, is_response in captures
    ]
    responses = [capture[:3] for capture in captures if capture[3]]
    expected = {}
    for record_id, host, second, is_response in captures:
        candidates = [
            (ts, response_id)
            for response_id, response_host, ts in responses
            if response_host == host and ts < second
        ]
        if not is_response:
            expected[record_id] = max(candidates)[1].encode() if candidates else None
    actual = collect_resolved_revisits(spark, records, period_seconds=10)
    assert (
        len(actual) == len(expected)
        and {row.record_id: row.payload for row in actual} == expected
    )


def test_outcomes_for_edge_case_records(spark):
    binary_payload = bytes(range(256)) * 8000 + b"\r\n\r\nend"
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    digest = "WARC-Payload-Digest: sha1:AA"
    original = response(
        "a", "a", 1, 'ETag: "1"', last_modified, warc=[digest], payload=binary_payload
    )
    records = [
        original,
        original,
        response("cut", "a", 2, 'ETag: "2"', warc=["WARC-Truncated: length"]),
        response("gone", "a", 3, status=404),
        revisit("weak", "A:80/?utm_source=x#top", 9, 'etag: W/"1"'),
        revisit("weak", "A:80/?utm_source=x#top", 9, 'etag: W/"1"'),
        revisit("stale", "a", 9, 'ETag: "0"', last_modified),
        revisit("dated", "a", 9, last_modified, warc=["WARC-Payload-Digest: md5:BB"]),
        revisit("digest", "a", 9, 'ETag: "1"', warc=["WARC-Payload-Digest: sha1:BB"]),
        revisit("bare", "a", 9),
        revisit("simultaneous", "a", 1),
        revisit("timeless", "a", None),
        revisit("nowhere", "", 9),
        response(None, "b", 1, payload=b""),
        response(None, "c", 1),
        revisit(None, "b", 2),
        record("other", "request", "http://a/", 9, 200),
        b"",
        b"\xff\xfe",
        None,
    ]
    actual = collect_resolved_revisits(spark, records)
    assert len(actual) == 10
    assert {
        row.record_id: (row.outcome, row.validator, row.payload) for row in actual
    } == {
        "weak": ("resolved", "etag", binary_payload),
        "stale": ("validator_mismatch", "etag", None),
        "dated": ("resolved", "last_modified", binary_payload),
        "digest": ("validator_mismatch", "payload_digest", None),
        "bare": ("unvalidated", None, binary_payload),
        "simultaneous": ("no_original", None, None),
        "timeless": ("unreadable", None, None),
        "nowhere": ("unreadable", None, None),
        None: ("unvalidated", None, b""),
    }


def test_only_permitted_headers_are_refreshed(spark):
    original_headers = [
        "Content-Length: 1",
        "Vary: a",
        "Vary: b",
        "Link: x,\r\n y",
        "Age: 5",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "VARY: c",
        "Connection: close",
        "Expires: 12:30",
    ]
    (row,) = collect_resolved_revisits(
        spark,
        [
            response("a", "a", 1, *original_headers),
            revisit("b", "a", 2, *revisit_headers),
        ],
    )
    assert row.headers == [
        ("content-length", "1"),
        ("link", "x, y"),
        ("age", "5"),
        ("vary", "c"),
        ("expires", "12:30"),
    ]


def test_empty_input(spark):
    assert collect_resolved_revisits(spark, []) == []


def test_canonical_urls(spark):
    expected = {
        "<HTTP://me@Example.COM:80>": "http://example.com/",
        "https://example.com:443/A?b=2&utm_term=x&a=1#c": "https://example.com/A?a=1&b=2",
        "https://example.com:80/?": "https://example.com:80/",
        "dns:example.com": None,
        None: None,
    }
    urls_df = make_df(spark, [(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == expected
    )


def test_reads_plain_gzipped_and_truncated_warc_files(spark, tmp_path):
    records = [
        response("a", "a", 1, payload=b"\r\n\r\nWARC/1.1\r\n\xff"),
        revisit("b", "a", 2),
    ]
    serialized = [raw_record + b"\r\n\r\n" for raw_record in records]
    (tmp_path / "plain.warc").write_bytes(b"".join(serialized))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, serialized)))
    (tmp_path / "cut.warc").write_bytes(b"".join(serialized)[:-20])
    records_by_file = {}
    for path, raw_record in read_warc(spark, str(tmp_path)).collect():
        records_by_file.setdefault(path.rpartition("/")[2], []).append(raw_record)
    assert records_by_file["plain.warc"] == records_by_file["packed.warc.gz"] == records
    assert records_by_file["cut.warc"] == [records[0], None]
