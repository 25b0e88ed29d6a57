"""Tests for reading WARC files and resolving revisit records. Records are synthetic, some deliberately corrupt."""

import gzip
import random
from datetime import UTC, datetime, timedelta

from filedrop import STORE
from filedrop.llm.revisits import resolve_revisits, with_canonical_url
from filedrop.llm.warc import parse_records, read_warc
from filedrop.operators import running
from tests.llm.corpora import add_conflicting_columns
from tests.support import populate_tree, to_tuples

START_TIME = datetime(2025, 3, 9, tzinfo=UTC)


def record(record_id, url, hour, status, *headers, body=b"", extra=()):
    block = "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + body
    fields = {
        "WARC-Type": "revisit" if status == 304 else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": (
            None
            if hour is None
            else f"{START_TIME + timedelta(hours=hour):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "Content-Length": len(block),
    }
    lines = [f"{key}: {value}" for key, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, *extra, "", ""]).encode() + block


def resolve_records_by_id(table, records):
    captures_df = add_conflicting_columns(
        parse_records(table("record BINARY", *zip(records)))
    )
    rows = resolve_revisits(captures_df).collect()
    assert len({row.record_id for row in rows}) == len(rows)
    return {row.record_id: row for row in rows}


def test_normalizes_urls_to_canonical_form(table):
    cases = {
        "HTTP://user@WWW.Example.org.:80/a/./b/../%7ec/?b=2&utm_source=x&a=%2f#top": "example.org/a/~c?a=%2F&b=2",
        "https://example.org": "example.org/",
        "https://example.org:8080/../A%zz?": "example.org:8080/A%zz",
        "ftp://example.org//%c3%a9": "ftp://example.org/%C3%A9",
        " ": None,
        None: None,
    }
    assert dict(with_canonical_url(table("url STRING", *zip(cases))).collect()) == cases


def test_checks_cache_validators_and_merges_only_allowed_headers(table):
    url = "http://example.org/"
    body = b"\xff\x00\r\n\r\n" * 400_000
    stored_headers = [
        'ETag: "v1"',
        "Last-Modified: Mon",
        "Vary: a",
        "Vary: b",
        "Content-Type: text/html;",
        "\tcharset=x",
    ]
    records = [
        *[record("full", url, 1, 200, *stored_headers, body=body)] * 2,
        record("error", url, 2, 500),
        record("capped", url, 2, 200, extra=["WARC-Truncated: length"]),
        record("cut", url, 2, 200, body=b"whole")[:-1],
        *[
            record(
                "tag",
                url,
                3,
                304,
                'etag: W/"v1"',
                "Vary: c",
                "Content-Type: none",
                "Content-Length: 0",
            )
        ]
        * 2,
        record("time", url, 3, 304, "Last-Modified: Mon"),
        record("bare", url, 3, 304),
        record("other", url, 3, 304, 'ETag: "v2"', "Last-Modified: Mon"),
        record("same time", url, 1, 304),
        record("no time", url, None, 304),
        record(None, None, 0, 200),
        record("no url", None, 3, 304),
        b"",
        b"\xff no record",
        None,
    ]
    resolved = resolve_records_by_id(table, records)
    assert {
        record_id: (row.outcome, row.original_id, row.payload == body)
        for record_id, row in resolved.items()
    } == {
        "tag": ("validated", "full", True),
        "time": ("validated", "full", True),
        "bare": ("assumed", "full", True),
        "other": ("mismatch", "full", False),
        **dict.fromkeys(
            ["same time", "no time", "no url"], ("no_original", None, False)
        ),
    }
    merged_headers = [
        ("last-modified", "Mon"),
        ("content-type", "text/html; charset=x"),
        ("etag", 'W/"v1"'),
        ("vary", "c"),
    ]
    assert (resolved["tag"].status, resolved["tag"].headers) == (200, merged_headers)


def test_revisit_resolves_to_latest_prior_response(table, monkeypatch):
    monkeypatch.setattr(running, "STRETCH_ROWS", 16)
    rng = random.Random(0)
    pages = [max(rng.randrange(-9, 9), 0) for _ in range(600)]
    visits = [
        (f"{n:03}", page, rng.randrange(40), rng.choice([200, 304]))
        for n, page in enumerate(pages)
    ]
    records = [
        record(record_id, f"http://a.example/{page}", *rest, body=record_id.encode())
        for record_id, page, *rest in visits
    ]
    resolved = resolve_records_by_id(table, records)
    for record_id, page, hour, status in visits:
        prior_responses = [
            (-other_hour, other_id)
            for other_id, other_page, other_hour, other_status in visits
            if (other_page, other_status) == (page, 200) and other_hour < hour
        ]
        if status == 304:
            assert resolved.pop(record_id).payload == (
                min(prior_responses)[1].encode() if prior_responses else None
            )
    assert not resolved


def test_reads_archives_up_to_first_corrupt_record(table, trees):
    records = [
        record(str(n), "http://example.org/", n, 200, body=b"WARC/1.1\r\n\r\n" * n)
        for n in range(3)
    ]
    plain, gzipped = (
        b"".join(encode(raw_record + b"\r\n\r\n") for raw_record in records)
        for encode in (bytes, gzip.compress)
    )
    files = {
        "a.warc": plain,
        "b.warc.gz": gzipped,
        "cut.warc": plain[:-9],
        "cut.warc.gz": gzipped[:-30],
        "empty": b"",
    }
    populate_tree(trees[STORE], files | {"text.warc": b"plain text"})
    result_df = read_warc(
        table("path STRING", *zip([*files, "text.warc", "absent", None])), trees
    )
    valid_record_counts = {"a.warc": 3, "b.warc.gz": 3, "cut.warc": 2, "cut.warc.gz": 2}
    assert sorted(
        to_tuples(result_df.where("error IS NULL").select("path", "record"))
    ) == sorted(
        (path, raw_record)
        for path, count in valid_record_counts.items()
        for raw_record in records[:count]
    )
    failed_paths = {row.path for row in result_df.where("record IS NULL").collect()}
    assert failed_paths == {"cut.warc", "cut.warc.gz", "text.warc", "absent"}


def test_empty_table(table):
    assert resolve_records_by_id(table, []) == {}
