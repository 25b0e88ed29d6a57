"""Tests that run plans on small synthetic inputs and compare the output with hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from filedrop.plans import history, requests, trees
from filedrop.session import parse_schema
from filedrop.sources.tables import SCHEMAS
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, to_tuples


def march_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 3, day, hour)


def to_epoch_seconds(timestamp: datetime) -> int:
    return int(timestamp.replace(tzinfo=UTC).timestamp())


def make_listing_row(
    day: int, name: str, size=1, time=1, feed_id=1, is_dir=False
) -> dict:
    entry = {
        "path": f"d/{name}",
        "name": name,
        "size": size,
        "modified_time": time,
        "is_dir": is_dir,
    }
    return {
        "feed_id": feed_id,
        "endpoint_id": 1,
        "listed_at": march_datetime(day),
        **entry,
    }


def attempt(
    attempt_id: int, start_hour: int, end_hour: int | None = None, **overrides
) -> dict:
    defaults = {
        "transfer_id": attempt_id,
        "op": "get",
        "endpoint_id": 1,
        "src": "a",
        "dest": "b",
        "status": "done",
    }
    return {
        "attempt_id": attempt_id,
        "started_at": march_datetime(1, start_hour),
        "ended_at": end_hour and march_datetime(1, end_hour),
        **defaults,
        **overrides,
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, **tables):
        column_names = {table: parse_schema(SCHEMAS[table]).names for table in tables}
        rows = {
            table: [tuple(map(row.get, column_names[table])) for row in tables[table]]
            for table in tables
        }
        return to_tuples(plan(spark, write_tables(tmp_path, rows)))

    return run_plan


def test_arrivals_are_classified_by_deadline(run):
    feed = {
        "feed_id": 1,
        "direction": "inbound",
        "file_name": "{date}",
        "due_minute": 60,
    }
    feed["starts_on"] = date(2025, 3, 11)
    on_time = to_epoch_seconds(march_datetime(11, 1))
    late = to_epoch_seconds(march_datetime(12, 1)) + 1
    listings = [
        make_listing_row(12, "20250311", time=on_time + 9),
        make_listing_row(13, "20250311", time=on_time),
    ]
    listings += [
        make_listing_row(13, "20250312", time=late),
        make_listing_row(14, "20250313", time=None),
    ]
    listings += [make_listing_row(14, "20250314", is_dir=True)]
    assert sorted(
        run(history.check_feed_arrivals, feeds=[feed], remote_listings=listings)
    ) == [
        (1, date(2025, 3, 11), "20250311", on_time, "on_time", None),
        (1, date(2025, 3, 12), "20250312", late, "late", 1),
        (1, date(2025, 3, 13), "20250313", None, "unknown", None),
        (1, date(2025, 3, 14), "20250314", None, "missing", None),
    ]


def test_reappearing_file_is_reported_as_added(run):
    listings = [
        make_listing_row(1, "a"),
        make_listing_row(2, "a", size=None),
        make_listing_row(3, "a", 2, 2),
    ]
    listings += [make_listing_row(5, "a", is_dir=True), make_listing_row(6, "a")]
    assert sorted(run(history.listing_changes, remote_listings=listings * 2)) == [
        (1, march_datetime(3), "a", march_datetime(2), "changed", None, 2),
        (1, march_datetime(5), "a", march_datetime(3), "removed", 2, None),
        (1, march_datetime(6), "a", march_datetime(5), "added", None, 1),
    ]


def test_only_files_unchanged_in_two_scans_are_settled(run):
    listings = [
        make_listing_row(1, "a"),
        make_listing_row(2, "b", 0),
        make_listing_row(2, "c", time=None),
        make_listing_row(2, "d", time=2),
    ]
    listings += [
        make_listing_row(3, "a"),
        make_listing_row(3, "b", 0),
        make_listing_row(3, "c"),
        make_listing_row(3, "d"),
    ]
    actual = run(
        history.find_settled_files,
        feeds=[{"feed_id": 1, "direction": "inbound"}],
        remote_listings=listings,
    )
    assert {row[1]: row[-1] for row in actual} == {
        "a": "new",
        "b": "settled",
        "c": "unknown",
        "d": "changing",
    }


def test_sizes_beyond_five_deviations_are_flagged_as_outliers(run):
    listings = [
        make_listing_row(1, f"{size}.csv", size) for size in (80, 90, 100, 110, 500)
    ]
    listings += [make_listing_row(8, f"{size}.csv", size) for size in (49, 50, 151)] + [
        make_listing_row(8, "x.csv", feed_id=2)
    ]
    assert sorted(run(history.flag_unusual_file_sizes, remote_listings=listings)) == [
        (1, "151.csv", 151, 100, 10, "too_large"),
        (1, "49.csv", 49, 100, 10, "too_small"),
        (1, "50.csv", 50, 100, 10, "usual"),
        (2, "x.csv", 1, None, None, "unknown"),
    ]


def test_peak_connections_treats_end_time_as_exclusive(run):
    log = [
        attempt(1, 1, 3),
        attempt(2, 2, 5),
        attempt(3, 3, 5),
        attempt(4, 4, 6),
        attempt(5, 4),
        attempt(6, 6, 7),
    ]
    actual = run(
        history.peak_connections,
        endpoints=[{"endpoint_id": 1, "max_connections": 1}],
        transfer_log=log * 2,
    )
    assert actual == [(1, date(2025, 3, 1), 3, march_datetime(1, 4), 3)]


def test_outage_requires_five_consecutive_failures(run):
    statuses = (
        ["failed"] * 4 + ["done", "failed", None, "missing"] + ["failed"] * 4 + ["done"]
    )
    log = [
        attempt(n, n, status=status, transfer_id=n % 2)
        for n, status in enumerate(statuses)
    ]
    outages = run(history.find_endpoint_outages, transfer_log=log)
    assert outages == [
        (1, 5, march_datetime(1, 5), march_datetime(1, 11), 5, 2, march_datetime(1, 12))
    ]


def test_same_file_names_collide_only_when_transfers_overlap(run):
    log = [
        attempt(1, 1, 3, src="in/x"),
        attempt(2, 2, 5, op="put", dest="x", status="failed"),
    ]
    log += [attempt(3, 3, 4, src="x")]
    log += [
        attempt(4, 3, 9, src="other/x"),
        attempt(5, 1, 9, src="X"),
        attempt(6, 9, 10, src="x"),
    ]
    assert sorted(run(history.find_staging_collisions, transfer_log=log)) == [
        (1, "x", 1),
        (3, "x", 2),
        (4, "x", 2),
    ]


def test_lineage_follows_next_move_and_can_revisit_a_path(run):
    moves = [(1, "b", "early"), (2, "b", "c"), (3, "c", "b"), (4, "b", "d")]
    log = [
        attempt(10 + hour, hour, op="move", src=src, dest=dest)
        for hour, src, dest in moves
    ]
    actual = run(
        history.trace_file_moves, transfer_log=[attempt(1, 1), attempt(2, 4), *log]
    )
    assert sorted(actual) == [(1, 3, "d", march_datetime(1, 4)), (2, 0, "b", None)]


def test_retries_stop_on_missing_source_or_after_five_attempts(run):
    log = [
        attempt(1, 1, status="failed"),
        attempt(2, 1, transfer_id=1, status=None),
        attempt(3, 1, status="missing"),
    ]
    log += [attempt(4, 1), attempt(5, 2, transfer_id=4, status="failed")]
    log += [attempt(n, n, transfer_id=6, status="failed") for n in range(6, 11)]
    assert sorted(run(history.build_retry_manifest, transfer_log=log * 2)) == [
        (1, "get", 1, "a", "b", None, march_datetime(1, 1), 2, "retry"),
        (3, "get", 1, "a", "b", "missing", march_datetime(1, 1), 1, "give_up"),
        (6, "get", 1, "a", "b", "failed", march_datetime(1, 10), 5, "give_up"),
    ]


def test_usage_rolls_up_through_implicit_folders(run):
    entries = [("a/x", False, 5, b"123"), ("a/b/y", False, 7, None)]
    entries += [("a/empty", True, 9, None), ("ab/z", False, 1, b"1")]
    files = [
        dict(zip(("path", "is_dir", "modified_time", "content"), entry))
        for entry in entries
    ]
    expected = [
        ("a", 1, 3, 2, 3, 7),
        ("a/b", 2, 1, 1, 0, 7),
        ("a/empty", 2, 0, 0, 0, None),
        ("ab", 1, 1, 1, 1, 1),
    ]
    assert_same_rows(run(trees.folder_usage, store_files=files), expected)


def test_manifest_validation_applies_first_matching_rule(run):
    cases = [
        ("copy", None, "..", None, "b", "bad_op"),
        ("get", 9, "a", None, "/b", "bad_path"),
        ("put", None, "a", 9, "b", "bad_endpoint"),
        ("get", 1, "a", None, "twice/", "dest_repeated"),
        ("move", None, "b", None, "twice", "dest_repeated"),
        ("put", None, "c", 1, "a", "dest_is_source"),
        ("move", None, "c", None, "d", "source_contested"),
        ("relay", 1, "a", 1, "twice", "ok"),
    ]
    column_names = (
        "request_id",
        "op",
        "src_endpoint_id",
        "src",
        "dest_endpoint_id",
        "dest",
    )
    manifest = [
        dict(zip(column_names, (request_id, *case)))
        for request_id, case in enumerate(cases)
    ]
    actual = run(
        requests.validate_transfer_manifest,
        endpoints=[{"endpoint_id": 1}],
        transfer_requests=manifest,
    )
    assert sorted(actual) == [
        (request_id, case[0], case[-1]) for request_id, case in enumerate(cases)
    ]


def test_consolidation_keeps_source_on_conflict_and_is_noop_without_target(run):
    endpoints = [
        {"endpoint_id": n, "scheme": scheme, "host": "h"}
        for n, scheme in enumerate(["gs", "sftp", "s3a"])
    ]
    locations = [(0, "_a"), (0, "b/c"), (1, "d"), (2, "migrated/0/b")]
    files = [
        {"endpoint_id": n, "path": path, "is_dir": False, "modified_time": 1}
        for n, path in locations
    ]
    actual = run(trees.consolidate_buckets, endpoints=endpoints, remote_files=files)
    assert sorted((*row[:5], row[6]) for row in actual) == [
        (0, "_a", "s3a://h/migrated/0/_a", "done", 0, False),
        (0, "b/c", "s3a://h/migrated/0/b/c", "failed", None, True),
    ]
    assert (
        run(trees.consolidate_buckets, endpoints=endpoints[:2], remote_files=files)
        == []
    )
