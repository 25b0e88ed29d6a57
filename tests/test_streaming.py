"""Tests for streaming jobs with controlled arrival order and restarts between micro-batches."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from filedrop import STORE, VersionedTable
from filedrop.jobs.ingest import RECORDS_TABLE
from filedrop.session import parse_schema, create_literal_df
from filedrop.sources.replay import replay
from filedrop.sources.tables import SCHEMAS
from filedrop.streaming import confirmations
from filedrop.streaming.confirmations import VERDICTS_TABLE, confirm_uploads
from filedrop.streaming.exports import export_batches
from filedrop.streaming.inboxes import (
    deliver_to_inboxes,
    read_inbox_winners,
    read_quarantined_requests,
)
from filedrop.streaming.ingest import ingest_arrivals
from filedrop.streaming.monitoring import (
    ANNOUNCEMENTS_TABLE,
    HEALTH_TABLE,
    announce_versions,
    track_hourly_health,
)
from tests.support import Stopped, read_tree_files, populate_tree, to_tuples

NOON = datetime(2025, 3, 8, 12)


class StreamSource:
    """A Parquet streaming source for one table. Tests append rows as dicts keyed by column name."""

    def __init__(self, spark, folder, name: str):
        self._spark = spark
        self._folder = folder / name
        self._ddl = SCHEMAS[name]
        self._folder.mkdir()
        self.stream = spark.readStream.schema(self._ddl).parquet(str(self._folder))

    def add(self, *rows: dict) -> None:
        values = [tuple(map(row.get, parse_schema(self._ddl).names)) for row in rows]
        create_literal_df(self._spark, values, self._ddl).write.mode("append").parquet(
            str(self._folder)
        )


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


def crash_and_resume(job, checkpoint: str) -> None:
    """Simulate the worst-case crash, after a batch is processed but before Spark commits it, then resume."""

    def handle_then_crash(batch_df, batch_id: int) -> None:
        job.handle(batch_df, batch_id)
        raise Stopped

    with pytest.raises(StreamingQueryException, match="Stopped"):
        replace(job, handle=handle_then_crash).drain(checkpoint)
    job.drain(checkpoint)


def test_bounded_run_commits_processed_batches_and_next_run_resumes(
    spark, tmp_path, checkpoint
):
    batch_ids = []
    job = export_batches(
        replay(spark.range(9, numPartitions=1)), f"{tmp_path}/{{batch}}.csv"
    )
    job = replace(job, handle=lambda batch_df, batch_id: batch_ids.append(batch_id))
    job.drain(checkpoint, max_batches=1)
    assert batch_ids == [0]
    job.drain(checkpoint)
    assert batch_ids == [0, 1, 2]


def test_exports_one_numbered_file_per_batch(spark, tmp_path, checkpoint):
    source = StreamSource(spark, tmp_path, "outbound_rows")
    job = export_batches(
        source.stream.select("row_id"), f"{tmp_path}/out/b_{{batch}}.csv", header=True
    )
    for row_id in (5, 6):
        source.add({"row_id": row_id})
        crash_and_resume(job, checkpoint)
    assert read_tree_files(tmp_path / "out") == {
        "b_0.csv": b"row_id\n5\n",
        "b_1.csv": b"row_id\n6\n",
    }


def test_late_older_request_does_not_overwrite_newer_file(
    spark, trees, tmp_path, checkpoint
):
    populate_tree(trees[STORE], {"old": b"old", "new": b"new"})
    requests = StreamSource(spark, tmp_path, "transfer_requests")
    tables = VersionedTable(spark)
    job = deliver_to_inboxes(requests.stream, trees, tables)
    newer = {
        "request_id": 1,
        "op": "put",
        "src": "new",
        "dest_endpoint_id": 1,
        "dest": "a/x",
        "requested_at": NOON,
    }
    requests.add(newer)
    crash_and_resume(job, checkpoint)
    requests.add(
        newer | {"request_id": 2, "src": "old", "requested_at": NOON - timedelta(1)},
        newer | {"request_id": 3, "src": "absent"},
    )
    crash_and_resume(job, checkpoint)
    assert read_tree_files(trees["1"]) == {"x": b"new"}
    assert to_tuples(read_inbox_winners(tables).select("request_id", "n_requests")) == [
        (1, 2)
    ]
    assert to_tuples(
        read_quarantined_requests(tables).select("request_id", "problem")
    ) == [(3, "the source is not a file")]


def test_late_and_duplicate_attempts_are_counted_once_in_event_time_hour(
    spark, tmp_path, checkpoint
):
    log = StreamSource(spark, tmp_path, "transfer_log")
    tables = VersionedTable(spark)
    job = track_hourly_health(log.stream, tables)
    week_later = NOON + timedelta(7)
    for batch in (
        [(1, NOON), (2, week_later)],
        [(1, NOON), (3, NOON), (4, NOON + timedelta(minutes=59))],
    ):
        log.add(
            *[
                {"attempt_id": attempt_id, "endpoint_id": 1, "started_at": ts}
                for attempt_id, ts in batch
            ]
        )
        crash_and_resume(job, checkpoint)
    assert sorted(to_tuples(tables.read(HEALTH_TABLE))) == [
        (1, NOON, 3, 3, 0, True),
        (1, week_later, 1, 1, 0, False),
    ]


def test_upload_confirmation_status_updates_as_listings_arrive(
    spark, tmp_path, checkpoint
):
    log, listings = (
        StreamSource(spark, tmp_path, name)
        for name in ("transfer_log", "remote_listings")
    )
    tables = VersionedTable(spark)
    job = confirm_uploads(log.stream, listings.stream, tables)
    log.add(
        {
            "attempt_id": 1,
            "op": "put",
            "status": "done",
            "endpoint_id": 1,
            "dest": "x",
            "bytes": 5,
            "ended_at": NOON,
        }
    )
    window_end = NOON + timedelta(hours=48)
    for listed_at, size, expected in (
        (window_end + timedelta(microseconds=1), 5, ("unseen", None)),
        (NOON, 4, ("unverified", None)),
        (window_end, 5, ("confirmed", window_end)),
    ):
        listings.add(
            {
                "endpoint_id": 1,
                "path": "x",
                "is_dir": False,
                "size": size,
                "listed_at": listed_at,
            }
        )
        crash_and_resume(job, checkpoint)
        assert to_tuples(tables.read(VERDICTS_TABLE)) == [(1, *expected)]


def test_batch_with_late_row_does_not_reprocess_intervening_days(table):
    timestamps = [NOON + timedelta(days) for days in range(40)]
    events = table(
        "attempt_id INT, at TIMESTAMP_NTZ", *enumerate(timestamps)
    ).selectExpr("*", "'x' file", "date(at) day")
    affected = confirmations._select_affected_events(
        events, events.where("attempt_id IN (3, 39)"), timedelta(hours=48)
    )
    assert sorted(row.attempt_id for row in affected.collect()) == [1, 2, 3, 37, 38, 39]


def test_version_announcements_are_deduplicated_across_restarts(
    spark, tmp_path, checkpoint
):
    listings = StreamSource(spark, tmp_path, "remote_listings")
    tables = VersionedTable(spark)
    job = announce_versions(listings.stream, tables)
    for sizes in ([1], [1, 2]):
        listing = {"endpoint_id": 1, "path": "x", "is_dir": False, "modified_time": 5}
        listings.add(*[listing | {"size": size} for size in sizes])
        crash_and_resume(job, checkpoint)
    assert sorted(row.size for row in tables.read(ANNOUNCEMENTS_TABLE).collect()) == [
        1,
        2,
    ]


def test_file_is_not_reingested_after_restart(spark, table, tmp_path, checkpoint):
    files = StreamSource(spark, tmp_path, "remote_files")
    tables = VersionedTable(spark)
    job = ingest_arrivals(
        files.stream,
        table(SCHEMAS["feeds"], (7, 1, "inbound", "", "out", "", *[None] * 7)),
        tables,
    )
    for name in ("a.csv", "b.csv"):
        files.add(
            {
                "endpoint_id": 1,
                "path": f"out/{name}",
                "is_dir": False,
                "content": b"m1,,5,2025-03-02 00:00:00",
            }
        )
        crash_and_resume(job, checkpoint)
    assert sorted(row.name for row in tables.read(RECORDS_TABLE).collect()) == [
        "a.csv",
        "b.csv",
    ]
