"""Replay tables through the streaming jobs, restarting each job once from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.jobs.ingest import RECORDS_TABLE
from filedrop.operators.contents import with_checksum
from filedrop.operators.listing import walk_tree
from filedrop.plans.exports import AMOUNT_COLUMNS
from filedrop.plans.sandbox import sandbox, walk_endpoints
from filedrop.scratch import new_folder
from filedrop.sources.exported import read_exports
from filedrop.sources.replay import replay
from filedrop.sources.tables import read_table
from filedrop.state import VersionedTable
from filedrop.streaming.confirmations import VERDICTS_TABLE, confirm_uploads
from filedrop.streaming.exports import export_batches
from filedrop.streaming.inboxes import deliver_to_inboxes, read_inbox_winners
from filedrop.streaming.ingest import ingest_arrivals
from filedrop.streaming.job import StreamJob
from filedrop.streaming.monitoring import (
    ANNOUNCEMENTS_TABLE,
    HEALTH_TABLE,
    announce_versions,
    track_hourly_health,
)
from filedrop.trees import STORE

_OUTCOME_COLUMNS = ["attempt_id", "endpoint_id", "status", "bytes"]


def drain_with_restart(job: StreamJob) -> None:
    """Commit one micro-batch and stop, then restart from the checkpoint and run to completion."""
    checkpoint = new_folder(job.rows.sparkSession, "stream")
    job.drain(checkpoint, max_batches=1)
    job.drain(checkpoint)


def stream_export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each micro-batch of outbound rows to its own file, then aggregate all files by feed."""
    rows = read_table(spark, data_dir, "outbound_rows").select(*AMOUNT_COLUMNS)
    trees = sandbox(spark, data_dir)
    drain_with_restart(
        export_batches(
            replay(rows), trees[STORE].locate("batch_{batch}.csv.gz"), header=True
        )
    )
    return (
        read_exports(walk_tree(spark, trees), trees, rows.schema, ["name"], header=True)
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("row_id").alias("n_distinct"),
            F.sum("amount").alias("amount_sum"),
        )
    )


def stream_deliver_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload to flat inboxes as requests arrive, and return each inbox file with its latest valid request."""
    trees = sandbox(spark, data_dir, "endpoints", "store_files")
    tables = VersionedTable(spark)
    drain_with_restart(
        deliver_to_inboxes(
            replay(read_table(spark, data_dir, "transfer_requests")), trees, tables
        )
    )
    files = with_checksum(
        walk_endpoints(read_table(spark, data_dir, "endpoints"), trees), trees
    )
    joined = files.join(
        read_inbox_winners(tables).withColumnRenamed("dest_tree", "tree"),
        ["tree", "name"],
        "left",
    )
    return joined.select(
        "endpoint_id", "name", "request_id", "bytes", "sha256", "n_requests"
    )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest inbound files as they arrive, then aggregate the loaded records by feed and day."""
    tables = VersionedTable(spark)
    feeds = read_table(spark, data_dir, "feeds")
    drain_with_restart(
        ingest_arrivals(
            replay(read_table(spark, data_dir, "remote_files")), feeds, tables
        )
    )
    return (
        tables.read(RECORDS_TABLE)
        .groupBy("feed_id", F.expr("date(updated_at) AS record_day"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("name").alias("n_files"),
            F.sum("points").alias("points_sum"),
        )
    )


def stream_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one event per remote file version, deduplicating across repeated listings."""
    tables = VersionedTable(spark)
    listings = read_table(spark, data_dir, "remote_listings").drop("feed_id", "name")
    drain_with_restart(announce_versions(replay(listings), tables))
    return tables.read(ANNOUNCEMENTS_TABLE)


def stream_transfer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly failure counts and alerts per endpoint as transfer attempts are logged."""
    tables = VersionedTable(spark)
    log = read_table(spark, data_dir, "transfer_log").select(
        *_OUTCOME_COLUMNS, "started_at"
    )
    drain_with_restart(track_hourly_health(replay(log), tables))
    return tables.read(HEALTH_TABLE)


def stream_confirm_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match completed uploads with remote listings, regardless of arrival order."""
    log = read_table(spark, data_dir, "transfer_log").select(
        *_OUTCOME_COLUMNS, "op", "dest", "ended_at"
    )
    listings = read_table(spark, data_dir, "remote_listings").drop(
        "feed_id", "name", "modified_time"
    )
    tables = VersionedTable(spark)
    drain_with_restart(confirm_uploads(replay(log), replay(listings), tables))
    return tables.read(VERDICTS_TABLE)
