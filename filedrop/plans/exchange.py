"""Upload, collect, mirror and reconcile feed folders."""

from __future__ import annotations

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.functions.dialects import VERBATIM_TEXT_OPTIONS
from filedrop.jobs.deliveries import (
    CONTROL_SUFFIX,
    empty_outboxes,
    plan_outbox_uploads,
    upload_with_control_files,
)
from filedrop.jobs.downloads import LANDING, collect_files, fetch_new_or_changed_files
from filedrop.jobs.feeds import INBOUND, resolve_feed_settings, remote_entries
from filedrop.jobs.mirroring import mirror_inboxes, reconcile_outboxes
from filedrop.jobs.replies import REPLY_SCHEMA, upload_replies
from filedrop.operators.contents import with_checksum, with_content
from filedrop.operators.copying import RunPaused
from filedrop.operators.listing import walk_tree
from filedrop.operators.skew import skew_join
from filedrop.plans.sandbox import (
    checksum_feed_files,
    sandbox,
    walk_endpoints,
    with_source_exists,
)
from filedrop.scratch import new_working_tree
from filedrop.session import parse_schema
from filedrop.sources.exported import read_exports
from filedrop.sources.tables import read_table
from filedrop.state import Journal, VersionedTable

_FILE_KEYS = ["feed_id", "name"]


def deliver_with_control_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload each feed's exports, each followed by its checksum control file, and return the control files' text."""
    trees = sandbox(spark, data_dir, "store_files")
    uploaded = upload_with_control_files(
        read_table(spark, data_dir, "feeds"), trees
    ).where("status = 'done'")
    control_files = uploaded.withColumns(
        {"tree": F.col("dest_tree"), "path": F.concat("dest", F.lit(CONTROL_SUFFIX))}
    )
    control_contents = with_source_exists(with_content(control_files, trees), trees)
    return control_contents.selectExpr(
        *_FILE_KEYS, "bytes", "string(content) AS control_text", "src_left"
    )


def answer_inbound_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload replies telling each sender which members in its files are known, and read them back from its endpoint."""
    feeds, profiles = (
        read_table(spark, data_dir, name) for name in ("feeds", "member_profiles")
    )
    trees = sandbox(spark, data_dir, "endpoints", "remote_files").with_tree(
        LANDING, new_working_tree(spark, LANDING)
    )
    receipts = upload_replies(
        feeds, profiles, trees, folder=f"replies-{uuid.uuid4().hex}"
    )
    replies = receipts.where("status = 'done'").selectExpr(
        *_FILE_KEYS, "dest_tree AS tree", "dest AS path", "bytes"
    )
    return read_exports(
        replies,
        trees,
        parse_schema(REPLY_SCHEMA),
        _FILE_KEYS,
        numbered=True,
        header=True,
        **VERBATIM_TEXT_OPTIONS,
    )


def collect_inbound_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download and delete the senders' data files, and report the local copies and what remains on the remote."""
    feeds = read_table(spark, data_dir, "feeds")
    trees = sandbox(spark, data_dir, "remote_files")
    source_status = with_source_exists(
        collect_files(feeds, trees), trees, "remote_left"
    ).select(*_FILE_KEYS, "remote_left")
    remaining_counts = (
        remote_entries(resolve_feed_settings(feeds, INBOUND), trees)
        .groupBy("feed_id")
        .agg(F.count("*").alias("n_left"))
    )
    downloaded = checksum_feed_files(walk_tree(spark, trees, LANDING), trees)
    return skew_join(
        downloaded.join(source_status, _FILE_KEYS, "left"),
        remaining_counts,
        ["feed_id"],
        "left",
    ).fillna({"n_left": 0})


def resume_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause a bulk upload about halfway, resume it from its journal, and return the delivered files."""
    feeds = read_table(spark, data_dir, "feeds")
    trees = sandbox(spark, data_dir, "store_files")
    journal = Journal(spark)
    dest_hash = F.xxhash64("dest")
    median_hash = (
        plan_outbox_uploads(feeds, trees, journal)
        .agg(F.percentile_approx(dest_hash.cast("double"), 0.5))
        .first()[0]
    )
    with suppress(RunPaused):
        empty_outboxes(feeds, trees, journal, hold=dest_hash > F.lit(median_hash))
    receipts = (
        with_source_exists(empty_outboxes(feeds, trees, journal), trees)
        .groupBy(*_FILE_KEYS)
        .agg(
            F.max("status").alias("status"),
            F.count("*").alias("n_receipts"),
            F.max("src_left").alias("src_left"),
        )
    )
    delivered = checksum_feed_files(walk_endpoints(feeds, trees), trees)
    return delivered.join(receipts, _FILE_KEYS, "left").select(
        *_FILE_KEYS, "status", "bytes", "sha256", "n_receipts", "src_left"
    )


def fetch_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally download the data files that are new or changed according to the transfer log."""
    feeds, transfer_log = (
        read_table(spark, data_dir, name) for name in ("feeds", "transfer_log")
    )
    trees = sandbox(spark, data_dir, "remote_files")
    fetch_reasons = fetch_new_or_changed_files(
        feeds, transfer_log, trees, VersionedTable(spark)
    ).select(*_FILE_KEYS, "reason")
    return fetch_reasons.join(
        checksum_feed_files(walk_tree(spark, trees, LANDING), trees),
        _FILE_KEYS,
        "right",
    )


def mirror_inbound_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync each landing folder with its remote folder and return the outcome for each file."""
    trees = sandbox(spark, data_dir, "store_files", "remote_files")
    outcomes = mirror_inboxes(read_table(spark, data_dir, "feeds"), trees)
    return with_checksum(outcomes, trees).select(*_FILE_KEYS, "outcome", "sha256")


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each outbound feed's local exports, byte for byte, with the recipient's copies."""
    return reconcile_outboxes(
        read_table(spark, data_dir, "feeds"),
        sandbox(spark, data_dir, "store_files", "remote_files"),
    )
