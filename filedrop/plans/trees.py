"""Inventory and maintenance plans that operate on entire file trees."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.functions.paths import depth, parent
from filedrop.jobs.feed_exports import BUCKET_SCHEMES
from filedrop.jobs.housekeeping import (
    archive_files,
    purge_and_prune,
    purge_by_retention,
)
from filedrop.jobs.inventory import (
    find_name_collisions,
    describe_snapshot,
    duplicate_files,
    build_inventory,
    usage_by_folder,
)
from filedrop.jobs.lanes import assign_lanes, back_up_files
from filedrop.jobs.migration import migrate_endpoints
from filedrop.jobs.recovery import recover_staging_folders
from filedrop.operators.contents import with_checksum
from filedrop.operators.export import export
from filedrop.operators.listing import with_exists
from filedrop.plans.sandbox import (
    SNAPSHOT_TIME,
    new_output_path,
    sandbox,
    walk_endpoints,
    with_source_exists,
    with_target_checksum,
)
from filedrop.sources.exported import read_export
from filedrop.sources.tables import read_table

ARCHIVE_AFTER = timedelta(days=3)
PURGE_AFTER = timedelta(days=14)


def archive_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move downloads older than three days from ``landing`` into ``archive``, partitioned by date."""
    trees = sandbox(spark, data_dir, "store_files")
    files = archive_files(
        spark, trees, "landing", "archive", SNAPSHOT_TIME - ARCHIVE_AFTER
    )
    return with_checksum(files, trees).drop("tree")


def purge_remote_by_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete remote files older than their feed's retention period, and report the space freed."""
    return purge_by_retention(
        read_table(spark, data_dir, "feeds"),
        sandbox(spark, data_dir, "remote_files"),
        SNAPSHOT_TIME,
    )


def purge_and_prune_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete store files older than two weeks, prune empty folders, and return the deleted paths."""
    trees = sandbox(spark, data_dir, "store_files")
    removed = with_exists(
        purge_and_prune(spark, trees, SNAPSHOT_TIME - PURGE_AFTER), trees
    ).where("NOT path_exists")
    return removed.selectExpr("path", "is_dir", "bytes", "height AS round_no")


def recover_staged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or discard the staging folders left in the store by interrupted exports."""
    trees = sandbox(spark, data_dir, "store_files")
    outcomes = recover_staging_folders(spark, trees).selectExpr(
        "folder",
        "n_pieces",
        "outcome",
        "IF(outcome = 'published', target, NULL) AS target",
        "folder AS path",
    )
    checked = with_exists(with_checksum(outcomes, trees, path="target"), trees)
    return checked.drop("tree", "path").withColumnRenamed("path_exists", "folder_left")


def export_store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the size, modification time and checksum of every store file to one file, sorted by path."""
    files = build_inventory(spark, sandbox(spark, data_dir, "store_files"))
    path = export(files, new_output_path(spark, "inventory.json.gz"), order_by="path")
    return read_export(spark, path, files.schema, numbered=True).withColumnRenamed(
        "record_no", "line_no"
    )


def walk_remote_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list all files and folders on every endpoint, starting from its root."""
    trees = sandbox(spark, data_dir, "endpoints", "remote_files")
    entries = walk_endpoints(read_table(spark, data_dir, "endpoints"), trees)
    child_counts = entries.groupBy("endpoint_id", parent("path").alias("path")).count()
    return entries.join(child_counts, ["endpoint_id", "path"], "left").select(
        "endpoint_id",
        "path",
        depth("path").alias("depth"),
        "is_dir",
        "size",
        "modified_time",
        F.expr("IF(is_dir, zeroifnull(count), NULL) AS n_entries"),
    )


def folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive file count and total size of every folder in the store."""
    return usage_by_folder(
        describe_snapshot(read_table(spark, data_dir, "store_files"))
    )


def _read_snapshot_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return describe_snapshot(read_table(spark, data_dir, table).where("NOT is_dir"))


def find_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find remote files whose content duplicates an earlier file on the same endpoint."""
    return duplicate_files(
        _read_snapshot_files(spark, data_dir, "remote_files"), within=["endpoint_id"]
    )


def find_colliding_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store files whose paths would collide on a case-insensitive or Unicode-normalizing target."""
    return find_name_collisions(_read_snapshot_files(spark, data_dir, "store_files"))


def balance_transfer_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-balance the download of all remote files across each endpoint's connections."""
    return assign_lanes(
        _read_snapshot_files(spark, data_dir, "remote_files"),
        read_table(spark, data_dir, "endpoints"),
    )


def back_up_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all endpoint files into the store over load-balanced connections, and return each copy's checksum."""
    endpoints = read_table(spark, data_dir, "endpoints")
    trees = sandbox(spark, data_dir, "endpoints", "remote_files")
    receipts = back_up_files(walk_endpoints(endpoints, trees), endpoints, trees)
    return with_target_checksum(receipts.drop("lane"), trees).select(
        "endpoint_id", "path", "status", "bytes", "sha256"
    )


def consolidate_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all other buckets into the S3 bucket with the highest id, and return each object's target URI."""
    buckets = read_table(spark, data_dir, "endpoints").where(
        F.col("scheme").isin(*BUCKET_SCHEMES)
    )
    trees = sandbox(spark, data_dir, "endpoints", "remote_files")
    s3_buckets = buckets.where("scheme = 's3a'")
    target_id, host = s3_buckets.selectExpr(
        "max(endpoint_id)", "max_by(host, endpoint_id)"
    ).first()
    source_buckets = buckets.where(F.col("endpoint_id") != F.lit(target_id))
    receipts = migrate_endpoints(source_buckets, str(target_id), "migrated", trees)
    uri = F.concat(F.lit(f"s3a://{host}/"), "dest").alias("uri")
    return with_source_exists(with_target_checksum(receipts, trees), trees).select(
        "endpoint_id",
        F.col("src").alias("path"),
        uri,
        "status",
        "bytes",
        "sha256",
        "src_left",
    )
