"""Ingest, upsert, compact and audit inbound files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.jobs.audits import check_control_files, check_formats, check_headers
from filedrop.jobs.feed_discovery import infer_layouts
from filedrop.jobs.ingest import compact_feeds, ingest_feeds, read_loaded_lines
from filedrop.jobs.profiles import PROFILES_TABLE, update_profiles
from filedrop.plans.sandbox import sandbox, walk_endpoints
from filedrop.scratch import materialize
from filedrop.session import parse_schema
from filedrop.sources.exported import read_exports
from filedrop.sources.tables import read_table, repartition_if_needed
from filedrop.state import VersionedTable


def _ingest(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    tables = VersionedTable(spark)
    ingest_feeds(
        read_table(spark, data_dir, "feeds"),
        sandbox(spark, data_dir, "remote_files"),
        tables,
        (file_format,),
    )
    return read_loaded_lines(tables)


def ingest_csv_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download and load inbound CSV files, returning all records, malformed lines and unreadable files."""
    return _ingest(spark, data_dir, "csv")


def ingest_json_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download and load inbound JSON Lines files, returning all records, malformed lines and unreadable files."""
    return _ingest(spark, data_dir, "json")


def upsert_member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all inbound records into a persisted copy of the member profiles."""
    target_table = VersionedTable(spark)
    with target_table.change() as version:
        version.replace(PROFILES_TABLE, read_table(spark, data_dir, "member_profiles"))
    return update_profiles(
        read_table(spark, data_dir, "feeds"),
        sandbox(spark, data_dir, "remote_files"),
        target_table,
    )


def compact_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each inbound feed's small files into one Parquet file and count loaded and rejected input."""
    trees = sandbox(spark, data_dir, "remote_files")
    receipts = materialize(compact_feeds(read_table(spark, data_dir, "feeds"), trees))
    records = read_exports(
        receipts, trees, parse_schema("member_code STRING, points INT"), ["feed_id"]
    )
    totals = records.groupBy("feed_id").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("member_code").alias("n_members"),
        F.sum("points").alias("points_sum"),
    )
    input_counts = receipts.select("feed_id", "n_files", "n_unreadable", "n_bad")
    return input_counts.join(totals, "feed_id", "left").fillna(
        {"n_records": 0, "n_members": 0}
    )


def verify_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify remote files against the checksums declared in their control files."""
    trees = sandbox(spark, data_dir, "remote_files")
    entries = walk_endpoints(read_table(spark, data_dir, "remote_files"), trees)
    return check_control_files(entries, trees).select(
        "endpoint_id", "path", "claimed", "actual", "verdict"
    )


def audit_file_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each remote data file's content matches its file extension."""
    trees = sandbox(spark, data_dir, "remote_files")
    entries = walk_endpoints(read_table(spark, data_dir, "remote_files"), trees)
    return check_formats(entries, trees).select(
        "endpoint_id", "path", "expected", "found", "agrees", "unpacked_bytes"
    )


def detect_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inbound CSV files whose header has added, missing or reordered columns."""
    return check_headers(
        read_table(spark, data_dir, "feeds"), sandbox(spark, data_dir, "remote_files")
    )


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the encoding, delimiter, header and column types for each remote directory of data files."""
    return infer_layouts(
        repartition_if_needed(read_table(spark, data_dir, "remote_files"))
    )
