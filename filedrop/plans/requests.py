"""Execute pending path and transfer requests, then verify the resulting files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.functions.paths import clean_path
from filedrop.jobs.manifests import validate_manifest, with_trees
from filedrop.operators import removal, transfers
from filedrop.operators.listing import list_folders, with_exists
from filedrop.operators.rotation import rotate_files
from filedrop.plans.sandbox import sandbox, with_source_exists, with_target_checksum
from filedrop.sources.tables import read_table
from filedrop.state import VersionedTable
from filedrop.trees import endpoint_tree

_ENTRY_COLUMNS = ["size", "modified_time", "is_dir"]
_RECEIPT_COLUMNS = ["request_id", "status", "bytes", "sha256"]


def _read_path_requests(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    return read_table(spark, data_dir, "path_requests").where(F.col("op") == op)


def _read_manifest(
    spark: SparkSession, data_dir: str, op: str, *columns: str
) -> DataFrame:
    requests = with_trees(
        read_table(spark, data_dir, "transfer_requests").where(F.col("op") == op)
    )
    return requests.select("request_id", "src", "dest", *columns).distinct()


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct requested store path, returning a folder's entries or the file itself."""
    paths = (
        _read_path_requests(spark, data_dir, "list")
        .select(clean_path("path").alias("path"))
        .distinct()
    )
    entries = list_folders(
        paths, sandbox(spark, data_dir, "store_files"), files_list_themselves=True
    )
    return entries.select("listed_path", "path", "name", *_ENTRY_COLUMNS)


def paths_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each requested path exists in the store as a file or folder."""
    requests = (
        _read_path_requests(spark, data_dir, "exists")
        .select("request_id", "path")
        .distinct()
    )
    return with_exists(requests, sandbox(spark, data_dir, "store_files")).drop("tree")


def delete_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested files and folders from the store, then check whether each still exists."""
    trees = sandbox(spark, data_dir, "store_files")
    requests = (
        _read_path_requests(spark, data_dir, "delete")
        .select("request_id", "path", "recurse")
        .distinct()
    )
    receipts = with_exists(
        removal.delete_paths(requests, trees, on_error="report"), trees
    )
    return receipts.selectExpr(
        "request_id", "status", "n_files", "bytes", "path_exists AS exists_after"
    )


def remote_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct requested remote folder, respecting its endpoint's connection limit."""
    requests = _read_path_requests(spark, data_dir, "remote_list")
    folders = requests.select(
        "endpoint_id", endpoint_tree().alias("tree"), clean_path("path").alias("path")
    ).distinct()
    entries = list_folders(
        folders, sandbox(spark, data_dir, "endpoints", "remote_files")
    )
    return entries.select("endpoint_id", "listed_path", "name", "path", *_ENTRY_COLUMNS)


def remote_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested remote files (not folders), then check whether each still exists."""
    trees = sandbox(spark, data_dir, "endpoints", "remote_files")
    requests = _read_path_requests(spark, data_dir, "remote_delete").select(
        "request_id", endpoint_tree().alias("tree"), "path"
    )
    receipts = with_exists(
        removal.delete_files(requests.distinct(), trees, on_error="report"), trees
    )
    return receipts.selectExpr(
        "request_id", "status", "bytes", "path_exists AS exists_after"
    )


def move_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the requested moves within the store that do not depend on or conflict with another move."""
    trees = sandbox(spark, data_dir, "store_files")
    receipts = transfers.move_files(
        _read_manifest(spark, data_dir, "move"), trees, on_error="report"
    )
    return with_source_exists(with_target_checksum(receipts, trees), trees).select(
        *_RECEIPT_COLUMNS, "src_left"
    )


def rotate_file_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the requested moves in dependency order, so each target path is free before it is written."""
    trees = sandbox(spark, data_dir, "store_files")
    receipts = rotate_files(_read_manifest(spark, data_dir, "move"), trees)
    return with_target_checksum(receipts, trees).select(
        "request_id", "sound", "wave", "sha256"
    )


def fetch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the requested remote files into the store."""
    trees = sandbox(spark, data_dir, "endpoints", "store_files", "remote_files")
    receipts = transfers.copy_files(
        _read_manifest(spark, data_dir, "get", "src_tree"), trees, on_error="report"
    )
    return with_target_checksum(receipts, trees).select(*_RECEIPT_COLUMNS)


def deliver_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the requested store files and delete the sources unless ``remove_source`` is false."""
    trees = sandbox(spark, data_dir, "endpoints", "store_files", "remote_files")
    manifest = _read_manifest(spark, data_dir, "put", "dest_tree", "remove_source")
    receipts = transfers.deliver_files(manifest, trees, on_error="report")
    return with_source_exists(with_target_checksum(receipts, trees), trees).select(
        *_RECEIPT_COLUMNS, "src_left"
    )


def relay_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requested files directly between endpoints, without intermediate staging."""
    trees = sandbox(spark, data_dir, "endpoints", "remote_files")
    receipts = transfers.copy_files(
        _read_manifest(spark, data_dir, "relay", "src_tree", "dest_tree"),
        trees,
        on_error="report",
    )
    return with_target_checksum(receipts, trees).select(*_RECEIPT_COLUMNS)


def validate_transfer_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every transfer request, and persist the valid manifest and the quarantined requests."""
    requests = read_table(spark, data_dir, "transfer_requests")
    validated = validate_manifest(
        requests, sandbox(spark, data_dir, "endpoints"), VersionedTable(spark)
    )
    return validated.select("request_id", "op", "verdict")
