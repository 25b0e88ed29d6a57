"""Report on a tree's contents: storage usage, duplicate files and name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.functions.paths import depth, parent, path_with_ancestors
from filedrop.functions.text import normalize_and_lowercase
from filedrop.operators.contents import with_checksum
from filedrop.operators.listing import walk_tree
from filedrop.operators.skew import skew_join
from filedrop.scratch import materialize
from filedrop.trees import Trees


def build_inventory(spark: SparkSession, trees: Trees) -> DataFrame:
    """Return the ``path``, ``size``, ``modified_time`` and ``sha256`` of every regular file in the store."""
    files = (
        walk_tree(spark, trees)
        .where("NOT is_dir")
        .select("tree", "path", "modified_time")
    )
    return materialize(
        with_checksum(files, trees).selectExpr(
            "path", "bytes AS size", "modified_time", "sha256"
        )
    )


def describe_snapshot(snapshot: DataFrame) -> DataFrame:
    """Replace a snapshot table's ``content`` column with ``size`` and ``sha256``."""
    content = F.coalesce("content", F.lit(b""))
    metadata_cols = {
        "size": F.octet_length(content).cast("long"),
        "sha256": F.sha2(content, 256),
    }
    return snapshot.withColumns(metadata_cols).drop("content")


def usage_by_folder(entries: DataFrame) -> DataFrame:
    """Return each folder's direct entry count (``n_entries``) and recursive file totals, including implicit folders.

    Files are pre-aggregated by parent folder, so only one row per folder is rolled up to its ancestors.
    """
    direct_totals = entries.groupBy(
        F.when(F.col("is_dir"), F.col("path")).otherwise(parent("path")).alias("home")
    ).agg(
        F.expr("count_if(NOT is_dir) AS n_files"),
        F.expr("sum(IF(is_dir, 0, size)) AS bytes"),
        F.expr("max(modified_time) FILTER (WHERE NOT is_dir) AS newest_time"),
    )
    ancestor_rows = direct_totals.where("home != ''").withColumn(
        "folder", F.explode(path_with_ancestors("home"))
    )
    aggregates = [
        F.sum("n_files").alias("n_files"),
        F.sum("bytes").alias("bytes"),
        F.max("newest_time").alias("newest_time"),
    ]
    recursive_totals = ancestor_rows.groupBy("folder").agg(
        F.expr("sum(IF(home = folder, n_files, 0)) AS n_entries"), *aggregates
    )
    # Emit each folder's own totals, plus a row that counts it as one entry in its parent.
    folder_and_parent_expr = """stack(2, folder, n_entries, n_files, bytes, newest_time, holder, 1L, 0L, 0L, NULL)
                              AS (folder, n_entries, n_files, bytes, newest_time)"""
    stacked = (
        recursive_totals.withColumn("holder", parent("folder"))
        .selectExpr(folder_and_parent_expr)
        .where("folder != ''")
    )
    return stacked.groupBy("folder", depth("folder").alias("depth")).agg(
        F.sum("n_entries").alias("n_entries"), *aggregates
    )


def duplicate_files(files: DataFrame, within: Sequence[str]) -> DataFrame:
    """Find non-empty files with the same content as an earlier file, given as ``original_path``.

    The original is the oldest file, with ties broken by path. Duplicates are joined to one summary
    row per group, so the output grows linearly with the number of copies rather than quadratically.
    """
    group_key = [*within, "sha256", "size"]
    files = materialize(
        files.where("size > 0").select(*group_key, "modified_time", "path")
    )
    groups = files.groupBy(*group_key).agg(
        F.expr("min(struct(modified_time, path)).path AS original_path"),
        F.count("*").alias("n_copies"),
    )
    duplicates = skew_join(files, groups.where("n_copies > 1"), group_key).where(
        "path != original_path"
    )
    return duplicates.selectExpr(
        *within, "path", "original_path", "size AS bytes", "n_copies"
    )


def find_name_collisions(files: DataFrame) -> DataFrame:
    """Find files that share a ``folded_path``, the path after Unicode normalization and lowercasing."""
    files = materialize(
        files.select(
            "path", normalize_and_lowercase("path").alias("folded_path"), "sha256"
        )
    )
    groups = files.groupBy("folded_path").agg(
        F.count("*").alias("n_files"),
        (F.min("sha256") == F.max("sha256")).alias("same_bytes"),
    )
    collisions = skew_join(files, groups.where("n_files > 1"), ["folded_path"])
    return collisions.select("path", "folded_path", "n_files", "same_bytes")
