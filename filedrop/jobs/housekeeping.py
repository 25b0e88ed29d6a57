"""Archive, purge and prune files in the store and in remote folders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.functions.paths import depth, path_with_ancestors
from filedrop.functions.times import SECONDS_PER_DAY, to_epoch_seconds, utc_day
from filedrop.jobs.feeds import resolve_feed_settings, remote_entries
from filedrop.operators.listing import walk_tree
from filedrop.operators.removal import remove_emptied_folders, remove_planned_files
from filedrop.operators.transfers import move_files
from filedrop.state import Journal
from filedrop.trees import Trees


def archive_files(
    spark: SparkSession,
    trees: Trees,
    landing_dir: str,
    archive_dir: str,
    cutoff: datetime,
    journal: Journal | None = None,
) -> DataFrame:
    """Move files modified before ``cutoff`` from ``<landing_dir>/<rest>`` to ``<archive_dir>/yyyy/MM/dd/<rest>``.

    Returns each file's ``old_path``, current ``path`` and ``outcome``: archived, blocked or recent.
    Rerunning with the same journal resumes an interrupted run.
    """
    journal = journal or Journal(spark)
    files = journal.once(
        "listing", lambda: walk_tree(spark, trees, path=landing_dir).where("NOT is_dir")
    )
    should_archive = F.col("modified_time") < to_epoch_seconds(cutoff)
    date_path = F.date_format(utc_day("modified_time"), "yyyy/MM/dd")
    dest = F.concat_ws(
        "/",
        F.lit(archive_dir),
        date_path,
        F.expr(f"substr(path, {len(landing_dir.rstrip('/')) + 2})"),
    )
    manifest = files.where(should_archive).select(
        F.col("path").alias("src"), dest.alias("dest")
    )
    move_results = move_files(
        manifest, trees, journal=journal.section("moves"), on_error="report"
    ).selectExpr(
        "src AS old_path",
        "IF(status = 'done', dest, src) AS path",
        "IF(status = 'done', 'archived', 'blocked') AS outcome",
    )
    return move_results.unionByName(
        files.where(~should_archive).selectExpr(
            "path AS old_path", "path", "'recent' AS outcome"
        )
    )


def list_with_expiry(feeds: DataFrame, trees: Trees, now: datetime) -> DataFrame:
    """List the files in each feed's remote folder with a ``has_expired`` flag, without deleting anything."""
    files = remote_entries(resolve_feed_settings(feeds), trees, "retention_days").where(
        "NOT is_dir"
    )
    exceeds_retention = (
        f"modified_time < {to_epoch_seconds(now)} - retention_days * {SECONDS_PER_DAY}L"
    )
    return files.withColumn(
        "has_expired", F.expr(f"(retention_days >= 0 AND {exceeds_retention}) IS TRUE")
    )


def purge_by_retention(
    feeds: DataFrame, trees: Trees, now: datetime, journal: Journal | None = None
) -> DataFrame:
    """Delete remote files older than ``retention_days`` and return a summary for each feed's folder.

    The report compares listings taken before and after the purge, so it reflects actual deletions.
    """
    journal = journal or Journal(feeds.sparkSession)
    listing_before = journal.once(
        "listing", lambda: list_with_expiry(feeds, trees, now)
    )
    expired = listing_before.where("has_expired").selectExpr(
        "tree", "path", "size AS bytes", "modified_time AS planned_time"
    )
    remove_planned_files(expired.distinct(), trees, journal)
    remaining_files = remote_entries(resolve_feed_settings(feeds), trees).where(
        "NOT is_dir"
    )
    listing_after = remaining_files.selectExpr("feed_id", "name", "true AS is_left")
    report = (
        listing_before.join(listing_after, ["feed_id", "name"], "left")
        .groupBy("feed_id")
        .agg(
            F.expr("count(*) AS n_before"),
            F.expr("count(is_left) AS n_left"),
            F.expr("sum(size) FILTER (WHERE is_left IS NULL) AS bytes_freed"),
            F.expr("min(modified_time) FILTER (WHERE is_left) AS oldest_left"),
        )
    )
    return (
        feeds.select("feed_id")
        .join(report, "feed_id", "left")
        .fillna(0, ["n_before", "n_left", "bytes_freed"])
    )


def purge_and_prune(
    spark: SparkSession, trees: Trees, cutoff: datetime, journal: Journal | None = None
) -> DataFrame:
    """Delete the store paths selected by :func:`find_prunable_paths` and return them."""
    journal = journal or Journal(spark)
    plan = journal.once(
        "plan", lambda: find_prunable_paths(walk_tree(spark, trees), cutoff)
    )
    remove_planned_files(plan.where("NOT is_dir"), trees, journal)
    remove_emptied_folders(
        plan.where("is_dir").withColumn("top", F.substring_index("path", "/", 1)),
        trees,
        journal,
    )
    return plan


def find_prunable_paths(entries: DataFrame, cutoff: datetime) -> DataFrame:
    """Find the files in a full tree listing modified before ``cutoff``, and the folders with no other files.

    Each path has a ``height``: 0 for a file, and one more than its children's maximum for a folder.
    All heights are computed in a single aggregation, regardless of the tree's depth.
    """
    exploded_paths = entries.select(
        "tree",
        F.expr(
            f"is_dir OR (modified_time < {to_epoch_seconds(cutoff)}) IS TRUE AS may_go"
        ),
        (depth("path") + F.col("is_dir").cast("int")).alias("reach"),
        "size",
        F.explode(path_with_ancestors("path")).alias("path"),
    )
    return (
        exploded_paths.groupBy("tree", "path")
        .agg(
            F.every("may_go").alias("goes"),
            (F.max("reach") - depth("path")).alias("height"),
            F.max("size").alias("size"),
        )
        .where("goes")
        .selectExpr(
            "tree",
            "path",
            "height > 0 AS is_dir",
            "IF(height > 0, 0, size) AS bytes",
            "height",
        )
    )
