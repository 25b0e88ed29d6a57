"""Publish or discard the ``<name>_tmp`` staging folders left by interrupted ``coalesce(1)`` exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.functions.paths import parent
from filedrop.operators.assembly import assemble_files
from filedrop.operators.listing import walk_tree
from filedrop.operators.removal import (
    remove_emptied_folders,
    remove_planned_files,
    require_working_trees,
)
from filedrop.operators.running import with_running_aggregates
from filedrop.operators.skew import skew_join
from filedrop.scratch import materialize
from filedrop.state import Journal
from filedrop.trees import STORE, Trees

_STAGING_SUFFIX = "_tmp"
_OUTERMOST_STAGING_FOLDER_PATTERN = (
    rf"(?s)\A(.*?\.(?:csv|json|parquet){_STAGING_SUFFIX})/"
)


def recover_staging_folders(
    spark: SparkSession, trees: Trees, journal: Journal | None = None
) -> DataFrame:
    """Process every staging folder in the store, and return its ``n_pieces``, ``target`` and ``outcome``.

    A folder that lacks part files or a ``_SUCCESS`` marker is discarded. A folder is kept if its target
    cannot be written or it has multiple Parquet part files. Otherwise its part files are concatenated
    and published, and only then is the folder removed.
    """
    journal = journal or Journal(spark)
    staged_entries = journal.once(
        "listing", lambda: _find_staged_entries(walk_tree(spark, trees))
    )
    require_working_trees(staged_entries, trees)
    outcomes = journal.once(
        "outcomes", lambda: _publish_complete_folders(staged_entries, trees)
    )
    to_remove = staged_entries.join(
        outcomes.where("outcome != 'kept'"), "folder", "semi"
    )
    remove_planned_files(
        to_remove.where("NOT is_dir").selectExpr("tree", "path", "size AS bytes"),
        trees,
        journal,
    )
    remove_emptied_folders(
        to_remove.where("is_dir").selectExpr("tree", "path", "folder AS top"),
        trees,
        journal,
    )
    return outcomes


def _find_staged_entries(entries: DataFrame) -> DataFrame:
    """Return the entries at or under a staging ``folder``, flagging its part files and ``_SUCCESS`` marker."""
    staging_folder = F.regexp_extract(
        F.expr("IF(is_dir, concat(path, '/'), path)"),
        _OUTERMOST_STAGING_FOLDER_PATTERN,
        1,
    )
    is_top_level_file = ~F.col("is_dir") & (parent("path") == F.col("folder"))
    flags = {
        "is_piece": is_top_level_file & F.col("name").startswith("part"),
        "is_marker": is_top_level_file & (F.col("name") == "_SUCCESS"),
    }
    return (
        entries.withColumn("folder", staging_folder)
        .where("folder != ''")
        .withColumns(flags)
    )


def _publish_complete_folders(staged_entries: DataFrame, trees: Trees) -> DataFrame:
    stem = f"left(folder, length(folder) - {len(_STAGING_SUFFIX)})"
    suffix = "IF(contains(min(name) FILTER (WHERE is_piece), '.gz'), '.gz', '')"
    folders = staged_entries.groupBy("folder").agg(
        F.expr("count_if(is_piece) AS n_pieces"),
        F.expr("sum(size) FILTER (WHERE is_piece) AS file_bytes"),
        F.expr("any(is_piece) AND any(is_marker) AS is_complete"),
        F.expr(f"concat({stem}, {suffix}) AS target"),
    )
    publishable = folders.where(
        f"is_complete AND (n_pieces = 1 OR NOT endswith({stem}, '.parquet'))"
    )
    receipts = assemble_files(
        _build_part_layout(staged_entries.where("is_piece"), publishable),
        trees[STORE],
        trees,
    )
    outcome_expr = "CASE WHEN NOT is_complete THEN 'discarded' WHEN status = 'done' THEN 'published' ELSE 'kept' END"
    return folders.join(receipts, "folder", "left").selectExpr(
        "folder", "n_pieces", "target", f"{outcome_expr} AS outcome"
    )


def _build_part_layout(part_files: DataFrame, folders: DataFrame) -> DataFrame:
    parts_with_offsets = with_running_aggregates(
        part_files, ["folder"], ["name"], end=(F.sum, F.col("size"))
    )
    return materialize(
        skew_join(parts_with_offsets, folders, ["folder"]).selectExpr(
            "folder",
            "tree",
            "target AS path",
            "file_bytes",
            "false AS needs_footer",
            "path AS piece",
            "0L AS start",
            "size AS length",
            "end - size AS offset",
        )
    )
