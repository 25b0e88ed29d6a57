"""Delete the files and folders listed in a manifest, returning a receipt for each request.

Files are deleted only from working trees created by this run (``Tree.new_working_tree``). For any
other tree the operators raise ``PermissionError`` before modifying anything; use
:func:`plan_deletions` as a dry run to show the tree's owner what would be deleted.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.functions.paths import clean_path, parent, path_with_ancestors
from filedrop.operators.listing import walk
from filedrop.operators.receipts import (
    DONE,
    FAILED,
    MISSING,
    OUTCOME_SCHEMA,
    REJECTED,
    check,
    failure_outcome,
    with_outcome_columns,
)
from filedrop.operators.skew import skew_join
from filedrop.operators.tasks import (
    ConnectionCache,
    repartition_by_lane,
    map_files,
    with_defaults,
)
from filedrop.scratch import materialize
from filedrop.state import Journal
from filedrop.trees import STORE, Trees


def require_working_trees(rows: DataFrame, trees: Trees, tree: str = "tree") -> None:
    """Raise ``PermissionError`` unless every known tree referenced by ``rows`` is a working tree."""
    if trees.all_working_trees:
        return
    if (
        protected_row := rows.where(trees.knows(tree) & ~trees.allows_removal(tree))
        .select(tree)
        .first()
    ):
        raise PermissionError(
            f"{trees[protected_row[0]].uri} was not made by this run, so nothing is removed from it"
        )


def plan_deletions(requests: DataFrame, trees: Trees, *, folders: bool) -> DataFrame:
    """Validate each deletion request without modifying anything. Runnable requests have a null ``status``.

    If ``folders`` is false, a request for a folder always fails. Otherwise it fails only if the folder
    is not empty and the request's ``recurse`` is false. An absent or null ``recurse`` defaults to true.
    """

    def assess_deletion(
        connections: ConnectionCache,
        tree: str,
        path: str,
        is_valid: bool,
        recurse: bool | None,
    ):
        if not is_valid:
            return None, None, REJECTED, None, "ill-formed path or unknown tree"
        try:
            entry = connections[tree].stat(path)
            if entry is None:
                return None, None, MISSING, None, "no such path"
            if entry.is_dir and not folders:
                return True, None, FAILED, None, "the path is a folder"
            if (
                entry.is_dir
                and recurse is False
                and not connections[tree].is_empty(path)
            ):
                return True, None, FAILED, None, "the folder is not empty"
        except OSError as error:
            return None, None, *failure_outcome(error)
        return entry.is_dir, entry.modified_time, None, entry.size, None

    normalized_path = clean_path("path")
    rows = with_defaults(requests, tree=STORE, recurse=True).withColumns(
        {
            "valid": normalized_path.isNotNull() & trees.knows("tree"),
            "path": F.coalesce(normalized_path, "path"),
        }
    )
    input_cols = ["tree", "path", "valid", "recurse"]
    output_ddl = f"is_dir BOOLEAN, planned_time BIGINT, {OUTCOME_SCHEMA}"
    return map_files(
        repartition_by_lane(rows, trees), trees, assess_deletion, input_cols, output_ddl
    ).drop("valid", "recurse")


def _remove_file(
    connections: ConnectionCache,
    tree: str,
    path: str,
    time: int | None,
    status,
    size: int,
    error: str,
):
    """Delete a file unless it has changed since planning. An already deleted file counts as done, so retries are safe."""
    if status is not None:
        return status, size, error
    try:
        entry = connections[tree].stat(path)
        if entry and (entry.size != size or time not in (None, entry.modified_time)):
            return FAILED, None, "the file changed after it was chosen"
        connections[tree].remove_file(path)
    except OSError as exc:
        return failure_outcome(exc)
    return DONE, size, None


def remove_planned_files(plan: DataFrame, trees: Trees, journal: Journal) -> DataFrame:
    """Delete the files ``(tree, path, bytes)`` with a null ``status`` and persist the receipts.

    A file is kept if its size differs from ``bytes`` or its modification time from the optional ``planned_time``.
    """
    plan = with_defaults(
        with_outcome_columns(plan), planned_time=F.expr("bigint(NULL)")
    )
    require_working_trees(plan.where("status IS NULL"), trees)
    partitioned = repartition_by_lane(plan, trees)
    input_cols = ["tree", "path", "planned_time", "status", "bytes", "error"]
    receipts = map_files(
        partitioned, trees, _remove_file, input_cols, OUTCOME_SCHEMA
    ).drop("planned_time")
    return journal.once("removed-files", lambda: receipts)


def _remove_folder(connections: ConnectionCache, tree: str, path: str, top: str):
    """Delete a folder if it is empty, then each ancestor that becomes empty, up to and including ``top``.

    The task that deletes a folder's last subfolder continues with the folder itself, so a single
    parallel pass deletes a tree of any depth.
    """
    try:
        while connections[tree].remove_if_empty(path) and len(path) > len(top):
            path = posixpath.dirname(path)
    except OSError as error:
        return (failure_outcome(error)[-1],)
    return (None,)


def remove_emptied_folders(
    folders: DataFrame, trees: Trees, journal: Journal
) -> DataFrame:
    """Delete the folders ``(tree, path, top)`` that no longer contain files, and add an ``error`` column."""
    require_working_trees(folders, trees)
    partitioned = repartition_by_lane(folders, trees)
    input_cols = ["tree", "path", "top"]
    return journal.once(
        "removed-folders",
        lambda: map_files(
            partitioned, trees, _remove_folder, input_cols, "error STRING"
        ),
    )


def delete_files(
    requests: DataFrame,
    trees: Trees,
    *,
    journal: Journal | None = None,
    on_error: str = "raise",
) -> DataFrame:
    """Delete individual files, never folders, and add ``status``, ``bytes`` and ``error``.

    All requests are validated before any deletion, so duplicate requests for a file all succeed.
    """
    journal = journal or Journal(requests.sparkSession)
    plan = journal.once(
        "plan", lambda: plan_deletions(requests, trees, folders=False).drop("is_dir")
    )
    check(plan, on_error, REJECTED)
    return check(remove_planned_files(plan, trees, journal), on_error, MISSING, FAILED)


def delete_paths(
    requests: DataFrame,
    trees: Trees,
    *,
    journal: Journal | None = None,
    on_error: str = "raise",
) -> DataFrame:
    """Delete files and entire folders, and add ``status``, ``n_files``, ``bytes`` and ``error``.

    The counts cover everything at or under the path before deletion, even for duplicate or nested
    requests, and are 0 unless the request succeeds. A missing path is not an error. Listing and
    deletion are distributed across all tasks, so one very large folder does not cause a straggler.
    """
    journal = journal or Journal(requests.sparkSession)
    plan = check(
        journal.once("plan", lambda: plan_deletions(requests, trees, folders=True)),
        on_error,
        REJECTED,
    )
    targets = plan.where("status IS NULL").select("tree", "path", "is_dir", "bytes")
    require_working_trees(targets, trees)
    entries_to_delete = journal.once("contents", lambda: _expand_paths(targets, trees))
    file_results = remove_planned_files(
        entries_to_delete.where("NOT is_dir"), trees, journal
    )
    folder_results = remove_emptied_folders(
        entries_to_delete.where("is_dir"), trees, journal
    )
    results = file_results.drop("status").unionByName(
        folder_results.where("error IS NOT NULL")
    )
    return check(
        journal.once("receipts", lambda: _aggregate_per_request(plan, results)),
        on_error,
        FAILED,
    )


def _expand_paths(targets: DataFrame, trees: Trees) -> DataFrame:
    """List the distinct entries at or under the target paths, each with its outermost target as ``top``."""
    targets = targets.distinct()
    ancestors = targets.select(
        "tree", "path", F.explode(path_with_ancestors(parent("path"))).alias("top")
    )
    nested = skew_join(
        ancestors,
        targets.where("is_dir").selectExpr("tree", "path AS top"),
        ["tree", "top"],
        "semi",
    )
    roots = materialize(
        targets.join(nested, ["tree", "path"], "anti").withColumn("top", F.col("path"))
    )
    descendants = walk(
        roots.where("is_dir").select("tree", "path", "top"), trees
    ).withColumnRenamed("size", "bytes")
    return roots.unionByName(descendants.select(*roots.columns))


def _aggregate_per_request(plan: DataFrame, results: DataFrame) -> DataFrame:
    agg_exprs = [
        F.sum("n_files").alias("n_files"),
        F.sum("total").alias("total"),
        F.min("refusal").alias("refusal"),
    ]
    entry_stats = results.selectExpr(
        "tree",
        "path",
        "bigint(bytes IS NOT NULL) n_files",
        "bytes total",
        "error refusal",
    )
    # Pre-aggregate by parent so that the explode over ancestors runs per folder rather than per file.
    parent_stats = (
        entry_stats.where("contains(path, '/')")
        .groupBy("tree", parent("path").alias("path"))
        .agg(*agg_exprs)
    )
    ancestor_stats = parent_stats.withColumn(
        "path", F.explode(path_with_ancestors("path"))
    )
    totals = (
        entry_stats.unionByName(ancestor_stats).groupBy("tree", "path").agg(*agg_exprs)
    )
    passthrough_cols = [
        name
        for name in plan.columns
        if name not in ("is_dir", "planned_time", "status", "bytes", "error")
    ]
    is_done = F.col("status").isNull() & F.col("refusal").isNull()
    return skew_join(plan, totals, ["tree", "path"], "left").select(
        *passthrough_cols,
        F.when(is_done, DONE)
        .otherwise(F.coalesce("status", F.lit(FAILED)))
        .alias("status"),
        F.zeroifnull(F.when(is_done, F.col("n_files"))).alias("n_files"),
        F.zeroifnull(F.when(is_done, F.col("total"))).alias("bytes"),
        F.coalesce("error", "refusal").alias("error"),
    )
