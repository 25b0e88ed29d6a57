"""Move, download, upload and relay the files listed in a manifest, returning a receipt for each request.

A manifest has the columns ``src`` and ``dest`` (the full target path), and optionally ``src_tree`` and
``dest_tree`` (default: the store). Receipts keep all manifest columns and add ``status``, ``bytes``
and ``error``. The whole manifest is validated before any file changes, so row order never matters:

* ``rejected``: a path is malformed, a tree is unknown, or the request conflicts with another;
* ``missing``: the source does not exist;
* ``failed``: an existing folder or file blocks the transfer, or the storage returned an error;
* ``done``: missing folders were created, and any existing file at ``dest`` was overwritten.

With ``on_error="raise"``, a rejection raises before anything is modified, and other errors raise
after all receipts are persisted. With ``"report"``, a bad request does not block the others. A rerun
with the same ``journal`` resumes where the previous run stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filedrop.functions.paths import clean_path
from filedrop.functions.sql import sql_name
from filedrop.operators.conflicts import find_conflicting_paths, flag_paths
from filedrop.operators.copying import (
    TREE_COLUMNS,
    PLAN_COLUMNS,
    ROUTE_COLUMNS,
    remove_copied_sources,
    run_copies,
)
from filedrop.operators.receipts import (
    DONE,
    FAILED,
    MISSING,
    OUTCOME_SCHEMA,
    REJECTED,
    check,
    failure_outcome,
)
from filedrop.operators.removal import require_working_trees
from filedrop.operators.tasks import (
    ConnectionCache,
    repartition_by_lane,
    map_files,
    with_defaults,
)
from filedrop.session import get_task_count
from filedrop.state import Journal
from filedrop.trees import STORE, Trees

# How many of a manifest's largest files, per task, are assigned to lanes by size. Bounds the broadcast size.
BALANCED_FILES_PER_TASK = 16


def move_files(
    manifest: DataFrame,
    trees: Trees,
    *,
    journal: Journal | None = None,
    on_error: str = "raise",
) -> DataFrame:
    """Rename files within the tree named by ``tree`` (default: the store).

    A move is rejected if either of its paths equals or is an ancestor of any other path in the manifest.
    For moves that depend on each other, see :func:`filedrop.operators.rotation.rotate_files`.
    """
    journal = journal or Journal(manifest.sparkSession)
    moves = with_defaults(manifest, tree=STORE).withColumns(
        dict.fromkeys(TREE_COLUMNS, F.col("tree"))
    )
    plan = journal.once(
        "plan", lambda: plan_transfers(moves, trees, ["tree"], exclusive_sources=True)
    )
    partitioned = repartition_by_lane(
        check(plan, on_error, REJECTED), trees, on=["tree"]
    )
    receipts = journal.once(
        "receipts",
        lambda: map_files(partitioned, trees, _move_file, PLAN_COLUMNS, OUTCOME_SCHEMA),
    )
    return check(receipts.drop(*TREE_COLUMNS, "src_time"), on_error, MISSING, FAILED)


def copy_files(
    manifest: DataFrame,
    trees: Trees,
    *,
    journal: Journal | None = None,
    on_error: str = "raise",
    hold: Column | None = None,
) -> DataFrame:
    """Copy files between any two trees (download, upload or relay), leaving the sources in place.

    A copy is rejected if its target equals or is an ancestor of any other path in the manifest. One
    source may be copied to several targets. See :func:`.copying.run_copies` for ``hold``.
    """
    journal = journal or Journal(manifest.sparkSession)
    return check(
        _plan_and_copy(manifest, trees, journal, on_error, hold).drop("src_time"),
        on_error,
        MISSING,
        FAILED,
    )


def deliver_files(
    manifest: DataFrame,
    trees: Trees,
    *,
    journal: Journal | None = None,
    on_error: str = "raise",
    hold: Column | None = None,
) -> DataFrame:
    """Copy files, then delete each source whose copies were all confirmed.

    A source is kept if ``remove_source`` is false in every request for it; an absent or null
    ``remove_source`` defaults to true. It is also kept if its size or modification time has changed
    since the job started. Only sources in a working tree can be deleted.
    """
    journal = journal or Journal(manifest.sparkSession)
    requests = with_defaults(manifest, remove_source=True).fillna(
        {"remove_source": True}
    )
    require_working_trees(
        with_defaults(requests, src_tree=STORE).where("remove_source"),
        trees,
        "src_tree",
    )
    receipts = _plan_and_copy(requests, trees, journal, on_error, hold)
    check(remove_copied_sources(receipts, trees, journal), on_error, FAILED)
    return check(receipts.drop("src_time"), on_error, MISSING, FAILED)


def _plan_and_copy(
    manifest: DataFrame,
    trees: Trees,
    journal: Journal,
    on_error: str,
    hold: Column | None,
):
    explicit_tree_cols = [
        column for column in TREE_COLUMNS if column in manifest.columns
    ]
    limited_tree_cols = (
        explicit_tree_cols
        if explicit_tree_cols and STORE not in trees.connection_limits
        else TREE_COLUMNS
    )
    copies = with_defaults(manifest, src_tree=STORE, dest_tree=STORE)
    plan = journal.once(
        "plan", lambda: plan_transfers(copies, trees, limited_tree_cols)
    )
    balanced_plan = _assign_lanes_by_size(
        check(plan, on_error, REJECTED), limited_tree_cols
    )
    receipts = run_copies(balanced_plan, trees, journal, limited_tree_cols, hold)
    return receipts if balanced_plan is plan else receipts.drop("lane")


def _assign_lanes_by_size(plan: DataFrame, tree_cols: Sequence[str]) -> DataFrame:
    """Assign the largest files of a persisted plan to lanes round-robin, unless it already has a ``lane`` column.

    Hash partitioning balances the many small files, but could put several of the largest on one connection.
    """
    if "lane" in map(str.lower, plan.columns):
        return plan
    order = [F.desc("bytes"), *ROUTE_COLUMNS]
    max_files = BALANCED_FILES_PER_TASK * get_task_count(plan.sparkSession)
    largest_files = (
        plan.where("status IS NULL")
        .select(*ROUTE_COLUMNS, "bytes")
        .orderBy(*order)
        .limit(max_files)
    )
    lane = F.row_number().over(Window.partitionBy(*tree_cols).orderBy(*order))
    lanes = largest_files.dropDuplicates(list(ROUTE_COLUMNS)).select(
        *ROUTE_COLUMNS, lane.alias("lane")
    )
    return plan.join(F.broadcast(lanes), list(ROUTE_COLUMNS), "left").select(
        *map(sql_name, plan.columns), "lane"
    )


def plan_transfers(
    requests: DataFrame,
    trees: Trees,
    tree_cols: Sequence[str] = TREE_COLUMNS,
    *,
    exclusive_sources: bool = False,
) -> DataFrame:
    """Validate each transfer request without modifying anything. Runnable requests have a null ``status``."""
    src_cols = ("src_tree", "_src")
    dest_cols = ("dest_tree", "_dest")
    rows = requests.withColumns(
        {"_src": clean_path("src"), "_dest": clean_path("dest")}
    )
    conflicts = find_conflicting_paths(rows, [src_cols, dest_cols])
    rows = flag_paths(rows, conflicts, dest_cols, "_dest_contested")
    rejection = (
        F.when(~trees.knows("src_tree") | ~trees.knows("dest_tree"), "unknown tree")
        .when(F.expr("_src IS NULL OR _dest IS NULL"), "ill-formed path")
        .when(
            F.col("_dest_contested"),
            "the target conflicts with another path of the manifest",
        )
    )
    if exclusive_sources:
        rows = flag_paths(rows, conflicts, src_cols, "_src_contested")
        rejection = rejection.when(
            F.col("_src_contested"),
            "the source conflicts with another path of the manifest",
        )
    rows = rows.withColumns(
        {
            "error": rejection,
            "src": F.coalesce("_src", "src"),
            "dest": F.coalesce("_dest", "dest"),
        }
    )
    rows = rows.select(*dict.fromkeys([*requests.columns, "error"]))
    partitioned = repartition_by_lane(rows, trees, on=tree_cols)
    return map_files(
        partitioned,
        trees,
        assess_transfer,
        [*ROUTE_COLUMNS, "error"],
        f"{OUTCOME_SCHEMA}, src_time BIGINT",
    )


def assess_transfer(
    connections: ConnectionCache,
    src_tree: str,
    src: str,
    dest_tree: str,
    dest: str,
    rejection: str | None,
):
    """Validate one transfer and return ``(status, size, error, src_time)``. The status is null if it can run."""
    if rejection:
        return REJECTED, None, rejection, None
    try:
        src_entry = connections[src_tree].stat(src)
        if src_entry is None:
            return MISSING, None, "no such source", None
        failure_reason = (
            "the source is a folder"
            if src_entry.is_dir
            else connections[dest_tree].obstacle_at(dest)
        )
    except OSError as error:
        return *failure_outcome(error), None
    return (
        (FAILED, None, failure_reason, None)
        if failure_reason
        else (None, src_entry.size, None, src_entry.modified_time)
    )


def _move_file(
    connections: ConnectionCache,
    tree: str,
    src: str,
    _: str,
    dest: str,
    status: str | None,
    size: int,
    error: str,
):
    if status is not None:
        return status, size, error
    try:
        storage = connections[tree]
        if storage.stat(src):
            storage.rename(src, dest)
        elif not ((dest_entry := storage.stat(dest)) and dest_entry.size == size):
            # A file of the planned size at the target would mean that an earlier attempt completed the move.
            return MISSING, None, "the source vanished"
    except OSError as exc:
        return failure_outcome(exc)
    return DONE, size, None
