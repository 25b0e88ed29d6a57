"""Compare each feed's local and remote folders, and sync the local folder from the remote one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.functions.paths import base_name, clean_path
from filedrop.jobs.feeds import INBOUND, OUTBOUND, resolve_feed_settings
from filedrop.operators.conflicts import find_conflicting_paths
from filedrop.operators.copying import run_copies
from filedrop.operators.listing import list_folders
from filedrop.operators.removal import remove_planned_files, require_working_trees
from filedrop.operators.skew import skew_join
from filedrop.operators.tasks import ConnectionCache, repartition_by_lane, map_files
from filedrop.scratch import materialize
from filedrop.state import Journal
from filedrop.storage import read_chunks
from filedrop.trees import STORE, Trees

_OUTCOME_COLUMNS = ["feed_id", "name", "path", "outcome"]
_PAIR_KEY = ["feed_id", "remote_tree", "local_dir", "name"]


def compare_folders(feeds: DataFrame, trees: Trees) -> DataFrame:
    """Return one row with a ``verdict`` per feed and ``name`` that is a file locally or remotely.

    The verdict is local_only, remote_only, same or different. File contents are read only when the
    sizes are inconclusive, and only up to the first difference.
    """
    stack_expr = (
        f"stack(2, '{STORE}', local_dir, remote_tree, remote_dir) AS (tree, path)"
    )
    entries = list_folders(
        feeds.selectExpr("feed_id", "remote_tree", "local_dir", stack_expr), trees
    )
    file_pairs = repartition_by_lane(
        _pair_local_and_remote(entries), trees, on=["remote_tree"]
    ).selectExpr(
        *_PAIR_KEY,
        "IF(local_is_file, concat(rtrim('/', local_dir), '/', name), NULL) AS local_path",
        "local_bytes",
        "concat(remote_dir, '/', name) AS remote_path",
        "remote_bytes",
        "local_is_folder",
    )
    input_cols = [
        "remote_tree",
        "remote_path",
        "remote_bytes",
        "local_path",
        "local_bytes",
    ]
    return map_files(
        file_pairs, trees, _compare_file_contents, input_cols, "verdict STRING"
    )


def _pair_local_and_remote(entries: DataFrame) -> DataFrame:
    """Pair the local and remote entries of each name that is a file on either side.

    Full paths are dropped, as they can be derived from the folder and name. The two sides are mostly
    listed by different tasks, so the entries are repartitioned before grouping: a map-side partial
    aggregation would cost an extra sort and combine almost no rows.
    """
    remote_dir_expr = f"IF(tree = '{STORE}', NULL, listed_path) AS remote_dir"
    is_local_file = "remote_dir IS NULL AND NOT is_dir"
    is_remote_file = "remote_dir IS NOT NULL AND NOT is_dir"
    # Fix the partition count: these rows compress so well that AQE would coalesce partitions into larger sorts.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        entries.selectExpr(*_PAIR_KEY, remote_dir_expr, "is_dir", "size")
        .repartition(num_partitions, "feed_id", "name")
        .groupBy(*_PAIR_KEY)
        .agg(
            F.expr(f"any({is_local_file}) AS local_is_file"),
            F.expr(f"max(size) FILTER (WHERE {is_local_file}) AS local_bytes"),
            F.expr(
                f"max_by(remote_dir, concat(remote_dir, '/', name)) FILTER (WHERE {is_remote_file}) AS remote_dir"
            ),
            F.expr(f"max(size) FILTER (WHERE {is_remote_file}) AS remote_bytes"),
            F.expr("any(remote_dir IS NULL AND is_dir) AS local_is_folder"),
        )
        .where("local_is_file OR remote_dir IS NOT NULL")
    )


def _compare_file_contents(
    connections: ConnectionCache,
    tree: str,
    remote_path,
    remote_bytes,
    local_path,
    local_bytes,
) -> tuple[str]:
    if remote_path is None or local_path is None:
        return ("local_only" if local_path else "remote_only",)
    if remote_bytes not in (local_bytes, None):
        return ("different",)
    with connections[tree].open(remote_path) as remote_file, connections[STORE].open(
        local_path
    ) as local_file:
        is_identical = all(
            chunk == local_file.read(len(chunk)) for chunk in read_chunks(remote_file)
        ) and not local_file.read(1)
    return ("same" if is_identical else "different",)


def reconcile_outboxes(feeds: DataFrame, trees: Trees) -> DataFrame:
    """Compare outbound folders to find exports that are missing or corrupt on the remote side. Read-only."""
    compared = compare_folders(resolve_feed_settings(feeds, OUTBOUND), trees)
    return compared.select("feed_id", "name", "local_bytes", "remote_bytes", "verdict")


def mirror_inboxes(
    feeds: DataFrame, trees: Trees, journal: Journal | None = None
) -> DataFrame:
    """Sync the files in each inbound feed's local folder to match its remote folder.

    Returns each file's local ``path`` and ``outcome``: added, replaced, removed, kept or failed.
    A feed is skipped if its remote folder is missing, so that an outage cannot empty the mirror, or
    if its local folder cannot be created or overlaps another feed's.
    """
    journal = journal or Journal(feeds.sparkSession)
    plan = journal.once("plan", lambda: _build_mirror_plan(feeds, trees))
    to_remove = plan.where("outcome = 'removed'").selectExpr(
        *_OUTCOME_COLUMNS, f"'{STORE}' AS tree", "local_bytes AS bytes"
    )
    require_working_trees(to_remove, trees)
    to_copy = plan.where("outcome IN ('added', 'replaced')").selectExpr(
        "feed_id",
        "outcome",
        "remote_tree AS src_tree",
        "remote_path AS src",
        f"'{STORE}' AS dest_tree",
        "path AS dest",
    )
    receipts = run_copies(to_copy, trees, journal, ["src_tree"])
    copied = receipts.withColumns({"name": base_name("dest"), "path": F.col("dest")})
    results = copied.unionByName(
        remove_planned_files(to_remove, trees, journal), allowMissingColumns=True
    )
    outcomes = results.withColumn(
        "outcome", F.expr("IF(status = 'done', outcome, 'failed')")
    ).select(*_OUTCOME_COLUMNS)
    return outcomes.unionByName(
        plan.where("outcome IN ('kept', 'failed')").select(*_OUTCOME_COLUMNS)
    )


def _build_mirror_plan(feeds: DataFrame, trees: Trees) -> DataFrame:
    settings = resolve_feed_settings(feeds).withColumns(
        {"tree": F.lit(STORE), "local_dir": clean_path("local_dir")}
    )
    overlapping_dirs = find_conflicting_paths(
        settings, [("tree", "local_dir")]
    ).selectExpr("path AS local_dir")
    inbound_feeds = settings.where(
        (F.col("direction") == INBOUND) & trees.knows("remote_tree")
    )
    candidates = (
        skew_join(inbound_feeds, overlapping_dirs, ["local_dir"], "anti")
        .select(
            "feed_id",
            "remote_tree",
            clean_path("remote_dir").alias("remote_dir"),
            "local_dir",
        )
        .dropna()
    )
    repartitioned = repartition_by_lane(candidates, trees, on=["remote_tree"])
    prepared = materialize(
        map_files(
            repartitioned,
            trees,
            _prepare_mirror,
            ["remote_tree", "remote_dir", "local_dir"],
            "ready BOOLEAN",
        )
    )
    outcome_expr = """CASE WHEN local_is_folder THEN 'failed'
                      WHEN verdict = 'remote_only' THEN 'added'
                      WHEN verdict = 'local_only' THEN 'removed'
                      WHEN verdict = 'different' THEN 'replaced'
                      ELSE 'kept' END AS outcome"""
    return compare_folders(prepared.where("ready"), trees).selectExpr(
        "*", outcome_expr, "concat(local_dir, '/', name) AS path"
    )


def _prepare_mirror(
    connections: ConnectionCache, tree: str, remote_dir: str, local_dir: str
) -> tuple[bool]:
    """Create the local folder if the remote one exists and neither the local path nor an ancestor is a file."""
    store = connections[STORE]
    remote_stat = connections[tree].stat(remote_dir)
    local_stat = store.stat(local_dir)
    is_ready = bool(remote_stat and remote_stat.is_dir) and (
        local_stat.is_dir if local_stat else not store.lies_under_file(local_dir)
    )
    if is_ready:
        store.make_folders(local_dir)
    return (is_ready,)
