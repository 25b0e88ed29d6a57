"""Run interdependent moves, such as log rotation, in dependency order so that no file is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.functions.paths import clean_path
from filedrop.operators.chains import resolve_chains
from filedrop.operators.conflicts import find_conflicting_paths, flag_paths
from filedrop.operators.receipts import (
    DONE,
    FAILED,
    OUTCOME_SCHEMA,
    REJECTED,
    failure_outcome,
)
from filedrop.operators.tasks import (
    ConnectionCache,
    repartition_by_lane,
    map_files,
    with_defaults,
)
from filedrop.operators.transfers import assess_transfer
from filedrop.scratch import materialize
from filedrop.state import Journal
from filedrop.trees import STORE, Trees


def rotate_files(
    moves: DataFrame, trees: Trees, *, journal: Journal | None = None
) -> DataFrame:
    """Run moves ``(src, dest)`` whose targets may be other moves' sources, and return persisted receipts.

    A move is valid (``sound``) if its source is a file that no other move uses as a source, and its
    target can hold a file and is neither equal to nor an ancestor of another target. Its ``wave`` is
    its position in dependency order: 1 if its target is not the source of any move, and otherwise
    that move's wave plus 1. Cycles, and moves that depend on an invalid move, get no wave and are rejected.

    Dependency chains run in parallel in a single job, each in wave order.
    """
    journal = journal or Journal(moves.sparkSession)
    moves = with_defaults(moves, tree=STORE)
    plan = journal.once(
        "plan", lambda: _with_waves(materialize(_validate_moves(moves, trees)))
    )
    receipts = journal.once("receipts", lambda: _execute_moves(plan, trees))
    return receipts.select(*moves.columns, "sound", "wave", "status", "bytes", "error")


def _validate_moves(moves: DataFrame, trees: Trees) -> DataFrame:
    rows = moves.withColumns(
        {"source": clean_path("src"), "target": clean_path("dest")}
    )
    source_counts = rows.groupBy("tree", F.col("source").alias("path")).count()
    conflicts = find_conflicting_paths(rows, [("tree", "target")])
    rows = flag_paths(
        rows, source_counts.where("count > 1"), ("tree", "source"), "shares_source"
    )
    rows = flag_paths(rows, source_counts, ("tree", "target"), "waits")
    rows = flag_paths(rows, conflicts, ("tree", "target"), "shares_target")
    rejection = (
        F.when(~trees.knows("tree"), "unknown tree")
        .when(F.expr("source IS NULL OR target IS NULL"), "ill-formed path")
        .when(
            F.expr("shares_source OR shares_target"), "the move conflicts with another"
        )
    )
    rows = rows.withColumn("error", rejection).drop("shares_source", "shares_target")

    def assess_move(
        connections: ConnectionCache,
        tree: str,
        source: str,
        target: str,
        error: str | None,
    ):
        status, size, error, _ = assess_transfer(
            connections, tree, source, tree, target, error
        )
        return (
            status,
            size,
            error,
            None if status else connections[tree].stat(source).modified_time,
        )

    input_cols = ["tree", "source", "target", "error"]
    output_ddl = f"{OUTCOME_SCHEMA}, modified_time BIGINT"
    return map_files(
        repartition_by_lane(rows, trees), trees, assess_move, input_cols, output_ddl
    )


def _with_waves(moves: DataFrame) -> DataFrame:
    node = F.struct("tree", F.col("source").alias("path"))
    dependency = F.when(F.col("waits"), F.struct("tree", F.col("target").alias("path")))
    chain_ends = resolve_chains(
        moves.where("status IS NULL").select(
            node.alias("node"), dependency.alias("next")
        )
    )
    waves = chain_ends.selectExpr(
        "node.tree",
        "node.path AS source",
        "last.path AS chain",
        "int(steps + 1) AS wave",
    )
    is_blocked = F.expr("status IS NULL AND wave IS NULL")
    return moves.join(waves, ["tree", "source"], "left").withColumns(
        {
            "sound": F.col("status").isNull(),
            "status": F.when(is_blocked, REJECTED).otherwise(F.col("status")),
            "error": F.when(is_blocked, "its target is never vacated").otherwise(
                F.col("error")
            ),
        }
    )


def _execute_moves(plan: DataFrame, trees: Trees) -> DataFrame:
    two_pass_rows = plan.where("wave IS NOT NULL").withColumn(
        "acts", F.explode(F.lit([False, True]))
    )
    sorted_rows = repartition_by_lane(
        two_pass_rows, trees, by=["chain"]
    ).sortWithinPartitions("tree", "chain", "acts", "wave")
    input_cols = ["acts", "wave", "tree", "source", "target", "bytes", "modified_time"]
    receipts = (
        map_files(sorted_rows, trees, _ChainRunner(), input_cols, OUTCOME_SCHEMA)
        .where("acts")
        .drop("acts")
    )
    return receipts.unionByName(plan.where("wave IS NULL"))


class _ChainRunner:
    """Process each chain in two passes: find the last completed move, then run the remaining ones.

    Moves are not idempotent, because the next move puts a different file at the source path. However,
    the source of the last completed move is missing or changed, which tells a retry where to resume.
    """

    def __init__(self):
        self._made_up_to = 0
        self._blocked = False

    def __call__(
        self,
        connections: ConnectionCache,
        is_move_pass: bool,
        wave: int,
        tree,
        source,
        target,
        size,
        modified_time,
    ):
        if not is_move_pass:
            if wave == 1:
                self._made_up_to, self._blocked = 0, False
            entry = connections[tree].stat(source)
            if entry is None or (entry.size, entry.modified_time) != (
                size,
                modified_time,
            ):
                self._made_up_to = wave
            return None, None, None
        if self._blocked:
            return FAILED, None, "its target was not vacated"
        try:
            if wave > self._made_up_to:
                connections[tree].rename(source, target)
            elif not (
                (target_entry := connections[tree].stat(target))
                and target_entry.size == size
            ):
                raise FileNotFoundError(
                    "a file of the chain changed after the moves were planned"
                )
        except OSError as error:
            self._blocked = True
            return failure_outcome(error)
        return DONE, size, None
