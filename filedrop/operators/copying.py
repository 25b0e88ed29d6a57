"""Execute a copy plan with checkpointing, so that retries and reruns never resend a confirmed file."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filedrop.operators.receipts import (
    DONE,
    MISSING,
    OUTCOME_SCHEMA,
    failure_outcome,
    with_outcome_columns,
)
from filedrop.operators.removal import remove_planned_files
from filedrop.operators.tasks import (
    ConnectionCache,
    append_result_columns,
    repartition_by_lane,
    map_batches,
    iter_tuples,
    with_defaults,
)
from filedrop.scratch import execute, get_min_row, escape_glob
from filedrop.state import Journal
from filedrop.storage import Tree, read_chunks
from filedrop.trees import Trees

# How often a task checkpoints its confirmed copies.
PROGRESS_INTERVAL_SECONDS = 30

TREE_COLUMNS = ("src_tree", "dest_tree")
ROUTE_COLUMNS = ("src_tree", "src", "dest_tree", "dest")
PLAN_COLUMNS = (*ROUTE_COLUMNS, "status", "bytes", "error")

_PROGRESS_SCHEMA = "dest_tree STRING, dest STRING, confirmed_bytes BIGINT"


class RunPaused(RuntimeError):
    """Raised when some requests were deferred. Rerun with the same journal to finish."""


def run_copies(
    plan: DataFrame,
    trees: Trees,
    journal: Journal,
    tree_columns: Sequence[str] = TREE_COLUMNS,
    hold: Column | None = None,
) -> DataFrame:
    """Execute a copy plan and persist the receipts. The plan's destinations must be unique.

    Connection limits apply to the trees in ``tree_columns``. Tasks checkpoint confirmed copies in
    the journal as they run, so task retries and reruns skip them. Requests that match ``hold``,
    such as those for an endpoint under maintenance, are deferred to a later run: the remaining
    files are copied, and then :class:`RunPaused` is raised.
    """
    progress_tree, trees = journal.tree.subtree("progress"), trees.for_run(
        *journal.begin_run()
    )

    def copy_pending() -> DataFrame:
        requests_df = _apply_saved_progress(with_outcome_columns(plan), progress_tree)
        if hold is not None:
            is_on_hold = F.col("status").isNull() & hold.eqNullSafe(True)
            if get_min_row(requests_df.where(is_on_hold), "dest"):
                execute(
                    _copy_files(
                        requests_df.where(~is_on_hold),
                        trees,
                        tree_columns,
                        progress_tree,
                    )
                )
                raise RunPaused(
                    f"some requests are held back; resume from {journal.tree.uri}"
                )
        return _copy_files(requests_df, trees, tree_columns, progress_tree)

    return journal.once("receipts", copy_pending)


def remove_copied_sources(
    receipts: DataFrame, trees: Trees, journal: Journal
) -> DataFrame:
    """Delete each source file if all its copies succeeded and at least one sets ``remove_source``.

    A source is kept if its size differs from that of its copies, or if its modification time
    differs from the planned ``src_time``.
    """
    sources_df = (
        with_defaults(receipts, remove_source=True, src_time=F.expr("bigint(NULL)"))
        .groupBy(F.col("src_tree").alias("tree"), F.col("src").alias("path"))
        .agg(
            F.expr("min(bytes) AS bytes"),
            F.expr("min(src_time) AS planned_time"),
            F.expr(f"every(status = '{DONE}') AND any(remove_source) AS spent"),
        )
    )
    return remove_planned_files(sources_df.where("spent").drop("spent"), trees, journal)


def _apply_saved_progress(plan: DataFrame, progress_tree: Tree) -> DataFrame:
    with progress_tree.connect() as storage:
        if storage.stat("") is None:
            return plan
    progress_df = plan.sparkSession.read.schema(_PROGRESS_SCHEMA).parquet(
        escape_glob(progress_tree.uri), recursiveFileLookup=True
    )
    confirmed_df = progress_df.groupBy("dest_tree", "dest").agg(
        F.max("confirmed_bytes").alias("confirmed_bytes")
    )
    already_copied = "status IS NULL AND confirmed_bytes IS NOT NULL"
    outcome_columns = {
        "status": F.expr(f"IF({already_copied}, '{DONE}', status)"),
        "bytes": F.expr(f"IF({already_copied}, confirmed_bytes, bytes)"),
    }
    return (
        plan.join(confirmed_df, ["dest_tree", "dest"], "left")
        .withColumns(outcome_columns)
        .select(*plan.columns)
    )


def _copy_files(
    plan: DataFrame, trees: Trees, tree_columns: Sequence[str], progress_tree: Tree
) -> DataFrame:
    passthrough_columns = [
        name for name in plan.columns if name not in ("status", "bytes", "error")
    ]

    def copy_partition(batches: Iterator[pa.RecordBatch], schema: pa.Schema):
        task_progress = _TaskProgress(
            progress_tree.subtree(str(TaskContext.get().partitionId()))
        )
        with ConnectionCache(trees) as connections, task_progress:
            for batch in filter(len, batches):
                outcomes = [
                    _copy_file(connections, task_progress, *row)
                    for row in iter_tuples(batch, PLAN_COLUMNS)
                ]
                yield append_result_columns(
                    batch.select(passthrough_columns), outcomes, schema
                )

    return map_batches(
        repartition_by_lane(plan, trees, on=tree_columns),
        copy_partition,
        passthrough_columns,
        OUTCOME_SCHEMA,
    )


def _copy_file(
    connections: ConnectionCache,
    progress: _TaskProgress,
    src_tree,
    src,
    dest_tree,
    dest,
    status,
    size,
    error,
):
    if status is not None:
        return status, size, error
    if (dest_tree, dest) in progress.earlier:
        return DONE, progress.earlier[dest_tree, dest], None
    try:
        try:
            source = connections[src_tree].open(src)
        except FileNotFoundError:
            return MISSING, None, "the source vanished"
        with source, connections[dest_tree].publish(dest) as target:
            for chunk in read_chunks(source):
                target.write(chunk)
            size = source.tell()
    except OSError as exc:
        return failure_outcome(exc)
    progress.confirm(dest_tree, dest, size)
    return DONE, size, None


class _TaskProgress:
    """Checkpoint of one task's confirmed copies. ``earlier`` holds those from previous attempts."""

    def __init__(self, folder: Tree):
        self._folder = folder
        self._unrecorded: list[dict] = []
        self._recorded_at = time.monotonic()
        self.earlier: dict[tuple[str, str], int] = {}

    def __enter__(self) -> Self:
        with self._folder.connect() as storage:
            names = (
                [entry.name for entry in storage.entries("")]
                if storage.stat("")
                else []
            )
            for name in (name for name in names if name.endswith(".parquet")):
                with storage.open(name) as stream:
                    for row in pq.ParquetFile(stream).read().to_pylist():
                        self.earlier[row["dest_tree"], row["dest"]] = row[
                            "confirmed_bytes"
                        ]
        return self

    def __exit__(self, *_) -> None:
        self._record()

    def confirm(self, dest_tree: str, dest: str, size: int) -> None:
        self._unrecorded.append(
            {"dest_tree": dest_tree, "dest": dest, "confirmed_bytes": size}
        )
        if time.monotonic() - self._recorded_at > PROGRESS_INTERVAL_SECONDS:
            self._record()

    def _record(self) -> None:
        if self._unrecorded:
            buffer = pa.BufferOutputStream()
            pq.write_table(pa.Table.from_pylist(self._unrecorded), buffer)
            with self._folder.connect() as storage, storage.publish(
                f"{uuid.uuid4().hex}.parquet"
            ) as out:
                out.write(buffer.getvalue().to_pybytes())
        self._unrecorded, self._recorded_at = [], time.monotonic()
