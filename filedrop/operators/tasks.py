"""Run a small file operation on the executors for every row of a DataFrame."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, batched, chain, groupby, pairwise
from operator import itemgetter
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StringType, StructType

from filedrop.functions.sql import sql_name, sql_text
from filedrop.scratch import execute, ship_package
from filedrop.session import parse_schema, get_task_count
from filedrop.storage import Storage
from filedrop.trees import Trees

# Rows per page yielded by an action, and the approximate size in bytes of each batch a task emits.
PAGE_ROWS = 8192
BATCH_BYTES = 2 * 1024 * 1024

RowSlice = pa.RecordBatch | list[dict]


class ConnectionCache:
    """Per-task cache of storage connections: at most one per tree, opened lazily."""

    def __init__(self, trees: Trees):
        self._trees = trees
        self._open: dict[str, Storage] = {}
        self._refused: dict[str, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for storage in self._open.values():
            storage.close()

    def __getitem__(self, name: str) -> Storage:
        if name in self._refused:
            # Fail fast: retrying a failed login for every file could lock the account.
            raise ConnectionError(self._refused[name])
        if name not in self._open or not self._open[name].connected:
            try:
                self._open[name] = self._trees[name].connect()
            except OSError as error:
                self._refused[name] = str(error)
                raise
        return self._open[name]


def with_defaults(rows: DataFrame, **defaults: Column | str | bool | None) -> DataFrame:
    """Add any optional columns missing from ``rows``, filled with their default values."""
    existing_cols = rows.columns
    missing_cols = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in existing_cols
    }
    return rows.withColumns(missing_cols) if missing_cols else rows


def repartition_by_lane(
    rows: DataFrame,
    trees: Trees,
    *,
    on: Sequence[str] = ("tree",),
    by: Sequence[str] | None = None,
    max_tasks: int | None = None,
) -> DataFrame:
    """Repartition rows evenly, respecting the connection limits of the trees named in the ``on`` columns.

    Rows with equal values in the ``by`` columns are co-located. Without ``by``, rows are partitioned by
    their ``lane`` (connection slot) column. Rows without a lane are hashed on all string and numeric
    columns, so even a million requests for the same path can be spread across tasks.

    A task opens one connection per tree, so the rows of a tree limited to k connections go to at most
    k tasks. Where possible, different trees and pairs of trees start at different partition offsets.
    """
    num_tasks = get_task_count(rows.sparkSession)
    limits = trees.connection_limits
    num_tasks = num_tasks if max_tasks is None else max(min(num_tasks, max_tasks), 1)
    scalar_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (StringType, NumericType))
    ]
    lane_sql = _hash_sql([*on, *(by or scalar_cols)])
    if by is None and "lane" in scalar_cols:
        lane_sql = f"coalesce({_hash_sql(on)} + lane, {lane_sql})"
    if limits:
        lane_sql = f"pmod({lane_sql}, least({num_tasks}, {', '.join(_look_up(limits, column) for column in on)}))"
        if len(on) == 1:
            lane_offsets = dict(zip(limits, accumulate(limits.values(), initial=0)))
            lane_sql += f" + zeroifnull({_look_up(lane_offsets, on[0])})"
        else:
            limited_rows = rows.where(
                " AND ".join(f"{_look_up(limits, column)} > 0" for column in on)
            )
            lane_offsets = _compute_lane_offsets(
                limits, limited_rows.select(*on).distinct().collect()
            )
            lane_sql += f" + greatest(0, {', '.join(_look_up(lane_offsets, column) for column in on)})"
    return rows.repartitionById(
        num_tasks, F.expr(f"int(pmod({lane_sql}, {num_tasks}))")
    )


def _compute_lane_offsets(
    limits: dict[str, int], pairs: Iterable[tuple[str, str]]
) -> dict[str, int]:
    """Compute each tree's first lane so that, for every pair, one tree's lane range contains the other's.

    Treating the pairs as graph edges, each connected component gets its own starting offset. A tree
    whose only neighbor allows more connections is shifted to the next free part of that neighbor's range.
    """
    neighbors = defaultdict(set)
    for left, right in pairs:
        if left != right:
            neighbors[left].add(right)
            neighbors[right].add(left)
    offsets = {}
    next_offset = 0
    used_lanes = defaultdict(int)
    for name in limits:
        component, frontier = set(), {name} - offsets.keys()
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbors[member] for member in frontier)) - component
            )
        offsets |= dict.fromkeys(component, next_offset)
        next_offset += max(map(limits.get, component), default=0)
    for name in limits:
        if (
            len(neighbors[name]) == 1
            and (spare_lanes := limits[neighbor := min(neighbors[name])] - limits[name])
            > 0
        ):
            offsets[name] += used_lanes[neighbor] % (spare_lanes + 1)
            used_lanes[neighbor] += limits[name]
    return offsets


def _hash_sql(columns: Sequence[str]) -> str:
    return f"bigint(hash({', '.join(map(sql_name, columns))}))"


def _look_up(mapping: dict[str, int], column: str) -> str:
    return f"from_json({sql_text(json.dumps(mapping))}, 'MAP<STRING, INT>')[{sql_name(column)}]"


def map_batches(
    rows: DataFrame, func: Callable, carry: Sequence[str], output_ddl: str
) -> DataFrame:
    """Run ``mapInArrow``, returning the ``carry`` (passthrough) columns followed by those in ``output_ddl``.

    ``func(batches, output_schema)`` receives ``output_ddl`` as an Arrow schema.
    """
    ship_package(rows.sparkSession)
    output_schema = parse_schema(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)
    schema = StructType([*(rows.schema[name] for name in carry), *output_schema])
    return rows.mapInArrow(lambda batches: func(batches, arrow_schema), schema)


def append_result_columns(
    batch: pa.RecordBatch, results: Sequence[tuple], schema: pa.Schema
) -> pa.RecordBatch:
    """Return ``batch`` with ``results``, one tuple per row, appended as columns."""
    result_arrays = [
        pa.array(values, field.type)
        for values, field in zip(zip(*results), schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(
        [*batch.columns, *result_arrays], [*batch.schema.names, *schema.names]
    )


def iter_tuples(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in columns))


def _estimate_page_bytes(page: Sequence[tuple]) -> int:
    return len(page) * BATCH_BYTES // PAGE_ROWS


def flat_map_files(
    rows: DataFrame,
    trees: Trees,
    action: Callable[..., Iterable[Sequence[tuple]]],
    input_cols: Sequence[str],
    output_ddl: str,
    carry: Sequence[str],
    page_bytes: Callable[[Sequence[tuple]], int] = _estimate_page_bytes,
) -> DataFrame:
    """Expand each row into zero or more rows, each repeating the input row's ``carry`` columns.

    ``action(connections, *input_values)`` yields pages of tuples, so a very large folder or file is
    streamed through the task and never fully loaded into memory.
    """

    def process_batches(batches, schema):
        with ConnectionCache(trees) as connections:
            for batch in batches:
                passthrough, row_indices, results, buffered_bytes = (
                    batch.select(carry),
                    [],
                    [],
                    0,
                )
                for index, values in enumerate(iter_tuples(batch, input_cols)):
                    for page in action(connections, *values):
                        row_indices += [index] * len(page)
                        results += page
                        buffered_bytes += page_bytes(page)
                        if buffered_bytes >= BATCH_BYTES:
                            yield append_result_columns(
                                passthrough.take(row_indices), results, schema
                            )
                            row_indices, results, buffered_bytes = [], [], 0
                if results:
                    yield append_result_columns(
                        passthrough.take(row_indices), results, schema
                    )

    return map_batches(
        rows.select(*dict.fromkeys([*carry, *input_cols])),
        process_batches,
        carry,
        output_ddl,
    )


def map_files(
    rows: DataFrame,
    trees: Trees,
    action: Callable[..., tuple],
    input_cols: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Append the result of ``action(connections, *input_values)`` to each row, replacing same-named columns."""
    carry = [
        name for name in rows.columns if name not in parse_schema(output_ddl).names
    ]

    def process_batches(batches, schema):
        with ConnectionCache(trees) as connections:
            for batch in filter(len, batches):
                results = [
                    action(connections, *values)
                    for values in iter_tuples(batch, input_cols)
                ]
                yield append_result_columns(batch.select(carry), results, schema)

    return map_batches(rows, process_batches, carry, output_ddl)


def for_each_row(rows: DataFrame, trees: Trees, action: Callable[..., None]) -> None:
    """Eagerly run ``action(connections, *columns)`` for every row."""
    execute(
        flat_map_files(
            rows,
            trees,
            lambda *args: action(*args) or (),
            rows.columns,
            "nothing INT",
            carry=[],
        )
    )


def reduce_by_file(
    batches: Iterable[pa.RecordBatch],
    action: Callable[[dict, Iterator[RowSlice]], tuple],
    carry: Sequence[str],
    schema: pa.Schema,
    *,
    as_dicts: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Reduce batches sorted by ``tree`` and ``path`` to one row per file.

    Each output row has the ``carry`` columns of the file's first row, followed by the result of
    ``action(carry_values, slices)``. The file's rows are streamed to the action in slices. With ``as_dicts``,
    the slices are lists of dicts: converting a batch once is much cheaper than converting each small slice.
    """
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return

    def iter_file_results():
        slices = chain.from_iterable(
            _slices_by_file(batch, carry, as_dicts)
            for batch in chain([first_batch], batches)
        )
        for _, group in groupby(
            slices, key=lambda item: (item[0]["tree"], item[0]["path"])
        ):
            file, first_slice = next(group)
            yield file, action(file, chain([first_slice], map(itemgetter(1), group)))

    for page in batched(iter_file_results(), PAGE_ROWS):
        files, results = zip(*page)
        yield append_result_columns(
            pa.RecordBatch.from_pylist(files, first_batch.select(carry).schema),
            results,
            schema,
        )


def _slices_by_file(
    batch: pa.RecordBatch, carry: Sequence[str], as_dicts: bool
) -> Iterator[tuple[dict, RowSlice]]:
    tree, path = batch["tree"], batch["path"]
    is_boundary = pc.or_(
        pc.not_equal(tree[1:], tree[:-1]), pc.not_equal(path[1:], path[:-1])
    ).fill_null(True)
    starts = [0, *(index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist())]
    files, rows = batch.select(carry).take(starts).to_pylist(), batch.drop_columns(
        carry
    )
    rows = rows.to_pylist() if as_dicts else rows
    return (
        (file, rows[start:end])
        for file, (start, end) in zip(files, pairwise([*starts, len(batch)]))
    )
