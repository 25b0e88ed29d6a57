"""Skew-resistant running totals, row numbers and next-event lookups.

A regular window sorts all rows of a key in one task, and a single endpoint, path or minute can account
for a third of a table. These operators sort the table across tasks and split it into bounded chunks.
Windows run within each chunk, seeded with a single row that aggregates the key's preceding chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filedrop.operators.skew import join_summary
from filedrop.scratch import materialize

STRETCH_ROWS = 2**16

Aggregate = tuple[Callable[[str], Column], Column]

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def sort_balanced(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally, breaking ties by input partition so that a hot key can span output partitions."""
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def _with_sort_index(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort and materialize the rows, adding a ``_place`` index that increases within and across partitions."""
    return materialize(
        sort_balanced(rows, order).withColumn("_place", F.monotonically_increasing_id())
    )


def with_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and add a contiguous, zero-based ``position``. Only partition sizes are collected."""
    indexed = _with_sort_index(rows, order)
    partition_sql = f"int(shiftright(_place, {_ROW_BITS}))"
    sizes = dict(indexed.groupBy(F.expr(partition_sql)).count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
    )
    position_sql = f"from_json('{offsets}', 'ARRAY<BIGINT>')[{partition_sql}] + _place % {1 << _ROW_BITS}"
    return indexed.withColumn("position", F.expr(position_sql)).drop("_place")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Aggregate,
) -> DataFrame:
    """Add cumulative aggregates over each key's rows, up to and including the current row.

    Specify each aggregate as ``name=(F.sum | F.min | F.max, value)``.
    """
    value_cols = {name: value for name, (_, value) in aggregates.items()}
    indexed = _with_sort_index(
        rows.withColumns(value_cols), [*keys, *order]
    ).selectExpr(
        "*",
        f"_place DIV {STRETCH_ROWS} AS _stretch",
        f"xxhash64({', '.join(keys)}) AS _key",
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    # A key can span multiple chunks only if it appears in the first row of a chunk.
    boundary_keys = (
        indexed.where(f"_place % {STRETCH_ROWS} = 0").select("_key").distinct()
    )
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        join_summary(indexed, boundary_keys, ["_key"], "semi")
        .groupBy(*keys, "_stretch")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .withColumns(
            {name: expr.over(preceding_chunks) for name, expr in agg_exprs.items()}
        )
    )
    chunk_window = Window.partitionBy(*keys, "_stretch").orderBy(
        F.asc_nulls_first("_place")
    )
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        indexed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .where("_place IS NOT NULL")
        .drop("_place", "_stretch", "_key")
    )


def with_next_event(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], *, same_time: bool
) -> DataFrame:
    """Add to each probe row the next ``event`` with the same keys, or null (a forward as-of join).

    Both inputs have their timestamp in ``at``. The ``event`` values must sort chronologically, e.g. a
    timestamp or a struct that starts with one. If ``same_time`` is true, an event at the probe's own
    timestamp also matches. The inputs are unioned and sorted, so no probe-event pairs are generated.
    """
    timeline = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    tiebreaker = (
        F.asc_nulls_first("_is_probe") if same_time else F.asc_nulls_last("_is_probe")
    )
    backfilled = with_running_aggregates(
        timeline, keys, [F.desc("at"), tiebreaker], event=(F.min, F.col("event"))
    )
    return backfilled.where("_is_probe").drop("_is_probe")
