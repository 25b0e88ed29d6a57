"""Mitigate data skew by keeping the rows of a hot key from ending up in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.scratch import materialize_as_parquet
from filedrop.session import get_task_count

# Keys with at most this many rows are never worth splitting.
MAX_LIGHT_ROWS = 50_000


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Neither holds when rows are joined to their own
    aggregate, or later grouped by a superset of the keys. Adding a hash of the keys as an extra join key
    forces dedicated shuffles, and costs nothing if the table turns out to be small enough to broadcast.
    """
    key_hash_sql = f"xxhash64({', '.join(keys)}) AS _route"
    return (
        rows.selectExpr("*", key_hash_sql)
        .join(table.selectExpr("*", key_hash_sql), [*keys, "_route"], how)
        .drop("_route")
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply :func:`skew_join` to an aggregated table that is usually much smaller than its source data.

    Spark would estimate its size from the source data and shuffle all rows by their hot keys. Materializing
    it exposes its actual size, so it is broadcast if under the threshold and shuffle-joined otherwise.
    """
    return skew_join(rows, materialize_as_parquet(summary), keys, how)


def with_hot_key_count(
    rows: DataFrame, keys: Sequence[str], row_counts: DataFrame | None = None
) -> DataFrame:
    """Add ``heavy_count``: the row count of the row's key if it is one of the hottest keys, otherwise null.

    At most four keys per task are selected, which bounds the broadcast size. Any key beyond that limit
    has at most a quarter of the average rows per task, so it does not need splitting.

    Counting evaluates ``rows`` a second time. To avoid that, pass ``row_counts`` with the key columns
    and ``n_rows``, which is summed per key.
    """
    key_hash_sql = f"xxhash64({', '.join(keys)}) AS _key"
    hashed = rows.selectExpr("*", key_hash_sql)
    partial_counts = (
        rows.selectExpr(key_hash_sql, "1 AS n_rows")
        if row_counts is None
        else row_counts.selectExpr(key_hash_sql, "n_rows")
    )
    counts = (
        partial_counts.groupBy("_key")
        .agg(F.expr("sum(n_rows) AS heavy_count"))
        .where(f"heavy_count > {MAX_LIGHT_ROWS}")
    )
    hot_keys = counts.orderBy(F.desc("heavy_count"), "_key").limit(
        4 * get_task_count(rows.sparkSession)
    )
    return hashed.join(F.broadcast(hot_keys), "_key", "left").drop("_key")
