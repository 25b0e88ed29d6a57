"""Exact medians per key, without collecting all of a key's values in one task as ``median()`` does."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filedrop.operators.skew import join_summary

# Bucketing drops this many low-order bits, so a bucket holds at most 65,536 distinct values.
_BUCKET_BITS = 16


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return ``n_values`` and the ``low`` and ``high`` medians of an integer column for each key.

    The two medians are equal when the count is odd. A histogram locates the one or two buckets that
    contain them, and only the distinct values in those buckets are sorted.
    """
    counts_df = df.groupBy(*keys, F.col(value_column).alias("value")).agg(
        F.count("*").alias("n")
    )
    counts_df = counts_df.withColumn("bucket", F.shiftright("value", _BUCKET_BITS))
    key_window = Window.partitionBy(*keys)
    median_buckets_df = (
        counts_df.groupBy(*keys, "bucket")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "n_values": F.sum("n").over(key_window),
                "before": F.sum("n").over(key_window.orderBy("bucket")) - F.col("n"),
            }
        )
        .where("2 * before <= n_values AND 2 * (before + n) >= n_values")
        .drop("n")
    )
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("value")
    return (
        join_summary(counts_df, median_buckets_df, [*keys, "bucket"])
        .withColumn("up_to", F.col("before") + F.sum("n").over(bucket_window))
        .groupBy(*keys, "n_values")
        .agg(
            F.expr("min(value) FILTER (WHERE 2 * up_to >= n_values) AS low"),
            F.expr("min(value) FILTER (WHERE 2 * up_to > n_values) AS high"),
        )
    )
