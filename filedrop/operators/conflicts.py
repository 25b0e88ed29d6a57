"""Detect conflicting paths in a manifest without comparing requests pairwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.functions.paths import path_with_ancestors
from filedrop.operators.skew import skew_join

PathColumns = tuple[str, str]


def find_conflicting_paths(
    requests: DataFrame, path_cols: Sequence[PathColumns]
) -> DataFrame:
    """Return each ``(tree, path)`` that is equal to, or an ancestor of, two or more requested paths.

    ``path_cols`` holds pairs of tree and path column names. A requested path counts itself, so it conflicts
    exactly when it equals or is an ancestor of another one. Counts are partially aggregated before the
    shuffle, so even a folder containing a third of the manifest shuffles only one row per task.
    """
    path_structs = [
        F.struct(F.col(tree_col).alias("tree"), F.col(path_col).alias("path"))
        for tree_col, path_col in path_cols
    ]
    requested_paths = requests.select(F.inline(F.array(*path_structs))).dropna()
    with_ancestors = requested_paths.select(
        "tree", F.explode(path_with_ancestors("path")).alias("path")
    )
    return (
        with_ancestors.groupBy("tree", "path").count().where("count > 1").drop("count")
    )


def flag_paths(
    requests: DataFrame, paths: DataFrame, key_cols: PathColumns, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking requests whose ``key_cols`` match a row in ``paths``, which must be distinct."""
    tree_col, path_col = key_cols
    flagged = paths.select(
        F.col("tree").alias(tree_col),
        F.col("path").alias(path_col),
        F.lit(True).alias(flag_col),
    )
    return skew_join(requests, flagged, [tree_col, path_col], "left").fillna(
        {flag_col: False}
    )
