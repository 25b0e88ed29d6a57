"""Working copies of the store and the endpoints, for running jobs without touching live storage."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.operators.contents import with_checksum
from filedrop.operators.listing import FILE, walk, with_path_type
from filedrop.scratch import new_working_tree
from filedrop.sources.snapshots import restore_snapshot
from filedrop.sources.tables import read_table
from filedrop.trees import STORE, Trees, endpoint_tree

# When the store_files and remote_files snapshots were taken. Every plan uses it as the current time.
SNAPSHOT_TIME = datetime(2025, 3, 15)


def sandbox(spark: SparkSession, data_dir: str, *tables: str) -> Trees:
    """Create working trees, restoring the ``store_files`` and ``remote_files`` snapshots if in ``tables``.

    If ``tables`` includes ``endpoints``, only the endpoints in that table exist, with their connection
    limits. Otherwise any name resolves to an initially empty tree.
    """
    root = new_working_tree(spark, "sandbox")
    trees = Trees({}, others=root)
    if "endpoints" in tables:
        trees = Trees.of_endpoints(
            read_table(spark, data_dir, "endpoints"), root
        ).with_tree(STORE, root.subtree(STORE))
    tree_cols = {"store_files": F.lit(STORE), "remote_files": endpoint_tree()}
    snapshots = [
        read_table(spark, data_dir, name).withColumn("tree", tree_cols[name])
        for name in tables
        if name in tree_cols
    ]
    if snapshots:
        restore_snapshot(
            reduce(DataFrame.unionByName, [df.drop("endpoint_id") for df in snapshots]),
            trees,
        )
    return trees


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return the path of ``name`` in a new, empty folder."""
    return new_working_tree(spark, "output").locate(name)


def walk_endpoints(endpoints: DataFrame, trees: Trees) -> DataFrame:
    """Recursively list each distinct endpoint in ``endpoints``, keeping ``endpoint_id`` on every entry."""
    roots = (
        endpoints.select("endpoint_id")
        .distinct()
        .select("*", endpoint_tree().alias("tree"), F.lit("").alias("path"))
    )
    return walk(roots, trees)


def checksum_feed_files(entries: DataFrame, trees: Trees) -> DataFrame:
    """Return ``feed_id``, ``name``, ``bytes`` and ``sha256`` for each listed file at ``<feed_id>/<name>``."""
    files = entries.where("NOT is_dir").selectExpr(
        "bigint(substring_index(path, '/', 1)) AS feed_id", "name", "tree", "path"
    )
    return with_checksum(files, trees).drop("tree", "path")


def with_target_checksum(
    receipts: DataFrame, trees: Trees, tree_col: str = "dest_tree"
) -> DataFrame:
    """Overwrite ``bytes`` and add ``sha256`` by reading the target file of each successful request."""
    return with_checksum(
        receipts, trees, tree=tree_col, path="IF(status = 'done', dest, NULL)"
    )


def with_source_exists(
    receipts: DataFrame, trees: Trees, output_col: str = "src_left"
) -> DataFrame:
    """Add a boolean column indicating whether each request's source file still exists."""
    path_types = with_path_type(
        receipts, trees, tree="src_tree", path="src", into=output_col
    )
    return path_types.withColumn(output_col, F.col(output_col).eqNullSafe(FILE))
