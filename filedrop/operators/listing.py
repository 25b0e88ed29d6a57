"""Distributed folder listings, tree walks and path lookups over DataFrames of paths.

Inputs have a ``path`` and optionally a ``tree`` (default: the store); other columns pass through.
Listings are materialized eagerly, so everything derived from one sees the same snapshot of files.
Single-path lookups are lazy, and reflect the state of storage each time the result is evaluated.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Iterator
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.functions.paths import clean_path
from filedrop.operators.tasks import (
    PAGE_ROWS,
    ConnectionCache,
    flat_map_files,
    repartition_by_lane,
    map_files,
    with_defaults,
)
from filedrop.scratch import get_min_row, materialize_as_parquet
from filedrop.session import create_literal_df
from filedrop.storage import Storage
from filedrop.trees import STORE, Trees

LISTING_SCHEMA = (
    "path STRING, name STRING, is_dir BOOLEAN, size BIGINT, modified_time BIGINT"
)

FILE = "file"
FOLDER = "folder"

# After this many entries or seconds, a task defers its unlisted folders to the next pass of the walk.
ENTRIES_PER_PASS = 20_000
SECONDS_PER_PASS = 10


def _list_children(storage: Storage, folder: str) -> Iterator[tuple]:
    prefix = folder and f"{folder}/"
    try:
        for entry in storage.entries(folder):
            yield prefix + entry.name, *entry
    except FileNotFoundError:
        return


def list_folders(
    paths: DataFrame, trees: Trees, *, files_list_themselves: bool = False
) -> DataFrame:
    """Return one row per file or folder directly under each path, with that path as ``listed_path``.

    Missing paths, malformed paths and unknown trees produce no rows. A path to a file also produces
    none, unless ``files_list_themselves`` is set, in which case the file itself is returned.
    """

    def list_path(connections: ConnectionCache, tree: str, path: str):
        entry = connections[tree].stat(path)
        if entry and entry.is_dir:
            yield from batched(_list_children(connections[tree], path), PAGE_ROWS)
        elif entry and files_list_themselves:
            yield [(path, *entry)]

    folders_df = (
        with_defaults(paths, tree=STORE)
        .withColumn("listed_path", clean_path("path"))
        .drop("path")
    )
    folders_df = folders_df.where(
        F.col("listed_path").isNotNull() & trees.knows("tree")
    )
    partitioned_df = repartition_by_lane(folders_df, trees)
    return materialize_as_parquet(
        flat_map_files(
            partitioned_df,
            trees,
            list_path,
            ["tree", "listed_path"],
            LISTING_SCHEMA,
            folders_df.columns,
        )
    )


def walk(
    roots: DataFrame, trees: Trees, *, entries_per_pass: int = ENTRIES_PER_PASS
) -> DataFrame:
    """Recursively list all files and folders under each root. An empty path lists the whole tree.

    Only non-recursive storage listings are used. Each task descends until it has found
    ``entries_per_pass`` entries; its unlisted folders are then redistributed across all tasks for the
    next pass. A deep, narrow tree therefore takes one pass, and a wide one uses the whole cluster.
    """
    root_path = F.when(F.col("path") == "", "").otherwise(clean_path("path"))
    frontier_df = with_defaults(roots, tree=STORE).withColumn("path", root_path)
    frontier_df = frontier_df.where(F.col("path").isNotNull() & trees.knows("tree"))
    passthrough_columns = [name for name in frontier_df.columns if name != "path"]
    listings = []
    while not listings or get_min_row(frontier_df, "path"):
        walker = _TreeWalker(entries_per_pass)
        output_schema = f"{LISTING_SCHEMA}, unlisted BOOLEAN"
        entries_df = materialize_as_parquet(
            flat_map_files(
                repartition_by_lane(frontier_df, trees),
                trees,
                walker,
                ["tree", "path"],
                output_schema,
                passthrough_columns,
            )
        )
        listings.append(entries_df.where("NOT unlisted").drop("unlisted"))
        frontier_df = entries_df.where("unlisted").select(*passthrough_columns, "path")
    return reduce(DataFrame.unionByName, listings)


def walk_tree(
    spark: SparkSession, trees: Trees, tree: str = STORE, path: str = ""
) -> DataFrame:
    """Run :func:`walk` from a single root, which defaults to the root of the store."""
    return walk(
        create_literal_df(spark, [(tree, path)], "tree STRING, path STRING"), trees
    )


class _TreeWalker:
    """Breadth-first traversal within one task. Each task gets its own copy, so the budget is per task."""

    def __init__(self, budget: int):
        self._budget = budget
        self._deadline: float | None = None

    def __call__(self, connections: ConnectionCache, tree: str, root: str):
        self._deadline = self._deadline or time.monotonic() + SECONDS_PER_PASS
        entry = connections[tree].stat(root)
        return (
            batched(self._entries(connections[tree], root), PAGE_ROWS)
            if entry and entry.is_dir
            else ()
        )

    def _entries(self, storage: Storage, root: str) -> Iterator[tuple]:
        queue = deque([root])
        while queue:
            folder = queue.popleft()
            if folder != root and (
                self._budget <= 0 or time.monotonic() > self._deadline
            ):
                yield _pending_folder_row(folder)
                continue
            for path, name, is_dir, size, modified_time in _list_children(
                storage, folder
            ):
                self._budget -= 1
                yield path, name, is_dir, size, modified_time, False
                if is_dir and self._budget > 0:
                    queue.append(path)
                elif is_dir:
                    yield _pending_folder_row(path)


def _pending_folder_row(folder: str) -> tuple:
    return folder, None, True, None, None, True


def with_path_type(
    df: DataFrame,
    trees: Trees,
    *,
    tree: str = "tree",
    path: str = "path",
    into: str = "kind",
) -> DataFrame:
    """Add a column with each path's current type: ``file``, ``folder`` or null if it does not exist.

    Malformed paths and unknown trees yield null without a lookup. Permission errors are raised
    rather than treated as missing paths.
    """

    def get_path_type(
        connections: ConnectionCache, tree_name: str, validated_path: str | None
    ):
        entry = validated_path and connections[tree_name].stat(validated_path)
        return (entry and (FOLDER if entry.is_dir else FILE),)

    df = with_defaults(df, **{tree: STORE}).withColumn(
        "_checked", F.when(trees.knows(tree), clean_path(path))
    )
    partitioned_df = repartition_by_lane(df, trees, on=[tree])
    return map_files(
        partitioned_df, trees, get_path_type, [tree, "_checked"], f"{into} STRING"
    ).drop("_checked")


def with_exists(paths: DataFrame, trees: Trees) -> DataFrame:
    """Add ``path_exists``, which is true for files and folders and never null."""
    path_types_df = with_path_type(paths, trees, into="path_exists")
    return path_types_df.withColumn("path_exists", F.col("path_exists").isNotNull())


def find_unreachable_trees(spark: SparkSession, trees: Trees) -> dict[str, str]:
    """Connect to every named tree from the executors, and return the error for each one that fails."""

    def check_connection(connections: ConnectionCache, tree: str):
        try:
            connections[tree].stat("")
        except OSError as error:
            return (str(error),)
        return (None,)

    tree_names_df = create_literal_df(spark, list(zip(trees.named)), "tree STRING")
    return dict(
        map_files(tree_names_df, trees, check_connection, ["tree"], "error STRING")
        .dropna()
        .collect()
    )
