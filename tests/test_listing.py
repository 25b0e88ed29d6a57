"""Tests for directory listing, recursive traversal and literal path lookups."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filedrop import (
    STORE,
    Tree,
    Trees,
    list_folders,
    register_remote_files,
    walk,
    with_exists,
)
from filedrop.operators.listing import find_unreachable_trees
from filedrop.operators.tasks import repartition_by_lane
from filedrop.session import TASKS_SETTING, session_settings
from tests.support import populate_tree, to_tuples

EDGE_CASE_ENTRIES = {
    "d/a.csv": b"ab",
    "d/zero": b"",
    "d/_u": b"ab",
    "d/.h": b"ab",
    "d/s p[1]%20": b"ab",
    "d/sub/b": b"a",
    "d/empty": None,
}
EXPECTED_LISTING = [
    ("d/.h", ".h", False, 2, 5),
    ("d/_u", "_u", False, 2, 5),
    ("d/a.csv", "a.csv", False, 2, 5),
    ("d/empty", "empty", True, 0, None),
    ("d/s p[1]%20", "s p[1]%20", False, 2, 5),
    ("d/sub", "sub", True, 0, None),
    ("d/zero", "zero", False, 0, 5),
]


def test_listing_is_non_recursive_and_includes_hidden_files(table, trees):
    populate_tree(trees[STORE], EDGE_CASE_ENTRIES, modified_time=5)
    paths_df = table(
        "path STRING", ("d//",), ("d/a.csv",), ("absent",), ("..",), ("",), (None,)
    )
    assert (
        sorted(to_tuples(list_folders(paths_df, trees).drop("tree", "listed_path")))
        == EXPECTED_LISTING
    )


def test_remote_files_data_source_matches_listing(spark, trees):
    populate_tree(trees["1"], EDGE_CASE_ENTRIES, modified_time=5)
    register_remote_files(spark)
    options = {"format": "remote_files", "uri": trees["1"].uri, "maxConnections": 2}
    assert sorted(to_tuples(spark.read.load("d/", **options))) == EXPECTED_LISTING
    multi_path_df = spark.read.load(["d", "d/sub", "d/empty"], **options)
    assert (multi_path_df.count(), multi_path_df.rdd.getNumPartitions()) == (
        len(EXPECTED_LISTING) + 1,
        2,
    )


def test_with_exists_matches_literal_paths_and_rejects_path_traversal(table, trees):
    populate_tree(trees[STORE], EDGE_CASE_ENTRIES)
    present = ["d/zero", "d/empty/", "d/s p[1]%20", "d/a.csv/"]
    absent = [
        "d/*",
        "d/A.csv",
        "d/s p1 ",
        "d/a.csv/x",
        "../store/d",
        trees[STORE].root,
        "x/" * 3000,
        "",
        None,
    ]
    result_df = with_exists(table("path STRING", *zip(present + absent)), trees).select(
        "path", "path_exists"
    )
    assert dict(to_tuples(result_df)) == {
        **dict.fromkeys(present, True),
        **dict.fromkeys(absent, False),
    }


@pytest.mark.parametrize("entries_per_pass", [3, 1000])
def test_walk_returns_each_entry_once_regardless_of_batch_size(
    table, trees, entries_per_pass
):
    populate_tree(
        trees[STORE],
        {f"{a}/{b}/{'deep/' * a}file": b"" for a in range(4) for b in range(3)},
    )
    root = Path(trees[STORE].root)
    expected = sorted(str(path.relative_to(root)) for path in root.rglob("*"))
    entries_df = walk(
        table("path STRING", ("",)), trees, entries_per_pass=entries_per_pass
    )
    assert sorted(row.path for row in entries_df.collect()) == expected


def test_walk_does_not_follow_directory_symlinks(table, trees):
    populate_tree(trees[STORE], {"d/file": b""})
    Path(trees[STORE].root, "d/loop").symlink_to(trees[STORE].root)
    assert sorted(
        row.path for row in walk(table("path STRING", ("",)), trees).collect()
    ) == ["d", "d/file", "d/loop"]


class UnreachableTree(Tree):
    def connect(self):
        raise ConnectionError("no route to host")


def test_unreachable_tree_raises_instead_of_reporting_missing_path(spark, table, trees):
    trees = trees.with_tree("2", UnreachableTree("/unused"))
    assert find_unreachable_trees(spark, trees) == {"2": "no route to host"}
    with pytest.raises(Exception, match="no route to host"):
        with_exists(table("tree STRING, path STRING", ("2", "x")), trees).collect()


@pytest.mark.parametrize("sides", [["a"], ["a", "b"]])
def test_repartition_by_lane_respects_connection_limits(spark, sides):
    limits = {"0": 1, "1": 2, "2": 5, "3": None}
    trees = Trees({name: Tree("/unused", limit) for name, limit in limits.items()})
    df = spark.range(4000).selectExpr(
        "string(id) AS path", "string(id % 4) AS a", "string(id DIV 4 % 4) AS b"
    )
    partitioned_rows = (
        repartition_by_lane(df, trees, on=sides)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    task_counts = {
        name: len(
            {
                row.task
                for row in partitioned_rows
                if name in [row[side] for side in sides]
            }
        )
        for name in limits
    }
    assert task_counts["3"] >= 8 and [task_counts[name] for name in "012"] == [1, 2, 5]


def test_relays_between_unrelated_endpoints_run_in_parallel(spark):
    trees = Trees(
        {name: Tree("/unused", 1) for name in range(110)} | {"hub": Tree("/unused", 4)}
    )
    dest_expr = "IF(id % 60 < 50, string(id % 60 + 60), 'hub') AS b"
    relays_df = spark.range(6000).selectExpr(
        "string(id) AS path", "string(id % 60) AS a", dest_expr
    )
    with session_settings(spark, {TASKS_SETTING: "200"}):
        partitioned_rows = (
            repartition_by_lane(relays_df, trees, on=["a", "b"])
            .select("a", "b", F.spark_partition_id().alias("task"))
            .collect()
        )
    assert (
        len({(row.a, row.task) for row in partitioned_rows}) == 60
        and len({row.task for row in partitioned_rows}) == 54
    )
    assert len({row.task for row in partitioned_rows if row.b == "hub"}) == 4
