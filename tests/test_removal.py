"""Tests for file and folder deletion and the safeguards that restrict it."""

from pathlib import Path

import pytest

from filedrop import STORE, Journal, Tree, Trees, delete_files, delete_paths
from filedrop.operators.removal import plan_deletions
from tests.support import (
    CrashingJournal,
    Stopped,
    read_tree_files,
    populate_tree,
    to_tuples,
)


def test_deletes_nested_folder_recursively_and_preserves_parent(table, trees):
    populate_tree(
        trees[STORE],
        {f"top/doomed/{a}/{b}/{'d/' * b}f": b"xy" for a in range(8) for b in range(8)}
        | {"top/doomed2": b""},
    )
    receipts = delete_paths(
        table("path STRING", ("top/doomed/",), ("top/doomed/3",), ("absent",)), trees
    )
    assert sorted(to_tuples(receipts.select("path", "status", "n_files", "bytes"))) == [
        ("absent", "missing", 0, 0),
        ("top/doomed", "done", 64, 128),
        ("top/doomed/3", "done", 8, 16),
    ]
    assert [path.name for path in Path(trees[STORE].root, "top").iterdir()] == [
        "doomed2"
    ]


def test_rejects_root_and_paths_outside_root(table, trees):
    populate_tree(trees[STORE], {"a": b"1"})
    populate_tree(trees["1"], {"b": b"2"})
    paths = table(
        "path STRING",
        *zip(["", "/", ".", "..", "../1/b", "a/..", trees["1"].root, None]),
    )
    assert {
        row.status for row in delete_paths(paths, trees, on_error="report").collect()
    } == {"rejected"}
    assert (read_tree_files(trees[STORE]), read_tree_files(trees["1"])) == (
        {"a": b"1"},
        {"b": b"2"},
    )


@pytest.mark.parametrize("operator", [delete_files, delete_paths])
def test_trees_not_created_by_run_allow_planning_but_not_deletion(
    table, tmp_path, operator
):
    trees = Trees({STORE: populate_tree(Tree(str(tmp_path)), {"a": b"12"})})
    paths = table("path STRING", ("a",))
    with pytest.raises(PermissionError, match="not made by this run"):
        operator(paths, trees)
    assert to_tuples(
        plan_deletions(paths, trees, folders=True).select("path", "status", "bytes")
    ) == [("a", None, 2)]
    assert read_tree_files(tmp_path) == {"a": b"12"}


def test_delete_files_raises_for_missing_file_or_folder_path(table, trees):
    populate_tree(trees[STORE], {"folder": None})
    with pytest.raises(FileNotFoundError):
        delete_files(table("path STRING", ("absent",)), trees)
    with pytest.raises(OSError, match="is a folder"):
        delete_files(table("path STRING", ("folder",)), trees)


def test_retried_delete_is_idempotent_and_preserves_recreated_file(
    spark, table, trees, tmp_path
):
    populate_tree(trees[STORE], {"a": b"1", "b": b"2"})
    paths = table("path STRING", ("a",), ("b",))
    with pytest.raises(Stopped):
        delete_files(
            paths, trees, journal=CrashingJournal("removed-files", spark, str(tmp_path))
        )
    populate_tree(trees[STORE], {"b": b"a newer file"})
    receipts = delete_files(
        paths, trees, journal=Journal(spark, str(tmp_path)), on_error="report"
    )
    assert dict(to_tuples(receipts.select("path", "status"))) == {
        "a": "done",
        "b": "failed",
    }
    assert read_tree_files(trees[STORE]) == {"b": b"a newer file"}
