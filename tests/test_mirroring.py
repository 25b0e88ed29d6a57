"""Tests for comparing the files in a local and a remote folder."""

from filedrop import STORE
from filedrop.jobs.mirroring import compare_folders
from tests.support import assert_same_rows, populate_tree, to_tuples

FEEDS_SCHEMA = "feed_id BIGINT, remote_tree STRING, local_dir STRING, remote_dir STRING"


def test_physical_plan_has_single_sort(table, trees):
    comparison_df = compare_folders(
        table(FEEDS_SCHEMA, (1, "1", "here", "there")), trees
    )
    assert (
        comparison_df._jdf.queryExecution().executedPlan().toString().count("- Sort [")
        == 1
    )


def test_malformed_and_duplicate_feeds_yield_one_row_per_file_name(table, trees):
    populate_tree(
        trees[STORE],
        {"here/same": b"", "here/other": b"1", "here/folder": None, "alone/x": b"22"},
    )
    populate_tree(
        trees["1"],
        {
            "there/same": b"",
            "there/other": b"2",
            "there/folder": b"3",
            "there/a/other": b"1",
        },
    )
    feeds_df = table(
        FEEDS_SCHEMA,
        (1, "1", "here//", "there/"),
        (1, "1", "here//", "there/"),
        (1, "1", "here//", "there/a"),
        (None, None, "alone", "there"),
        (2, "1", None, "there/a"),
        (3, "1", "", None),
    )
    expected = [
        (1, "1", "here//", "same", "here/same", 0, "there/same", 0, False, "same"),
        (
            1,
            "1",
            "here//",
            "other",
            "here/other",
            1,
            "there/other",
            1,
            False,
            "different",
        ),
        (
            1,
            "1",
            "here//",
            "folder",
            None,
            None,
            "there/folder",
            1,
            True,
            "remote_only",
        ),
        (None, None, "alone", "x", "alone/x", 2, None, None, False, "local_only"),
        (2, "1", None, "other", None, None, "there/a/other", 1, False, "remote_only"),
    ]
    assert_same_rows(to_tuples(compare_folders(feeds_df, trees)), expected)
