"""Tests for file moves and copies: validation, partial failures, idempotency and crash recovery."""

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from filedrop import (
    STORE,
    Journal,
    RunPaused,
    Tree,
    copy_files,
    deliver_files,
    move_files,
    rotate_files,
)
from filedrop.operators import copying
from filedrop.session import TASKS_SETTING, session_settings
from tests.support import (
    CrashingJournal,
    Stopped,
    read_tree_files,
    populate_tree,
    to_tuples,
)

MOVES_SCHEMA = "src STRING, dest STRING"
UPLOADS_SCHEMA = "src STRING, dest_tree STRING, dest STRING"


def get_status_by_dest(receipts) -> dict[str, str]:
    return dict(to_tuples(receipts.select("dest", "status")))


class FlakyReadTree(Tree):
    """A tree where reading the file named ``flaky`` fails after the first chunk."""

    def connect(self):
        storage = super().connect()
        original_open = storage.open

        def open_flaky(path):
            stream = original_open(path)
            if path == "flaky":
                reads = iter([lambda: b"half", lambda: os.read(-1, 1)])
                stream.read = lambda _: next(reads)()
            return stream

        storage.open = open_flaky
        return storage


class WorkerCrashTree(Tree):
    """A tree that crashes the first task attempt just before it commits its third file. Logs each committed path."""

    def connect(self):
        copying.PROGRESS_INTERVAL_SECONDS = 0
        storage = super().connect()
        call_counter = count(1)
        original_complete = storage.complete

        def complete_or_crash(partial, path, size):
            if next(call_counter) == 3 and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            original_complete(partial, path, size)
            with open(f"{self.root}.log", "a") as log:
                print(path, file=log)

        storage.complete = complete_or_crash
        return storage


def test_worker_crash_leaves_no_partial_files_or_duplicate_uploads(
    table, trees, tmp_path
):
    contents = read_tree_files(
        populate_tree(trees[STORE], {name: name.encode() for name in "abcde"})
    )
    trees = trees.with_tree(
        "1", WorkerCrashTree(str(tmp_path / "inbox"), max_connections=1)
    )
    receipts = copy_files(
        table(UPLOADS_SCHEMA, *[(name, "1", name) for name in contents]), trees
    )
    assert get_status_by_dest(receipts) == dict.fromkeys(contents, "done")
    assert read_tree_files(trees["1"]) == contents
    assert sorted((tmp_path / "inbox.log").read_text().split()) == sorted(contents)


def test_conflicts_raise_before_any_file_changes(table, trees):
    original_files = read_tree_files(
        populate_tree(trees[STORE], {"a": b"1", "b": b"2", "c": b"3"})
    )
    with pytest.raises(ValueError, match="conflicts"):
        move_files(
            table(MOVES_SCHEMA, ("a", "same"), ("b", "same/"), ("c", "fine")), trees
        )
    assert read_tree_files(trees[STORE]) == original_files


@pytest.mark.parametrize("operator", [move_files, copy_files, deliver_files])
def test_missing_source_raises_after_other_transfers_complete(table, trees, operator):
    populate_tree(trees[STORE], {"a": b"1"})
    with pytest.raises(FileNotFoundError, match="absent"):
        operator(
            table(MOVES_SCHEMA, ("absent", "x"), ("a", "three/new/folders/a")), trees
        )
    assert read_tree_files(trees[STORE])["three/new/folders/a"] == b"1"


def test_collecting_receipts_does_not_rerun_moves(table, trees):
    populate_tree(trees[STORE], {"a": b"first"})
    receipts = move_files(table(MOVES_SCHEMA, ("a", "b")), trees)
    populate_tree(trees[STORE], {"a": b"second"})
    assert receipts.collect() == receipts.collect()
    assert read_tree_files(trees[STORE]) == {"a": b"second", "b": b"first"}


def test_retried_move_reports_done_instead_of_missing(spark, table, trees, tmp_path):
    populate_tree(trees[STORE], {"a": b"1", "b": b"2"})
    manifest = table(MOVES_SCHEMA, ("a", "new/a"), ("b", "new/b"), ("absent", "new/c"))
    with pytest.raises(Stopped):
        move_files(
            manifest,
            trees,
            journal=CrashingJournal("receipts", spark, str(tmp_path)),
            on_error="report",
        )
    receipts = move_files(
        manifest, trees, journal=Journal(spark, str(tmp_path)), on_error="report"
    )
    assert get_status_by_dest(receipts) == {
        "new/a": "done",
        "new/b": "done",
        "new/c": "missing",
    }
    assert read_tree_files(trees[STORE]) == {"new/a": b"1", "new/b": b"2"}


def test_delivery_preserves_content_of_same_named_and_large_files(table, trees):
    contents = {f"{index}/x.csv": os.urandom(index * 100_000) for index in range(8)}
    populate_tree(trees[STORE], contents)
    deliver_files(
        table(UPLOADS_SCHEMA, *[(path, "1", path) for path in contents]), trees
    )
    assert (read_tree_files(trees["1"]), read_tree_files(trees[STORE])) == (
        contents,
        {},
    )


def test_failed_copy_preserves_existing_target_and_leaves_no_partial_file(table, trees):
    populate_tree(trees[STORE], {"flaky": b"whole", "sound": b"whole"})
    populate_tree(trees["1"], {"flaky": b"earlier"})
    flaky_trees = trees.with_tree(STORE, FlakyReadTree(trees[STORE].uri))
    receipts = copy_files(
        table(UPLOADS_SCHEMA, ("flaky", "1", "flaky"), ("sound", "1", "sound")),
        flaky_trees,
        on_error="report",
    )
    assert get_status_by_dest(receipts) == {"flaky": "failed", "sound": "done"}
    assert read_tree_files(trees["1"]) == {"flaky": b"earlier", "sound": b"whole"}


def test_source_is_retained_until_all_its_uploads_succeed(table, trees):
    populate_tree(trees[STORE], {"a": b"1"})
    populate_tree(trees["2"], {"blocked": None})
    deliver_files(
        table(UPLOADS_SCHEMA, ("a", "1", "a"), ("a", "2", "blocked")),
        trees,
        on_error="report",
    )
    assert read_tree_files(trees[STORE]) == read_tree_files(trees["1"]) == {"a": b"1"}


def test_resumed_delivery_skips_confirmed_uploads(spark, table, trees):
    sources = read_tree_files(populate_tree(trees[STORE], {"a": b"1", "b": b"22"}))
    manifest = table(UPLOADS_SCHEMA, ("a", "1", "a"), ("b", "2", "b"))
    journal = Journal(spark)
    with pytest.raises(RunPaused):
        deliver_files(manifest, trees, journal=journal, hold=F.col("dest_tree") == "2")
    assert (
        read_tree_files(trees[STORE]),
        read_tree_files(trees["1"]),
        read_tree_files(trees["2"]),
    ) == (sources, {"a": b"1"}, {})
    populate_tree(trees["1"], {"a": b"changed by the recipient"})
    receipts = deliver_files(manifest, trees, journal=journal)
    assert sorted(to_tuples(receipts.select("dest", "status", "bytes"))) == [
        ("a", "done", 1),
        ("b", "done", 2),
    ]
    assert read_tree_files(trees["1"]) == {"a": b"changed by the recipient"}
    assert (read_tree_files(trees[STORE]), read_tree_files(trees["2"])) == (
        {},
        {"b": b"22"},
    )


def test_sources_outside_working_tree_are_never_deleted(table, trees, tmp_path):
    trees = trees.with_tree(STORE, populate_tree(Tree(str(tmp_path)), {"a": b"1"}))
    manifest = table(UPLOADS_SCHEMA, ("a", "1", "a"))
    with pytest.raises(PermissionError, match="not made by this run"):
        deliver_files(manifest, trees)
    assert not read_tree_files(trees["1"])
    deliver_files(manifest.withColumn("remove_source", F.lit(False)), trees)
    assert read_tree_files(trees["1"]) == read_tree_files(tmp_path) == {"a": b"1"}


def test_long_rotation_chain_preserves_all_files(table, trees):
    populate_tree(trees[STORE], {f"log.{n}": str(n).encode() for n in range(300)})
    receipts = rotate_files(
        table(MOVES_SCHEMA, *[(f"log.{n}", f"log.{n + 1}") for n in range(300)]), trees
    )
    assert dict(to_tuples(receipts.select("src", "wave"))) == {
        f"log.{n}": 300 - n for n in range(300)
    }
    assert read_tree_files(trees[STORE]) == {
        f"log.{n + 1}": str(n).encode() for n in range(300)
    }


@pytest.mark.parametrize("moves_undone", [0, 2])
def test_rotation_resumes_after_crash(spark, table, trees, tmp_path, moves_undone):
    populate_tree(trees[STORE], {f"log.{n}": str(n).encode() for n in range(4)})
    manifest = table(MOVES_SCHEMA, *[(f"log.{n}", f"log.{n + 1}") for n in range(4)])
    with pytest.raises(Stopped):
        rotate_files(
            manifest, trees, journal=CrashingJournal("receipts", spark, str(tmp_path))
        )
    for n in range(moves_undone):
        Path(trees[STORE].root, f"log.{n + 1}").rename(
            Path(trees[STORE].root, f"log.{n}")
        )
    assert set(
        get_status_by_dest(
            rotate_files(manifest, trees, journal=Journal(spark, str(tmp_path)))
        ).values()
    ) == {"done"}
    assert read_tree_files(trees[STORE]) == {
        f"log.{n + 1}": str(n).encode() for n in range(4)
    }


def test_large_files_are_balanced_across_connections(spark, table, trees):
    files = {f"large{n}": bytes(50_000 + n) for n in range(12)} | {
        f"small{n}": b"x" for n in range(200)
    }
    populate_tree(trees["1"], files)
    trees = trees.with_tree("1", Tree(trees["1"].uri, 4))
    journal = Journal(spark)
    manifest = table(
        "src_tree STRING, src STRING, dest STRING",
        *(("1", name, name) for name in files),
    )
    with session_settings(spark, {TASKS_SETTING: "8"}):
        receipts = copy_files(manifest, trees, journal=journal)
    assert (
        read_tree_files(trees[STORE]) == files
        and receipts.count() == len(files)
        and "lane" not in receipts.columns
    )
    task_progress_paths = Path(journal.tree.root, "progress").iterdir()
    sizes_per_task = [
        pq.read_table(path)["confirmed_bytes"].to_numpy()
        for path in task_progress_paths
    ]
    assert [(sizes > 1).sum() for sizes in sizes_per_task] == [3, 3, 3, 3] and max(
        map(len, sizes_per_task)
    ) < 75
