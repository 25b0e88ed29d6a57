"""Tests that rerunning a job, or resuming it after a crash, neither loses nor duplicates data."""

import gzip
import json
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from filedrop import STORE, Journal, VersionedTable, deliver_files
from filedrop.jobs import ingest, table_exports
from filedrop.jobs.catalog import FILES_TABLE, merge_listings, read_catalog
from filedrop.jobs.deliveries import empty_outboxes, upload_with_control_files
from filedrop.jobs.downloads import LANDING, collect_files, fetch_new_or_changed_files
from filedrop.jobs.housekeeping import archive_files, purge_by_retention
from filedrop.jobs.mirroring import mirror_inboxes
from filedrop.jobs.profiles import PROFILES_TABLE, update_profiles
from filedrop.jobs.recovery import recover_staging_folders
from filedrop.sources.tables import SCHEMAS
from tests.support import (
    CrashingJournal,
    Stopped,
    read_tree_files,
    populate_tree,
    to_tuples,
)

DAY_1, DAY_2, DAY_3 = (datetime(2025, 3, day) for day in (1, 2, 3))
CSV_RECORD = b"m1,gold,5,2025-03-02 00:00:00\n"
ROWS_SCHEMA = "row_id INT, event_time TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"


@pytest.fixture
def feeds(table):
    nulls = (None,) * 5
    return table(
        SCHEMAS["feeds"],
        (7, 1, "inbound", "mirror", "out/", "x.csv", *nulls, 1, None),
        (8, 2, "outbound", "outbox", "in", "x.csv", *nulls, None, None),
    )


def test_ingest_loads_each_file_once_and_quarantines_invalid_input(spark, feeds, trees):
    # The malformed line and the invalid gzip file are synthetic test data.
    populate_tree(
        trees["1"],
        {
            "out/a.csv": CSV_RECORD + b"bad line\n",
            "out/b.csv.gz": b"not gzip",
            "out/empty.json": b"",
        },
    )
    tables = VersionedTable(spark)
    ingest.ingest_feeds(feeds, trees, tables)
    populate_tree(trees["1"], {"out/c.csv": CSV_RECORD})
    ingest.ingest_feeds(feeds, trees, tables)
    assert sorted(
        to_tuples(ingest.read_current_rows(tables.latest(), ingest.RECORDS_TABLE))
    ) == [(7, name, 1, "m1", "gold", 5, DAY_2) for name in ("a.csv", "c.csv")]
    assert sorted(
        to_tuples(ingest.read_current_rows(tables.latest(), ingest.QUARANTINE_TABLE))
    ) == [
        (7, "a.csv", 2, "bad", "bad line"),
        (7, "b.csv.gz", 0, "unreadable", None),
    ]
    assert read_tree_files(tables.tree.subtree("unreadable")) == {
        "7/b.csv.gz": b"not gzip"
    }


def test_profile_merge_is_idempotent(spark, table, feeds, trees):
    populate_tree(trees["1"], {"out/a.csv": CSV_RECORD})
    master = VersionedTable(spark)
    with master.change() as version:
        version.replace(
            PROFILES_TABLE, table(SCHEMAS["member_profiles"], ("m1", "old", 1, DAY_1))
        )
    for outcome in ("updated", "unchanged"):
        assert to_tuples(update_profiles(feeds, trees, master)) == [
            ("m1", "gold", 5, DAY_2, outcome)
        ]


def test_second_fetch_downloads_only_changed_files(spark, table, feeds, trees):
    populate_tree(trees["1"], {"out/a.csv": b"1", "out/b.csv": b"2"})
    history = VersionedTable(spark)
    transfer_log = table(SCHEMAS["transfer_log"])

    def fetch() -> dict:
        return dict(
            to_tuples(
                fetch_new_or_changed_files(feeds, transfer_log, trees, history).select(
                    "name", "reason"
                )
            )
        )

    assert fetch() == {"a.csv": "new", "b.csv": "new"}
    populate_tree(trees["1"], {"out/b.csv": b"3"}, modified_time=1_800_000_000)
    assert fetch() == {"b.csv": "changed"}
    assert read_tree_files(trees[LANDING]) == {"7/a.csv": b"1", "7/b.csv": b"3"}


def test_collect_files_returns_receipts_after_crash_during_delete(
    spark, feeds, trees, tmp_path
):
    populate_tree(trees["1"], {"out/a.csv": b"1", "out/notes.txt": b"2"})
    with pytest.raises(Stopped):
        collect_files(
            feeds, trees, CrashingJournal("removed-files", spark, str(tmp_path))
        )
    receipts = collect_files(feeds, trees, Journal(spark, str(tmp_path)))
    assert to_tuples(receipts.select("name", "status")) == [("a.csv", "done")]
    assert (read_tree_files(trees[LANDING]), read_tree_files(trees["1"])) == (
        {"7/a.csv": b"1"},
        {"out/notes.txt": b"2"},
    )


def test_second_mirror_run_writes_nothing(feeds, trees):
    populate_tree(trees["1"], {"out/new": b"1", "out/same": b"2", "out/other": b"3"})
    populate_tree(
        trees[STORE],
        {
            "mirror/same": b"2",
            "mirror/other": b"4",
            "mirror/old": b"5",
            "mirror/sub/f": b"6",
        },
        modified_time=9,
    )
    outcomes = dict(to_tuples(mirror_inboxes(feeds, trees).select("name", "outcome")))
    assert outcomes == {
        "new": "added",
        "same": "kept",
        "other": "replaced",
        "old": "removed",
    }
    assert {row.outcome for row in mirror_inboxes(feeds, trees).collect()} == {"kept"}
    assert read_tree_files(trees[STORE]) == {
        "mirror/new": b"1",
        "mirror/same": b"2",
        "mirror/other": b"3",
        "mirror/sub/f": b"6",
    }
    assert Path(trees[STORE].root, "mirror/same").stat().st_mtime == 9


def test_control_file_is_not_written_for_failed_upload(feeds, trees):
    populate_tree(trees[STORE], {"outbox/a.csv": b"", "outbox/b.csv": b""})
    populate_tree(trees["2"], {"8/b.csv": None})
    receipts = upload_with_control_files(feeds, trees)
    assert dict(to_tuples(receipts.select("name", "status"))) == {
        "a.csv": "done",
        "b.csv": "failed",
    }
    assert read_tree_files(trees["2"]) == {
        "8/a.csv": b"",
        "8/a.csv.md5": b"d41d8cd98f00b204e9800998ecf8427e  a.csv\n",
    }


def test_archive_resumes_after_crash(spark, trees, tmp_path):
    populate_tree(trees[STORE], {"landing/7/a": b"1"})
    args = (spark, trees, "landing", "archive", DAY_1)
    with pytest.raises(Stopped):
        archive_files(*args, CrashingJournal("receipts", spark, str(tmp_path)))
    assert to_tuples(archive_files(*args, Journal(spark, str(tmp_path)))) == [
        ("landing/7/a", "archive/2023/11/14/7/a", "archived")
    ]
    assert read_tree_files(trees[STORE]) == {"archive/2023/11/14/7/a": b"1"}


def test_crash_after_publish_retains_staging_folders_until_rerun(
    spark, trees, tmp_path
):
    staged_files = {
        "x.csv_tmp/part-1": b"b",
        "x.csv_tmp/part-0": b"a",
        "x.csv_tmp/_SUCCESS": b"",
    }
    populate_tree(trees[STORE], staged_files)
    with pytest.raises(Stopped):
        recover_staging_folders(
            spark, trees, CrashingJournal("outcomes", spark, str(tmp_path))
        )
    assert read_tree_files(trees[STORE]) == {**staged_files, "x.csv": b"ab"}
    recover_staging_folders(spark, trees, Journal(spark, str(tmp_path)))
    assert [path.name for path in Path(trees[STORE].root).iterdir()] == ["x.csv"]


def test_retention_keeps_file_exactly_at_cutoff(feeds, trees):
    cutoff = 1_740_787_200
    populate_tree(trees["1"], {"out/at the limit": b"1"}, modified_time=cutoff)
    populate_tree(
        trees["1"],
        {"out/older": b"22", "out/sub/older": b"3"},
        modified_time=cutoff - 1,
    )
    assert sorted(to_tuples(purge_by_retention(feeds, trees, DAY_2))) == [
        (7, 2, 1, 2, cutoff),
        (8, 0, 0, 0, None),
    ]
    assert set(read_tree_files(trees["1"])) == {"out/at the limit", "out/sub/older"}


def test_watermark_advances_only_after_increment_is_published(spark, table, tmp_path):
    progress = VersionedTable(spark)
    early_row = (1, DAY_2, DAY_2)
    late_row = (2, DAY_1, DAY_3)

    def run_export(*rows) -> list[int]:
        path = table_exports.export_increment(
            table(ROWS_SCHEMA, *rows),
            ["row_id"],
            f"{tmp_path}/{{run_no}}.json",
            progress,
        )
        return [
            json.loads(line)["row_id"] for line in Path(path).read_text().splitlines()
        ]

    assert run_export(early_row, early_row) == [1]
    (tmp_path / "2.json").mkdir()
    with pytest.raises(IsADirectoryError):
        run_export(early_row, late_row)
    (tmp_path / "2.json").rmdir()
    assert run_export(early_row, late_row) == [2]
    assert set(read_tree_files(tmp_path)) == {"1.json", "2.json"}


def test_daily_refresh_skips_unchanged_days(spark, table, trees):
    progress = VersionedTable(spark)
    initial_rows = [(1, DAY_1, DAY_2), (2, DAY_2, DAY_2)]
    table_exports.refresh_daily_files(
        table(ROWS_SCHEMA, *initial_rows), ["row_id"], trees, "{date}.csv.gz", progress
    )
    populate_tree(trees[STORE], {"20250302.csv.gz": b"left alone"})
    table_exports.refresh_daily_files(
        table(ROWS_SCHEMA, *initial_rows, (3, DAY_1, DAY_3)),
        ["row_id"],
        trees,
        "{date}.csv.gz",
        progress,
    )
    files = read_tree_files(trees[STORE])
    assert files["20250302.csv.gz"] == b"left alone"
    assert sorted(gzip.decompress(files["20250301.csv.gz"]).split()) == [
        b"1",
        b"3",
        b"row_id",
    ]


def test_late_scan_is_counted_without_overwriting_newer_scan(spark, table):
    catalog = VersionedTable(spark)
    for scans in ([(DAY_1, 1), (DAY_3, None)], [(DAY_2, 2), (DAY_3, None)]):
        merge_listings(
            table(
                SCHEMAS["remote_listings"],
                *[(7, 1, ts, "d/a", "a", size, ts.day, False) for ts, size in scans],
            ),
            catalog,
        )
    assert to_tuples(read_catalog(catalog)) == [(7, "a", DAY_1, DAY_3, 3, 2, 3, True)]


def test_scan_split_across_batches_upserts_only_files_in_each_batch(spark, table):
    catalog = VersionedTable(spark)
    for names in ("ab", "bc"):
        rows = [(7, 1, DAY_1, f"d/{name}", name, 1, 2, False) for name in names]
        merge_listings(table(SCHEMAS["remote_listings"], *rows), catalog)
    assert sorted(to_tuples(read_catalog(catalog))) == [
        (7, name, DAY_1, DAY_1, 1, 1, 2, True) for name in "abc"
    ]
    latest_folder = catalog.tree.locate(
        catalog.latest().tables[FILES_TABLE]["folders"][-1]
    )
    assert sorted(row.name for row in spark.read.parquet(latest_folder).collect()) == [
        "b",
        "c",
    ]


def test_late_row_at_watermark_is_exported_exactly_once(spark, table, tmp_path):
    progress = VersionedTable(spark)
    rows = [(1, None, DAY_2), (2, None, DAY_2), (3, None, DAY_2), (4, None, DAY_3)]
    for n_visible, expected in ((1, [1]), (2, [2]), (2, []), (4, [3, 4])):
        visible_df = table(ROWS_SCHEMA, *rows[:n_visible])
        pattern = f"{tmp_path}/{{run_no}}.json"
        path = table_exports.export_increment(
            visible_df, ["row_id", "event_time"], pattern, progress
        )
        assert (
            sorted(
                json.loads(line)["row_id"]
                for line in Path(path).read_text().splitlines()
            )
            == expected
        )


def test_reingesting_appended_file_replaces_previous_lines(spark, feeds, trees):
    tables = VersionedTable(spark)
    # The first version is deliberately truncated to simulate an upload in progress.
    for content, statuses in (
        (CSV_RECORD + CSV_RECORD[:9], ["good", "bad"]),
        (CSV_RECORD * 3, ["good"] * 3),
    ):
        populate_tree(trees["1"], {"out/a.csv": content})
        ingest.ingest_feeds(feeds, trees, tables)
        assert sorted(
            to_tuples(ingest.read_loaded_lines(tables).select("line_no", "status"))
        ) == list(enumerate(statuses, 1))


@pytest.mark.parametrize("job", ["deliver", "empty outboxes", "collect"])
def test_source_rewritten_with_same_size_is_not_deleted(
    spark, table, feeds, trees, tmp_path, job
):
    manifest = table(
        "src STRING, dest_tree STRING, dest STRING", ("outbox/a.csv", "2", "a.csv")
    )
    src_tree, path, run_job = {
        "deliver": (
            STORE,
            "outbox/a.csv",
            partial(deliver_files, manifest, trees, on_error="report"),
        ),
        "empty outboxes": (
            STORE,
            "outbox/a.csv",
            partial(empty_outboxes, feeds, trees),
        ),
        "collect": ("1", "out/a.csv", partial(collect_files, feeds, trees)),
    }[job]
    populate_tree(trees[src_tree], {path: b"old"})
    with pytest.raises(Stopped):
        run_job(journal=CrashingJournal("receipts", spark, str(tmp_path)))
    populate_tree(trees[src_tree], {path: b"new"}, modified_time=1_800_000_000)
    run_job(journal=Journal(spark, str(tmp_path)))
    assert read_tree_files(trees[src_tree]) == {path: b"new"}
