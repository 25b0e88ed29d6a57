"""Tests for journals, versioned tables and the shared scratch folder."""

from types import SimpleNamespace

import pytest

from filedrop import Journal, VersionedTable
from filedrop.scratch import get_shared_folder
from filedrop.state import versioned
from tests.support import Stopped, to_tuples

KEY_VALUE_SCHEMA = "key INT, value STRING"


def test_completed_step_is_not_recomputed(spark, table, tmp_path):
    folder = str(tmp_path / "no wildcards [1] {a,b}*")
    Journal(spark, folder).once("step", lambda: table(KEY_VALUE_SCHEMA, (1, "first")))
    assert to_tuples(Journal(spark, folder).once("step", pytest.fail)) == [(1, "first")]


def test_aborted_transaction_leaves_all_tables_unchanged(spark, table):
    tables = VersionedTable(spark)
    with tables.change() as version:
        version.replace("a", table(KEY_VALUE_SCHEMA, (1, "kept")))
    with pytest.raises(Stopped), tables.change() as version:
        version.replace("a", table(KEY_VALUE_SCHEMA, (1, "lost")))
        version.append("b", table(KEY_VALUE_SCHEMA, (1, "lost")))
        raise Stopped
    assert to_tuples(tables.read("a")) == [(1, "kept")] and "b" not in tables.latest()


def test_replayed_version_is_idempotent_across_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "FOLD_AFTER", 2)
    tables, folder_counts = VersionedTable(spark), []
    for version_no in (0, 1, 1, 2, 3):
        with tables.change(version_no) as version:
            version.append("rows", table(KEY_VALUE_SCHEMA, (version_no, "x")))
        folder_counts.append(len(version.tables["rows"]["folders"]))
    assert sorted(to_tuples(tables.read("rows"))) == [
        (version_no, "x") for version_no in range(4)
    ]
    assert folder_counts == [1, 1, 1, 2, 1]


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "FOLD_AFTER", 3)
    tables = VersionedTable(spark)
    for rows in (
        [(1, "a"), (2, "a"), (None, "a")],
        [(2, None)],
        [(3, "c")],
        [(3, "d"), (None, "d")],
    ):
        with tables.change() as version:
            version.upsert("rows", table(KEY_VALUE_SCHEMA, *rows), ["key"])
    assert dict(to_tuples(tables.read("rows"))) == {1: "a", 2: None, 3: "d", None: "d"}
    assert len(tables.latest().tables["rows"]["folders"]) == 2


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
