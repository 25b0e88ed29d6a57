"""Tests for the CLI, using input directories created outside the library."""

import gzip
import json
import os

import pytest

from filedrop import Tree
from filedrop.cli import discover_plans, main
from tests.awkward_tables import write_tables
from tests.support import read_tree_files, populate_tree

pytestmark = pytest.mark.usefixtures("spark")


def test_order_summary_accepts_input_dir_and_output_path(tmp_path):
    main(
        [
            "order-summary",
            os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
            str(tmp_path / "summary.csv.gz"),
        ]
    )
    header, *records = (
        gzip.decompress((tmp_path / "summary.csv.gz").read_bytes())
        .decode()
        .splitlines()
    )
    assert header == "o_orderpriority,n_orders,total_cents"
    assert sum(int(record.split(",")[1]) for record in records) == 1500


def test_export_forwards_options(table, tmp_path):
    table("a INT, b STRING", (2, "y"), (1, "x")).write.parquet(str(tmp_path / "table"))
    main(
        [
            "export",
            str(tmp_path / "table"),
            str(tmp_path / "x.csv"),
            "--option",
            "sep=;",
            "--order-by",
            "a",
        ]
    )
    assert (tmp_path / "x.csv").read_text() == "1;x\n2;y\n"


def test_ingest_runs_against_stub_endpoints(tmp_path):
    feed = (7, 1, "inbound", "in", "out", "x.csv", *[None] * 7)
    data_dir = write_tables(
        tmp_path,
        {"endpoints": [(1, "sftp", "files.example", None, 1)], "feeds": [feed]},
    )
    populate_tree(
        Tree(str(tmp_path)), {"remote/1/out/x.csv": b"m1,gold,5,2025-03-02 00:00:00\n"}
    )
    dir_args = [
        f"--store={tmp_path}/store",
        f"--stand-ins={tmp_path}/remote",
        f"--state={tmp_path}/state",
    ]
    main(["ingest", data_dir, *dir_args, f"--report={tmp_path}/report.json"])
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "status": "good",
        "count": 1,
    }
    assert list(read_tree_files(tmp_path / "store")) == ["landing/7/x.csv"]


def test_every_plan_has_docstring():
    assert {"export_csv", "stream_new_files"} < set(discover_plans())
    assert all(plan.__doc__ for plan in discover_plans().values())
