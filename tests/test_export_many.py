"""Tests for exporting multiple named files in a single pass, including files too large for one task."""

import bz2
import gzip
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filedrop import STORE, export_files, read_exports
from filedrop.functions.dialects import VERBATIM_TEXT_OPTIONS
from filedrop.operators import assembly, skew
from filedrop.operators.export_many import with_empty_files
from filedrop.session import session_settings
from filedrop.sources import exported
from tests.support import assert_same_rows, read_tree_files, populate_tree, to_tuples

TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def test_applies_dialect_and_codec_per_file(table, trees):
    files_df = table(
        "path STRING, codec STRING, header BOOLEAN, sep STRING",
        ("a.csv", "none", True, "\t"),
        ("deep/er/b.csv", "bzip2", False, ";"),
        ("_c.json.gz", "gzip", True, ";"),
    )
    df = files_df.withColumn("record", F.expr("struct(1 AS n, 'x;y' AS text)"))
    receipts_df = export_files(df, trees, separators=["\t", ";"])
    written = read_tree_files(trees[STORE])
    assert written["a.csv"] == b"n\ttext\n1\tx;y\n"
    assert bz2.decompress(written["deep/er/b.csv"]) == b'1;"x;y"\n'
    assert gzip.decompress(written["_c.json.gz"]) == b'{"n":1,"text":"x;y"}\n'
    assert dict(to_tuples(receipts_df.select("path", "bytes"))) == {
        path: len(data) for path, data in written.items()
    }


def test_round_trips_with_arbitrary_separators(table, trees):
    separators = [" ", "1", "ab", "\\t", "表", "'", ';"']
    texts = [" a b ", "1", "ba", "\\t", "表", 'it\'s "x"\n']
    records_df = table("n INT, text STRING", *enumerate(texts, 10))
    rows = [
        (f"{index}.csv", sep, record)
        for index, sep in enumerate(separators)
        for record in to_tuples(records_df)
    ]
    df = table("path STRING, sep STRING, record STRUCT<n INT, text STRING>", *rows)
    receipts_df = export_files(
        df, trees, separators=separators, **VERBATIM_TEXT_OPTIONS
    )
    result_df = read_exports(
        receipts_df, trees, records_df.schema, ["sep"], **VERBATIM_TEXT_OPTIONS
    )
    assert sorted(to_tuples(result_df)) == sorted(
        (sep, *record) for _, sep, record in rows
    )


def test_files_without_rows_are_still_written(spark, table, trees):
    empty_df = table("path STRING, header BOOLEAN, record STRUCT<n INT>")
    targets_df = table(
        "path STRING, header BOOLEAN",
        ("a.csv", True),
        ("b.json.gz", True),
        ("c.parquet", False),
    )
    assert {
        row.n_rows
        for row in export_files(with_empty_files(empty_df, targets_df), trees).collect()
    } == {0}
    written = read_tree_files(trees[STORE])
    assert (written["a.csv"], gzip.decompress(written["b.json.gz"])) == (b"n\n", b"")
    parquet_df = spark.read.parquet(trees[STORE].locate("c.parquet"))
    assert (parquet_df.dtypes, parquet_df.count()) == ([("n", "int")], 0)


@pytest.mark.parametrize("parallel_fill_bytes", [0, 1 << 30])
def test_skewed_files_are_written_by_multiple_tasks(
    spark, trees, monkeypatch, parallel_fill_bytes
):
    monkeypatch.setattr(assembly, "PARALLEL_FILL_BYTES", parallel_fill_bytes)
    monkeypatch.setattr(skew, "MAX_LIGHT_ROWS", 2000)
    path_expr = "CASE WHEN id < 10 THEN 'small.json' WHEN id % 2 = 0 THEN 'hot.parquet' ELSE 'hot.csv.gz' END AS path"
    df = spark.range(40_000, numPartitions=8).selectExpr(
        path_expr, "true AS header", "struct(id) AS record"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        receipts_df = export_files(
            with_empty_files(df, df.drop("record").distinct()), trees
        )
    written = read_tree_files(trees[STORE])
    assert set(written) == {"small.json", "hot.parquet", "hot.csv.gz"}
    header, *lines = gzip.decompress(written["hot.csv.gz"]).split()
    assert (header, sorted(map(int, lines))) == (b"id", list(range(11, 40_000, 2)))
    skewed_file = pq.ParquetFile(Path(trees[STORE].root, "hot.parquet"))
    assert skewed_file.num_row_groups > 1 and sorted(
        skewed_file.read()["id"].to_pylist()
    ) == list(range(10, 40_000, 2))
    result_df = read_exports(
        receipts_df, trees, spark.range(0).schema, ["path"], range_bytes=5000
    )
    assert sorted(row_id for _, row_id in to_tuples(result_df)) == list(range(40_000))


def test_sort_order_is_preserved_across_tasks(spark, trees):
    df = (
        spark.range(20_000, numPartitions=8)
        .orderBy(F.desc("id"))
        .selectExpr("'x.csv' AS path", "struct(id) AS record")
    )
    with session_settings(spark, TINY_PARTITIONS_CONF):
        export_files(df, trees, ordered=True)
    assert list(map(int, read_tree_files(trees[STORE])["x.csv"].split())) == list(
        range(19_999, -1, -1)
    )


@pytest.mark.parametrize("bad_path", ["../x.csv", "x.txt", "/x.csv", None])
def test_invalid_path_is_rejected_before_any_file_is_published(table, trees, bad_path):
    df = table("path STRING", ("good.csv",), (bad_path,)).withColumn(
        "record", F.expr("struct(1)")
    )
    with pytest.raises(Exception, match="cannot export to"):
        export_files(df, trees)
    assert not read_tree_files(trees[STORE])


def test_failed_file_does_not_block_other_files(table, trees):
    populate_tree(trees[STORE], {"folder.csv/inside": b"kept"})
    df = table("path STRING", ("good.csv",), ("folder.csv",)).withColumn(
        "record", F.expr("struct(1)")
    )
    receipts_df = export_files(df, trees, on_error="report")
    assert dict(to_tuples(receipts_df.select("path", "status"))) == {
        "good.csv": "done",
        "folder.csv": "failed",
    }
    assert read_tree_files(trees[STORE]) == {
        "good.csv": b"1\n",
        "folder.csv/inside": b"kept",
    }


def test_parquet_uses_native_scan_unless_file_name_is_unsupported(spark, table, trees):
    names = [
        "plain.parquet",
        "a b+%20#?[1]{é}*,.parquet",
        "k=v/_in/x.parquet.gz",
        "_hidden.parquet",
        "a:b.parquet",
    ]
    df = table("path STRING", *zip(names)).selectExpr(
        "path", "struct(path AS name) AS record"
    )
    receipts_df = export_files(df, trees)
    result_df = read_exports(receipts_df, trees, table("name STRING").schema, ["path"])
    assert sorted(to_tuples(result_df)) == sorted(zip(names, names))
    assert len([uri for uri in result_df.inputFiles() if "/store/" in uri]) == 3


def test_many_small_parquet_files_bypass_native_scan(spark, trees, monkeypatch):
    monkeypatch.setattr(exported, "SMALL_PARQUET_BYTES", 5000)
    path_expr = "IF(id < 100, concat(id % 50, '.parquet'), 'large.parquet') AS path"
    df = spark.range(10_000).selectExpr(path_expr, "struct(id) AS record")
    result_df = read_exports(
        export_files(df, trees), trees, spark.range(0).schema, ["path"]
    )
    assert_same_rows(to_tuples(result_df), to_tuples(df.select("path", "record.id")))
    assert [Path(uri).name for uri in result_df.inputFiles() if "/store/" in uri] == [
        "large.parquet"
    ]


@pytest.mark.parametrize(
    "columns",
    [
        "text STRING, n BIGINT, amount DECIMAL(12,2), at TIMESTAMP, tags ARRAY<STRING>, absent STRUCT<a INT>",
        "device STRUCT<version INT, kind STRING, absent INT>",
        "absent INT",
    ],
)
def test_small_parquet_reader_matches_native_scan(table, trees, monkeypatch, columns):
    record = {
        "N": 1,
        "text": "",
        "amount": Decimal("-1.50"),
        "at": datetime(9000, 1, 1, tzinfo=UTC),
        "tags": ["a", None],
        "device": {"kind": None, "version": 2},
    }
    device_type = pa.struct({"kind": pa.string(), "version": pa.int32()})
    types = [
        pa.int32(),
        pa.string(),
        pa.decimal128(12, 2),
        pa.timestamp("us", "UTC"),
        pa.list_(pa.string()),
        device_type,
    ]
    records = pa.Table.from_pylist([record, record, {}], pa.schema(zip(record, types)))
    root = Path(populate_tree(trees[STORE], {"blank.parquet": b""}).root)
    for name, content in {
        "odd.parquet": records,
        "no_rows.parquet": records[:0],
    }.items():
        pq.write_table(content, root / name, use_deprecated_int96_timestamps=True)
    file_rows = [
        (None, path.name, path.stat().st_size) for path in root.iterdir()
    ] * 2 + [(1, "odd.parquet", None)]
    files_df = table("owner INT, path STRING, size BIGINT", *file_rows)
    native_scan_df = read_exports(
        files_df, trees, table(columns).schema, ["owner", "path"]
    )
    monkeypatch.setattr(exported, "FEW_FILES", 0)
    result_df = read_exports(files_df, trees, table(columns).schema, ["owner", "path"])
    assert (
        result_df.dtypes == native_scan_df.dtypes
        and len(expected := to_tuples(native_scan_df)) == 9
    )
    assert_same_rows(to_tuples(result_df), expected)


@pytest.mark.parametrize("name", ["x.json", "x.json.gz"])
def test_json_without_line_numbers_is_split_without_losing_records(spark, trees, name):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        f"'{name}' AS path", "struct(id) AS record"
    )
    receipts_df = export_files(df, trees, ordered=True)
    result_df = read_exports(
        receipts_df, trees, spark.range(0).schema, ["path"], range_bytes=9000
    )
    assert sorted(row_id for _, row_id in to_tuples(result_df)) == list(range(20_000))
