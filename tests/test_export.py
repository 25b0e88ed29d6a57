"""Tests for exporting a DataFrame to a single file with an exact name, verified with independent readers."""

import bz2
import csv
import gzip
import io
import json
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filedrop import Tree, export, read_export
from filedrop.functions.dialects import VERBATIM_TEXT_OPTIONS, LOSSLESS_CSV_OPTIONS
from filedrop.functions.text import sanitize_for_shift_jis
from filedrop.operators import assembly
from filedrop.scratch import get_shared_folder
from filedrop.session import create_literal_df
from filedrop.sources import tables
from tests.support import read_tree_files, to_tuples

NUMBERS = list(range(1000))
NUMBER_LINES = "".join(f"{number}\n" for number in NUMBERS)


@pytest.fixture
def numbers(spark):
    """Return an ordered DataFrame with multiple partitions, the first of which is empty."""
    return spark.range(-100, len(NUMBERS), numPartitions=11).where("id >= 0")


@pytest.fixture(params=["one task", "many tasks"])
def filled_by(request, monkeypatch):
    if request.param == "many tasks":
        monkeypatch.setattr(assembly, "PARALLEL_FILL_BYTES", 0)


def list_staging_folders(spark) -> list[Path]:
    return list(Path(Tree(get_shared_folder(spark)).root).glob("filedrop/staging-*"))


def test_csv_has_single_header_and_no_sidecar_files(
    spark, numbers, tmp_path, filled_by
):
    path = str(tmp_path / "new" / "folders" / "_n [1]%20:.csv")
    assert export(numbers, path, header=True) == path
    assert read_tree_files(tmp_path) == {
        "new/folders/_n [1]%20:.csv": f"id\n{NUMBER_LINES}".encode()
    }
    assert not list_staging_folders(spark)


def test_default_options_match_spark_defaults(table, tmp_path):
    timestamp = datetime(2024, 1, 1, 0, 0, 0, 123456)
    df = table(
        "s STRING, t TIMESTAMP_NTZ",
        (" x ", timestamp),
        ("", None),
        ('a"b,c', None),
        ("a\\b", None),
    )
    export(df, str(tmp_path / "x.csv"))
    export(df, str(tmp_path / "x.json"))
    assert read_tree_files(tmp_path) == {
        "x.csv": b'x,2024-01-01T00:00:00.123\n"",\n"a\\"b,c",\na\\b,\n',
        "x.json": b'{"s":" x ","t":"2024-01-01T00:00:00.123"}\n{"s":""}\n{"s":"a\\"b,c"}\n{"s":"a\\\\b"}\n',
    }


def test_gz_suffix_enables_gzip_compression(numbers, tmp_path):
    path = export(numbers, str(tmp_path / "x.json.gz"))
    assert [
        json.loads(line)["id"]
        for line in gzip.decompress(Path(path).read_bytes()).splitlines()
    ] == NUMBERS
    assert duckdb.sql(f"SELECT count(*) FROM '{path}'").fetchall() == [(len(NUMBERS),)]


def test_merged_parquet_is_readable_by_pyarrow_duckdb_and_spark(
    spark, numbers, tmp_path, filled_by
):
    extra_columns = [F.lit(index).alias(f"c{index}") for index in range(20)]
    df = numbers.select(
        "id",
        F.expr("array(string(id % 3), NULL) AS list"),
        F.expr("map('k', id > 5) AS map"),
        *extra_columns,
    )
    path = export(
        df,
        str(tmp_path / "x.parquet.gz"),
        maxRecordsPerFile=40,
        **{"parquet.bloom.filter.enabled#id": "true"},
    )
    footer = pq.read_metadata(path)
    assert (
        footer.num_row_groups > 15
        and footer.row_group(0).column(0).compression == "GZIP"
    )
    assert to_tuples(pq.ParquetFile(path).read()) == to_tuples(df)
    assert duckdb.sql(
        f"SELECT list FROM read_parquet('{path}') WHERE id = 998"
    ).fetchall() == [(["2", None],)]
    assert to_tuples(spark.read.parquet(path).where("id = 998")) == to_tuples(
        df.where("id = 998")
    )
    assert list(read_tree_files(tmp_path)) == ["x.parquet.gz"]


def test_explicit_codec_overrides_suffix_with_warning(numbers, tmp_path):
    with pytest.warns(UserWarning, match="compression is"):
        export(numbers, str(tmp_path / "x.csv.gz"), Compression="none")
        export(numbers, str(tmp_path / "x.csv"), compression="bzip2")
    assert (tmp_path / "x.csv.gz").read_text() == NUMBER_LINES
    assert bz2.decompress((tmp_path / "x.csv").read_bytes()).decode() == NUMBER_LINES


@pytest.mark.parametrize("codec", ["deflate", "lz4", "snappy"])
def test_hadoop_codec_output_is_readable_after_concatenation(
    spark, numbers, tmp_path, codec
):
    with pytest.warns(UserWarning):
        path = export(numbers, str(tmp_path / "x.csv"), compression=codec, header=True)
    path_with_codec_suffix = Path(path).rename(tmp_path / f"x.csv.{codec}")
    assert [
        int(row.id)
        for row in spark.read.csv(str(path_with_codec_suffix), header=True).collect()
    ] == NUMBERS


@pytest.mark.parametrize("header", [True, False])
def test_utf_16_has_single_byte_order_mark(numbers, tmp_path, header):
    path = export(numbers, str(tmp_path / "x.csv.gz"), encoding="UTF-16", header=header)
    assert (
        gzip.decompress(Path(path).read_bytes()).decode("utf-16")
        == "id\n" * header + NUMBER_LINES
    )


def test_shift_jis_writes_one_character_per_code_point(table, tmp_path):
    characters = "".join(map(chr, (*range(0x20, 0xD800), *range(0xE000, 0x10400))))
    df = table("text STRING", (characters,)).select(sanitize_for_shift_jis("text"))
    path = export(
        df, str(tmp_path / "x.csv"), encoding="Shift_JIS", **VERBATIM_TEXT_OPTIONS
    )
    [[written]] = csv.reader([Path(path).read_text("shift_jis")])
    encodable_mask = [
        character.encode("shift_jis", "ignore").decode("shift_jis") == character
        for character in characters
    ]
    assert list(written) == [
        character if is_encodable else "?"
        for character, is_encodable in zip(characters, encodable_mask)
    ]


def test_sort_order_is_preserved_across_tasks_and_record_limits(numbers, tmp_path):
    shuffled_df = numbers.repartition(7).select((999 - F.col("id")).alias("id"))
    path = export(
        shuffled_df, str(tmp_path / "x.csv"), order_by="id", maxRecordsPerFile=30
    )
    assert Path(path).read_text() == NUMBER_LINES


def test_empty_dataframe_still_writes_file(numbers, tmp_path):
    for name, header in (
        ("a.csv", False),
        ("b.csv", True),
        ("c.json.gz", False),
        ("d.parquet", False),
    ):
        export(numbers.where("id < 0"), str(tmp_path / name), header=header)
    files = read_tree_files(tmp_path)
    assert (files["a.csv"], files["b.csv"], gzip.decompress(files["c.json.gz"])) == (
        b"",
        b"id\n",
        b"",
    )
    assert pq.read_table(tmp_path / "d.parquet").to_pydict() == {"id": []}


@pytest.mark.parametrize(
    "name",
    [
        "x.txt",
        "x.tsv",
        "x.jsonl",
        "x.gz",
        "x.CSV",
        "x.csv.bz2",
        "x.csv.gz.gz",
        "x.csv/",
    ],
)
def test_unknown_suffix_is_rejected_before_writing(numbers, tmp_path, name):
    with pytest.raises(ValueError, match="cannot tell a format"):
        export(numbers, f"{tmp_path}/{name}")
    assert not list(tmp_path.iterdir())


def test_does_not_overwrite_directory(numbers, tmp_path):
    (tmp_path / "x.csv").mkdir()
    with pytest.raises(IsADirectoryError):
        export(numbers, str(tmp_path / "x.csv"))


def test_relative_path_resolves_to_working_directory(numbers, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    export(numbers, "x.csv")
    assert list(read_tree_files(tmp_path)) == ["x.csv"]


def test_failed_export_preserves_existing_file(spark, numbers, tmp_path):
    (tmp_path / "x.csv").write_bytes(b"earlier")
    with pytest.raises(Exception, match="bad row"):
        export(
            numbers.selectExpr("IF(id = 999, raise_error('bad row'), id)"),
            str(tmp_path / "x.csv"),
        )
    assert read_tree_files(tmp_path) == {"x.csv": b"earlier"}
    assert not list_staging_folders(spark)
    export(numbers, str(tmp_path / "x.csv"))
    assert read_tree_files(tmp_path) == {"x.csv": NUMBER_LINES.encode()}


TEXT_STRATEGY = (
    st.text(st.sampled_from(' ,"\\\r\n\t\0N#表🙂'), max_size=6).filter(
        lambda text: text != "\\N"
    )
    | st.none()
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=60, max_size=100))
def test_lossless_options_round_trip_arbitrary_text(spark, tmp_path_factory, pairs):
    df = create_literal_df(spark, pairs, "a STRING, b STRING")
    path = export(
        df, str(tmp_path_factory.mktemp("text") / "x.csv"), **LOSSLESS_CSV_OPTIONS
    )
    _, *records = csv.reader(io.StringIO(Path(path).read_bytes().decode(), newline=""))
    assert [
        tuple(None if text == "\\N" else text for text in record) for record in records
    ] == pairs
    assert (
        to_tuples(read_export(spark, path, df.schema, **LOSSLESS_CSV_OPTIONS)) == pairs
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.sampled_from(' ,"\\\r\n\0表'), min_size=1, max_size=6),
        min_size=60,
        max_size=100,
    )
)
def test_shift_jis_round_trips_encodable_text(spark, tmp_path_factory, texts):
    expected = list(enumerate([*texts, 'a\0"b']))
    options = {"encoding": "Shift_JIS", **VERBATIM_TEXT_OPTIONS}
    df = create_literal_df(spark, expected, "n INT, text STRING").withColumn(
        "text", sanitize_for_shift_jis("text")
    )
    path = export(df, str(tmp_path_factory.mktemp("text") / "x.csv"), **options)
    assert to_tuples(read_export(spark, path, df.schema, **options)) == expected


def test_read_export_rejects_unsupported_line_separator(spark, numbers, tmp_path):
    path = export(numbers, str(tmp_path / "x.csv"), lineSep="\r")
    with pytest.raises(ValueError, match="records that end with"):
        read_export(spark, path, numbers.schema, lineSep="\r")


def test_spark_part_file_is_readable_after_overwrite(spark, numbers, tmp_path):
    spark.range(3, numPartitions=1).write.parquet(str(tmp_path / "table"))
    [part_file] = (tmp_path / "table").glob("part-*.parquet")
    assert to_tuples(spark.read.parquet(export(numbers, str(part_file)))) == list(
        zip(NUMBERS)
    )


def test_single_split_table_is_encoded_in_parallel_preserving_order(
    spark, numbers, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_SPREAD_BYTES", 0)
    spark.range(-100, 1000, numPartitions=1).write.parquet(str(tmp_path / "table"))
    df = spark.read.parquet(str(tmp_path / "table")).where("id >= 0")
    parquet_file = pq.ParquetFile(export(df, str(tmp_path / "x.parquet")))
    assert parquet_file.num_row_groups == spark.sparkContext.defaultParallelism
    assert parquet_file.read()["id"].to_pylist() == NUMBERS
    assert all(
        tables.repartition_preserving_order(derived_df) is derived_df
        for derived_df in (df.orderBy(-df.id), df.where("rand() < 0.5"))
    )
