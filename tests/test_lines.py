"""Tests that reading files as numbered lines gives the same result regardless of split boundaries."""

import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filedrop import STORE
from filedrop.sources import lines
from filedrop.sources.lines import read_validated_pages, read_lines
from filedrop.sources.text_ranges import TextFile
from filedrop.storage import base
from tests.brute_force import decode_lines
from tests.support import populate_tree, to_tuples

FILES_SCHEMA = "path STRING, size BIGINT, codec STRING"


def make_text_file(data: bytes) -> TextFile:
    return TextFile.of_bytes(data, "none", "utf-8")


@settings(deadline=None, database=None)
@given(
    st.text(st.sampled_from("a表\r\n\N{BYTE ORDER MARK}\x85")),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_lines_are_independent_of_range_and_chunk_size(text, range_bytes, chunk_bytes):
    file = make_text_file(text.encode())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(base, "CHUNK_BYTES", chunk_bytes)
        splits = [
            file.cuts(start, start + range_bytes)
            for start in range(0, file.size, range_bytes)
        ]
        lines_per_split = [
            [line for page in file.pages(*split) for line in page] for split in splits
        ]
        assert [file.count(*split)[0] for split in splits] == list(
            map(len, lines_per_split)
        )
    assert sum(lines_per_split, []) == decode_lines(text.encode(), None)


def test_file_exceeding_buffer_limit_is_validated_then_reread(monkeypatch):
    monkeypatch.setattr(lines, "HELD_CHARACTERS", 3)
    assert list(read_validated_pages(make_text_file(b"abc\ndef"))) == [
        (1, ["abc"]),
        (2, ["def"]),
    ]
    assert read_validated_pages(make_text_file(b"abc\ndef\n\xff")) is None


@pytest.mark.parametrize("escape", ['"', "\\"])
def test_quoted_line_breaks_are_preserved_across_splits(table, trees, escape):
    fields = [
        "plain\\",
        f'"a{escape}"\n{escape}"b"',
        '"' + "long\r\n" * 12 + '"',
        '""',
        '"\n"',
        '"\\\\"',
    ]
    records = [
        f"{index},{fields[index % 6]},{fields[index % 5]}" for index in range(60)
    ]
    data = "\r\n".join(records).encode()
    populate_tree(trees[STORE], {"x.csv": data})
    files_df = table(FILES_SCHEMA, ("x.csv", len(data), "none")).withColumns(
        {"quote": F.lit('"'), "escape": F.lit(escape)}
    )
    lines_df = read_lines(files_df, trees, ["path"], range_bytes=7).drop("path")
    assert sorted(to_tuples(lines_df)) == list(enumerate(records, 1))


def test_corruption_in_any_split_marks_file_unreadable(table, trees):
    # Synthetic corruption: one invalid UTF-8 byte and one truncated gzip member.
    gzip_members = gzip.compress(b"a\nb\n", mtime=0) * 20
    contents = {
        "good": b"x\n" * 50,
        "bad": b"x\n" * 50 + b"\xff",
        "good.gz": gzip_members,
        "bad.gz": gzip_members[:-1],
    }
    populate_tree(trees[STORE], contents)
    files_df = table(
        FILES_SCHEMA,
        *[
            (name, len(data), "gzip" if ".gz" in name else "none")
            for name, data in contents.items()
        ],
    )
    lines_df = read_lines(
        files_df.withColumn("splittable", F.lit(True)), trees, ["path"], range_bytes=30
    )
    line_numbers = dict(
        to_tuples(lines_df.groupBy("path").agg(F.sort_array(F.collect_list("line_no"))))
    )
    assert line_numbers == {
        "good": list(range(1, 51)),
        "bad": [0],
        "good.gz": list(range(1, 41)),
        "bad.gz": [0],
    }


def test_large_gzip_file_is_distributed_across_partitions(table, trees):
    expected_lines = [
        hashlib.md5(str(index).encode()).hexdigest() for index in range(100_000)
    ]
    data = gzip.compress("\n".join(expected_lines).encode())
    populate_tree(trees[STORE], {"x.gz": data})
    lines_df = read_lines(
        table(FILES_SCHEMA, ("x.gz", len(data), "gzip")), trees, ["path"]
    )
    line_numbers, actual_lines, partition_ids = zip(
        *sorted(to_tuples(lines_df.select("line_no", "line", F.spark_partition_id())))
    )
    assert (line_numbers[-1], list(actual_lines)) == (
        len(expected_lines),
        expected_lines,
    ) and len(set(partition_ids)) > 1
