"""Test helpers for comparing results and for creating and inspecting small directory trees."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from filedrop import Journal, Tree


class Stopped(Exception):
    """Raised to simulate a crash during a run."""


class CrashingJournal(Journal):
    """A journal that simulates a crash after the given step executes but before it is checkpointed."""

    def __init__(self, step: str, *arguments):
        super().__init__(*arguments)
        self._fatal_step = step

    def once(self, step, compute):
        if step == self._fatal_step:
            compute().collect()
            raise Stopped
        return super().once(step, compute)

    def section(self, name):
        return CrashingJournal(self._fatal_step, self.spark, self.tree.locate(name))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def track_join_row_counts(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Patch ``DataFrame.join`` and return a list that records the output row count of each subsequent join."""
    dataframe_cls = type(SparkSession.active().range(0))
    row_counts, original_join = [], dataframe_cls.join

    def join_and_count(*arguments, **kwargs) -> DataFrame:
        joined_df = original_join(*arguments, **kwargs)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(dataframe_cls, "join", join_and_count)
    return row_counts


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""

    def get_non_float_key(row: tuple) -> str:
        return repr([float if isinstance(value, float) else value for value in row])

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(rows, key=lambda row: (get_non_float_key(row), repr(row)))

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    actual_counts = Counter(map(get_non_float_key, actual))
    expected_counts = Counter(map(get_non_float_key, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"
    for actual_row, expected_row in zip(actual, expected):
        for actual_value, expected_value in zip(actual_row, expected_row):
            if isinstance(actual_value, float) and not (
                math.isnan(actual_value) and math.isnan(expected_value)
            ):
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
                ), (actual_row, expected_row)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def populate_tree(
    tree: Tree, entries: Mapping[str, bytes | None], modified_time: int = 1_700_000_000
) -> Tree:
    """Create files (``bytes`` values) and directories (``None`` values) in a mounted tree."""
    for path, content in entries.items():
        target = Path(tree.root, path)
        (target if content is None else target.parent).mkdir(
            parents=True, exist_ok=True
        )
        if content is not None:
            target.write_bytes(content)
            os.utime(target, (modified_time, modified_time))
    return tree


def read_tree_files(tree: Tree | Path) -> dict[str, bytes]:
    """Return the contents of every file in a mounted tree, including hidden files, keyed by relative path."""
    root = Path(tree.root) if isinstance(tree, Tree) else tree
    return {
        path.relative_to(root).as_posix(): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }
