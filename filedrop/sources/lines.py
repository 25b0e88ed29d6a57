"""Read the text files listed in a DataFrame as numbered lines.

Spark's built-in text reader skips names that start with ``_`` or ``.``, treats ``[1]`` as a glob,
infers the codec from the file name, silently replaces undecodable bytes and cannot number lines.
None of that is acceptable for exchanged files.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filedrop.operators.tasks import (
    ConnectionCache,
    flat_map_files,
    repartition_by_lane,
    map_files,
    with_defaults,
)
from filedrop.session import get_task_count
from filedrop.sources.text_ranges import TextFile
from filedrop.storage.codecs import CorruptFileError
from filedrop.trees import STORE, Trees

# Bounds on the uncompressed size of a range, estimated with a fixed ratio for compressed files.
MIN_RANGE_BYTES = 2 * 1024 * 1024
MAX_RANGE_BYTES = 128 * 1024 * 1024
COMPRESSION_RATIO = 4

# Maximum number of characters buffered while a file is validated; larger files are read twice.
HELD_CHARACTERS = 32 * 1024 * 1024

UNREADABLE_LINE = 0

# Python emits lines in batches (pages), which are exploded into rows only in the JVM.
PAGE_SCHEMA = "first_line_no BIGINT, lines ARRAY<STRING>"
Page = tuple[int, list[str | None]]

_FILE_COLUMNS = ["tree", "path", "size", "codec", "encoding", "quote", "escape", "sep"]
_RANGE_COLUMNS = [
    "start",
    "end",
    "starts_in_quotes",
    "ends_in_quotes",
    "lines_before",
    "readable",
]
_UNREADABLE_ERRORS = (CorruptFileError, UnicodeError)
_UNREADABLE_PAGE = (UNREADABLE_LINE, [None])


def read_lines(
    files_df: DataFrame, trees: Trees, carry: Sequence[str], **options
) -> DataFrame:
    """Return the ``carry`` columns, 1-based ``line_no`` and ``line`` for every line in the given files.

    ``files_df`` has ``path``, ``size`` and ``codec``, and optionally ``tree``, ``encoding``, and the
    ``quote`` and ``escape`` characters of a multiline CSV file. A file that cannot be fully
    decompressed and decoded produces a single row with line number 0 and null text.

    A large file is split across tasks unless its ``splittable`` is false. That is the default for
    compressed files, whose members may not align with line boundaries. In that case one task
    decompresses the file, and its pages are repartitioned across all tasks.
    """
    return explode_pages(read_pages(files_df, trees, carry, **options))


def read_lines_from_content(files_df: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Like :func:`read_lines`, for rows that hold a file's ``content``, ``codec`` and ``encoding``."""

    def read_content(_, content: bytes | None, codec: str, encoding: str):
        for page in read_validated_pages(
            TextFile.of_bytes(content or b"", codec, encoding)
        ) or [_UNREADABLE_PAGE]:
            yield [page]

    pages_df = flat_map_files(
        files_df,
        Trees({}),
        read_content,
        ["content", "codec", "encoding"],
        PAGE_SCHEMA,
        carry,
        text_bytes,
    )
    return explode_pages(repartition_pages(pages_df, carry))


def repartition_pages(pages_df: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Repartition each file's pages across all tasks, since parsing costs far more than decompression."""
    return pages_df.repartition(
        get_task_count(pages_df.sparkSession), *carry, "first_line_no"
    )


def explode_pages(pages_df: DataFrame) -> DataFrame:
    lines_df = pages_df.selectExpr("*", "posexplode(lines) AS (line_no, line)")
    return lines_df.withColumn("line_no", F.expr("first_line_no + line_no")).drop(
        "first_line_no", "lines"
    )


def text_bytes(rows: Sequence[tuple]) -> int:
    """Estimate the memory usage of rows whose last field is a list of lines."""
    return sum(sum(map(len, filter(None, row[-1]))) + 50 * len(row[-1]) for row in rows)


def read_pages(
    files_df: DataFrame,
    trees: Trees,
    carry: Sequence[str],
    *,
    range_bytes: int | None = None,
    first_only: bool = False,
    numbered: bool = True,
) -> DataFrame:
    """Like :func:`read_lines`, with one row per page. ``first_only`` validates whole files but returns one line each.

    If ``numbered`` is false, a large file without quoting is read in a single pass: its line numbers
    are then meaningless, and corrupt data raises an error.
    """
    null_string = F.expr("string(NULL)")
    is_uncompressed = F.expr("codec = 'none'")
    files_df = with_defaults(
        files_df,
        tree=STORE,
        encoding="utf-8",
        quote=null_string,
        escape=null_string,
        sep=null_string,
        splittable=is_uncompressed,
    )
    ratio_expr = f"IF(codec = 'none', 1, {COMPRESSION_RATIO})"
    num_files, total_bytes, max_splittable_bytes, max_unsplittable_bytes = (
        files_df.selectExpr(
            "count(*)",
            f"zeroifnull(sum(size * {ratio_expr}))",
            f"zeroifnull(max(size * {ratio_expr}) FILTER (WHERE splittable))",
            f"zeroifnull(max(size * {ratio_expr}) FILTER (WHERE NOT splittable))",
        ).first()
    )
    range_bytes = range_bytes or compute_range_bytes(
        total_bytes, get_task_count(files_df.sparkSession)
    )
    step_expr = (
        f"IF(splittable, least(size, {range_bytes} DIV {ratio_expr}), size) AS step"
    )
    files_df = files_df.selectExpr(*dict.fromkeys([*carry, *_FILE_COLUMNS]), step_expr)
    ranges_df = files_df.where("size <=> step").selectExpr(
        "*",
        "0L AS range_no",
        "0L AS start",
        "size AS end",
        "false AS starts_in_quotes",
        "false AS ends_in_quotes",
        "0L AS lines_before",
        "boolean(NULL) AS readable",
    )
    if max_splittable_bytes > range_bytes:
        ranges_df = ranges_df.unionByName(
            _plan_ranges(files_df.where("size > step"), trees, numbered)
        )
    max_tasks = num_files + total_bytes // range_bytes
    limit = 1 if first_only else None
    partitioned_df = _distribute_ranges(
        ranges_df.where("start = 0") if first_only else ranges_df,
        trees,
        carry,
        max_tasks,
    )

    def read_range_pages(connections: ConnectionCache, *args):
        for line_no, lines in islice(_read_range(connections, *args), limit):
            yield [(line_no, lines[:limit])]

    pages_df = flat_map_files(
        partitioned_df,
        trees,
        read_range_pages,
        [*_RANGE_COLUMNS, *_FILE_COLUMNS],
        PAGE_SCHEMA,
        carry,
        text_bytes,
    )
    return (
        repartition_pages(pages_df, carry)
        if max_unsplittable_bytes > range_bytes
        else pages_df
    )


def compute_range_bytes(total_bytes: int, num_tasks: int) -> int:
    """Return a range size that gives each task a few ranges."""
    return min(
        max(total_bytes // (4 * num_tasks) + 1, MIN_RANGE_BYTES), MAX_RANGE_BYTES
    )


def _distribute_ranges(
    ranges_df: DataFrame,
    trees: Trees,
    carry: Sequence[str] = (),
    max_tasks: int | None = None,
) -> DataFrame:
    """Assign each file's ranges to tasks round-robin, starting from a per-file hash offset."""
    lane = F.expr(f"hash({', '.join(['path', *carry])}) + range_no")
    return repartition_by_lane(
        ranges_df.withColumn("lane", lane), trees, max_tasks=max_tasks
    ).drop("lane")


@contextmanager
def _opened(
    connections: ConnectionCache, tree: str, path: str, size: int | None, *description
) -> Iterator[TextFile]:
    with connections[tree].open(path) as stream:
        yield TextFile(
            stream, stream.seek(0, io.SEEK_END) if size is None else size, *description
        )


def _plan_ranges(files_df: DataFrame, trees: Trees, numbered: bool) -> DataFrame:
    """Split files into byte ranges and compute each range's quote state, line offset and file readability."""

    def count_lines(connections: ConnectionCache, start: int, end: int, *file_args):
        with _opened(connections, *file_args) as file:
            try:
                return (
                    file.count(*file.cuts(start, end))
                    if numbered or file.quote
                    else (1, 0, False)
                )
            except _UNREADABLE_ERRORS:
                return None, None, None

    ranges_df = files_df.selectExpr(
        "*", "explode(sequence(0L, (size - 1) DIV step)) AS range_no"
    )
    ranges_df = ranges_df.selectExpr(
        "*", "range_no * step AS start", "(range_no + 1) * step AS end"
    )
    counts_schema = "lines_if_outside BIGINT, lines_if_inside BIGINT, flips BOOLEAN"
    counts_df = map_files(
        _distribute_ranges(ranges_df, trees),
        trees,
        count_lines,
        ["start", "end", *_FILE_COLUMNS],
        counts_schema,
    )
    file_window = Window.partitionBy(*files_df.columns)
    cumulative_window = file_window.orderBy("start")
    ends_in_quotes = F.expr("bit_xor(int(flips))").over(cumulative_window) == 1
    quote_state_cols = {
        "ends_in_quotes": ends_in_quotes,
        "starts_in_quotes": ends_in_quotes != F.col("flips"),
    }
    line_count = F.expr("IF(starts_in_quotes, lines_if_inside, lines_if_outside)")
    range_cols = {
        "lines_before": F.sum(line_count).over(cumulative_window) - line_count,
        "readable": F.expr("every(flips IS NOT NULL)").over(file_window),
        # Ranges in which no line or member starts are empty, so they do not advance the round-robin.
        "range_no": F.count_if(line_count > 0).over(cumulative_window),
    }
    return (
        counts_df.withColumns(quote_state_cols)
        .withColumns(range_cols)
        .drop("lines_if_outside", "lines_if_inside", "flips")
    )


def _read_range(
    connections: ConnectionCache,
    start,
    end,
    starts_in_quotes,
    ends_in_quotes,
    lines_before,
    readable,
    *file_args,
) -> Iterator[Page]:
    with _opened(connections, *file_args) as file:
        if readable is None:
            yield from read_validated_pages(file) or [_UNREADABLE_PAGE]
        elif readable:
            yield from _number_pages(
                file.pages(*file.cuts(start, end, starts_in_quotes, ends_in_quotes)),
                lines_before,
            )
        elif start == 0:
            yield _UNREADABLE_PAGE


def read_validated_pages(file: TextFile) -> Iterator[Page] | None:
    """Validate the whole file and return its pages, or None if any part is unreadable."""
    buffered_pages, num_chars = [], 0
    try:
        for lines in file.pages(0, file.size):
            num_chars += sum(map(len, lines)) + len(lines)
            if num_chars <= HELD_CHARACTERS:
                buffered_pages.append(lines)
    except _UNREADABLE_ERRORS:
        return None
    return _number_pages(
        buffered_pages if num_chars <= HELD_CHARACTERS else file.pages(0, file.size), 0
    )


def _number_pages(pages: Iterable[list[str]], lines_before: int) -> Iterator[Page]:
    for lines in filter(None, pages):
        yield lines_before + 1, lines
        lines_before += len(lines)
