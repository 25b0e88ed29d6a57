"""Concatenate pieces written by many tasks into files with exact names, without decoding them.

CSV, JSON Lines, gzip and bzip2 all remain valid when complete pieces are concatenated, and
Parquet only needs a new footer. A layout has one row per piece:

* ``tree``, ``path`` and ``file_bytes``: the target file and the total size of its pieces;
* ``needs_footer``: whether the target is merged from several Parquet files;
* ``piece``, ``start`` and ``length``: the piece's path and byte range in the source tree;
* ``offset``: its byte offset in the target file.

Any other columns are file metadata and are passed through to the receipt.

Large files are split into *stripes* that are written in parallel, either at offsets in a hidden file
or as the parts of a multipart upload. Each stripe reports its byte count. A final task then writes
the last stripe, and commits the file only if the reports account for all preceding bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import partial
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filedrop.operators.parquet_footer import (
    build_merged_footer,
    relocate_row_groups,
    read_footer,
)
from filedrop.operators.receipts import DONE, OUTCOME_SCHEMA, failure_outcome
from filedrop.operators.tasks import (
    ConnectionCache,
    for_each_row,
    repartition_by_lane,
    map_batches,
    map_files,
    reduce_by_file,
)
from filedrop.scratch import materialize, materialize_as_parquet
from filedrop.session import create_literal_df
from filedrop.storage import Storage, Tree, read_chunks
from filedrop.trees import STORE, Trees

# Default stripe size. It is increased for files that would otherwise exceed S3's multipart upload part limit.
PARALLEL_FILL_BYTES = 128 * 1024 * 1024
MAX_STRIPES = 10_000

_LAYOUT_SCHEMA = """tree STRING, path STRING, file_bytes BIGINT, needs_footer BOOLEAN,
    piece STRING, start BIGINT, length BIGINT, offset BIGINT"""
_SOURCE_TREE = "pieces"
_PIECE_COLUMNS = ["piece", "start", "length", "offset"]

# Row types sent to a file's final task, in the order it receives them.
_REPORT, _BYTES, _ROW_GROUPS = range(3)


def assemble_files(layout: DataFrame, source: Tree, trees: Trees) -> DataFrame:
    """Publish the files in a materialised layout, and return materialised receipts, one per file.

    A file becomes visible at its final path only once it is complete, and overwrites any existing file.
    """
    flags = layout.selectExpr(
        f"any(file_bytes > {PARALLEL_FILL_BYTES})", "any(needs_footer)"
    ).first()
    with _prepare_assembly(
        layout, trees.with_tree(_SOURCE_TREE, source), *flags
    ) as receipts:
        return materialize(receipts)


def assemble_file(
    spark: SparkSession,
    parts: Sequence[tuple[str, int]],
    source: Tree,
    folder: Tree,
    name: str,
    is_parquet: bool,
) -> None:
    """Publish one file by concatenating whole files from ``source``, given as ordered ``(path, size)`` pairs."""
    offsets = list(accumulate((size for _, size in parts), initial=0))
    needs_footer = is_parquet and len(parts) > 1
    file_info = (STORE, name, offsets[-1], needs_footer)
    pieces = [
        (*file_info, part, 0, size, offset)
        for (part, size), offset in zip(parts, offsets)
    ]
    layout = create_literal_df(spark, pieces, _LAYOUT_SCHEMA)
    trees = Trees({STORE: folder, _SOURCE_TREE: source})
    with _prepare_assembly(
        layout, trees, offsets[-1] > PARALLEL_FILL_BYTES, needs_footer, max_tasks=1
    ) as receipts:
        [receipt] = receipts.collect()
    if receipt.error:
        raise OSError(f"cannot publish {folder.locate(name)}: {receipt.error}")


@contextmanager
def _prepare_assembly(
    layout: DataFrame,
    trees: Trees,
    has_large: bool,
    has_footers: bool,
    max_tasks: int | None = None,
) -> Iterator[DataFrame]:
    """Write the stripes of large files and yield a lazy DataFrame that finalises all files. Abort uploads on failure."""
    file_cols = [name for name in layout.columns if name not in _PIECE_COLUMNS]

    def finalize_partition(batches: Iterator[pa.RecordBatch], schema: pa.Schema):
        with ConnectionCache(trees) as connections:
            yield from reduce_by_file(
                batches,
                partial(_finalize_file, connections),
                file_cols,
                schema,
                as_dicts=True,
            )

    def build_receipts(steps: DataFrame) -> DataFrame:
        if has_footers:
            steps = steps.unionByName(
                _build_footer_row_groups(layout, trees), allowMissingColumns=True
            )
        by_file = repartition_by_lane(steps, trees, by=["path"], max_tasks=max_tasks)
        ordered = by_file.sortWithinPartitions("tree", "path", "_step", "offset")
        return map_batches(ordered, finalize_partition, file_cols, OUTCOME_SCHEMA).drop(
            "file_bytes", "needs_footer"
        )

    pieces = layout.withColumn("_step", F.lit(_BYTES))
    if not has_large:
        yield build_receipts(pieces)
        return
    stripe_bytes_sql = (
        f"greatest({PARALLEL_FILL_BYTES}, (file_bytes - 1) DIV {MAX_STRIPES} + 1)"
    )
    large_files = layout.where(f"file_bytes > {PARALLEL_FILL_BYTES}")
    n_stripes_sql = f"(file_bytes - 1) DIV {stripe_bytes_sql} + 1"
    large_files = large_files.selectExpr(
        "tree",
        "path",
        f"{stripe_bytes_sql} AS _stripe_bytes",
        f"{n_stripes_sql} AS _n_stripes",
    )
    upload_attempts = map_files(
        repartition_by_lane(large_files.distinct(), trees),
        trees,
        _begin_upload,
        ["tree", "path"],
        "_upload STRING",
    )
    uploads = materialize_as_parquet(upload_attempts.where("_upload IS NOT NULL"))
    try:
        striped = _write_leading_stripes(pieces.join(uploads, ["tree", "path"]), trees)
        yield build_receipts(
            striped.unionByName(
                pieces.join(uploads, ["tree", "path"], "anti"), allowMissingColumns=True
            )
        )
    except Exception:
        for_each_row(
            repartition_by_lane(
                uploads.select("tree", "path", "_upload", "_n_stripes"), trees
            ),
            trees,
            _abort_upload,
        )
        raise


def _begin_upload(
    connections: ConnectionCache, tree: str, path: str
) -> tuple[str | None]:
    """Start a striped upload. If none is started, the final task writes the whole file and reports any error."""
    with suppress(OSError):
        return (connections[tree].begin_striped(path),)
    return (None,)


def _abort_upload(
    connections: ConnectionCache, tree: str, path: str, upload: str, n_stripes: int
) -> None:
    with suppress(OSError):
        connections[tree].abandon_striped(path, upload, n_stripes)


def _write_leading_stripes(pieces: DataFrame, trees: Trees) -> DataFrame:
    """Write all but the last stripe of each file. Return their materialised reports and the last stripe's pieces."""
    stripes_sql = (
        "sequence(offset DIV _stripe_bytes, (offset + length - 1) DIV _stripe_bytes)"
    )
    lower_sql = "greatest(offset, _stripe * _stripe_bytes)"
    upper_sql = "least(offset + length, (_stripe + 1) * _stripe_bytes)"
    segments = pieces.where("length > 0").selectExpr(
        "*", f"explode({stripes_sql}) AS _stripe"
    )
    segments = segments.selectExpr(
        "* EXCEPT (start, length, offset)",
        f"start + {lower_sql} - offset start",
        f"{upper_sql} - {lower_sql} length",
        f"{lower_sql} offset",
    )
    passthrough_aggs = [
        F.first(name).alias(name)
        for name in pieces.columns
        if name not in ("tree", "path", "_step", *_PIECE_COLUMNS)
    ]
    leading_stripes = (
        segments.where("_stripe < _n_stripes - 1")
        .groupBy("tree", "path", "_stripe")
        .agg(
            *passthrough_aggs,
            F.min("offset").alias("offset"),
            F.expr(
                "sort_array(collect_list(struct(offset, piece, start, length))) AS cuts"
            ),
        )
    )
    partitioned = repartition_by_lane(
        leading_stripes.withColumn("lane", F.expr("hash(path) + _stripe")), trees
    ).drop("lane")
    input_cols = ["tree", "path", "_upload", "_stripe", "offset", "cuts"]
    report_schema = "length BIGINT, _tag STRING, _refusal STRING"
    reports = materialize_as_parquet(
        map_files(partitioned, trees, _write_stripe, input_cols, report_schema).drop(
            "cuts"
        )
    )
    last_stripe_segments = segments.where("_stripe = _n_stripes - 1")
    return reports.withColumn("_step", F.lit(_REPORT)).unionByName(
        last_stripe_segments, allowMissingColumns=True
    )


def _write_stripe(
    connections: ConnectionCache,
    tree: str,
    path: str,
    upload: str,
    number: int,
    offset: int,
    cuts: list,
):
    try:
        chunks = chain.from_iterable(
            _read_piece(connections[_SOURCE_TREE], segment) for segment in cuts
        )
        tag = connections[tree].write_stripe(path, upload, number, offset, chunks)
    except OSError as error:
        return 0, None, failure_outcome(error)[-1]
    return sum(segment["length"] for segment in cuts), tag, None


def _build_footer_row_groups(layout: DataFrame, trees: Trees) -> DataFrame:
    """Return each Parquet piece's serialised row group metadata for the merged footer, with per-file totals."""

    def relocate_piece(
        connections: ConnectionCache, piece: str, start: int, length: int, offset: int
    ):
        with connections[_SOURCE_TREE].open(piece) as stream:
            return relocate_row_groups(read_footer(stream, start + length), offset)

    parquet_pieces = layout.where("needs_footer").withColumn(
        "_step", F.lit(_ROW_GROUPS)
    )
    partitioned = repartition_by_lane(parquet_pieces, Trees({}), by=["piece"])
    relocated = map_files(
        partitioned,
        trees,
        relocate_piece,
        _PIECE_COLUMNS,
        "_groups BINARY, _n_groups BIGINT, _n_rows BIGINT",
    )
    file_window = Window.partitionBy("tree", "path")
    return relocated.withColumns(
        {name: F.sum(name).over(file_window) for name in ("_n_groups", "_n_rows")}
    )


def _finalize_file(
    connections: ConnectionCache, file: dict, slices: Iterator[list[dict]]
):
    """Write a file's remaining bytes and commit it. Safe to retry, because the source pieces are retained."""
    steps, reports = chain.from_iterable(slices), []
    while (first_step := next(steps))["_step"] == _REPORT:
        reports.append(first_step)
    path, upload, size = file["path"], first_step.get("_upload"), first_step["offset"]

    def read_remaining_chunks() -> Iterator[bytes]:
        nonlocal size
        for chunk in _read_steps(connections[_SOURCE_TREE], chain([first_step], steps)):
            size += len(chunk)
            yield chunk

    try:
        target = connections[file["tree"]]
        if upload is None:
            with target.publish(path) as out:
                for chunk in read_remaining_chunks():
                    out.write(chunk)
        elif (bytes_written := sum(report["length"] for report in reports)) != size:
            raise OSError(
                f"only {bytes_written} of the first {size} bytes of {path} were written"
            )
        else:
            tag = target.write_stripe(
                path, upload, len(reports), size, read_remaining_chunks()
            )
            target.complete_striped(
                path, upload, [*(report["_tag"] for report in reports), tag], size
            )
    except OSError as error:
        if upload is not None:
            _abort_upload(
                connections, file["tree"], path, upload, first_step["_n_stripes"]
            )
        status, _, message = failure_outcome(error)
        return (
            status,
            None,
            next(filter(None, (report["_refusal"] for report in reports)), message),
        )
    return DONE, size, None


def _read_steps(source: Storage, steps: Iterator[dict]) -> Iterator[bytes]:
    for step in steps:
        if step["_step"] == _BYTES:
            yield from _read_piece(source, step)
        else:
            with source.open(step["piece"]) as stream:
                template = read_footer(stream, step["start"] + step["length"])
            row_groups = (
                footer_step["_groups"] for footer_step in chain([step], steps)
            )
            yield from build_merged_footer(
                template, row_groups, step["_n_groups"], step["_n_rows"]
            )


def _read_piece(source: Storage, piece: dict) -> Iterable[bytes]:
    with source.open(piece["piece"]) as stream:
        stream.seek(piece["start"])
        yield from read_chunks(stream, piece["length"])
