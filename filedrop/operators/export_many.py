"""Write multiple files with exact names, each in its own format, in a single pass over the rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filedrop.functions.dialects import dispatch_by_separator
from filedrop.functions.names import default_codec, file_format
from filedrop.functions.paths import clean_path
from filedrop.operators import skew
from filedrop.operators.assembly import assemble_files
from filedrop.operators.receipts import FAILED, check
from filedrop.operators.tasks import map_batches, reduce_by_file, with_defaults
from filedrop.scratch import materialize, staging_tree
from filedrop.session import create_literal_df, get_task_count
from filedrop.state import Journal
from filedrop.storage import Tree
from filedrop.storage.codecs import pack
from filedrop.trees import STORE, Trees

# Bytes a task buffers in memory before it flushes a Parquet row group.
ROW_GROUP_BYTES = 128 * 1024 * 1024

_PIECE_SCHEMA = "piece STRING, task INT, start BIGINT, length BIGINT, header_bytes BIGINT, n_rows BIGINT"


def export_files(
    rows: DataFrame,
    trees: Trees,
    *,
    ordered: bool = False,
    row_counts: DataFrame | None = None,
    separators: Sequence[str] = (",",),
    on_error: str = "raise",
    journal: Journal | None = None,
    **options,
) -> DataFrame:
    """Write one file per distinct ``path``, and return a persisted receipt for each.

    Each row has a ``path`` and a ``record`` struct. A null record writes no data but ensures that
    the file is created. Set ``ordered`` if the rows are already sorted across partitions and grouped
    by file; their order is then preserved and the shuffle is skipped.

    All other columns are file-level metadata. They must be constant within a file and are returned
    in its receipt, along with ``format``, ``n_rows``, ``status``, ``bytes`` and ``error``. These
    columns control the output: ``tree`` (default: the store), ``codec`` (default: inferred from the
    file name), ``header`` (default: false) and ``sep``, which must be one of ``separators``.
    ``options`` are passed to ``to_csv`` and ``to_json``.

    Rows are shuffled by file, and large files are split across several tasks. Each task writes
    pieces that are then concatenated, so no file has to fit in one task. If a run is killed, a
    rerun with the same ``journal`` takes over its hidden partial files.

    Detecting large files takes an extra pass, unless ``row_counts`` provides ``path``, ``n_rows``
    and optionally ``tree``. Counts are summed per file. They affect only partitioning, not the result.
    """
    trees = trees.for_run(*journal.begin_run()) if journal else trees
    rows = with_defaults(
        rows, tree=STORE, codec=default_codec("path"), header=False, sep=separators[0]
    )
    rows = rows.withColumn("format", file_format("path"))
    metadata_columns = [name for name in rows.columns if name != "record"]
    headers = _build_header_lines(rows, separators, options)
    serialized_df = _serialize_records(rows, separators, options)
    partitioned_df = (
        serialized_df if ordered else _partition_by_file(serialized_df, row_counts)
    ).select(*metadata_columns, "line", "record")
    with staging_tree(rows.sparkSession) as staging:
        layout_df = materialize(
            _plan_layout(
                _write_pieces(partitioned_df, metadata_columns, headers, staging), trees
            )
        )
        return check(assemble_files(layout_df, staging, trees), on_error, FAILED)


def with_empty_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add a row with a null record for each of ``files``, so that files with no rows are still written."""
    return rows.unionByName(files, allowMissingColumns=True)


def _to_csv(record: Column, separators: Sequence[str], options: dict) -> Column:
    return dispatch_by_separator(
        separators, options, lambda dialect: F.to_csv(record, dialect)
    )


def _build_header_lines(
    rows: DataFrame, separators: Sequence[str], options: dict
) -> dict[str, str]:
    header_struct = F.struct(
        *[F.lit(name).alias(name) for name in rows.schema["record"].dataType.names]
    )
    separators_df = create_literal_df(
        rows.sparkSession, list(zip(separators)), "sep STRING"
    )
    return dict(
        separators_df.select(
            "sep", _to_csv(header_struct, separators, options)
        ).collect()
    )


def _serialize_records(
    rows: DataFrame, separators: Sequence[str], options: dict
) -> DataFrame:
    """Serialize CSV and JSON records to ``line`` before the shuffle; only Parquet records remain structs."""
    fmt, record = F.col("format"), F.col("record")
    line = F.when(fmt == "csv", _to_csv(record, separators, options)).when(
        fmt == "json", F.to_json(record, options)
    )
    return rows.withColumns(
        {
            "line": F.concat(line, F.lit("\n")),
            "record": F.when(fmt == "parquet", record),
        }
    )


def _partition_by_file(rows: DataFrame, row_counts: DataFrame | None) -> DataFrame:
    """Partition rows by output file, splitting files that are too large for one task.

    The largest files are salted. If a partition is still too large, Spark splits it while rebalancing.
    """
    num_salt_buckets = f"least(ceil(heavy_count / {skew.MAX_LIGHT_ROWS}), {4 * get_task_count(rows.sparkSession)})"
    salt = f"pmod(xxhash64(coalesce(line, string(record)), spark_partition_id()), {num_salt_buckets})"
    if row_counts is not None:
        row_counts = with_defaults(row_counts, tree=STORE)
    salted_df = skew.with_hot_key_count(rows, ["tree", "path"], row_counts).selectExpr(
        "*", f"IF(heavy_count IS NULL, 0, {salt}) AS _salt"
    )
    # Sort by a hash first to avoid comparing long paths with a common prefix.
    return salted_df.hint("rebalance", "tree", "path", "_salt").sortWithinPartitions(
        F.xxhash64("path"), "tree", "path"
    )


def _write_pieces(
    partitioned_df: DataFrame,
    passthrough_columns: Sequence[str],
    headers: dict[str, str],
    staging: Tree,
) -> DataFrame:
    """Write each task's pieces to a single staging file, and return their byte ranges.

    Every piece gets the header as a separately compressed member; only the first piece's is used.
    """

    def write_partition(batches: Iterator[pa.RecordBatch], schema: pa.Schema):
        staging_name = uuid.uuid4().hex
        partition_id = TaskContext.get().partitionId()
        with staging.connect() as storage, storage.create(staging_name) as out:

            def write_piece(metadata: dict, slices: Iterator[pa.RecordBatch]):
                start = out.tell()
                if metadata["header"] and metadata["format"] == "csv":
                    out.writelines(
                        pack(
                            [f"{headers[metadata['sep']]}\n".encode()],
                            metadata["codec"],
                        )
                    )
                header_bytes = out.tell() - start
                n_rows = (
                    _write_parquet if metadata["format"] == "parquet" else _write_text
                )(slices, metadata["codec"], out)
                return (
                    staging_name,
                    partition_id,
                    start,
                    out.tell() - start,
                    header_bytes,
                    n_rows,
                )

            yield from reduce_by_file(batches, write_piece, passthrough_columns, schema)

    return map_batches(
        partitioned_df, write_partition, passthrough_columns, _PIECE_SCHEMA
    )


def _write_text(slices: Iterator[pa.RecordBatch], codec: str, out: BinaryIO) -> int:
    line_counts = []

    def iter_chunks():
        for batch in slices:
            # Arrow stores a column's strings contiguously, so the data buffer can be written directly.
            lines = batch["line"]
            _, offsets_buffer, data_buffer = lines.buffers()
            offsets = memoryview(offsets_buffer).cast(
                "q" if pa.types.is_large_string(lines.type) else "i"
            )
            line_counts.append(len(lines) - lines.null_count)
            yield memoryview(data_buffer or b"")[
                offsets[lines.offset] : offsets[lines.offset + len(lines)]
            ]

    out.writelines(pack(iter_chunks(), codec))
    return sum(line_counts)


def _write_parquet(slices: Iterator[pa.RecordBatch], codec: str, out: BinaryIO) -> int:
    row_groups = _batch_into_row_groups(
        pa.RecordBatch.from_struct_array(batch["record"].drop_null())
        for batch in slices
    )
    first_group, n_rows = next(row_groups), 0
    # A new wrapper makes offsets relative to the start of this piece rather than the staging file.
    with pq.ParquetWriter(
        pa.PythonFile(out, "w"),
        first_group.schema,
        compression=codec,
        store_schema=False,
    ) as writer:
        for row_group in chain([first_group], row_groups):
            writer.write_table(row_group)
            n_rows += len(row_group)
    return n_rows


def _batch_into_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= ROW_GROUP_BYTES and len(batch):
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    yield pa.Table.from_batches(buffer)


def _plan_layout(pieces_df: DataFrame, trees: Trees) -> DataFrame:
    """Compute each piece's offset in its output file, keeping only the first piece's header.

    An invalid destination fails the job here. Each file's window holds only one small metadata row
    per task that wrote to it, and none of the file's data.
    """
    piece_window = Window.partitionBy("tree", "path").orderBy(
        F.col("n_rows") == 0, "task", "start"
    )
    file_window = piece_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    layout_df = pieces_df.withColumn(
        "is_first", F.row_number().over(piece_window) == 1
    ).where("is_first OR n_rows > 0")
    skipped_bytes = "IF(is_first, 0, header_bytes)"
    layout_df = layout_df.withColumns(
        {
            "start": F.expr(f"start + {skipped_bytes}"),
            "length": F.expr(f"length - {skipped_bytes}"),
        }
    )
    is_valid = (
        trees.knows("tree")
        & F.col("format").isNotNull()
        & (clean_path("path") == F.col("path"))
    )
    invalid_dest_error = F.raise_error(
        F.format_string("cannot export to %s in tree %s", "path", "tree")
    )
    layout_columns = {
        "format": F.when(is_valid, F.col("format")).otherwise(invalid_dest_error),
        "offset": F.sum("length").over(
            piece_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - F.col("length"),
        "file_bytes": F.sum("length").over(file_window),
        "n_rows": F.sum("n_rows").over(file_window),
        "needs_footer": (F.col("format") == "parquet")
        & (F.count("*").over(file_window) > 1),
    }
    return layout_df.withColumns(layout_columns).drop(
        "task", "header_bytes", "is_first"
    )
