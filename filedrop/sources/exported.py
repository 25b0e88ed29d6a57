"""Read exported files back as typed rows.

Spark reads a gzip file, or a multiline CSV file, in a single task. Exports consist of compression
members aligned to record boundaries, so these readers can split one file across many tasks.
Parquet uses Spark's native scan, except for paths that Spark does not support and for large
numbers of small files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from filedrop.functions.dialects import dispatch_by_separator
from filedrop.functions.names import default_codec, file_format, infer_format_from_name
from filedrop.operators.contents import detect_codec
from filedrop.operators.skew import skew_join
from filedrop.operators.tasks import (
    ConnectionCache,
    repartition_by_lane,
    map_batches,
    iter_tuples,
    with_defaults,
)
from filedrop.scratch import materialize_as_parquet, escape_glob, qualify_path
from filedrop.session import create_literal_df, get_task_count
from filedrop.sources.lines import (
    UNREADABLE_LINE,
    compute_range_bytes,
    explode_pages,
    read_pages,
)
from filedrop.storage import split_file_uri
from filedrop.trees import STORE, Trees

# URIs that Spark's scan cannot open, treats as hidden, or would report under a different path.
_SPARK_UNSUPPORTED_PATH = re.compile(
    r"^(sftp|s3|hdfs(?=:///)):|/[_.][^/]*$|//[^/]*/.*(:|//|/\.\.?/)", re.DOTALL
)

# Above this file count, Spark's scan launches a listing task per file. For small files, that
# overhead and the reader setup cost far more than reading the records.
FEW_FILES = 32
SMALL_PARQUET_BYTES = 1024 * 1024


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    numbered: bool = False,
    **options,
) -> DataFrame:
    """Read the records of one exported file, using the options it was written with.

    ``numbered`` adds ``record_no``, the 1-based position of the record in a CSV or JSON file.
    """
    infer_format_from_name(path)
    file_df, trees = _describe_single_file(spark, path)
    tagged_df = file_df.withColumn("_file", F.lit(0))
    return read_exports(
        tagged_df, trees, schema, ["_file"], numbered=numbered, **options
    ).drop("_file")


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``line_no`` and the exact text of each line in one exported UTF-8 file."""
    return explode_pages(
        _fail_on_unreadable(read_pages(*_describe_single_file(spark, path), ["path"]))
    ).drop("path")


def _describe_single_file(spark: SparkSession, path: str) -> tuple[DataFrame, Trees]:
    folder, name = split_file_uri(qualify_path(spark, path))
    with folder.connect() as storage, storage.open(name) as stream:
        size = storage.stat(name).size
        codec = detect_codec(stream)
    return create_literal_df(
        spark, [(name, size, codec)], "path STRING, size BIGINT, codec STRING"
    ), Trees({STORE: folder})


def read_exports(
    files_df: DataFrame,
    trees: Trees,
    schema: StructType,
    carry: Sequence[str],
    *,
    numbered: bool = False,
    range_bytes: int | None = None,
    **options,
) -> DataFrame:
    """Return the ``carry`` columns and the ``schema`` fields for every record in the given files.

    ``files_df`` is a file listing or the receipts of an export, with ``path``, ``size`` or ``bytes``,
    and optionally ``tree``, ``codec``, ``header`` and ``sep``. Formats may be mixed. A corrupt file
    or a malformed record fails the read. Records must end with LF or CRLF. For Parquet in a bucket,
    Spark also needs the bucket's credentials (see ``authorise_bucket``).
    """
    options = {key.lower(): value for key, value in options.items()}
    if options.get("linesep", "\n") not in ("\n", "\r\n"):
        raise ValueError(
            f"records that end with {options['linesep']!r} can be read only with spark.read"
        )
    files_df = with_defaults(
        files_df,
        tree=STORE,
        size=F.col("bytes"),
        format=file_format("path"),
        codec=default_codec("path"),
        header=str(options.pop("header", False)).lower() == "true",
        sep=options.pop("sep", options.pop("delimiter", ",")),
    )
    is_small = f"(size BETWEEN 1 AND {SMALL_PARQUET_BYTES}) IS TRUE"
    separators, parquet_bytes, num_small_files, has_text = files_df.selectExpr(
        "collect_set(sep) FILTER (WHERE format = 'csv')",
        "sum(size) FILTER (WHERE format = 'parquet')",
        f"count_if(format = 'parquet' AND {is_small})",
        "any(format != 'parquet')",
    ).first()
    record_dfs = []
    if parquet_bytes:
        split_bytes = range_bytes or compute_range_bytes(
            parquet_bytes, get_task_count(files_df.sparkSession)
        )
        parquet_files_df = files_df.where("format = 'parquet'")
        if num_small_files > FEW_FILES:
            record_dfs.append(
                _read_parquet_with_arrow(
                    parquet_files_df.where(is_small), trees, schema, carry, split_bytes
                )
            )
            parquet_files_df = parquet_files_df.where(f"NOT ({is_small})")
        record_dfs += _read_parquet_records(
            parquet_files_df, trees, schema, carry, split_bytes
        )
    if has_text or not record_dfs:
        pages_df = _read_text_pages(
            files_df.where("format != 'parquet'"),
            trees,
            carry,
            range_bytes,
            numbered,
            options,
        )
        records_df = pages_df.select(
            *carry,
            "first_record_no",
            F.posexplode(_parse_page(schema, separators, options)),
        )
        record_no_exprs = ["first_record_no + pos AS record_no"] if numbered else []
        record_dfs.append(records_df.selectExpr(*carry, *record_no_exprs, "col.*"))
    return reduce(DataFrame.union, record_dfs)


def _read_text_pages(
    files_df: DataFrame,
    trees: Trees,
    carry: Sequence[str],
    range_bytes: int | None,
    numbered: bool,
    options: dict,
) -> DataFrame:
    """Read pages of records, skipping headers. Quoted CSV fields may span multiple lines."""
    is_csv = F.col("format") == "csv"
    encoding = options.get("encoding", "utf-8")
    metadata_df = files_df.withColumns(
        {
            "n_headers": F.expr("int(format = 'csv' AND header)"),
            "encoding": F.lit(encoding),
            "quote": F.when(is_csv, options.get("quote", '"')),
            "escape": F.when(is_csv, options.get("escape", "\\")),
            "splittable": F.lit("\n".encode(encoding) == b"\n"),
        }
    )
    required_cols = list(dict.fromkeys([*carry, "path", "format", "sep", "n_headers"]))
    return _fail_on_unreadable(
        read_pages(
            metadata_df,
            trees,
            required_cols,
            range_bytes=range_bytes,
            numbered=numbered,
        )
    ).selectExpr(
        *required_cols,
        "greatest(first_line_no - n_headers, 1) AS first_record_no",
        "IF(first_line_no = n_headers, slice(lines, 2, size(lines)), lines) AS lines",
    )


def _fail_on_unreadable(pages_df: DataFrame) -> DataFrame:
    error_expr = "raise_error(concat(path, ' cannot be unpacked or decoded'))"
    return pages_df.withColumn(
        "lines", F.expr(f"IF(first_line_no = {UNREADABLE_LINE}, {error_expr}, lines)")
    )


def _parse_page(schema: StructType, separators: Sequence[str], options: dict) -> Column:
    """Parse a page into records. JSON is parsed as one array, since parser setup costs more than parsing a line."""
    options = {
        key: value
        for key, value in options.items()
        if key not in ("encoding", "linesep")
    }
    options["mode"] = "FAILFAST"
    json_records = F.from_json(
        F.expr("concat('[', array_join(lines, ','), ']')"), ArrayType(schema), options
    )
    if not separators:
        return json_records

    def parse_csv(dialect: dict) -> Column:
        return F.transform(
            "lines", lambda line: F.from_csv(line, schema.toDDL(), dialect)
        )

    return F.when(
        F.col("format") == "csv", dispatch_by_separator(separators, options, parse_csv)
    ).otherwise(json_records)


def _read_parquet_records(
    files_df: DataFrame,
    trees: Trees,
    schema: StructType,
    carry: Sequence[str],
    range_bytes: int,
):
    """Yield DataFrames for Spark's scan and the Arrow fallback. As in any scan, paths are collected on the driver."""
    spark = files_df.sparkSession
    spark_files = []
    arrow_files = []
    for tree, path in files_df.select("tree", "path").distinct().collect():
        uri = trees[tree].locate(path)
        (arrow_files if _SPARK_UNSUPPORTED_PATH.search(uri) else spark_files).append(
            (tree, path, uri)
        )

    def join_metadata(locations: list[tuple]) -> DataFrame:
        return files_df.join(
            create_literal_df(
                spark, locations, "tree STRING, path STRING, _uri STRING"
            ),
            ["tree", "path"],
        )

    if spark_files:
        metadata_df = join_metadata(spark_files).selectExpr(
            *carry, "regexp_replace(_uri, '^file://', 'file:') _uri", "true _known"
        )
        records_df = spark.read.schema(schema).parquet(
            *{escape_glob(uri) for _, _, uri in spark_files}
        )
        decoded_uri = "url_decode(replace(replace(_metadata.file_path, '+', '%2B'), 'file:///', 'file:/'))"
        records_df = records_df.selectExpr(
            "struct(*) AS _record", f"{decoded_uri} AS _uri"
        )
        joined_df = skew_join(
            records_df, materialize_as_parquet(metadata_df), ["_uri"], "left"
        )
        yield joined_df.where(
            "nvl(_known, raise_error(concat('unexpected file ', _uri)))"
        ).select(*carry, "_record.*")
    if arrow_files:
        yield _read_parquet_with_arrow(
            join_metadata(arrow_files), trees, schema, carry, range_bytes
        )


def _read_parquet_with_arrow(
    files_df: DataFrame,
    trees: Trees,
    schema: StructType,
    carry: Sequence[str],
    range_bytes: int,
):
    """Read Parquet with PyArrow, splitting each file's row groups across tasks in proportion to its size."""
    input_cols = ["tree", "path", "share", "shares"]

    def read_splits(batches, arrow_schema: pa.Schema):
        with ConnectionCache(trees) as connections:
            for batch in batches:
                for index, (tree, path, split_index, num_splits) in enumerate(
                    iter_tuples(batch, input_cols)
                ):
                    with connections[tree].open(path) as stream:
                        for records in _read_parquet_split(
                            stream, split_index, num_splits, arrow_schema
                        ):
                            carry_batch = batch.select(carry).take(
                                pa.repeat(index, len(records))
                            )
                            columns = [*carry_batch.columns, *records.columns]
                            yield pa.RecordBatch.from_arrays(
                                columns, [*carry, *arrow_schema.names]
                            )

    splits_df = files_df.withColumn("shares", F.ceil(F.col("size") / range_bytes))
    splits_df = splits_df.withColumn(
        "share", F.expr("explode(sequence(0L, shares - 1))")
    )
    splits_df = splits_df.selectExpr(
        *dict.fromkeys([*carry, *input_cols]), "hash(path) + share AS lane"
    )
    return map_batches(
        repartition_by_lane(splits_df, trees),
        read_splits,
        carry,
        schema.toNullable().toDDL(),
    )


def _read_parquet_split(
    stream: BinaryIO, share: int, num_splits: int, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read the split at index ``share``. As in Spark, names are case-insensitive and missing columns are null."""
    parquet_file = pq.ParquetFile(
        stream, coerce_int96_timestamp_unit="us", pre_buffer=False
    )
    file_cols = parquet_file.schema_arrow.names
    cols_by_lowercase = {name.lower(): name for name in file_cols}
    resolved_cols = [
        name if name in file_cols else cols_by_lowercase.get(name.lower())
        for name in arrow_schema.names
    ]
    row_groups = range(share, parquet_file.num_row_groups, num_splits)
    for records in parquet_file.iter_batches(
        row_groups=row_groups,
        columns=list(filter(None, resolved_cols)),
        use_threads=False,
    ):
        columns = [
            records[name] if name else pa.nulls(len(records)) for name in resolved_cols
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)
