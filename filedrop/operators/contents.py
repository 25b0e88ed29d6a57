"""Operators that derive columns from file contents. Files are streamed in chunks on the executors."""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.functions.paths import clean_path
from filedrop.operators.tasks import (
    ConnectionCache,
    repartition_by_lane,
    map_files,
    with_defaults,
)
from filedrop.storage import read_chunks
from filedrop.storage.codecs import (
    BZIP2_MAGIC,
    GZIP_MAGIC,
    PARQUET_MAGIC,
    CorruptFileError,
    decompress_chunks,
)
from filedrop.trees import STORE, Trees

# Leading magic bytes, footer length and trailing magic bytes.
_MIN_PARQUET_BYTES = 12


def _inspect_files(
    files, trees, inspect_fn, output_schema: str, tree: str, path: str
) -> DataFrame:
    """Append the result of ``inspect_fn(stream, size)`` for each file, or nulls if the path is not a file."""
    null_result = (None,) * len(output_schema.split(","))

    def inspect_file(
        connections: ConnectionCache, tree_name: str, validated_path: str | None
    ):
        entry = validated_path and connections[tree_name].stat(validated_path)
        if not entry or entry.is_dir:
            return null_result
        with connections[tree_name].open(validated_path) as stream:
            return inspect_fn(stream, entry.size)

    df = with_defaults(files, **{tree: STORE}).withColumn(
        "_checked", F.when(trees.knows(tree), clean_path(path))
    )
    partitioned_df = repartition_by_lane(df, trees, on=[tree])
    return map_files(
        partitioned_df, trees, inspect_file, [tree, "_checked"], output_schema
    ).drop("_checked")


def with_checksum(
    files: DataFrame,
    trees: Trees,
    algorithm: str = "sha256",
    *,
    tree: str = "tree",
    path: str = "path",
) -> DataFrame:
    """Add ``bytes`` and the hex digest of the stored bytes, in a column named after the algorithm."""

    def compute_checksum(stream, _):
        digest = hashlib.new(algorithm, usedforsecurity=False)
        for chunk in read_chunks(stream):
            digest.update(chunk)
        return stream.tell(), digest.hexdigest()

    return _inspect_files(
        files, trees, compute_checksum, f"bytes BIGINT, {algorithm} STRING", tree, path
    )


def with_first_bytes(files: DataFrame, trees: Trees, num_bytes: int) -> DataFrame:
    """Add ``first_bytes``, the first ``num_bytes`` bytes of each file, for reading fixed-length headers."""
    return _inspect_files(
        files,
        trees,
        lambda stream, _: (stream.read(num_bytes),),
        "first_bytes BINARY",
        "tree",
        "path",
    )


def with_content(files: DataFrame, trees: Trees) -> DataFrame:
    """Add ``content``, the full contents of each file. Intended for small files, such as control files."""
    return _inspect_files(
        files,
        trees,
        lambda stream, _: (stream.read(),),
        "content BINARY",
        "tree",
        "path",
    )


def with_content_type(files: DataFrame, trees: Trees) -> DataFrame:
    """Add ``found``, the content type detected from the bytes, and ``unpacked_bytes`` for gzip files.

    ``found`` is empty, gzip, broken_gzip, parquet, broken_parquet, bzip2 or plain, regardless of the
    file name. Gzip files are fully decompressed to detect truncated members and checksum mismatches.
    """
    return _inspect_files(
        files,
        trees,
        _detect_content_type,
        "found STRING, unpacked_bytes BIGINT",
        "tree",
        "path",
    )


def _detect_content_type(stream, size: int) -> tuple[str, int | None]:
    magic = stream.read(len(PARQUET_MAGIC))
    if magic.startswith(GZIP_MAGIC):
        stream.seek(0)
        try:
            return "gzip", sum(map(len, decompress_chunks(read_chunks(stream), "gzip")))
        except CorruptFileError:
            return "broken_gzip", None
    if magic == PARQUET_MAGIC:
        stream.seek(size - len(PARQUET_MAGIC))
        is_complete = size >= _MIN_PARQUET_BYTES and stream.read() == PARQUET_MAGIC
        return "parquet" if is_complete else "broken_parquet", None
    if magic.startswith(BZIP2_MAGIC):
        return "bzip2", None
    return "plain" if magic else "empty", None


def with_detected_codec(files: DataFrame, trees: Trees) -> DataFrame:
    """Add each file's ``size`` and the ``codec`` detected from its magic bytes or Parquet metadata."""
    return _inspect_files(
        files, trees, _get_size_and_codec, "size BIGINT, codec STRING", "tree", "path"
    )


def _get_size_and_codec(stream, size: int) -> tuple[int, str | None]:
    return size, detect_codec(stream)


def detect_codec(stream) -> str | None:
    """Return the compression codec of an open file, or None for a Parquet file with no row groups."""
    magic = stream.read(len(PARQUET_MAGIC))
    if magic == PARQUET_MAGIC:
        footer = pq.read_metadata(stream)
        if not footer.num_row_groups:
            return None
        return (
            footer.row_group(0)
            .column(0)
            .compression.lower()
            .replace("uncompressed", "none")
        )
    if magic.startswith(GZIP_MAGIC):
        return "gzip"
    return "bzip2" if magic.startswith(BZIP2_MAGIC) else "none"
