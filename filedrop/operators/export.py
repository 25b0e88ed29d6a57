"""Write a DataFrame to a single file with an exact name, in parallel across the cluster."""

from __future__ import annotations

import re
import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from filedrop.functions.names import infer_format_from_name
from filedrop.operators.assembly import assemble_file
from filedrop.operators.running import sort_balanced
from filedrop.scratch import qualify_path, staging_tree
from filedrop.session import session_settings, create_literal_df
from filedrop.sources.tables import repartition_preserving_order
from filedrop.state import Journal
from filedrop.storage import Tree, split_file_uri

_PART_NAME = re.compile(r"part-(?P<task>\d+)-.*[-.]c(?P<count>\d+)\..*")

# These codecs write an empty part as a zero-length block, which readers treat as end of file.
_BLOCK_CODECS = ("lz4", "snappy")
_EMPTY_BLOCK_BYTES = 4

Part = tuple[str, int]


def export(
    df: DataFrame,
    path: str,
    *,
    order_by: Sequence[Column | str] | Column | str = (),
    journal: Journal | None = None,
    **options,
) -> str:
    """Write all rows of ``df`` to a single file at ``path``, and return ``path``.

    The extension selects the format: ``.csv``, ``.json`` (JSON Lines) or ``.parquet``. An additional
    ``.gz`` selects gzip, which for Parquet compresses the column data rather than the whole file.
    ``options`` are passed to Spark's writer, and an explicit ``compression`` overrides the suffix.
    ``order_by`` sorts the records across the whole file.

    Tasks encode and compress their partitions in parallel, and the part files are then concatenated.
    An existing file is replaced only once the new one is complete, and staging is always cleaned up.
    If a run is killed, a rerun with the same ``journal`` takes over its hidden partial file.
    """
    file_format = infer_format_from_name(path)
    options = _with_codec(
        path, file_format, {key.lower(): value for key, value in options.items()}
    )
    spark = df.sparkSession
    folder, name = split_file_uri(qualify_path(spark, path))
    folder = folder.for_run(*journal.begin_run()) if journal else folder
    with folder.connect() as storage:
        if conflict := storage.obstacle_at(name):
            raise IsADirectoryError(f"{conflict}: {path}")

    # Without this setting, Spark's writers support only Unicode, ASCII and Latin-1.
    charset_conf = (
        {"spark.sql.legacy.javaCharsets": "true"}
        if "encoding" in options or "charset" in options
        else {}
    )
    with staging_tree(spark) as staging:
        with session_settings(spark, charset_conf):
            parts = _write_parts(
                _apply_ordering(df, order_by), staging, file_format, options
            )
        assemble_file(
            spark, parts, staging, folder, name, is_parquet=file_format == "parquet"
        )
    return path


def _with_codec(path: str, file_format: str, options: dict) -> dict:
    has_gzip_suffix = path.endswith(".gz")
    codec = options.get("compression") or options.get("codec")
    if codec is None:
        return {**options, "compression": "gzip"} if has_gzip_suffix else options
    codec = codec.lower().replace("uncompressed", "none")
    if file_format != "parquet" and codec != ("gzip" if has_gzip_suffix else "none"):
        warnings.warn(
            f"the name {path} does not tell readers that its compression is {codec}",
            stacklevel=3,
        )
    return {**options, "compression": codec}


def _apply_ordering(
    df: DataFrame, order_by: Sequence[Column | str] | Column | str
) -> DataFrame:
    sort_keys = [order_by] if isinstance(order_by, (Column, str)) else list(order_by)
    return (
        sort_balanced(df, sort_keys) if sort_keys else repartition_preserving_order(df)
    )


def _write_parts(
    df: DataFrame, staging: Tree, file_format: str, options: dict
) -> list[Part]:
    """Write part files with Spark's native writer, and return them in concatenation order."""

    def write(
        part_df: DataFrame, folder: str, output_format: str = file_format, **overrides
    ) -> list[Part]:
        part_df.write.format(output_format).options(**{**options, **overrides}).save(
            staging.locate(folder)
        )
        return _list_parts(staging, folder)

    parts = []
    if file_format != "parquet" and _is_utf_16(
        options.get("encoding") or options.get("charset")
    ):
        # Each task would start its part with a byte order mark (BOM), but the file must have only one.
        options = {**options, "encoding": "UTF-16BE"}
        empty_line_df = create_literal_df(df.sparkSession, [("",)], "value STRING")
        parts += write(empty_line_df, "mark", "text", linesep="\N{BYTE ORDER MARK}")
    if file_format == "csv" and str(options.get("header")).lower() == "true":
        parts += write(df.limit(0), "header")
    parts += write(df, "rows", header=False)
    if options.get("compression") in _BLOCK_CODECS:
        return [part for part in parts if part[1] > _EMPTY_BLOCK_BYTES] or parts[:1]
    return parts


def _is_utf_16(encoding: str | None) -> bool:
    return re.fullmatch(r"utf[-_]?16", encoding or "", re.IGNORECASE) is not None


def _list_parts(staging: Tree, folder: str) -> list[Part]:
    with staging.connect() as storage:
        matches = [
            (_PART_NAME.fullmatch(entry.name), entry.size)
            for entry in storage.entries(folder)
        ]
    parts = sorted(
        (int(match["task"]), int(match["count"]), match[0], size)
        for match, size in matches
        if match
    )
    if not parts:
        raise FileNotFoundError(
            f"the writer left no part file in {staging.locate(folder)}"
        )
    return [(f"{folder}/{name}", size) for _, _, name, size in parts]
