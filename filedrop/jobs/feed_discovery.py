"""Infer the encoding, dialect and schema of an undocumented sender's files, to configure a feed for them.

Every line is read. Encoding, header and types are chosen per folder with one vote per data file, so
a wrongly encoded or reordered file is outvoted regardless of its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filedrop.functions.names import file_format
from filedrop.functions.paths import parent
from filedrop.functions.records import parse_csv_fields
from filedrop.jobs.feeds import TEXT_FORMATS
from filedrop.operators.skew import skew_join
from filedrop.operators.tasks import flat_map_files
from filedrop.scratch import materialize, materialize_as_parquet
from filedrop.sources.lines import (
    PAGE_SCHEMA,
    read_validated_pages,
    explode_pages,
    repartition_pages,
    text_bytes,
)
from filedrop.sources.text_ranges import TextFile
from filedrop.storage.codecs import GZIP_MAGIC
from filedrop.trees import Trees

ENCODINGS = ("UTF-8", "Shift_JIS")
SEPARATORS = (",", "\t", "|", ";")

# Per file, a column gets the first type that matches at least MIN_TYPE_MATCH_RATIO of its values, else string.
TYPE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "bigint": r"-?(?:0|[1-9][0-9]{0,17})",
    "double": r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?",
    "date": r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}",
    "timestamp": r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}[ T][0-9]{2}:[0-9]{2}(?::[0-9.]+)?(?:Z|[-+][0-9:]+)?",
}
MIN_TYPE_MATCH_RATIO = 0.9

_SENDER_KEY = ["endpoint_id", "folder", "format"]


def infer_layouts(files: DataFrame) -> DataFrame:
    """Infer the schema of the CSV or JSON files in each folder of a snapshot, returning one row per column.

    Each row has the folder's ``encoding``, ``sep``, ``header`` and ``n_files``, and the column's
    ``position``, ``column_name``, ``column_type`` and ``filled_share``, the fraction of records in
    which it is non-empty.
    """
    lines = materialize_as_parquet(_decode_lines(files))
    dialects = materialize_as_parquet(_infer_dialects(lines))
    column_stats = materialize(
        _aggregate_column_stats(
            skew_join(lines, dialects.select(*_SENDER_KEY, "sep", "width"), _SENDER_KEY)
        )
    )
    # The first line is a header if it has strings in otherwise typed columns, or is identical in most files.
    type_mismatches = (
        column_stats.where("body_type != 'string'")
        .groupBy(*_SENDER_KEY)
        .agg(F.expr("2 * sum(first_untyped) > sum(first_values) AS first_is_text"))
    )
    has_header = "IF(format = 'csv', coalesce(first_is_text, n_alike > 1 AND 2 * n_alike > n_files), NULL)"
    dialects = dialects.join(type_mismatches, _SENDER_KEY, "left").withColumn(
        "header", F.expr(has_header)
    )
    layouts = column_stats.join(
        dialects.withColumn("names", parse_csv_fields("usual_first_line", "sep")),
        _SENDER_KEY,
    )
    return layouts.selectExpr(
        *_SENDER_KEY,
        "encoding",
        "sep",
        "header",
        "n_files",
        "position + 1 AS position",
        "coalesce(key, IF(header, get(names, position), NULL), concat('column_', position + 1)) AS column_name",
        "IF(header, body_type, overall_type) AS column_type",
        "(n_values - IF(header, first_values, 0)) / greatest(n_lines - IF(header, n_files, 0), 1) AS filled_share",
    )


def _decode_lines(files: DataFrame) -> DataFrame:
    """Return the non-empty lines of each data file, using the first encoding that decodes the whole file."""

    def decode(_, content: bytes):
        codec = "gzip" if content.startswith(GZIP_MAGIC) else "none"
        for encoding in ENCODINGS:
            if pages := read_validated_pages(
                TextFile.of_bytes(content, codec, encoding)
            ):
                return ([(encoding, *page)] for page in pages)
        return ()

    entries = files.withColumns(
        {"folder": parent("path"), "format": file_format("path")}
    )
    data_files = entries.where(
        F.col("format").isin(*TEXT_FORMATS)
        & F.expr("NOT is_dir AND content IS NOT NULL")
    )
    file_key = [*_SENDER_KEY, "path"]
    pages = flat_map_files(
        data_files,
        Trees({}),
        decode,
        ["content"],
        f"encoding STRING, {PAGE_SCHEMA}",
        file_key,
        text_bytes,
    )
    return explode_pages(repartition_pages(pages, file_key)).where("line != ''")


def _infer_dialects(lines: DataFrame) -> DataFrame:
    """Infer each folder's encoding and its most common separator, field count and first line."""
    # ASCII is valid in every candidate encoding, so only files with non-ASCII characters vote on the encoding.
    file_stats = lines.groupBy(*_SENDER_KEY, "path", "encoding").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("any(length(line) < octet_length(line)) AS is_telling"),
    )
    folder_stats = file_stats.groupBy(*_SENDER_KEY).agg(
        F.expr("sum(n_lines) AS n_lines"),
        F.expr("count(*) AS n_files"),
        _plurality_vote("IF(is_telling, encoding, NULL)", ENCODINGS).alias("encoding"),
    )
    csv_lines = lines.where("format = 'csv'")
    unquoted = csv_lines.withColumn("bare", F.regexp_replace("line", r'"[^"]*+"', ""))
    dialects = (
        unquoted.withColumn("sep", F.explode(F.lit(list(SEPARATORS))))
        .groupBy(
            *_SENDER_KEY,
            "sep",
            F.expr("length(bare) - length(replace(bare, sep)) + 1 AS width"),
        )
        .count()
        .groupBy(*_SENDER_KEY)
        .agg(
            F.expr(
                f"max_by(struct(sep, width), struct(width > 1, count, width, sep = '{SEPARATORS[0]}')) AS best"
            )
        )
        .select(*_SENDER_KEY, "best.*")
    )
    first_lines = (
        csv_lines.where("line_no = 1")
        .groupBy(*_SENDER_KEY, "line")
        .count()
        .groupBy(*_SENDER_KEY)
        .agg(
            F.expr("max(struct(count, line)).line AS usual_first_line"),
            F.expr("max(count) AS n_alike"),
        )
    )
    return folder_stats.join(dialects, _SENDER_KEY, "left").join(
        first_lines, _SENDER_KEY, "left"
    )


def _extract_typed_cells(lines: DataFrame) -> DataFrame:
    """Return one row per value, with its ``position``, JSON ``key`` or ``csv_position``, and type (``kind``)."""
    line_key = [*_SENDER_KEY, "path", "line_no"]
    fields = F.explode(F.array(parse_csv_fields("line", "sep")))
    csv_rows = (
        lines.where("format = 'csv'")
        .withColumn("fields", fields)
        .where("size(fields) = width")
    )
    csv_cells = csv_rows.selectExpr(
        *line_key, "posexplode(fields) AS (position, value)"
    )
    json_fields = (
        "posexplode(from_json(line, 'MAP<STRING, STRING>')) AS (position, key, value)"
    )
    json_cells = lines.where("format = 'json'").selectExpr(*line_key, json_fields)
    value_type = F.when(F.expr("value IS NULL OR value = ''"), None)
    for type_name, pattern in TYPE_PATTERNS.items():
        value_type = value_type.when(
            F.col("value").rlike(rf"\A(?:{pattern})\z"), type_name
        )
    cells = csv_cells.withColumn("csv_position", F.col("position")).unionByName(
        json_cells, allowMissingColumns=True
    )
    return cells.withColumn("kind", value_type.otherwise("string"))


def _aggregate_column_stats(lines: DataFrame) -> DataFrame:
    """Compute value counts and inferred types for each CSV position or JSON key."""
    column_key = [*_SENDER_KEY, "key", "csv_position"]
    types_widest_first = ["string", *reversed(TYPE_PATTERNS)]
    file_stats = (
        _extract_typed_cells(lines)
        .groupBy(*column_key, "path")
        .agg(
            F.expr("min(position) AS position"),
            F.expr("count(kind) AS n_values"),
            F.expr("count_if(line_no = 1 AND kind IS NOT NULL) AS first_values"),
            F.expr("count_if(line_no = 1 AND kind = 'string') AS first_untyped"),
            _infer_type("line_no > 1").alias("body_type"),
            _infer_type("true").alias("overall_type"),
        )
    )
    return file_stats.groupBy(*column_key).agg(
        F.expr("int(round(avg(position))) AS position"),
        *[
            F.sum(name).alias(name)
            for name in ("n_values", "first_values", "first_untyped")
        ],
        *[
            _plurality_vote(name, types_widest_first).alias(name)
            for name in ("body_type", "overall_type")
        ],
    )


def _infer_type(predicate: str) -> Column:
    """Infer a column's type from a file's values on lines matching ``predicate``, or null if there are none."""
    n_values = f"count_if({predicate} AND kind IS NOT NULL)"
    compatible_types = {
        name: f"'{name}', 'bigint'" if name == "double" else f"'{name}'"
        for name in TYPE_PATTERNS
    }
    when_clauses = " ".join(
        f"WHEN count_if({predicate} AND kind IN ({type_list})) >= {MIN_TYPE_MATCH_RATIO} * {n_values} THEN '{name}'"
        for name, type_list in compatible_types.items()
    )
    return F.expr(
        f"CASE WHEN {n_values} = 0 THEN NULL {when_clauses} ELSE 'string' END"
    )


def _plurality_vote(vote_expr: str, candidates: Sequence[str]) -> Column:
    """Return the most frequent candidate in ``vote_expr``, breaking ties by candidate order."""
    vote_counts = ", ".join(
        f"struct(count_if({vote_expr} = '{name}') AS votes, {-index} AS preference, '{name}' AS name)"
        for index, name in enumerate(candidates)
    )
    return F.expr(f"greatest({vote_counts}).name")
