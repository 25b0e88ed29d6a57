"""Infer file format and compression from file names.

A name must end in ``.csv``, ``.json`` or ``.parquet``, optionally followed by one ``.gz`` (case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PLACEHOLDER = "{date}"

FORMATS = ("csv", "json", "parquet")


def infer_format_from_name(name: str) -> str:
    """Return ``csv``, ``json`` or ``parquet``, or raise ``ValueError`` for an unsupported extension."""
    _, dot, suffix = name.removesuffix(".gz").rpartition(".")
    if dot and suffix in FORMATS:
        return suffix
    raise ValueError(
        f"cannot tell a format from {name!r}: end it in .csv, .json or .parquet, or that and .gz"
    )


def file_format(name: str) -> Column:
    """Infer ``csv``, ``json`` or ``parquet`` from a file name column, or null for an unsupported extension."""
    cases = [
        f"WHEN endswith({name}, '.{fmt}') OR endswith({name}, '.{fmt}.gz') THEN '{fmt}'"
        for fmt in FORMATS
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


def is_gzip_name(name: Column | str) -> Column:
    return F.endswith(name, F.lit(".gz"))


def default_codec(name: Column | str) -> Column:
    """Return the compression codec to use for a file name when none is specified."""
    return (
        F.when(is_gzip_name(name), "gzip")
        .when(F.endswith(name, F.lit(".parquet")), "snappy")
        .otherwise("none")
    )


def render_dated_name(template: Column | str, day: Column | str) -> Column:
    """Replace each ``{date}`` in the template with ``day`` formatted as yyyyMMdd."""
    return F.replace(template, F.lit(DATE_PLACEHOLDER), F.date_format(day, "yyyyMMdd"))
