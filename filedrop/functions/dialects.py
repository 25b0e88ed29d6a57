"""Shared CSV and JSON option presets. Pass the same preset to the writer and the reader."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default formats truncate timestamps to milliseconds.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# By default, Spark's CSV writer trims strings and escapes quotes with a backslash. Overriding only
# `escape` makes the reader use NUL as `charToEscapeQuoteEscaping` and drop any NUL before a quote.
VERBATIM_TEXT_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Round-trips every value, except that a string equal to the null marker is read back as null.
LOSSLESS_CSV_OPTIONS = {
    **VERBATIM_TEXT_OPTIONS,
    **MICROSECOND_TIMESTAMP_OPTIONS,
    "header": True,
    "nullValue": "\\N",
}


def dispatch_by_separator(
    separators: Sequence[str], options: Mapping, build_expr: Callable[[dict], Column]
) -> Column:
    """Build a CASE expression that applies ``build_expr`` with the options for each row's ``sep`` value.

    Spark's CSV functions accept only literal options, so there is one branch per separator.
    """
    case_expr = F.when(F.lit(False), None)
    for sep in separators:
        # Escape backslashes, which would otherwise start an escape sequence in the option value.
        dialect = {**options, "sep": sep.replace("\\", "\\\\")}
        if len(sep) > 1:
            # Spark would not quote a value that ends with part of the separator, making the line ambiguous.
            dialect["quoteAll"] = True
        case_expr = case_expr.when(F.col("sep") == sep, build_expr(dialect))
    return case_expr.otherwise(
        F.raise_error(F.format_string("undeclared separator %s", "sep"))
    )
