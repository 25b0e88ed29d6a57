"""Column expressions for file paths.

Paths are literal and relative to a tree's root: no globbing, decoding, trimming or case folding.
Trailing slashes are ignored. A valid path consists of segments joined by single slashes, where
no segment is empty, ``.`` or ``..``, contains NUL or exceeds 255 UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NAME_BYTES = 255


def strip_trailing_slashes(path: Column | str) -> Column:
    return F.rtrim(path, F.lit("/"))


def clean_path(path: str) -> Column:
    """Strip trailing slashes from a path column or SQL expression, returning null if the path is invalid."""
    trimmed = f"rtrim('/', {path})"
    has_invalid_segment = (
        f"concat('/', {trimmed}, '/') LIKE ANY ('%//%', '%/./%', '%/../%', '%\\0%')"
    )
    # Decoding as Latin-1 gives one character per byte, so the regex measures length in bytes.
    has_long_segment = f"decode(binary({path}), 'ISO-8859-1') RLIKE '(^|/)[^/]{{{MAX_NAME_BYTES + 1}}}'"
    return F.expr(
        f"IF({has_invalid_segment} OR (octet_length({path}) > {MAX_NAME_BYTES} AND {has_long_segment}), NULL, {trimmed})"
    )


def base_name(path: Column | str) -> Column:
    """Return the text after the last slash, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def depth(path: Column | str) -> Column:
    """Return the number of segments in a path."""
    return F.size(F.split(path, "/"))


def path_prefix(path: Column | str, num_segments: Column) -> Column:
    return F.call_function("substring_index", path, F.lit("/"), num_segments)


def parent(path: Column | str) -> Column:
    """Return the parent directory, using an empty string for the root."""
    return path_prefix(path, depth(path) - 1)


def path_with_ancestors(path: Column | str) -> Column:
    """Return the path and all its ancestors: ``a/b/c`` gives ``[a, a/b, a/b/c]``."""
    return F.transform(
        F.split(path, "/"), lambda _, index: path_prefix(path, index + 1)
    )
