"""Sanitize and normalize free text for recipients with character restrictions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_line_breaks(text: Column | str) -> Column:
    """Replace each CR and each LF with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def sanitize_for_shift_jis(text: Column | str) -> Column:
    """Remap text so Java's Shift_JIS encoder writes ``?`` for exactly the characters that JIS X 0208 lacks.

    By default, the encoder maps the yen sign to a backslash and the overline to a tilde, and it
    accepts the standard's horizontal bar only as an em dash.
    """
    return F.translate(
        text, "\N{YEN SIGN}\N{OVERLINE}\N{EM DASH}\N{HORIZONTAL BAR}", "???\N{EM DASH}"
    )


def shift_jis_length(text: Column | str) -> Column:
    """Return the Shift_JIS byte length: one byte for ASCII and half-width katakana, two for other characters."""
    return (
        F.length(text) + F.regexp_count(text, F.lit(r"[^\x00-\x7F\uFF61-\uFF9F]"))
    ).cast("long")


def normalize_and_lowercase(text: Column | str) -> Column:
    """Apply Unicode NFC normalization, then locale-independent lowercasing.

    Spark has no built-in normalization, so non-ASCII text goes through a pandas UDF. ASCII text bypasses it.
    """

    @F.pandas_udf("string")
    def normalize_udf(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: unicodedata.normalize("NFC", value).lower(),
            na_action="ignore",
        )

    is_ascii = F.length(text) == F.octet_length(text)
    return F.coalesce(normalize_udf(F.when(~is_ascii, F.concat(text))), F.lower(text))
