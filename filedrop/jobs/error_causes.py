"""Normalize free-text transfer errors into causes and rank the causes per endpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filedrop.operators.skew import skew_join
from filedrop.scratch import materialize

# (pattern, replacement) pairs that mask the variable parts of a message, applied in order.
MASKING_RULES = (
    (r"""(?<!\w)(?:"[^"]*"|'[^']*')""", "<text>"),
    (r"(?<!\S)(?![Ii]/[Oo]\b)\S*(?:[/\\]|<path>)\S*", "<path>"),
    (r"(?i)(?<!\S)\S+\.(?:csv|tsv|json|parquet|gz|bz2|zip|txt|log|md5)\b", "<path>"),
    (r"(?i)\b[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\b", "<n>"),
    (r"(?i)\b(?:0x[0-9a-f]+|(?=[a-f]*\d)[0-9a-f]{6,})\b", "<n>"),
    (r"(?:(?<!\w)-)?\d+(?:[.,:-]\d+)*+", "<n>"),
    (r"\s+", " "),
)

NO_MESSAGE = "<no message>"


def extract_error_message(error: Column | str) -> Column:
    """Extract the last line of a Python traceback, or the first line of any other error."""
    first_line = F.regexp_extract(error, r"\S[^\r\n]*", 0)
    last_line = F.regexp_extract(error, r"\n(\S[^\r\n]*+)\s*\z", 1)
    return F.when(
        first_line.startswith("Traceback") & (last_line != ""), last_line
    ).otherwise(first_line)


def normalize_error_message(message: Column, *path_cols: str) -> Column:
    """Mask the variable parts of a message. Paths in ``path_cols`` are masked even if they contain spaces."""
    for path_col in path_cols:
        message = F.replace(
            message,
            F.expr(f"IF(contains({path_col}, '/'), {path_col}, '')"),
            F.lit("<path>"),
        )
    for pattern, replacement in MASKING_RULES:
        message = F.regexp_replace(message, pattern, replacement)
    return F.regexp_replace(F.lower(F.trim(message)), r"\A\z", NO_MESSAGE)


def rank_error_causes(transfer_log: DataFrame) -> DataFrame:
    """Return one row per endpoint (null for moves) and ``cause``, with its ``rank``, ``share`` and an example.

    Equally frequent causes share a rank. Ranks are computed from a histogram of attempt counts,
    so an endpoint with millions of distinct messages is never sorted in a single task.
    """
    messages = transfer_log.where("error IS NOT NULL").withColumn(
        "message", extract_error_message("error")
    )
    cause = normalize_error_message(F.col("message"), "src", "dest").alias("cause")
    attempts = messages.select(
        "attempt_id", "transfer_id", "endpoint_id", "started_at", "message", cause
    ).distinct()
    causes = materialize(
        attempts.groupBy("endpoint_id", "cause").agg(
            F.expr("count(*) AS n_attempts"),
            F.expr("count(DISTINCT transfer_id) AS n_transfers"),
            F.expr("min(started_at) AS first_seen"),
            F.expr("max(started_at) AS last_seen"),
            F.expr("min(message) AS example"),
        )
    )
    endpoint_window = Window.partitionBy("endpoint_id")
    tier_key = F.struct("endpoint_id", "n_attempts").alias("tier")
    tier_ranks = (
        causes.groupBy("endpoint_id", "n_attempts")
        .count()
        .select(
            tier_key,
            (
                F.sum("count").over(endpoint_window.orderBy(F.desc("n_attempts")))
                - F.col("count")
                + 1
            ).alias("rank"),
            (
                F.col("n_attempts")
                / F.sum(F.col("n_attempts") * F.col("count")).over(endpoint_window)
            ).alias("share"),
        )
    )
    ranked = skew_join(causes.select("*", tier_key), tier_ranks, ["tier"])
    return ranked.select("endpoint_id", "rank", "cause", "share", *causes.columns[2:])
