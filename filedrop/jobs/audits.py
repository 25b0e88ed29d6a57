"""Read-only validation checks for exchanged files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.functions.names import file_format, is_gzip_name
from filedrop.functions.records import FIELDS, split_on_separator
from filedrop.jobs.deliveries import CONTROL_SUFFIX
from filedrop.jobs.feeds import list_inbound_data_files
from filedrop.operators.contents import (
    with_checksum,
    with_content_type,
    with_first_bytes,
)
from filedrop.sources.lines import read_lines
from filedrop.trees import Trees

_MD5_HEX_LENGTH = 32
_CLAIMED_DIGEST_PATTERN = rf"\A([0-9A-Fa-f]{{{_MD5_HEX_LENGTH}}})(?:[ \t\r\n]|\z)"


def check_control_files(entries: DataFrame, trees: Trees) -> DataFrame:
    """Verify each ``.md5`` file in a listing, adding the ``claimed`` and ``actual`` digests and a ``verdict``.

    The verdict is malformed (no valid digest), orphan (no data file), match or mismatch.
    """
    control_files = entries.where(
        ~F.col("is_dir") & F.col("name").endswith(CONTROL_SUFFIX)
    )
    leading_text = F.decode("first_bytes", "ISO-8859-1")
    claimed_digests = with_first_bytes(
        control_files, trees, _MD5_HEX_LENGTH + 1
    ).withColumn(
        "claimed",
        F.lower(
            F.get(F.regexp_extract_all(leading_text, F.lit(_CLAIMED_DIGEST_PATTERN)), 0)
        ),
    )
    data_path_sql = f"left(path, length(path) - {len(CONTROL_SUFFIX)})"
    verdict = """CASE WHEN claimed IS NULL THEN 'malformed' WHEN actual IS NULL THEN 'orphan'
                      WHEN claimed = actual THEN 'match' ELSE 'mismatch' END"""
    digests = with_checksum(
        claimed_digests.drop("first_bytes"), trees, "md5", path=data_path_sql
    ).withColumnRenamed("md5", "actual")
    return digests.withColumn("verdict", F.expr(verdict))


def check_formats(entries: DataFrame, trees: Trees) -> DataFrame:
    """Check the content type of files with a known extension, adding ``expected``, ``found`` and ``agrees``."""
    inferred_format = file_format("name")
    expected = (
        F.when(inferred_format == "parquet", "parquet")
        .when(is_gzip_name("name"), "gzip")
        .otherwise("plain")
    )
    data_files = entries.where(
        ~F.col("is_dir") & inferred_format.isNotNull()
    ).withColumn("expected", expected)
    is_match = F.expr("found = expected OR (found = 'empty' AND expected = 'plain')")
    return with_content_type(data_files, trees).withColumn("agrees", is_match)


def check_headers(feeds: DataFrame, trees: Trees) -> DataFrame:
    """Compare the header of each readable inbound CSV file with the expected column names.

    Returns the ``missing`` and ``extra`` columns and a ``verdict``: same, reordered or changed.
    """
    files = list_inbound_data_files(feeds.where("header"), trees, ("csv",))
    headers = read_lines(
        files, trees, ["feed_id", "name", "sep"], first_only=True
    ).where("line_no = 1")
    column_names = F.transform(
        split_on_separator("line", "sep"),
        lambda field: F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1"),
    )
    actual = F.col("found")
    expected = F.lit(list(FIELDS))
    verdict = F.when(actual == expected, "same").when(
        F.sort_array(actual) == F.sort_array(expected), "reordered"
    )
    return headers.withColumn("found", column_names).select(
        "feed_id",
        "name",
        F.size(actual).alias("n_columns"),
        F.array_except(expected, actual).alias("missing"),
        F.filter(actual, lambda name: ~name.isin(*FIELDS)).alias("extra"),
        verdict.otherwise("changed").alias("verdict"),
    )
