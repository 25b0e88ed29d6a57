"""Apply defaults to the manually maintained feeds table, and list the files in each feed's folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filedrop.functions.names import default_codec, file_format
from filedrop.operators.listing import list_folders
from filedrop.trees import STORE, Trees

INBOUND = "inbound"
OUTBOUND = "outbound"

TEXT_FORMATS = ("csv", "json")


def resolve_feed_settings(feeds: DataFrame, direction: str | None = None) -> DataFrame:
    """Apply defaults for ``header``, ``sep`` and ``encoding``, and add the endpoint ID as ``remote_tree``."""
    selected_feeds = (
        feeds.where(F.col("direction") == direction) if direction else feeds
    )
    return selected_feeds.withColumns(
        {
            "remote_tree": F.expr("string(endpoint_id)"),
            "header": F.expr("coalesce(header, false)"),
            "sep": F.expr("coalesce(nullif(sep, ''), ',')"),
            "encoding": F.expr("IF(encoding = 'Shift_JIS', 'Shift_JIS', 'UTF-8')"),
        }
    )


def remote_entries(feeds: DataFrame, trees: Trees, *passthrough_cols: str) -> DataFrame:
    """List each feed's remote folder non-recursively, keeping ``feed_id`` and ``passthrough_cols``."""
    return list_folders(
        feeds.selectExpr(
            "feed_id", *passthrough_cols, "remote_tree AS tree", "remote_dir AS path"
        ),
        trees,
    )


def local_entries(feeds: DataFrame, trees: Trees, *passthrough_cols: str) -> DataFrame:
    """List each feed's folder in the store non-recursively, keeping ``feed_id`` and ``passthrough_cols``."""
    return list_folders(
        feeds.selectExpr(
            "feed_id", *passthrough_cols, f"'{STORE}' AS tree", "local_dir AS path"
        ),
        trees,
    )


def filter_data_files(
    entries: DataFrame, formats: tuple[str, ...] = TEXT_FORMATS
) -> DataFrame:
    """Keep the files whose extension matches one of ``formats``, adding ``format`` and ``codec``."""
    with_format = entries.withColumns(
        {"format": file_format("name"), "codec": default_codec("name")}
    )
    return with_format.where(~F.col("is_dir") & F.col("format").isin(*formats))


def list_inbound_data_files(
    feeds: DataFrame, trees: Trees, formats: tuple[str, ...] = TEXT_FORMATS
) -> DataFrame:
    """List the remote data files of inbound feeds, with the settings needed to read them."""
    return filter_data_files(
        remote_entries(
            resolve_feed_settings(feeds, INBOUND), trees, "header", "sep", "encoding"
        ),
        formats,
    )


def feed_file_path() -> Column:
    """Build the path ``<feed_id>/<name>``, which is unique for each file in a per-feed listing."""
    return F.concat_ws("/", "feed_id", "name")


def plan_copies_by_feed(
    files: DataFrame, dest_tree: Column, *passthrough_cols: str
) -> DataFrame:
    """Build a plan that copies listed files to ``<feed_id>/<name>``. Its destinations never conflict."""
    return files.select(
        "feed_id",
        "name",
        *passthrough_cols,
        F.col("tree").alias("src_tree"),
        F.col("path").alias("src"),
        F.col("modified_time").alias("src_time"),
        dest_tree.alias("dest_tree"),
        feed_file_path().alias("dest"),
    )
