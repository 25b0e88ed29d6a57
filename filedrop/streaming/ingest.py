"""Load inbound files into the records table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filedrop.functions.paths import base_name, clean_path, parent
from filedrop.jobs.feeds import INBOUND, resolve_feed_settings, filter_data_files
from filedrop.jobs.ingest import LINE_PARSING_COLUMNS, parse_lines, write_parsed_lines
from filedrop.scratch import materialize_as_parquet
from filedrop.sources.lines import read_lines_from_content
from filedrop.sources.tables import repartition_if_needed
from filedrop.state import VersionedTable
from filedrop.streaming.job import StreamJob

UNREADABLE_FILES_TABLE = "unreadable_files"


def ingest_arrivals(
    files: DataFrame, feeds: DataFrame, tables: VersionedTable
) -> StreamJob:
    """Parse a stream of files ``(endpoint_id, path, is_dir, content)`` using each feed's settings.

    A micro-batch's records, bad lines and unreadable files are committed atomically under its
    batch ID, so each file is loaded exactly once.
    """
    feed_settings = resolve_feed_settings(feeds, INBOUND).select(
        "feed_id",
        "endpoint_id",
        clean_path("remote_dir").alias("folder"),
        "header",
        "sep",
        "encoding",
    )
    files_with_folder = files.withColumns(
        {"folder": parent("path"), "name": base_name("path")}
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize_as_parquet(
            parse_lines(
                read_lines_from_content(
                    repartition_if_needed(batch_df, "feed_id", "name"),
                    LINE_PARSING_COLUMNS,
                )
            )
        )
        unreadable_files = batch_df.join(
            parsed.where("status = 'unreadable'"), ["feed_id", "name"], "semi"
        )
        with tables.change(batch_id) as version:
            write_parsed_lines(parsed, version)
            version.append(
                UNREADABLE_FILES_TABLE,
                unreadable_files.select("feed_id", "name", "content"),
            )

    return StreamJob(
        filter_data_files(files_with_folder).join(
            feed_settings, ["endpoint_id", "folder"]
        ),
        load_batch,
    )
