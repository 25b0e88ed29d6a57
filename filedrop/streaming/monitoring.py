"""Keep monitoring tables up to date from the streams of listings and transfer attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.functions.times import hour_start
from filedrop.state import VersionedTable
from filedrop.streaming.job import StreamJob

ANNOUNCEMENTS_TABLE = "announcements"
HEALTH_TABLE = "health"

MIN_FAILURES_FOR_ALERT = 3


def announce_versions(listings: DataFrame, tables: VersionedTable) -> StreamJob:
    """Append each version of a remote file to ``announcements`` once, when it first appears in a listing."""
    version_key = ["endpoint_id", "path", "size", "modified_time"]
    files = listings.where(
        "NOT is_dir AND size IS NOT NULL AND modified_time IS NOT NULL"
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with tables.change(batch_id) as version:
            version.append(ANNOUNCEMENTS_TABLE, batch_df)

    return StreamJob(
        files.selectExpr(*version_key, "listed_at AS seen_at").dropDuplicates(
            version_key
        ),
        append_batch,
    )


def track_hourly_health(transfer_log: DataFrame, tables: VersionedTable) -> StreamJob:
    """Upsert hourly counts per endpoint into ``health``, deduplicating attempts and including late ones.

    ``alert`` is true for an hour if at least three attempts, and at least half of all attempts, failed.
    """
    keys = ["endpoint_id", "hour_start"]
    attempts = transfer_log.where("endpoint_id IS NOT NULL").withColumn(
        "hour_start", hour_start("started_at")
    )
    hourly_stats = (
        attempts.select("attempt_id", *keys, "status", "bytes")
        .dropDuplicates(["attempt_id"])
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_attempts"),
            F.expr(
                "count_if(status IS NULL OR status NOT IN ('done', 'missing')) AS n_failed"
            ),
            F.expr("coalesce(sum(IF(status = 'done', bytes, 0)), 0) AS bytes_done"),
        )
    )
    should_alert = F.expr(
        f"n_failed >= {MIN_FAILURES_FOR_ALERT} AND 2 * n_failed >= n_attempts"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with tables.change(batch_id) as version:
            version.upsert(HEALTH_TABLE, batch_df, keys)

    return StreamJob(
        hourly_stats.withColumn("alert", should_alert),
        upsert_batch,
        output_mode="update",
    )
