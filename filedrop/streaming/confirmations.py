"""Reconcile uploads against remote listings to confirm that files arrived complete."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.operators.running import with_next_event
from filedrop.operators.skew import skew_join
from filedrop.scratch import materialize
from filedrop.state import VersionedTable
from filedrop.streaming.job import StreamJob

VERDICTS_TABLE = "verdicts"

CONFIRMATION_PERIOD = timedelta(hours=48)

_EVENTS_TABLE = "events"


def confirm_uploads(
    transfer_log: DataFrame,
    listings: DataFrame,
    tables: VersionedTable,
    period: timedelta = CONFIRMATION_PERIOD,
) -> StreamJob:
    """Maintain a verdict for each completed upload in the ``verdicts`` table: confirmed, unverified or unseen.

    An upload is confirmed if a listing matches its path and size within ``period`` of completion, and
    unverified if the path is listed only with other sizes. Either stream may arrive late or out of order.

    A stream-stream join would produce the cross product of uploads and listings for a hot path. Instead,
    both are stored as events clustered by day, and each micro-batch reads and recomputes only the days
    and files it affects.
    """
    upload_events = transfer_log.where(
        "op = 'put' AND status = 'done' AND ended_at IS NOT NULL"
    ).selectExpr(
        "concat(coalesce(string(endpoint_id), 'nowhere'), ':', dest) AS file",
        "bytes AS size",
        "ended_at AS at",
        "attempt_id",
    )
    listing_events = listings.where("NOT is_dir").selectExpr(
        "concat(endpoint_id, ':', path) AS file",
        "size",
        "listed_at AS at",
        "bigint(NULL) AS attempt_id",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with tables.change(batch_id) as version:
            clustered_df = (
                batch_df.withColumn("day", F.expr("date(at)"))
                .hint("rebalance", "day")
                .sortWithinPartitions("day")
            )
            new_events = version.append(_EVENTS_TABLE, clustered_df)
            affected_events = _select_affected_events(
                version.read(_EVENTS_TABLE), new_events, period
            )
            version.upsert(
                VERDICTS_TABLE,
                _compute_verdicts(affected_events, period),
                ["attempt_id"],
            )

    return StreamJob(upload_events.unionByName(listing_events), process_batch)


def _select_affected_events(
    events: DataFrame, new_events: DataFrame, period: timedelta
) -> DataFrame:
    """Return the uploads whose verdict ``new_events`` could change, plus the listing events relevant to them."""
    day_offsets = range(math.ceil(period / timedelta(days=1)) + 1)
    days = new_events.select("day").dropna().distinct().collect()
    upload_days = {day - timedelta(offset) for (day,) in days for offset in day_offsets}
    listing_days = {
        day + timedelta(offset) for day in upload_days for offset in day_offsets
    }
    uploads = _filter_by_days(events.where("attempt_id IS NOT NULL"), upload_days)
    window_events = _filter_by_days(events, listing_days)
    uploads = skew_join(uploads, new_events.select("file").distinct(), ["file"], "semi")
    listings = skew_join(
        window_events.where("attempt_id IS NULL"),
        uploads.select("file").distinct(),
        ["file"],
        "semi",
    )
    return materialize(uploads.unionByName(listings))


def _filter_by_days(events: DataFrame, days: set[date]) -> DataFrame:
    """Filter by contiguous date ranges, since Parquet pushdown reduces a long IN list to its min and max."""
    range_starts = sorted(day for day in days if day - timedelta(1) not in days)
    range_ends = sorted(day for day in days if day + timedelta(1) not in days)
    predicates = [
        f"day BETWEEN DATE '{start}' AND DATE '{end}'"
        for start, end in zip(range_starts, range_ends)
    ]
    return events.where(" OR ".join(predicates) or "false")


def _compute_verdicts(events: DataFrame, period: timedelta) -> DataFrame:
    """Compute each upload's verdict from two forward as-of joins to listings: by file, and by file and size."""
    size_keys_expr = (
        "stack(2, false, bigint(NULL), true, size) AS (by_size, wanted_size)"
    )
    uploads = events.where("attempt_id IS NOT NULL").selectExpr(
        "file", "attempt_id", "at", size_keys_expr
    )
    listings = events.where("attempt_id IS NULL").selectExpr(
        "file", "at", "at AS event", size_keys_expr
    )
    listings = listings.where("NOT by_size OR wanted_size IS NOT NULL")
    joined_df = with_next_event(
        uploads, listings, ["file", "by_size", "wanted_size"], same_time=True
    )
    event_in_period = F.when(
        F.col("event") <= F.col("at") + F.lit(period), F.col("event")
    )
    first_seen_df = joined_df.groupBy("attempt_id").agg(
        F.min(event_in_period).alias("seen_at"),
        F.min(F.when(F.col("by_size"), event_in_period)).alias("confirmed_at"),
    )
    verdict_expr = """CASE WHEN confirmed_at IS NOT NULL THEN 'confirmed'
                      WHEN seen_at IS NOT NULL THEN 'unverified'
                      ELSE 'unseen' END AS verdict"""
    return first_seen_df.selectExpr("attempt_id", verdict_expr, "confirmed_at")
