"""Reconstruct transfer history from the log of transfer attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.operators.chains import resolve_chains
from filedrop.operators.running import with_next_event, with_running_aggregates
from filedrop.operators.skew import skew_join
from filedrop.scratch import materialize_as_parquet

MAX_ATTEMPTS = 5
MIN_OUTAGE_FAILURES = 5

_START_END_EVENTS_SQL = "stack(2, started_at, true, ended_at, false) AS (at, is_start)"


def deduplicate_attempts(transfer_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per attempt, with ``attempt_id`` and the given SQL expressions.

    Rows for the same attempt are exact duplicates, so only the columns a job needs are shuffled.
    """
    return transfer_log.selectExpr("attempt_id", *columns).distinct()


def find_unfinished_transfers(
    transfer_log: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the latest attempt of each transfer that never succeeded, with a ``decision``: retry or give_up."""
    route_columns = ["op", "endpoint_id", "src", "dest"]
    transfers = (
        deduplicate_attempts(
            transfer_log, "transfer_id", "started_at", "status", *route_columns
        )
        .groupBy("transfer_id")
        .agg(
            F.max(F.struct("started_at", "attempt_id", "status", *route_columns)).alias(
                "last"
            ),
            F.expr("count(*) AS n_attempts"),
            F.expr("count_if(status = 'done') AS n_done"),
        )
    )
    return transfers.where("n_done = 0").selectExpr(
        "transfer_id",
        *[f"last.{name}" for name in route_columns],
        "last.status AS last_status",
        "last.started_at AS last_started_at",
        "n_attempts",
        f"IF(last.status = 'missing' OR n_attempts >= {max_attempts}, 'give_up', 'retry') AS decision",
    )


def retry_manifest(unfinished: DataFrame) -> DataFrame:
    """Convert retryable transfers into transfer requests."""
    return unfinished.where("decision = 'retry'").selectExpr(
        "transfer_id AS request_id",
        "op",
        "IF(op = 'get', endpoint_id, NULL) AS src_endpoint_id",
        "src",
        "IF(op = 'put', endpoint_id, NULL) AS dest_endpoint_id",
        "dest",
    )


def daily_peak_load(transfer_log: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Compute peak concurrency, its timestamp and the attempts started over the limit, per endpoint and day."""
    valid_attempts = transfer_log.where(
        "endpoint_id IS NOT NULL AND ended_at > started_at"
    )
    events = deduplicate_attempts(
        valid_attempts, "endpoint_id", "started_at", "ended_at"
    ).selectExpr("endpoint_id", _START_END_EVENTS_SQL)
    event_counts = events.groupBy("endpoint_id", "at").agg(
        F.expr("count_if(is_start) AS n_starting"),
        F.expr("count_if(NOT is_start) AS n_ending"),
    )
    concurrency = with_running_aggregates(
        event_counts,
        ["endpoint_id"],
        ["at"],
        load=(F.sum, F.expr("n_starting - n_ending")),
    )
    start_events = skew_join(
        concurrency.where("n_starting > 0"), endpoints, ["endpoint_id"]
    )
    return start_events.groupBy("endpoint_id", F.expr("date(at) AS log_day")).agg(
        F.expr("max(load) AS peak"),
        F.expr("min(struct(-load, at)).at AS peak_at"),
        F.expr("sum(IF(load > max_connections, n_starting, 0)) AS n_over_limit"),
    )


def staging_collisions(transfer_log: DataFrame) -> DataFrame:
    """Find successful transfers that overlapped in time with other transfers of the same remote file name.

    Tools that stage every file by base name in one directory may have swapped the files' contents.
    An interval's overlap count is the number of other intervals that start before it ends, minus
    those that have ended by its start. This avoids a self-join.
    """
    staging_name_sql = (
        "substring_index(IF(op = 'get', src, dest), '/', -1) AS staging_name"
    )
    valid_attempts = transfer_log.where(
        "op IN ('get', 'put') AND ended_at > started_at"
    )
    intervals = deduplicate_attempts(
        valid_attempts,
        staging_name_sql,
        "started_at",
        "ended_at",
        "status = 'done' AS is_done",
    )
    events = intervals.selectExpr(
        "attempt_id", "staging_name", "is_done", _START_END_EVENTS_SQL
    )
    aggregates = {
        "n_started": (F.sum, F.expr("int(is_start)")),
        "n_ended": (F.sum, F.expr("int(NOT is_start)")),
    }
    # End events sort before start events at the same timestamp, so adjacent intervals do not overlap.
    running_counts = with_running_aggregates(
        events, ["staging_name"], ["at", "is_start"], **aggregates
    ).where("is_done")
    collision_count = F.expr(
        "sum(IF(is_start, -n_ended, n_started)) - 1 AS n_collisions"
    )
    return (
        running_counts.groupBy("attempt_id", "staging_name")
        .agg(collision_count)
        .where("n_collisions > 0")
    )


def detect_outages(
    transfer_log: DataFrame, min_failures: int = MIN_OUTAGE_FAILURES
) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failures per endpoint, with their recovery times.

    Uses gaps and islands: grouping by the number of prior successes yields one failure streak
    together with the success that ends it.
    """
    terminal_attempts = transfer_log.where(
        "endpoint_id IS NOT NULL AND status IN ('done', 'failed')"
    )
    attempts = deduplicate_attempts(
        terminal_attempts,
        "endpoint_id",
        "transfer_id",
        "started_at",
        "status = 'done' AS is_done",
    )
    success_count = F.sum, F.expr("bigint(is_done)")
    running_counts = with_running_aggregates(
        attempts, ["endpoint_id"], ["started_at", "attempt_id"], n_done=success_count
    )
    streaks = running_counts.groupBy(
        "endpoint_id", F.expr("n_done - int(is_done) AS run_no")
    ).agg(
        F.expr("min(struct(started_at, attempt_id)).attempt_id AS first_attempt_id"),
        F.expr("min(started_at) AS began_at"),
        F.expr("max(IF(is_done, NULL, started_at)) AS last_failed_at"),
        F.expr("count_if(NOT is_done) AS n_attempts"),
        F.expr("count(DISTINCT IF(is_done, NULL, transfer_id)) AS n_transfers"),
        F.expr("max(IF(is_done, started_at, NULL)) AS recovered_at"),
    )
    return streaks.where(F.col("n_attempts") >= min_failures).drop("run_no")


def trace_download_lineage(transfer_log: DataFrame) -> DataFrame:
    """Trace each download through its later moves, returning ``n_moves``, ``final_path`` and ``last_moved_at``.

    Each step links to the earliest subsequent move whose source is that step's destination.
    """
    successful = transfer_log.where("status = 'done' AND op IN ('get', 'move')")
    steps = deduplicate_attempts(successful, "op", "dest AS path", "started_at AS at")
    move_events = successful.where("op = 'move'").selectExpr(
        "src AS path", "started_at AS at", "struct(started_at, attempt_id) AS event"
    )
    links = with_next_event(steps, move_events, ["path"], same_time=False)
    links = materialize_as_parquet(
        links.selectExpr("attempt_id", "op", "path", "at", "event.attempt_id AS next")
    )
    moves = links.where("op = 'move'")
    chain_ends = resolve_chains(
        moves.selectExpr("attempt_id AS node", "next")
    ).withColumnRenamed("node", "next")
    chain_ends = skew_join(
        chain_ends,
        moves.selectExpr(
            "attempt_id AS last", "path AS end_path", "at AS last_moved_at"
        ),
        ["last"],
    )
    return skew_join(
        links.where("op = 'get'"), chain_ends, ["next"], "left"
    ).selectExpr(
        "attempt_id",
        "zeroifnull(steps + 1) AS n_moves",
        "coalesce(end_path, path) AS final_path",
        "last_moved_at",
    )
