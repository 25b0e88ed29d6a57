"""Build small aggregate reports and publish them as files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.functions.dialects import VERBATIM_TEXT_OPTIONS
from filedrop.jobs.attempts import deduplicate_attempts
from filedrop.operators.export import export
from filedrop.sources.exported import read_export
from filedrop.sources.tables import read_table


def publish_report(report: DataFrame, path: str) -> DataFrame:
    """Export a report as CSV with a header, and read the published file back as a DataFrame."""
    options = {"header": True, **VERBATIM_TEXT_OPTIONS}
    export(report, path, **options)
    # Use a null marker that matches no field, so missing values read as null and "" stays an empty string.
    return read_export(
        report.sparkSession, path, report.schema, nullValue=uuid.uuid4().hex, **options
    )


def order_summary(orders: DataFrame) -> DataFrame:
    """Return the order count and revenue in whole cents per priority. Revenue excludes non-finite prices."""
    cents_expr = (
        "IF(abs(o_totalprice) < double('inf'), bigint(round(o_totalprice * 100)), NULL)"
    )
    return orders.groupBy("o_orderpriority").agg(
        F.count("*").alias("n_orders"), F.expr(f"sum({cents_expr}) AS total_cents")
    )


def publish_order_summary(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Summarize the orders table in ``data_dir`` and publish the summary to ``path``."""
    return publish_report(order_summary(read_table(spark, data_dir, "orders")), path)


def daily_transfer_volumes(transfer_log: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Aggregate uploads and downloads per endpoint and day. An attempt with a null status counts as failed."""
    transfers = transfer_log.where("op IN ('get', 'put') AND endpoint_id IS NOT NULL")
    attempts = deduplicate_attempts(
        transfers,
        "endpoint_id",
        "op",
        "date(started_at) AS log_day",
        "transfer_id",
        "status",
        "bytes",
    )
    totals = attempts.groupBy("endpoint_id", "op", "log_day").agg(
        F.expr("count(*) AS n_attempts"),
        F.expr("count(DISTINCT transfer_id) AS n_transfers"),
        F.expr("count_if(status = 'done') AS n_done"),
        F.expr("count_if(status = 'missing') AS n_missing"),
        F.expr(
            "count_if(status IS NULL OR status NOT IN ('done', 'missing')) AS n_failed"
        ),
        F.expr("coalesce(sum(IF(status = 'done', bytes, 0)), 0) AS bytes_done"),
        F.expr("coalesce(sum(IF(status = 'done', 0, bytes)), 0) AS bytes_wasted"),
    )
    keys = totals.columns[:3]
    measures = totals.columns[3:]
    return totals.join(endpoints, "endpoint_id", "left").select(
        *keys, "scheme", *measures
    )
