"""Multi-file exports split by feed, day, run or row count, with per-file totals."""

from __future__ import annotations

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.functions.dialects import VERBATIM_TEXT_OPTIONS
from filedrop.functions.times import timestamp_ntz_literal
from filedrop.jobs.feed_exports import (
    export_and_upload,
    export_feeds,
    export_to_buckets,
)
from filedrop.jobs.table_exports import (
    export_in_numbered_files,
    export_increment,
    compute_json_export_sizes,
    refresh_daily_files,
)
from filedrop.operators.contents import with_detected_codec
from filedrop.operators.listing import walk_tree
from filedrop.plans.exports import AMOUNT_COLUMNS, aggregate_amounts
from filedrop.plans.sandbox import SNAPSHOT_TIME, sandbox
from filedrop.scratch import materialize
from filedrop.session import create_literal_df
from filedrop.sources.exported import read_exports
from filedrop.sources.tables import read_table
from filedrop.state import VersionedTable
from filedrop.trees import STORE

FEED_COLUMNS = ("row_id", "member_code", "amount")
ROWS_PER_FILE = 1000
WEEKLY_RUNS = (datetime(2025, 2, 22), datetime(2025, 3, 1), datetime(2025, 3, 8))


def _filter_loaded_before(rows: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows loaded before ``cutoff``, simulating a snapshot of the table at that time."""
    return rows.where(F.col("loaded_at") < timestamp_ntz_literal(cutoff))


def export_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each outbound feed in its configured format and codec, rejecting invalid configurations."""
    feeds, rows = (
        read_table(spark, data_dir, name) for name in ("feeds", "outbound_rows")
    )
    trees = sandbox(spark, data_dir)
    receipts = materialize(
        with_detected_codec(
            export_feeds(feeds, rows, FEED_COLUMNS, SNAPSHOT_TIME.date(), trees), trees
        )
    )
    records = read_exports(
        receipts.where("status = 'done'"),
        trees,
        rows.select(*FEED_COLUMNS).schema,
        ["feed_id"],
        **VERBATIM_TEXT_OPTIONS,
    )
    totals = receipts.drop("n_rows").join(
        aggregate_amounts(records, "feed_id"), "feed_id", "left"
    )
    n_rows_expr = "IF(status = 'done', zeroifnull(n_rows), NULL) AS n_rows"
    return totals.selectExpr(
        "feed_id", "name", "status", "format", "codec", n_rows_expr, "amount_sum"
    )


def export_to_object_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each object store feed directly to the recipient's bucket as a single Parquet object."""
    endpoints, feeds, rows = (
        read_table(spark, data_dir, name)
        for name in ("endpoints", "feeds", "outbound_rows")
    )
    trees = sandbox(spark, data_dir, "endpoints")
    receipts = materialize(export_to_buckets(endpoints, feeds, rows, trees))
    records = read_exports(
        receipts, trees, rows.select("amount", "event_time").schema, ["feed_id"]
    )
    totals = records.groupBy("feed_id").agg(
        F.count("*").alias("n_rows"),
        F.sum("amount").alias("amount_sum"),
        F.max("event_time").alias("last_event_time"),
    )
    return (
        receipts.select("feed_id", "uri")
        .join(totals, "feed_id", "left")
        .fillna({"n_rows": 0})
    )


def export_and_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and upload each SFTP feed's daily files, then compute totals from the remote copies."""
    endpoints, feeds, rows = (
        read_table(spark, data_dir, name)
        for name in ("endpoints", "feeds", "outbound_rows")
    )
    trees = sandbox(spark, data_dir, "endpoints")
    receipts = export_and_upload(endpoints, feeds, rows, FEED_COLUMNS, trees)
    files = receipts.selectExpr(
        "feed_id", "dest AS path", "status", "dest_tree AS tree", "bytes"
    )
    records = read_exports(
        files.where("status = 'done'"),
        trees,
        rows.select(*FEED_COLUMNS).schema,
        ["feed_id", "path"],
    )
    return files.drop("tree", "bytes").join(
        aggregate_amounts(records, "feed_id", "path"), ["feed_id", "path"], "left"
    )


def export_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the outbound rows, sorted by ``row_id``, into numbered files of up to ``ROWS_PER_FILE`` rows."""
    rows = read_table(spark, data_dir, "outbound_rows").select(*AMOUNT_COLUMNS)
    trees = sandbox(spark, data_dir)
    receipts = export_in_numbered_files(
        rows, trees, "rows_%06d.csv.gz", ROWS_PER_FILE, ["row_id"]
    )
    records = read_exports(receipts, trees, rows.schema, ["path"], numbered=True)
    return records.groupBy(F.col("path").alias("file_name")).agg(
        F.count("*").alias("n_rows"),
        F.min_by("row_id", "record_no").alias("first_row_id"),
        F.max_by("row_id", "record_no").alias("last_row_id"),
        F.sum("amount").alias("amount_sum"),
    )


def export_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental export on three weekly snapshots, then twice on the full table.

    ``n_late`` counts late-arriving rows in each run's file: those whose ``event_time`` precedes
    the previous weekly run.
    """
    rows = read_table(spark, data_dir, "outbound_rows")
    trees = sandbox(spark, data_dir)
    checkpoint = VersionedTable(spark)
    columns = [*AMOUNT_COLUMNS, "event_time"]
    snapshots = [
        *(_filter_loaded_before(rows, cutoff) for cutoff in WEEKLY_RUNS),
        rows,
        rows,
    ]
    run_metadata = []
    path_template = trees[STORE].locate("delta_{run_no}.json.gz")
    for run_no, (snapshot, previous_run) in enumerate(
        zip(snapshots, [None, *WEEKLY_RUNS, None]), 1
    ):
        path = export_increment(snapshot, columns, path_template, checkpoint)
        run_metadata.append((run_no, posixpath.basename(path), previous_run))
    runs = create_literal_df(
        spark, run_metadata, "run_no INT, name STRING, previous_run TIMESTAMP_NTZ"
    )
    files = materialize(walk_tree(spark, trees).join(runs, "name"))
    records = read_exports(
        files, trees, rows.select(*columns).schema, ["run_no", "previous_run"]
    )
    totals = records.groupBy("run_no").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(event_time < previous_run) AS n_late"),
        F.expr("sum(amount) AS amount_sum"),
    )
    return (
        runs.select("run_no")
        .join(totals, "run_no", "left")
        .fillna({"n_rows": 0, "n_late": 0})
    )


def reexport_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily files, refresh them with the last week's loads, and report which were rewritten."""
    rows = read_table(spark, data_dir, "outbound_rows")
    trees = sandbox(spark, data_dir)
    checkpoint = VersionedTable(spark)
    schema = rows.select(*AMOUNT_COLUMNS).schema
    job_args = (AMOUNT_COLUMNS, trees, "rows_{date}.csv.gz", checkpoint)
    initial_files = refresh_daily_files(
        _filter_loaded_before(rows, WEEKLY_RUNS[-1]), *job_args
    )
    refreshed_files = refresh_daily_files(rows, *job_args)
    totals = aggregate_amounts(
        read_exports(walk_tree(spark, trees), trees, schema, ["path"], header=True),
        "path",
    )
    state_expr = "CASE WHEN rewritten IS NULL THEN 'kept' WHEN n_before IS NULL THEN 'new' ELSE 'replaced' END AS state"
    return (
        totals.join(
            initial_files.selectExpr("path", "n_rows AS n_before"), "path", "left"
        )
        .join(refreshed_files.selectExpr("path", "true AS rewritten"), "path", "left")
        .selectExpr(
            "path AS file_name",
            state_expr,
            "zeroifnull(n_before) AS n_before",
            "n_rows",
            "amount_sum",
        )
    )


def estimate_export_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the JSON Lines size of each feed's row IDs and text columns without writing any files."""
    rows = read_table(spark, data_dir, "outbound_rows")
    return compute_json_export_sizes(
        rows, ["feed_id"], ["row_id", "member_code", "segment", "note"]
    )
