"""Reports and models built from the listing history and the transfer log."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.functions.times import timestamp_ntz_literal
from filedrop.jobs import attempts, durations, listing_history
from filedrop.jobs.catalog import merge_listings, read_catalog
from filedrop.jobs.error_causes import rank_error_causes
from filedrop.jobs.failure_model import (
    label_attempts,
    train_failure_model,
    with_failure_risk,
)
from filedrop.jobs.reports import daily_transfer_volumes, publish_report
from filedrop.plans.sandbox import new_output_path
from filedrop.scratch import materialize, new_folder
from filedrop.sources.tables import read_table
from filedrop.state import VersionedTable

FIRST_DAY = date(2025, 2, 15)
LAST_DAY = date(2025, 3, 14)
FIRST_CATALOG_LOAD = datetime(2025, 3, 1)

# Models are trained on data before this cutoff and score data at or after it.
TRAINING_CUTOFF = datetime(2025, 3, 8)


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "remote_listings")


def _read_transfer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transfer_log")


def check_feed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each inbound feed's daily file as on time, late, missing or unknown."""
    feeds = read_table(spark, data_dir, "feeds")
    return listing_history.classify_arrivals(
        feeds, _read_listings(spark, data_dir), FIRST_DAY, LAST_DAY
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive scans of each remote directory to find added, changed and removed files."""
    return listing_history.diff_consecutive_scans(_read_listings(spark, data_dir))


def merge_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the file catalog from February's listings, then merge later ones twice to exercise idempotency."""
    listings = _read_listings(spark, data_dir)
    catalog = VersionedTable(spark)
    is_initial_load = F.col("listed_at") < timestamp_ntz_literal(FIRST_CATALOG_LOAD)
    for batch_filter in (is_initial_load, ~is_initial_load, ~is_initial_load):
        merge_listings(listings.where(batch_filter), catalog)
    return read_catalog(catalog)


def find_settled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify inbound files by stability and write a download manifest for those that stopped changing."""
    feeds = read_table(spark, data_dir, "feeds")
    file_states = materialize(
        listing_history.classify_file_states(feeds, _read_listings(spark, data_dir))
    )
    listing_history.download_manifest(file_states, feeds).write.parquet(
        new_folder(spark, "download-manifest")
    )
    return file_states


def flag_unusual_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's baseline file size and flag outliers among the last week's files."""
    return listing_history.detect_size_outliers(
        _read_listings(spark, data_dir), TRAINING_CUTOFF
    )


def approx_distinct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct files listed on each endpoint, per week and overall."""
    return listing_history.estimate_distinct_files_by_week(
        _read_listings(spark, data_dir)
    )


def transfer_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily transfer volumes and failure counts per endpoint to ``transfers.csv``."""
    report = daily_transfer_volumes(
        _read_transfer_log(spark, data_dir), read_table(spark, data_dir, "endpoints")
    )
    return publish_report(report, new_output_path(spark, "transfers.csv"))


def build_retry_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that never succeeded and write a manifest of the retryable ones."""
    unfinished = materialize(
        attempts.find_unfinished_transfers(_read_transfer_log(spark, data_dir))
    )
    attempts.retry_manifest(unfinished).write.parquet(
        new_folder(spark, "retry-manifest")
    )
    return unfinished


def peak_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's daily peak of concurrent transfers and check it against the connection limit."""
    return attempts.daily_peak_load(
        _read_transfer_log(spark, data_dir), read_table(spark, data_dir, "endpoints")
    )


def find_endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive failed attempts on each endpoint, with their recovery times."""
    return attempts.detect_outages(_read_transfer_log(spark, data_dir))


def find_staging_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past transfers that overlapped in time with another transfer of the same file name."""
    return attempts.staging_collisions(_read_transfer_log(spark, data_dir))


def trace_file_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each downloaded file through subsequent moves to its final path."""
    return attempts.trace_download_lineage(_read_transfer_log(spark, data_dir))


def approx_transfer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail transfer durations per endpoint and direction."""
    return durations.duration_quantiles(_read_transfer_log(spark, data_dir))


def fit_transfer_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per endpoint to estimate fixed overhead and seconds per gigabyte."""
    return durations.fit_duration_model(_read_transfer_log(spark, data_dir))


def predict_transfer_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure model on the first three weeks, save it, and score the last week."""
    labeled = label_attempts(_read_transfer_log(spark, data_dir))
    is_training = F.col("started_at") < timestamp_ntz_literal(TRAINING_CUTOFF)
    model = train_failure_model(labeled.where(is_training))
    model.save(new_folder(spark, "failure-model"))
    return with_failure_risk(labeled.where(~is_training), model).select(
        "attempt_id", "failed", "p_fail"
    )


def group_transfer_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error messages by cause and rank the causes per endpoint."""
    return rank_error_causes(_read_transfer_log(spark, data_dir))
