"""Analyze the listing history of polled remote folders.

A scan is one poll of one feed's folder: a distinct pair of ``feed_id`` and ``listed_at``. Window
functions here run over scans only; entries can be heavily skewed by feed, so they are grouped by name.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filedrop.functions.names import DATE_PLACEHOLDER, render_dated_name, file_format
from filedrop.functions.paths import strip_trailing_slashes
from filedrop.functions.times import SECONDS_PER_DAY, timestamp_ntz_literal
from filedrop.jobs.feeds import INBOUND, resolve_feed_settings
from filedrop.operators.medians import compute_median_bounds
from filedrop.operators.skew import skew_join, join_summary
from filedrop.scratch import materialize, materialize_as_parquet

SCAN_KEY = ["feed_id", "listed_at"]

END_OF_DAY_MINUTE = 1440

# A size is an outlier if its distance from the median exceeds both thresholds, given enough earlier samples.
MIN_SIZE_SAMPLES = 5
OUTLIER_DEVIATIONS = 5
OUTLIER_MEDIAN_FRACTION = 0.25


def classify_arrivals(
    feeds: DataFrame, listings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Classify the expected daily files of dated inbound feeds as on_time, late, missing or unknown."""
    start = F.greatest("starts_on", F.lit(first_day))
    end = F.lit(last_day)
    expected_files = (
        resolve_feed_settings(feeds, INBOUND)
        .where(F.col("file_name").contains(DATE_PLACEHOLDER) & (start <= end))
        .withColumn("due_day", F.explode(F.sequence(start, end)))
        .withColumn("name", render_dated_name("file_name", "due_day"))
    )
    arrivals = (
        listings.where("NOT is_dir")
        .groupBy("feed_id", "name")
        .agg(
            F.min("modified_time").alias("arrived_time"), F.lit(True).alias("was_seen")
        )
    )
    deadline = f"unix_date(due_day) * {SECONDS_PER_DAY}L + coalesce(due_minute, {END_OF_DAY_MINUTE}) * 60L"
    verdict_expr = """CASE WHEN was_seen IS NULL THEN 'missing' WHEN arrived_time IS NULL THEN 'unknown'
                      WHEN delay > 0 THEN 'late' ELSE 'on_time' END AS verdict"""
    return (
        expected_files.join(arrivals, ["feed_id", "name"], "left")
        .withColumn("delay", F.expr(f"arrived_time - ({deadline})"))
        .selectExpr(
            "feed_id",
            "due_day",
            "name",
            "arrived_time",
            verdict_expr,
            "IF(delay > 0, delay, NULL) AS seconds_late",
        )
    )


def _side_by_side(entries: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
    """Pivot entries on ``is_new`` into one row per key, with the new and old presence, size and time."""
    agg_exprs = {
        "in_new": "any(is_new)",
        "in_old": "any(NOT is_new)",
        "new_size": "max(size) FILTER (WHERE is_new)",
        "old_size": "max(size) FILTER (WHERE NOT is_new)",
        "new_time": "max(modified_time) FILTER (WHERE is_new)",
        "old_time": "max(modified_time) FILTER (WHERE NOT is_new)",
        **extra_aggs,
    }
    return entries.groupBy(*keys).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
    )


def diff_consecutive_scans(listings: DataFrame) -> DataFrame:
    """Return the files added, changed or removed in each scan since the feed's previous scan.

    Each entry is emitted twice: as the new side of its own scan and as the old side of the next.
    A size or time that the server did not report is not treated as a change.
    """
    scan_window = Window.partitionBy("feed_id").orderBy("listed_at")
    adjacent_scan_cols = {
        "before": F.lag("listed_at").over(scan_window),
        "after": F.lead("listed_at").over(scan_window),
    }
    scans = listings.select(*SCAN_KEY).distinct().withColumns(adjacent_scan_cols)
    stack_expr = "stack(2, before, listed_at, true, listed_at, after, false) AS (previous_at, listed_at, is_new)"
    entries = join_summary(listings.where("NOT is_dir"), scans, SCAN_KEY).selectExpr(
        "feed_id", "name", "size", "modified_time", stack_expr
    )
    change_type_expr = """CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
                   WHEN new_size != old_size OR new_time != old_time THEN 'changed' END AS kind"""
    keys = [*SCAN_KEY, "name", "previous_at"]
    compared = _side_by_side(entries.dropna(subset=["previous_at", "listed_at"]), *keys)
    return compared.selectExpr(*keys, change_type_expr, "old_size", "new_size").where(
        "kind IS NOT NULL"
    )


def classify_file_states(feeds: DataFrame, listings: DataFrame) -> DataFrame:
    """Classify each file in an inbound feed's latest scan as new, unknown, changing or settled.

    A file is settled once two consecutive scans report the same size and modification time.
    """
    scans = (
        listings.select(*SCAN_KEY)
        .distinct()
        .join(resolve_feed_settings(feeds, INBOUND), "feed_id", "semi")
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("feed_id").orderBy(F.desc("listed_at"))
    )
    last_two_scans = (
        scans.withColumn("age", recency_rank)
        .where("age <= 2")
        .selectExpr(*SCAN_KEY, "age = 1 AS is_new")
    )
    entries = join_summary(listings.where("NOT is_dir"), last_two_scans, SCAN_KEY)
    state_expr = """CASE WHEN NOT in_old THEN 'new'
                    WHEN new_size IS NULL OR old_size IS NULL OR new_time IS NULL OR old_time IS NULL THEN 'unknown'
                    WHEN new_size = old_size AND new_time = old_time THEN 'settled'
                    ELSE 'changing' END AS state"""
    compared = _side_by_side(
        entries, "feed_id", "name", path="max(path) FILTER (WHERE is_new)"
    )
    return compared.where("in_new").selectExpr(
        "feed_id", "name", "path", "new_size AS size", state_expr
    )


def download_manifest(states: DataFrame, feeds: DataFrame) -> DataFrame:
    """Build a manifest for copying the settled files into their feeds' local folders."""
    return (
        states.where("state = 'settled'")
        .join(resolve_feed_settings(feeds), "feed_id")
        .select(
            "feed_id",
            F.col("remote_tree").alias("src_tree"),
            F.col("path").alias("src"),
            F.concat(strip_trailing_slashes("local_dir"), F.lit("/"), "name").alias(
                "dest"
            ),
            "size",
        )
    )


def detect_size_outliers(listings: DataFrame, baseline_cutoff: datetime) -> DataFrame:
    """Classify data files first listed at or after ``baseline_cutoff`` as usual, too_small, too_large or unknown.

    A feed's baseline is the median size of its earlier files and their median absolute deviation
    (``mad``). Unlike a mean, these statistics are robust to the outliers being detected.
    """
    data_files = listings.where(
        F.expr("NOT is_dir AND size IS NOT NULL") & file_format("name").isNotNull()
    )
    baseline_listed_at = F.when(
        F.col("listed_at") < timestamp_ntz_literal(baseline_cutoff), F.col("listed_at")
    )
    files = materialize(
        data_files.groupBy("feed_id", "name").agg(
            F.max_by("size", "listed_at").alias("size"),
            F.max_by("size", baseline_listed_at).alias("known_size"),
        )
    )
    baseline_files = files.where("known_size IS NOT NULL")
    # Double the median so that it and the deviations from it stay integers when it falls between two sizes.
    medians = compute_median_bounds(baseline_files, ["feed_id"], "known_size").where(
        f"n_values >= {MIN_SIZE_SAMPLES}"
    )
    medians = materialize_as_parquet(
        medians.selectExpr("feed_id", "low + high AS twice_median")
    )
    deviations = skew_join(baseline_files, medians, ["feed_id"]).withColumn(
        "twice_distance", F.expr("abs(2 * known_size - twice_median)")
    )
    baselines = compute_median_bounds(
        deviations, ["feed_id", "twice_median"], "twice_distance"
    ).selectExpr(
        "feed_id", "twice_median / 2 AS median_size", "(low + high) / 4 AS mad"
    )
    tolerance = (
        f"greatest({OUTLIER_DEVIATIONS} * mad, {OUTLIER_MEDIAN_FRACTION} * median_size)"
    )
    verdict_expr = f"""CASE WHEN median_size IS NULL THEN 'unknown' WHEN abs(size - median_size) <= {tolerance} THEN 'usual'
                       WHEN size < median_size THEN 'too_small' ELSE 'too_large' END AS verdict"""
    new_files = join_summary(
        files.where("known_size IS NULL"), baselines, ["feed_id"], "left"
    )
    return new_files.selectExpr(
        "feed_id", "name", "size", "median_size", "mad", verdict_expr
    )


def estimate_distinct_files_by_week(
    listings: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the distinct files per endpoint and week, and over all weeks (``period`` is ``all``).

    Weekly HyperLogLog sketches are merged for the overall row, so the listings are read once and
    only sketches are shuffled. The standard error is 0.8% at the default precision.
    """
    week_start = F.trunc(F.col("listed_at").cast("date"), "week")
    weekly_sketches = (
        listings.where("NOT is_dir")
        .groupBy("endpoint_id", week_start.alias("monday"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("path"), precision_bits).alias("sketch"),
        )
    )
    period_sketches = weekly_sketches.withColumn(
        "period", F.expr("explode(array(string(monday), 'all'))")
    )
    return period_sketches.groupBy("endpoint_id", "period").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_files"),
    )
