"""Export the rows of every outbound feed to its configured file, bucket or server."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.functions.dialects import VERBATIM_TEXT_OPTIONS
from filedrop.functions.names import render_dated_name, default_codec, file_format
from filedrop.functions.paths import clean_path, strip_trailing_slashes
from filedrop.jobs.feeds import OUTBOUND, resolve_feed_settings, feed_file_path
from filedrop.operators.conflicts import find_conflicting_paths, flag_paths
from filedrop.operators.copying import remove_copied_sources, run_copies
from filedrop.operators.export_many import export_files, with_empty_files
from filedrop.operators.receipts import REJECTED
from filedrop.scratch import materialize
from filedrop.state import Journal
from filedrop.trees import Trees

BUCKET_SCHEMES = ("s3a", "gs")

_OUTBOX_DIR = "outbox"


def export_feeds(
    feeds: DataFrame, rows: DataFrame, columns: Sequence[str], day: date, trees: Trees
) -> DataFrame:
    """Write each outbound feed's rows to ``<feed_id>/<name>`` in the store and return one receipt per feed.

    The file name rendered for ``day`` determines the format, and the feed's ``compression`` overrides
    the codec implied by the suffix. A feed with an invalid name, codec or separator is rejected
    without affecting other feeds. A feed with no rows still produces a file.
    """
    outbound_feeds = resolve_feed_settings(feeds, OUTBOUND).withColumn(
        "name", render_dated_name("file_name", F.lit(day))
    )
    fmt = file_format("name")
    codec = F.col("compression")
    validation_error = (
        F.when(fmt.isNull(), "the name has no known format")
        .when(
            clean_path("name").isNull() | F.col("name").contains("/"), "ill-formed name"
        )
        .when(
            ~codec.isin("none", "gzip") & ((codec != "bzip2") | (fmt == "parquet")),
            "unsupported codec",
        )
        .when(
            (fmt == "csv") & F.col("sep").rlike(r'^"|[\r\n]'),
            "the separator opens a quote or breaks the line",
        )
    )
    sep = F.when(fmt == "csv", F.col("sep")).otherwise(",")
    outbound_feeds = outbound_feeds.withColumns(
        {
            "fault": validation_error,
            "codec": F.coalesce(codec, default_codec("name")),
            "sep": sep,
        }
    )
    files = materialize(
        outbound_feeds.where("fault IS NULL").select(
            "feed_id", "header", "sep", "codec", feed_file_path().alias("path")
        )
    )
    # Spark needs each separator as a literal. There are only a few distinct values, so collecting them is safe.
    separators = [row.sep for row in files.select("sep").distinct().collect()] or [","]
    records = rows.select("feed_id", F.struct(*columns).alias("record")).join(
        files, "feed_id"
    )
    receipts = export_files(
        with_empty_files(records, files),
        trees,
        separators=separators,
        on_error="report",
        **VERBATIM_TEXT_OPTIONS,
    )
    results = outbound_feeds.select("feed_id", "name", "fault").join(
        receipts, "feed_id", "left"
    )
    return (
        results.fillna({"status": REJECTED})
        .withColumn("error", F.coalesce("fault", "error"))
        .drop("fault")
    )


def export_to_buckets(
    endpoints: DataFrame, feeds: DataFrame, rows: DataFrame, trees: Trees
) -> DataFrame:
    """Publish each bucket feed's rows as ``<remote_dir>/feed_<feed_id>.parquet`` in its bucket.

    Receipts include the object's ``uri``. Feeds with a malformed ``remote_dir`` are skipped.
    """
    buckets = endpoints.where(F.col("scheme").isin(*BUCKET_SCHEMES))
    files = materialize(
        resolve_feed_settings(feeds, OUTBOUND)
        .join(buckets, "endpoint_id")
        .withColumn(
            "path",
            F.concat(
                clean_path("remote_dir"), F.format_string("/feed_%d.parquet", "feed_id")
            ),
        )
        .where("path IS NOT NULL")
        .selectExpr(
            "feed_id",
            "remote_tree AS tree",
            "path",
            "concat(scheme, '://', host, '/', path) AS uri",
        )
    )
    targets = files.drop("uri")
    records = rows.select("feed_id", F.struct(*rows.columns).alias("record")).join(
        targets, "feed_id"
    )
    return export_files(with_empty_files(records, targets), trees).join(
        files.select("feed_id", "uri"), "feed_id"
    )


def export_and_upload(
    endpoints: DataFrame,
    feeds: DataFrame,
    rows: DataFrame,
    columns: Sequence[str],
    trees: Trees,
    journal: Journal | None = None,
) -> DataFrame:
    """Upload one file per SFTP feed and ``loaded_at`` date, and return one receipt per feed and ``dest``.

    The whole cluster first stages the files in an outbox inside the journal. They are then uploaded
    within each server's connection limit, and each staged file is deleted once its upload is confirmed.
    A target is rejected if its path is malformed, has no known format, or equals or is an ancestor of
    another target on the same endpoint.
    """
    journal = journal or Journal(rows.sparkSession)
    sftp_feeds = resolve_feed_settings(feeds, OUTBOUND).join(
        endpoints.where("scheme = 'sftp'"), "endpoint_id", "semi"
    )
    records = rows.select(
        "feed_id",
        F.col("loaded_at").cast("date").alias("day"),
        F.struct(*columns).alias("record"),
    )
    targets = journal.once(
        "targets",
        lambda: _build_daily_targets(
            sftp_feeds, records.groupBy("feed_id", "day").count()
        ),
    )
    valid_targets = targets.where("status IS NULL").withColumnsRenamed(
        {"src_tree": "tree", "src": "path"}
    )
    trees = trees.with_tree(_OUTBOX_DIR, journal.tree.new_working_tree(_OUTBOX_DIR))
    if not journal.has_finished("receipts"):
        routed_records = records.join(valid_targets, ["feed_id", "day"]).select(
            "tree", "path", "record"
        )
        # Backward compatibility: targets journaled by an earlier release have no row counts.
        export_files(
            routed_records,
            trees,
            row_counts=valid_targets if "n_rows" in valid_targets.columns else None,
        )
    receipts = run_copies(
        targets.drop("day", "n_rows").distinct(), trees, journal, ["dest_tree"]
    )
    remove_copied_sources(receipts, trees, journal)
    return receipts


def _build_daily_targets(feeds: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Return the remote path, staging path and row count per feed and day, with a status if rejected."""
    dest = F.concat(
        strip_trailing_slashes("remote_dir"),
        F.lit("/"),
        render_dated_name("file_name", "day"),
    )
    targets = daily_counts.join(feeds, "feed_id").select(
        "feed_id",
        "day",
        F.col("count").alias("n_rows"),
        F.col("remote_tree").alias("dest_tree"),
        dest.alias("dest"),
    )
    targets = materialize(targets.withColumn("place", clean_path("dest")))
    dest_key = ("dest_tree", "place")
    files = targets.drop("day", "n_rows").distinct()
    targets = flag_paths(
        targets, find_conflicting_paths(files, [dest_key]), dest_key, "contested"
    )
    validation_error = (
        F.when(F.col("place").isNull(), "ill-formed path")
        .when(file_format("dest").isNull(), "the name has no known format")
        .when(F.col("contested"), "the target conflicts with another")
    )
    suffix = F.regexp_extract("dest", r"\.[a-z]+(?:\.gz)?\z", 0)
    return targets.select(
        "feed_id",
        "day",
        "n_rows",
        F.lit(_OUTBOX_DIR).alias("src_tree"),
        F.concat("feed_id", F.lit("/"), F.sha2("dest", 256), suffix).alias("src"),
        "dest_tree",
        "dest",
        F.when(validation_error.isNotNull(), REJECTED).alias("status"),
        validation_error.alias("error"),
    )
