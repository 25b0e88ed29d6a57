"""Download inbound data files to ``<feed_id>/<name>`` in the landing tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.functions.times import epoch_micros
from filedrop.jobs.feeds import plan_copies_by_feed, list_inbound_data_files
from filedrop.operators.copying import remove_copied_sources, run_copies
from filedrop.operators.removal import require_working_trees
from filedrop.state import Journal, VersionedTable
from filedrop.trees import Trees

LANDING = "landing"

_DOWNLOADS_TABLE = "downloads"


def collect_files(
    feeds: DataFrame, trees: Trees, journal: Journal | None = None
) -> DataFrame:
    """Download every data file, then delete each source whose copies are all confirmed.

    The plan is journaled first, so a rerun with the same journal neither loses nor duplicates files.
    """
    journal = journal or Journal(feeds.sparkSession)
    plan = journal.once(
        "plan",
        lambda: plan_copies_by_feed(
            list_inbound_data_files(feeds, trees), F.lit(LANDING)
        ),
    )
    require_working_trees(plan, trees, "src_tree")
    receipts = run_copies(plan, trees, journal, ["src_tree"])
    remove_copied_sources(receipts, trees, journal)
    return receipts


def fetch_new_or_changed_files(
    feeds: DataFrame, transfer_log: DataFrame, trees: Trees, history: VersionedTable
) -> DataFrame:
    """Download new or changed data files, setting each receipt's ``reason`` to ``new`` or ``changed``.

    A file is skipped without being read if a download of the same size started at or after its last modification.
    Previous downloads come from the transfer log and from ``history``, to which this run appends its own.
    """
    with history.change() as version:
        previous_downloads = transfer_log.where(
            "op = 'get' AND status = 'done'"
        ).select(
            F.expr("string(endpoint_id) AS tree"),
            F.col("src").alias("path"),
            F.col("bytes").alias("size"),
            F.floor(epoch_micros("started_at").cast("decimal(20)") / 1_000_000)
            .cast("long")
            .alias("as_of"),
        )
        if _DOWNLOADS_TABLE in version:
            previous_downloads = previous_downloads.unionByName(
                version.read(_DOWNLOADS_TABLE)
            )
        latest_downloads = previous_downloads.groupBy("tree", "path", "size").agg(
            F.max("as_of").alias("as_of")
        )
        downloaded_paths = previous_downloads.select(
            "tree", "path", F.lit("changed").alias("reason")
        ).distinct()
        files_to_download = (
            list_inbound_data_files(feeds, trees)
            .join(latest_downloads, ["tree", "path", "size"], "left")
            .where("(as_of >= modified_time) IS NOT TRUE")
            .join(downloaded_paths, ["tree", "path"], "left")
            .fillna({"reason": "new"})
        )
        plan = plan_copies_by_feed(
            files_to_download, F.lit(LANDING), "reason", "modified_time"
        )
        receipts = run_copies(plan, trees, Journal(feeds.sparkSession), ["src_tree"])
        new_downloads = receipts.where("status = 'done'").select(
            "src_tree", "src", "bytes", "modified_time"
        )
        version.append(
            _DOWNLOADS_TABLE, new_downloads.toDF(*previous_downloads.columns)
        )
    return receipts
