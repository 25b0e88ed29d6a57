"""Reply to each inbound file with a file of profile lookup results for its members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.functions.dialects import VERBATIM_TEXT_OPTIONS
from filedrop.jobs.feeds import (
    INBOUND,
    resolve_feed_settings,
    feed_file_path,
    list_inbound_data_files,
)
from filedrop.jobs.ingest import download_files, parse_files, quarantine_unreadable
from filedrop.operators.copying import remove_copied_sources, run_copies
from filedrop.operators.export_many import export_files
from filedrop.operators.skew import skew_join
from filedrop.scratch import materialize_as_parquet
from filedrop.session import parse_schema
from filedrop.state import Journal
from filedrop.trees import Trees

REPLY_SCHEMA = (
    "line_no BIGINT, verdict STRING, member_code STRING, segment STRING, points INT"
)

_OUTBOX_DIR = "outbox"


def upload_replies(
    feeds: DataFrame,
    profiles: DataFrame,
    trees: Trees,
    folder: str,
    journal: Journal | None = None,
) -> DataFrame:
    """Upload a reply to ``<folder>/<feed_id>/<name>`` for each data file with records, and return a receipt per reply.

    A reply has the same name, and therefore format, as its input file, with one record per input
    record in the same order. Unreadable files get no reply and are copied to ``unreadable`` in the journal.
    Replies are staged in an outbox in the journal and deleted from it once their upload is confirmed.
    """
    journal = journal or Journal(feeds.sparkSession)
    trees = trees.with_tree(_OUTBOX_DIR, journal.tree.new_working_tree(_OUTBOX_DIR))

    def export_replies() -> DataFrame:
        downloaded = download_files(
            list_inbound_data_files(feeds, trees), trees, journal.section("downloads")
        )
        parsed = parse_files(downloaded, trees)
        quarantine_unreadable(downloaded, parsed, trees, journal)
        file_cols = [
            F.lit(_OUTBOX_DIR).alias("tree"),
            feed_file_path().alias("path"),
            F.lit(True).alias("header"),
        ]
        # Build the record structs and paths after the sort, so that it shuffles only narrow, flat rows.
        verdicts = materialize_as_parquet(
            _compute_line_verdicts(parsed, profiles)
        ).orderBy("feed_id", "name", "line_no")
        reply_rows = verdicts.select(
            "feed_id",
            "name",
            F.struct(*parse_schema(REPLY_SCHEMA).names).alias("record"),
            *file_cols,
        )
        exported = export_files(
            reply_rows, trees, ordered=True, **VERBATIM_TEXT_OPTIONS
        )
        return exported.join(
            resolve_feed_settings(feeds, INBOUND).select("feed_id", "remote_tree"),
            "feed_id",
        ).select(
            "feed_id",
            "name",
            F.col("tree").alias("src_tree"),
            F.col("path").alias("src"),
            F.col("remote_tree").alias("dest_tree"),
            F.concat(F.lit(f"{folder}/"), "path").alias("dest"),
        )

    # Each run has its own outbox, so a resumed run exports again but uploads only the unconfirmed replies.
    upload_journal = journal.section("uploads")
    receipts = journal.once(
        "receipts",
        lambda: run_copies(export_replies(), trees, upload_journal, ["dest_tree"]),
    )
    remove_copied_sources(receipts, trees, journal)
    return receipts


def _compute_line_verdicts(parsed: DataFrame, profiles: DataFrame) -> DataFrame:
    profile_lookup = profiles.selectExpr(
        "member_code", "'known' AS verdict", "nullif(segment, '') AS segment", "points"
    )
    valid_lines = parsed.where("status = 'good'").select(
        "feed_id", "name", "line_no", "member_code"
    )
    invalid_lines = parsed.where("status = 'bad'").selectExpr(
        "feed_id", "name", "line_no", "'bad' AS verdict"
    )
    enriched_lines = skew_join(
        valid_lines, profile_lookup, ["member_code"], "left"
    ).fillna({"verdict": "unknown"})
    return enriched_lines.unionByName(invalid_lines, allowMissingColumns=True)
