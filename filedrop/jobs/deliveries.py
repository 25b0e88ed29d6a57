"""Upload files from the outbound feed directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filedrop.functions.names import file_format
from filedrop.functions.paths import MAX_NAME_BYTES
from filedrop.jobs.feeds import (
    OUTBOUND,
    plan_copies_by_feed,
    resolve_feed_settings,
    local_entries,
)
from filedrop.operators.contents import with_checksum
from filedrop.operators.copying import remove_copied_sources, run_copies
from filedrop.operators.receipts import DONE, OUTCOME_SCHEMA, failure_outcome
from filedrop.operators.removal import require_working_trees
from filedrop.operators.tasks import ConnectionCache, repartition_by_lane, map_files
from filedrop.state import Journal
from filedrop.trees import Trees

CONTROL_SUFFIX = ".md5"


def plan_outbox_uploads(
    feeds: DataFrame, trees: Trees, journal: Journal, file_filter: Column | None = None
) -> DataFrame:
    """Plan uploads to ``<feed_id>/<name>`` on each feed's endpoint, and journal the plan before any transfer."""

    def build_plan() -> DataFrame:
        files = local_entries(
            resolve_feed_settings(feeds, OUTBOUND), trees, "remote_tree"
        ).where("NOT is_dir")
        return plan_copies_by_feed(
            files if file_filter is None else files.where(file_filter),
            F.col("remote_tree"),
        )

    return journal.once("plan", build_plan)


def empty_outboxes(
    feeds: DataFrame, trees: Trees, journal: Journal, *, hold: Column | None = None
) -> DataFrame:
    """Upload every file in the outbound feed directories, delete the sources and return the persisted receipts.

    A rerun with the same journal sends only unconfirmed files. Sources are deleted last, and only
    once all their uploads are confirmed, so an interrupted run cannot lose or orphan files.
    """
    plan = plan_outbox_uploads(feeds, trees, journal)
    require_working_trees(plan, trees, "src_tree")
    receipts = run_copies(plan, trees, journal, ["dest_tree"], hold)
    remove_copied_sources(receipts, trees, journal)
    return receipts


def upload_with_control_files(
    feeds: DataFrame, trees: Trees, journal: Journal | None = None
) -> DataFrame:
    """Upload each export, followed by a ``<name>.md5`` control file that signals completion to the recipient.

    Control files use the ``md5sum`` format and hold the source's checksum, so the recipient can also
    detect corruption in transit. A receipt is marked done only if both files arrived. Sources are kept.
    """
    journal = journal or Journal(feeds.sparkSession)
    control_name_fits = F.octet_length("name") <= MAX_NAME_BYTES - len(CONTROL_SUFFIX)
    plan = plan_outbox_uploads(
        feeds, trees, journal, file_format("name").isNotNull() & control_name_fits
    )
    uploads = run_copies(plan, trees, journal, ["dest_tree"])
    checksummed = repartition_by_lane(
        with_checksum(uploads, trees, "md5", tree="src_tree", path="src"),
        trees,
        on=["dest_tree"],
    )
    input_columns = ["dest_tree", "dest", "name", "md5", "status", "bytes", "error"]
    return journal.once(
        "control-files",
        lambda: map_files(
            checksummed, trees, _write_control_file, input_columns, OUTCOME_SCHEMA
        ),
    )


def _write_control_file(
    connections: ConnectionCache,
    tree: str,
    dest: str,
    name: str,
    md5: str,
    status,
    size,
    error,
):
    if status != DONE:
        return status, None, error
    try:
        if md5 is None:
            raise FileNotFoundError("the source vanished before its checksum was taken")
        with connections[tree].publish(dest + CONTROL_SUFFIX) as out:
            out.write(f"{md5}  {name}\n".encode())
    except OSError as exc:
        return failure_outcome(exc)
    return DONE, size, None
