"""Upload files to recipients' flat inbox directories from a stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.functions.paths import base_name, clean_path
from filedrop.operators.copying import run_copies
from filedrop.operators.listing import FILE, with_path_type
from filedrop.operators.receipts import FAILED, MISSING, check
from filedrop.state import Journal, VersionedTable
from filedrop.streaming.job import StreamJob
from filedrop.trees import STORE, Trees, endpoint_tree

_CANDIDATES_TABLE = "contests"

# Valid requests are grouped by endpoint and file name. Each invalid request gets its own group, keyed by its ID.
_CANDIDATE_GROUP_KEYS = ["dest_tree", "name", "problem", "unusable_id"]


def deliver_to_inboxes(
    requests: DataFrame, trees: Trees, tables: VersionedTable
) -> StreamJob:
    """Upload each put request's source under the base name of its ``dest``, keeping the latest request per name.

    The state store holds the latest request for each name, so batch cost does not grow over time.
    That request is uploaded only if it arrived in the current batch, so a late request never overwrites
    a newer file. A failed upload stops the job and is retried when the job resumes.
    """
    put_requests = _validate_puts(
        requests.where("op = 'put'").dropDuplicates(["request_id"]), trees
    )
    latest_requests = (
        put_requests.withColumn("arrived_at", F.current_timestamp())
        .groupBy(*_CANDIDATE_GROUP_KEYS)
        .agg(
            F.expr(
                "max(struct(requested_at, request_id, src, dest, arrived_at)) AS winner"
            ),
            F.expr("count(*) AS n_requests"),
            F.expr("max(arrived_at) AS last_arrival"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with tables.change(batch_id) as version:
            upserted_df = version.upsert(
                _CANDIDATES_TABLE, batch_df, _CANDIDATE_GROUP_KEYS
            )
            copy_plan = upserted_df.where(
                "problem IS NULL AND winner.arrived_at = last_arrival"
            ).selectExpr(
                f"'{STORE}' AS src_tree",
                "rtrim('/', winner.src) AS src",
                "dest_tree",
                "name AS dest",
            )
            check(
                run_copies(
                    copy_plan, trees, Journal(batch_df.sparkSession), ["dest_tree"]
                ),
                "raise",
                MISSING,
                FAILED,
            )

    return StreamJob(latest_requests, process_batch, output_mode="update")


def _validate_puts(put_requests: DataFrame, trees: Trees) -> DataFrame:
    resolved_df = put_requests.withColumns(
        {
            "dest_tree": endpoint_tree("dest_endpoint_id"),
            "name": base_name(clean_path("dest")),
        }
    )
    validation_error = (
        F.when(~trees.knows("dest_tree"), "unknown endpoint")
        .when(F.col("name").isNull(), "ill-formed target")
        .when(~F.col("kind").eqNullSafe(FILE), "the source is not a file")
    )
    validated_df = with_path_type(resolved_df, trees, path="src").withColumn(
        "problem", validation_error
    )
    return validated_df.withColumn(
        "unusable_id", F.expr("IF(problem IS NULL, NULL, request_id)")
    )


def read_inbox_winners(tables: VersionedTable) -> DataFrame:
    """Return the latest ``request_id`` and the request count (``n_requests``) per ``dest_tree`` and ``name``."""
    return (
        tables.read(_CANDIDATES_TABLE)
        .where("problem IS NULL")
        .select("dest_tree", "name", "winner.request_id", "n_requests")
    )


def read_quarantined_requests(tables: VersionedTable) -> DataFrame:
    """Return the put requests that failed validation, with the reason in ``problem``."""
    return (
        tables.read(_CANDIDATES_TABLE)
        .where("problem IS NOT NULL")
        .select("winner.*", "dest_tree", "problem")
    )
