"""Load-balance a bulk transfer across an endpoint's connections (lanes) so they finish at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.operators.copying import run_copies
from filedrop.operators.running import with_running_aggregates
from filedrop.operators.skew import join_summary
from filedrop.scratch import materialize
from filedrop.state import Journal
from filedrop.trees import STORE, Trees

DEFAULT_LANES = 4
FILE_OPEN_COST_BYTES = 1024


def assign_lanes(files: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Assign a 1-based ``lane`` to each file ``(endpoint_id, path, size)`` of a known endpoint.

    An endpoint's files are ordered by path, and their cumulative cost is split into equal ranges. Each
    file goes to the lane containing its start offset, so no lane exceeds its share by more than one file.
    """
    file_costs = materialize(
        files.selectExpr(
            "endpoint_id",
            "path",
            "size",
            f"zeroifnull(size) + {FILE_OPEN_COST_BYTES} AS cost",
        )
    )
    endpoint_totals = (
        file_costs.groupBy("endpoint_id")
        .agg(F.sum("cost").alias("total"))
        .join(endpoints, "endpoint_id")
        .selectExpr(
            "endpoint_id",
            "total",
            f"greatest(coalesce(max_connections, {DEFAULT_LANES}), 1) AS lanes",
        )
    )
    cumulative_costs = with_running_aggregates(
        file_costs, ["endpoint_id"], ["path"], cost_so_far=(F.sum, F.col("cost"))
    )
    lane_expr = (
        "int(CAST(cost_so_far - cost AS DECIMAL(20)) * lanes DIV total) + 1 AS lane"
    )
    return join_summary(cumulative_costs, endpoint_totals, ["endpoint_id"]).selectExpr(
        "endpoint_id", "path", "size AS bytes", lane_expr
    )


def back_up_files(
    entries: DataFrame,
    endpoints: DataFrame,
    trees: Trees,
    journal: Journal | None = None,
) -> DataFrame:
    """Copy the listed endpoint files to ``<endpoint_id>/<path>`` in the store, partitioned by lane.

    Partitioning by file name could cause skew by assigning several of the largest files to one connection.
    """
    journal = journal or Journal(entries.sparkSession)
    lane_assignments = journal.once(
        "plan", lambda: assign_lanes(entries.where("NOT is_dir"), endpoints)
    )
    copy_plan = lane_assignments.selectExpr(
        "*",
        "string(endpoint_id) AS src_tree",
        "path AS src",
        f"'{STORE}' AS dest_tree",
        "concat(endpoint_id, '/', path) AS dest",
    )
    return run_copies(copy_plan, trees, journal, ["src_tree"])
