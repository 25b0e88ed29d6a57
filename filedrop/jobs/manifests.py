"""Validate a manifest of mixed transfer requests before any file is accessed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.functions.paths import clean_path
from filedrop.operators.skew import skew_join
from filedrop.scratch import materialize
from filedrop.state import VersionedTable
from filedrop.trees import STORE, Trees

ACCEPTED_TABLE = "accepted"
QUARANTINE_TABLE = "quarantine"


def with_trees(requests: DataFrame) -> DataFrame:
    """Add ``src_tree`` and ``dest_tree`` based on each request's op; null if the required endpoint ID is null."""
    return requests.selectExpr(
        "*",
        f"IF(op IN ('get', 'relay'), string(src_endpoint_id), '{STORE}') AS src_tree",
        f"IF(op IN ('put', 'relay'), string(dest_endpoint_id), '{STORE}') AS dest_tree",
    )


def with_verdicts(requests: DataFrame, trees: Trees) -> DataFrame:
    """Deduplicate the requests and add the first matching ``verdict`` to each, without accessing any file.

    bad_op, bad_path and bad_endpoint are row-level checks. dest_repeated, dest_is_source and
    source_contested (a move of a file that another request needs) are conflicts among the remaining
    requests, detected from read and write counts per tree and path. All other requests are ok.
    """
    row_error = (
        F.when(F.expr("op NOT IN ('move', 'get', 'put', 'relay')"), "bad_op")
        .when(F.expr("source IS NULL OR target IS NULL"), "bad_path")
        .when(~trees.knows("src_tree") | ~trees.knows("dest_tree"), "bad_endpoint")
    )
    normalized = with_trees(requests.distinct()).withColumns(
        {"source": clean_path("src"), "target": clean_path("dest")}
    )
    checked = normalized.withColumn("fault", row_error)
    access_counts = (
        checked.where("fault IS NULL")
        .selectExpr(
            "stack(2, src_tree, source, true, dest_tree, target, false) AS (tree, path, is_source)"
        )
        .groupBy("tree", "path")
        .agg(
            F.expr(
                "struct(count_if(is_source) AS reads, count_if(NOT is_source) AS writes)"
            )
        )
    )
    verdict_expr = """CASE WHEN fault IS NOT NULL THEN fault
                      WHEN at_target.writes > 1 THEN 'dest_repeated'
                      WHEN at_target.reads > 0 THEN 'dest_is_source'
                      WHEN op = 'move' AND at_source.reads > 1 THEN 'source_contested'
                      ELSE 'ok' END AS verdict"""
    checked = skew_join(
        checked,
        access_counts.toDF("src_tree", "source", "at_source"),
        ["src_tree", "source"],
        "left",
    )
    checked = skew_join(
        checked,
        access_counts.toDF("dest_tree", "target", "at_target"),
        ["dest_tree", "target"],
        "left",
    )
    return checked.selectExpr(*requests.columns, verdict_expr)


def validate_manifest(
    requests: DataFrame, trees: Trees, tables: VersionedTable
) -> DataFrame:
    """Write valid requests to ``accepted`` and the rest to ``quarantine``; return the union of both tables."""
    validated = materialize(with_verdicts(requests, trees))
    with tables.change() as version:
        accepted = version.replace(
            ACCEPTED_TABLE, validated.where("verdict = 'ok'").drop("verdict")
        )
        rejected = version.replace(QUARANTINE_TABLE, validated.where("verdict != 'ok'"))
    return accepted.withColumn("verdict", F.lit("ok")).unionByName(rejected)
