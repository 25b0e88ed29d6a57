"""Decommission endpoints by migrating all their files to another endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.operators.listing import walk
from filedrop.operators.transfers import deliver_files
from filedrop.state import Journal
from filedrop.trees import Trees, endpoint_tree


def migrate_endpoints(
    source_endpoints: DataFrame,
    dest_tree: str,
    dest_folder: str,
    trees: Trees,
    journal: Journal | None = None,
) -> DataFrame:
    """Move every file of each ``endpoint_id`` to ``<dest_folder>/<endpoint_id>/<path>`` in ``dest_tree``.

    Returns a receipt per file. A source file is deleted only after its copy is confirmed, and only if it has
    not changed since. A rerun with the same journal reuses the first run's listing and completes its moves.
    """
    journal = journal or Journal(source_endpoints.sparkSession)
    roots = source_endpoints.select(
        "endpoint_id", endpoint_tree().alias("tree"), F.lit("").alias("path")
    ).distinct()
    files = journal.once(
        "listing",
        lambda: walk(roots.where(F.col("tree") != dest_tree), trees).where(
            "NOT is_dir"
        ),
    )
    manifest = files.select(
        "endpoint_id",
        F.col("tree").alias("src_tree"),
        F.col("path").alias("src"),
        F.lit(dest_tree).alias("dest_tree"),
        F.concat_ws("/", F.lit(dest_folder), "endpoint_id", "path").alias("dest"),
    )
    return deliver_files(manifest, trees, journal=journal, on_error="report")
