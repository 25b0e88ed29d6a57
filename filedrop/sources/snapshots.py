"""Restore file tree snapshots from tables to real files.

A restored copy is a working tree, so any job can be tested against it end to end, including
deletions, without touching a live store or endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from filedrop.functions.paths import clean_path
from filedrop.operators.tasks import ConnectionCache, for_each_row
from filedrop.sources.tables import repartition_if_needed
from filedrop.trees import Trees


def restore_snapshot(snapshot_df: DataFrame, trees: Trees) -> None:
    """Write each row ``(tree, path, is_dir, modified_time, content)`` as a file or folder."""
    if not trees.all_working_trees:
        raise PermissionError("snapshots are restored only into working trees")

    def restore_entry(
        connections: ConnectionCache,
        tree: str,
        path: str,
        is_dir: bool,
        modified_time: int,
        content: bytes,
    ):
        storage = connections[tree]
        if is_dir:
            storage.make_folders(path)
        else:
            with storage.create(path) as out:
                out.write(content or b"")
            storage.set_modified_time(path, modified_time)

    valid_df = snapshot_df.where(trees.knows("tree") & clean_path("path").isNotNull())
    for_each_row(
        repartition_if_needed(
            valid_df.select("tree", "path", "is_dir", "modified_time", "content")
        ),
        trees,
        restore_entry,
    )
