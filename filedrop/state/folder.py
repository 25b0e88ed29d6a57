"""A folder of Parquet tables that become visible only once a commit marker references them."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filedrop.scratch import escape_glob, new_folder, qualify_path
from filedrop.storage import Tree

_MARKERS_DIR = "markers"


class CommitFolder:
    """Stores each write in a new subfolder, which is then committed by publishing a marker.

    A run that fails before the commit leaves nothing visible to readers, and a rerun needs no
    cleanup. If ``folder`` is omitted, a new one is created in the shared folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.tree = Tree(
            qualify_path(spark, folder)
            if folder
            else new_folder(spark, type(self).__name__.lower())
        )

    def write_rows(self, name: str, df: DataFrame) -> dict:
        folder = f"{name}-{uuid.uuid4().hex}"
        df.write.parquet(self.tree.locate(folder))
        return {"folders": [folder], "schema": df.schema.jsonValue()}

    def read_rows(self, manifest: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(
            *[escape_glob(self.tree.locate(folder)) for folder in manifest["folders"]]
        )

    def marker_names(self) -> list[str]:
        with self.tree.connect() as storage:
            entries = (
                storage.entries(_MARKERS_DIR) if storage.stat(_MARKERS_DIR) else ()
            )
            return [
                entry.name.removesuffix(".json")
                for entry in entries
                if entry.name.endswith(".json")
            ]

    def read_marker(self, name: str) -> dict | None:
        path = f"{_MARKERS_DIR}/{name}.json"
        with self.tree.connect() as storage:
            if storage.stat(path) is None:
                return None
            with storage.open(path) as marker:
                return json.loads(marker.read())

    def write_marker(self, name: str, content: dict) -> None:
        with self.tree.connect() as storage, storage.publish(
            f"{_MARKERS_DIR}/{name}.json"
        ) as marker:
            marker.write(json.dumps(content).encode())
