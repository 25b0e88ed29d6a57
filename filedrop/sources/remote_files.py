"""``spark.read.format("remote_files")``: a data source that lists a few folders of one tree.

::

    register_remote_files(spark)
    spark.read.format("remote_files").option("uri", "sftp://files.example/").load(["in", "out"])

Options are ``uri``, ``credentials`` and ``maxConnections``. The output matches that of
:func:`filedrop.operators.listing.list_folders`, which is the better choice when the folders to list
are already in a DataFrame.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from filedrop.operators.listing import LISTING_SCHEMA
from filedrop.scratch import ship_package
from filedrop.storage import Tree


class RemoteFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "remote_files"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _FolderReader(self.options)


class _FolderReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        max_connections = options.get("maxConnections")
        self._tree = Tree(
            options["uri"],
            int(max_connections) if max_connections else None,
            options.get("credentials"),
        )
        paths = (
            json.loads(options["paths"])
            if "paths" in options
            else [options.get("path", "")]
        )
        self._folders = sorted({path.rstrip("/") for path in paths})
        if any(
            folder.startswith("/") or ".." in folder.split("/")
            for folder in self._folders
        ):
            raise ValueError(
                "folders must be relative to the tree's root and stay inside it"
            )

    def partitions(self) -> list[InputPartition]:
        """Return one partition per folder, capped at the connection limit."""
        num_partitions = min(
            len(self._folders), self._tree.max_connections or len(self._folders)
        )
        return [
            InputPartition(self._folders[index::num_partitions])
            for index in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        with self._tree.connect() as storage:
            for folder in partition.value:
                for entry in storage.entries(folder):
                    yield posixpath.join(folder, entry.name), *entry


def register_remote_files(spark: SparkSession) -> None:
    """Register the ``remote_files`` data source in this session."""
    ship_package(spark)
    spark.dataSource.register(RemoteFiles)
