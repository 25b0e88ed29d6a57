"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.state.folder import CommitFolder

# Tiered compaction: this many writes are compacted into one folder, this many of those into one, and
# so on. After a million streaming writes, a table has few folders and each row was rewritten three times.
FOLD_AFTER = 32

_VERSION_COLUMN = "stored_version"


class Version:
    """A consistent snapshot of several named tables, plus metadata (``notes``) such as job progress."""

    def __init__(self, folder: CommitFolder, number: int, marker: dict | None):
        self._folder = folder
        self.number = number
        self.tables: dict = marker["tables"] if marker else {}
        self.notes: dict = marker["notes"] if marker else {}

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        return self._merged(self.tables[name]).drop(_VERSION_COLUMN)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        self.tables[name] = self._folder.write_rows(name, rows)
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return only those rows, as read back from storage."""
        return self._add(name, rows, keys=[])

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``rows`` by key and return them as read back. Only the delta is written (merge-on-read)."""
        return self._add(
            name,
            rows.withColumn(_VERSION_COLUMN, F.lit(self.number).cast("long")),
            list(keys),
        )

    def _add(self, name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        previous_manifest = self.tables.get(name, {})
        delta_manifest = self._folder.write_rows(name, rows)
        num_writes = previous_manifest.get("additions", 0) + 1
        folders = [*previous_manifest.get("folders", []), *delta_manifest["folders"]]
        table = self.tables[name] = {
            **delta_manifest,
            "folders": folders,
            "keys": keys,
            "additions": num_writes,
        }
        while num_writes % FOLD_AFTER == 0:
            compacted_df = self._merged({**table, "folders": folders[-FOLD_AFTER:]})
            folders[-FOLD_AFTER:] = self._folder.write_rows(name, compacted_df)[
                "folders"
            ]
            num_writes //= FOLD_AFTER
        return self._folder.read_rows(delta_manifest).drop(_VERSION_COLUMN)

    def _merged(self, table: dict) -> DataFrame:
        df = self._folder.read_rows(table)
        keys = table.get("keys")
        if not keys or len(table["folders"]) == 1:
            return df
        value_struct = F.struct(*[name for name in df.columns if name not in keys])
        latest_df = df.groupBy(*keys).agg(
            F.max_by(value_struct, _VERSION_COLUMN).alias("newest")
        )
        return latest_df.select(*keys, "newest.*").select(*df.columns)


class VersionedTable(CommitFolder):
    """Related tables that a single writer commits together as numbered versions.

    Earlier versions are never deleted, so concurrent readers are unaffected by new commits.
    """

    def latest(self, before: int | None = None) -> Version:
        """Return the latest version, or an empty version numbered -1 if there is none."""
        if before and (previous_marker := self.read_marker(str(before - 1))):
            return Version(self, before - 1, previous_marker)
        number = max(
            (n for n in map(int, self.marker_names()) if before is None or n < before),
            default=-1,
        )
        return Version(self, number, self.read_marker(str(number)))

    def read(self, name: str) -> DataFrame:
        return self.latest().read(name)

    @contextmanager
    def change(self, number: int | None = None) -> Iterator[Version]:
        """Build the next version and commit it only if the block exits without error.

        Reusing a ``number`` overwrites that version, so replaying a batch is idempotent.
        """
        version = self.latest(before=number)
        version.number = version.number + 1 if number is None else number
        yield version
        self.write_marker(
            str(version.number), {"tables": version.tables, "notes": version.notes}
        )
