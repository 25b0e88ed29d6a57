"""A catalog of every remote file ever listed, updated incrementally from new listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.operators.skew import join_summary
from filedrop.state import VersionedTable

FILES_TABLE = "files"

_FEEDS_TABLE = "feeds"
_FILE_KEY = ["feed_id", "name"]


def merge_listings(listings: DataFrame, catalog: VersionedTable) -> None:
    """Upsert listing rows into the catalog. The merge is idempotent and independent of order and batching.

    Each file stores the set of scans it appeared in, so duplicate rows are not counted twice. Each
    attribute is stored with its scan time, so late-arriving rows cannot overwrite newer values. Only
    the files and feeds present in the input are written.
    """
    observations = listings.where("NOT is_dir").selectExpr(
        *_FILE_KEY,
        "listed_at",
        "size",
        "IF(size IS NULL, NULL, listed_at) AS size_seen",
        "modified_time",
        "IF(modified_time IS NULL, NULL, listed_at) AS time_seen",
    )
    scans = listings.select("feed_id", "listed_at")
    with catalog.change() as version:
        if FILES_TABLE in version:
            existing_files = join_summary(
                version.read(FILES_TABLE),
                observations.select(*_FILE_KEY).distinct(),
                _FILE_KEY,
                "semi",
            )
            observations = observations.unionByName(
                existing_files.withColumn("listed_at", F.explode("scans")).drop("scans")
            )
            scans = scans.unionByName(
                version.read(_FEEDS_TABLE).join(
                    scans.select("feed_id").distinct(), "feed_id", "semi"
                )
            )
        merged = observations.groupBy(*_FILE_KEY).agg(
            F.expr("collect_set(listed_at) AS scans"),
            F.expr("max_by(size, size_seen) AS size"),
            F.expr("max(size_seen) AS size_seen"),
            F.expr("max_by(modified_time, time_seen) AS modified_time"),
            F.expr("max(time_seen) AS time_seen"),
        )
        version.upsert(FILES_TABLE, merged, _FILE_KEY)
        version.upsert(
            _FEEDS_TABLE,
            scans.groupBy("feed_id").agg(F.max("listed_at").alias("listed_at")),
            ["feed_id"],
        )


def read_catalog(catalog: VersionedTable) -> DataFrame:
    """Return each file's latest known size and modification time, and whether it was in its feed's last scan."""
    version = catalog.latest()
    return join_summary(
        version.read(FILES_TABLE), version.read(_FEEDS_TABLE), ["feed_id"]
    ).selectExpr(
        *_FILE_KEY,
        "array_min(scans) AS first_seen",
        "array_max(scans) AS last_seen",
        "bigint(size(scans)) AS n_scans",
        "size",
        "modified_time",
        "array_max(scans) = listed_at AS present",
    )
