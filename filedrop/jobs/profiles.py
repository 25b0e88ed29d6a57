"""Upsert inbound records into the master table of member profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.jobs.feeds import list_inbound_data_files
from filedrop.jobs.ingest import QUARANTINE_TABLE, parse_files, quarantine_unreadable
from filedrop.state import VersionedTable
from filedrop.trees import Trees

PROFILES_TABLE = "profiles"

_VALUE_COLUMNS = ("segment", "points", "updated_at")


def merge_records(profiles: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert each member's latest record, and add ``outcome``: inserted, updated or unchanged.

    Ties are broken by the greatest feed ID, file name and line number. Only a strictly newer record
    overwrites a profile, so late, resent and out-of-order files are safe to merge.
    """
    latest_records = records.groupBy("member_code").agg(
        F.max(
            F.struct("updated_at", "feed_id", "name", "line_no", "segment", "points")
        ).alias("record")
    )
    outcome_expr = """CASE WHEN profile IS NULL THEN 'inserted'
                      WHEN record IS NULL OR record.updated_at <= profile.updated_at THEN 'unchanged'
                      ELSE 'updated' END AS outcome"""
    value_exprs = [
        f"IF(outcome = 'unchanged', profile.{name}, record.{name}) AS {name}"
        for name in _VALUE_COLUMNS
    ]
    existing_profiles = profiles.select(
        "member_code", F.struct(*_VALUE_COLUMNS).alias("profile")
    )
    return (
        existing_profiles.join(latest_records, "member_code", "full")
        .selectExpr("*", outcome_expr)
        .selectExpr("member_code", *value_exprs, "outcome")
    )


def update_profiles(
    feeds: DataFrame, trees: Trees, master_table: VersionedTable
) -> DataFrame:
    """Merge all inbound data files into the profiles in ``master_table``, and return the stored result.

    The merged table and this run's quarantine table are committed atomically, so an interrupted
    merge leaves the previous version intact.
    """
    with master_table.change() as version:
        files = list_inbound_data_files(feeds, trees)
        parsed = parse_files(files, trees)
        quarantine_unreadable(files, parsed, trees, master_table)
        version.replace(
            QUARANTINE_TABLE,
            parsed.where("status != 'good'").select(
                "feed_id", "name", "line_no", "status", "line"
            ),
        )
        return version.replace(
            PROFILES_TABLE,
            merge_records(
                version.read(PROFILES_TABLE), parsed.where("status = 'good'")
            ),
        )
