"""Parse inbound data files into typed records and quarantine invalid input.

Each load writes to three tables in one atomic commit: ``records`` (valid records with their source file
and line), ``quarantine`` (invalid lines with their raw text, plus one row per unreadable file) and
``files`` (the files already loaded, so that none is loaded twice). A modified file is reloaded and its
earlier load is recorded in ``replaced``, so read the first two tables with :func:`read_current_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.functions.records import FIELDS, with_record_fields
from filedrop.jobs.downloads import LANDING
from filedrop.jobs.feeds import (
    TEXT_FORMATS,
    plan_copies_by_feed,
    list_inbound_data_files,
)
from filedrop.operators.copying import run_copies
from filedrop.operators.export_many import export_files, with_empty_files
from filedrop.operators.receipts import FAILED, MISSING, check
from filedrop.operators.skew import skew_join
from filedrop.scratch import materialize_as_parquet
from filedrop.sources.lines import UNREADABLE_LINE, read_lines
from filedrop.state import Journal, VersionedTable
from filedrop.state.folder import CommitFolder
from filedrop.state.versioned import Version
from filedrop.trees import Trees

RECORDS_TABLE = "records"
QUARANTINE_TABLE = "quarantine"
FILES_TABLE = "files"

LINE_PARSING_COLUMNS = ["feed_id", "name", "format", "header", "sep"]

_REPLACED_TABLE = "replaced"
_FILE_KEY = ["feed_id", "name"]
_LINE_KEY = ["feed_id", "name", "line_no"]
_FILE_VERSION_KEY = ["feed_id", "name", "size", "modified_time"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return one row per record or unreadable file, with its source, ``status`` and fields, or raw text if invalid.

    Header lines and empty lines are skipped, and an invalid line never affects other lines.
    """
    is_unreadable = f"line_no = {UNREADABLE_LINE}"
    records = lines.where(
        f"{is_unreadable} OR (line != '' AND NOT (line_no = 1 AND header AND format = 'csv'))"
    )
    status = f"CASE WHEN is_good THEN 'good' WHEN {is_unreadable} THEN 'unreadable' ELSE 'bad' END AS status"
    return with_record_fields(records).selectExpr(
        *_LINE_KEY, status, *FIELDS, "IF(is_good, NULL, line) AS line"
    )


def parse_files(files: DataFrame, trees: Trees) -> DataFrame:
    """Apply :func:`parse_lines` to listed data files, materializing the result so each file is read once."""
    return materialize_as_parquet(
        parse_lines(read_lines(files, trees, LINE_PARSING_COLUMNS))
    )


def write_parsed_lines(parsed: DataFrame, version: Version) -> None:
    load_no = F.lit(version.number).alias("load_no")
    version.append(
        RECORDS_TABLE,
        parsed.where("status = 'good'").select(*_LINE_KEY, *FIELDS, load_no),
    )
    version.append(
        QUARANTINE_TABLE,
        parsed.where("status != 'good'").select(*_LINE_KEY, "status", "line", load_no),
    )


def read_current_rows(version: Version, table: str) -> DataFrame:
    """Read ``records`` or ``quarantine``, keeping only the rows from each file's latest load."""
    rows = version.read(table)
    if _REPLACED_TABLE in version:
        rows = skew_join(
            rows, version.read(_REPLACED_TABLE), [*_FILE_KEY, "load_no"], "anti"
        )
    return rows.drop("load_no")


def download_files(files: DataFrame, trees: Trees, journal: Journal) -> DataFrame:
    """Copy listed data files to the landing tree and return an equivalent listing of the successful copies."""
    passthrough_cols = ["format", "header", "sep", "codec", "encoding", "modified_time"]
    receipts = run_copies(
        plan_copies_by_feed(files, F.lit(LANDING), *passthrough_cols),
        trees,
        journal,
        ["src_tree"],
    )
    downloaded = receipts.where("status = 'done'")
    return downloaded.selectExpr(
        *_FILE_KEY,
        *passthrough_cols,
        "dest_tree AS tree",
        "dest AS path",
        "bytes AS size",
    )


def quarantine_unreadable(
    files: DataFrame, parsed: DataFrame, trees: Trees, tables: CommitFolder
) -> None:
    """Copy unreadable files as is to ``unreadable/<feed_id>/<name>`` alongside the tables."""
    unreadable_files = files.join(
        parsed.where("status = 'unreadable'"), ["feed_id", "name"], "semi"
    )
    trees = trees.with_tree(QUARANTINE_TABLE, tables.tree.subtree("unreadable"))
    receipts = run_copies(
        plan_copies_by_feed(unreadable_files, F.lit(QUARANTINE_TABLE)),
        trees,
        Journal(files.sparkSession),
        ["src_tree"],
    )
    check(receipts, "raise", MISSING, FAILED)


def ingest_feeds(
    feeds: DataFrame,
    trees: Trees,
    tables: VersionedTable,
    formats: tuple[str, ...] = TEXT_FORMATS,
) -> None:
    """Download new or modified data files to the landing tree and load them into ``tables``.

    A loaded file is skipped while its name, size and modification time are unchanged. If it changes,
    for example because it was still being uploaded, its new lines replace the old ones. Failed
    downloads are not recorded, so the next run retries them.
    """
    with tables.change() as version:
        files, loaded_files = list_inbound_data_files(feeds, trees, formats), (
            version.read(FILES_TABLE) if FILES_TABLE in version else None
        )
        if loaded_files is not None:
            loaded_keys = loaded_files.select(
                F.struct(*_FILE_VERSION_KEY).alias("seen")
            )
            files = files.join(
                loaded_keys, F.struct(*_FILE_VERSION_KEY) == F.col("seen"), "anti"
            )
        downloaded = download_files(files, trees, Journal(feeds.sparkSession))
        parsed = parse_files(downloaded, trees)
        quarantine_unreadable(downloaded, parsed, trees, tables)
        write_parsed_lines(parsed, version)
        if loaded_files is not None:
            version.append(
                _REPLACED_TABLE,
                loaded_files.join(downloaded, _FILE_KEY, "semi").select(
                    *_FILE_KEY, "load_no"
                ),
            )
        version.upsert(
            FILES_TABLE,
            downloaded.select(
                *_FILE_VERSION_KEY, F.lit(version.number).alias("load_no")
            ),
            _FILE_KEY,
        )


def read_loaded_lines(tables: VersionedTable) -> DataFrame:
    """Read all current rows, valid or quarantined, with their source and ``status``."""
    version = tables.latest()
    valid_records = read_current_rows(version, RECORDS_TABLE).select(
        *_LINE_KEY, F.lit("good").alias("status"), *FIELDS
    )
    return valid_records.unionByName(
        read_current_rows(version, QUARANTINE_TABLE).drop("line"),
        allowMissingColumns=True,
    )


def compact_feeds(feeds: DataFrame, trees: Trees) -> DataFrame:
    """Write each inbound feed's valid records to ``feed_<feed_id>.parquet`` in the store.

    Receipts also include ``n_files``, ``n_unreadable`` and ``n_bad``. A feed with data files but no
    valid records produces a schema-only file.
    """
    files = list_inbound_data_files(feeds, trees)
    parsed = parse_files(files, trees)
    path = F.expr("concat('feed_', feed_id, '.parquet') AS path")
    record = F.struct(*FIELDS, F.col("name").alias("source_file")).alias("record")
    records = parsed.where("status = 'good'").select("feed_id", path, record)
    file_counts = files.groupBy("feed_id").agg(F.count("*").alias("n_files"))
    reject_counts = (
        parsed.where("status != 'good'")
        .groupBy("feed_id")
        .agg(
            F.expr("count_if(status = 'unreadable') AS n_unreadable"),
            F.expr("count_if(status = 'bad') AS n_bad"),
        )
    )
    receipts = export_files(
        with_empty_files(records, file_counts.select("feed_id", path)), trees
    )
    return (
        receipts.join(file_counts, "feed_id")
        .join(reject_counts, "feed_id", "left")
        .fillna({"n_unreadable": 0, "n_bad": 0})
    )
