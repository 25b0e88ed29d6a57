"""Multi-file and incremental exports of a single table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filedrop.functions.names import DATE_PLACEHOLDER
from filedrop.functions.times import timestamp_ntz_literal
from filedrop.operators.export import export
from filedrop.operators.export_many import export_files
from filedrop.operators.running import with_position
from filedrop.operators.skew import join_summary
from filedrop.state import VersionedTable
from filedrop.state.versioned import Version
from filedrop.trees import Trees

_WATERMARK_TABLE = "sent_up_to"
_LAST_SENT_TABLE = "sent_last"


def export_in_numbered_files(
    df: DataFrame,
    trees: Trees,
    name_pattern: str,
    rows_per_file: int,
    order_by: Sequence[Column | str],
    **options,
) -> DataFrame:
    """Split the sorted rows into CSV or JSON files of ``rows_per_file`` rows; only the last may have fewer.

    ``name_pattern`` is formatted with the 1-based file number, as in ``rows_%06d.csv.gz``. Each CSV
    file gets a header.
    """
    export_rows = with_position(df, order_by).select(
        F.format_string(
            name_pattern, F.expr(f"position DIV {rows_per_file} + 1")
        ).alias("path"),
        F.lit(True).alias("header"),
        F.struct(*df.columns).alias("record"),
    )
    return export_files(export_rows, trees, ordered=True, **options)


def _select_incremental_rows(
    df: DataFrame, version: Version, load_time: str
) -> tuple[DataFrame, DataFrame]:
    """Advance the watermark; return all rows up to it, and the subset not yet exported.

    The watermark is the maximum load time exported. Unlike event time, load time is monotonic, so
    late-arriving rows are picked up like any others, and the filter prunes the scan. More rows may
    still arrive with exactly that load time, so the exported boundary rows are stored for deduplication.
    """
    load_time_col = F.col(load_time)
    previous_watermark = version.notes.get(_WATERMARK_TABLE)
    recent_rows = (
        df.where(
            load_time_col
            >= timestamp_ntz_literal(datetime.fromisoformat(previous_watermark))
        )
        if previous_watermark
        else df
    )
    watermark = recent_rows.agg(F.max(load_time)).first()[0]
    if watermark is None:
        return df, df.limit(0)
    sent_rows = (
        version.read(_LAST_SENT_TABLE) if _LAST_SENT_TABLE in version else df.limit(0)
    )
    version.notes[_WATERMARK_TABLE] = watermark.isoformat()
    boundary_rows = version.replace(
        _LAST_SENT_TABLE,
        recent_rows.unionByName(sent_rows)
        .where(load_time_col == timestamp_ntz_literal(watermark))
        .distinct(),
    )
    candidates = recent_rows.where(
        load_time_col < timestamp_ntz_literal(watermark)
    ).unionByName(boundary_rows)
    unsent_rows = candidates.join(
        sent_rows.select(F.struct("*").alias("sent")),
        F.struct(*df.columns) == F.col("sent"),
        "anti",
    )
    return df.where(load_time_col <= timestamp_ntz_literal(watermark)), unsent_rows


def export_increment(
    df: DataFrame,
    columns: Sequence[str],
    path_pattern: str,
    state_table: VersionedTable,
    *,
    load_time: str = "loaded_at",
    **options,
) -> str:
    """Publish the distinct rows that no earlier run has exported, and return the file's path.

    ``{run_no}`` in ``path_pattern`` is replaced with the 1-based run number. A run with no new rows
    writes an empty file. The watermark is committed after the file is published, so an interrupted
    run is retried under the same number.
    """
    with state_table.change() as version:
        _, new_rows = _select_incremental_rows(
            df.select(*dict.fromkeys([*columns, load_time])), version, load_time
        )
        path = path_pattern.replace("{run_no}", str(version.number + 1))
        return export(new_rows.select(*columns).distinct(), path, **options)


def refresh_daily_files(
    df: DataFrame,
    columns: Sequence[str],
    trees: Trees,
    name_pattern: str,
    state_table: VersionedTable,
    *,
    event_time: str = "event_time",
    load_time: str = "loaded_at",
) -> DataFrame:
    """Incrementally refresh one file per day of ``event_time``, and return receipts for the files written.

    Only days with newly loaded rows are written, each with all its distinct rows.
    ``{date}`` in ``name_pattern`` is replaced with the day as yyyyMMdd, or ``undated`` if it is null.
    """
    day = F.coalesce(
        F.date_format(F.col(event_time).cast("date"), "yyyyMMdd"), F.lit("undated")
    )
    path = F.replace(F.lit(name_pattern), F.lit(DATE_PLACEHOLDER), day)
    with state_table.change() as version:
        snapshot, new_rows = _select_incremental_rows(
            df.select(*dict.fromkeys([*columns, event_time, load_time])),
            version,
            load_time,
        )
        affected_paths = new_rows.select(path.alias("path")).distinct()
        export_rows = join_summary(
            snapshot.select(path.alias("path"), *columns),
            affected_paths,
            ["path"],
            "semi",
        ).distinct()
        return export_files(
            export_rows.select(
                "path", F.lit(True).alias("header"), F.struct(*columns).alias("record")
            ),
            trees,
        )


def compute_json_export_sizes(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the ``n_rows`` and ``bytes`` of an uncompressed JSON Lines export for each key.

    Every row is measured, since sampling would miss the few very long values that dominate the size.
    """
    line_bytes = F.octet_length(F.to_json(F.struct(*columns))) + 1
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.sum(line_bytes).alias("bytes")
    )
