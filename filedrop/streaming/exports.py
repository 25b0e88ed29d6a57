"""Export a stream as one named file per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filedrop.functions.names import infer_format_from_name
from filedrop.operators.export import export
from filedrop.streaming.job import StreamJob

BATCH_PLACEHOLDER = "{batch}"


def export_batches(stream_df: DataFrame, path_pattern: str, **options) -> StreamJob:
    """Export each micro-batch to ``path_pattern``, substituting the batch ID for ``{batch}``.

    Exports are idempotent: a replayed batch has the same ID and rows, so it overwrites its own file.
    """
    infer_format_from_name(path_pattern)
    if BATCH_PLACEHOLDER not in path_pattern:
        raise ValueError(
            f"without {BATCH_PLACEHOLDER} in the path, each batch would replace the last"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        export(
            batch_df, path_pattern.replace(BATCH_PLACEHOLDER, str(batch_id)), **options
        )

    return StreamJob(stream_df, process_batch)
