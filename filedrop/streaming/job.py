"""A streaming DataFrame paired with its ``foreachBatch`` handler."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filedrop.scratch import ship_package, workspace
from filedrop.session import session_settings, get_task_count

# Late rows are never dropped, so state grows without bound and must be kept on disk, not on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job. ``handle(batch_df, batch_id)`` must be idempotent: Spark replays the last batch on restart."""

    rows: DataFrame
    handle: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, checkpoint_dir: str, **trigger) -> StreamingQuery:
        """Start or resume the job without overriding settings already configured on the session."""
        spark = self.rows.sparkSession
        # Ship the package up front: files added inside a batch are only visible to that run of the query.
        ship_package(spark)
        defaults = {
            **STATE_STORE_SETTINGS,
            "spark.sql.shuffle.partitions": str(get_task_count(spark)),
        }
        writer = self.rows.writeStream.outputMode(self.output_mode).option(
            "checkpointLocation", checkpoint_dir
        )
        with session_settings(
            spark,
            {
                key: value
                for key, value in defaults.items()
                if not spark.conf.get(key, None)
            },
        ):
            return (
                (writer.trigger(**trigger) if trigger else writer)
                .foreachBatch(self._handle_tidily)
                .start()
            )

    def _handle_tidily(self, batch_df: DataFrame, batch_id: int) -> None:
        with workspace(batch_df.sparkSession):
            self.handle(batch_df, batch_id)

    def drain(self, checkpoint_dir: str, max_batches: int | None = None) -> None:
        """Process all currently available data, or at most ``max_batches`` micro-batches, then return."""
        started_batch_ids = []

        def handle_with_limit(batch_df: DataFrame, batch_id: int) -> None:
            started_batch_ids.append(batch_id)
            if max_batches is not None and len(started_batch_ids) > max_batches:
                # Raising is the only way to stop a Spark query between two micro-batches.
                raise InterruptedError(f"batch {batch_id} is left for the next run")
            self.handle(batch_df, batch_id)

        try:
            replace(self, handle=handle_with_limit).start(
                checkpoint_dir, availableNow=True
            ).awaitTermination()
        except StreamingQueryException:
            if max_batches is None or len(started_batch_ids) <= max_batches:
                raise
