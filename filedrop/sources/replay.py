"""Read a table as a stream, to backfill a streaming job or test it on historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filedrop.scratch import new_folder


def replay(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Stream all rows of ``df`` in ``num_batches`` micro-batches, in no particular order.

    Each batch has one file per input partition, so parallelism scales with the input.
    """
    spark = df.sparkSession
    files_per_batch = max(df.rdd.getNumPartitions(), 1)
    folder = new_folder(spark, "replay")
    df.repartition(num_batches * files_per_batch).write.parquet(folder)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
