"""Shared DataFrame helpers for the corpus operators: deduplication, materialization and Arrow/numpy UDFs."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from filedrop.functions.sql import sql_name
from filedrop.scratch import execute, escape_glob, new_folder, ship_package, workspace
from filedrop.session import parse_schema, session_settings, get_task_count

# Texts are passed to numpy in chunks of about this size to keep its temporary arrays small.
CHUNK_BYTES = 1 << 19

# A table is broadcast only if its measured size, serialized as JSON, is within this limit.
BROADCAST_BYTES = 32 << 20

# A materialized table gets one file per core or one per this many input bytes, whichever gives more files.
INPUT_BYTES_PER_FILE = 32 << 20

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch sent to Python is buffered several times, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
}


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize the rows to shared storage, where they survive executor loss, and free their shuffle files.

    The output is coalesced because most intermediate tables are far smaller than the corpus that the
    shuffle partition count was tuned for. A tiny file per partition would cost more than the computation.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    n_files = min(
        max(get_task_count(spark), input_bytes // INPUT_BYTES_PER_FILE), 2**31 - 1
    )
    folder = folder or new_folder(spark, "table")
    with session_settings(spark, _MATERIALIZE_CONF):
        rows.coalesce(n_files).write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it wrote."""
    folder = new_folder(spark, "table")
    with workspace(spark):
        result = store(compute(), folder)
    _shrink_executor_heaps(spark)
    return result


def _shrink_executor_heaps(spark: SparkSession) -> None:
    """Trigger a full GC on the executors. Until then, JVMs retain heap grown by joins that Python workers need next."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        n_cores = spark.sparkContext.defaultParallelism
        execute(
            spark.range(n_cores, numPartitions=n_cores).selectExpr(
                "java_method('java.lang.System', 'gc')"
            )
        )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialized table and add a broadcast hint if it is small. Otherwise, joins with it shuffle."""
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def columns_except(rows: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, quoted to handle special characters."""
    return [F.col(sql_name(name)) for name in rows.columns if name.lower() not in names]


def deduplicate_by_key(
    rows: DataFrame, key: str, rank: Column, keys: DataFrame | None = None
) -> DataFrame:
    """Deduplicate on ``key``, keeping the row with the highest ``rank``.

    Only the keys and the rows with duplicate keys are shuffled. ``keys`` is an optional table with the
    same keys that is cheaper to scan.
    """
    duplicate_keys = store(
        (rows if keys is None else keys)
        .groupBy(key)
        .count()
        .where("count > 1")
        .select(key)
    )
    if duplicate_keys.isEmpty():
        return rows
    duplicate_keys = broadcast_if_small(duplicate_keys)
    top_ranked = (
        rows.join(duplicate_keys, key, "semi")
        .groupBy(key)
        .agg(F.max_by(F.struct("*"), rank).alias("row"))
    )
    return (
        rows.join(duplicate_keys, key, "anti")
        .unionByName(top_ranked.select("row.*"))
        .select(columns_except(rows))
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, keeping the row whose text sorts last. Rows with a null id are dropped."""
    rank = F.struct("text", F.struct("*").cast("string"))
    return deduplicate_by_key(docs.where("doc_id IS NOT NULL"), "doc_id", rank)


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that divide a batch of texts into chunks of about ``size`` bytes, without splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_starts = np.flatnonzero(
        np.diff((lengths.cumsum() - lengths) // size, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(parse_schema(ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, numpy arrays or lists."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[..., Sequence],
    output_ddl: str,
    input_cols: Sequence[str] = ("text",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` without a shuffle, replacing existing columns of the same name.

    ``metrics_fn`` receives a chunk of each of ``input_cols``, text first, and returns one array per output column.
    """
    ship_package(docs.sparkSession)
    schema = arrow_schema(output_ddl)

    def compute_batch_metrics(*columns: pa.Array) -> pa.Array:
        results = [
            metrics_fn(*(column[chunk_slice] for column in columns))
            for chunk_slice in iter_chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.concat_arrays(
            [to_record_batch(result, schema).to_struct_array() for result in results]
        )

    metrics_col = F.arrow_udf(compute_batch_metrics, parse_schema(output_ddl))(
        *input_cols
    )
    # Unpack the struct with a generator so that Spark does not re-evaluate the UDF in a downstream filter.
    return docs.select(
        *columns_except(docs, *schema.names), F.inline(F.array(metrics_col))
    )


def release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def map_chunks(
    docs: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``map_fn`` to each partition's document chunks. It yields any number of array sequences matching ``output_ddl``."""
    ship_package(docs.sparkSession)
    schema = arrow_schema(output_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        for columns in map_fn(
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"])
        ):
            yield to_record_batch(columns, schema)
        release_freed_memory()

    return docs.mapInArrow(process_partition, parse_schema(output_ddl))
