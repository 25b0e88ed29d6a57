"""Read the file exchange's Parquet tables, stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Explicit schemas avoid a schema inference job on each read, and streaming reads require them.
SCHEMAS = {
    "endpoints": "endpoint_id BIGINT, scheme STRING, host STRING, port INT, max_connections INT",
    "feeds": """feed_id BIGINT, endpoint_id BIGINT, direction STRING, local_dir STRING, remote_dir STRING,
        file_name STRING, header BOOLEAN, sep STRING, encoding STRING, compression STRING, due_minute INT,
        retention_days INT, starts_on DATE""",
    "outbound_rows": """row_id BIGINT, feed_id BIGINT, member_code STRING, segment STRING, note STRING,
        amount DECIMAL(12,2), score DOUBLE, opted_in BOOLEAN, joined_on DATE, event_time TIMESTAMP_NTZ,
        loaded_at TIMESTAMP_NTZ, tags ARRAY<STRING>, device STRUCT<kind STRING, app_version INT>, token BINARY""",
    "member_profiles": "member_code STRING, segment STRING, points INT, updated_at TIMESTAMP_NTZ",
    "store_files": "path STRING, is_dir BOOLEAN, modified_time BIGINT, content BINARY",
    "remote_files": "endpoint_id BIGINT, path STRING, is_dir BOOLEAN, modified_time BIGINT, content BINARY",
    "path_requests": """request_id BIGINT, op STRING, endpoint_id BIGINT, path STRING, recurse BOOLEAN,
        requested_at TIMESTAMP_NTZ""",
    "transfer_requests": """request_id BIGINT, op STRING, src_endpoint_id BIGINT, src STRING,
        dest_endpoint_id BIGINT, dest STRING, remove_source BOOLEAN, requested_at TIMESTAMP_NTZ""",
    "remote_listings": """feed_id BIGINT, endpoint_id BIGINT, listed_at TIMESTAMP_NTZ, path STRING, name STRING,
        size BIGINT, modified_time BIGINT, is_dir BOOLEAN""",
    "transfer_log": """attempt_id BIGINT, transfer_id BIGINT, attempt_no INT, op STRING, endpoint_id BIGINT,
        feed_id BIGINT, src STRING, dest STRING, size BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ,
        status STRING, bytes BIGINT, error STRING""",
}

# Below this size, reading and encoding in a single task is faster than a shuffle.
MIN_SPREAD_BYTES = 2 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repartition_if_needed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores if the input has too few partitions. Large inputs are unchanged.

    Without ``keys``, the input must be a plain scan: its order is deterministic across retries, so
    rows can be distributed round-robin without the sort that ``repartition`` would need.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = rows.rdd.getNumPartitions()
    if num_cores < 2 * num_partitions <= 8 * num_cores:
        # A file with few row groups has empty partitions. Counting the non-empty ones reads no columns.
        num_partitions = rows.select(F.spark_partition_id()).distinct().count()
    if 2 * num_partitions > num_cores:
        return rows
    partition_expr = (
        f"xxhash64({', '.join(keys)})" if keys else "monotonically_increasing_id()"
    )
    return rows.repartitionById(
        num_cores, F.expr(f"int(pmod({partition_expr}, {num_cores}))")
    )


def repartition_preserving_order(rows: DataFrame) -> DataFrame:
    """Like :func:`repartition_if_needed`, but safe for any DataFrame: rows and their order are preserved.

    Only file scans with deterministic filters and projections are repartitioned, as they are cheap to count first.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.deterministic() and plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if (
        plan.nodeName() != "LogicalRelation"
        or plan.relation().sizeInBytes() < MIN_SPREAD_BYTES
    ):
        return rows
    if (
        not 0 < len(rows.inputFiles()) <= num_cores
        or rows.rdd.getNumPartitions() > 4 * num_cores
    ):
        return rows
    row_counts = dict(
        rows.select(F.spark_partition_id().alias("split"))
        .groupBy("split")
        .count()
        .collect()
    )
    if not 0 < 2 * len(row_counts) <= num_cores:
        return rows
    *offsets, total_rows = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts) + 1)
        ),
        initial=0,
    )
    # monotonically_increasing_id has the partition ID in the upper bits and the row number in the lower 33.
    row_index_expr = f"array({', '.join(map(str, offsets))})[int(shiftright(_place, 33))] + _place % {1 << 33}"
    indexed_df = rows.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("_place")
    )
    repartitioned_df = indexed_df.repartitionById(
        num_cores, F.expr(f"int(({row_index_expr}) * {num_cores} DIV {total_rows})")
    )
    return repartitioned_df.sortWithinPartitions("_place").select("row.*")
