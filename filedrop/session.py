"""Spark session utilities."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TASKS_SETTING = "spark.filedrop.tasks"
DYNAMIC_ALLOCATION_TASKS = 200

SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session for command-line use. The library works with any session that has a SparkContext."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("filedrop").config(map=options).getOrCreate()


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for per-file work: ``spark.filedrop.tasks`` if set, otherwise one per core."""
    if configured := spark.conf.get(TASKS_SETTING, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    # With dynamic allocation, the cluster may have very few cores until pending tasks trigger a scale-up.
    return (
        max(cores, DYNAMIC_ALLOCATION_TASKS)
        if spark.conf.get("spark.dynamicAllocation.enabled", None) == "true"
        else cores
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@cache
def parse_schema(ddl: str) -> StructType:
    """The struct type of a column list such as ``"path STRING, size BIGINT"``."""
    return StructType.fromDDL(ddl)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows that Spark can read without starting a job."""
    schema = parse_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
