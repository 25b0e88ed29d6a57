"""Tests that order-dependent operators match plain Python implementations, including with hot keys and ties."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filedrop.operators import running, skew
from filedrop.operators.chains import resolve_chains
from filedrop.operators.medians import compute_median_bounds
from filedrop.operators.running import (
    sort_balanced,
    with_next_event,
    with_position,
    with_running_aggregates,
)
from filedrop.session import session_settings
from filedrop.sources.tables import read_table, repartition_if_needed
from tests.support import assert_same_rows, to_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def short_stretches(spark, monkeypatch):
    monkeypatch.setattr(running, "STRETCH_ROWS", 8)
    with session_settings(spark, NO_COALESCE_CONF):
        yield


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with session_settings(spark, settings):
        aggregated_df = (
            skew.skew_join(df, df.groupBy("key").count(), ["key"])
            .groupBy("key", "id")
            .max("count")
        )
        assert Counter(row[-1] for row in aggregated_df.collect()) == {
            20_000: 20_000,
            1: 40_000,
        }
    assert "skew=true" in aggregated_df._jdf.queryExecution().executedPlan().toString()


def test_running_totals_carry_across_chunk_boundaries(table, short_stretches):
    choose = random.Random(1).choice
    rows = [
        (
            choose(["hot"] * 5 + [None] * 3 + [f"cold {position % 20}"]),
            position,
            choose([None, -2, 5]),
        )
        for position in range(300)
    ]
    df = table("key STRING, place INT, value BIGINT", *rows)
    result_df = with_running_aggregates(
        df, ["key"], ["place"], total=(F.sum, F.col("value"))
    )

    def compute_running_total(key, position):
        values = [
            value
            for row_key, row_position, value in rows
            if row_key == key and row_position <= position and value is not None
        ]
        return sum(values) if values else None

    assert_same_rows(
        to_tuples(result_df), [(*row, compute_running_total(*row[:2])) for row in rows]
    )


def test_positions_are_contiguous_and_duplicate_keys_span_partitions(spark):
    df = spark.range(6000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 3000, id) AS key"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        partitioned_rows = (
            sort_balanced(df, ["key"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
        assert len({row.task for row in partitioned_rows if row.key == 3000}) > 2
        numbered_rows = sorted(
            to_tuples(with_position(df, ["key"]).select("position", "key"))
        )
    assert numbered_rows == list(enumerate(sorted(row.key for row in df.collect())))


@pytest.mark.parametrize("same_time", [True, False])
def test_with_next_event_matches_brute_force(table, same_time, short_stretches):
    rng = random.Random(2)
    rows = [
        (
            rng.randrange(3),
            datetime(2025, 3, 9) + timedelta(minutes=5 * rng.randrange(60)),
        )
        for _ in range(160)
    ]
    probes, events = rows[:100], rows[100:]
    schema = "key INT, at TIMESTAMP_NTZ"
    result_df = with_next_event(
        table(schema, *probes),
        table(schema, *events).withColumn("event", F.col("at")),
        ["key"],
        same_time=same_time,
    )

    def find_next_event(key, probe_time):
        return min(
            (
                time
                for event_key, time in events
                if event_key == key
                and (time > probe_time or (same_time and time == probe_time))
            ),
            default=None,
        )

    assert_same_rows(
        to_tuples(result_df), [(*probe, find_next_event(*probe)) for probe in probes]
    )


def test_median_bounds_match_low_and_high_medians(table):
    rng = random.Random(3)
    groups = {
        key: rng.choices([-70_000, -1, 0, 1, 65_535, 65_536, 2**40], k=key % 13 + 1)
        for key in range(80)
    }
    result_df = compute_median_bounds(
        table(
            "key INT, size BIGINT",
            *[(key, size) for key in groups for size in groups[key]],
        ),
        ["key"],
        "size",
    )
    expected = [
        (key, len(sizes), statistics.median_low(sizes), statistics.median_high(sizes))
        for key, sizes in groups.items()
    ]
    assert_same_rows(to_tuples(result_df), expected)


def test_resolves_long_chains_and_excludes_cycles(table):
    chain = [(node, node - 1 if node else None) for node in range(1500)]
    branch = [(2000, 700)]
    cycles = [(-1, -2), (-2, -3), (-3, -1), (-4, -4)]
    into_cycle = [(-5, -1)]
    dangling = [(-6, -99)]
    result_df = resolve_chains(
        table(
            "node BIGINT, next BIGINT", *chain, *branch, *cycles, *into_cycle, *dangling
        )
    )
    assert_same_rows(
        to_tuples(result_df),
        [(node, 0, node) for node in range(1500)] + [(2000, 0, 701)],
    )


def test_single_row_group_table_is_repartitioned_regardless_of_split_count(
    spark, tmp_path
):
    pq.write_table(pa.table({"id": range(20_000)}), tmp_path / "t.parquet")
    cores = spark.sparkContext.defaultParallelism
    split_bytes = (tmp_path / "t.parquet").stat().st_size // cores
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        partition_counts = (
            repartition_if_needed(read_table(spark, str(tmp_path), "t"))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(partition_counts) == cores
        and sum(row["count"] for row in partition_counts) == 20_000
    )
