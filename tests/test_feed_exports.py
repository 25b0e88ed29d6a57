"""Tests for daily feed exports, covering the number of source table scans and the uploaded files."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from filedrop import Journal
from filedrop.jobs.feed_exports import export_and_upload
from filedrop.operators import skew
from filedrop.session import session_settings
from filedrop.sources.tables import SCHEMAS
from tests.support import assert_same_rows, read_tree_files, to_tuples

ROWS_SCHEMA = "row_id BIGINT, feed_id BIGINT, loaded_at TIMESTAMP_NTZ"
DAY = datetime(2025, 3, 1)


@pytest.fixture
def deliver(table, trees):
    endpoints_df = table("endpoint_id BIGINT, scheme STRING", (1, "sftp"))
    name_templates = {1: "{date}.json", 2: "all_days.parquet", 3: "{date}.txt"}
    feed_rows = [
        (feed_id, 1, "outbound", "outbox", "in", template, *(None,) * 7)
        for feed_id, template in name_templates.items()
    ]
    feeds_df = table(SCHEMAS["feeds"], *feed_rows)
    return lambda df, journal=None: export_and_upload(
        endpoints_df, feeds_df, df, ["row_id"], trees, journal
    )


def test_file_skewed_only_by_multi_day_total_is_split_without_third_scan(
    spark, table, trees, deliver, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LIGHT_ROWS", 200)
    df = table(
        ROWS_SCHEMA,
        *[(row_id, 2, DAY.replace(day=1 + row_id % 20)) for row_id in range(2000)]
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        receipts_df = deliver(df.mapInArrow(count_rows, df.schema))
    assert to_tuples(receipts_df.select("dest", "status")) == [
        ("in/all_days.parquet", "done")
    ]
    uploaded_file = pq.ParquetFile(Path(trees["1"].root, "in/all_days.parquet"))
    assert uploaded_file.num_row_groups > 1 and sorted(
        uploaded_file.read()["row_id"].to_pylist()
    ) == list(range(2000))
    assert rows_read.value == 2 * 2000


class TablesWithoutRowCounts(Journal):
    def write_rows(self, name, df):
        return super().write_rows(name, df.drop("n_rows"))


@pytest.mark.parametrize("journal", [Journal, TablesWithoutRowCounts])
def test_uploads_duplicate_rows_and_excludes_rows_without_feed_or_date(
    spark, table, trees, deliver, journal
):
    valid_rows = [(1, 1, DAY), (1, 1, DAY), (None, 1, DAY)]
    excluded_rows = [(2, None, DAY), (3, 1, None), (4, 3, DAY), (5, 9, DAY)]
    receipts_df = deliver(
        table(ROWS_SCHEMA, *valid_rows, *excluded_rows), journal(spark)
    )
    expected = [
        (1, "in/20250301.json", "done"),
        (1, None, "rejected"),
        (3, "in/20250301.txt", "rejected"),
    ]
    assert_same_rows(
        to_tuples(receipts_df.select("feed_id", "dest", "status")), expected
    )
    [content] = read_tree_files(trees["1"]).values()
    assert sorted(content.split()) == [b'{"row_id":1}', b'{"row_id":1}', b"{}"]
