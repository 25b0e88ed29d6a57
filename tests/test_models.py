"""Tests for model training and schema inference, using synthetic data with known ground truth."""

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.ml import PipelineModel

from filedrop.jobs.durations import fit_duration_model
from filedrop.jobs.failure_model import train_failure_model, with_failure_risk
from filedrop.jobs.feed_discovery import infer_layouts
from filedrop.sources.tables import SCHEMAS
from tests.support import to_tuples

ATTEMPTS_SCHEMA = (
    "endpoint_id BIGINT, op STRING, attempt_no INT, size BIGINT, failed BOOLEAN"
)


def test_saved_failure_model_recovers_true_failure_rates(table, tmp_path):
    rng = random.Random(1)
    failure_rates = {(1, 100): 0.05, (1, 10**9): 0.25, (2, 100): 0.25, (2, 10**9): 0.68}
    training_rows = [
        (endpoint, "put", 1, size, rng.random() < rate)
        for (endpoint, size), rate in failure_rates.items()
        for _ in range(1500)
    ]
    train_failure_model(table(ATTEMPTS_SCHEMA, *training_rows)).save(
        str(tmp_path / "model")
    )
    test_df = table(
        ATTEMPTS_SCHEMA,
        *[
            (endpoint, "put", 1, size, None)
            for endpoint, size in [*failure_rates, (99, None)]
        ]
    )
    scored_df = with_failure_risk(test_df, PipelineModel.load(str(tmp_path / "model")))
    predictions = {
        (row.endpoint_id, row.size): row.p_fail for row in scored_df.collect()
    }
    assert 0.05 < predictions.pop((99, None)) < 0.68
    assert predictions == pytest.approx(failure_rates, abs=0.04)


def test_duration_model_fits_linear_data_exactly(table):
    start = datetime(2025, 3, 9, 1, 59)
    log = [
        (n, 1, "done", n * 10**9, start, start + timedelta(seconds=2.5 + 80 * n))
        for n in range(10)
    ]
    schema = """attempt_id INT, endpoint_id INT, status STRING, bytes BIGINT,
        started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ"""
    assert to_tuples(fit_duration_model(table(schema, *log))) == [
        pytest.approx((1, 10, 2.5, 80, 0), abs=1e-10)
    ]


def test_layout_inference_is_robust_to_large_outlier_file(table):
    japanese_csv = "会員|表示|日付\n007|true|2025/03/01\n008||2025/03/02\n"
    files = {
        "jp/1.csv": japanese_csv.encode("shift_jis"),
        "jp/2.csv": gzip.compress(japanese_csv.encode("shift_jis")),
        "jp/3.csv": ("表示|会員|日付\n" + "false|表|2025/03/03\n" * 50).encode(),
        "jp/4.csv.gz": b"\x1f\x8b damaged on purpose",
        "bare/1.csv": b'"a,b,c";1.5\n"d,e,f";2\n',
        "json/1.json": b'{"id":1,"at":"2025-03-01T10:00:00Z"}\n{"id":2}\n',
    }
    layouts_df = infer_layouts(
        table(
            SCHEMAS["remote_files"],
            *[(1, path, False, 0, content) for path, content in files.items()]
        )
    )
    columns_df = layouts_df.select(
        "folder", "position", "encoding", "sep", "header", "column_name", "column_type"
    )
    assert sorted(to_tuples(columns_df)) == [
        ("bare", 1, "UTF-8", ";", False, "column_1", "string"),
        ("bare", 2, "UTF-8", ";", False, "column_2", "double"),
        ("jp", 1, "Shift_JIS", "|", True, "会員", "string"),
        ("jp", 2, "Shift_JIS", "|", True, "表示", "boolean"),
        ("jp", 3, "Shift_JIS", "|", True, "日付", "date"),
        ("json", 1, "UTF-8", None, None, "id", "bigint"),
        ("json", 2, "UTF-8", None, None, "at", "timestamp"),
    ]
