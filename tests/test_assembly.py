"""Tests that large files are written in parallel on every storage backend and are never published incomplete."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filedrop import STORE, Journal, Tree, Trees, copy_files, export, export_files
from filedrop.operators import assembly
from filedrop.operators.tasks import reduce_by_file
from filedrop.storage.mounted import MountedStorage
from tests.fake_buckets import Bucket, FakeS3Client
from tests.support import read_tree_files, populate_tree, to_tuples

FILE_CONTENT = "".join(f"{number}\n" for number in range(2000)).encode()


@pytest.fixture
def rows(spark):
    return lambda path: spark.range(2000, numPartitions=5).selectExpr(
        f"'{path}' AS path", "struct(id) AS record"
    )


@pytest.mark.parametrize("scheme", ["s3a", "gs"])
def test_parallel_upload_writes_object_exceeding_single_request_limit(
    rows, tmp_path_factory, monkeypatch, scheme
):
    monkeypatch.setattr(assembly, "PARALLEL_FILL_BYTES", 200)
    bucket_dir = tmp_path_factory.mktemp("bucket")
    client = FakeS3Client(tmp_path_factory.mktemp("uploads"))
    trees = Trees({STORE: Bucket(bucket_dir, client if scheme == "s3a" else None)})
    export_files(rows("a/x.csv").union(rows("b.parquet")), trees, ordered=True)
    assert (
        read_tree_files(bucket_dir).keys() == {"a/x.csv", "b.parquet"}
        and read_tree_files(bucket_dir)["a/x.csv"] == FILE_CONTENT
    )
    assert pq.read_table(bucket_dir / "b.parquet")["id"].to_pylist() == list(
        range(2000)
    )
    assert not list(client.uploads.glob("upload-*")) and (
        scheme == "gs" or len(list(client.uploads.iterdir())) > 2
    )


def test_reduce_by_file_groups_rows_as_dicts_across_batch_boundaries():
    paths = [None, None, "a", "b", "b", "b", "c"]
    offsets = [0, 1, None, 3, 3, 4, 5]
    batch = pa.record_batch(
        {"tree": [STORE] * len(paths), "path": paths, "offset": offsets}
    )
    batches = [batch[:0], batch[:4], batch[:0], batch[4:]]
    schema = pa.schema({"offsets": pa.list_(pa.int64())})

    def collect_offsets(_, slices):
        return ([row["offset"] for batch_slice in slices for row in batch_slice],)

    [result] = reduce_by_file(
        batches, collect_offsets, ["tree", "path"], schema, as_dicts=True
    )
    assert to_tuples(result.drop_columns("tree")) == [
        (None, [0, 1]),
        ("a", [None]),
        ("b", [3, 3, 4]),
        ("c", [5]),
    ]
    assert not list(
        reduce_by_file(
            [batch[:0]], collect_offsets, ["tree", "path"], schema, as_dicts=True
        )
    )


class StaleMountTree(Tree):
    """Simulates a stale mount where the partial file is not yet visible to one task."""

    class Storage(MountedStorage):
        def write_stripe(self, path, upload, number, offset, chunks):
            return super().write_stripe(
                path, "unseen" if number == 3 else upload, number, offset, chunks
            )

    def connect(self):
        return self.Storage(self)


class FullDiskTree(StaleMountTree):
    class Storage(MountedStorage):
        def open_in_place(self, path):
            return open("/dev/full", "wb")

        def _create(self, path):
            super()._create(path).close()
            return self.open_in_place(path)


def test_failed_stripe_write_preserves_existing_file(rows, tmp_path, monkeypatch):
    monkeypatch.setattr(assembly, "PARALLEL_FILL_BYTES", 1000)
    tree = populate_tree(StaleMountTree(str(tmp_path)), {"x.csv": b"earlier"})
    [receipt] = export_files(
        rows("x.csv"), Trees({STORE: tree}), on_error="report"
    ).collect()
    assert receipt.status == "failed" and receipt.error.startswith("FileNotFoundError")
    assert read_tree_files(tree) == {"x.csv": b"earlier"}


@pytest.mark.skipif(
    not Path("/dev/full").exists(), reason="needs a device that is always full"
)
@pytest.mark.parametrize("stripe_bytes", [1000, 1 << 30])
def test_write_error_returns_same_receipt_for_any_stripe_size(
    rows, tmp_path, monkeypatch, stripe_bytes
):
    monkeypatch.setattr(assembly, "PARALLEL_FILL_BYTES", stripe_bytes)
    receipts_df = export_files(
        rows("x.csv"), Trees({STORE: FullDiskTree(str(tmp_path))}), on_error="report"
    )
    expected_error = "OSError: [Errno 28] No space left on device"
    assert to_tuples(receipts_df.select("status", "bytes", "error")) == [
        ("failed", None, expected_error)
    ] and not read_tree_files(tmp_path)


@pytest.mark.parametrize(("stripe_bytes", "attempt"), [(1000, "striped"), (1 << 30, 0)])
def test_rerun_completes_partial_file_from_interrupted_export(
    spark, trees, monkeypatch, stripe_bytes, attempt
):
    monkeypatch.setattr(assembly, "PARALLEL_FILL_BYTES", stripe_bytes)
    journal = Journal(spark)
    with trees[STORE].for_run(*journal.begin_run()).connect() as storage:
        populate_tree(
            trees[STORE],
            {
                "x.csv": b"earlier",
                storage.partial_name("x.csv", attempt): FILE_CONTENT * 2,
            },
        )
    export(
        spark.range(2000),
        trees[STORE].locate("x.csv"),
        journal=Journal(spark, journal.tree.uri),
    )
    assert read_tree_files(trees[STORE]) == {"x.csv": FILE_CONTENT}


def test_rerun_completes_partial_file_from_interrupted_copy(spark, table, trees):
    journal = Journal(spark)
    with trees[STORE].for_run(*journal.begin_run()).connect() as storage:
        populate_tree(
            trees[STORE], {"a": b"whole", storage.partial_name("b", 0): b"wh"}
        )
    copy_files(
        table("src STRING, dest STRING", ("a", "b")),
        Trees({STORE: trees[STORE].uri}),
        journal=journal,
    )
    assert read_tree_files(trees[STORE]) == {"a": b"whole", "b": b"whole"}
