"""Stand-ins for the clients of S3 and Google Cloud Storage. Objects are local files, and keys their paths."""

from __future__ import annotations

import shutil
import tempfile
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

from pyarrow import fs
from pyspark import TaskContext

from filedrop import Tree
from filedrop.storage.gcs import GcsStorage
from filedrop.storage.s3 import S3Storage


class FakeS3Client:
    """Keeps unfinished uploads in ``uploads``, and notes there which tasks have sent parts."""

    def __init__(self, uploads: Path, most_bytes_at_once: int = 1000):
        self.uploads = uploads
        self._most_bytes = most_bytes_at_once

    def _checked(self, content: bytes) -> bytes:
        if len(content) > self._most_bytes:
            raise RuntimeError("EntityTooLarge")
        return content

    def _store(self, key: str, content: bytes) -> None:
        Path("/", key).parent.mkdir(parents=True, exist_ok=True)
        Path("/", key).write_bytes(content)

    def put_object(self, Bucket, Key, Body):
        self._store(Key, self._checked(Body))

    def copy(self, CopySource, Bucket, Key):
        self._store(Key, Path("/", CopySource["Key"]).read_bytes())

    def create_multipart_upload(self, Bucket, Key):
        return {"UploadId": tempfile.mkdtemp(prefix="upload-", dir=self.uploads)}

    def upload_part(self, Bucket, Key, UploadId, PartNumber, Body):
        Path(UploadId, f"tag-{PartNumber}").write_bytes(self._checked(Body.read()))
        if task := TaskContext.get():
            (self.uploads / f"task-{task.taskAttemptId()}").touch()
        return {"ETag": f"tag-{PartNumber}"}

    def complete_multipart_upload(self, Bucket, Key, UploadId, MultipartUpload):
        assert all(
            part["ETag"] == f"tag-{part['PartNumber']}"
            for part in MultipartUpload["Parts"]
        )
        self._store(
            Key,
            b"".join(
                Path(UploadId, part["ETag"]).read_bytes()
                for part in MultipartUpload["Parts"]
            ),
        )
        shutil.rmtree(UploadId)

    def abort_multipart_upload(self, Bucket, Key, UploadId):
        shutil.rmtree(UploadId)

    def get_paginator(self, action):
        def paginate(Bucket, Prefix, Delimiter):
            yield {"Contents": [{"Key": Prefix}]}
            for path in Path("/", Prefix).iterdir():
                time = datetime.fromtimestamp(path.stat().st_mtime, UTC)
                file = {
                    "Key": Prefix + path.name,
                    "Size": path.stat().st_size,
                    "LastModified": time,
                }
                folder = {"Prefix": f"{Prefix}{path.name}/"}
                yield (
                    {"CommonPrefixes": [folder]}
                    if path.is_dir()
                    else {"Contents": [file]}
                )

        return SimpleNamespace(paginate=paginate)


def _make_fake_blob(key: str):
    def compose(sources):
        assert len(sources) <= 32
        Path("/", key).write_bytes(
            b"".join(Path("/", source.name).read_bytes() for source in sources)
        )

    return SimpleNamespace(name=key, compose=compose)


class Bucket(Tree):
    """A tree on S3 if it is given a client, and else on Google Cloud Storage. It works in tasks too."""

    def __init__(self, folder: Path, s3_client: FakeS3Client | None = None):
        super().__init__(f"{'s3a' if s3_client else 'gs'}://{folder}")
        self._s3_client = s3_client

    def connect(self):
        if self._s3_client:
            storage = S3Storage(self)
            storage._system, storage._client = fs.LocalFileSystem(), self._s3_client
        else:
            storage = GcsStorage(self)
            storage._opened, storage._bucket = fs.LocalFileSystem(), SimpleNamespace(
                blob=_make_fake_blob
            )
        return storage
