"""S3 storage backend that writes with multipart uploads.

An object becomes visible only when its upload completes, so it is written directly to its final key.
Writes require ``boto3`` because Arrow cannot abort an upload, share one across tasks, or copy more than 5 GB.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import cached_property
from importlib import import_module
from typing import BinaryIO

from pyarrow import fs

from filedrop.storage.base import Entry
from filedrop.storage.buckets import ArrowStorage, as_os_errors
from filedrop.storage.credentials import secret

# Initial part size for streaming uploads. It doubles every 1,000 parts so any object fits the 10,000-part limit.
PART_BYTES = 16 * 1024 * 1024


class S3Storage(ArrowStorage):
    """S3 storage. Falls back to the default AWS credential chain if no keys are configured."""

    def _keys(self) -> list[str | None]:
        return [
            secret(self._tree.credentials, field)
            for field in ("access_key", "secret_key", "region")
        ]

    @cached_property
    def _system(self) -> fs.FileSystem:
        access_key, secret_key, region = self._keys()
        return fs.S3FileSystem(
            access_key=access_key, secret_key=secret_key, region=region
        )

    @cached_property
    def _client(self):
        client_kwargs = dict(
            zip(
                ("aws_access_key_id", "aws_secret_access_key", "region_name"),
                self._keys(),
            )
        )
        return import_module("boto3").client("s3", **client_kwargs)

    def _call(self, action: str, path: str, **arguments):
        method = getattr(self._client, action)
        with as_os_errors():
            return method(Bucket=self._tree.host, Key=self._key(path), **arguments)

    def entries(self, folder: str) -> Iterator[Entry]:
        """List a directory with pagination, since Arrow would load the whole listing into memory."""
        prefix = f"{self._key(folder)}/".lstrip("/")
        paginator = self._client.get_paginator("list_objects_v2")
        with as_os_errors():
            for page in paginator.paginate(
                Bucket=self._tree.host, Prefix=prefix, Delimiter="/"
            ):
                for item in page.get("CommonPrefixes", ()):
                    if name := item["Prefix"][len(prefix) : -1]:
                        yield Entry(name, True)
                for item in page.get("Contents", ()):
                    if name := item["Key"][len(prefix) :]:
                        yield Entry(
                            name,
                            False,
                            item["Size"],
                            int(item["LastModified"].timestamp()),
                        )

    @contextmanager
    def publish(self, path: str) -> Iterator[BinaryIO]:
        stream = _MultipartUpload(self, path)
        try:
            yield stream
            stream.complete()
        except BaseException:
            stream.abandon()
            raise

    def put(self, path: str, content: bytes) -> None:
        self._call("put_object", path, Body=content)

    def begin_striped(self, path: str) -> str:
        return self._call("create_multipart_upload", path)["UploadId"]

    def write_stripe(
        self,
        path: str,
        upload_id: str,
        number: int,
        offset: int,
        chunks: Iterable[bytes],
    ) -> str:
        body = io.BytesIO()
        body.writelines(chunks)
        body.seek(0)
        return self._call(
            "upload_part", path, UploadId=upload_id, PartNumber=number + 1, Body=body
        )["ETag"]

    def complete_striped(
        self, path: str, upload_id: str, tags: Sequence[str], size: int
    ) -> None:
        parts = [
            {"PartNumber": part_number, "ETag": etag}
            for part_number, etag in enumerate(tags, 1)
        ]
        self._call(
            "complete_multipart_upload",
            path,
            UploadId=upload_id,
            MultipartUpload={"Parts": parts},
        )

    def abandon_striped(self, path: str, upload_id: str, n_stripes: int) -> None:
        self._call("abort_multipart_upload", path, UploadId=upload_id)

    def _rename(self, src: str, dest: str) -> None:
        # boto3's managed copy uses server-side multipart copy, so the 5 GB limit does not apply.
        self._call(
            "copy", dest, CopySource={"Bucket": self._tree.host, "Key": self._key(src)}
        )
        self._remove_file(src)


class _MultipartUpload(io.RawIOBase):
    """An output stream that uploads an object of unknown size, buffering one part at a time."""

    def __init__(self, storage: S3Storage, path: str):
        self._storage, self._path = storage, path
        self._upload: str | None = None
        self._tags: list[str] = []
        self._held, self._size = bytearray(), 0

    def writable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._size + len(self._held)

    def write(self, data: bytes) -> int:
        if len(self._held) >= PART_BYTES << len(self._tags) // 1000:
            self._send()
        self._held += data
        return len(data)

    def complete(self) -> None:
        if self._upload is None:
            self._storage.put(self._path, bytes(self._held))
        else:
            self._send()
            self._storage.complete_striped(
                self._path, self._upload, self._tags, self._size
            )

    def abandon(self) -> None:
        if self._upload is not None:
            with suppress(OSError):
                self._storage.abandon_striped(self._path, self._upload, len(self._tags))

    def _send(self) -> None:
        self._upload = self._upload or self._storage.begin_striped(self._path)
        etag = self._storage.write_stripe(
            self._path, self._upload, len(self._tags), self._size, [self._held]
        )
        self._tags.append(etag)
        self._held, self._size = bytearray(), self.tell()
