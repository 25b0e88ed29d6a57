"""Shared storage implementation for object stores and HDFS, built on PyArrow file systems."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import TYPE_CHECKING, BinaryIO

from pyarrow import fs

from filedrop.storage.base import Entry, Storage

if TYPE_CHECKING:
    from filedrop.storage.tree import Tree


@contextmanager
def as_os_errors() -> Iterator[None]:
    """Re-raise cloud SDK exceptions as ``OSError``, the exception type that receipts are built from."""
    try:
        yield
    except OSError:
        raise
    except Exception as error:
        raise OSError(f"{type(error).__name__}: {error}") from error


def _to_entry(info: fs.FileInfo) -> Entry | None:
    if info.type == fs.FileType.NotFound:
        return None
    if info.type == fs.FileType.Directory:
        return Entry(info.base_name, True)
    mtime_seconds = None if info.mtime_ns is None else info.mtime_ns // 1_000_000_000
    return Entry(info.base_name, False, info.size, mtime_seconds)


class ArrowStorage(Storage):
    """Storage backed by an Arrow file system. Compression is never inferred from the file extension."""

    def __init__(self, tree: Tree):
        # Arrow expects the bucket name as the first path component.
        super().__init__(
            tree,
            (
                tree.root
                if tree.scheme == "hdfs"
                else f"{tree.host}{tree.root}".rstrip("/")
            ),
        )

    @property
    @abstractmethod
    def _system(self) -> fs.FileSystem: ...

    def _key(self, path: str) -> str:
        """Return the object key for ``path``, without the bucket name."""
        return self._full(path).partition("/")[2]

    def stat(self, path: str) -> Entry | None:
        return _to_entry(self._system.get_file_info(self._full(path)))

    def entries(self, folder: str) -> Iterator[Entry]:
        return filter(
            None,
            map(
                _to_entry,
                self._system.get_file_info(fs.FileSelector(self._full(folder))),
            ),
        )

    def open(self, path: str) -> BinaryIO:
        return self._system.open_input_file(self._full(path))

    def make_folders(self, folder: str) -> None:
        if self.stat(folder) is None:
            self._system.create_dir(self._full(folder), recursive=True)

    def _create(self, path: str) -> BinaryIO:
        return self._system.open_output_stream(self._full(path), compression=None)

    def _rename(self, src: str, dest: str) -> None:
        self._system.move(self._full(src), self._full(dest))

    def _remove_file(self, path: str) -> None:
        self._system.delete_file(self._full(path))

    def _remove_if_empty(self, folder: str) -> bool:
        is_empty = self.is_empty(folder)
        if is_empty:
            self._system.delete_dir(self._full(folder))
        return is_empty

    def _remove_all(self, folder: str) -> None:
        self._system.delete_dir(self._full(folder))


class HdfsStorage(ArrowStorage):
    @cached_property
    def _system(self) -> fs.FileSystem:
        return fs.HadoopFileSystem(
            f"hdfs://{self._tree.host}" if self._tree.host else "default", port=0
        )
