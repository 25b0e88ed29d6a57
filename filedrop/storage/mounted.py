"""Storage backend for a directory mounted at the same path on every executor."""

from __future__ import annotations

import errno
import os
import shutil
import stat
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from filedrop.storage.base import Entry, Storage

_NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG)
_NOT_EMPTY_ERRNOS = (errno.ENOTEMPTY, errno.EEXIST)

# Hadoop .crc file layout: magic bytes, block size, then the CRC-32 of each block.
_CHECKSUM_MAGIC = b"crc\0"
_CHECKSUM_BLOCK_BYTES = 512


def _entry_from_stat(name: str, stat_result: os.stat_result) -> Entry:
    if stat.S_ISDIR(stat_result.st_mode):
        return Entry(name, True)
    return Entry(
        name, False, stat_result.st_size, stat_result.st_mtime_ns // 1_000_000_000
    )


class MountedStorage(Storage):
    """Mounted file system storage. Symlinks are listed as files, so traversal never leaves the tree."""

    writes_in_place = True

    def stat(self, path: str) -> Entry | None:
        try:
            return _entry_from_stat(os.path.basename(path), os.stat(self._full(path)))
        except OSError as error:
            if error.errno in _NOT_FOUND_ERRNOS:
                return None
            raise

    def entries(self, folder: str) -> Iterator[Entry]:
        with os.scandir(self._full(folder)) as dir_entries:
            for entry in dir_entries:
                try:
                    stat_result = entry.stat(follow_symlinks=entry.is_file())
                except FileNotFoundError:
                    continue
                # Spark strings must be valid UTF-8, so replace invalid bytes rather than fail the listing.
                name = (
                    entry.name
                    if entry.name.isascii()
                    else os.fsencode(entry.name).decode(errors="replace")
                )
                yield _entry_from_stat(name, stat_result)

    def open(self, path: str) -> BinaryIO:
        return open(self._full(path), "rb")

    def open_in_place(self, path: str) -> BinaryIO:
        return open(self._full(path), "r+b")

    def make_folders(self, folder: str) -> None:
        if not os.path.isdir(self._full(folder)):
            os.makedirs(self._full(folder), exist_ok=True)

    def set_modified_time(self, path: str, seconds: int) -> None:
        os.utime(self._full(path), (seconds, seconds))

    def _create(self, path: str) -> BinaryIO:
        return open(self._full(path), "wb")

    def _rename(self, src: str, dest: str) -> None:
        os.replace(self._full(src), self._full(dest))
        folder, name = os.path.split(dest)
        if os.path.isfile(self._full(crc_path := os.path.join(folder, f".{name}.crc"))):
            self._renew_checksums(dest, crc_path)

    def _renew_checksums(self, path: str, crc_path: str) -> None:
        """Regenerate an overwritten file's Hadoop checksums. Stale ones make Spark treat it as corrupt."""
        with self.open(crc_path) as crc_file:
            if crc_file.read(len(_CHECKSUM_MAGIC)) != _CHECKSUM_MAGIC:
                return
        with self.open(path) as data_file, self.publish(crc_path) as out:
            out.write(_CHECKSUM_MAGIC + _CHECKSUM_BLOCK_BYTES.to_bytes(4))
            while block := data_file.read(_CHECKSUM_BLOCK_BYTES):
                out.write(zlib.crc32(block).to_bytes(4))

    def _remove_file(self, path: str) -> None:
        os.remove(self._full(path))

    def _remove_if_empty(self, folder: str) -> bool:
        try:
            os.rmdir(self._full(folder))
        except OSError as error:
            if error.errno in _NOT_EMPTY_ERRNOS:
                return False
            raise
        return True

    def _remove_all(self, folder: str) -> None:
        shutil.rmtree(self._full(folder), ignore_errors=True)
