"""The operations that every kind of file tree offers to a task."""

from __future__ import annotations

import hashlib
import posixpath
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import count
from typing import TYPE_CHECKING, BinaryIO, NamedTuple, Self

from pyspark import TaskContext

if TYPE_CHECKING:
    from filedrop.storage.tree import Tree

CHUNK_BYTES = 256 * 1024


class Entry(NamedTuple):
    """A file or folder. Folders have size 0 and no time; times are epoch seconds."""

    name: str
    is_dir: bool
    size: int | None = 0
    modified_time: int | None = None


def read_chunks(stream: BinaryIO, length: int | None = None) -> Iterator[bytes]:
    """Read exactly ``length`` bytes, or all that is left, a chunk at a time."""
    while length is None or length > 0:
        chunk = stream.read(CHUNK_BYTES if length is None else min(length, CHUNK_BYTES))
        if not chunk:
            if length:
                raise OSError(f"the file ended {length} bytes early")
            return
        if length is not None:
            length -= len(chunk)
        yield chunk


class Storage(ABC):
    """An open connection to one tree. Paths are literal and relative to its root.

    Files and folders can be removed only from a working tree, that is, one that this run made.
    """

    writes_in_place = False

    def __init__(self, tree: Tree, root: str | None = None):
        self._tree = tree
        self._root = root or tree.root

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    @property
    def connected(self) -> bool:
        return True

    def close(self) -> None:
        """Release the connection, if there is one."""

    @abstractmethod
    def stat(self, path: str) -> Entry | None:
        """Describe ``path``. Only real absence gives None; denied access raises."""

    @abstractmethod
    def entries(self, folder: str) -> Iterator[Entry]:
        """What lies directly in an existing folder."""

    @abstractmethod
    def open(self, path: str) -> BinaryIO:
        """Open a file for reading and seeking."""

    @abstractmethod
    def make_folders(self, folder: str) -> None:
        """Make a folder and all that are missing above it."""

    def open_in_place(self, path: str) -> BinaryIO:
        """Open an existing file for writing at any offset, where ``writes_in_place`` is true."""
        raise NotImplementedError

    def set_modified_time(self, path: str, seconds: int) -> None:
        raise NotImplementedError("this storage sets modification times by itself")

    def create(self, path: str) -> BinaryIO:
        """Open a new file for writing, making the folders above it. They mostly exist, so it does not ask first."""
        with suppress(FileNotFoundError):
            return self._create(path)
        self.make_folders(posixpath.dirname(path))
        return self._create(path)

    def rename(self, src: str, dest: str) -> None:
        """Move a file, making missing folders and replacing a file at ``dest``."""
        if posixpath.dirname(src) != posixpath.dirname(dest):
            self.make_folders(posixpath.dirname(dest))
        self._rename(src, dest)

    @contextmanager
    def publish(self, path: str) -> Iterator[BinaryIO]:
        """Write a file that appears under its name only once it is complete.

        Each attempt takes the next free one of this run's hidden names for the path. So attempts
        and namesakes never mix, and a retry finds and removes what a lost executor left behind. A
        resumed run starts at the first name again, and so finishes the file that it was killed over.
        """
        task = TaskContext.get()
        free = (
            number
            for number in count()
            if not self.stat(self.partial_name(path, number))
        )
        attempt = (
            0
            if self._tree.is_resumed and not (task and task.attemptNumber())
            else next(free)
        )
        partial = self.partial_name(path, attempt)
        try:
            with self.create(partial) as out:
                yield out
                out.flush()
                written = out.tell()
            self.complete(partial, path, written)
        except BaseException:
            self.abandon(path, attempt)
            raise
        finally:
            for lost in reversed(range(attempt)):
                self.abandon(path, lost)

    def begin_striped(self, path: str) -> str | None:
        """Begin a file that many tasks write. Return the name of this upload, or None if they cannot."""
        if not self.writes_in_place:
            return None
        self.create(self.partial_name(path, "striped")).close()
        return "striped"

    def write_stripe(
        self, path: str, upload: str, number: int, offset: int, chunks: Iterable[bytes]
    ) -> str:
        """Write the stripe with that number from 0, and return the tag that completing needs for it."""
        with self.open_in_place(self.partial_name(path, upload)) as out:
            out.seek(offset)
            for chunk in chunks:
                out.write(chunk)
        return ""

    def complete_striped(
        self, path: str, upload: str, tags: Sequence[str], size: int
    ) -> None:
        self.complete(self.partial_name(path, upload), path, size)

    def abandon_striped(self, path: str, upload: str, n_stripes: int) -> None:
        self.abandon(path, upload)

    def partial_name(self, path: str, attempt: int | str) -> str:
        """A hidden name beside ``path`` that no other path, attempt or run uses."""
        name = hashlib.sha256(
            f"{self._tree.run_token}/{attempt}/{path}".encode()
        ).hexdigest()[:32]
        return posixpath.join(posixpath.dirname(path), f".{name}.partial")

    def complete(self, partial: str, path: str, size: int) -> None:
        """Give a partial file its final name, after checking that all its bytes were stored."""
        stored = self.stat(partial)
        if stored is None or stored.size not in (size, None):
            raise OSError(f"size check failed for {path}: {size} bytes were sent")
        self.rename(partial, path)

    def abandon(self, path: str, attempt: int | str) -> None:
        """Drop the partial file that an attempt of this run began for ``path``."""
        with suppress(OSError):
            self._remove_file(self.partial_name(path, attempt))

    def lies_under_file(self, path: str) -> bool:
        """Whether a file is in the way of the folders that ``path`` needs."""
        while path := posixpath.dirname(path):
            if entry := self.stat(path):
                return not entry.is_dir
        return False

    def obstacle_at(self, path: str) -> str | None:
        """Why no file can be put at ``path``, if that is so."""
        if entry := self.stat(path):
            return "the target is a folder" if entry.is_dir else None
        return "the target lies under a file" if self.lies_under_file(path) else None

    def is_empty(self, folder: str) -> bool:
        return next(self.entries(folder), None) is None

    def remove_file(self, path: str) -> None:
        self._require_working_tree()
        with suppress(FileNotFoundError):
            self._remove_file(path)

    def remove_if_empty(self, folder: str) -> bool:
        """Remove an empty folder, and tell whether the folder is gone now."""
        self._require_working_tree()
        try:
            return self._remove_if_empty(folder)
        except FileNotFoundError:
            return True

    def discard(self) -> None:
        """Remove this whole working tree."""
        self._require_working_tree()
        self._remove_all("")

    def _require_working_tree(self) -> None:
        if not self._tree.is_working_tree:
            raise PermissionError(
                "files are removed only from working trees that this run made"
            )

    def _full(self, path: str) -> str:
        return f"{self._root.rstrip('/')}/{path}" if path else self._root

    def _remove_all(self, folder: str) -> None:
        for entry in list(self.entries(folder)):
            remove = self._remove_all if entry.is_dir else self._remove_file
            remove(posixpath.join(folder, entry.name))
        self._remove_if_empty(folder)

    @abstractmethod
    def _create(self, path: str) -> BinaryIO: ...

    @abstractmethod
    def _rename(self, src: str, dest: str) -> None: ...

    @abstractmethod
    def _remove_file(self, path: str) -> None: ...

    @abstractmethod
    def _remove_if_empty(self, folder: str) -> bool: ...
