"""Where a file tree is, in a form that can be sent to tasks."""

from __future__ import annotations

import copy
import os
import posixpath
import re
import uuid

from filedrop.storage.base import Storage
from filedrop.storage.buckets import HdfsStorage
from filedrop.storage.gcs import GcsStorage
from filedrop.storage.mounted import MountedStorage
from filedrop.storage.s3 import S3Storage
from filedrop.storage.sftp import SftpStorage

# URIs are literal, as in Hadoop: "%", "?" and "#" are ordinary characters of a name.
_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?=/)(?://(?P<host>[^/]*))?(?P<root>.*)", re.DOTALL
)
_STORAGE_BY_SCHEME = {
    "file": MountedStorage,
    "sftp": SftpStorage,
    "s3": S3Storage,
    "s3a": S3Storage,
    "gs": GcsStorage,
    "hdfs": HdfsStorage,
}


def has_scheme(path: str) -> bool:
    return _URI_PATTERN.fullmatch(path) is not None


class Tree:
    """The root of a file tree: a mounted folder, or an sftp, s3a, gs or hdfs URI.

    ``max_connections`` caps how many tasks use the tree at once. ``credentials`` names the
    secrets to log in with and defaults to the host's name.
    """

    def __init__(
        self,
        uri: str,
        max_connections: int | None = None,
        credentials: str | None = None,
    ):
        parts = _URI_PATTERN.fullmatch(
            uri if has_scheme(uri) else f"file://{os.path.abspath(uri)}"
        )
        self.scheme = parts["scheme"]
        self.host = parts["host"] or ""
        if self.scheme not in _STORAGE_BY_SCHEME:
            raise ValueError(
                f"unsupported scheme {self.scheme!r}; use one of {', '.join(_STORAGE_BY_SCHEME)}"
            )
        if "@" in self.host:
            raise ValueError(
                "a URI must not hold a login; configure credentials instead"
            )
        self.root = parts["root"].rstrip("/") or "/"
        self.max_connections = max_connections
        self.credentials = credentials or self.host.partition(":")[0]
        self.run_token = uuid.uuid4().hex
        self.is_resumed = False
        self._is_working_tree = False

    def __repr__(self) -> str:
        return f"Tree({self.uri!r})"

    @property
    def uri(self) -> str:
        return f"{self.scheme}://{self.host}{self.root}"

    @property
    def is_working_tree(self) -> bool:
        """Whether this run made the tree, and so may remove files from it."""
        return self._is_working_tree

    def locate(self, path: str) -> str:
        """The full URI of a path in this tree."""
        return f"{self.scheme}://{self.host}{self.root.rstrip('/')}/{path}"

    def subtree(self, name: str, max_connections: int | None = None) -> Tree:
        """The tree whose root is the folder ``name`` directly in this one."""
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"not a folder name: {name!r}")
        limit = self.max_connections if max_connections is None else max_connections
        tree = Tree(self.locate(name), limit, self.credentials)
        tree._is_working_tree = self._is_working_tree
        return tree.for_run(self.run_token, self.is_resumed)

    def for_run(self, token: str, is_resumed: bool) -> Tree:
        """This tree for the run whose hidden files are named by ``token``."""
        tree = copy.copy(self)
        tree.run_token, tree.is_resumed = token, is_resumed
        return tree

    def new_working_tree(self, purpose: str) -> Tree:
        """Make an empty folder with a unique name in this tree, for this run to use freely."""
        tree = self.subtree(f"{purpose}-{uuid.uuid4().hex}")
        tree._is_working_tree = True
        with tree.connect() as storage:
            storage.make_folders("")
        return tree

    def connect(self) -> Storage:
        return _STORAGE_BY_SCHEME[self.scheme](self)


def split_file_uri(uri: str) -> tuple[Tree, str]:
    """The folder that holds a file, and the file's name."""
    file = Tree(uri)
    folder, name = posixpath.split(file.root)
    return Tree(f"{file.scheme}://{file.host}{folder}"), name
