"""SFTP storage backend. Requires the optional ``paramiko`` package."""

from __future__ import annotations

import io
import posixpath
import stat
from collections.abc import Iterator
from contextlib import suppress
from typing import TYPE_CHECKING, BinaryIO

from filedrop.storage.base import Entry, Storage
from filedrop.storage.credentials import private_key, secret

if TYPE_CHECKING:
    from filedrop.storage.tree import Tree

DEFAULT_PORT = 22
TIMEOUT_SECONDS = 60
READ_AHEAD_BYTES = 4 * 1024 * 1024


def _import_paramiko():
    try:
        import paramiko
    except ImportError as error:
        raise ImportError(
            "sftp:// trees need the paramiko package on every executor"
        ) from error
    return paramiko


def _build_auth_kwargs(credentials: str) -> dict:
    """Build SSH authentication arguments, using a private key if configured and a password otherwise."""
    paramiko = _import_paramiko()
    auth_kwargs = {"username": secret(credentials, "username")}
    key_text = private_key(credentials)
    if not key_text:
        return auth_kwargs | {"password": secret(credentials, "password")}
    for key_type in (paramiko.Ed25519Key, paramiko.ECDSAKey, paramiko.RSAKey):
        with suppress(paramiko.SSHException):
            key = key_type.from_private_key(
                io.StringIO(key_text), secret(credentials, "passphrase")
            )
            return auth_kwargs | {"pkey": key}
    raise PermissionError(f"the private key of {credentials} cannot be loaded")


def _entry_from_attributes(name: str, attributes) -> Entry:
    if stat.S_ISDIR(attributes.st_mode or 0):
        return Entry(name, True)
    return Entry(name, False, attributes.st_size, attributes.st_mtime)


class _PipelinedReader(io.RawIOBase):
    """A reader that pipelines the requests for a whole buffer, avoiding a blocking round trip every 32 kB."""

    def __init__(self, file):
        self._file = file
        self._size = file.stat().st_size
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._size)[whence]
        return self._position

    def readinto(self, buffer) -> int:
        read_size = min(len(buffer), (self._size or 0) - self._position)
        self._file.seek(self._position)
        data = (
            b"".join(self._file.readv([(self._position, read_size)]))
            if read_size > 0
            else self._file.read(len(buffer))
        )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


class SftpStorage(Storage):
    """SFTP storage over a single SSH connection. Servers with unknown host keys are rejected."""

    writes_in_place = True

    def __init__(self, tree: Tree):
        super().__init__(tree)
        paramiko = _import_paramiko()
        host, _, port = tree.host.partition(":")
        self._client = paramiko.SSHClient()
        self._client.load_system_host_keys(secret(tree.credentials, "known_hosts_file"))
        self._client.set_missing_host_key_policy(paramiko.RejectPolicy())
        try:
            self._client.connect(
                host,
                port=int(port or DEFAULT_PORT),
                timeout=TIMEOUT_SECONDS,
                allow_agent=False,
                look_for_keys=False,
                **_build_auth_kwargs(tree.credentials),
            )
            self._sftp = self._client.open_sftp()
        except (paramiko.SSHException, OSError) as error:
            self._client.close()
            raise ConnectionError(f"cannot log in to {host}: {error}") from error

    @property
    def connected(self) -> bool:
        transport = self._client.get_transport()
        return transport is not None and transport.is_active()

    def close(self) -> None:
        self._client.close()

    def stat(self, path: str) -> Entry | None:
        try:
            return _entry_from_attributes(
                posixpath.basename(path), self._sftp.stat(self._full(path))
            )
        except FileNotFoundError:
            return None

    def entries(self, folder: str) -> Iterator[Entry]:
        return (
            _entry_from_attributes(attrs.filename, attrs)
            for attrs in self._sftp.listdir_iter(self._full(folder))
        )

    def is_empty(self, folder: str) -> bool:
        # Exhaust the streamed listing, or its pending responses would be mistaken for replies to later requests.
        return sum(1 for _ in self.entries(folder)) == 0

    def open(self, path: str) -> BinaryIO:
        return io.BufferedReader(
            _PipelinedReader(self._sftp.open(self._full(path), "rb")), READ_AHEAD_BYTES
        )

    def open_in_place(self, path: str) -> BinaryIO:
        return self._sftp.open(self._full(path), "r+b")

    def set_modified_time(self, path: str, seconds: int) -> None:
        self._sftp.utime(self._full(path), (seconds, seconds))

    def make_folders(self, folder: str) -> None:
        self._make_absolute(self._full(folder))

    def _make_absolute(self, folder: str) -> None:
        with suppress(FileNotFoundError):
            self._sftp.stat(folder)
            return
        self._make_absolute(posixpath.dirname(folder))
        try:
            self._sftp.mkdir(folder)
        except OSError:
            # A concurrent task may have created the directory; if not, stat raises.
            self._sftp.stat(folder)

    def _create(self, path: str) -> BinaryIO:
        out = self._sftp.open(self._full(path), "wb")
        out.set_pipelined(True)
        return out

    def _rename(self, src: str, dest: str) -> None:
        # Overwriting requires the POSIX rename extension, which not all servers support.
        rename = self._sftp.posix_rename if self.stat(dest) else self._sftp.rename
        rename(self._full(src), self._full(dest))

    def _remove_file(self, path: str) -> None:
        self._sftp.remove(self._full(path))

    def _remove_if_empty(self, folder: str) -> bool:
        try:
            self._sftp.rmdir(self._full(folder))
        except OSError:
            if self.is_empty(folder):
                raise
            return False
        return True
