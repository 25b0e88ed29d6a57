"""A fake ``paramiko`` package that serves local folders without opening a socket."""

from __future__ import annotations

import io
import os
from types import SimpleNamespace

# The only host in the fake's known_hosts; the hostname is fictitious.
KNOWN_HOST = "files.example"

logins: list[dict] = []


class SSHException(Exception):
    pass


class RejectPolicy:
    pass


class _Key:
    """Fake private key that loads from any text whose first line is the key's class name."""

    @classmethod
    def from_private_key(cls, stream, password=None):
        if stream.readline() != f"{cls.__name__}\n":
            raise SSHException("not a key of this type")
        return cls()


class Ed25519Key(_Key):
    pass


class ECDSAKey(_Key):
    pass


class RSAKey(_Key):
    pass


class _File(io.FileIO):
    def set_pipelined(self, pipelined: bool) -> None:
        pass

    def readv(self, chunks):
        for offset, size in chunks:
            self.seek(offset)
            yield self.read(size)

    def stat(self):
        return os.fstat(self.fileno())


class _Sftp:
    """Fake SFTP client. Like a real server, it reports every error but "no such file" as a generic failure."""

    def __getattr__(self, name: str):
        operation = {"posix_rename": os.replace, "open": _File}.get(name) or getattr(
            os, name
        )

        def wrapper(*args):
            try:
                if name == "rename" and os.path.exists(args[1]):
                    raise FileExistsError
                return operation(*args)
            except (FileNotFoundError, NotADirectoryError):
                raise FileNotFoundError(2, "No such file") from None
            except OSError:
                raise OSError("Failure") from None

        return wrapper

    def listdir_iter(self, folder: str):
        for entry in list(self.scandir(folder)):
            info = entry.stat()
            yield SimpleNamespace(
                filename=entry.name,
                st_mode=info.st_mode,
                st_size=info.st_size,
                st_mtime=int(info.st_mtime),
            )


class SSHClient:
    def __init__(self):
        self._policy = self._transport = None

    def load_system_host_keys(self, filename=None) -> None:
        pass

    def set_missing_host_key_policy(self, policy) -> None:
        self._policy = policy

    def connect(self, host: str, **connect_kwargs) -> None:
        logins.append({"host": host, **connect_kwargs})
        if host != KNOWN_HOST and isinstance(self._policy, RejectPolicy):
            raise SSHException(f"Server {host!r} not found in known_hosts")
        self._transport = SimpleNamespace(is_active=lambda: True)

    def get_transport(self):
        return self._transport

    def open_sftp(self) -> _Sftp:
        return _Sftp()

    def close(self) -> None:
        self._transport = None
