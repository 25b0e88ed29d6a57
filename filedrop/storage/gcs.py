"""Google Cloud Storage backend. Service account keys and striped uploads require ``google-cloud-storage``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC
from functools import cached_property
from importlib import import_module
from itertools import batched, count

from pyarrow import fs

from filedrop.storage.buckets import ArrowStorage, as_os_errors
from filedrop.storage.credentials import private_key, secret

_TOKEN_URI = "https://oauth2.googleapis.com/token"
_SCOPE = "https://www.googleapis.com/auth/devstorage.read_write"

# GCS limit on the number of source objects per compose request.
_MAX_COMPOSE_SOURCES = 32


class GcsStorage(ArrowStorage):
    """GCS storage. Falls back to Application Default Credentials if no key is configured."""

    _opened: fs.FileSystem | None = None

    @cached_property
    def _account(self):
        credentials_name = self._tree.credentials
        if not (key := private_key(credentials_name)):
            return None
        account_info = {
            field: secret(credentials_name, field)
            for field in ("client_email", "private_key_id", "project_id")
        }
        credentials_cls = import_module("google.oauth2.service_account").Credentials
        account_info |= {"private_key": key, "token_uri": _TOKEN_URI}
        return credentials_cls.from_service_account_info(account_info, scopes=[_SCOPE])

    @property
    def _system(self) -> fs.FileSystem:
        """The Arrow file system, recreated on token expiry because Arrow accepts a token but not a key."""
        account, auth_kwargs = self._account, {}
        if account and not account.valid:
            request = import_module("google.auth.transport.requests").Request()
            with as_os_errors():
                account.refresh(request)
            self._opened = None
        if self._opened is None:
            if account:
                expiry = account.expiry.replace(tzinfo=UTC)
                auth_kwargs = {
                    "access_token": account.token,
                    "credential_token_expiration": expiry,
                }
            self._opened = fs.GcsFileSystem(
                project_id=secret(self._tree.credentials, "project_id"), **auth_kwargs
            )
        return self._opened

    @cached_property
    def _bucket(self):
        # Give the client its own copy of the credentials so its refreshes don't mask an expired Arrow token.
        account = self._account and self._account.with_scopes([_SCOPE])
        client = import_module("google.cloud.storage").Client(
            secret(self._tree.credentials, "project_id"), account
        )
        return client.bucket(self._tree.host)

    def begin_striped(self, path: str) -> str:
        return "stripe"

    def write_stripe(
        self,
        path: str,
        upload_id: str,
        number: int,
        offset: int,
        chunks: Iterable[bytes],
    ) -> str:
        with self.create(
            stripe_path := self.partial_name(path, f"{upload_id}{number}")
        ) as out:
            for chunk in chunks:
                out.write(chunk)
        return stripe_path

    def complete_striped(
        self, path: str, upload_id: str, tags: Sequence[str], size: int
    ) -> None:
        """Compose the stripes server-side, in multiple rounds if they exceed the per-request limit."""
        part_numbers = count(len(tags))
        while len(tags) > 1:
            groups = list(batched(tags, _MAX_COMPOSE_SOURCES))
            tags = [
                self._compose(
                    group, self.partial_name(path, f"{upload_id}{next(part_numbers)}")
                )
                for group in groups
            ]
        self.complete(tags[0], path, size)
        self.abandon_striped(path, upload_id, next(part_numbers))

    def abandon_striped(self, path: str, upload_id: str, n_stripes: int) -> None:
        # Also delete intermediate composite objects, which are numbered after the last stripe.
        for number in range(n_stripes + n_stripes // (_MAX_COMPOSE_SOURCES - 1) + 3):
            self.abandon(path, f"{upload_id}{number}")

    def _compose(self, sources: Sequence[str], target: str) -> str:
        bucket = self._bucket
        with as_os_errors():
            bucket.blob(self._key(target)).compose(
                [bucket.blob(self._key(source)) for source in sources]
            )
        return target
