"""Read secrets from the deployment environment at the point of use.

Only the name of a credential set is serialized with a job. Secret values never appear in a
DataFrame, query plan, receipt or log.
"""

from __future__ import annotations

import os
import re
from pathlib import Path

SECRETS_DIR_ENV_VAR = "FILEDROP_SECRETS_DIR"


def secret(credentials: str, field: str) -> str | None:
    """Return one field of a named credential set, or None if it is not configured.

    ``secret("files.example", "password")`` reads the environment variable
    ``FILEDROP_FILES_EXAMPLE_PASSWORD``, falling back to the file ``files.example/password``
    under ``FILEDROP_SECRETS_DIR``.
    """
    env_var = re.sub(r"[^A-Z0-9]", "_", f"filedrop_{credentials}_{field}".upper())
    if value := os.environ.get(env_var):
        return value
    if secrets_dir := os.environ.get(SECRETS_DIR_ENV_VAR):
        secret_file = Path(secrets_dir, credentials, field)
        if secret_file.is_file():
            return secret_file.read_text(encoding="utf-8").rstrip("\r\n")
    return None


def private_key(credentials: str) -> str | None:
    """Return the private key, unescaping the newlines that single-line secret stores encode as ``\\n``."""
    key_text = secret(credentials, "private_key")
    return key_text and key_text.replace("\\n", "\n")
