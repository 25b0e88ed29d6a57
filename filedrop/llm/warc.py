"""Read WARC web archives (ISO 28500) into a DataFrame of captures."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

from filedrop.functions.sql import sql_text
from filedrop.operators.tasks import (
    ConnectionCache,
    flat_map_files,
    repartition_by_lane,
    with_defaults,
)
from filedrop.storage.base import read_chunks
from filedrop.trees import STORE, Trees

_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_MAX_HEADER_BYTES = 1 << 20


def read_warc(files: DataFrame, trees: Trees) -> DataFrame:
    """Read the archive at each ``path`` into one row per record: ``tree``, ``path``, raw ``record`` and ``error``.

    Archives ending in ``.gz`` are decompressed. Each archive is streamed by a single task, one record at a time.
    A corrupt or missing archive yields any records read before the failure, then one row with the ``error``.
    """

    def read_records(
        connections: ConnectionCache, tree: str, path: str
    ) -> Iterator[list[tuple]]:
        try:
            with connections[tree].open(path) as raw:
                stream = (
                    gzip.GzipFile(fileobj=raw)
                    if path.endswith(".gz")
                    else io.BufferedReader(raw)
                )
                yield from ([(record, None)] for record in _split_records(stream))
        except (OSError, EOFError, zlib.error) as error:
            yield [(None, str(error))]

    archives = repartition_by_lane(
        with_defaults(files, tree=STORE).select("tree", "path").dropna().distinct(),
        trees,
    )
    key_cols = ["tree", "path"]
    output_schema = "record BINARY, error STRING"
    return flat_map_files(
        archives,
        trees,
        read_records,
        key_cols,
        output_schema,
        key_cols,
        lambda page: len(page[0][0] or b""),
    )


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    header_bytes = b""
    while line := stream.readline(_MAX_HEADER_BYTES):
        header_bytes = (header_bytes + line).lstrip(b"\r\n")
        if header_bytes and (
            not header_bytes.startswith(b"WARC/")
            or len(header_bytes) >= _MAX_HEADER_BYTES
        ):
            raise OSError("no record begins where one should")
        if header_bytes and line == b"\r\n":
            if not (length_match := _CONTENT_LENGTH.search(header_bytes)):
                raise OSError("a record has no Content-Length")
            yield b"".join([header_bytes, *read_chunks(stream, int(length_match[1]))])
            header_bytes = b""
    if header_bytes:
        raise OSError("the file ends inside a record's header")


def header(headers: str, name: str) -> str:
    """Return SQL for the first value of the lower-case ``name`` in a header array, or null if missing or empty."""
    return (
        f"nullif(get(filter({headers}, field -> field.name = '{name}'), 0).value, '')"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each raw ``record`` using only built-in Spark functions.

    Returns ``record_id``, ``warc_type``, ``url``, ``captured_at``, ``profile`` and ``truncated``, plus the HTTP
    response's ``status``, ``headers`` (in order, with lower-case names) and ``payload``. If the content block is not
    an HTTP response, the whole block is the payload. A block shorter than its declared length is ``truncated``.
    Missing or unparseable values are null, and a missing id defaults to the record's digest. Other columns are ignored.
    """

    def header_text_sql(data: str) -> str:
        return f"substring_index(string({data}), '\r\n\r\n', 1)"

    def header_fields_sql(header_text: str) -> str:
        lines_sql = f"split(regexp_replace({header_text}, '\r\n[ \t]+', ' '), '\r\n')"
        return f"""transform(filter({lines_sql}, (line, i) -> i > 0 AND contains(line, ':')), line -> struct(
            lower(trim(substring_index(line, ':', 1))) AS name,
            btrim(substr(line, instr(line, ':') + 1), ' \t') AS value))"""

    content_length_sql = f"try_cast({header('fields', 'content-length')} AS INT)"
    status_sql = f"try_cast(regexp_extract(http, {sql_text(r'^HTTP/[0-9.]+ +([0-9]{3})')}) AS INT)"
    return (
        records.selectExpr(
            "binary(record) AS record", f"{header_text_sql('record')} AS head"
        )
        .selectExpr(
            "record",
            "octet_length(head) AS skipped",
            f"{header_fields_sql('head')} AS fields",
        )
        .selectExpr(
            "*",
            f"substring(record, skipped + 5, nvl({content_length_sql}, length(record))) AS block",
        )
        .selectExpr(
            "*",
            f"if(startswith(string(block), 'HTTP/'), {header_text_sql('block')}, NULL) AS http",
        )
        .selectExpr(
            f"nvl({header('fields', 'warc-record-id')}, concat('<urn:sha1:', sha1(record), '>')) AS record_id",
            f"lower({header('fields', 'warc-type')}) AS warc_type",
            f"btrim({header('fields', 'warc-target-uri')}, '<>') AS url",
            f"try_cast({header('fields', 'warc-date')} AS TIMESTAMP) AS captured_at",
            f"{header('fields', 'warc-profile')} AS profile",
            f"{header('fields', 'warc-truncated')} IS NOT NULL OR (length(block) < {content_length_sql}) IS TRUE AS truncated",
            f"{status_sql} AS status",
            f"{header_fields_sql('http')} AS headers",
            "substring(block, nvl(octet_length(http) + 5, 1)) AS payload",
        )
    )
