"""Unoptimized pure-Python reference implementation of the parsing rules for inbound files."""

from __future__ import annotations

import gzip
import json
import re
import zlib
from collections.abc import Iterator
from datetime import datetime

from tests.support import read_table_rows

FIELDS = ["member_code", "segment", "points", "updated_at"]
NULL_FIELDS = (None,) * len(FIELDS)


def gunzip(data: bytes) -> bytes | None:
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        return None


def data_files(data_dir: str) -> Iterator[tuple[dict, str, list[str] | None]]:
    """Yield ``(feed, name, lines)`` for each data file of each inbound feed; ``lines`` is None if unreadable."""
    files_by_folder: dict[tuple, list] = {}
    for file in read_table_rows(data_dir, "remote_files"):
        folder, _, name = file["path"].rpartition("/")
        if (
            folder
            and not file["is_dir"]
            and name.endswith((".csv", ".csv.gz", ".json", ".json.gz"))
        ):
            files_by_folder.setdefault((file["endpoint_id"], folder), []).append(
                (name, file["content"] or b"")
            )
    for feed in read_table_rows(data_dir, "feeds"):
        if feed["direction"] == "inbound":
            for name, content in files_by_folder.get(
                (feed["endpoint_id"], feed["remote_dir"].rstrip("/")), []
            ):
                yield feed, name, decode_lines(
                    gunzip(content) if name.endswith(".gz") else content,
                    feed["encoding"],
                )


def decode_lines(data: bytes | None, encoding: str | None) -> list[str] | None:
    if data is None:
        return None
    try:
        text = data.decode("shift_jis" if encoding == "Shift_JIS" else "utf-8")
    except UnicodeDecodeError:
        return None
    lines = re.split("\r?\n", text.removeprefix("\N{BYTE ORDER MARK}"))
    return lines if lines[-1] else lines[:-1]


def parse_csv_line(line: str, sep: str) -> list[str] | None:
    field_pattern = rf'("(?:[^"]|"")*"|(?:(?!{re.escape(sep)})[^"])*)'
    match = re.fullmatch(re.escape(sep).join([field_pattern] * len(FIELDS)), line)
    return match and [
        text[1:-1].replace('""', '"') if text.startswith('"') else text
        for text in match.groups()
    ]


class _RawJsonNumber(str):
    """The unparsed source text of a JSON number."""


def parse_json_line(line: str) -> list[str | None] | None:
    try:
        record = json.loads(
            line,
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=int,
        )
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    raw_values = [record.get(name) for name in FIELDS]
    expected_types = [_RawJsonNumber if name == "points" else str for name in FIELDS]
    return (
        raw_values
        if all(
            value is None or type(value) is expected
            for value, expected in zip(raw_values, expected_types)
        )
        else None
    )


def cast_fields(raw_values: list[str | None] | None) -> tuple | None:
    """Validate and cast the raw field values, returning None if the record is invalid."""
    if raw_values is None:
        return None
    member_code, segment, points, updated_at = (value or None for value in raw_values)
    if not member_code or not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", updated_at or "", re.ASCII
    ):
        return None
    if points and not re.fullmatch(r"-?[0-9]{1,9}", points):
        return None
    try:
        return (
            member_code,
            segment,
            points and int(points),
            datetime.strptime(updated_at, "%Y-%m-%d %H:%M:%S"),
        )
    except ValueError:
        return None


def records(data_dir: str) -> Iterator[tuple]:
    """Yield ``(feed_id, name, line_no, status, *fields)`` for each record and each unreadable file."""
    for feed, name, lines in data_files(data_dir):
        is_csv = name.removesuffix(".gz").endswith(".csv")
        if lines is None:
            yield feed["feed_id"], name, 0, "unreadable", *NULL_FIELDS
        for line_no, line in enumerate(lines or [], 1):
            if line and not (line_no == 1 and is_csv and feed["header"]):
                fields = cast_fields(
                    parse_csv_line(line, feed["sep"] or ",")
                    if is_csv
                    else parse_json_line(line)
                )
                yield feed["feed_id"], name, line_no, "good" if fields else "bad", *(
                    fields or NULL_FIELDS
                )


def read_valid_records(data_dir: str) -> list[tuple]:
    return [
        (*record[:3], *record[4:])
        for record in records(data_dir)
        if record[3] == "good"
    ]


def sum_or_none(values) -> int | None:
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None
