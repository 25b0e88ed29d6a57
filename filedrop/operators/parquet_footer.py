"""Build a merged footer for concatenated Parquet files.

Parquet readers locate data only through the offsets in the final footer. Files with the same schema
can therefore be merged without decoding any rows: concatenate their bytes, then append a footer that
lists all their row groups at the new offsets. Footers use the Thrift compact protocol, of which this
module implements just enough to rewrite integers and pass everything else through. Each part's row
groups are relocated and encoded in a separate task, so the task that finalizes the file only copies bytes.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

from filedrop.storage.codecs import PARQUET_MAGIC

# Type IDs in the Thrift compact protocol.
_TRUE, _FALSE, _BYTE, _I16, _I32, _I64, _DOUBLE, _BINARY, _LIST, _SET, _MAP, _STRUCT = (
    range(1, 13)
)

# Field IDs from parquet.thrift.
_FILE_ROWS, _FILE_ROW_GROUPS = 3, 4
_GROUP_COLUMNS = 1
_GROUP_ROWS = 3
_GROUP_OFFSET = 5
_GROUP_ORDINAL = 7
_COLUMN_OFFSET = 2
_COLUMN_DETAILS = 3
_COLUMN_PAGE_INDEXES = (4, 5, 6, 7)
_COLUMN_METADATA_OFFSET_FIELDS = (9, 10, 11, 14)

_TRAILER_BYTES = 4 + len(PARQUET_MAGIC)


def read_footer(stream: BinaryIO, end_offset: int) -> bytes:
    """Read the encoded footer of the Parquet file that ends at ``end_offset`` in the stream."""
    stream.seek(end_offset - _TRAILER_BYTES)
    trailer = stream.read(_TRAILER_BYTES)
    if not trailer.endswith(PARQUET_MAGIC):
        raise ValueError("only complete, unencrypted Parquet files can be joined")
    footer_length = int.from_bytes(trailer[:4], "little")
    stream.seek(end_offset - _TRAILER_BYTES - footer_length)
    return stream.read(footer_length)


def relocate_row_groups(footer: bytes, offset_delta: int) -> tuple[bytes, int, int]:
    """Shift the offsets of a part's non-empty row groups by ``offset_delta`` bytes.

    Return the encoded row groups, the number of row groups and their total row count.
    """
    _, (_, row_groups) = _decode(io.BytesIO(footer), _STRUCT)[_FILE_ROW_GROUPS]
    row_groups = [
        _relocate_row_group(row_group, offset_delta)
        for row_group in row_groups
        if row_group[_GROUP_ROWS][1]
    ]
    encoded = b"".join(_encode(_STRUCT, row_group) for row_group in row_groups)
    return (
        encoded,
        len(row_groups),
        sum(row_group[_GROUP_ROWS][1] for row_group in row_groups),
    )


def build_merged_footer(
    template: bytes, row_groups: Iterable[bytes], n_groups: int, n_rows: int
) -> Iterator[bytes]:
    """Yield the footer and trailer for all relocated row groups, using any part's footer as ``template``."""
    fields = _decode(io.BytesIO(template), _STRUCT)
    fields |= {_FILE_ROWS: (_I64, n_rows), _FILE_ROW_GROUPS: (_LIST, (_STRUCT, []))}
    # Both halves encode an empty row group list. Strip two bytes from each: the list header, plus the
    # stop byte (head) or the field header (tail).
    head = _encode(
        _STRUCT,
        {
            field_id: fields[field_id]
            for field_id in fields
            if field_id <= _FILE_ROW_GROUPS
        },
    )[:-2]
    tail = _encode(
        _STRUCT,
        {
            field_id: fields[field_id]
            for field_id in fields
            if field_id >= _FILE_ROW_GROUPS
        },
    )[2:]
    footer_length = 0
    for chunk in chain(
        [head, _encode_list_header(_STRUCT, n_groups)], row_groups, [tail]
    ):
        footer_length += len(chunk)
        yield chunk
    yield footer_length.to_bytes(4, "little") + PARQUET_MAGIC


def _relocate_row_group(row_group: dict, offset_delta: int) -> dict:
    _shift_offsets(row_group, [_GROUP_OFFSET], offset_delta)
    row_group.pop(_GROUP_ORDINAL, None)
    _, (_, columns) = row_group[_GROUP_COLUMNS]
    for column in columns:
        _shift_offsets(column, [_COLUMN_OFFSET], offset_delta)
        _shift_offsets(
            column[_COLUMN_DETAILS][1], _COLUMN_METADATA_OFFSET_FIELDS, offset_delta
        )
        # Drop the optional page indexes: they are stored outside the footer and contain their own offsets.
        for field_id in _COLUMN_PAGE_INDEXES:
            column.pop(field_id, None)
    return row_group


def _shift_offsets(struct: dict, field_ids: Iterable[int], offset_delta: int) -> None:
    for field_id in field_ids:
        if field_id in struct and struct[field_id][1] > 0:
            struct[field_id] = _I64, struct[field_id][1] + offset_delta


def _decode(stream: BinaryIO, type_id: int):
    """Decode a Thrift value to an int, bytes, ``(item_type, items)`` or ``{field_id: (field_type, value)}``."""
    if type_id in (_I16, _I32, _I64):
        zigzag = _decode_varint(stream)
        return (zigzag >> 1) ^ -(zigzag & 1)
    if type_id == _BINARY:
        return stream.read(_decode_varint(stream))
    if type_id in (_LIST, _SET):
        count, item_type = divmod(stream.read(1)[0], 16)
        count = _decode_varint(stream) if count == 15 else count
        return item_type, [_decode(stream, item_type) for _ in range(count)]
    if type_id == _STRUCT:
        fields, field_id = {}, 0
        while header := stream.read(1)[0]:
            id_delta, field_type = divmod(header, 16)
            field_id = field_id + id_delta if id_delta else _decode(stream, _I16)
            fields[field_id] = field_type, (
                b"" if field_type in (_TRUE, _FALSE) else _decode(stream, field_type)
            )
        return fields
    if type_id == _MAP:
        raise ValueError("Parquet footers hold no maps")
    return stream.read(8 if type_id == _DOUBLE else 1)


def _encode(type_id: int, value) -> bytes:
    if type_id in (_I16, _I32, _I64):
        return _encode_varint((value << 1) ^ (value >> 63))
    if type_id == _BINARY:
        return _encode_varint(len(value)) + value
    if type_id in (_LIST, _SET):
        item_type, items = value
        return b"".join(
            [
                _encode_list_header(item_type, len(items)),
                *(_encode(item_type, item) for item in items),
            ]
        )
    if type_id == _STRUCT:
        parts, previous_id = [], 0
        for field_id, (field_type, field_value) in sorted(value.items()):
            id_delta = field_id - previous_id
            previous_id = field_id
            header = (
                bytes([id_delta * 16 + field_type])
                if id_delta <= 15
                else bytes([field_type]) + _encode(_I16, field_id)
            )
            parts += header, _encode(field_type, field_value)
        return b"".join([*parts, b"\0"])
    return value


def _encode_list_header(item_type: int, count: int) -> bytes:
    return bytes([min(count, 15) * 16 + item_type]) + (
        _encode_varint(count) if count >= 15 else b""
    )


def _decode_varint(stream: BinaryIO) -> int:
    number = shift = 0
    while (byte := stream.read(1)[0]) & 0x80:
        number = number | (byte & 0x7F) << shift
        shift = shift + 7
    return number | byte << shift


def _encode_varint(number: int) -> bytes:
    encoded = bytearray()
    while number > 0x7F:
        encoded.append(number & 0x7F | 0x80)
        number >>= 7
    return bytes([*encoded, number])
