"""Streaming gzip and bzip2 codecs. Both formats allow concatenated members in a single file."""

from __future__ import annotations

import bz2
import zlib
from collections.abc import Iterable, Iterator

# Magic bytes that identify each file format.
GZIP_MAGIC = b"\x1f\x8b"
BZIP2_MAGIC = b"BZh"
PARQUET_MAGIC = b"PAR1"

# Maximum size of a decompressed chunk, regardless of the input's compression ratio.
DECOMPRESS_CHUNK_BYTES = 1024 * 1024

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSORS = {
    "gzip": lambda: zlib.compressobj(wbits=_GZIP_WBITS),
    "bzip2": bz2.BZ2Compressor,
}
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(_GZIP_WBITS),
    "bzip2": bz2.BZ2Decompressor,
}


class CorruptFileError(ValueError):
    """Raised when the input is corrupt or truncated and cannot be fully decompressed."""


def pack(chunks: Iterable[bytes], codec: str) -> Iterator[bytes]:
    """Compress chunks into a single complete member."""
    if codec == "none":
        yield from chunks
        return
    compressor = _COMPRESSORS[codec]()
    yield from map(compressor.compress, chunks)
    yield compressor.flush()


def decompress_chunks(chunks: Iterable[bytes], codec: str) -> Iterator[bytes]:
    """Decompress chunks, which must form complete members with valid checksums."""
    if codec == "none":
        yield from chunks
        return
    decompressor, has_more = None, False
    for data in chunks:
        while data or has_more:
            decompressor = decompressor or _DECOMPRESSORS[codec]()
            try:
                decompressed = decompressor.decompress(data, DECOMPRESS_CHUNK_BYTES)
            except (zlib.error, OSError) as error:
                raise CorruptFileError(str(error)) from error
            yield decompressed
            has_more = (
                len(decompressed) == DECOMPRESS_CHUNK_BYTES and not decompressor.eof
            )
            # zlib returns unprocessed input in unconsumed_tail; bz2 buffers it internally.
            data = (
                decompressor.unused_data
                if decompressor.eof
                else getattr(decompressor, "unconsumed_tail", b"")
            )
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise CorruptFileError("the file ends inside a compressed member")
