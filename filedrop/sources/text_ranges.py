"""Read a byte range of a text file within one task: align its boundaries and split it into lines."""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

from filedrop.storage import read_chunks
from filedrop.storage.codecs import decompress_chunks

# (marker, offset into the marker) per codec. Splits fall after a line feed or before a compressed member.
_SPLIT_MARKERS = {
    "none": (b"\n", 1),
    "gzip": (b"\x1f\x8b\x08\x00\x00\x00\x00\x00", 0),
    "bzip2": (b"BZh91AY&SY", 0),
}


@dataclass
class TextFile:
    """An open text file. If ``quote`` is set, line breaks inside quoted fields do not end a line."""

    stream: BinaryIO
    size: int
    codec: str
    encoding: str
    quote: str | None = None
    escape: str | None = None
    sep: str | None = None

    @classmethod
    def of_bytes(
        cls, content: bytes, codec: str, encoding: str, **quote_options: str
    ) -> TextFile:
        return cls(io.BytesIO(content), len(content), codec, encoding, **quote_options)

    def cuts(
        self,
        start: int,
        end: int,
        starts_in_quotes: bool = False,
        ends_in_quotes: bool = False,
    ) -> tuple[int, int]:
        """Advance both boundaries of a range to the next valid split points.

        Adjacent ranges align their shared boundary identically, so every line belongs to exactly one.
        The flags indicate whether the next line feed after each boundary is inside a quoted field.
        """
        if start and self._next_mark(start, give_up_at=end) >= end:
            return start, start
        return self._cut_at(start, starts_in_quotes), self._cut_at(end, ends_in_quotes)

    def _cut_at(self, position: int, in_quotes: bool) -> int:
        if position == 0 or position >= self.size:
            return min(position, self.size)
        split_point = self._next_mark(position, self.size)
        while in_quotes and split_point < self.size:
            line_end = self._next_mark(split_point + 1, self.size)
            self.stream.seek(split_point)
            in_quotes = not self.flips_quoting(
                self.stream.read(line_end - split_point).decode(self.encoding)
            )
            split_point = line_end
        return split_point

    def _next_mark(self, position: int, give_up_at: int) -> int:
        marker, marker_offset = _SPLIT_MARKERS[self.codec]
        offset, buffer = position - marker_offset, b""
        self.stream.seek(offset)
        for chunk in read_chunks(self.stream):
            buffer += chunk
            if (match_index := buffer.find(marker)) >= 0:
                return offset + match_index + marker_offset
            scanned_bytes = max(len(buffer) - len(marker), 0)
            offset = offset + scanned_bytes
            buffer = buffer[scanned_bytes:]
            if offset >= give_up_at:
                break
        return self.size

    def flips_quoting(self, line: str) -> bool:
        """Return whether the line has an odd number of quotes that are neither escaped nor part of a separator."""
        if not self.quote or self.quote not in line:
            return False
        if self.sep and self.quote in self.sep:
            line = line.replace(self.quote + self.sep + self.quote, "")
        if self.escape and self.escape != self.quote and self.escape in line:
            line = re.sub(re.escape(self.escape) + ".", "", line)
        return line.count(self.quote) % 2 == 1

    def _texts(self, start: int, end: int) -> Iterator[str]:
        """Yield decoded chunks that each end with a line feed, except possibly the last."""
        self.stream.seek(start)
        decoded_chunks = codecs.iterdecode(
            decompress_chunks(read_chunks(self.stream, end - start), self.codec),
            self.encoding,
        )
        partial_line = []
        for index, text in enumerate(decoded_chunks):
            if start == index == 0:
                text = text.removeprefix("\N{BYTE ORDER MARK}")
            complete_lines, line_feed, remainder = text.rpartition("\n")
            if line_feed:
                yield "".join([*partial_line, complete_lines, line_feed])
                partial_line = []
            partial_line.append(remainder)
        if last_line := "".join(partial_line):
            yield last_line

    def count(self, start: int, end: int) -> tuple[int, int, bool]:
        """Count the lines that start in a range, for both possible initial quote states.

        Returns (count if starting outside quotes, count if starting inside, whether the state toggles).
        """
        line_counts, toggled = [0, 0], False
        for text in self._texts(start, end):
            if self.quote and self.quote in text:
                for line in text.removesuffix("\n").split("\n"):
                    line_counts[toggled] += 1
                    toggled ^= self.flips_quoting(line)
            else:
                line_counts[toggled] += text.count("\n") or 1
        return *line_counts, toggled

    def pages(self, start: int, end: int) -> Iterator[list[str]]:
        """Yield pages of the lines between two split points, without their trailing LF or CRLF."""
        pending_lines: list[str] = []
        for text in self._texts(start, end):
            if not text.endswith("\n"):
                pending_lines.append(text)
            elif pending_lines or (self.quote and self.quote in text):
                page = []
                for line in text[:-1].split("\n"):
                    in_quotes = bool(pending_lines) != self.flips_quoting(line)
                    pending_lines.append(line)
                    if not in_quotes:
                        page.append("\n".join(pending_lines).removesuffix("\r"))
                        pending_lines = []
                yield page
            else:
                yield text.replace("\r\n", "\n")[:-1].split("\n")
        if pending_lines:
            yield ["\n".join(pending_lines)]
