"""Generate small test tables that consist mostly of edge cases.

All data is synthetic, including the corrupt files and the error messages. Values are drawn from
small pools, so path conflicts, tied timestamps and folders shared between feeds are common.
"""

from __future__ import annotations

import bz2
import gzip
import hashlib
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from filedrop.functions.times import to_epoch_seconds
from filedrop.session import parse_schema
from filedrop.sources.tables import SCHEMAS

ALL_SCHEMAS = {
    **SCHEMAS,
    "orders": "o_orderkey BIGINT, o_totalprice DOUBLE, o_orderpriority STRING",
    "lineitem": "l_orderkey BIGINT, l_extendedprice DOUBLE, l_shipdate TIMESTAMP_NTZ",
}

TEXT_PIECES = [
    "a",
    " ",
    ",",
    ";",
    "|",
    "\t",
    '"',
    "\\",
    "\r",
    "\n",
    "\r\n",
    "\\N",
    "#",
    "表",
    "ｱ",
    "①",
    "¥",
    "🙂",
    "e\u0301",
    "\x01",
]
FOLDERS = [
    "landing",
    "landing/in",
    "out box",
    "out box/[1]",
    "_deep/.er/%20",
    "日次",
    "x.csv",
    "a.csv_tmp",
    "b.parquet_tmp",
]
ENTRY_NAMES = [
    "x.csv",
    "X.csv",
    "_u.json",
    ".h.csv.gz",
    "y.json.gz",
    "z.parquet",
    "\u00e9",
    "e\u0301",
    "s *?:#",
    "in",
    "n" * 249 + ".csv",
]
STAGED_NAMES = [
    "part-0.csv.gz",
    "part-1.csv",
    "part-10.csv",
    "_SUCCESS",
    "c.json_tmp/part-0",
    "c.json_tmp/_SUCCESS",
]
MALFORMED_PATHS = [
    "",
    "/",
    "/landing",
    "landing//in",
    "landing/../x.csv",
    "./landing",
    "nul\0",
    "長" * 86,
]
FILE_NAME_PATTERNS = [
    "d_{date}.csv",
    "d_{date}.csv.gz",
    "{date}{date}.json",
    "_same.json.gz",
    "d[{date}].parquet",
    "p.parquet.gz",
]
INVALID_FILE_NAME_PATTERNS = [
    "d.CSV",
    "d.gz",
    "d.csv.gz.gz",
    "x.csv/{date}.csv",
    "x.csv",
    "d.csv/",
    "",
]

VALID_TIMESTAMP = "2025-03-01 10:00:00"
TIMESTAMP_STRINGS = [
    "2025-03-09 02:30:00",
    "2025-02-30 10:00:00",
    "2025-03-01T10:00:00",
    "2025-03-01 24:00:00",
    "",
]
POINTS_STRINGS = [
    "5",
    "-0",
    "999999999",
    "",
    "",
    "007",
    "1000000000",
    "+1",
    "1.0",
    "１",
    " 1",
]
MALFORMED_CSV_LINES = [
    "m1",
    " ",
    f'm1,a"b,1,{VALID_TIMESTAMP}',
    f'm1,"a"b,1,{VALID_TIMESTAMP}',
    f'm1,"a,1,{VALID_TIMESTAMP}',
    f"m1,a,1,{VALID_TIMESTAMP},",
]
JSON_LINE_SUFFIXES = [" ", "x", "{}", "]", ',{"points":1}]']


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.feeds = [self.feed(feed_id) for feed_id in range(1, 41)]
        self.store = self.tree()
        self.remotes = {endpoint_id: self.tree() for endpoint_id in (1, 2, 3, 9)}

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, value, probability: float = 0.85):
        return value if self.random.random() < probability else None

    def text(self) -> str | None:
        return self.maybe(
            "".join(self.random.choices(TEXT_PIECES, k=self.random.randrange(5)))
        )

    def time(self) -> datetime:
        day = datetime(2025, 2, 15) + timedelta(
            days=self.pick(0, 7, 14, 20, 21, 22, 23, 25, 27)
        )
        return day + timedelta(
            seconds=self.pick(0, 0, 1, 9000, 9600, 86399),
            microseconds=self.pick(0, 0, 999_999),
        )

    def endpoint(self) -> int:
        return self.pick(1, 1, 1, 2, 3, 4, 9)

    def path(self, tree: dict) -> str | None:
        existing = self.pick(*tree)
        generated = (
            f"{self.pick(*FOLDERS, 'new', 'new/er')}/{self.random.randrange(60)}"
        )
        return self.pick(
            existing,
            existing,
            existing + "/",
            existing + "/under",
            generated,
            generated,
            self.pick(None, *MALFORMED_PATHS),
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + [rows[0]] * (len(rows) // 3)
        )
        return self.random.sample(rows, len(rows))

    def feed(self, feed_id: int) -> tuple:
        def pick_folder() -> str:
            path = self.pick(
                *FOLDERS,
                *FOLDERS,
                f"own/{feed_id}",
                f"own/{feed_id}",
                self.pick(*MALFORMED_PATHS),
            )
            return path + self.pick("", "", "//")

        return (
            feed_id,
            self.endpoint(),
            self.pick("inbound", "outbound", "inbound", "outbound", "Inbound"),
            self.pick(pick_folder(), f"own/{feed_id}"),
            pick_folder(),
            self.pick(
                *FILE_NAME_PATTERNS,
                *FILE_NAME_PATTERNS,
                *FILE_NAME_PATTERNS,
                *INVALID_FILE_NAME_PATTERNS,
            ),
            self.pick(True, True, False, None),
            self.pick(",", ",", None, "", "\t", "||", ".", "\\"),
            self.pick(None, "UTF-8", "Shift_JIS", "shift_jis"),
            self.pick(None, None, None, "none", "gzip", "bzip2", "GZIP"),
            self.pick(None, 0, 150, -5),
            self.pick(None, 0, 7, -1, 2**31 - 1),
            self.pick(None, date(2020, 1, 1), date(2025, 3, 8), date(2026, 1, 1)),
        )

    def line(self, file_name: str, sep: str) -> str:
        member_code = self.pick("m1", "m2", "M1", " m1", "表", "")
        segment = self.pick("gold", "", "a,b", 'say "hi"', "ポ", "x\ry")
        points = self.pick("12", self.pick(*POINTS_STRINGS))
        updated_at = self.pick(VALID_TIMESTAMP, self.pick(*TIMESTAMP_STRINGS))
        if ".json" in file_name:
            points = self.pick(*[points or "null"] * 12, '"5"', "1e2", "true")
            segment = self.pick(
                *[json.dumps(segment), json.dumps(segment, ensure_ascii=False)] * 4,
                "null",
                "7",
                "[]",
            )
            schema_fields = f'"member_code":"{member_code}","segment":{segment},"points":{points},"updated_at":"{updated_at}"'
            record = '{"Points":[{}],' + schema_fields + "}"
            return self.pick(
                *[record] * 5,
                record + self.pick(*JSON_LINE_SUFFIXES),
                self.pick(f"[{record}]", "null", record[:-1], ""),
            )
        fields = [member_code, segment, points, updated_at]
        quoted = [
            '"' + field.replace('"', '""') + '"' if self.maybe(True, 0.4) else field
            for field in fields
        ]
        return self.pick(*[sep.join(quoted)] * 6, self.pick(*MALFORMED_CSV_LINES), "")

    def content(self, file_name: str) -> bytes | None:
        sep = self.pick(",", ",", ",", "\t", "||")
        line_ending = self.pick("\n", "\r\n")
        header = self.pick(
            ["member_code", '"segment"', "points", "updated_at"],
            ["points", "segment", "member_code", "updated_at"],
            ['"', "x", "x"],
        )
        lines = [sep.join(header)] * self.pick(0, 1, 1) + [
            self.line(file_name, sep) for _ in range(self.random.randrange(14))
        ]
        text = line_ending.join(lines) + self.pick(line_ending, line_ending, "", "\r")
        data = text.encode(self.pick("utf-8", "utf-8", "utf-8-sig", "shift_jis"))
        if file_name.endswith(".gz") == bool(self.maybe(True, 0.9)):
            split_at = self.random.randrange(len(data) + 1)
            data = gzip.compress(data[:split_at], mtime=0) + gzip.compress(
                data[split_at:], mtime=0
            )
        malformed = self.pick(
            b"",
            None,
            b"same",
            b"sane",
            data[:-3],
            data + b"junk",
            b"PAR1",
            b"PAR1....PAR1",
            bz2.compress(data),
        )
        return self.pick(data, data, malformed)

    def tree(self) -> dict[str, tuple]:
        """Generate rows keyed by path, skipping paths that would be under a file or be both a file and a directory."""
        rows: dict[str, tuple] = {}

        def add_entry(path: str, is_dir: bool, content: bytes | None) -> None:
            is_under_file = any(
                path.startswith(other + "/") and not row[0]
                for other, row in rows.items()
            )
            if not is_under_file and (
                is_dir or not any(other.startswith(path + "/") for other in rows)
            ):
                rows.setdefault(path, (is_dir, to_epoch_seconds(self.time()), content))

        feed_folders = [f"own/{feed[0]}" for feed in self.feeds[:12]]
        for _ in range(150):
            folder = self.pick(
                *FOLDERS,
                *FOLDERS,
                *feed_folders,
                "archive/2025/03/08",
                "archive/2025/03/01/in",
            )
            path = f"{folder}/{self.pick(*STAGED_NAMES) if folder.endswith('_tmp') else self.pick(*ENTRY_NAMES)}"
            add_entry(path, not self.maybe(True, 0.9), self.content(path))
            if path in rows and len(path) < 200 and self.maybe(True, 0.2):
                digest = hashlib.md5(rows[path][2] or b"").hexdigest().encode()
                add_entry(
                    path + ".md5",
                    False,
                    self.pick(
                        digest,
                        digest.upper() + b"\r\n",
                        digest + b"0",
                        b"0" * 32 + b" \xff",
                        b"",
                    ),
                )
        for index in range(8):
            target = f"staged/{index}.{self.pick('csv', 'json', 'parquet')}"
            add_entry(
                target + self.pick("", ".gz", ".old"),
                self.pick(True, False),
                b"earlier",
            )
            for name in self.random.sample(STAGED_NAMES, 4):
                add_entry(f"{target}_tmp/{name}", False, self.content(name))
        for index in range(30):
            add_entry(f"log.{index}", False, str(index).encode())
        add_entry(".md5", False, b"0" * 32)
        return rows

    def outbound_row(self, row_id: int) -> tuple:
        return (
            row_id,
            self.pick(
                self.feeds[0][0], self.random.randrange(30), self.random.randrange(30)
            ),
            self.text(),
            self.text(),
            self.text(),
            self.maybe(Decimal(self.pick("-0.50", "0.00", "12.34", "9999999999.99"))),
            self.maybe(self.pick(0.1, 1e-300, -2.5e20, float("nan"), float("inf"))),
            self.pick(True, False, None),
            self.maybe(self.time().date()),
            self.maybe(self.time()),
            self.time(),
            self.maybe([self.text() for _ in range(self.random.randrange(3))]),
            self.maybe({"kind": self.text(), "app_version": self.maybe(3, 0.5)}),
            self.pick(None, b"", b"\x00\xff", b"x" * 100),
        )

    def path_request(self, request_id: int) -> tuple:
        op = self.pick("list", "exists", "delete", "remote_list", "remote_delete")
        endpoint_id = self.endpoint()
        tree = (
            self.remotes.get(endpoint_id, self.store)
            if op.startswith("remote")
            else self.store
        )
        path = self.pick(
            self.path(tree), self.path(tree), self.path(tree), self.pick(*FOLDERS)
        )
        return (
            request_id,
            op,
            self.maybe(endpoint_id),
            path,
            self.pick(True, False, None),
            self.time(),
        )

    def transfer_requests(self) -> list[tuple]:
        routes = [
            ("move", None, f"log.{n}", None, f"log.{n + 1}") for n in range(8, 30)
        ]
        routes += [
            ("move", None, f"log.{src}", None, f"log.{dest}")
            for src, dest in ((0, 1), (1, 2), (2, 0), (3, 3), (4, 5))
        ]
        for _ in range(260):
            op = self.pick("move", "get", "put", "put", "relay", "copy")
            src_endpoint = self.endpoint()
            dest_endpoint = self.endpoint()
            src = self.path(
                self.remotes.get(src_endpoint, self.store)
                if op in ("get", "relay")
                else self.store
            )
            dest = self.path(
                self.remotes.get(dest_endpoint, self.store)
                if op in ("put", "relay")
                else self.store
            )
            routes.append(
                (
                    op,
                    self.maybe(src_endpoint, 0.95),
                    src,
                    self.maybe(dest_endpoint, 0.95),
                    dest,
                )
            )
        return [
            (index, *route, self.pick(True, False, None), self.time())
            for index, route in enumerate(routes)
        ]

    def listings(self) -> list[tuple]:
        rows = {}
        for feed_id, endpoint_id, _, _, _, file_name, *_ in self.feeds[:25]:
            for listed_at in (self.time() for _ in range(self.pick(1, 3, 12))):
                for _ in range(self.pick(1, 8)):
                    name = self.pick(
                        *ENTRY_NAMES[:6],
                        *[file_name.replace("{date}", f"{listed_at:%Y%m%d}")] * 2,
                    )
                    size = self.maybe(self.pick(0, 5, 5, 5, 6, 70_000, 2**40))
                    modified_time = self.maybe(
                        to_epoch_seconds(self.pick(listed_at, datetime(2025, 3, 1)))
                    )
                    row = (
                        feed_id,
                        endpoint_id,
                        listed_at,
                        f"in/{name}",
                        name,
                        size,
                        modified_time,
                        not self.maybe(True, 0.9),
                    )
                    rows[feed_id, listed_at, name] = row
        return list(rows.values())

    def attempt(self, attempt_id: int) -> tuple:
        started_at, (src, dest) = self.time(), (
            self.pick("in/", "in/", "out box/", "") + self.pick(*ENTRY_NAMES[:4])
            for _ in range(2)
        )
        duration = timedelta(seconds=self.pick(-1, 0, 0.0015, 1, 600, 86400 * 2))
        status = self.pick(
            "done",
            "done",
            "done",
            "failed",
            "failed",
            "failed",
            "failed",
            "missing",
            "DONE",
            None,
        )
        error = self.pick(
            f"denied: {dest}", f"timed out after {attempt_id} ms\n  at a.b:1", "", None
        )
        return (
            attempt_id,
            self.random.randrange(250),
            self.pick(1, 2, 7),
            self.pick("get", "put", "move", "relay"),
            self.maybe(self.endpoint()),
            self.maybe(1),
            src,
            dest,
            self.maybe(5),
            started_at,
            self.maybe(started_at + duration),
            status,
            self.maybe(self.pick(-1, 0, 4, 5, 6, 2**40)),
            None if status == "done" else error,
        )

    def tables(self) -> dict[str, list[tuple]]:
        prices = (0.005, -0.125, 0.285, 1234.56, float("nan"), float("-inf"), None)
        return {
            "endpoints": [
                (1, "sftp", "a.example", None, 2),
                (2, "s3a", "b.example", None, None),
                (3, "gs", "c.example", None, 0),
                (4, "sftp", "d.example", 2222, 50),
            ],
            "feeds": self.feeds,
            "outbound_rows": self.with_copies(
                [self.outbound_row(row_id) for row_id in range(1500)]
            ),
            "member_profiles": [
                ("m1", "old", 1, datetime(2025, 3, 9, 2, 30)),
                ("m2", None, None, None),
                ("M1", "x", 2, datetime(2020, 1, 1)),
                ("other", "", 3, None),
            ],
            "store_files": [(path, *row) for path, row in self.store.items()],
            "remote_files": [
                (endpoint_id, path, *row)
                for endpoint_id, tree in self.remotes.items()
                for path, row in tree.items()
            ],
            "path_requests": self.with_copies(
                [self.path_request(request_id) for request_id in range(250)]
            ),
            "transfer_requests": self.with_copies(self.transfer_requests()),
            "remote_listings": self.with_copies(self.listings()),
            "transfer_log": self.with_copies(
                [self.attempt(attempt_id) for attempt_id in range(900)]
            ),
            "lineitem": [
                (key, self.maybe(key / 8), self.maybe(self.time())) for key in range(60)
            ],
            "orders": [
                (
                    key,
                    self.pick(*prices),
                    self.pick("1-URGENT", " 1-urgent ", "", "\\N", 'a,"b"\n', None),
                )
                for key in range(60)
            ],
        }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in ALL_SCHEMAS.items():
        schema = to_arrow_schema(parse_schema(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    return write_tables(output_dir, _TableGenerator(seed).tables())
