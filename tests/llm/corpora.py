"""Synthetic texts and the edge-case rows that every corpus operator must handle."""

from __future__ import annotations

import os
import random
import re

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "spans",
    "score",
    "n_words",
    "size",
    "start",
    "shard",
    "`odd.name`",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Word",
    "a\x00b c\x00",
    "猫 😀 e\u0301\u00a0x \u2028 \x1c\x85",
    "\ufeff1 2",
]


def get_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(
    rng: random.Random, count: int, vocabulary: int = 5000
) -> list[str]:
    return [
        f"w{'x' * (word_id % 23)}{word_id}"
        for word_id in rng.choices(range(vocabulary), k=count)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited = list(words)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(edited)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        edited[position : position + n_deleted] = generate_random_words(rng, n_inserted)
    return edited


def add_conflicting_columns(docs):
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def make_edge_case_rows(
    texts: list[str | None],
) -> tuple[list[tuple], dict[int, str | None]]:
    """Return rows with duplicate and null IDs, along with the expected deduplicated documents by ID."""
    documents = {
        7 * index - 20: text for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    } | {-99: "b"}
    rows = list(documents.items())
    return [*rows, *rows[:3], (-99, "a"), (-99, None), (None, texts[0])], documents
