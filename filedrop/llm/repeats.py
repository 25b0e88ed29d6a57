"""Find hashed word n-grams that occur more than once in a corpus.

There is about one key per word, far too many for one Spark row each. Keys are therefore shuffled as
arrays, with one row per document block and key bucket, and the number of buckets scales with the
corpus. Each block sends at most two occurrences of a key to that key's bucket, so a passage that
appears in every document does not skew one task. The results are shuffled back by document in the
same format.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Literal, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.llm.frames import arrow_schema, to_record_batch, map_chunks
from filedrop.llm.words import mix64
from filedrop.session import get_task_count

# Number of occurrences a task compares at a time, both before and after the shuffle.
KEYS_PER_BLOCK = 1 << 19

# Used only to choose the number of buckets.
BYTES_PER_WORD = 6

_BUCKET_SCHEMA = (
    "bucket INT, keys ARRAY<BIGINT>, doc_ids ARRAY<BIGINT>, positions ARRAY<INT>"
)
_MATCHES_SCHEMA = "doc_id BIGINT, positions ARRAY<INT>"

OccurrenceKind = Literal["unique", "repeated", "later"]


class Occurrences(NamedTuple):
    """Keys and their locations. ``routes`` is a second hash that selects the bucket and effectively widens the key."""

    keys: np.ndarray
    routes: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray

    def take(self, selector: np.ndarray) -> Self:
        return Occurrences(*(column[selector] for column in self))


def find_occurrences(
    docs: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Occurrences],
    kind: OccurrenceKind,
    expected_keys: float,
) -> DataFrame:
    """Return the ``doc_id`` and sorted ``positions`` of occurrences of the given ``kind``, for each document with any.

    ``unique`` selects occurrences whose key appears only once, ``repeated`` selects all others, and
    ``later`` selects all but the first occurrence of each key, ordered by ``doc_id`` and position.
    """
    n_buckets = max(
        get_task_count(docs.sparkSession), math.ceil(expected_keys / KEYS_PER_BLOCK)
    )
    bucket_schema = arrow_schema(_BUCKET_SCHEMA)
    matches_schema = arrow_schema(_MATCHES_SCHEMA)

    def bucket_by_doc(doc_ids: np.ndarray, positions: np.ndarray) -> list:
        return _group_by_bucket(
            mix64(doc_ids.view(np.uint64)) % n_buckets, None, doc_ids, positions
        )

    def bucket_by_key(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in _concat_into_blocks(map(extract_keys, chunks)):
            ranks = _rank_occurrences(block.keys, block.doc_ids, block.positions)
            keys, routes, doc_ids, positions = block.take(ranks <= 2)
            yield _group_by_bucket(
                routes % n_buckets, keys.view(np.int64), doc_ids, positions
            )
            if kind != "unique":
                yield bucket_by_doc(
                    block.doc_ids[ranks > 2], block.positions[ranks > 2]
                )

    def filter_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unresolved_batches = []
        for batch in batches:
            yield batch.filter(batch["keys"].is_null()).cast(bucket_schema)
            unresolved_batches.append(batch.filter(batch["keys"].is_valid()))
        if unresolved_batches:
            keys, doc_ids, positions = _flatten_columns(
                unresolved_batches, "keys", "doc_ids", "positions"
            )
            ranks = _rank_occurrences(keys, doc_ids, positions)
            mask = {"unique": ranks == 0, "repeated": ranks > 0, "later": ranks > 1}[
                kind
            ]
            yield to_record_batch(
                bucket_by_doc(doc_ids[mask], positions[mask]), bucket_schema
            )

    def collect_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            doc_ids, positions = _flatten_columns(
                partition_batches, "doc_ids", "positions"
            )
            order = np.lexsort((positions, doc_ids))
            offsets = run_offsets(doc_ids[order])
            positions_by_doc = pa.ListArray.from_arrays(offsets, positions[order])
            yield to_record_batch(
                [doc_ids[order[offsets[:-1]]], positions_by_doc], matches_schema
            )

    # An occurrence's target partition depends on its block, so sort to make blocks deterministic across task retries.
    key_buckets_df = map_chunks(
        docs.sortWithinPartitions("doc_id"), bucket_by_key, _BUCKET_SCHEMA
    ).repartitionById(n_buckets, F.col("bucket"))
    doc_buckets_df = key_buckets_df.mapInArrow(
        filter_occurrences, _BUCKET_SCHEMA
    ).repartitionById(n_buckets, F.col("bucket"))
    return doc_buckets_df.mapInArrow(collect_positions, _MATCHES_SCHEMA)


def _concat_into_blocks(chunks: Iterable[Occurrences]) -> Iterator[Occurrences]:
    buffer, n_keys = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_keys += len(chunk.keys)
        if n_keys >= KEYS_PER_BLOCK:
            yield Occurrences(*map(np.concatenate, zip(*buffer)))
            buffer, n_keys = [], 0
    if n_keys:
        yield Occurrences(*map(np.concatenate, zip(*buffer)))


def _rank_occurrences(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each occurrence's 1-based rank within its key, or 0 if the key is unique."""
    duplicate_indices = np.flatnonzero(is_duplicate(keys))
    duplicate_indices = duplicate_indices[
        np.lexsort(
            (
                positions[duplicate_indices],
                doc_ids[duplicate_indices],
                keys[duplicate_indices],
            )
        )
    ]
    offsets = run_offsets(keys[duplicate_indices])
    ranks = np.zeros(len(keys), np.int32)
    ranks[duplicate_indices] = np.arange(1, len(duplicate_indices) + 1) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    return ranks


def is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    pair_starts = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    mask = np.zeros(len(keys), np.bool_)
    mask[order[pair_starts]] = mask[order[pair_starts + 1]] = True
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, np.bool_)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _group_by_bucket(buckets: np.ndarray, *columns: np.ndarray | None) -> list:
    """Group each column into one array per bucket. A None column (the keys of resolved occurrences) becomes nulls."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    null_column = pa.nulls(len(offsets) - 1)
    list_columns = (
        (
            null_column
            if column is None
            else pa.ListArray.from_arrays(offsets, column[order])
        )
        for column in columns
    )
    return [buckets[order[offsets[:-1]]], *list_columns]


def _flatten_columns(batches: list[pa.RecordBatch], *names: str) -> list[np.ndarray]:
    return [
        np.concatenate([batch[name].flatten().to_numpy() for batch in batches])
        for name in names
    ]
