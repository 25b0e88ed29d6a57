"""Detect benchmark contamination in training documents, including copies with a few words changed.

Benchmark items and item-length corpus windows are embedded with random walks and hashed (see
``edit_hashing``). A window and an item that share a bucket are verified by exact edit distance. The
benchmark is broadcast in blocks of bounded size, so the corpus text is never shuffled. Each block
is released before the next is broadcast, so memory does not grow with the benchmark.
"""

from __future__ import annotations

import math
import warnings
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from filedrop.llm.edit_hashing import (
    find_closest_passage,
    compute_signatures,
    tables_for_recall,
)
from filedrop.llm.frames import map_chunks, store, total_text_bytes
from filedrop.llm.words import LETTERS_AND_DIGITS, Words, concat_ranges

# Approximate amount of benchmark text searched for in one scan of the corpus.
BLOCK_BYTES = 4 << 20

# Longer items are hashed in evenly sized segments. If an item matches, at least one of its segments does too.
SEGMENT_WORDS = 63

# Patterns for scripts without spaces between words, and for non-ASCII punctuation and whitespace.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}ーｰ\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
_SEPARATOR_PATTERN = r"[^\P{P}\x00-\x7f]|[^\P{Z} ]"

_WINDOW_BATCH_SIZE = 1 << 13
_MATCHES_SCHEMA = "doc_id BIGINT, item_id BIGINT, start BIGINT, end BIGINT, distance BIGINT, item_words BIGINT"


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    edit_rate: float = 0.15,
    recall: float = 0.99,
    min_words: int = 5,
    min_letters: int = 30,
) -> DataFrame:
    """Return one row per document and item where a passage is within ``edit_rate`` edits per word of the item.

    Words are lowercased runs of letters and digits, and an edit inserts, deletes or replaces one word.
    In scripts without spaces, such as Chinese, Japanese and Thai, each character is a word.
    Exact copies are always found, and copies at the maximum distance are found with a probability of
    about ``recall``. Every reported match is verified. Columns: ``doc_id``, ``item_id``, the ``start`` and
    ``end`` word offsets of the closest passage (the first one on ties), ``distance`` and ``item_words``.

    Short items occur in uncontaminated text by chance, so an item is skipped if it has both fewer than
    ``min_words`` delimited words and fewer than ``min_letters`` letters and digits, where a character of
    a script without spaces counts as three. A warning reports the number of skipped items.

    Null texts never match, and items are deduplicated. Each row of ``docs`` is searched independently,
    null ids are passed through, and other columns are ignored.
    """
    if (
        not 0 <= edit_rate < 0.5
        or not 0 < recall <= 1
        or min(min_words, min_letters) < 1
    ):
        raise ValueError(
            "edit_rate must be in [0, 0.5), recall in (0, 1], and min_words and min_letters positive"
        )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    items = store(
        items.selectExpr(
            "bigint(item_id) AS item_id", "string(text) AS text"
        ).distinct()
    )
    n_blocks = max(math.ceil(total_text_bytes(items) / BLOCK_BYTES), 1)
    skipped_counts = []

    def search_block(block_id: int) -> DataFrame:
        block = items.where(
            f"text <> '' AND pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}"
        ).toArrow()
        item_index = ItemIndex(block, edit_rate, recall, min_words, min_letters)
        skipped_counts.append(item_index.n_skipped)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(item_index)
        matches = map_chunks(
            texts, partial(_search_chunks, broadcast_index), _MATCHES_SCHEMA
        )
        if block_id < n_blocks - 1:
            matches = store(matches)
            broadcast_index.destroy()
        return matches

    all_matches = reduce(DataFrame.union, map(search_block, range(n_blocks)))
    if any(skipped_counts):
        warnings.warn(
            f"benchmark items too short to look for: {sum(skipped_counts)}",
            stacklevel=2,
        )
    return all_matches


def _search_chunks(
    index: Broadcast[ItemIndex], chunks: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for chunk in chunks:
        if matches := list(index.value.matches(_tokenize(chunk["text"]))):
            doc_indices, item_indices, *match_columns = np.array(matches).T
            yield [
                chunk["doc_id"].take(doc_indices),
                index.value.item_ids.take(item_indices),
                *match_columns,
            ]


def _tokenize(texts: pa.Array) -> Words:
    return _split_on_separators(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def _split_on_separators(texts: pa.Array) -> Words:
    return Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _SEPARATOR_PATTERN, " "),
        LETTERS_AND_DIGITS,
    )


def _meets_min_length(texts: pa.Array, min_words: int, min_letters: int) -> np.ndarray:
    n_letters, n_unspaced = (
        pc.count_substring_regex(texts, pattern).to_numpy()
        for pattern in (r"[\pL\pM\pN]", _UNSPACED_SCRIPT_PATTERN)
    )
    return (_split_on_separators(texts).counts >= min_words) | (
        n_letters + 2 * n_unspaced >= min_letters
    )


def _hash_bigrams(word_hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return an ``n_bits``-bit hash of each word bigram."""
    return (
        (word_hashes[..., :-1] * np.uint64(3) + word_hashes[..., 1:]) >> (64 - n_bits)
    ).view(np.int64)


class _HashTables:
    """LSH tables for all item segments of one size."""

    def __init__(
        self,
        word_hashes: np.ndarray,
        segment_starts: np.ndarray,
        size: int,
        max_edits: int,
        recall: float,
    ):
        segments = word_hashes[segment_starts[:, None] + np.arange(size)]
        # Each edit removes at most two of a segment's bigrams.
        self.least_pairs = (
            min(len(set(pairwise(segment))) for segment in segments.tolist())
            - 2 * max_edits
        )
        self._n_tables = tables_for_recall(size, max_edits, recall)
        buckets = compute_signatures(segments, self._n_tables).ravel()
        order = np.argsort(buckets)
        self._buckets, self._firsts = buckets[order], segment_starts[
            order // self._n_tables
        ].astype(np.int32)

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window index, segment start) pairs that share a bucket."""
        buckets = compute_signatures(windows, self._n_tables).ravel()
        starts = np.searchsorted(self._buckets, buckets)
        counts = np.searchsorted(self._buckets, buckets, side="right") - starts
        window_indices = np.repeat(np.arange(len(buckets)) // self._n_tables, counts)
        return np.divmod(
            np.unique(
                window_indices << 32 | self._firsts[concat_ranges(starts, counts)]
            ),
            1 << 32,
        )


class ItemIndex:
    """Search index over one block of benchmark items, queried with chunks of texts."""

    def __init__(
        self,
        items: pa.Table,
        edit_rate: float,
        recall: float,
        min_words: int,
        min_letters: int,
    ):
        texts = items["text"].combine_chunks()
        words = _tokenize(texts)
        length_mask = _meets_min_length(texts, min_words, min_letters)
        self.n_skipped = int((~length_mask).sum())
        self.item_ids = items["item_id"].combine_chunks()
        self._symbols = words.hashes
        self._offsets = words.offsets
        self._edit_rate = edit_rate
        starts_by_size = defaultdict(list)
        for (start, end), is_long_enough in zip(
            pairwise(words.offsets.tolist()), length_mask
        ):
            if is_long_enough:
                n_segments = math.ceil((end - start) / SEGMENT_WORDS)
                for segment_start, segment_end in pairwise(
                    start + (end - start) * i // n_segments
                    for i in range(n_segments + 1)
                ):
                    starts_by_size[segment_end - segment_start].append(segment_start)
        # Map each bigram hash to a bitmask of the sizes of the segments that contain it.
        self._slot_bits = min((16 * len(words) + 1).bit_length(), 22)
        self._sizes_of_pair = np.zeros(1 << self._slot_bits, np.uint64)
        self._tables = {}
        for size, segment_starts in starts_by_size.items():
            self._tables[size] = _HashTables(
                self._symbols, np.array(segment_starts), size, self._edits(size), recall
            )
            segments = self._symbols[np.add.outer(segment_starts, np.arange(size))]
            self._sizes_of_pair[_hash_bigrams(segments, self._slot_bits)] |= np.uint64(
                1 << size
            )

    def _edits(self, size: int) -> int:
        return math.floor(size * self._edit_rate + 1e-9)

    def matches(self, words: Words) -> Iterator[tuple[int, ...]]:
        """Yield (text index, item index, start, end, distance, item length) for each verified match."""
        for (text_idx, item_idx), candidates in groupby(
            sorted(set(self._candidates(words))), itemgetter(0, 1)
        ):
            pattern = self._symbols[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ].tolist()
            text_hashes = words.hashes[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            max_edits = self._edits(len(pattern))
            passages = []
            for low, high in _candidate_regions(
                [start for _, _, start in candidates],
                len(pattern),
                margin=2 * max_edits,
            ):
                distance, start, end = find_closest_passage(
                    pattern, text_hashes[low:high].tolist()
                )
                passages.append((distance, low + start, low + end))
            distance, start, end = min(passages)
            if distance <= max_edits:
                yield text_idx, item_idx, start, end, distance, len(pattern)

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, word offset in the text where the item would start) for each candidate."""
        for size, starts, windows in self._windows(words):
            window_indices, segment_starts = self._tables[size].collisions(windows)
            item_indices = (
                np.searchsorted(self._offsets, segment_starts, side="right") - 1
            )
            text_indices = words.owners[starts[window_indices]]
            match_starts = (
                starts[window_indices]
                - words.offsets[text_indices]
                - (segment_starts - self._offsets[item_indices])
            )
            yield from zip(
                text_indices.tolist(), item_indices.tolist(), match_starts.tolist()
            )

    def _windows(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of candidate windows as (segment size, start offsets, windows).

        A window that shares too few bigrams with the segments of its size cannot match one, so it is pruned
        before embedding. A prefix sum filters out nearly all windows, and a per-size count most of the rest.
        """
        slots = _hash_bigrams(words.hashes, self._slot_bits)
        size_masks = np.append(
            self._sizes_of_pair.take(slots), np.zeros(SEGMENT_WORDS + 1, np.uint64)
        )
        is_new_hit = size_masks != 0
        is_new_hit[1 : len(slots)] &= slots[1:] != slots[:-1]
        cumulative_hits = np.cumsum(is_new_hit, dtype=np.uint8)
        for size, tables in self._tables.items():
            hits_after_first = (
                cumulative_hits[max(size - 2, 0) :][: len(words)]
                - cumulative_hits[: len(words)]
            )
            candidate_starts = np.flatnonzero(
                hits_after_first >= max(tables.least_pairs - 1, 0)
            )
            for batch_start in range(0, len(candidate_starts), _WINDOW_BATCH_SIZE):
                starts = candidate_starts[
                    batch_start : batch_start + _WINDOW_BATCH_SIZE
                ]
                positions = starts[:, None] + np.arange(size)
                in_bounds = positions < words.offsets[words.owners[starts] + 1, None]
                bigram_hits = (
                    size_masks[positions[:, :-1]] & np.uint64(1 << size) != 0
                ) & in_bounds[:, 1:]
                if (keep_mask := bigram_hits.sum(axis=1) >= tables.least_pairs).any():
                    yield size, starts[keep_mask], words.hashes.take(
                        positions[keep_mask], mode="clip"
                    ) * in_bounds[keep_mask]


def _candidate_regions(starts: list[int], length: int, margin: int) -> list[list[int]]:
    """Return merged intervals covering ``length`` words from each of the sorted ``starts``, padded by ``margin``."""
    regions = []
    for start in starts:
        low = max(start - margin, 0)
        high = max(start + length + margin, 0)
        if regions and low <= regions[-1][1]:
            regions[-1][1] = high
        else:
            regions.append([low, high])
    return regions
