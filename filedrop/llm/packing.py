"""Pack tokenised documents into training sequences, so that related ones share a context window.

Documents are tokenised once and split into *passages* of at most one window. Seed passages are broadcast
in blocks to every shard of the unused passages. Each shard scores them against a BM25 inverted index with
corpus-wide statistics, and the per-shard rankings are merged. A seed's window is then filled with its
top-ranked unused neighbours from the whole corpus. If earlier seeds consumed too much of its ranking, it
is retried in the next block. The neighbour that overflows the window is split and its remainder stays
unused, so only the last sequence needs padding.

Shards group passages of similar vocabulary and BM25 weight, so score upper bounds prune many seeds per
shard. For the remaining seeds, quantised weights (rounded up) select the candidates for exact scoring.
Consumed passages stay in the stored pool until it is compacted, and tasks filter them out before
indexing. The search is exact: each block of seeds scans the whole pool, so the runtime is quadratic in
the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filedrop.llm.frames import (
    arrow_schema,
    to_record_batch,
    broadcast_if_small,
    iter_chunk_slices,
    deduplicate_documents,
    map_chunks,
    release_freed_memory,
    store,
)
from filedrop.llm.repeats import run_offsets
from filedrop.llm.tokens import lent_encoder, read_tokenizer
from filedrop.llm.words import lengths_to_offsets, concat_ranges
from filedrop.scratch import escape_glob, new_folder, staging_tree, workspace
from filedrop.session import session_settings, get_task_count

# Standard BM25 parameters: term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Total number of ranking entries per block of seeds. The depth grows when seeds compete for the same passages.
BLOCK_PLACES = 1 << 21
LEAST_DEPTH = 512
# Seeds rarely need the full depth, so the first search targets twice what the previous block needed, but at least this.
_LEAST_AIM = 32

# Compact the pool once more than this many pieces have been placed, which bounds the broadcast size.
_RECENT_PIECES = 1 << 18

# Upcoming seeds are fetched in ranges of this many passage numbers.
_SPAN_NUMBERS = 1 << 16

# Vocabulary clusters are fitted on a sample. They only affect the pool layout, never the result.
_SAMPLE_PASSAGES = 1024
_MAX_VOCABULARY_CLUSTERS = 32
_PROFILE_SIZE = 2048

# Disable file splitting: each pool file is one task's partition, already sorted in the best search order.
_NO_FILE_SPLIT_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"],
    str(1 << 40),
)

_SEED_BATCH_SIZE = 256
_SHARD_PASSAGES = 1 << 11
# A ranking entry holds the score in its high 32 bits and this mask minus the passage number in the low 32. 0 means empty.
_PASSAGE_NUMBER_MASK = (1 << 32) - 1

# A double represents integers of up to 53 bits exactly, so it fits at most three quantised scores.
_EXACT_BITS, _LEAST_COARSE_BITS = 53, 16
# Computing one exact score individually costs about as much as this many in a matrix multiplication.
_SINGLE_SCORE_COST = 12
_SINGLE_SCORE_BATCH_SIZE = 48
# A task buffers its first indexes up to this size, so that each query can start with its most promising shard.
_OPENING_BYTES = 1 << 26

_PASSAGES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)
_PIECES_SCHEMA = f"{_PASSAGES_SCHEMA}, sequence_id BIGINT, offset BIGINT"
# A piece is the first ``taken`` of the last ``rest`` tokens of a passage.
_PLACEMENTS_SCHEMA = (
    "number BIGINT, rest BIGINT, taken BIGINT, sequence_id BIGINT, offset BIGINT"
)
# A term bag holds a passage's distinct terms and their frequencies. ``weight`` is an upper bound on its score for any query.
_BAGS_SCHEMA = "doc_id BIGINT, start BIGINT, terms BINARY, counts BINARY, vocabulary BIGINT, weight DOUBLE"
_RANKINGS_SCHEMA = "seeds BIGINT, numbers BINARY, sizes BINARY, labels BINARY"
_PASSAGE_KEY = ["doc_id", "start"]


class CorpusStatistics(NamedTuple):
    """Corpus-wide BM25 statistics. Memory use is bounded by the vocabulary size."""

    idf: np.ndarray
    mean_length: float
    n_tokens: int


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Pack every token of every document into sequences of at most ``window`` tokens.

    Each document is encoded with the ``tokenizers`` file, without special tokens, and ``end_id`` is
    appended. Tokens also serve as retrieval terms; a query consists of the seed's distinct tokens.
    The remainder of a split passage is treated as the whole passage, both as a query and as a candidate.
    A task indexes about ``shard_tokens`` tokens at a time, not counting duplicates within a passage.
    This setting does not affect the result.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and the ``offset`` within that sequence. Ties
    are broken by the smaller ``doc_id``, and the result does not depend on how the input is partitioned.

    Null text is treated as empty and yields only ``end_id``. Rows are deduplicated by ``doc_id``, keeping
    the maximum text, and rows with a null ``doc_id`` are dropped. Other columns are ignored.
    """
    if min(window, shard_tokens) < 1 or end_id < 0:
        raise ValueError("sizes must be positive, and end_id must not be negative")
    tokenizer = read_tokenizer(tokenizer_path)
    vocab_size = max(
        Tokenizer.from_file(str(tokenizer_path)).get_vocab_size(), end_id + 1
    )
    release_freed_memory()
    id_type = np.min_scalar_type(vocab_size)
    unique_docs = deduplicate_documents(
        docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )
    passages = store(
        _tokenize_into_passages(unique_docs, tokenizer, end_id, window, id_type)
    )
    retriever = _BM25Retriever(
        _compute_corpus_statistics(passages, vocab_size, id_type),
        id_type,
        np.min_scalar_type(window),
        shard_tokens,
    )
    numbered = _number_passages(passages)
    return _extract_pieces(
        passages,
        _place(passages, numbered, retriever, window).join(numbered, "number"),
        id_type,
    )


def _tokenize_into_passages(
    docs: DataFrame, tokenizer: bytes, end_id: int, window: int, id_type: np.dtype
) -> DataFrame:
    def split_into_passages(
        doc_ids: np.ndarray, ids: np.ndarray, token_counts: np.ndarray
    ) -> list:
        ids = np.insert(ids.astype(id_type), token_counts.cumsum(), end_id)
        n_passages = token_counts // window + 1
        starts = concat_ranges(0, n_passages) * window
        doc_tokens = np.repeat(token_counts + 1, n_passages)
        lengths = np.minimum(doc_tokens - starts, window)
        return [
            np.repeat(doc_ids, n_passages),
            starts,
            lengths,
            doc_tokens,
            _encode_token_ids(ids, lengths),
        ]

    def tokenize_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        with lent_encoder(tokenizer) as encoder:
            for chunk in chunks:
                yield split_into_passages(
                    chunk["doc_id"].to_numpy(), *encoder(chunk["text"])
                )

    return map_chunks(docs, tokenize_chunks, _PASSAGES_SCHEMA)


def _encode_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(lengths) * ids.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
    )


def _decode_token_ids(encoded: pa.Array, id_type: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(encoded.to_pylist()), id_type)


def _build_term_bags(
    ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated distinct terms of each passage, the number per passage, and the term frequencies."""
    id_bits = 8 * ids.itemsize
    key_type = np.uint32 if id_bits + len(lengths).bit_length() <= 32 else np.int64
    passage_prefixes = np.arange(len(lengths) + 1, dtype=key_type) << id_bits
    keys = np.repeat(passage_prefixes[:-1], lengths) | ids
    keys.sort()
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    return (
        keys.astype(ids.dtype),
        np.diff(np.searchsorted(keys, passage_prefixes)),
        np.diff(offsets),
    )


def _weights(
    terms: np.ndarray,
    sizes: np.ndarray,
    counts: np.ndarray,
    statistics: CorpusStatistics,
) -> np.ndarray:
    """Compute the BM25 weight of each term in the given bags."""
    counts = counts.astype(np.float64)
    length_norm = K1 * (
        1 - B + B * _segment_sums(counts, sizes) / statistics.mean_length
    )
    weights = (
        statistics.idf.take(terms)
        * counts
        * (K1 + 1)
        / (np.repeat(length_norm, sizes) + counts)
    )
    # Round to fixed point so that sums are exact and a score does not depend on which terms are common in the shard.
    return np.rint(weights * 2.0**32) * 2.0**-32


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given sizes. Segments must not be empty."""
    return np.add.reduceat(values, lengths_to_offsets(sizes)[:-1])


def _compute_corpus_statistics(
    passages: DataFrame, vocab_size: int, id_type: np.dtype
) -> CorpusStatistics:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["ids"])
        ):
            terms, _, _ = _build_term_bags(
                _decode_token_ids(chunk["ids"], id_type), chunk["length"].to_numpy()
            )
            doc_freqs += np.bincount(terms, minlength=vocab_size)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = passages.select("ids", "length").mapInArrow(
        count_doc_freqs, "term BIGINT, holders BIGINT"
    )
    total_counts = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.bincount(
        total_counts["term"].to_numpy(), total_counts["holders"].to_numpy(), vocab_size
    )
    n_passages, n_tokens = passages.selectExpr(
        "count(*)", "zeroifnull(sum(length))"
    ).first()
    idf = np.log1p((n_passages - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(
        idf.astype(np.float32), n_tokens / max(n_passages, 1), n_tokens
    )


def _number_passages(passages: DataFrame) -> DataFrame:
    """Return each passage's key and ``length``, with a sequential ``number`` assigned in key order."""
    rows = (
        passages.select(*_PASSAGE_KEY, "length")
        .orderBy(*_PASSAGE_KEY)
        .rdd.zipWithIndex()
        .map(lambda pair: (*pair[0], pair[1]))
    )
    numbered = rows.toDF("doc_id BIGINT, start BIGINT, length BIGINT, number BIGINT")
    return store(numbered.coalesce(get_task_count(passages.sparkSession)))


def _build_term_profiles(
    terms: np.ndarray, sizes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Convert each bag's term weights to a fixed-size vector using feature hashing."""
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * _PROFILE_SIZE, sizes)
        + terms.astype(np.intp) % _PROFILE_SIZE
    )
    return np.bincount(flat_indices, weights, len(sizes) * _PROFILE_SIZE).reshape(
        -1, _PROFILE_SIZE
    )


def _cluster_vocabularies(profiles: np.ndarray) -> np.ndarray:
    """Return the centroids of well-separated profile clusters, such as languages, using spherical k-means."""
    centroids = profiles[:: len(profiles) // _MAX_VOCABULARY_CLUSTERS + 1]
    centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    for _ in range(8):
        membership = (profiles @ centroids.T).argmax(1) == np.arange(len(centroids))[
            :, None
        ]
        centroids = (
            membership[2 * _MAX_VOCABULARY_CLUSTERS * membership.sum(1) > len(profiles)]
            @ profiles
        )
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        centroids = centroids[np.tril(centroids @ centroids.T, -1).max(1) < 0.7]
    return centroids


class InvertedIndex:
    """BM25 inverted index over one shard of passages. Postings of common terms are stored in a dense matrix.

    ``ids`` holds the concatenated tokens of all passages and ``lengths`` the number per passage. If
    ``counts`` is given, ``ids`` holds each passage's distinct terms and ``counts`` their frequencies.

    Each weight is also quantised by rounding it up to whole *steps*. The quantised (*coarse*) score is an
    upper bound on the exact score, and exceeds it by less than one step per term.
    """

    def __init__(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        statistics: CorpusStatistics,
        counts: np.ndarray | None = None,
    ):
        terms, sizes, counts = (
            _build_term_bags(ids, lengths) if counts is None else (ids, lengths, counts)
        )
        terms = terms.astype(np.intp)
        passage_indices = np.repeat(np.arange(len(sizes)), sizes)
        weights = _weights(terms, sizes, counts, statistics)
        self.ceiling = np.float32(_segment_sums(weights, sizes).max())
        # Rounding up adds at most one step per term, so a quantised score cannot overflow its bit width.
        self._bits = max(int(sizes.max()).bit_length() + 1, _LEAST_COARSE_BITS)
        self._step = (
            float(self.ceiling) / ((1 << self._bits) - 3 - int(sizes.max())) or 1.0
        )
        steps = np.ceil(weights / self._step)
        step_type = np.min_scalar_type((1 << self._bits) - 1)
        doc_freqs = np.bincount(terms, minlength=len(statistics.idf))
        is_common = 32 * doc_freqs > len(sizes)
        # All rare terms map to a final placeholder row, which queries ignore.
        self._rows = np.where(is_common, is_common.cumsum() - 1, is_common.sum())
        rows = self._rows.take(terms)
        n_rows = is_common.sum() + 1
        self._columns = np.zeros((len(sizes), n_rows))
        self._columns.ravel()[passage_indices * n_rows + rows] = weights
        # Bit-pack the quantised weights of several passages into each double, so one matrix product scores them all.
        n_slots = (len(sizes) - 1) // (_EXACT_BITS // self._bits) + 1
        lanes, slots = np.divmod(np.arange(len(sizes)), n_slots)
        shifted_steps = steps * np.repeat(2.0 ** (lanes * self._bits), sizes)
        flat_indices = np.repeat(slots * n_rows, sizes) + rows
        self._side_by_side = np.bincount(
            flat_indices, shifted_steps, n_slots * n_rows
        ).reshape(n_slots, n_rows)
        rare = np.flatnonzero(rows == n_rows - 1)
        rare = rare[np.argsort(terms[rare].astype(ids.dtype), kind="stable")]
        self._holders = passage_indices[rare]
        self._weights = weights[rare]
        self._steps = steps[rare].astype(step_type)
        self._n_holders = doc_freqs * ~is_common
        self._firsts = lengths_to_offsets(self._n_holders)
        self._peaks = np.append(np.ceil(self._columns.max(0)[:-1] / self._step), 0)[
            self._rows
        ]
        common_steps = _segment_sums(steps, sizes) - np.bincount(
            self._holders, self._steps, len(sizes)
        )
        self._common_steps = common_steps.astype(step_type)

    @property
    def nbytes(self) -> int:
        return sum(
            value.nbytes
            for value in vars(self).values()
            if isinstance(value, np.ndarray)
        )

    def promise(self, queries: Sequence[np.ndarray]) -> np.ndarray:
        """Estimate the maximum score contribution of common terms for each query."""
        terms, sizes = _concat_queries(queries)
        return _segment_sums(self._peaks.take(terms), sizes) * self._step

    def scores(self, queries: Sequence[np.ndarray]) -> np.ndarray:
        """Return the query-by-passage matrix of BM25 scores. The terms of each query must be distinct."""
        _, scores = self.scores_reaching(
            queries, np.zeros(len(queries), np.float32), len(self._columns)
        )
        return scores.reshape(len(queries), -1)

    def scores_reaching(
        self, queries: Sequence[np.ndarray], thresholds: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates' sorted flat indices into the query-by-passage matrix, and their exact scores.

        The candidates include each query's top ``depth`` passages that reach its threshold, and any ties with them.
        """
        n_passages, n_rows = self._columns.shape
        terms, sizes = _concat_queries(queries)
        query_indices = np.repeat(np.arange(len(queries)), sizes)
        rows = self._rows.take(terms)
        query_matrix = np.zeros((len(queries), n_rows))
        query_matrix.ravel()[query_indices * n_rows + rows] = 1
        query_matrix[:, -1] = 0
        rare = np.flatnonzero(rows == n_rows - 1)
        doc_freqs = self._n_holders.take(terms[rare])
        postings = concat_ranges(self._firsts.take(terms[rare]), doc_freqs)
        hit_indices = np.repeat(query_indices[rare] * n_passages, doc_freqs)
        hit_indices += self._holders.take(postings)
        coarse = np.zeros((len(queries), n_passages), self._steps.dtype)
        np.add.at(coarse.ravel(), hit_indices, self._steps.take(postings))

        max_coarse = (1 << self._bits) - 1
        cutoffs = np.minimum(
            thresholds.astype(np.float64) // self._step, max_coarse
        ).astype(coarse.dtype)[:, None]
        common_bounds = np.minimum(
            _segment_sums(self._peaks.take(terms), sizes), max_coarse
        ).astype(coarse.dtype)[:, None]
        unpruned = np.flatnonzero(
            (coarse + np.minimum(self._common_steps, common_bounds)).max(
                1, keepdims=True
            )
            >= cutoffs
        )
        coarse[unpruned] += self._common_coarse(query_matrix[unpruned])
        over_limit = np.flatnonzero(_count_true_per_row(coarse >= cutoffs) > 2 * depth)
        if len(over_limit):
            kth_scores = np.partition(coarse[over_limit], -depth)[:, [-depth]]
            cutoffs[over_limit] = np.maximum(
                kth_scores - sizes[over_limit, None] - 1, cutoffs[over_limit]
            )

        is_candidate = coarse >= cutoffs
        candidates = np.flatnonzero(is_candidate)
        scores = self._common_scores(query_matrix, *np.divmod(candidates, n_passages))
        candidate_hits = np.flatnonzero(is_candidate.take(hit_indices))
        positions = np.empty(is_candidate.size, np.int32)
        positions[candidates] = np.arange(len(candidates))
        scores += np.bincount(
            positions.take(hit_indices[candidate_hits]),
            self._weights.take(postings[candidate_hits]),
            len(candidates),
        )
        return candidates, scores

    def _common_coarse(self, query_matrix: np.ndarray) -> np.ndarray:
        """Compute the contribution of common terms to each quantised score, in steps."""
        packed_sums = (query_matrix @ self._side_by_side.T).astype(np.int64)
        lanes = [
            (packed_sums >> lane * self._bits).astype(self._steps.dtype)
            for lane in range(_EXACT_BITS // self._bits)
        ]
        return np.hstack(lanes)[:, : len(self._columns)] & (1 << self._bits) - 1

    def _common_scores(
        self, query_matrix: np.ndarray, query_indices: np.ndarray, holders: np.ndarray
    ) -> np.ndarray:
        """Compute the contribution of common terms to the exact score of each (query, passage) pair.

        Queries with many pairs are scored in bulk with a single matrix product.
        """
        is_bulk_query = _SINGLE_SCORE_COST * np.bincount(
            query_indices, minlength=len(query_matrix)
        ) > len(self._columns)
        scores = np.empty(len(query_indices))
        is_bulk_pair = is_bulk_query.take(query_indices)
        bulk_scores = query_matrix[is_bulk_query] @ self._columns.T
        scores[is_bulk_pair] = bulk_scores[
            is_bulk_query.cumsum().take(query_indices[is_bulk_pair]) - 1,
            holders[is_bulk_pair],
        ]
        remaining_pairs = np.flatnonzero(~is_bulk_pair)
        for start in range(0, len(remaining_pairs), _SINGLE_SCORE_BATCH_SIZE):
            pairs = remaining_pairs[start : start + _SINGLE_SCORE_BATCH_SIZE]
            scores[pairs] = np.vecdot(
                query_matrix.take(query_indices[pairs], 0),
                self._columns.take(holders[pairs], 0),
            )
        return scores


def _concat_queries(queries: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated terms of all queries and the number of terms per query."""
    return np.concatenate(queries).astype(np.intp), np.fromiter(
        map(len, queries), np.intp
    )


def _count_true_per_row(mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.packbits(mask, 1)).sum(1)


class _TopKAccumulator:
    """Track a task's running top-k passages. ``places`` holds each query's ranking entries, with the lowest first."""

    def __init__(self, queries: Sequence[np.ndarray], depth: int):
        self._queries, self._depth = queries, depth
        self.places = np.zeros((len(queries), depth), np.uint64)

    def admit_all(
        self, shards: Iterator[tuple[InvertedIndex, np.ndarray]]
    ) -> np.ndarray:
        """Merge every (index, labels) shard into the top-k, and return a superset of the top-k passages' labels."""
        seen_labels = self._open(shards)
        for index, labels in shards:
            self.admit(index, labels >> 32)
            seen_labels = np.append(seen_labels, labels)
            if len(seen_labels) > 2 * self.places.size:
                seen_labels = _select_ranked_labels(seen_labels, self.places)
        return seen_labels

    def _open(self, shards: Iterator[tuple[InvertedIndex, np.ndarray]]) -> np.ndarray:
        """Buffer and merge the first shards. Each query starts with its most promising one to raise its threshold early."""
        buffered = []
        while sum(index.nbytes for index, _ in buffered) < _OPENING_BYTES and (
            shard := next(shards, None)
        ):
            buffered.append(shard)
        if not buffered:
            return np.empty(0, np.uint64)
        batches = self._groups(np.arange(len(self._queries)))
        best_shards = np.concatenate(
            [
                np.argmax([index.promise(queries) for index, _ in buffered], 0)
                for _, queries in batches
            ]
        )
        for compare in (np.less_equal, np.greater):
            for shard_index, (index, labels) in enumerate(buffered):
                self.admit(index, labels >> 32, compare(best_shards, shard_index))
        return np.concatenate([labels for _, labels in buffered])

    def admit(
        self,
        index: InvertedIndex,
        numbers: np.ndarray,
        query_mask: np.ndarray | bool = True,
    ) -> None:
        """Merge a shard's passages into the top-k. One that ties with the lowest entry replaces it if its number is smaller."""
        thresholds = (self.places[:, 0] >> 32).astype(np.uint32).view(np.float32)
        numbers = (_PASSAGE_NUMBER_MASK - numbers).astype(np.uint64)
        for batch, queries in self._groups(
            np.flatnonzero((thresholds <= index.ceiling) & query_mask)
        ):
            candidates, scores = index.scores_reaching(
                queries, thresholds[batch], self._depth
            )
            query_indices, passage_indices = np.divmod(candidates, len(numbers))
            counts = np.bincount(query_indices, minlength=len(batch))
            entries = np.zeros((len(batch), counts.max()), np.uint64)
            scores = scores.astype(np.float32).view(np.uint32).astype(np.uint64)
            entries[query_indices, concat_ranges(0, counts)] = (
                scores << 32 | numbers[passage_indices]
            )
            batch = batch[counts > 0]
            entries = entries[counts > 0]
            self.places[batch] = _merge_top_k(
                [self.places[batch], entries], self._depth
            )

    def _groups(
        self, query_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        for start in range(0, len(query_indices), _SEED_BATCH_SIZE):
            batch = query_indices[start : start + _SEED_BATCH_SIZE]
            yield batch, [self._queries[i] for i in batch.tolist()]


class _BM25Retriever(NamedTuple):
    """Exact BM25 retrieval from a pool of passages."""

    statistics: CorpusStatistics
    id_type: np.dtype
    count_type: np.dtype
    shard_tokens: int

    def pool(
        self, passages: DataFrame, numbered: DataFrame, n_passages: int
    ) -> DataFrame:
        """Convert passages to term bags, hash-partitioned across tasks and bucketed (``shelf``) by weight and vocabulary.

        Each partition is sorted with the highest weights first, since their scores prune most other passages.
        """
        statistics, id_type, count_type, _ = self
        schema = arrow_schema(_BAGS_SCHEMA)

        def build_weighted_bags(
            chunk: pa.RecordBatch | pa.Table,
        ) -> tuple[np.ndarray, ...]:
            bags = _build_term_bags(
                _decode_token_ids(chunk["ids"], id_type), chunk["length"].to_numpy()
            )
            return *bags, _weights(*bags, statistics)

        sample = passages.select("ids", "length").sample(
            min(_SAMPLE_PASSAGES / n_passages, 1.0), seed=0
        )
        terms, sizes, _, weights = build_weighted_bags(sample.toArrow())
        centroids = _cluster_vocabularies(_build_term_profiles(terms, sizes, weights))

        def build_bag_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in (
                    batch[start : start + _SEED_BATCH_SIZE]
                    for start in range(0, len(batch), _SEED_BATCH_SIZE)
                ):
                    terms, sizes, counts, weights = build_weighted_bags(chunk)
                    cluster_ids = (
                        _build_term_profiles(terms, sizes, weights) @ centroids.T
                    ).argmax(1)
                    bags = [
                        _encode_token_ids(terms, sizes),
                        _encode_token_ids(counts.astype(count_type), sizes),
                    ]
                    yield to_record_batch(
                        [
                            *chunk.select(_PASSAGE_KEY).columns,
                            *bags,
                            cluster_ids,
                            _segment_sums(weights, sizes),
                        ],
                        schema,
                    )

        bags = passages.mapInArrow(build_bag_batches, _BAGS_SCHEMA).join(
            broadcast_if_small(numbered), _PASSAGE_KEY
        )
        bucket_expr = f"floor(2 * log2(1 + weight)) * {_MAX_VOCABULARY_CLUSTERS} + vocabulary AS shelf"
        bags = bags.selectExpr(
            "number", "length", "terms", "counts", "weight", bucket_expr
        )
        partitioned = bags.repartition(get_task_count(passages.sparkSession), "number")
        return partitioned.sortWithinPartitions(F.desc("shelf"), F.desc("weight")).drop(
            "weight"
        )

    def queries(
        self, pool: DataFrame, seeds: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Look up the terms and labels of the passages numbered ``seeds``, preserving their order."""
        seeds_df = pool.sparkSession.createDataFrame(
            pa.table({"number": seeds, "turn": np.arange(len(seeds))})
        )
        seed_bags = (
            pool.select("number", "length", "terms")
            .join(F.broadcast(seeds_df), "number")
            .toArrow()
            .sort_by("turn")
        )
        return [
            np.frombuffer(terms, self.id_type)
            for terms in seed_bags["terms"].to_pylist()
        ], _encode_labels(seed_bags)

    def rankings(
        self,
        queries: list[np.ndarray],
        pool: DataFrame,
        consumed: np.ndarray,
        depth: int,
        share: int,
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return up to ``depth`` top passage numbers per query, best first and excluding ``consumed``, and their labels.

        Each task keeps only its top ``share`` passages. A ranking is truncated at the point where a task
        may have dropped a passage, which cannot happen if ``share`` equals ``depth``.
        """
        statistics, id_type, count_type, shard_tokens = self
        spark = pool.sparkSession
        broadcast_inputs = spark.sparkContext.broadcast((queries, consumed))

        def build_index(shard: pa.Table) -> tuple[InvertedIndex, np.ndarray]:
            terms = _decode_token_ids(shard["terms"], id_type)
            counts = _decode_token_ids(shard["counts"], count_type)
            return InvertedIndex(
                terms, shard["size"].to_numpy(), statistics, counts
            ), _encode_labels(shard)

        def rank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_queries, task_consumed = broadcast_inputs.value
            top_k = _TopKAccumulator(task_queries, share)
            labels = top_k.admit_all(
                map(
                    build_index,
                    _iter_shards(
                        _filter_unconsumed_bags(batches, task_consumed), shard_tokens
                    ),
                )
            )
            for start in range(0, len(top_k.places), _SEED_BATCH_SIZE):
                entries = top_k.places[start : start + _SEED_BATCH_SIZE]
                batch_labels = _select_ranked_labels(labels, entries)
                yield pa.record_batch(
                    {
                        "seeds": [start],
                        "places": [entries.tobytes()],
                        "labels": [batch_labels.tobytes()],
                    }
                )
            release_freed_memory()

        def merge_rankings(group: pa.Table) -> pa.Table:
            partials = [
                np.frombuffer(part, np.uint64).reshape(-1, share)
                for part in group["places"].to_pylist()
            ]
            entries = np.sort(
                _merge_top_k(partials, min(depth, share * len(partials)))
            )[:, ::-1]
            # Any passage that a task dropped ranks below the lowest entry that it kept.
            is_exact = entries >= np.max(
                [part[:, :1] for part in partials], 0, initial=1
            )
            numbers = (
                _PASSAGE_NUMBER_MASK - entries[is_exact].astype(np.uint32)
            ).tobytes()
            labels = _select_ranked_labels(
                _decode_token_ids(group["labels"], np.uint64), entries[is_exact]
            ).tobytes()
            sizes = is_exact.sum(1, np.int64).tobytes()
            return pa.table(
                [group["seeds"][:1], [numbers], [sizes], [labels]], schema.names
            )

        schema = arrow_schema(_RANKINGS_SCHEMA)
        bags = pool.withColumn("size", F.expr(f"length(terms) DIV {id_type.itemsize}"))
        partial_rankings = bags.coalesce(get_task_count(spark)).mapInArrow(
            rank_partition, "seeds BIGINT, places BINARY, labels BINARY"
        )
        merged = store(
            partial_rankings.groupBy("seeds").applyInArrow(
                merge_rankings, _RANKINGS_SCHEMA
            )
        ).toArrow()
        broadcast_inputs.destroy()
        rankings = []
        for row in np.argsort(merged["seeds"].to_numpy()):
            numbers = np.frombuffer(merged["numbers"][row].as_buffer(), np.uint32)
            rankings += np.split(
                numbers,
                np.frombuffer(merged["sizes"][row].as_buffer(), np.int64).cumsum()[:-1],
            )
        return rankings, _decode_token_ids(merged["labels"], np.uint64)


def _ample_share(depth: int, n_tasks: int) -> int:
    """Return a per-task top-k size that is very likely to suffice, given that passages are hash-partitioned."""
    mean = depth / n_tasks
    return min(int(mean + 5 * mean**0.5) + 6, depth)


def _encode_labels(bags: pa.Table) -> np.ndarray:
    """Encode each passage as a 64-bit label, with its number in the high 32 bits and its length in the low 32."""
    return bags["number"].to_numpy().astype(np.uint64) << 32 | bags[
        "length"
    ].to_numpy().astype(np.uint64)


def _select_ranked_labels(labels: np.ndarray, places: np.ndarray) -> np.ndarray:
    return labels[
        np.isin(
            (labels >> 32).astype(np.uint32),
            _PASSAGE_NUMBER_MASK - places.astype(np.uint32),
        )
    ]


def _filter_unconsumed_bags(
    batches: Iterator[pa.RecordBatch], consumed: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the bags whose passage numbers are not in ``consumed``, which must be sorted in ascending order."""
    for batch in batches:
        numbers = batch["number"].to_numpy()
        if len(
            unconsumed := batch.filter(
                np.searchsorted(consumed, numbers)
                == np.searchsorted(consumed, numbers, "right")
            )
        ):
            yield unconsumed


def _merge_top_k(partials: Sequence[np.ndarray], depth: int) -> np.ndarray:
    entries = np.hstack(partials)
    entries.partition(-depth)
    return entries[:, -depth:]


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    """Split a task's bags into shards that are small enough to index. Only small ``shelf`` buckets share a shard."""
    buffered, buffered_size, bucket = [], 0, None
    for run in (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch["shelf"].to_numpy()))
    ):
        previous_bucket = bucket
        bucket = run["shelf"][0].as_py()
        if bucket != previous_bucket and 8 * buffered_size >= shard_tokens:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_size = [], 0
        # Apply a minimum size per bag, since even a tiny one takes a column of the score matrix.
        sizes = np.maximum(run["size"].to_numpy(), shard_tokens // _SHARD_PASSAGES)
        while len(run):
            n_rows = (
                int(np.searchsorted(sizes.cumsum(), shard_tokens - buffered_size)) + 1
            )
            buffered.append(run[:n_rows])
            buffered_size = buffered_size + sizes[:n_rows].sum()
            run = run[n_rows:]
            sizes = sizes[n_rows:]
            if buffered_size >= shard_tokens:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_size = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


class _PassageUsage:
    """Track passage consumption that is not reflected in the stored pool.

    ``spent`` lists the passages that are fully consumed but still stored. The number of split passages
    never exceeds the largest block size, since they are the first to become seeds, and each window
    consumes its seed and splits at most one passage.
    """

    def __init__(self, n_passages: int):
        self.spent = self._next_whole = np.empty(0, np.int64)
        self._rests: dict[int, int] = {}
        self._spans = iter(range(0, n_passages, _SPAN_NUMBERS))

    def seeds(self, pool: DataFrame, size: int) -> np.ndarray:
        """Return the passage numbers of the next block of seeds: split passages, then whole ones, each in ascending order."""
        split_numbers = np.sort(np.fromiter(self._rests, np.int64))
        while (
            len(split_numbers) + len(self._next_whole) < size
            and (start := next(self._spans, None)) is not None
        ):
            span = (
                pool.select("number")
                .where(F.col("number").between(start, start + _SPAN_NUMBERS - 1))
                .toArrow()
            )
            whole_numbers = np.setdiff1d(
                span["number"].to_numpy(), np.append(self.spent, split_numbers)
            )
            self._next_whole = np.append(self._next_whole, whole_numbers)
        return np.append(split_numbers, self._next_whole)[:size]

    def rests(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct passage numbers in ``labels`` and the remaining token count of each."""
        labels = np.sort(labels)
        labels = labels[run_offsets(labels)[:-1]]
        numbers = (labels >> 32).astype(np.int64)
        remaining_tokens = (labels & _PASSAGE_NUMBER_MASK).astype(np.int64)
        is_split = np.isin(numbers, np.fromiter(self._rests, np.int64))
        remaining_tokens[is_split] = [
            self._rests[number] for number in numbers[is_split].tolist()
        ]
        return numbers, remaining_tokens

    def record(self, pieces: Sequence[tuple[int, ...]]) -> None:
        remaining_tokens = self._rests | {
            number: rest - taken for number, rest, taken, *_ in pieces
        }
        numbers = np.fromiter(remaining_tokens, np.int64)
        is_split = np.fromiter(remaining_tokens.values(), np.bool_)
        self._rests = {
            number: rest for number, rest in remaining_tokens.items() if rest
        }
        self._next_whole = self._next_whole[~np.isin(self._next_whole, numbers)]
        self.spent = np.sort(np.append(self.spent, numbers[~is_split]))

    def forget_spent(self) -> None:
        self.spent = np.empty(0, np.int64)


def _place(
    passages: DataFrame, numbered: DataFrame, retriever: _BM25Retriever, window: int
) -> DataFrame:
    """Assign each piece a sequence and an offset. The pool is shuffled once, then only scanned and compacted."""
    spark, next_sequence_id, depth = (
        numbered.sparkSession,
        numbered.count(),
        LEAST_DEPTH,
    )
    if next_sequence_id > _PASSAGE_NUMBER_MASK:
        raise ValueError(f"cannot rank more than {_PASSAGE_NUMBER_MASK} passages")
    output_dir = new_folder(spark, "table")
    is_short = F.col("length") < window
    full_window_exprs = [
        "number",
        "length AS rest",
        "length AS taken",
        "number AS sequence_id",
        "0L AS offset",
    ]
    store(
        numbered.where(~is_short).selectExpr(*full_window_exprs), f"{output_dir}/alone"
    )

    def read_placements(path: str) -> DataFrame:
        return spark.read.schema(_PLACEMENTS_SCHEMA).parquet(
            escape_glob(path), recursiveFileLookup=True
        )

    if not (n_unused := numbered.where(is_short).count()):
        return read_placements(output_dir)
    with ExitStack() as stack:

        def replace_pool(df: DataFrame) -> DataFrame:
            with stack.pop_all():
                return store(
                    df, stack.enter_context(staging_tree(spark)).locate("pool")
                )

        pool, usage = replace_pool(
            retriever.pool(passages.where(is_short), numbered, n_unused)
        ), _PassageUsage(next_sequence_id)
        recent_dir, n_recent, target_depth = (
            f"{output_dir}/{next_sequence_id}",
            0,
            depth,
        )
        with session_settings(spark, _NO_FILE_SPLIT_CONF):
            while n_unused:
                if n_recent > _RECENT_PIECES or len(usage.spent) > n_unused:
                    consumed = (
                        read_placements(recent_dir)
                        .where("rest = taken")
                        .select("number")
                    )
                    pool = replace_pool(
                        pool.join(F.broadcast(consumed), "number", "anti")
                    )
                    usage.forget_spent()
                    recent_dir, n_recent = f"{output_dir}/{next_sequence_id}", 0
                depth = min(depth, n_unused)
                windows, target_depth = _pack_next_windows(
                    retriever,
                    pool,
                    usage,
                    window,
                    depth,
                    target_depth,
                    ranks_all=depth == n_unused,
                )
                release_freed_memory()
                filled = list(filter(None, windows))
                if pieces := [
                    (*piece[:3], n, piece[3])
                    for n, sequence in enumerate(filled, next_sequence_id)
                    for piece in sequence
                ]:
                    placements = pa.Table.from_batches(
                        [
                            to_record_batch(
                                list(zip(*pieces)), arrow_schema(_PLACEMENTS_SCHEMA)
                            )
                        ]
                    )
                    spark.createDataFrame(placements).coalesce(1).write.parquet(
                        recent_dir, mode="append"
                    )
                    usage.record(pieces)
                n_unused -= sum(rest == taken for _, rest, taken, _, _ in pieces)
                next_sequence_id, n_recent = next_sequence_id + len(
                    filled
                ), n_recent + len(pieces)
                if 2 * len(filled) < len(windows):
                    depth *= 2
                elif len(filled) == len(windows):
                    depth = max(depth // 2, LEAST_DEPTH)
    return read_placements(output_dir)


def _pack_next_windows(
    retriever: _BM25Retriever,
    pool: DataFrame,
    usage: _PassageUsage,
    window: int,
    depth: int,
    target_depth: int,
    ranks_all: bool,
) -> tuple[list[list[tuple[int, int, int, int]]], int]:
    """Return the packed windows for the next block of seeds, and the target depth for the following block.

    The first search is sized for ``target_depth`` entries per seed. If any seed needs more than it received,
    the seeds that nearly exhausted their rankings are retried at full depth; if that happens again, all
    truncated rankings are. The result is therefore the same as with full-depth rankings. Only one block
    and its rankings are held in memory at a time.
    """
    spark = pool.sparkSession
    with workspace(spark):
        seeds = usage.seeds(pool, max(BLOCK_PLACES // depth, 1))
        queries, labels = retriever.queries(pool, seeds)
        rankings, pending, task_depth = (
            {},
            np.arange(len(seeds)),
            _ample_share(min(target_depth, depth), get_task_count(spark)),
        )
        while True:
            is_first_attempt = not rankings
            new_rankings, ranked_labels = retriever.rankings(
                [queries[i] for i in pending], pool, usage.spent, depth, task_depth
            )
            rankings |= zip(pending.tolist(), new_rankings)
            numbers, remaining_tokens = usage.rests(
                labels := np.append(labels, ranked_labels)
            )
            windows, required_depths = _fill_windows(
                seeds, rankings.values(), numbers, remaining_tokens, window, ranks_all
            )
            sizes = np.fromiter(map(len, rankings.values()), np.int64)
            if not ((sizes < depth) & (required_depths > sizes)).any():
                return windows, max(
                    2 * int(np.quantile(required_depths[required_depths > 0], 0.99)),
                    _LEAST_AIM,
                )
            pending, task_depth = (
                np.flatnonzero(
                    sizes
                    < (
                        np.minimum(2 * required_depths, depth)
                        if is_first_attempt
                        else depth
                    )
                ),
                depth,
            )


def _fill_windows(
    seeds: np.ndarray,
    rankings: Iterable[np.ndarray],
    numbers: np.ndarray,
    remaining_tokens: np.ndarray,
    window: int,
    ranks_all: bool,
) -> tuple[list[list[tuple[int, int, int, int]]], np.ndarray]:
    """Greedily fill a window for each unused seed with (passage number, remaining tokens, length, offset) pieces.

    A seed that must be retried gets an empty window. Also returns the ranking depth that each seed
    required, which is the length of its ranking plus one if the window could not be filled.
    ``remaining_tokens`` holds the unused token count of each passage in the sorted ``numbers``, and is
    updated in place.
    """
    windows = []
    required_depths = np.zeros(len(seeds), np.int64)
    for i, (seed, ranking) in enumerate(zip(np.searchsorted(numbers, seeds), rankings)):
        if not remaining_tokens[seed]:
            continue
        ranked = np.searchsorted(numbers, ranking)
        unused = np.flatnonzero((remaining_tokens[ranked] > 0) & (ranked != seed))
        selected = np.append(seed, ranked[unused])
        offsets = lengths_to_offsets(remaining_tokens[selected])
        is_full = offsets[-1] >= window
        offsets = offsets[:-1][offsets[:-1] < window]
        required_depths[i] = 1 + (unused[len(offsets) - 2] if is_full else len(ranking))
        if not is_full and not ranks_all:
            windows.append([])
            continue
        selected = selected[: len(offsets)]
        sizes = remaining_tokens[selected]
        remaining_tokens[selected] -= (taken := np.minimum(sizes, window - offsets))
        windows.append(
            list(
                zip(
                    numbers[selected].tolist(),
                    sizes.tolist(),
                    taken.tolist(),
                    offsets.tolist(),
                )
            )
        )
    return windows, required_depths


def _extract_pieces(
    passages: DataFrame, placements: DataFrame, id_type: np.dtype
) -> DataFrame:
    """Join placements to their passages and slice out the token ids of each piece."""
    schema = arrow_schema(_PIECES_SCHEMA)
    id_bytes = id_type.itemsize

    def cast_ids_to_uint32(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["ids"])
        ):
            ids = _encode_token_ids(
                _decode_token_ids(chunk["ids"], id_type).astype("<u4"),
                chunk["length"].to_numpy(),
            )
            yield to_record_batch(
                [ids if name == "ids" else chunk[name] for name in schema.names], schema
            )

    slices = store(
        placements.selectExpr(
            *_PASSAGE_KEY, "length - rest AS skipped", "taken", "sequence_id", "offset"
        )
    )
    ids_expr = (
        f"substring(ids, int({id_bytes} * skipped + 1), int({id_bytes} * taken)) AS ids"
    )
    pieces = passages.join(broadcast_if_small(slices), _PASSAGE_KEY).selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        "doc_tokens",
        ids_expr,
        "sequence_id",
        "offset",
    )
    return pieces.mapInArrow(cast_ids_to_uint32, _PIECES_SCHEMA)
