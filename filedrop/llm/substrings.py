"""Remove repeated passages from a corpus, keeping the first occurrence of each.

A difference cover modulo ``period`` is a set of residues such that, for any two positions, some
``shift < period`` moves both onto residues in the set. Two equal windows therefore contain an equal
*anchor*: an n-gram of ``window - period + 1`` words that starts at a cover position. Only anchors
are compared across the whole corpus (4 in 13 positions for 20-word windows). Each duplicate anchor
is then expanded to the candidate windows around it, which are compared in a second pass. Both passes
group by hash, so even a passage with a million copies causes no pairwise comparisons.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from filedrop.llm.frames import (
    broadcast_if_small,
    deduplicate_documents,
    store,
    materialize_result,
    total_text_bytes,
    with_text_metrics,
)
from filedrop.llm.repeats import BYTES_PER_WORD, Occurrences, find_occurrences
from filedrop.llm.words import (
    Words,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sum_runs,
)

# Perfect difference sets (the smallest difference covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Shorter anchors would often match by chance and produce too many false-positive candidates.
MIN_ANCHOR_WORDS = 8


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a sequence of ``window`` consecutive words that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller ``doc_id``, or starts earlier in the same
    document. Words are split on ASCII whitespace and compared without normalisation, by hashes of at least 64 bits.

    Returns one row per document with ``doc_id``, ``text`` (the remaining words, joined by single spaces),
    ``n_words``, ``n_removed`` and ``removed``, the ``(start, end)`` spans of removed words. A null text has
    no words. Rows are deduplicated by ``doc_id``, keeping the maximum text, and rows with a null ``doc_id``
    are dropped. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    docs = deduplicate_documents(
        docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )
    repeated_spans = materialize_result(
        docs.sparkSession, lambda: _find_repeated_spans(docs, window)
    )
    docs_with_spans = docs.join(broadcast_if_small(repeated_spans), "doc_id", "left")
    cleaned = with_text_metrics(
        docs_with_spans,
        _remove_spans,
        "text STRING, n_words BIGINT, n_removed BIGINT",
        ["text", "spans"],
    )
    return cleaned.selectExpr(
        "doc_id", "text", "n_words", "n_removed", "coalesce(spans, array()) AS removed"
    )


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    period = max(
        (
            period
            for period in DIFFERENCE_COVERS
            if window - period + 1 >= MIN_ANCHOR_WORDS
        ),
        default=1,
    )
    n_anchors = (
        total_text_bytes(docs)
        / BYTES_PER_WORD
        * len(DIFFERENCE_COVERS[period])
        / period
    )
    anchors = find_occurrences(
        docs,
        partial(_hash_anchors, window=window, period=period),
        "repeated",
        n_anchors,
    )
    # A window that contains an anchor starts at most period - 1 words before it.
    candidate_spans = store(_merge_spans(anchors, before=period - 1, after=1))
    n_windows = (
        candidate_spans.selectExpr("inline(spans)")
        .selectExpr("sum(end - start)")
        .first()[0]
        or 0
    )
    candidate_docs = docs.join(broadcast_if_small(candidate_spans), "doc_id")
    duplicate_windows = find_occurrences(
        candidate_docs, partial(_windows, window=window), "later", n_windows
    )
    return _merge_spans(duplicate_windows, before=0, after=window)


def _merge_spans(occurrences: DataFrame, before: int, after: int) -> DataFrame:
    """Merge each document's overlapping or adjacent ``[position - before, position + after)`` spans."""
    span_length = before + after
    return occurrences.selectExpr(
        "doc_id",
        f"""zip_with(
            filter(positions, (place, i) -> coalesce(place - get(positions, i - 1) > {span_length}, true)),
            filter(positions, (place, i) -> coalesce(get(positions, i + 1) - place > {span_length}, true)),
            (first, last) -> named_struct('start', greatest(first - {before}, 0), 'end', last + {after})
        ) AS spans""",
    )


def _hash_anchors(chunk: pa.RecordBatch, window: int, period: int) -> Occurrences:
    words = Words(chunk["text"])
    anchor_size = window - period + 1
    cover_mask = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    starts = words.gram_starts(anchor_size)[
        cover_mask[concat_ranges(0, words.gram_counts(anchor_size)) % period]
    ]
    keys = hash_ngrams(words.hashes, starts, anchor_size)
    return Occurrences(keys, keys, *_locate_words(chunk, words, starts))


def _windows(chunk: pa.RecordBatch, window: int) -> Occurrences:
    words = Words(chunk["text"])
    starts = _mask_words_in_spans(
        chunk["spans"], words, limits=words.gram_counts(window)
    )
    prefix_sums = np.cumsum(np.append(np.uint64(0), words.hashes))
    routing_keys = mix64(prefix_sums[starts + window] - prefix_sums[starts])
    return Occurrences(
        hash_ngrams(words.hashes, starts, window),
        routing_keys,
        *_locate_words(chunk, words, starts),
    )


def _locate_words(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    doc_indices = words.owners[starts]
    return chunk["doc_id"].to_numpy()[doc_indices], (
        starts - words.offsets[doc_indices]
    ).astype(np.int32)


def _mask_words_in_spans(
    spans: pa.ListArray, words: Words, limits: np.ndarray
) -> np.ndarray:
    """Return the indices of the words within each text's spans, clipping the spans to that text's limit."""
    doc_indices = pc.list_parent_indices(spans).to_numpy()
    flat_spans = spans.flatten()
    starts = flat_spans.field("start").to_numpy()
    ends = np.minimum(flat_spans.field("end").to_numpy(), limits[doc_indices])
    return concat_ranges(
        words.offsets[doc_indices] + starts, np.maximum(ends - starts, 0)
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
    words = Words(texts)
    keep_mask = np.ones(len(words), np.bool_)
    keep_mask[_mask_words_in_spans(spans, words, limits=words.counts)] = False
    n_kept = sum_runs(keep_mask, words.offsets)
    words_by_text = pa.ListArray.from_arrays(
        lengths_to_offsets(n_kept), words.strings(np.flatnonzero(keep_mask))
    )
    return [pc.binary_join(words_by_text, " "), words.counts, words.counts - n_kept]
