"""Tests for duplicate substring removal, compared with a brute-force sliding-window implementation."""

import random

import pytest

from filedrop.llm import frames, queries, queries_sql
from filedrop.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpora import (
    DOCS_SCHEMA,
    apply_random_edits,
    generate_random_words,
    get_sample_dir,
    add_conflicting_columns,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_matches_sql


def brute_force_duplicate_substrings(documents, window):
    seen, results = set(), {}
    for doc_id, text in sorted(documents.items()):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        results[doc_id] = (
            " ".join(word for i, word in enumerate(words) if i not in removed),
            len(words),
            removed,
        )
    return results


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(20, frames.BROADCAST_BYTES), (2, 0), (64, 0)]
)
def test_removes_duplicate_passages_at_every_alignment(
    table, monkeypatch, window, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng, texts = random.Random(window), []
    for shift in range(120):
        passage = generate_random_words(rng, window + shift % 3 - 1)
        for prefix_length in (shift // 7, shift):
            texts.append(
                generate_random_words(rng, prefix_length)
                + passage
                + generate_random_words(rng, shift % 2)
            )
    long_text = generate_random_words(rng, 120_000)
    texts += [
        ["again"] * 90,
        ["one", "two", "three"] * 40,
        long_text,
        apply_random_edits(rng, long_text, 500),
        *[texts[4]] * 50,
    ]
    rng.shuffle(texts)
    rows, documents = make_edge_case_rows(
        [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]
    )
    actual = remove_repeated_passages(
        add_conflicting_columns(table(DOCS_SCHEMA, *rows).repartition(3)), window
    ).collect()
    removed_indices = {
        row.doc_id: {index for start, end in row.removed for index in range(start, end)}
        for row in actual
    }
    assert {
        row.doc_id: (row.text, row.n_words, removed_indices[row.doc_id])
        for row in actual
    } == brute_force_duplicate_substrings(documents, window)
    assert [row.n_removed for row in actual] == [
        len(removed_indices[doc_id]) for doc_id in removed_indices
    ]


def test_empty_table(table):
    assert remove_repeated_passages(table(DOCS_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark):
    result_df = queries.repeated_passages(spark, get_sample_dir())
    assert_matches_sql(result_df, queries_sql.WORD_COUNTS_AFTER_DEDUP, get_sample_dir())
