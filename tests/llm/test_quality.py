"""Test quality metrics against a pure-Python reference and the label model against ground truth."""

import random
from collections import Counter

import numpy as np
import pytest

from filedrop.llm import queries
from filedrop.llm.quality import BAD, GOOD, fit_label_model, score_quality
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_random_words,
    get_sample_dir,
    add_conflicting_columns,
    split_words,
)
from tests.support import read_table_rows, to_tuples

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(trigrams := list(zip(words, words[1:], words[2:])))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(table):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aab é😀#<\n\n \r", k=rng.randrange(60)))
        for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(generate_random_words(rng, 200_000, vocabulary=70)),
        "same\nsame",
        " same\nsame",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    scored_df = score_quality(add_conflicting_columns(table(DOCS_SCHEMA, *rows)))
    assert Counter(
        to_tuples(scored_df.select("doc_id", *BASE_METRIC_COLUMNS))
    ) == Counter((doc_id, *brute_force_metrics(text)) for doc_id, text in rows)
    assert all(0 <= row.quality <= (row.n_words > 0) for row in scored_df.collect())


def test_label_model_learns_accuracies_without_labels(table):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, GOOD, BAD)
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.8)
    model = fit_label_model(
        table("n_words INT, votes ARRAY<INT>", *((1, row) for row in votes.tolist())), 5
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.class_shares == pytest.approx([0.3, 0.7], abs=0.02)


def test_clean_documents_in_two_styles_all_score_high(table):
    rng = random.Random(0)

    def generate_text(n_lines, suffix):
        lines = (
            " ".join(f"a w{rng.randrange(10**5)}" for _ in range(30))
            for _ in range(n_lines)
        )
        return ".\n".join(lines) + suffix

    texts = [generate_text(1, ".") for _ in range(2000)] + [
        generate_text(2, " x! y! z! w! & & &") for _ in range(1000)
    ]
    assert (
        score_quality(table(DOCS_SCHEMA, *enumerate(texts)))
        .where("quality < 0.9")
        .count()
        == 0
    )


def test_empty_table(table):
    assert score_quality(table(DOCS_SCHEMA)).collect() == []


def test_query_agrees_with_held_out_labels(spark):
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_quality(spark, get_sample_dir()).collect()
    }
    for document in read_table_rows(get_sample_dir(), "documents"):
        row = rows_by_id[document["doc_id"]]
        assert tuple(row[name] for name in BASE_METRIC_COLUMNS) == brute_force_metrics(
            document["text"]
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    eval_labels = [
        label
        for label in read_table_rows(get_sample_dir(), "labels")
        if not rows_by_id[label["doc_id"]].base_failed
    ]
    for quality in (0, 1):
        is_correct = [
            rows_by_id[label["doc_id"]].kept == quality
            for label in eval_labels
            if label["quality"] == quality
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0
