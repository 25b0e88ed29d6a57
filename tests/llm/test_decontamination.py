"""Test benchmark contamination detection against a reference Levenshtein distance implementation."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from filedrop.llm import decontamination, queries
from filedrop.llm.decontamination import find_benchmark_items
from filedrop.llm.edit_hashing import find_closest_passage
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_random_words,
    get_sample_dir,
    add_conflicting_columns,
)
from tests.support import read_table_rows, to_tuples

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def edit_distance(pattern, text, anywhere=False):
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (text_token != pattern_token),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_closest_passage_matches_reference_edit_distance(pattern, text):
    distance, start, end = find_closest_passage(pattern, text)
    assert (
        distance
        == edit_distance(pattern, text, anywhere=True)
        == edit_distance(pattern, text[start:end])
    )


def test_high_recall_at_max_distance_without_false_positives(table, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 30_000)
    rng = random.Random(0)
    items = [
        generate_random_words(rng, length)
        for length in (5, 7, 14, 20, 40, 63, 64, 200)
        for _ in range(8)
    ]
    texts, expected = [], {}
    for doc_id in range(768):
        item = items[item_id := doc_id % len(items)]
        max_edits = len(item) * 15 // 100
        edited = apply_random_edits(
            rng,
            item,
            (max_edits, max_edits, max_edits, 0, max_edits, max_edits + 3)[
                doc_id // len(items) % 6
            ],
        )
        texts.append(
            generate_random_words(rng, rng.choice([0, 30]))
            + edited
            + generate_random_words(rng, rng.choice([0, 30]))
        )
        if (distance := edit_distance(item, texts[-1], anywhere=True)) <= max_edits:
            expected[doc_id, item_id] = distance
    docs = table(DOCS_SCHEMA, *enumerate(map(" ".join, texts)))
    matches = find_benchmark_items(
        docs, table(ITEMS_SCHEMA, *enumerate(map(" ".join, items)))
    ).collect()
    actual = {(row.doc_id, row.item_id): row.distance for row in matches}
    assert len(actual) == len(matches) and actual.items() <= expected.items()
    assert all(
        distance > 0 for _, distance in expected.items() - actual.items()
    ) and len(actual) >= 0.98 * len(expected)


def test_handles_edge_case_rows(table):
    item = "Which of these five words is longest?"
    items = table(
        ITEMS_SCHEMA,
        (1, item),
        (1, item),
        (2, None),
        (3, "of these"),
        (None, "la la la la la la"),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 600_000 + "WHICH of... these\nfive words, is longest",
    ]
    texts += ["which of these five", "words is longest"]
    docs = add_conflicting_columns(
        table(
            DOCS_SCHEMA,
            *enumerate(texts, 100),
            (7, item),
            (7, item),
            (None, "la " * 5000),
        ).coalesce(1)
    )
    assert sorted(to_tuples(find_benchmark_items(docs, items)), key=str) == [
        (100 + len(EDGE_CASE_TEXTS), 1, 600_000, 600_007, 0, 7),
        *[(7, 1, 0, 7, 0, 7)] * 2,
        (None, None, 0, 6, 0, 6),
    ]
    assert find_benchmark_items(docs, table(ITEMS_SCHEMA)).collect() == []
    assert find_benchmark_items(table(DOCS_SCHEMA), items).collect() == []


def test_matches_long_items_with_few_words_and_warns_about_short_items(table):
    # The questions, including the variant with one substituted character, are synthetic test data.
    question = "次の五つの都市のうち人口が最も多いのはどれですか"
    compound = "Donaudampfschifffahrtsgesellschaft"
    items = table(
        ITEMS_SCHEMA,
        (1, f"{question}？"),
        (2, compound),
        (3, "of these"),
        (4, "どれですか"),
    )
    texts = [
        f"問題は「{question}？」です。",
        f"では{question.replace('五', '六')}と聞く",
        f"Die „{compound}“",
        "of these",
    ]
    with pytest.warns(UserWarning, match="too short to look for: 2"):
        matches = find_benchmark_items(table(DOCS_SCHEMA, *enumerate(texts)), items)
    assert sorted(to_tuples(matches.select("doc_id", "item_id", "distance"))) == [
        (0, 1, 0),
        (1, 1, 1),
        (2, 2, 0),
    ]


def test_query_flags_all_exact_matches_and_respects_max_distance(spark):
    def read_tokens_by_id(table_name, id_col):
        return {
            row[id_col]: re.findall(r"[^\W_]+", row["text"].lower())
            for row in read_table_rows(get_sample_dir(), table_name)
        }

    items = read_tokens_by_id("benchmark", "item_id")
    documents = read_tokens_by_id("documents", "doc_id")
    results = queries.benchmark_leaks(spark, get_sample_dir()).collect()
    assert sorted(row.doc_id for row in results) == sorted(documents) and any(
        row.contaminated for row in results
    )
    for row in results:
        if row.contaminated:
            distance = edit_distance(
                items[row.item_id], documents[row.doc_id], anywhere=True
            )
            assert row.distance == distance <= 0.15 * len(items[row.item_id])
        else:
            assert not any(
                f" {' '.join(item)} " in f" {' '.join(documents[row.doc_id])} "
                for item in items.values()
            )


def test_large_benchmark_is_broadcast_one_block_at_a_time(spark, table, monkeypatch):
    original_broadcast = spark.sparkContext.broadcast
    broadcasts = []

    def checked_broadcast(index):
        assert not any(previous._jbroadcast.isValid() for previous in broadcasts)
        broadcasts.append(original_broadcast(index))
        return broadcasts[-1]

    rng = random.Random(0)
    rows = [(row_id, " ".join(generate_random_words(rng, 20))) for row_id in range(9)]
    monkeypatch.setattr(spark.sparkContext, "broadcast", checked_broadcast)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1200)
    matches = find_benchmark_items(
        table(DOCS_SCHEMA, *rows), table("item_id BIGINT, text STRING", *rows)
    ).collect()
    assert len(broadcasts) > 2 and sorted(
        (row.doc_id, row.item_id) for row in matches
    ) == [(n, n) for n, _ in rows]
