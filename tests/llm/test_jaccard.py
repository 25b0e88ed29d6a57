"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from filedrop.llm import frames, jaccard, queries
from filedrop.llm.components import find_connected_components
from tests.llm.corpora import (
    DOCS_SCHEMA,
    apply_random_edits,
    generate_random_words,
    get_sample_dir,
    add_conflicting_columns,
    make_edge_case_rows,
    split_words,
)
from tests.support import read_table_rows, to_tuples


def least_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(documents, size, threshold):
    min_similarity = Fraction(str(threshold))
    shingles = {}
    for doc_id, text in documents.items():
        words = split_words(text and text.encode().lower().decode())
        shingles[doc_id] = {
            hash(tuple(words[i : i + size]))
            for i in range(max(len(words) - size + 1, bool(words)))
        }

    def is_similar(left, right):
        overlap = len(left & right)
        return (
            overlap
            and overlap * min_similarity.denominator
            >= min_similarity.numerator * (len(left) + len(right) - overlap)
        )

    roots = least_reachable(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return sorted((doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles)


def generate_near_duplicate_texts(rng):
    """Generate edited copies above and below any threshold, a chain of successive edits, and coincidental matches."""
    texts, chain_words = [], generate_random_words(rng, 80)
    for length in (30, 100, 300):
        original = generate_random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, length // 25 + 1))
            for _ in range(60)
        ]
    for _ in range(60):
        texts.append(chain_words := apply_random_edits(rng, chain_words, 1))
    texts += [
        generate_random_words(rng, rng.randint(1, 14), vocabulary=3) for _ in range(150)
    ]
    texts += [chain_words[:length] for length in range(1, 40)] + [
        [word.upper() for word in texts[0]]
    ] * 30
    texts += [
        long_doc := generate_random_words(rng, 60_000),
        apply_random_edits(rng, long_doc, 100),
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("size", "threshold", "block_sets"), [(3, 0.9, 8), (5, 0.8, 1024), (2, 0.75, 3)]
)
def test_clusters_match_brute_force_across_block_sizes(
    table, monkeypatch, size, threshold, block_sets
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(
        frames, "BROADCAST_BYTES", 0 if block_sets == 3 else frames.BROADCAST_BYTES
    )
    rows, documents = make_edge_case_rows(
        generate_near_duplicate_texts(random.Random(size))
    )
    clusters_df = jaccard.near_duplicate_classes(
        add_conflicting_columns(table(DOCS_SCHEMA, *rows).repartition(3)),
        size,
        threshold,
    )
    assert sorted(to_tuples(clusters_df)) == brute_force_clusters(
        documents, size, threshold
    )


def test_empty_table(table):
    assert jaccard.near_duplicate_classes(table(DOCS_SCHEMA)).collect() == []


def test_query_matches_brute_force(spark):
    documents = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(get_sample_dir(), "documents")
    }
    assert sorted(
        to_tuples(queries.near_duplicates(spark, get_sample_dir()))
    ) == brute_force_clusters(documents, 3, 0.9)


def test_connected_components_of_long_path_star_and_self_loop(table):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    actual = to_tuples(
        find_connected_components(table("node BIGINT, other BIGINT", *edges))
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
