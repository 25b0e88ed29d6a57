"""Test that sequence packing preserves every document's tokens and groups related documents."""

import os
import random
import string
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from filedrop.llm import frames, packing, queries, tokens
from filedrop.llm.packing import (
    K1,
    B,
    InvertedIndex,
    CorpusStatistics,
    pack_by_retrieval,
)
from filedrop.session import TASKS_SETTING, session_settings
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_random_words,
    get_sample_dir,
    add_conflicting_columns,
    make_edge_case_rows,
)
from tests.support import track_join_row_counts, read_table_rows


def tokenize_documents(documents, tokenizer_path):
    texts = [text or "" for text in documents.values()]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in zip(documents, encodings)
    }


def get_sequence_lengths(segments):
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_round_trip(table, name):
    rng = random.Random(0)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [
        " ".join(generate_random_words(rng, length)) for length in [*range(60), 20_000]
    ]
    rows, documents = make_edge_case_rows(
        [*texts, "a " * 63, "it's <|endoftext|>ΟΔΟΣ İ \u0301x", "9" * 600]
    )
    segments = pack_by_retrieval(
        add_conflicting_columns(table(DOCS_SCHEMA, *rows)),
        tokenizer_path,
        2,
        window=64,
        shard_tokens=60_000,
    ).collect()
    expected = tokenize_documents(documents, tokenizer_path)
    actual = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (segment.start, segment.doc_tokens) == (
            len(actual[segment.doc_id]),
            len(expected[segment.doc_id]),
        )
        actual[segment.doc_id] += np.frombuffer(
            segment.ids, "<u4", segment.length
        ).tolist()
    lengths = get_sequence_lengths(segments)
    assert (
        actual == expected
        and max(lengths) == 64
        and len(lengths) - lengths.count(64) <= sum(lengths) / 60_000 + 1
    )


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 5)
    monkeypatch.setattr(tokens, "_POOL_IDS", 2000)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    encoder = tokens.Encoder(tokenizer)
    for _ in range(20):
        texts = [
            *EDGE_CASE_TEXTS,
            "1" * 300,
            " ".join(generate_random_words(rng, 200, vocabulary=60)),
        ]
        ids, counts = encoder(pa.array(texts))
        actual = [text_ids.tolist() for text_ids in np.split(ids, counts.cumsum()[:-1])]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


def test_encoder_matches_tokenizer_on_unicode_letters():
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    letters = filter(str.isalpha, map(chr, range(0x3400)))
    text = " ".join(
        f"{letter}x{letter}{letter}{'.' * (ord(letter) % 2)}" for letter in letters
    )
    text += " \u1100\u1161 J\u030c"
    assert (
        tokens.Encoder(tokenizer)(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_words_with_trailing_punctuation_use_fast_path(monkeypatch):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    slow_path_words = []
    encoder = tokens.Encoder(tokenizer)
    suffixes = [a + b for a in ["", *string.punctuation] for b in string.punctuation]
    original_encode = encoder._encode
    irregular_words = ["it's)", "a<|endoftext|>", "1).", "end" + "-" * 40]
    monkeypatch.setattr(
        encoder,
        "_encode",
        lambda word: slow_path_words.append(word) or original_encode(word),
    )
    text = " ".join(
        [stem + suffix for stem in ("cat", "Über", "猫", "ΟΔΟΣ") for suffix in suffixes]
        + irregular_words
    )
    assert (
        encoder(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert sorted(slow_path_words) == sorted(irregular_words)


def test_half_full_word_cache_evicts_few_words(monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 11)
    encoder = tokens.Encoder(Tokenizer.from_file(queries.tokenizer_path()))
    cache_misses = []
    original_encode = encoder._encode_words
    words = [f"cat{n}" for n in range(1000)]
    for start in range(0, len(words), 10):
        encoder(pa.array(words[start : start + 10]))
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda uncached: cache_misses.extend(uncached) or original_encode(uncached),
    )
    encoder(pa.array(words))
    assert len(cache_misses) < 80


def test_scores_match_bm25_formula():
    passages = [[0, 1, 1], [1, 2], [0, 0, 1, 3], [3]]
    idf = np.array([0.5, 0.2, 2.0, 1.0], np.float32)
    lengths = np.array(list(map(len, passages)))
    index = InvertedIndex(
        np.concatenate(passages).astype(np.uint16),
        lengths,
        CorpusStatistics(idf, 2.5, 10),
    )
    expected = [
        sum(
            idf[term]
            * (tf := ids.count(term))
            * (K1 + 1)
            / (tf + K1 * (1 - B + B * len(ids) / 2.5))
            for term in (0, 1)
        )
        for ids in passages
    ]
    assert index.scores([np.array([0, 1])])[0] == pytest.approx(expected)


def test_sequences_contain_one_topic_regardless_of_partitioning(table):
    rng = random.Random(0)
    topics = [
        "cat dog horse sheep goat",
        "red blue green pink brown",
        "one two three four five",
    ]
    docs_df = table(
        DOCS_SCHEMA,
        *(
            (n, " ".join(["the", *rng.choices(topics[n % 3].split(), k=30)]))
            for n in range(48)
        ),
    )
    single_partition, multi_partition = (
        sorted(
            pack_by_retrieval(
                partitioned_df, queries.tokenizer_path(), 2, window=128
            ).collect()
        )
        for partitioned_df in (docs_df.repartition(1), docs_df.repartition(5))
    )
    assert (
        single_partition == multi_partition
        and len(
            {(segment.sequence_id, segment.doc_id % 3) for segment in single_partition}
        )
        == 12
    )


def compute_neighbour_recall(texts, segments):
    """Return the fraction of neighbours that were their seed's best unused match by brute-force BM25 over all texts."""
    term_freqs = {
        n: Counter(ids)
        for n, ids in tokenize_documents(
            dict(enumerate(texts)), queries.tokenizer_path()
        ).items()
    }
    doc_freqs = Counter(term for terms in term_freqs.values() for term in terms)
    remaining_tokens = Counter({n: terms.total() for n, terms in term_freqs.items()})
    idf = {
        term: np.log1p((len(texts) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    length_norms = {
        n: K1 * (1 - B + B * length * len(texts) / remaining_tokens.total())
        for n, length in remaining_tokens.items()
    }

    def score(query, doc_id):
        return sum(
            idf[t] * tf * (K1 + 1) / (tf + length_norms[doc_id])
            for t, tf in term_freqs[doc_id].items()
            if t in query
        )

    hits = []
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        if segment.offset == 0:
            scores = {
                doc_id: score(term_freqs[segment.doc_id], doc_id)
                for doc_id in +remaining_tokens
            }
        else:
            hits.append(
                scores[segment.doc_id]
                == pytest.approx(max(map(scores.get, +remaining_tokens)))
            )
        remaining_tokens[segment.doc_id] -= segment.length
    return sum(hits) / len(hits)


def test_retrieves_best_neighbours_across_all_shards(table, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PLACES", 256, raising=False)
    monkeypatch.setattr(packing, "LEAST_DEPTH", 4, raising=False)
    rng = random.Random(0)
    words = (
        "cat dog horse sheep goat red blue green pink brown one two three four".split()
    )
    texts = [
        " ".join(rng.choices(rng.sample(words, 4), k=rng.randrange(5, 25)))
        for _ in range(70)
    ]
    texts += texts[:1] * 10
    docs_df = table(DOCS_SCHEMA, *enumerate(texts)).repartition(3)
    segments = pack_by_retrieval(
        docs_df, queries.tokenizer_path(), 2, window=64, shard_tokens=100
    ).collect()
    assert compute_neighbour_recall(texts, segments) == 1
    assert sum(length < 64 for length in get_sequence_lengths(segments)) <= 1


def test_retrieval_uses_all_terms_of_long_seed(table):
    rng = random.Random(0)
    texts = [" ".join(generate_random_words(rng, 60)) for _ in range(60)]
    segments = pack_by_retrieval(
        table(DOCS_SCHEMA, *enumerate(texts)), queries.tokenizer_path(), 2
    ).collect()
    assert compute_neighbour_recall(texts, segments) == 1


def test_score_bounds_prune_most_candidates_without_changing_rankings(monkeypatch):
    rng = np.random.default_rng(0)
    statistics = CorpusStatistics(np.ones(400, np.float32), 22.0, 0)
    shard_specs = [
        (first_term, length) for length in (40, 4) for first_term in range(0, 400, 100)
    ]
    shards = [
        rng.integers(first_term, first_term + 30, (50, length), np.uint16)
        for first_term, length in shard_specs
    ]
    shards.append(shards[0])
    indexes = [
        InvertedIndex(shard.ravel(), np.full(50, shard.shape[1]), statistics)
        for shard in shards
    ]
    seeds = [np.unique(ids) for shard in shards for ids in shard[:5]]
    passage_ids = np.arange(450)[::-1]
    scores = np.hstack([index.scores(seeds) for index in indexes]).astype(np.float32)
    expected = [
        passage_ids[np.lexsort([passage_ids, -row])[:5]].tolist() for row in scores
    ]
    score_counts = []
    original_scores_reaching = InvertedIndex.scores_reaching
    top_k = packing._TopKAccumulator(seeds, 5)

    def spy_scores_reaching(*args):
        candidates, candidate_scores = original_scores_reaching(*args)
        score_counts.append(candidate_scores.size)
        return candidates, candidate_scores

    monkeypatch.setattr(InvertedIndex, "scores_reaching", spy_scores_reaching)
    for index, shard_passage_ids in zip(indexes, passage_ids.reshape(-1, 50)):
        top_k.admit(index, shard_passage_ids)
    assert (~np.sort(top_k.places)[:, ::-1].astype(np.uint32)).tolist() == expected
    assert sum(score_counts) < scores.size / 2


def test_computes_few_exact_scores_among_similar_passages(monkeypatch):
    rng = np.random.default_rng(0)
    passage_ids = np.arange(1500)[::-1]
    statistics = CorpusStatistics(rng.uniform(0.1, 6, 2000).astype(np.float32), 80.0, 0)
    passages = (2000 * rng.random((1500, 80)) ** 4).astype(np.uint16)
    passages[:600:7] = passages[0]
    indexes = [
        InvertedIndex(ids, np.full(500, 80), statistics)
        for ids in passages.reshape(3, -1)
    ]
    seeds = [np.unique(ids[:length]) for ids in passages[:30] for length in (3, 80)]
    term_freqs = np.array([np.bincount(ids, minlength=2000) for ids in passages])
    weights = statistics.idf * term_freqs * (K1 + 1) / (term_freqs + K1)
    scores = np.array([weights[:, seed].sum(1) for seed in seeds], np.float32)
    expected = [
        passage_ids[np.lexsort([passage_ids, -row])[:5]].tolist() for row in scores
    ]
    score_counts = []
    original_scores_reaching = InvertedIndex.scores_reaching
    top_k = packing._TopKAccumulator(seeds, 5)

    def spy_scores_reaching(*args):
        candidates, candidate_scores = original_scores_reaching(*args)
        score_counts.append(candidate_scores.size)
        return candidates, candidate_scores

    monkeypatch.setattr(InvertedIndex, "scores_reaching", spy_scores_reaching)
    for index, shard_passage_ids in zip(indexes, passage_ids.reshape(3, -1)):
        top_k.admit(index, shard_passage_ids)
    assert (~np.sort(top_k.places)[:, ::-1].astype(np.uint32)).tolist() == expected
    assert sum(score_counts) < scores.size / 20


@pytest.mark.parametrize("longest", [50, 30_000, 40_000])
def test_rankings_are_correct_with_very_long_passage(longest):
    rng = np.random.default_rng(0)
    lengths = np.array([longest, *range(1, 100)])
    passages = [
        rng.permutation(max(length, 200))[:length].astype(np.uint16)
        for length in lengths
    ]
    statistics = CorpusStatistics(
        rng.uniform(0.1, 6, 40_000).astype(np.float32), 20_000.0, 0
    )
    index = InvertedIndex(np.concatenate(passages), lengths, statistics)
    top_k = packing._TopKAccumulator(passages, 3)
    top_k.admit(index, np.arange(100))
    expected = np.argsort(-index.scores(passages).astype(np.float32), kind="stable")[
        :, :3
    ]
    assert (
        ~np.sort(top_k.places)[:, ::-1].astype(np.uint32)
    ).tolist() == expected.tolist()


def test_pruning_candidate_pool_does_not_change_output(table, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PLACES", 32)
    monkeypatch.setattr(packing, "LEAST_DEPTH", 8)
    rng = random.Random(0)
    words = "cat dog horse sheep goat red blue green pink brown".split()
    docs_df = table(
        DOCS_SCHEMA,
        *((n, " ".join(rng.choices(words, k=rng.randrange(5, 40)))) for n in range(25)),
    )
    expected = sorted(
        pack_by_retrieval(docs_df, queries.tokenizer_path(), 2, window=64).collect()
    )
    monkeypatch.setattr(packing, "_RECENT_PIECES", 0)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    assert (
        sorted(
            pack_by_retrieval(docs_df, queries.tokenizer_path(), 2, window=64).collect()
        )
        == expected
    )


def generate_short_texts(count):
    rng = random.Random(0)
    words = (
        "cat dog horse sheep goat red blue green pink brown one two three four".split()
    )
    return [
        " ".join(rng.choices(rng.sample(words, 4), k=rng.randrange(15, 40)))
        for _ in range(count)
    ]


def test_joins_per_passage_are_bounded_with_many_blocks(table, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PLACES", 16)
    monkeypatch.setattr(packing, "LEAST_DEPTH", 8)
    texts = generate_short_texts(36)
    join_row_counts = track_join_row_counts(monkeypatch)
    segments = pack_by_retrieval(
        table(DOCS_SCHEMA, *enumerate(texts)), queries.tokenizer_path(), 2, window=64
    ).collect()
    assert compute_neighbour_recall(texts, segments) == 1
    assert sum(join_row_counts) < 7 * len(texts)


def test_small_per_task_top_k_and_short_spans_do_not_change_output(table, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PLACES", 12)
    monkeypatch.setattr(packing, "LEAST_DEPTH", 6)
    docs_df = table(DOCS_SCHEMA, *enumerate(generate_short_texts(20)))
    with session_settings(docs_df.sparkSession, {TASKS_SETTING: "2"}):
        expected = sorted(
            pack_by_retrieval(
                docs_df, queries.tokenizer_path(), 2, window=100
            ).collect()
        )
        monkeypatch.setattr(
            packing, "_ample_share", lambda depth, n_tasks: min(2, depth)
        )
        monkeypatch.setattr(packing, "_SPAN_NUMBERS", 3)
        assert (
            sorted(
                pack_by_retrieval(
                    docs_df, queries.tokenizer_path(), 2, window=100
                ).collect()
            )
            == expected
        )


def test_truncated_per_task_rankings_keep_full_recall(table, monkeypatch):
    calls = []
    original_rankings = packing._BM25Retriever.rankings
    texts = generate_short_texts(300)

    def spy_rankings(*args, **kwargs):
        calls.append((*args, *kwargs.values())[-2:])
        return original_rankings(*args, **kwargs)

    monkeypatch.setattr(packing._BM25Retriever, "rankings", spy_rankings)
    docs_df = table(DOCS_SCHEMA, *enumerate(texts))
    with session_settings(docs_df.sparkSession, {TASKS_SETTING: "8"}):
        segments = pack_by_retrieval(
            docs_df, queries.tokenizer_path(), 2, window=10_000
        ).collect()
    [(depth, per_task_k)] = calls
    assert (
        per_task_k < 100
        and depth == 300
        and compute_neighbour_recall(texts, segments) == 1
    )


def test_later_blocks_reduce_per_task_top_k_without_changing_output(table, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PLACES", 64)
    monkeypatch.setattr(packing, "LEAST_DEPTH", 16)
    monkeypatch.setattr(packing, "_LEAST_AIM", 1, raising=False)
    calls = []
    original_rankings = packing._BM25Retriever.rankings

    def spy_rankings(retriever, seeds, pool, consumed, depth, share):
        calls.append((len(seeds), depth, share))
        return original_rankings(retriever, seeds, pool, consumed, depth, share)

    monkeypatch.setattr(packing._BM25Retriever, "rankings", spy_rankings)
    half_window_texts = [
        f"{word} " * 31 for word in "cat dog horse sheep goat red blue".split()
    ]
    texts = [*half_window_texts, *["one two three"] * 16, *half_window_texts]
    docs_df = table(DOCS_SCHEMA, *enumerate(texts))
    with session_settings(docs_df.sparkSession, {TASKS_SETTING: "2"}):
        segments = sorted(
            pack_by_retrieval(docs_df, queries.tokenizer_path(), 2, window=64).collect()
        )
        assert (
            calls == [(4, 16, 16), (4, 16, 4), (1, 16, 16)]
            and compute_neighbour_recall(texts, segments) == 1
        )
        monkeypatch.setattr(packing, "_ample_share", lambda depth, n_tasks: 16)
        assert (
            sorted(
                pack_by_retrieval(
                    docs_df, queries.tokenizer_path(), 2, window=64
                ).collect()
            )
            == segments
        )


def test_driver_memory_per_ranked_passage_is_bounded(table):
    docs_df = table(DOCS_SCHEMA, *((n, f"cat {n}") for n in range(2048)))
    tracemalloc.start()
    try:
        pack_by_retrieval(docs_df, queries.tokenizer_path(), 2, window=8192)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 14 * packing.BLOCK_PLACES


def test_empty_table(table):
    assert (
        pack_by_retrieval(table(DOCS_SCHEMA), queries.tokenizer_path(), 2).collect()
        == []
    )


def test_query_covers_every_token_with_little_padding(spark):
    documents = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(get_sample_dir(), "documents")
    }
    expected = tokenize_documents(documents, queries.tokenizer_path())
    packed_counts = Counter()
    segments = queries.packed_sequences(spark, get_sample_dir()).collect()
    for segment in sorted(segments, key=lambda segment: segment.start):
        ids = np.array(
            expected[segment.doc_id][segment.start : segment.start + segment.length],
            "<u4",
        )
        assert (segment.start, segment.ids_crc32) == (
            packed_counts[segment.doc_id],
            zlib.crc32(ids),
        )
        packed_counts[segment.doc_id] += segment.length
    lengths = get_sequence_lengths(segments)
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(lengths) == 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
