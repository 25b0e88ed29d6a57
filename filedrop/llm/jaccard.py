"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

This is a grouped prefix join (Bouros, Ge and Mamoulis, 2012). With shingles ordered by ascending
frequency, two similar sets must share one of their first few: their *prefixes* overlap. Sets with
the same prefix and size behave identically under every filter, so they are collapsed into a *group*.
Pairs of groups are filtered first, then expanded to their members and verified.

Document pairs are never materialized as rows. Sets are compared in *tiles* of bounded size, and a
tile emits at most one edge per set. Groups assigned to the same *hub* set form a *family*. The first
pass compares each family with its hub, which connects a large cluster of near duplicates in linear
time. The second pass compares sets whose prefixes overlap and that are not yet connected, so no edge
between components is missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.llm.components import find_connected_components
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
    lengths_to_offsets,
    concat_ranges,
    sum_runs,
)
from filedrop.operators.skew import skew_join

# Approximate limits on the number of shingles and sets per block. A tile consists of two blocks.
MAX_BLOCK_SHINGLES = 1 << 19
BLOCK_SETS = 1 << 10

# The sampled fraction of the shingle hash range exceeds the prefix's fraction of a set by this margin.
_PROBE_MARGIN = 0.3

# Number of distinct shingles per batch when computing intersection sizes.
_SHINGLE_BATCH_SIZE = 2048


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, or a single shingle of
    all its words if it has fewer. Text is split on ASCII whitespace with A-Z lowercased, and shingles
    are compared by 64-bit hashes. Two documents are connected if the Jaccard similarity of their
    sets is at least ``threshold``.

    A null or blank text has no shingles and matches nothing. Rows are deduplicated on ``doc_id``, keeping
    the text that sorts last, and rows with a null id are dropped. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)

    def compute_clusters() -> DataFrame:
        sets = store(
            _build_shingle_sets(
                deduplicate_documents(texts), shingle_words, min_similarity
            )
        )
        candidates = sets.where("fingerprint IS NOT NULL")
        by_fingerprint = candidates.groupBy("fingerprint")
        distinct_sets = store(
            by_fingerprint.agg(
                F.min("doc_id").alias("set_id"), F.first("shingles").alias("shingles")
            )
        )
        roots = find_connected_components(
            _find_similarity_edges(
                store(_order_shingles_by_frequency(distinct_sets, min_similarity)),
                min_similarity,
            )
        )
        component_lookup = distinct_sets.join(
            roots.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        component_lookup = store(
            component_lookup.selectExpr(
                "fingerprint", "coalesce(root, set_id) AS component_id"
            )
        )
        clustered = skew_join(
            candidates, broadcast_if_small(component_lookup), ["fingerprint"]
        )
        singletons = sets.where("fingerprint IS NULL").selectExpr(
            "doc_id", "n_shingles", "doc_id AS component_id"
        )
        return singletons.unionByName(clustered.select(singletons.columns))

    return materialize_result(docs.sparkSession, compute_clusters)


def _build_shingle_sets(docs: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Compute each document's ``n_shingles``, plus ``shingles`` and ``fingerprint`` if it may have a near duplicate.

    Most documents have enough corpus-unique shingles to fill their prefix, so they cannot match any other.
    Counting the shingles in a sample of the hash range is enough to prove this. Documents for which the
    sample is inconclusive go on to the join.
    """
    sample_fraction = min(float(1 - threshold) + _PROBE_MARGIN, 1)
    n_probes = sample_fraction * total_text_bytes(docs) / BYTES_PER_WORD
    unique_shingles = find_occurrences(
        docs,
        partial(_select_probe_shingles, size=size, share=sample_fraction),
        "unique",
        n_probes,
    )
    unique_counts = store(
        unique_shingles.selectExpr("doc_id", "size(positions) AS n_unique")
    )
    docs_with_counts = docs.join(
        broadcast_if_small(unique_counts), "doc_id", "left"
    ).fillna({"n_unique": 0})
    output_ddl = "n_shingles BIGINT, fingerprint BINARY, shingles ARRAY<BIGINT>"
    compute_columns = partial(_compute_set_columns, size=size, threshold=threshold)
    sets = with_text_metrics(
        docs_with_counts, compute_columns, output_ddl, ["text", "n_unique"]
    )
    return sets.drop("text", "n_unique")


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array, with per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    counts = np.maximum(words.gram_counts(size), words.counts > 0)
    # Zero-pad every text so that a short text still produces one full shingle.
    text_starts = words.offsets[:-1] + size * np.arange(len(counts))
    padded = np.zeros(len(words) + size * len(counts), np.uint64)
    padded[concat_ranges(text_starts, words.counts)] = words.hashes
    hashes = hash_ngrams(padded, concat_ranges(text_starts, counts), size)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes), np.bool_)
    is_new[1:] = hashes[1:] != hashes[:-1]
    is_new[offsets[:-1][counts > 0]] = True
    return hashes[is_new], lengths_to_offsets(sum_runs(is_new, offsets))


def _select_probe_shingles(
    chunk: pa.RecordBatch, size: int, share: float
) -> Occurrences:
    hashes, offsets = _hash_shingles(chunk["text"], size)
    is_sampled = hashes >> 32 < share * 2**32
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sum_runs(is_sampled, offsets))
    return Occurrences(
        hashes[is_sampled],
        hashes[is_sampled],
        doc_ids,
        np.zeros(len(doc_ids), np.int32),
    )


def _compute_set_columns(
    texts: pa.Array, n_unique: pa.Array, size: int, threshold: Fraction
) -> list:
    hashes, offsets = _hash_shingles(texts, size)
    sizes = np.diff(offsets)
    candidate_mask = (sizes > 0) & (
        (sizes - n_unique.to_numpy()) * threshold.denominator
        >= sizes * threshold.numerator
    )
    fingerprints = [
        xxhash.xxh3_128_digest(hashes[start:end]) if is_candidate else None
        for is_candidate, (start, end) in zip(
            candidate_mask, pairwise(offsets.tolist())
        )
    ]
    shingles = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes * candidate_mask),
        hashes[np.repeat(candidate_mask, sizes)].view(np.int64),
    )
    return [sizes, fingerprints, shingles]


def _order_shingles_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's ``shared`` shingles by ascending frequency, with its ``prefix``, ``size`` and ``group``.

    A shingle unique to one set would sort first and match nothing, so it is dropped and only shortens the prefix.
    """
    shingles = sets.selectExpr(
        "set_id", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    frequencies = shingles.groupBy("shingle").count().where("count > 1")
    min_overlap_sql = f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    return (
        skew_join(shingles, frequencies, ["shingle"])
        .groupBy("set_id", "size")
        .agg(
            F.expr("sort_array(collect_list(struct(count, shingle))).shingle shared"),
            F.expr("min(count) rarest"),
        )
        .selectExpr(
            "*",
            f"slice(shared, 1, int(greatest(size(shared) - {min_overlap_sql} + 1, 0))) AS prefix",
        )
        .where("size(prefix) > 0")
        .selectExpr("*", "xxhash64(size, prefix) AS group", "size(shared) AS n_shared")
    )


def _find_similarity_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return verified edges ``(node, other)`` that give the same connected components as all similar pairs would."""
    members = _assign_blocks(_assign_families(sets), ["family"])
    hubs = members.selectExpr("block AS tile", "family AS set_id")
    first_pass_edges = store(
        _verify_tiles(
            members.selectExpr("block AS tile", "set_id").union(hubs), sets, threshold
        )
    )
    roots = find_connected_components(first_pass_edges)
    labels = broadcast_if_small(roots)
    labelled = skew_join(members, labels.toDF("set_id", "root"), ["set_id"], "left")
    labelled = skew_join(
        labelled, labels.toDF("family", "hub_root"), ["family"], "left"
    ).selectExpr(
        "set_id",
        "family",
        "weight",
        "block AS first_block",
        "coalesce(root, set_id) AS label",
        "coalesce(root, set_id) = coalesce(hub_root, family) AS at_hub",
    )
    second_pass_edges = _verify_tiles(
        _build_candidate_tiles(labelled.join(sets.drop("shared"), "set_id"), threshold),
        sets,
        threshold,
    )
    return roots.toDF("node", "other").union(second_pass_edges)


def _assign_families(sets: DataFrame) -> DataFrame:
    """Assign each set a ``family``: among sets with an overlapping prefix, the id of the one with the fewest rare shingles."""
    groups = sets.groupBy("group").agg(
        F.first("prefix").alias("prefix"),
        F.expr("min(struct(1 - n_shared / size, -rarest, set_id)) AS hub"),
    )
    postings = store(groups.selectExpr("group", "hub", "explode(prefix) AS shingle"))
    hubs = postings.groupBy("shingle").agg(F.min("hub").alias("hub"))
    group_families = (
        skew_join(postings.drop("hub"), hubs, ["shingle"])
        .groupBy("group")
        .agg(F.expr("min(hub).set_id AS family"))
    )
    weight_sql = (
        f"least(greatest(size / {MAX_BLOCK_SHINGLES}, 1 / {BLOCK_SETS}), 0.5) AS weight"
    )
    return skew_join(
        sets.selectExpr("set_id", "group", weight_sql), group_families, ["group"]
    )


def _assign_blocks(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``block`` id by hashing ``keys``, salting any key whose total weight exceeds one block."""
    members = store(members)
    oversized_keys = store(
        members.groupBy(*keys)
        .agg(F.ceil(F.sum("weight")).alias("n_blocks"))
        .where("n_blocks > 1")
    )
    block_id = F.xxhash64(
        *keys, F.expr("pmod(xxhash64(set_id), coalesce(n_blocks, 1))")
    )
    return (
        skew_join(members, broadcast_if_small(oversized_keys), keys, "left")
        .withColumn("block", block_id)
        .drop("n_blocks")
    )


def _overlap_bound_sql(max_overlap: str, total_size: str, threshold: Fraction) -> str:
    """Return a SQL predicate for whether ``max_overlap`` meets the threshold for two sets whose sizes sum to ``total_size``."""
    return f"{max_overlap} * {threshold.numerator + threshold.denominator} >= ({total_size}) * {threshold.numerator}"


def _build_candidate_tiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(tile, set_id)`` rows that co-locate all sets that may be similar and are not yet connected.

    A set is indexed under each prefix shingle with enough shingles remaining (``room``) to reach the
    threshold. A posting list is skipped if all its sets are already compared or connected. Any other
    short list becomes one tile, and identical lists share a tile.
    """
    postings = sets.selectExpr(
        "* EXCEPT (prefix)", "posexplode(prefix) AS (place, shingle)"
    )
    postings = store(
        postings.selectExpr(
            "* EXCEPT (n_shared, place)", "bigint(n_shared - place) AS room"
        )
    )
    min_sizes = postings.groupBy("shingle").agg(F.min("size").alias("smallest"))
    postings = store(
        skew_join(postings, min_sizes, ["shingle"]).where(
            _overlap_bound_sql("room", "size + smallest", threshold)
        )
    )
    posting_lists = postings.groupBy("shingle").agg(
        F.expr(
            "min(label) < max(label) AND min(first_block) < max(first_block) AS is_open"
        ),
        F.expr("if(sum(weight) <= 2, bit_xor(xxhash64(set_id)), NULL) AS tile"),
    )
    open_postings = store(
        skew_join(postings, posting_lists.where("is_open"), ["shingle"])
    )
    tiles = open_postings.where("tile IS NOT NULL").select("tile", "set_id")
    oversized_postings = open_postings.where("tile IS NULL")
    return (
        tiles
        if oversized_postings.count() == 0
        else tiles.union(
            _build_block_pair_tiles(oversized_postings.drop("tile"), threshold)
        )
    )


def _build_block_pair_tiles(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Tile long posting lists by block pair, skipping postings that are already compared, connected or cannot overlap enough."""
    # Sets not connected to their hub get separate blocks, so the remaining blocks need not be compared again.
    blocks = _assign_blocks(
        postings.select("set_id", "family", "at_hub", "weight").distinct(),
        ["family", "at_hub"],
    )
    postings = store(postings.join(blocks.select("set_id", "block"), "set_id"))
    block_stats = store(postings.groupBy("shingle", "block").agg(F.expr("""struct(
                count(*) AS n_sets, min(size) AS size, max(room) AS room,
                if(min(label) = max(label), min(label), NULL) AS label,
                if(min(first_block) = max(first_block), min(first_block), NULL) AS first_block
            ) AS side""")))
    # In any block pair that needs comparing, at least one block is not entirely in the shingle's dominant component.
    dominant_labels = block_stats.groupBy("shingle").agg(
        F.expr("max(side).label AS leader")
    )
    non_dominant_blocks = skew_join(block_stats, dominant_labels, ["shingle"]).where(
        "(side.label = leader) IS NOT TRUE"
    )
    block_pairs = (
        skew_join(
            non_dominant_blocks,
            block_stats.toDF("shingle", "other_block", "other"),
            ["shingle"],
        )
        .where(
            "(side.label = other.label OR side.first_block = other.first_block) IS NOT TRUE"
        )
        .where(
            _overlap_bound_sql(
                "least(side.room, other.room)", "side.size + other.size", threshold
            )
        )
    )
    tiles = block_pairs.selectExpr(
        "shingle",
        "xxhash64(least(block, other_block), greatest(block, other_block)) AS tile",
        "explode(array_distinct(array(block, other_block))) AS block",
    )
    return skew_join(
        postings, broadcast_if_small(store(tiles)), ["shingle", "block"]
    ).select("tile", "set_id")


def _verify_tiles(
    tile_assignments: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id").combine_chunks().to_batches()[0]
        set_ids = tile["set_id"].to_numpy()
        roots = _component_roots(_find_similar_pairs(tile, threshold))
        is_non_root = roots != np.arange(len(set_ids))
        return pa.table(
            {"node": set_ids[is_non_root], "other": set_ids[roots[is_non_root]]}
        )

    tiles = sets.join(broadcast_if_small(store(tile_assignments.distinct())), "set_id")
    return tiles.groupBy("tile").applyInArrow(
        find_tile_edges, "node BIGINT, other BIGINT"
    )


def _find_similar_pairs(tile: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    """Return the adjacency matrix of similar sets in a tile by filtering group pairs, then verifying their members."""
    _, first_indices, groups = np.unique(
        tile["group"].to_numpy(), return_index=True, return_inverse=True
    )
    sizes = tile["size"].to_numpy()[first_indices]
    shared_counts = tile["n_shared"].to_numpy()[first_indices]
    divisor = threshold.numerator + threshold.denominator
    min_overlaps = (
        (np.add.outer(sizes, sizes) * threshold.numerator + divisor - 1) // divisor
    ).astype(np.int32)
    candidate_pairs = (
        np.minimum.outer(shared_counts, shared_counts) >= min_overlaps
    ) & (_intersection_sizes(tile["prefix"].take(first_indices)) > 0)
    similar = candidate_pairs[np.ix_(groups, groups)]
    np.fill_diagonal(similar, False)
    if len(members := np.flatnonzero(similar.any(axis=1))):
        verified = (
            _intersection_sizes(tile["shared"].take(members))
            >= min_overlaps[np.ix_(groups[members], groups[members])]
        )
        similar[np.ix_(members, members)] &= verified
    return similar


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return pairwise intersection sizes by multiplying the incidence matrix by its transpose in column batches."""
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    rows = pc.list_parent_indices(sets).to_numpy()[order]
    columns = lengths_to_offsets(np.diff(shingles[order]) != 0)
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    for batch_start in range(0, columns[-1] + 1, _SHINGLE_BATCH_SIZE):
        start, end = np.searchsorted(
            columns, [batch_start, batch_start + _SHINGLE_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(sets), columns[end - 1] - batch_start + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - batch_start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, by BFS over a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
