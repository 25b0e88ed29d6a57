"""Locality-sensitive hashing (LSH) for edit distance, with exact verification of candidates.

The CGK embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence. Each
step emits the current symbol, and a random bit derived from the step and the symbol decides whether
to advance. Walks over two similar sequences diverge at an edit and soon realign, so a small edit
distance becomes a small Hamming distance. Each hash table samples a few steps of its own walk.
"""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Sequence
from functools import cache

import numpy as np

SAMPLED_STEPS = 3

_NUM_TRIALS = 400
_MAX_TABLES = 1024


@cache
def _tables(size: int, n_tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the walk seeds by step and table, each table's sampled steps, and their hash multipliers."""
    rng = np.random.default_rng([size, n_tables])
    # A walk takes two steps per symbol on average, and emits only padding after that.
    step_seeds = rng.integers(2**64, size=(2 * size, n_tables), dtype=np.uint64) | 1
    sampled_steps = rng.random((2 * size, n_tables)).argsort(axis=0)[:SAMPLED_STEPS]
    return (
        step_seeds,
        sampled_steps,
        rng.integers(2**64, size=sampled_steps.shape, dtype=np.uint64) | 1,
    )


def embed(windows: np.ndarray, step_seeds: np.ndarray) -> np.ndarray:
    """Return the CGK walks over rows of 64-bit symbols, indexed by step, table and row, and padded with ones."""
    n_windows, size = windows.shape
    padded = np.ones((n_windows, size + len(step_seeds)), np.uint64)
    padded[:, :size] = windows
    positions = np.tile(
        np.arange(n_windows) * padded.shape[1], (step_seeds.shape[1], 1)
    )
    walks = np.empty((*step_seeds.shape, n_windows), np.uint64)
    for step, seeds in enumerate(step_seeds[:, :, None]):
        walks[step] = symbols = padded.take(positions)
        positions += (symbols * seeds >> 63).view(np.int64)
    return walks


def compute_signatures(windows: np.ndarray, n_tables: int) -> np.ndarray:
    """Return the LSH bucket of each row of symbols in each table."""
    step_seeds, sampled_steps, multipliers = _tables(windows.shape[1], n_tables)
    batch_size = max((1 << 21) // step_seeds.size, 1)
    batches = (
        embed(windows[start : start + batch_size], step_seeds)
        for start in range(0, len(windows), batch_size)
    )
    return np.vstack(
        [
            (walks[sampled_steps, np.arange(n_tables)] * multipliers[:, :, None])
            .sum(axis=0)
            .T
            for walks in batches
        ]
    )


@cache
def tables_for_recall(size: int, edits: int, recall: float) -> int:
    """Return the number of hash tables needed to reach ``recall`` on copies with ``edits`` random edits.

    The published bounds are far too loose to use, so this is estimated by simulation on random sequences.
    """
    rng = random.Random(size)
    originals = [[rng.getrandbits(64) for _ in range(size)] for _ in range(_NUM_TRIALS)]
    copies = np.array(
        [_apply_random_edits(original, edits, rng)[:size] for original in originals],
        np.uint64,
    )
    n_tables = 8
    while n_tables <= _MAX_TABLES:
        collisions = compute_signatures(
            np.array(originals, np.uint64), n_tables
        ) == compute_signatures(copies, n_tables)
        if collisions.any(axis=1).mean() >= recall:
            return n_tables
        n_tables *= 2
    raise ValueError(
        f"{_MAX_TABLES} tables do not reach a recall of {recall} with {edits} edits in {size} words"
    )


def _apply_random_edits(
    symbols: list[int], edits: int, rng: random.Random
) -> list[int]:
    """Return a copy with random insertions, deletions and substitutions, padded with random symbols."""
    edited = list(symbols)
    for _ in range(edits):
        position, (n_removed, n_added) = rng.randrange(len(edited)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        edited[position : position + n_removed] = [rng.getrandbits(64)] * n_added
    return edited + [rng.getrandbits(64) for _ in range(edits)]


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return ``(distance, start, end)`` for the ``text[start:end]`` with the minimum edit distance to ``pattern``.

    Ties are broken by earliest end, then by shortest length.
    """
    distance, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(pattern[::-1], text[:end][::-1])
    return distance, end - length, end


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return ``(distance, end)`` of the best match, using Myers' bit-parallel algorithm (1999).

    Two bit vectors encode the positive and negative vertical deltas in a column of the distance matrix.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
