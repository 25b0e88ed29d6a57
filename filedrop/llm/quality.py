"""Score document quality with weak supervision.

Heuristic labeling rules vote good or bad, or abstain. No labels are needed: expectation-maximization
(EM) estimates each rule's accuracy on good and bad documents from how the rules agree (Dawid and
Skene, 1979). A document's quality is the posterior probability that it is good, so a single noisy rule
cannot reject it. Abstentions do not count as evidence; otherwise a clean corpus would be split into
classes by length or style.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.llm.frames import store, with_text_metrics
from filedrop.llm.repeats import is_duplicate, run_offsets
from filedrop.llm.words import LETTERS, Words, hash_ngrams, mix64, sum_runs

BAD, ABSTAIN, GOOD = -1, 0, 1

# The model is fitted on the counts of distinct vote patterns, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 12

SYMBOLS = b"#*$%&|<>"

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three that the text has more than once",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end like a sentence",
    "n_capitals": "letters A to Z",
    "n_exclamations": "exclamation marks",
    "n_lettered_words": "words with a letter",
    "n_short_words": "words of at most three bytes that begin and end with a letter",
    "n_doubled_words": "words that equal the word before",
}


class Rule(NamedTuple):
    """A labeling rule with two SQL predicates over the ``SIGNALS``. It abstains if neither is true."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"),
    Rule(
        "exclamations",
        "n_exclamations > 0.15 * n_words",
        "n_exclamations < 0.03 * n_words",
    ),
    Rule(
        "letters",
        "n_lettered_words < 0.7 * n_words",
        "n_lettered_words > 0.9 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars < 7 * n_words",
    ),
    Rule(
        "function_words",
        "n_short_words < 0.08 * n_words",
        "n_short_words > 0.2 * n_words",
    ),
    Rule(
        "sentences", "n_closed_lines < 0.3 * n_lines", "n_closed_lines > 0.7 * n_lines"
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.3 * n_words",
    ),
    Rule(
        "doubled_words",
        "n_doubled_words > 0.15 * n_words",
        "n_doubled_words < 0.05 * n_words",
    ),
)

# Prior probabilities of a bad and a good vote (columns) on bad and good documents (rows), and the prior's
# weight as a pseudo-count. The prior breaks the symmetry between classes and regularizes small corpora.
_PRIOR_VOTES = np.array([[0.3, 0.7], [0.002, 0.998]])
_PRIOR_DOCUMENTS = 20
_EM_STEPS = 200


class LabelModel(NamedTuple):
    """Class priors for bad and good documents, and the probabilities of a bad and a good vote by class and rule."""

    class_shares: np.ndarray
    vote_chances: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each rule when it does not abstain."""
        bad, good = self.class_shares[:, None, None] * self.vote_chances
        return bad[:, 0] + good[:, 1]


def score_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``SIGNALS``, rule ``votes`` and ``quality`` score in [0, 1].

    The model is fitted on the votes of all rows; duplicate rows each count, and a null ``doc_id`` is
    passed through. If a text is null or has no words, all signals are 0, every rule abstains and the
    quality is 0. Other columns are ignored.
    """
    votes_df = store(apply_labeling_rules(docs, rules))
    model = fit_label_model(votes_df, len(rules))
    weights = np.log(model.vote_chances[1] / model.vote_chances[0]).tolist()
    log_ratio_terms = [
        f"array({bad!r}D, 0D, {good!r}D)[votes[{rule_idx}] - {BAD}]"
        for rule_idx, (bad, good) in enumerate(weights)
    ]
    log_odds = F.expr(" + ".join(log_ratio_terms)) + float(
        np.log(model.class_shares[1] / model.class_shares[0])
    )
    return votes_df.withColumn(
        "quality",
        F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-log_odds))).otherwise(0.0),
    )


def apply_labeling_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, ``SIGNALS`` and ``votes``, an array of ``BAD``, ``ABSTAIN`` or ``GOOD`` per rule."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    signals_schema = ", ".join(f"{name} BIGINT" for name in SIGNALS)
    signals_df = with_text_metrics(
        docs.selectExpr("doc_id", "string(text) AS text"),
        _compute_signals,
        signals_schema,
    )
    vote_exprs = [
        f"CASE WHEN n_words = 0 THEN {ABSTAIN} WHEN {bad} THEN {BAD} WHEN {good} THEN {GOOD} ELSE {ABSTAIN} END"
        for _, bad, good in rules
    ]
    return signals_df.selectExpr(
        "doc_id", *SIGNALS, f"array({', '.join(vote_exprs)}) AS votes"
    )


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the label model by running EM on vote pattern counts, which are aggregated in a single pass."""
    patterns = (
        votes_df.where("n_words > 0")
        .groupBy("votes")
        .count()
        .orderBy("votes")
        .toArrow()
    )
    votes = patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_rules)
    one_hot_votes = votes[:, :, None] == [BAD, GOOD]
    counts = patterns["count"].to_numpy()
    expected_counts = np.zeros((len(counts), 2))
    for _ in range(_EM_STEPS):
        class_counts = expected_counts.sum(axis=0) + _PRIOR_DOCUMENTS
        vote_counts = (
            np.einsum("pc,prv->crv", expected_counts, one_hot_votes)
            + _PRIOR_DOCUMENTS * _PRIOR_VOTES[:, None]
        )
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        joint_probs = model.class_shares * np.exp(
            np.einsum("prv,crv->pc", one_hot_votes, np.log(model.vote_chances))
        )
        expected_counts = (
            counts[:, None] * joint_probs / joint_probs.sum(axis=1, keepdims=True)
        )
    return model


def _compute_signals(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)
    data = np.frombuffer(words.data, np.uint8)
    word_lengths = words.ends - words.starts
    is_letter = words.flag_bytes(LETTERS)

    def count_bytes(byte_values: Sequence[int]) -> np.ndarray:
        positions = np.flatnonzero(
            words.flag_bytes(bytes(byte in byte_values for byte in range(256)))
        )
        return np.diff(np.searchsorted(positions, words.byte_offsets))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return sum_runs(values, words.offsets)

    # Salt the hashes with the text index so that words from different texts never compare equal.
    hashes = words.hashes ^ mix64(words.owners.astype(np.uint64))
    trigram_starts = words.gram_starts(3)
    in_repeated_trigram = np.zeros(len(words), np.bool_)
    in_repeated_trigram[
        trigram_starts[is_duplicate(hash_ngrams(hashes, trigram_starts, 3))][:, None]
        + np.arange(3)
    ] = True
    signals = _compute_line_signals(words, data) | {
        "n_words": words.counts,
        "word_chars": sum_per_text(word_lengths) - count_bytes(range(0x80, 0xC0)),
        "n_symbols": count_bytes(SYMBOLS),
        "n_repeat_words": sum_per_text(in_repeated_trigram),
        "n_capitals": count_bytes(range(ord("A"), ord("Z") + 1)),
        "n_exclamations": count_bytes(b"!"),
        "n_lettered_words": sum_per_text(
            np.logical_or.reduceat(is_letter, words.starts)
        ),
        "n_short_words": sum_per_text(
            (word_lengths <= 3) & is_letter[words.starts] & is_letter[words.ends - 1]
        ),
        "n_doubled_words": sum_per_text(np.append(False, hashes[1:] == hashes[:-1])),
    }
    return [signals[name] for name in SIGNALS]


def _compute_line_signals(words: Words, data: np.ndarray) -> dict[str, np.ndarray]:
    newlines = np.flatnonzero(data == ord("\n"))
    words_before = np.searchsorted(words.starts, newlines)
    nonblank_lines = np.flatnonzero(np.diff(words_before))
    last_words = words_before[nonblank_lines + 1] - 1
    text_indices = words.owners[last_words]
    line_hashes = words.hash_spans(
        np.maximum(newlines[nonblank_lines] + 1, words.byte_offsets[text_indices]),
        newlines[nonblank_lines + 1],
    )
    line_hashes ^= mix64(text_indices.astype(np.uint64))
    order = np.argsort(line_hashes)
    ends_sentence = np.isin(data[words.ends[last_words] - 1], list(b".!?\"')"))
    n_lines, n_distinct, n_terminated = (
        np.bincount(indices, minlength=len(words.counts))
        for indices in (
            text_indices,
            text_indices[order[run_offsets(line_hashes[order])[:-1]]],
            text_indices[ends_sentence],
        )
    )
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct,
        "n_closed_lines": n_terminated,
    }
