"""Identify the languages of possibly multilingual documents.

Each language is modelled as a distribution over hashed byte 4-grams, estimated from labelled text.
Each document is modelled as a mixture: every word is drawn from one of its languages, with a
likelihood given by the word's 4-grams. Expectation-maximisation (EM) estimates the mixture weights.
Languages are selected greedily, starting with the most likely one and adding another as long as it
improves the log-likelihood by more than a penalty (Lui, Lau and Baldwin, 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.llm.frames import CHUNK_BYTES, map_chunks, with_text_metrics
from filedrop.llm.words import LETTERS, Words, lengths_to_offsets, concat_ranges

UNDETERMINED = "und"

# 2**FEATURE_BITS features per language and at most MAX_LANGUAGES languages cap the model size at 64 MB.
FEATURE_BITS = 16
MAX_LANGUAGES = 256

_NGRAM_BYTES = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Fraction of each language's probability mass spread uniformly over all features, including unseen ones.
_SMOOTHING = 0.01
# Lower bound on a word's likelihood in any language, relative to its most likely language.
_MIN_LIKELIHOOD = 1e-6
_EM_STEPS = 24
_WORD_BATCH_SIZE = 8192

_OUTPUT_SCHEMA = "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"


class LanguageModel(NamedTuple):
    """Alphabetically sorted languages and a (feature, language) matrix of log-probabilities."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model on the 4-gram counts of each ``text`` with a non-null ``lang``. Rows are not deduplicated.

    Languages whose texts contain no letters are omitted. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES``.
    """
    labelled_df = labelled_df.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).where("lang IS NOT NULL")
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    partial_counts = map_chunks(
        labelled_df, _count_features, "lang STRING, feature INT, n BIGINT"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
    lang_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[totals["feature"].to_numpy(), lang_indices.to_numpy()] = totals[
        "n"
    ].to_numpy()
    return LanguageModel(
        languages,
        np.log(
            (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / len(counts)
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 8.0
) -> DataFrame:
    """Add a ``languages`` column listing the languages detected in the full ``text``, by descending share.

    ``lang_pred`` is the top language. ``score`` is its share of the words, multiplied by the probability
    that the best-fitting language is among those selected. An additional language is selected if it
    improves the log-likelihood by more than ``penalty + log(words) / 2``.

    If the text is null or contains no letters, or the model has no languages, the result is ``und``
    with a score of 0 and an empty list. Ties are broken alphabetically. Each row is classified
    independently, using only its text. Existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    chunk_bytes = 2 * CHUNK_BYTES // max(len(model.languages), 4)
    return with_text_metrics(
        docs,
        lambda texts: _predict_languages(texts, broadcast_model.value, penalty),
        _OUTPUT_SCHEMA,
        chunk_bytes=chunk_bytes,
    )


def _extract_features(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the tokenized words and, for each word byte, the hash of the 4-gram starting one byte earlier."""
    texts_with_letters = pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
    words = Words(pc.utf8_lower(texts_with_letters), LETTERS)
    letter_bytes = np.frombuffer(words.data, np.uint8) * words.in_word
    ngrams = np.ndarray(
        len(letter_bytes) - _NGRAM_BYTES + 1, "<u4", letter_bytes, strides=(1,)
    ).copy()
    return words, ngrams[words.in_word[1 : len(ngrams) + 1]] * _HASH_MULTIPLIER >> (
        32 - FEATURE_BITS
    )


def _count_features(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
    counts = defaultdict(int)
    for chunk in chunks:
        for lang in chunk["lang"].unique():
            _, features = _extract_features(
                chunk["text"].filter(pc.equal(chunk["lang"], lang))
            )
            counts[lang.as_py()] += np.bincount(features, minlength=1 << FEATURE_BITS)
    for lang, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        yield [
            pa.repeat(lang, len(feature_ids)),
            feature_ids,
            feature_counts[feature_ids],
        ]


def _predict_languages(texts: pa.Array, model: LanguageModel, penalty: float) -> list:
    words, features = _extract_features(texts)
    shares = np.zeros((len(texts), len(model.languages)))
    scores = np.zeros(len(texts))
    if len(words) and model.languages:
        log_likelihoods = _word_log_likelihoods(words, features, model)
        has_words = words.counts > 0
        shares[has_words], scores[has_words] = _select_mixtures(
            log_likelihoods, words.counts[has_words], penalty
        )
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    is_selected = shares > 0
    labels = pa.array([*model.languages, UNDETERMINED])
    lang_shares = pa.StructArray.from_arrays(
        [labels.take(order[is_selected]), shares[is_selected]], ["lang", "share"]
    )
    top_indices = np.where(scores > 0, order[:, :1].sum(axis=1), len(model.languages))
    return [
        labels.take(top_indices),
        scores,
        pa.ListArray.from_arrays(
            lengths_to_offsets(is_selected.sum(axis=1)), lang_shares
        ),
    ]


def _word_log_likelihoods(
    words: Words, features: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Return a (language, word) matrix of log-likelihoods, relative to each word's most likely language."""
    offsets = lengths_to_offsets(words.ends - words.starts)
    log_likelihoods = np.empty((len(model.languages), len(words)), np.float32)
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        bounds = offsets[start : start + _WORD_BATCH_SIZE + 1]
        ngram_log_probs = model.log_probabilities.take(
            features[bounds[0] : bounds[-1]], axis=0
        )
        # Each byte appears in four 4-grams, so divide the sum to avoid counting it four times.
        log_likelihoods[:, start : start + _WORD_BATCH_SIZE] = (
            np.add.reduceat(ngram_log_probs, bounds[:-1] - bounds[0]).T / _NGRAM_BYTES
        )
    log_likelihoods -= log_likelihoods.max(axis=0)
    return np.maximum(
        log_likelihoods, np.float32(np.log(_MIN_LIKELIHOOD)), out=log_likelihoods
    )


def _sum_per_text(values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Sum the last (word) axis per text and transpose so that the first axis indexes texts."""
    return np.add.reduceat(
        values, lengths_to_offsets(word_counts)[:-1], axis=-1
    ).T.astype(np.float64)


def _select_mixtures(
    log_likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select each text's languages from (language, word) log-likelihoods and return shares and scores."""
    likelihoods = np.exp(log_likelihoods)
    word_offsets = lengths_to_offsets(word_counts)[:-1]
    monolingual_ll = _sum_per_text(log_likelihoods, word_counts)
    shares = np.eye(len(log_likelihoods))[monolingual_ll.argmax(axis=1)]
    best_ll = monolingual_ll.max(axis=1)
    min_gains = penalty + np.log(word_counts) / 2
    active = np.arange(len(word_counts))

    def gather_word_data(text_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            likelihoods.take(
                concat_ranges(word_offsets[text_indices], word_counts[text_indices]),
                axis=1,
            ),
            word_counts[text_indices],
        )

    for mixture_size in range(2, len(log_likelihoods) + 1):
        # The log-likelihood is concave in the shares, so a language can improve it only if its gradient exceeds 1.
        gradients = np.where(
            shares[active] > 0,
            0,
            _em_update_factors(shares[active], *gather_word_data(active))[0],
        )
        can_improve = gradients.max(axis=1) > 1
        if not len(active := active[can_improve]):
            break
        candidate_shares = shares[active] * (1 - 1 / mixture_size)
        word_data = gather_word_data(active)
        candidate_shares[
            np.arange(len(active)), gradients[can_improve].argmax(axis=1)
        ] = (1 / mixture_size)
        for _ in range(_EM_STEPS):
            candidate_shares *= _em_update_factors(candidate_shares, *word_data)[0]
        candidate_ll = _sum_per_text(
            np.log(_em_update_factors(candidate_shares, *word_data)[1]),
            word_counts[active],
        )
        improved = candidate_ll - best_ll[active] > min_gains[active]
        if not len(active := active[improved]):
            break
        shares[active], best_ll[active] = (
            candidate_shares[improved]
            / candidate_shares[improved].sum(axis=1, keepdims=True),
            candidate_ll[improved],
        )

    odds = np.exp(monolingual_ll - monolingual_ll.max(axis=1, keepdims=True))
    return shares, shares.max(axis=1) * np.minimum(
        (odds * (shares > 0)).sum(axis=1) / odds.sum(axis=1), 1
    )


def _em_update_factors(
    shares: np.ndarray, likelihoods: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the multiplicative share updates for one EM step and each word's mixture likelihood."""
    mixture_likelihoods = (
        np.repeat(shares.T.astype(np.float32), word_counts, axis=1) * likelihoods
    ).sum(axis=0)
    return (
        _sum_per_text(likelihoods / mixture_likelihoods, word_counts)
        / word_counts[:, None],
        mixture_likelihoods,
    )
