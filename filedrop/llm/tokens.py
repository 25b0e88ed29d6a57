"""Token ids for chunks of texts, as one task computes them."""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path
from threading import Timer
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from filedrop.llm.words import Words, lengths_to_offsets, concat_ranges, sum_runs

# A worker remembers the ids of about 2 ** _SLOT_BITS words, and starts afresh at _POOL_IDS ids.
_SLOT_BITS = 21
_SLOTS_PER_WORD = 4
_POOL_IDS = 1 << 23
_MAX_ENTRY_LENGTH = 255

# An encoder that no task asks for within this time gives its memory back.
_IDLE_SECONDS = 3
_release_timers: list[Timer] = []

_PUNCTUATION = string.punctuation
_MOST_ENDINGS, _LONGEST_ENDING = 1 << 12, 8
_IRREGULAR_MARKER = "\0"
_PROBE_TEXT = "The cat's  12 toys,\tnaïve\r\n\n(Über) 猫 \x0b\x0c- McAdam; QUICK: jumps! Why? Unpredictably the end. "


def read_tokenizer(path: str) -> bytes:
    """A file of the ``tokenizers`` library, packed to travel with a job. Executors need not have it."""
    return zlib.compress(Path(path).read_bytes(), 1)


@contextmanager
def lent_encoder(packed: bytes) -> Iterator[Encoder]:
    """The worker's encoder. It keeps what it has learnt for the next task, but not for unrelated jobs."""
    while _release_timers:
        _release_timers.pop().cancel()
    try:
        yield _get_encoder(packed)
    finally:
        _release_timers.append(
            release := Timer(_IDLE_SECONDS, _get_encoder.cache_clear)
        )
        release.daemon = True
        release.start()


@lru_cache(maxsize=1)
def _get_encoder(packed: bytes) -> Encoder:
    return Encoder(Tokenizer.from_buffer(zlib.decompress(packed)))


class _CharMap(dict):
    """How the tokenizer's model sees each letter in the middle of a word. Letters are tried as they come."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __missing__(self, code_point: int) -> str:
        word = f"a{chr(code_point)}a"
        word = self._normalizer.normalize_str(word) if self._normalizer else word
        pieces = (
            [piece for piece, _ in self._splitter.pre_tokenize_str(word)]
            if self._splitter
            else [word]
        )
        is_regular = len(pieces) == 1 and pieces[0][0] == pieces[0][-1] == "a"
        return self.setdefault(
            code_point, pieces[0][1:-1] if is_regular else _IRREGULAR_MARKER
        )


class _SuffixCache(dict):
    """The ids of each run of marks that may end a word, or None unless it is known to leave the letters' ids alone."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": []})
        self._tokenizer = tokenizer

    def __missing__(self, marks: str) -> list[int] | None:
        if len(self) >= _MOST_ENDINGS or len(marks) > _LONGEST_ENDING:
            return None
        texts = "the", marks, f"the{marks}"
        stem, ending, whole = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        is_apart = whole.ids == stem.ids + ending.ids and whole.word_to_chars(
            0
        ) == stem.word_to_chars(0)
        return self.setdefault(marks, ending.ids if is_apart else None)


class Encoder:
    """Gives the ids of ``tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that drops white space is used word by word, if a probe confirms that this
    changes nothing. Most words have been seen before and are looked up by hash, which is several
    times faster than encoding them. Any other tokenizer gets whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._id_type = np.min_scalar_type(self.vocabulary_size)
        self._spelling = _CharMap(tokenizer)
        self._endings = _SuffixCache(tokenizer)
        added = [
            token.content.rstrip(_PUNCTUATION)
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_words = self._encode_words(_PROBE_TEXT.split())[
            0
        ].tolist() == self._encode(_PROBE_TEXT) and not any(
            token.isalpha() or len(token.split()) != 1 for token in added
        )
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and how many each has. A null text has none."""
        if self._by_words:
            return self._look_up(Words(texts))
        ids = [
            np.array(self._encode(text), self._id_type)
            for text in texts.fill_null("").to_pylist()
        ]
        return np.concatenate(ids), np.fromiter(map(len, ids), np.int64)

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of letters go straight to the model. Normalising and splitting them would take thrice as long."""
        ids = []
        ends = [0]
        tokenize = self._tokenizer.model.tokenize
        spelling, endings = self._spelling, self._endings
        for word in words:
            stem = word.rstrip(_PUNCTUATION)
            spelled = (
                stem.translate(spelling)
                if stem.isalpha() and is_normalized("NFKC", stem)
                else _IRREGULAR_MARKER
            )
            if (
                _IRREGULAR_MARKER in spelled
                or (ending := endings[word[len(stem) :]]) is None
            ):
                ids += self._encode(word)
            else:
                ids += [token.id for token in tokenize(spelled)]
                ids += ending
            ends.append(len(ids))
        return np.array(ids, self._id_type), np.diff(ends)

    def _forget(self) -> None:
        # A slot has a word's hash, and the start of its ids in the pool above one byte for their number.
        self._slots = np.zeros((1 << _SLOT_BITS, 2), np.int64)
        self._pool, self._used = np.zeros(_POOL_IDS, self._id_type), 0

    def _look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        if self._used >= _POOL_IDS:
            self._forget()
        hashes = words.hashes.view(np.int64)
        numbers = (words.hashes >> (64 - _SLOT_BITS)).view(np.int64)
        places, missing = self._find(hashes, numbers)
        starts = places >> 8
        counts = places & _MAX_ENTRY_LENGTH
        _, firsts, which = np.unique(
            hashes[missing], return_index=True, return_inverse=True
        )
        new = missing[firsts]
        new_ids, new_counts = self._encode_words(
            words.strings(new).to_numpy(zero_copy_only=False).tolist()
        )
        starts[missing], counts[missing] = (
            self._append(new_ids) + lengths_to_offsets(new_counts)[which],
            new_counts[which],
        )
        new = new[new_counts <= _MAX_ENTRY_LENGTH]
        self._slots[self._free_slots(numbers[new])] = np.column_stack(
            [hashes[new], starts[new] << 8 | counts[new]]
        )
        return self._pool.take(concat_ranges(starts, counts)), sum_runs(
            counts, words.offsets
        )

    def _find(
        self, hashes: np.ndarray, numbers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """What is remembered of the words that belong in these slots or next to them, and which words are missing."""
        known, places = self._slots.take(numbers, axis=0).T
        missing = np.flatnonzero(known != hashes)
        for beside in range(1, _SLOTS_PER_WORD):
            known, places[missing] = self._slots.take(
                numbers[missing] ^ beside, axis=0
            ).T
            missing = missing[known != hashes[missing]]
        return places, missing

    def _free_slots(self, numbers: np.ndarray) -> np.ndarray:
        """Where new words go. One displaces another only if none of its slots is free."""
        choices = numbers[:, None] ^ np.arange(_SLOTS_PER_WORD)
        return numbers ^ (self._slots[choices, 0] == 0).argmax(1)

    def _append(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return start
