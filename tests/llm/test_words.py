"""Tests that vectorized word tokenization matches a regex-based reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from filedrop.llm.frames import iter_chunk_slices
from filedrop.llm.words import Words, hash_ngrams
from tests.llm.corpora import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aab\x00é猫 \n\x0b\x1c", max_size=60), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_words_and_hashes_match_reference_tokenizer(texts):
    words = Words(pa.array(["not part of the slice", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.strings(np.arange(len(words))).to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_hashes_depend_on_block_and_word_order():
    words = Words(pa.array(["aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb a b a"]))
    assert words.hashes[0] != words.hashes[1]
    assert len(set(hash_ngrams(words.hashes, words.gram_starts(2), 2))) == 4


@given(TEXTS_STRATEGY, st.integers(1, 80))
def test_chunks_cover_every_text_once(texts, chunk_size):
    assert [
        text
        for chunk in iter_chunk_slices(pa.array(texts, pa.string()), chunk_size)
        for text in texts[chunk]
    ] == texts
