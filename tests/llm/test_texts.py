"""Test vectorized word tokenization against a per-text reference implementation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hopgauge.llm.arrays import iter_weighted_slices
from hopgauge.llm.texts import TextBlock, Words, iter_block_slices
from tests.llm.building import plain_words

TEXTS = st.lists(
    st.none() | st.text("aAbZ9 \n.\0éÜ語😀", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_words_hashes_and_spans_match_reference(texts):
    block = TextBlock.of(pa.array(["skipped", *texts])[1:])
    words = Words.of(block)
    expected = [word for text in texts for word in plain_words(text)]
    assert words.strings().to_pylist() == expected
    assert np.diff(words.bounds).tolist() == [len(plain_words(text)) for text in texts]

    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))

    source_texts = [text for text in texts for _ in plain_words(text)]
    spans = words.character_spans(
        block, np.arange(len(words)), np.ones(len(words), int)
    )
    assert [
        text[start:end].encode().lower()
        for text, start, end in zip(source_texts, *spans)
    ] == expected


def test_long_word_hash_depends_on_every_byte_and_its_position():
    texts = ["x" * pos + "y" + "x" * (200 - pos) for pos in range(200)]
    assert len(set(Words.of(TextBlock.of(texts)).hashes().tolist())) == len(texts)


def test_character_ngrams_mark_word_boundaries():
    ngrams, bounds = Words.of(TextBlock.of(["Ab", "c"])).character_grams(
        np.arange(2), (3, 4)
    )
    decoded_ngrams = [
        int(ngram).to_bytes(8, "little").rstrip(b"\0") for ngram in ngrams
    ]
    assert (decoded_ngrams, bounds.tolist()) == (
        [b" ab", b" ab ", b"ab ", b" c "],
        [0, 3, 4],
    )


def test_blocks_are_size_limited_but_never_split_a_text():
    assert list(iter_weighted_slices(np.array([2, 2, 9, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]
    assert len(list(iter_block_slices(pa.nulls(1000, pa.binary()), 6400))) == 10
