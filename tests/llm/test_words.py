"""Tests for vectorized word splitting and hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.words import slice_bounds, split_words
from tests.llm.corpora import words_of

TEXTS = st.lists(
    st.none()
    | st.text("aAZ[@é😀\x00\x1f\x08\x0e \t\n\x0b\x0c\r", max_size=60)
    | st.text("ab", max_size=70)
)


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_split_words_matches_regex_and_only_equal_words_share_a_hash(texts, lower):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower)
    expected = [words_of(text, lower) for text in texts]
    strings = words.strings(np.arange(len(words)))
    assert words.counts.tolist() == list(map(len, expected))
    assert strings == [word for text_words in expected for word in text_words]
    hashes = words.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@settings(deadline=None)
@given(TEXTS)
def test_slices_cover_every_row_once(texts):
    bounds = slice_bounds(pa.array(texts, pa.string()), limit=100)
    assert [row for start, end in bounds for row in range(start, end)] == list(
        range(len(texts))
    )
