"""Property-based tests for vectorized text operations and shuffle message serialization."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import blocks
from shoptrail.llm.texts import TextBuffer, iter_batch_slices
from tests.llm import corpus

TEXT_FRAGMENTS = [
    "a",
    "Z",
    "[",
    "@",
    "é",
    "🙂",
    "\x00",
    "\x1c",
    "\xa0",
    *" \t\n\v\r",
    "long" * 5,
]
TEXT_COLUMN_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=2
)
hypothesis_settings = settings(
    database=None, deadline=None, derandomize=True, max_examples=150
)


@hypothesis_settings
@given(TEXT_COLUMN_STRATEGY)
def test_tokenization_matches_regex_without_hash_collisions(texts):
    words = TextBuffer.of(pa.array(texts, pa.string())[1:]).lower().words()
    decoded_words = [word.decode() for word in words.to_arrow().to_pylist()]
    expected = [corpus.split_words(text, lower=True) for text in texts[1:]]
    assert [
        decoded_words[start:stop] for start, stop in pairwise(words.bounds)
    ] == expected
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(decoded_words))
        == len(set(zip(hashes, decoded_words)))
    )


@hypothesis_settings
@given(TEXT_COLUMN_STRATEGY, st.integers(1, 8))
def test_byte_windows_do_not_cross_text_boundaries(texts, width):
    padded_texts = [b"\xff" * (width - 1) + (text or "").encode() for text in texts]
    expected = [
        padded[end - width : end]
        for padded in padded_texts
        for end in range(width, len(padded) + 1)
    ]
    windows = TextBuffer.of(pa.array(texts, pa.string())).windows(width).tolist()
    assert [window.to_bytes(width, "little") for window in windows] == expected


@hypothesis_settings
@given(TEXT_COLUMN_STRATEGY, st.integers(1, 1_000))
def test_batch_slices_cover_each_row_exactly_once(texts, batch_size):
    batches = [
        texts[row_slice]
        for row_slice in iter_batch_slices(pa.array(texts, pa.string()), batch_size)
    ]
    assert all(batches) and [text for batch in batches for text in batch] == texts


@hypothesis_settings
@given(st.lists(st.tuples(st.binary(), st.integers(0, 2**64 - 1)), min_size=1))
def test_messages_are_bucketed_by_key_and_round_trip_unchanged(rows):
    keys = pa.array([key for key, _ in rows])
    values = np.array([value for _, value in rows], np.uint64)
    bucket_ids = blocks.assign_buckets(keys, 5)
    messages = list(
        blocks._deserialize_messages(
            blocks._serialize_messages(blocks.scatter(7, 1, bucket_ids, keys, values))
        )
    )
    assert all(
        set(blocks.assign_buckets(message.columns[0], 5)) == {message.bucket}
        for message in messages
    )
    keys, values = blocks.gather(messages)
    expected = [rows[i] for i in np.argsort(bucket_ids, kind="stable")]
    assert list(zip(keys.to_pylist(), values.tolist())) == expected
