"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last few bytes determines chunk boundaries, so an edit only affects nearby
boundaries. Each chunk contributes one character to a signature, and similar texts have signatures
with a small edit distance.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.llm.texts import TextBuffer, map_texts, splitmix64

ROLLING_WINDOW_BYTES = 7
MAX_CHUNKS = 64
# Without a common substring of this length, any similarity between signatures is coincidental.
MIN_COMMON_SUBSTRING_LENGTH = 4

_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)
_NUM_BLOCK_SIZE_LEVELS = 34
_COMMON_SUBSTRING_PATTERN = (
    rf"^[^:]*?([^:]{{{MIN_COMMON_SUBSTRING_LENGTH}}})[^:]*+:.*\1"
)


def piecewise_hash(text: Column | str) -> Column:
    """Fingerprint a whole text as ``block size:signature:signature at twice the block size``.

    The block size is the expected chunk length in bytes: the smallest power of two that splits the
    text into at most ``MAX_CHUNKS`` chunks, regardless of its length. Identical texts have
    identical fingerprints, and a null or empty text hashes to ``1::``.
    """
    return map_texts(text, _compute_fingerprints, "string")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints: 1 if equal, 0 if unrelated, null if either is null.

    The score is one minus the edit distance divided by the longer signature's length, maximized
    over the shared block sizes. It is 0 if the block sizes differ by more than a factor of two.
    """
    left_parts, right_parts = (
        F.split(fingerprint, ":") for fingerprint in (left, right)
    )
    size_ratio = left_parts[0].cast("long") / right_parts[0].cast("long")
    return (
        F.when(left_parts == right_parts, 1.0)
        .when(
            size_ratio == 1,
            F.greatest(
                _signature_similarity(left_parts[1], right_parts[1]),
                _signature_similarity(left_parts[2], right_parts[2]),
            ),
        )
        .when(size_ratio == 2, _signature_similarity(left_parts[1], right_parts[2]))
        .when(size_ratio == 0.5, _signature_similarity(left_parts[2], right_parts[1]))
        .when(size_ratio.isNotNull(), 0.0)
    )


def _signature_similarity(left: Column, right: Column) -> Column:
    has_common_substring = F.concat_ws(":", left, right).rlike(
        _COMMON_SUBSTRING_PATTERN
    )
    max_length = F.greatest(F.length(left), F.length(right))
    return F.when(
        has_common_substring, 1 - F.levenshtein(left, right) / max_length
    ).otherwise(0.0)


def _compute_fingerprints(column: pa.Array) -> pa.Array:
    texts = TextBuffer.of(column)
    sizes = np.diff(texts.bounds)
    num_texts = len(column)
    rolling_hashes = splitmix64(texts.windows(ROLLING_WINDOW_BYTES) + np.uint64(1))
    # A byte whose hash has n trailing zero bits ends a chunk at every block size up to 2 ** n.
    low_bits = rolling_hashes.astype(np.uint32)
    boundary_levels = np.bitwise_count(~low_bits & (low_bits - np.uint32(1)))
    boundary_levels[texts.bounds[1:][sizes > 0] - 1] = _NUM_BLOCK_SIZE_LEVELS - 1

    bin_idx = (
        np.repeat(np.arange(num_texts) * _NUM_BLOCK_SIZE_LEVELS, sizes)
        + boundary_levels
    )
    histogram = np.bincount(
        bin_idx, minlength=num_texts * _NUM_BLOCK_SIZE_LEVELS
    ).reshape(num_texts, _NUM_BLOCK_SIZE_LEVELS)
    text_levels = (
        (np.cumsum(histogram[:, ::-1], axis=1) > MAX_CHUNKS)
        .sum(axis=1)
        .astype(np.uint8)
    )

    prefix_sums = np.cumsum(rolling_hashes)
    signatures = [
        _compute_signatures(texts, prefix_sums, boundary_levels, text_levels + offset)
        for offset in (0, 1)
    ]
    block_size = pa.array(1 << text_levels.astype(np.int64)).cast(pa.string())
    return pc.binary_join_element_wise(block_size, *signatures, ":")


def _compute_signatures(
    texts: TextBuffer,
    prefix_sums: np.ndarray,
    boundary_levels: np.ndarray,
    text_levels: np.ndarray,
) -> pa.Array:
    """Build signatures with one base64 character per chunk, from the sum of its rolling hashes."""
    byte_levels = np.repeat(text_levels, np.diff(texts.bounds))
    chunk_ends = np.flatnonzero(boundary_levels >= byte_levels)
    chunk_hashes = splitmix64(
        np.diff(prefix_sums[chunk_ends], prepend=np.uint64(0)) + byte_levels[chunk_ends]
    )
    chars = np.frombuffer(_BASE64_ALPHABET.encode(), np.uint8)[
        chunk_hashes >> np.uint64(58)
    ]
    return (
        TextBuffer(chars, np.searchsorted(chunk_ends, texts.bounds))
        .to_arrow()
        .cast(pa.string())
    )
