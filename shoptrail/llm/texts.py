"""Text batches as flat NumPy arrays, for vectorised byte-level and word-level processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Batches of this size keep the working arrays in the CPU cache.
BATCH_BYTES = 1 << 19
# Added to each row's text size so that empty texts also count towards the batch size.
ROW_OVERHEAD_BYTES = 128
# Sentinel for the start or end of a text. This byte never occurs in valid UTF-8.
EDGE = 0xFF

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

TextArray = pa.Array | pa.ChunkedArray


class TextBuffer(NamedTuple):
    """Contiguous buffer of UTF-8 texts. Text ``n`` is ``data[bounds[n]:bounds[n + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: TextArray) -> TextBuffer:
        """Build a buffer from an Arrow column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def lower(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        return TextBuffer(
            self.data | (self.within("A", "Z").view(np.uint8) << 5), self.bounds
        )

    def terminated(self, byte: int) -> TextBuffer:
        """Return a copy with ``byte`` appended to each text."""
        data = np.insert(self.data, self.bounds[1:], byte)
        return TextBuffer(data, self.bounds + np.arange(len(self.bounds)))

    def within(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes between ``first`` and ``last``, inclusive."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def words(self) -> Spans:
        return self.runs(~self.within("\t", "\r") & (self.data != ord(" ")))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask`` within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def windows(self, width: int) -> np.ndarray:
        """Pack the ``width`` bytes (at most 8) ending at each position into a little-endian integer.

        Positions before the start of a text are padded with ``EDGE``.
        """
        padded = np.concatenate([np.zeros(7, np.uint8), self.data])
        values = _sliding_uint64_view(padded) >> np.uint64(8 * (8 - width))
        starts = self.bounds[:-1]
        sizes = np.diff(self.bounds)
        for prefix_len in range(1, width):
            values[starts[sizes >= prefix_len] + prefix_len - 1] |= _LOW_BYTE_MASKS[
                width - prefix_len
            ]
        return values


class Spans(NamedTuple):
    """Byte ranges of ``data``, such as words. Text ``n`` has spans ``bounds[n]:bounds[n + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def to_arrow(self) -> pa.Array:
        """Return the bytes of each span as an Arrow array. Spans must not overlap."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return (
            TextBuffer(self.data, offsets)
            .to_arrow()
            .take(np.arange(0, len(offsets) - 1, 2))
        )

    def xxh64(self, seed: int) -> np.ndarray:
        slices = map(slice, self.starts.tolist(), self.ends.tolist())
        span_bytes = map(self.data.tobytes().__getitem__, slices)
        digests = map(xxhash.xxh64_intdigest, span_bytes, repeat(seed))
        return np.fromiter(digests, np.uint64, len(self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per span. Several times faster than ``xxh64`` for short spans."""
        blocks = _sliding_uint64_view(
            np.concatenate([self.data, np.zeros(8, np.uint8)])
        )
        sizes = self.ends - self.starts
        first_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        digests = splitmix64(
            first_blocks + sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in (8, 16, 24):
            remaining = sizes[pending] - offset
            next_blocks = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            digests[pending] = splitmix64(digests[pending] ^ next_blocks)
            pending = pending[remaining > 8]
        digests[pending] = self._replace(
            starts=self.starts[pending], ends=self.ends[pending]
        ).xxh64(0)
        return digests


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_group(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its group."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def sum_groups(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the rows of each group. Empty groups sum to 0."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def opens_run(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``keys``."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[opens_run(values)]


def estimate_row_bytes(column: TextArray) -> np.ndarray:
    return (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )


def iter_batch_slices(
    column: TextArray, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about ``batch_bytes``. Texts are never split."""
    starts = sizes_to_offsets(estimate_row_bytes(column))[:-1]
    boundaries = [
        *np.flatnonzero(opens_run(starts // batch_bytes)).tolist(),
        len(column),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column in batches, as an Arrow UDF that returns ``return_type``."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    column = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(apply_in_batches, return_type)(column.cast("string"))


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
