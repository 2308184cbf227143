"""Substring deduplication using fixed-block anchors.

Each document is split into anchors: non-overlapping shingles of half a window. Every window
contains a complete anchor, so any duplicate of a window also contains one of its anchors.

1. The anchors are indexed, and the index is probed with the shingle that starts at each word.
2. Each hit is extended left and right into every candidate window that could have it as its anchor.
3. Equal windows are shuffled to the same bucket, where all but the earliest are marked as
   duplicates. This avoids pairwise comparisons for anchors that many documents share.
4. Overlapping duplicates are merged into maximal spans, which are removed.

Text without a hit never reaches the second step. Candidate windows are compared by a 96-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.llm import blocks
from shoptrail.llm.blocks import BODY_TOPIC, ShuffleMessage, MaterializedBlocks
from shoptrail.llm.rows import unpack_rows, pack_rows_with_text
from shoptrail.llm.texts import (
    TextBuffer,
    sizes_to_offsets,
    opens_run,
    positions_in_group,
    splitmix64,
    iter_batch_slices,
    sorted_distinct,
    sum_groups,
)

BLOCK_BYTES = 8 << 20

_RESULT_SCHEMA = (
    "text STRING, n_words BIGINT, n_removed BIGINT, "
    "removed ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"
)
_ANCHORS, _PROBES, _HITS, _EXTENSIONS, _FOLLOWERS, _REPEATS = range(1, 7)
# The index keeps 48 bits of each hash. A false positive only adds candidates that match nothing.
_INDEX_HASH_MASK = np.uint64(0xFFFF_FFFF_FFFF_0000)
_MAX_DOC_ID = np.iinfo(np.int64).max
_KNOWN_DUPLICATE = -1


def remove_duplicate_spans(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs earlier.

    Occurrences are ordered by ``doc_id`` (nulls last) and then by starting word, so duplicate rows
    get identical results. Each word is removed with its trailing whitespace; all other text is
    unchanged, and null text stays null. Adds ``n_words``, ``n_removed`` and the ``removed`` spans,
    as zero-based word offsets with an exclusive ``stop``. Every row is returned, and empty input
    gives empty output.
    """
    return unpack_rows(
        _cut(docs, window, block_bytes), "text", "n_words", "n_removed", "removed"
    )


def deduplicate_substrings(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Rewrite ``text`` as ``remove_duplicate_spans`` does, dropping rows that lose all their words."""
    deduplicated_df = _cut(docs, window, block_bytes)
    return unpack_rows(
        deduplicated_df.where("n_removed = 0 OR n_removed < n_words"), "text"
    )


def _cut(docs: DataFrame, window: int, block_bytes: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window holds at least one word")
    packed_df = pack_rows_with_text(
        docs, doc_id=F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    )
    buckets = blocks.get_bucket_count(docs)
    doc_blocks = MaterializedBlocks(
        packed_df,
        lambda block, rows: [blocks.make_body_message(block, rows)],
        block_bytes,
    )
    lookups = blocks.map_messages(
        doc_blocks.parcels(BODY_TOPIC),
        partial(_emit_anchors_and_probes, window, buckets),
    )
    hits = blocks.map_buckets(lookups, _probe_index)
    candidates = doc_blocks.join(hits, partial(_extend_hits, window, buckets))
    duplicates = blocks.map_buckets(candidates, _find_duplicate_windows)
    schema = StructType([packed_df.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    return doc_blocks.join(
        duplicates, partial(_remove_spans_from_block, window), schema
    )


class _Shingles(NamedTuple):
    """The anchor-length shingles that start at each word in a batch of documents."""

    hashes: np.ndarray
    doc_id: np.ndarray
    word: np.ndarray
    words_left: np.ndarray


def _anchor_length(window: int) -> int:
    return (window + 1) // 2


def _iter_shingles(rows: pa.Table, anchor_length: int) -> Iterator[_Shingles]:
    doc_ids = rows["doc_id"].to_numpy()
    for batch_slice in iter_batch_slices(rows["text"]):
        words = TextBuffer.of(rows["text"][batch_slice]).words()
        num_words = len(words.starts)
        word_counts = np.diff(words.bounds)
        word_idx = positions_in_group(words.bounds)
        word_hashes = np.concatenate(
            [words.hashes(), np.zeros(anchor_length, np.uint64)]
        )
        rolling_hashes = np.zeros(num_words, np.uint64)
        for offset in range(anchor_length):
            rolling_hashes *= np.uint64(0xD1342543DE82EF95)
            rolling_hashes += word_hashes[offset : offset + num_words]
        words_left = np.repeat(word_counts, word_counts) - word_idx
        yield _Shingles(
            splitmix64(rolling_hashes),
            np.repeat(doc_ids[batch_slice], word_counts),
            word_idx,
            words_left,
        )


def _emit_anchors_and_probes(
    window: int, buckets: int, body: ShuffleMessage
) -> Iterator[ShuffleMessage]:
    anchor_length = _anchor_length(window)
    anchors = []
    probes = []
    for shingles in _iter_shingles(
        blocks.read_body_rows(body.columns[0]), anchor_length
    ):
        keys = shingles.hashes & _INDEX_HASH_MASK
        is_complete = shingles.words_left >= anchor_length
        is_aligned = shingles.word % anchor_length == 0
        anchors.append(keys[is_complete & is_aligned])
        probes.append(keys[is_complete & ~is_aligned])
    anchors = np.sort(np.concatenate(anchors))
    # Anchors must match other anchors but not themselves. Duplicates within this block are sent as
    # probes; duplicates across blocks are detected in the index.
    probes = np.concatenate([*probes, anchors[~opens_run(anchors)]])
    for topic, keys in ((_ANCHORS, anchors), (_PROBES, probes)):
        keys = sorted_distinct(keys)
        yield from blocks.scatter(
            body.block, topic, blocks.assign_buckets_by_hash(keys, buckets), keys
        )


def _probe_index(parcels: Iterator[ShuffleMessage]) -> Iterator[ShuffleMessage]:
    """Hash join a bucket's probes against its anchors, and send each hit to the blocks on both sides."""
    anchor_messages = []
    index = pd.Index([], np.uint64)
    is_hit = np.zeros(0, bool)
    for topic, topic_messages in groupby(parcels, attrgetter("topic")):
        if topic == _ANCHORS:
            anchor_messages = list(topic_messages)
            keys, counts = np.unique(
                blocks.gather(anchor_messages)[0], return_counts=True
            )
            index, is_hit = pd.Index(keys), counts > 1
            continue
        for probe_message in topic_messages:
            match_idx = index.get_indexer(probe_message.columns[0])
            is_hit[match_idx[match_idx >= 0]] = True
            yield from _reply(
                probe_message, _HITS, probe_message.columns[0][match_idx >= 0]
            )
    for message in anchor_messages:
        (keys,) = message.columns
        yield from _reply(message, _HITS, keys[is_hit[index.get_indexer(keys)]])


def _extend_hits(
    window: int, buckets: int, block: int, parcels: dict
) -> Iterator[ShuffleMessage]:
    """Emit the first occurrence of each candidate window in a block, and list the rest as followers."""
    if _HITS not in parcels:
        return
    rows = blocks.read_body_rows(parcels[BODY_TOPIC][0])
    hits = sorted_distinct(parcels[_HITS][0])
    candidates = [
        np.concatenate(parts)
        for parts in zip(*_iter_candidate_windows(rows, pd.Index(hits), window))
    ]
    order = np.lexsort(candidates[3::-1])
    key, checksum, doc_id, word_idx, position = (column[order] for column in candidates)

    is_first = opens_run(key, checksum)
    distinct_cols = [
        column[is_first] for column in (key, checksum, doc_id, word_idx, position)
    ]
    yield from blocks.scatter(
        block,
        _EXTENSIONS,
        blocks.assign_buckets_by_hash(distinct_cols[0], buckets),
        *distinct_cols,
    )

    # A follower is a known duplicate unless it ties with the first occurrence on document id and
    # word offset. In that case it is a duplicate only if the first occurrence is.
    first_idx = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    is_tied = (doc_id == doc_id[first_idx]) & (word_idx == word_idx[first_idx])
    tied_position = np.where(is_tied, position[first_idx], _KNOWN_DUPLICATE)
    followers = np.flatnonzero(~is_first)[np.argsort(position[~is_first])]
    passthrough_bucket = blocks.assign_buckets(
        np.array([block], np.uint64), buckets
    ).item()
    yield ShuffleMessage(
        block,
        passthrough_bucket,
        (position[followers], tied_position[followers]),
        _FOLLOWERS,
    )


def _iter_candidate_windows(
    rows: pa.Table, hits: pd.Index, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the key, checksum, document id, word offset and block position of windows around hits."""
    anchor_length = _anchor_length(window)
    batch_offset = 0
    for shingles in _iter_shingles(rows, anchor_length):
        is_hit = hits.get_indexer(shingles.hashes & _INDEX_HASH_MASK) >= 0
        covers_hit = _dilate_mask(is_hit[::-1], anchor_length)[::-1]
        starts = np.flatnonzero(covers_hit & (shingles.words_left >= window))
        prefix_hash = shingles.hashes[starts]
        suffix_hash = shingles.hashes[starts + window - anchor_length]
        word_idx = shingles.word[starts].astype(np.int32)
        position = (starts + batch_offset).astype(np.int32)
        key = splitmix64(prefix_hash) + suffix_hash
        checksum = prefix_hash.astype(np.uint32)
        yield key, checksum, shingles.doc_id[starts], word_idx, position
        batch_offset += len(is_hit)


def _find_duplicate_windows(
    parcels: Iterator[ShuffleMessage],
) -> Iterator[ShuffleMessage]:
    """Send each block the positions of its candidate windows that occur earlier in another block."""
    candidate_messages = []
    for message in parcels:
        if message.topic == _EXTENSIONS:
            candidate_messages.append(message)
        else:
            yield message
    if not candidate_messages:
        return
    key, checksum, doc_id, word_idx, _ = blocks.gather(candidate_messages)
    order = np.lexsort([word_idx, doc_id, checksum, key])
    is_first = opens_run(key[order], checksum[order])
    first_idx = np.empty_like(order)
    first_idx[order] = order[is_first][np.cumsum(is_first) - 1]
    is_duplicate = (doc_id != doc_id[first_idx]) | (word_idx != word_idx[first_idx])
    split_points = np.cumsum(
        [len(message.columns[0]) for message in candidate_messages]
    )
    for message, duplicate_mask in zip(
        candidate_messages, np.split(is_duplicate, split_points)
    ):
        yield from _reply(
            message, _REPEATS, np.sort(message.columns[-1][duplicate_mask])
        )


def _remove_spans_from_block(
    window: int, block: int, parcels: dict
) -> Iterator[pa.Table]:
    empty = np.zeros(0, np.int32)
    (duplicates,) = parcels.get(_REPEATS, [empty])
    followers, tied_position = parcels.get(_FOLLOWERS, [empty, empty])
    followers = followers[
        (tied_position == _KNOWN_DUPLICATE) | np.isin(tied_position, duplicates)
    ]
    starts = np.sort(np.concatenate([duplicates, followers]))
    batch_offset = 0
    rows = blocks.read_body_rows(parcels[BODY_TOPIC][0])
    for batch_slice in iter_batch_slices(rows["text"]):
        result = _remove_spans_from_rows(
            rows[batch_slice],
            starts[np.searchsorted(starts, batch_offset) :] - batch_offset,
            window,
        )
        batch_offset += int(result["n_words"].to_numpy().sum())
        yield result


def _remove_spans_from_rows(
    rows: pa.Table, starts: np.ndarray, window: int
) -> pa.Table:
    texts = TextBuffer.of(rows["text"])
    words = texts.words()
    is_duplicate_start = np.zeros(len(words.starts), bool)
    is_duplicate_start[starts[starts < len(is_duplicate_start)]] = True
    is_removed = _dilate_mask(is_duplicate_start, window)
    spans = TextBuffer(is_removed, words.bounds).runs(is_removed)

    spans_per_text = np.diff(spans.bounds)
    first_word, text_end = (
        np.repeat(b, spans_per_text) for b in (words.bounds[:-1], texts.bounds[1:])
    )
    byte_starts = words.starts[spans.starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[spans.ends], text_end
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    retained = TextBuffer(
        texts.data[keep_mask],
        texts.bounds - sizes_to_offsets(byte_ends - byte_starts)[spans.bounds],
    )
    nullable_idx = pa.array(
        np.arange(len(rows)), mask=rows["text"].is_null().to_numpy()
    )
    text = retained.to_arrow().take(nullable_idx).cast(pa.binary()).view(pa.string())

    removed = [spans.starts - first_word, spans.ends - first_word]
    removed = pa.StructArray.from_arrays(removed, ["start", "stop"])
    return pa.table(
        {
            "row": rows["row"],
            "text": text,
            "n_words": np.diff(words.bounds),
            "n_removed": sum_groups(is_removed, words.bounds, np.int64),
            "removed": pa.ListArray.from_arrays(spans.bounds.astype(np.int32), removed),
        }
    )


def _dilate_mask(mask: np.ndarray, width: int) -> np.ndarray:
    """Return whether ``mask`` is set at each position or at any of the ``width - 1`` before it."""
    rolling_count = np.cumsum(mask, dtype=np.int32)
    rolling_count[width:] -= rolling_count[:-width].copy()
    return rolling_count > 0


def _reply(
    message: ShuffleMessage, topic: int, values: np.ndarray
) -> Iterator[ShuffleMessage]:
    if len(values):
        yield message._replace(columns=(values,), topic=topic)
