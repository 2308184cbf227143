"""Join document words or windows with corpus-wide tables without exploding them into rows.

Shuffling one row per word uses several times the corpus size on disk. Instead, documents are split
into blocks of bounded size. Each block sends its distinct keys to hash buckets as shuffle messages,
one row of compressed columns per bucket. Spark groups the messages by bucket to compute responses,
then regroups the responses by block. Even a key that makes up a third of the corpus is sent only
once per block, which avoids bucket skew.

There is one bucket per shuffle partition, and a task holds one block or one bucket's distinct keys
in memory.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import batched, chain, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.texts import (
    Spans,
    TextBuffer,
    sizes_to_offsets,
    opens_run,
    estimate_row_bytes,
    splitmix64,
    iter_batch_slices,
)
from shoptrail.sources.scratch import scratch_path

BLOCK_BYTES = 32 << 20
# Topic of the body message, which holds a block's documents. Each block has exactly one.
BODY_TOPIC = 0

_SCHEMA = "block BIGINT, bucket INT, columns ARRAY<BINARY>, topic INT"
_ARROW_TYPES = {
    "block": pa.int64(),
    "bucket": pa.int32(),
    "columns": pa.list_(pa.binary()),
    "topic": pa.int32(),
}
_MESSAGES_PER_BATCH = 64
_STRING_TYPE_TAG = b"S"

ColumnValues = np.ndarray | pa.Array


class ShuffleMessage(NamedTuple):
    """Numeric or byte string columns shuffled between a block and a bucket."""

    block: int
    bucket: int
    columns: tuple[ColumnValues, ...]
    topic: int


class DocumentBlocks:
    """Documents grouped into blocks, each converted to messages by ``split(block, rows)``.

    Every use rereads the documents, so they should be materialized. Each partition is sorted first
    to make its blocks deterministic. A block's ID is derived from its position and its texts, so it
    cannot be joined with responses intended for other rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        split: Callable[[int, pa.Table], Iterable[ShuffleMessage]],
        block_bytes: int = BLOCK_BYTES,
    ):
        self._docs = docs
        self._cut = partial(_cut, split, block_bytes)

    def parcels(self, topic: int) -> DataFrame:
        sorted_docs = self._docs.sortWithinPartitions(F.xxhash64("text"))
        return sorted_docs.mapInArrow(partial(self._cut, topic), _SCHEMA)

    def join(self, responses: DataFrame, handler: Callable, schema=None) -> DataFrame:
        """Call ``handler(block, {topic: columns})`` with each block's body and responses.

        Each topic's columns are concatenated in bucket order. ``handler`` yields tables matching
        ``schema``, or further messages if no schema is given.
        """

        def process_block(body: pa.Table, block_responses: pa.Table) -> pa.Table:
            if not len(body):
                raise RuntimeError(
                    "the documents changed between two readings; store them first"
                )
            messages = _deserialize_messages(
                [*body.to_batches(), *block_responses.to_batches()]
            )
            messages = sorted(messages, key=attrgetter("topic", "bucket"))
            topic_groups = groupby(messages, attrgetter("topic"))
            block = messages[0].block
            messages = {topic: gather(group) for topic, group in topic_groups}
            results = handler(block, messages)
            if schema is None:
                return pa.Table.from_batches(
                    _serialize_messages(results), pa.schema(_ARROW_TYPES)
                )
            table = pa.concat_tables(results)
            _release_unused_memory()
            return table

        cogrouped = (
            self.parcels(BODY_TOPIC)
            .groupBy("block")
            .cogroup(responses.groupBy("block"))
        )
        return cogrouped.applyInArrow(process_block, schema or _SCHEMA)


class MaterializedBlocks(DocumentBlocks):
    """Blocks computed once and written to shared scratch storage, for jobs that reuse them."""

    @cached_property
    def _path(self) -> str:
        path = scratch_path(self._docs.sparkSession, "blocks")
        messages = self._docs.mapInArrow(partial(self._cut, None), _SCHEMA)
        messages.write.parquet(path, partitionBy="topic", compression="none")
        return path

    def parcels(self, topic: int) -> DataFrame:
        messages = self._docs.sparkSession.read.schema(_SCHEMA).parquet(self._path)
        return messages.filter(f"topic = {topic}")


def map_messages(messages: DataFrame, handler: Callable, schema=None) -> DataFrame:
    """Call ``handler(message)`` on each message.

    ``handler`` yields record batches matching ``schema``, or messages if no schema is given.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for message in _deserialize_messages(batches):
            yield from (
                handler(message) if schema else _serialize_messages(handler(message))
            )

    return messages.mapInArrow(process_partition, schema or _SCHEMA)


def map_buckets(
    messages: DataFrame,
    handler: Callable[[Iterator[ShuffleMessage]], Iterable[ShuffleMessage]],
) -> DataFrame:
    """Stream each bucket's messages through ``handler`` in ascending topic order."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, bucket_messages in groupby(
            _deserialize_messages(batches), attrgetter("bucket")
        ):
            yield from _serialize_messages(handler(bucket_messages))

    partitioned = messages.repartitionById(get_bucket_count(messages), "bucket")
    return partitioned.sortWithinPartitions("bucket", "topic", "block").mapInArrow(
        process_partition, _SCHEMA
    )


def get_bucket_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_buckets(keys: ColumnValues, num_buckets: int) -> np.ndarray:
    """Return the hash bucket of each unsigned integer or byte string key."""
    if isinstance(keys, np.ndarray):
        return assign_buckets_by_hash(splitmix64(keys), num_buckets)
    data, offsets = TextBuffer.of(keys)
    return assign_buckets_by_hash(
        Spans(data, offsets[:-1], offsets[1:], offsets).hashes(), num_buckets
    )


def assign_buckets_by_hash(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to buckets by dividing the hash space into equal ranges."""
    return (
        ((hashes >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(32)
    ).astype(np.int32)


def scatter(
    block: int, topic: int, bucket_ids: np.ndarray, *columns: ColumnValues
) -> Iterator[ShuffleMessage]:
    """Yield one message per bucket with its rows of ``columns``, preserving row order."""
    order = np.argsort(bucket_ids, kind="stable")
    boundaries = [*np.flatnonzero(opens_run(bucket_ids[order])).tolist(), len(order)]
    for start, stop in pairwise(boundaries):
        indices = order[start:stop]
        yield ShuffleMessage(
            block,
            int(bucket_ids[indices[0]]),
            tuple(c.take(indices) for c in columns),
            topic,
        )


def gather(messages: Iterable[ShuffleMessage]) -> tuple[ColumnValues, ...]:
    """Concatenate the corresponding columns of several messages."""
    return tuple(
        (
            np.concatenate(chunks)
            if isinstance(chunks[0], np.ndarray)
            else pa.concat_arrays(chunks)
        )
        for chunks in zip(*(message.columns for message in messages))
    )


def make_body_message(
    block: int, rows: pa.Table, *columns: ColumnValues
) -> ShuffleMessage:
    """Build a body message with ``rows`` serialized in its first column for ``read_body_rows``."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_table(rows)
    return ShuffleMessage(
        block, 0, (np.frombuffer(sink.getvalue(), np.uint8), *columns), BODY_TOPIC
    )


def read_body_rows(column: np.ndarray) -> pa.Table:
    return pa.ipc.open_stream(pa.py_buffer(column)).read_all()


def _cut(
    split: Callable,
    block_bytes: int,
    topic: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    running_hash = xxhash.xxh64(seed=TaskContext.get().partitionId())
    for rows in _group_into_blocks(batches, block_bytes):
        for buffer in chain.from_iterable(map(TextBuffer.of, rows["text"].chunks)):
            running_hash.update(buffer)
        messages = split(running_hash.intdigest() >> 1, rows)
        yield from _serialize_messages(
            message for message in messages if topic in (None, message.topic)
        )


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"], max(1, block_bytes // 16)):
            buffered.append(batch[row_slice])
            buffered_bytes += max(
                buffered[-1].nbytes, estimate_row_bytes(buffered[-1]["text"]).sum()
            )
            if buffered_bytes >= block_bytes:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _serialize_messages(messages: Iterable[ShuffleMessage]) -> Iterator[pa.RecordBatch]:
    serialized = (
        message._replace(columns=list(map(_serialize_column, message.columns)))
        for message in messages
    )
    for chunk in batched(serialized, _MESSAGES_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk))), pa.schema(_ARROW_TYPES))
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Release Arrow's unused pool memory so idle workers do not each retain a block's worth."""
    pa.default_memory_pool().release_unused()


def _deserialize_messages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[ShuffleMessage]:
    for batch in batches:
        header_columns = (
            batch[name].to_pylist() for name in ("block", "bucket", "topic")
        )
        for block, bucket, topic, columns in zip(*header_columns, batch["columns"]):
            yield ShuffleMessage(
                block, bucket, tuple(map(_deserialize_column, columns.as_py())), topic
            )


def _serialize_column(values: ColumnValues) -> bytes:
    if isinstance(values, pa.Array):
        data, offsets = TextBuffer.of(values)
        sizes = _serialize_column(np.diff(offsets).astype(np.uint32))
        return (
            _STRING_TYPE_TAG
            + struct.pack("<I", len(sizes))
            + sizes
            + _serialize_column(data)
        )
    # Byte shuffle: bytes of the same significance are similar and compress better when contiguous.
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return values.dtype.str.encode() + zstandard.compress(byte_planes.ravel().data)


def _deserialize_column(packed: bytes) -> ColumnValues:
    if packed.startswith(_STRING_TYPE_TAG):
        data_start = 5 + struct.unpack_from("<I", packed, 1)[0]
        return TextBuffer(
            _deserialize_column(packed[data_start:]),
            sizes_to_offsets(_deserialize_column(packed[5:data_start])),
        ).to_arrow()
    dtype = np.dtype(packed[:3].decode())
    byte_planes = np.frombuffer(zstandard.decompress(packed[3:]), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return byte_planes.T.ravel().view(dtype)
