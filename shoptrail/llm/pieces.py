"""SentencePiece encoding over deduplicated words, and decoding.

A word here is a run of whitespace markers plus the text up to the next marker. If no piece in the
model crosses a word boundary, a text's token ids are the concatenation of its words' token ids.
Each distinct word in the corpus is therefore segmented once, in its hash bucket, and its token ids
are joined back to every position where it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoptrail.llm import blocks
from shoptrail.llm.blocks import BODY_TOPIC, DocumentBlocks, ShuffleMessage
from shoptrail.llm.rows import unpack_rows, pack_rows_with_text
from shoptrail.llm.texts import (
    TextBuffer,
    sizes_to_offsets,
    opens_run,
    iter_batch_slices,
)

WORD_BOUNDARY_MARKER = "▁"
# A block's words and token ids use several times as much memory as its text.
BLOCK_BYTES = 8 << 20

_WORDS, _IDS = 1, 2
_WORDS_PER_SLICE = 1 << 18
# Protobuf fields appended to a model to disable normalization for already normalized input:
# normalizer_spec {precompiled_charsmap: "" add_dummy_prefix: false remove_extra_whitespaces: false}
_NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")


class SentencePieceModel(NamedTuple):
    """A serialized model. It is shipped with the tasks, so only the driver reads the model file."""

    proto: bytes

    @classmethod
    def load(cls, path: str | Path) -> SentencePieceModel:
        """Load a model, raising ``ValueError`` if any piece crosses a word boundary."""
        model = cls(Path(path).read_bytes())
        processor = model.processor()
        cross_word_pattern = re.compile(
            f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}"
        )
        for piece in processor.id_to_piece(list(range(len(processor)))):
            if cross_word_pattern.search(piece):
                raise ValueError(
                    f"the piece {piece!r} of {path} reaches into the next word"
                )
        return model

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto, num_threads=1)


def encode(
    docs: DataFrame,
    model: SentencePieceModel,
    *,
    add_begin: bool = False,
    add_end: bool = False,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with token ``ids`` identical to those from encoding the whole text directly.

    A null text is treated as empty and gets only the requested BOS and EOS ids. Every row is
    encoded independently, even if its id is null or duplicated. Empty input returns an empty
    DataFrame. ``docs`` is scanned twice, so it should be materialized.

    With ``round_trip``, ``text`` holds the decoded ids. This uses less memory than calling
    ``decode`` on the result, which would send all ids to a second Python worker.
    """
    processor = model.processor()
    begin = [processor.bos_id()] * add_begin
    end = [processor.eos_id()] * add_end
    if -1 in begin + end:
        raise ValueError("the model lacks the begin or end id that was asked for")

    rows = pack_rows_with_text(docs)
    doc_blocks = DocumentBlocks(
        rows,
        partial(_dictionary_encode_words, model, blocks.get_bucket_count(docs)),
        block_bytes,
    )
    word_token_ids = blocks.map_buckets(
        doc_blocks.parcels(_WORDS), partial(_segment_words, model)
    )
    schema = rows.withColumn("ids", F.lit(None).cast("ARRAY<INT>")).schema
    join_fn = partial(_join_by_position, model, begin, end, round_trip)
    encoded = doc_blocks.join(word_token_ids, join_fn, schema)
    return (
        unpack_rows(encoded, "text", "ids")
        if round_trip
        else unpack_rows(encoded, "ids").drop("text")
    )


def decode(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to the empty string."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(model.processor(), id_lists)

    return F.arrow_udf(decode_batch, "string")(ids)


def _decode_ids(processor: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    flat_ids = id_lists.flatten().to_numpy()
    sizes = id_lists.value_lengths().fill_null(0).to_numpy()
    ids = (
        flat_ids[start:stop].tolist()
        for start, stop in pairwise(sizes_to_offsets(sizes).tolist())
    )
    return pa.array(map(processor.decode, ids), pa.string(), size=len(id_lists))


def _dictionary_encode_words(
    model: SentencePieceModel, buckets: int, block: int, rows: pa.Table
) -> Iterator[ShuffleMessage]:
    """Split a block into a dictionary of distinct words and a dictionary code per position."""
    normalize = model.processor().normalize
    words, word_counts = [], []
    for batch_slice in iter_batch_slices(rows["text"]):
        texts = rows["text"][batch_slice].fill_null("").to_pylist()
        data, bounds = TextBuffer.of(
            pa.array(
                [normalize(text).replace(WORD_BOUNDARY_MARKER, " ") for text in texts]
            )
        )
        is_word_start = np.append(data == ord(" "), True)
        is_word_start[1:] &= ~is_word_start[:-1]
        is_word_start[bounds] = True
        word_offsets = np.flatnonzero(is_word_start)
        words.append(TextBuffer(data, word_offsets).to_arrow().cast(pa.binary()))
        word_counts.append(np.diff(np.searchsorted(word_offsets, bounds)))
    encoded_words = pa.chunked_array(words).dictionary_encode().combine_chunks()
    del words
    codes = encoded_words.indices.to_numpy() + 1
    # Codes follow first-occurrence order, so store first occurrences as 0, which compresses well.
    codes[opens_run(np.maximum.accumulate(codes))] = 0
    bucket_ids = blocks.assign_buckets(encoded_words.dictionary, buckets)
    body_rows = pa.table({"row": rows["row"], "words": np.concatenate(word_counts)})
    yield blocks.make_body_message(block, body_rows, codes, bucket_ids)
    yield from blocks.scatter(block, _WORDS, bucket_ids, encoded_words.dictionary)


def _segment_words(
    model: SentencePieceModel, parcels: Iterator[ShuffleMessage]
) -> Iterator[ShuffleMessage]:
    processor = SentencePieceModel(model.proto + _NO_NORMALIZATION).processor()
    id_dtype, cache = _get_id_dtype(processor), {}
    for message in parcels:
        words = message.columns[0].to_numpy(zero_copy_only=False).tolist()
        if uncached_words := [word for word in words if word not in cache]:
            segmented = processor.encode(uncached_words)
            ids = np.fromiter(chain.from_iterable(segmented), id_dtype)
            bounds = (
                sizes_to_offsets(np.fromiter(map(len, segmented), np.int64))
                * ids.itemsize
            )
            packed = TextBuffer(ids.view(np.uint8), bounds).to_arrow()
            cache.update(zip(uncached_words, packed.to_numpy(zero_copy_only=False)))
        word_token_ids = pa.array([cache[word] for word in words], pa.large_binary())
        yield message._replace(columns=(word_token_ids,), topic=_IDS)


def _join_by_position(
    model: SentencePieceModel,
    begin: list[int],
    end: list[int],
    round_trip: bool,
    block: int,
    parcels: dict,
) -> Iterator[pa.Table]:
    processor = model.processor()
    id_dtype = _get_id_dtype(processor)
    serialized_rows, codes, bucket_ids = parcels[BODY_TOPIC]
    rows = blocks.read_body_rows(serialized_rows)
    (word_token_ids,) = parcels.get(_IDS, [pa.array([], pa.large_binary())])
    response_idx_by_code = np.empty(len(bucket_ids) + 1, np.int32)
    response_idx_by_code[np.argsort(bucket_ids, kind="stable") + 1] = np.arange(
        len(bucket_ids)
    )
    codes[codes == 0] = np.arange(1, len(bucket_ids) + 1)
    bounds = sizes_to_offsets(rows["words"].to_numpy())
    for batch_slice in _slices_from_bounds(bounds):
        batch_bounds = bounds[batch_slice.start : batch_slice.stop + 1]
        data, byte_offsets = TextBuffer.of(
            word_token_ids.take(
                response_idx_by_code[codes[batch_bounds[0] : batch_bounds[-1]]]
            )
        )
        ids = data.view(id_dtype).astype(np.int32)
        offsets = byte_offsets[batch_bounds - batch_bounds[0]] // id_dtype.itemsize
        for special_ids, offset_slice in (
            (begin, slice(None, -1)),
            (end, slice(1, None)),
        ):
            if special_ids:
                ids = np.insert(ids, offsets[offset_slice], special_ids)
                offsets = offsets + np.arange(len(batch_bounds))
        id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        texts = (
            _decode_ids(processor, id_lists)
            if round_trip
            else pa.nulls(len(id_lists), pa.string())
        )
        yield pa.table(
            {"row": rows["row"][batch_slice], "text": texts, "ids": id_lists}
        )


def _get_id_dtype(processor: SentencePieceProcessor) -> np.dtype:
    return np.min_scalar_type(len(processor) - 1)


def _slices_from_bounds(bounds: np.ndarray) -> Iterator[slice]:
    starts = np.flatnonzero(opens_run(bounds[:-1] // _WORDS_PER_SLICE)).tolist()
    return map(slice, starts, [*starts[1:], len(bounds) - 1])
