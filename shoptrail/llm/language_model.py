"""Score texts by their code length under a byte-level context-tree weighting model.

A word unigram model with add-one smoothing serves as the baseline. Both models are trained on all
training texts and stay partitioned across hash buckets; neither is pruned or broadcast. Each block
of documents looks up the values of its distinct n-grams and words in those buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.sql import format_per_column, aliased_columns
from shoptrail.llm import blocks, context_tree
from shoptrail.llm.blocks import (
    BLOCK_BYTES,
    BODY_TOPIC,
    ShuffleMessage,
    MaterializedBlocks,
    ColumnValues,
)
from shoptrail.llm.context_tree import MAX_DEPTH, SUBTREE_DEPTH, TreeLevel
from shoptrail.llm.rows import unpack_rows, pack_rows_with_text
from shoptrail.llm.texts import EDGE, TextBuffer, iter_batch_slices, sum_groups
from shoptrail.sources.scratch import materialize

_SCORE_SCHEMA = (
    "score DOUBLE, bits_per_byte DOUBLE, "
    "n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE"
)
_TOTALS, _GRAMS, _WORDS = 1, 2, 3
_KEYS_PER_MERGE = 1 << 21
_BYTES_PER_LOOKUP = 1 << 22


def score_texts(
    docs: DataFrame, training: Column, depth: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where ``training`` is true, and replace each ``text`` with its scores.

    Both models lowercase ASCII letters. ``score`` is the log10 probability of the text's bytes and
    end marker, each conditioned on up to ``depth`` preceding bytes. ``bits_per_byte`` is the
    equivalent code length per byte, counting the end marker as a byte. The model is not updated
    during scoring, so identical texts get identical scores.

    The baseline's tokens are the words plus one end marker. Of the ``n_tokens``, ``n_known`` occur
    among the ``train_tokens``. ``base_score`` sums ``log10((count + 1) / (train_tokens + distinct
    training tokens + 1))``.

    A null text is treated as empty and a null ``training`` as false. Duplicate rows are each
    counted and scored. With no training rows, every byte costs 8 bits. Empty input returns an
    empty DataFrame.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(
            f"the depth must lie between {SUBTREE_DEPTH} and {MAX_DEPTH} bytes"
        )
    rows = pack_rows_with_text(docs, is_training=F.coalesce(training, F.lit(False)))
    count_fn = partial(_count_block, depth, blocks.get_bucket_count(docs))
    doc_blocks = MaterializedBlocks(rows, count_fn, block_bytes)

    grams = doc_blocks.parcels(_GRAMS)
    words = doc_blocks.parcels(_WORDS)
    gram_totals = materialize(blocks.map_buckets(grams, _aggregate_bucket))
    word_totals = materialize(blocks.map_buckets(words, _aggregate_bucket))
    top_level = _build_top_level(gram_totals, depth)
    log_prob_fn = partial(_compute_ngram_log_probs, depth, top_level)
    responses = blocks.map_buckets(
        gram_totals.union(grams), partial(_respond_to_lookups, log_prob_fn)
    ).union(
        blocks.map_buckets(
            word_totals.union(words),
            partial(_respond_to_lookups, lambda _, counts: counts),
        )
    )
    score_schema = StructType.fromDDL(_SCORE_SCHEMA)
    score_fn = partial(_score_block, depth, *_get_vocabulary_stats(word_totals))
    scored = doc_blocks.join(
        responses, score_fn, StructType([rows.schema["row"], *score_schema])
    )
    return unpack_rows(scored, *score_schema.names).drop("text")


def _extract_ngrams(depth: int, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.lower().terminated(EDGE)
    return texts.windows(depth + 1), texts.bounds


def _extract_words(texts: TextBuffer) -> tuple[pa.Array, np.ndarray]:
    words = texts.lower().terminated(ord(" ")).terminated(EDGE).words()
    return words.to_arrow(), words.bounds


def _count_block(
    depth: int, buckets: int, block: int, rows: pa.Table
) -> Iterator[ShuffleMessage]:
    """Emit a block's body, then its distinct n-grams and words with their training counts."""
    is_training = rows["is_training"].to_numpy().astype(np.int64)

    def iter_token_counts(
        tokenize: Callable,
    ) -> Iterator[tuple[ColumnValues, np.ndarray]]:
        for batch_slice in iter_batch_slices(rows["text"]):
            tokens, bounds = tokenize(TextBuffer.of(rows["text"][batch_slice]))
            yield tokens, np.repeat(is_training[batch_slice], np.diff(bounds))

    yield blocks.make_body_message(block, rows)
    grams, counts = _sum_counts(iter_token_counts(partial(_extract_ngrams, depth)))
    order = np.argsort(grams)
    bucket_ids = blocks.assign_buckets(
        context_tree.get_subtree_keys(grams[order], depth), buckets
    )
    yield from blocks.scatter(block, _GRAMS, bucket_ids, grams[order], counts[order])
    words, counts = _sum_counts(iter_token_counts(_extract_words))
    yield from blocks.scatter(
        block, _WORDS, blocks.assign_buckets(words, buckets), words, counts
    )


def _sum_counts(
    batches: Iterable[tuple[ColumnValues, np.ndarray]],
) -> tuple[ColumnValues, np.ndarray]:
    """Sum counts by key, merging incrementally so memory use scales with the distinct keys."""

    def merge(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("key", use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    buffered, num_unmerged = [], 0
    for keys, counts in batches:
        buffered.append(pa.table({"key": keys, "count": counts}))
        num_unmerged += len(counts)
        if num_unmerged >= max(_KEYS_PER_MERGE, len(buffered[0])):
            buffered, num_unmerged = [merge(buffered)], 0
    keys, counts = (column.combine_chunks() for column in merge(buffered).columns)
    return (
        keys.to_numpy() if pa.types.is_integer(keys.type) else keys
    ), counts.to_numpy()


def _aggregate_bucket(parcels: Iterator[ShuffleMessage]) -> Iterator[ShuffleMessage]:
    first = next(parcels)
    totals = _sum_counts(message.columns for message in chain([first], parcels))
    yield first._replace(columns=totals, topic=_TOTALS)


def _build_top_level(gram_totals: DataFrame, depth: int) -> TreeLevel:
    """Collect the nodes at depth 1. Their number is bounded by the alphabet, not the corpus."""

    def compute_partial_sums(totals: ShuffleMessage) -> Iterator[pa.RecordBatch]:
        levels = context_tree.compute_top_level_contributions(*totals.columns, depth)
        keys, *sums = map(np.concatenate, zip(*levels))
        yield pa.record_batch([keys.astype(np.int64), *sums], names=TreeLevel._fields)

    schema = "keys BIGINT, zeros DOUBLE, ones DOUBLE, log_children DOUBLE"
    nodes = blocks.map_messages(gram_totals, compute_partial_sums, schema).groupBy(
        "keys"
    )
    top_level = (
        nodes.agg(
            *aliased_columns(**format_per_column("sum({})", TreeLevel._fields[1:]))
        )
        .toArrow()
        .sort_by("keys")
    )
    keys, *sums = (column.to_numpy() for column in top_level.columns)
    return TreeLevel(keys.astype(np.uint64), *sums)


def _get_vocabulary_stats(word_totals: DataFrame) -> tuple[int, int]:
    """Return the total and distinct token counts of the training texts."""

    def count_tokens(totals: ShuffleMessage) -> Iterator[pa.RecordBatch]:
        counts = totals.columns[1]
        yield pa.record_batch(
            {"tokens": [counts.sum()], "kinds": [np.count_nonzero(counts)]}
        )

    per_bucket = blocks.map_messages(
        word_totals, count_tokens, "tokens BIGINT, kinds BIGINT"
    )
    return tuple(
        per_bucket.agg(
            *aliased_columns(
                **format_per_column("coalesce(sum({}), 0)", per_bucket.columns)
            )
        ).first()
    )


def _compute_ngram_log_probs(
    depth: int, crown: TreeLevel, grams: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return context_tree.log10_probabilities(grams, counts, depth, crown).astype(
        np.float32
    )


def _respond_to_lookups(
    values_of: Callable, parcels: Iterator[ShuffleMessage]
) -> Iterator[ShuffleMessage]:
    """Compute a value per key from a bucket's totals, and send each block the values it needs."""
    keys, counts = next(parcels).columns
    values = values_of(keys, counts)
    while requests := _collect_key_requests(parcels, max(_KEYS_PER_MERGE, len(keys))):
        requested_keys = [request.columns[0] for request in requests]
        results = _lookup_values(pa.chunked_array(requested_keys), keys, values)
        for request, block_values in zip(
            requests, np.split(results, np.cumsum(list(map(len, requested_keys))))
        ):
            yield request._replace(columns=(request.columns[0], block_values))


def _collect_key_requests(
    parcels: Iterator[ShuffleMessage], keys_needed: int
) -> list[ShuffleMessage]:
    requests = []
    while keys_needed > 0 and (request := next(parcels, None)):
        requests.append(request)
        keys_needed -= len(request.columns[0])
    return requests


def _lookup_values(
    requested_keys: ColumnValues | pa.ChunkedArray,
    keys: ColumnValues,
    values: np.ndarray,
) -> np.ndarray:
    return values[pc.index_in(requested_keys, pa.array(keys)).to_numpy()]


def _score_block(
    depth: int, train_tokens: int, kinds: int, block: int, parcels: dict
) -> Iterator[pa.Table]:
    rows = blocks.read_body_rows(parcels[BODY_TOPIC][0])
    for batch_slice in iter_batch_slices(rows["text"], _BYTES_PER_LOOKUP):
        texts = TextBuffer.of(rows["text"][batch_slice])
        grams, gram_bounds = _extract_ngrams(depth, texts)
        score = sum_groups(_lookup_values(grams, *parcels[_GRAMS]), gram_bounds)
        words, word_bounds = _extract_words(texts)
        counts = _lookup_values(words, *parcels[_WORDS])
        scores = {
            "score": score,
            "bits_per_byte": -score / math.log10(2) / np.diff(gram_bounds),
            "n_tokens": np.diff(word_bounds),
            "n_known": sum_groups(counts > 0, word_bounds, np.int64),
            "train_tokens": np.full(len(score), train_tokens),
            "base_score": sum_groups(
                np.log10((counts + 1) / (train_tokens + kinds + 1)), word_bounds
            ),
        }
        yield pa.table({"row": rows["row"][batch_slice], **scores})
