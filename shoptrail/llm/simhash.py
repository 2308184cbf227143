"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

Fingerprints that differ in at most d bits are split into d // 2 + 1 segments, so that some segment
differs in at most one bit. Each segment is indexed both unchanged and with each bit in turn as a
wildcard. An equi-join on these signatures therefore finds every near-duplicate pair, and candidates
are verified by Hamming distance.

Fingerprints are deduplicated first, and those that share a segment value are grouped into tiles of
bounded size. Each tile pair emits only enough edges to preserve connectivity, so a large cluster of
near-duplicates is spread over many tasks and never expanded into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.llm.rows import unpack_rows, pack_rows
from shoptrail.llm.texts import (
    Spans,
    TextBuffer,
    sizes_to_offsets,
    map_texts,
    group_indices,
    positions_in_group,
)
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import FILE_ROW_INDEX, salted_join
from shoptrail.sources.scratch import materialize

SEED = 42
TILE_SIZE = 1_024

# Pairs of full tiles, which only occur for skewed signatures, are salted across this many tasks.
_NUM_SKEW_SALTS = 16
# Up to this many comparisons, a tile pair is cheaper to verify in the join than to send to Python.
_MAX_PAIRS_VERIFIED_IN_JOIN = 256


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint, setting each bit that is set in most of the shingles' XXH64 hashes.

    Shingles are all sequences of ``shingle_words`` consecutive words, ASCII-lowercased and joined
    by single spaces. A shorter text is one shingle. Null text, or text without words, gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle holds at least one word")
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the minimum id in the row's connected component, and is null only if all of
    its ids are null. Duplicate rows are preserved, and empty input gives empty output.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    min_ids_df = fingerprints_df.groupBy("fingerprint").agg(
        *aliased_columns(doc_id="min(doc_id)")
    )
    distinct_df = materialize(_with_group(min_ids_df, fingerprints_df, max_distance))
    component_ids_df = distinct_df.groupBy("group").agg(
        *aliased_columns(component_id="min(doc_id)")
    )
    components_df = salted_join(distinct_df, component_ids_df, ["group"]).select(
        "fingerprint", "component_id"
    )
    labelled_df = salted_join(
        fingerprints_df, components_df, ["fingerprint"], spread_by=FILE_ROW_INDEX
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with the minimum id, per group of ``find_near_duplicate_groups``.

    Null ids sort last, and a hash of the text breaks ties between rows with the same id. ``docs``
    is scanned twice, so it should be materialized.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    )
    fingerprint = simhash("text", shingle_words)
    fingerprints_df = materialize(
        docs.select(row_key.alias("identity"), fingerprint.alias("fingerprint"))
    )
    min_key_agg = aliased_columns(identity="min(identity)")
    distinct_df = _with_group(
        fingerprints_df.groupBy("fingerprint").agg(*min_key_agg),
        fingerprints_df,
        max_distance,
    )
    canonical_keys_df = (
        distinct_df.groupBy("group").agg(*min_key_agg).select("identity")
    )
    # Deduplicating first keeps the join keys unique, and the join reuses that shuffle.
    packed_df = pack_rows(docs, identity=row_key).dropDuplicates(["identity"])
    return unpack_rows(
        packed_df.join(canonical_keys_df.hint("merge"), "identity", "left_semi")
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int = 4, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``src``, ``dst`` fingerprint edges with the same connectivity as all near-duplicate pairs."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must lie between 0 and 63 bits")
    tiles_df = _build_tiles(fingerprints_df, max_distance // 2 + 1, tile_size)
    # Values that differ in one bit match exactly once: with the 0 on the left and the 1 on the right.
    left_df = _generate_signatures(
        tiles_df, 0, f"array(0, 1 + pmod(hash(tile), {_NUM_SKEW_SALTS}))"
    ).alias("l")
    right_df = _generate_signatures(
        tiles_df, 1, f"sequence(0, {_NUM_SKEW_SALTS})"
    ).alias("r")
    join_condition = f"""
        l.mask = r.mask AND l.value = r.value AND l.salt = r.salt
        AND (l.salt > 0) = (l.is_full AND r.is_full)
        AND (l.has_wildcard OR l.tile <= r.tile)
        AND (size(l.members) * size(r.members) > {_MAX_PAIRS_VERIFIED_IN_JOIN} OR exists(l.members, x ->
            exists(r.members, y -> bit_count(x ^ y) BETWEEN 1 AND {max_distance})))
    """
    candidates_df = left_df.join(right_df, F.expr(join_condition))
    candidates_df = candidates_df.select(
        *aliased_columns(left="l.members", right="r.members")
    )
    return candidates_df.mapInArrow(
        partial(_verify_candidates, max_distance), "src BIGINT, dst BIGINT"
    )


def _with_group(
    distinct_df: DataFrame, fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    components_df = connected_components(
        find_near_duplicate_edges(fingerprints_df, max_distance),
        _label_remaining_components,
    )
    groups_df = components_df.toDF("fingerprint", "group").hint("merge")
    joined_df = distinct_df.join(groups_df, "fingerprint", "left")
    return joined_df.withColumns(columns(group="coalesce(group, fingerprint)"))


def _label_remaining_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of the bounded-size graph left after contraction."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        star_edges = _build_star_edges(np.hstack(edge_arrays))
        root_self_loops = np.tile(np.unique(star_edges[1]), (2, 1))
        yield pa.record_batch(
            list(np.hstack([star_edges, root_self_loops])), names=["node", "component"]
        )

    return edges.coalesce(1).mapInArrow(
        label_partition, "node BIGINT, component BIGINT"
    )


def _build_tiles(
    fingerprints_df: DataFrame, num_segments: int, tile_size: int
) -> DataFrame:
    """For each segment, group the distinct fingerprints by its ``value`` into tiles of ``members``."""
    masks = [
        2 ** (64 * (n + 1) // num_segments) - 2 ** (64 * n // num_segments)
        for n in range(num_segments)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    sort_keys = ["mask", "value", "fingerprint"]
    return materialize(
        fingerprints_df.select("fingerprint")
        .distinct()
        .withColumn("mask", F.explode(F.lit(signed_masks).cast("ARRAY<BIGINT>")))
        .withColumns(columns(value="fingerprint & mask"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(columns(tile=f"monotonically_increasing_id() div {tile_size}"))
        .groupBy("mask", "value", "tile")
        .agg(
            *aliased_columns(
                members="collect_list(fingerprint)", is_full=f"count(*) = {tile_size}"
            )
        )
    )


def _generate_signatures(
    tiles_df: DataFrame, bit_value: int, skew_salts_expr: str
) -> DataFrame:
    """Emit each tile's exact signature, plus a deletion variant for each bit equal to ``bit_value``."""
    deletable_bits = "value" if bit_value else "mask & ~value"
    single_bit_masks = ", ".join(f"shiftleft(1L, {position})" for position in range(64))
    variants_df = tiles_df.withColumns(
        columns(wildcard=f"explode(array(0L, {single_bit_masks}))")
    )
    return variants_df.filter(f"{deletable_bits} & wildcard = wildcard").select(
        *aliased_columns(
            mask="mask & ~wildcard",
            value="value & ~wildcard",
            has_wildcard="wildcard != 0",
        ),
        *aliased_columns(salt=f"explode(IF(is_full, {skew_salts_expr}, array(0)))"),
        "tile",
        "is_full",
        "members",
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.zeros((2, 0), np.int64)]
        for tile_pair in zip(batch["left"], batch["right"]):
            left, right = (tile.values.to_numpy() for tile in tile_pair)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_idx, right_idx = np.nonzero(
                (distances <= max_distance) & (distances > 0)
            )
            if len(left_idx):
                edges.append(
                    _build_star_edges(np.stack([left[left_idx], right[right_idx]]))
                )
        yield pa.record_batch(
            list(_build_star_edges(np.hstack(edges))), names=["src", "dst"]
        )


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return edges from each node in ``edges`` to the minimum node of its connected component."""
    if edges.shape[1] <= 1:
        return edges
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _compute_fingerprints(shingle_words: int, column: pa.Array) -> pa.Array:
    words = TextBuffer.of(column).lower().words()
    delimited = TextBuffer.of(words.to_arrow()).terminated(ord(" "))
    word_counts = np.diff(words.bounds)
    shingle_sizes = np.minimum(word_counts, shingle_words)
    bounds = sizes_to_offsets(
        np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    )
    doc_idx = group_indices(bounds)
    first_word = words.bounds[doc_idx] + positions_in_group(bounds)
    starts = delimited.bounds[first_word]
    ends = delimited.bounds[first_word + shingle_sizes[doc_idx]] - 1
    hashes = Spans(delimited.data, starts, ends, bounds).xxh64(SEED)

    # A histogram of each hash byte gives the set-bit counts for eight positions at once.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(
            doc_idx * 256 + byte_values, minlength=256 * len(word_counts)
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > np.diff(bounds)[:, None]
    return pa.array(np.packbits(is_set, axis=1).view(np.int64).ravel())
