"""Approximate maximum inner product search.

Vectors are hash-partitioned into shards of bounded size, and a robust-pruned proximity graph is
built for each shard. Each block of queries runs a beam search on every shard. The candidates are
scored exactly, and the top results are merged across shards. Sharding by id spreads clusters of
identical or similar vectors evenly, which avoids skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.llm.proximity_graph import (
    NO_NODE,
    GraphParams,
    build_graph,
    search_graph,
)
from shoptrail.llm.texts import sizes_to_offsets, group_indices, positions_in_group
from shoptrail.operators.joins import dimension_join
from shoptrail.sources.scratch import materialize

SHARD_ROWS = 8_192
QUERIES_PER_BLOCK = 4_096

_INDEX_SCHEMA = (
    "width INT, shard INT, node INT, vec_ids ARRAY<BIGINT>, embedding ARRAY<DOUBLE>, "
    "neighbours ARRAY<INT>"
)
_MATCH_TYPES = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
_SCORING_BATCH_SIZE = 256


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    graph_params: GraphParams = GraphParams(),
) -> DataFrame:
    """Build a sharded graph index over ``embedding``, with one row per ``shard`` and ``node``.

    Rows with a null ``vec_id`` are dropped, as are vectors that are null, empty or all zeros or
    contain a null or non-finite value. Duplicate ids keep their greatest vector. Identical vectors
    within a shard share a node, and each dimensionality (``width``) is sharded separately.
    """
    valid_vectors = materialize(_filter_valid_vectors(vectors))
    sharded, num_shards = _assign_hash_partitions(valid_vectors, "shard", shard_rows)
    grouped = sharded.repartitionById(max(1, num_shards), "shard").groupBy(
        "width", "shard"
    )
    return grouped.applyInArrow(
        lambda rows: _build_shard_index(graph_params, rows), _INDEX_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 96,
    block_rows: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` are filtered and deduplicated like the indexed vectors, and never match their own
    id or a vector of a different width. The score is the double-precision inner product, with ties
    broken by the smaller id. If there are fewer than ``k`` candidates, all are returned. ``index``
    should be materialized.
    """
    query_blocks, _ = _assign_hash_partitions(
        materialize(_filter_valid_vectors(queries)), "block", block_rows
    )
    partition_bounds = materialize(
        index.groupBy("width")
        .agg(*aliased_columns(last_shard="max(shard)"))
        .join(
            query_blocks.groupBy("width").agg(
                *aliased_columns(last_block="max(block)")
            ),
            "width",
        )
    )
    num_tasks = (
        partition_bounds.selectExpr(
            "max((last_shard + 1L) * (last_block + 1))"
        ).first()[0]
        or 1
    )
    num_tasks = min(
        num_tasks, int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def replicate_across(partition_col: str, df: DataFrame):
        replicated = dimension_join(df, partition_bounds, ["width"])
        replicated = replicated.withColumn(
            partition_col, F.explode(F.sequence(F.lit(0), f"last_{partition_col}"))
        )
        task_col = columns(
            task=f"int((shard * (last_block + 1L) + block) % {num_tasks})"
        )
        assigned = replicated.withColumns(task_col).drop("last_shard", "last_block")
        return assigned.repartitionById(num_tasks, "task").groupBy(
            "task", "width", "shard", "block"
        )

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(k, max(beam_width, k + 1), shard, query_block)

    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return (
        replicate_across("block", index)
        .cogroup(replicate_across("shard", query_blocks))
        .applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
        .select("query_id", *aliased_columns(rank=rank_expr), "vec_id", "score")
        .filter(f"rank <= {k}")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) embedding"
        )
        .filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy("vec_id")
        .agg(*aliased_columns(embedding="max(embedding)"))
        .withColumns(columns(width="size(embedding)"))
    )


def _assign_hash_partitions(
    vectors: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Add a hash partition id as ``partition_col``; also return the max partitions per width."""
    partition_count_agg = aliased_columns(
        parts=f"ceil(count(*) / {rows_per_partition})"
    )
    partition_counts = materialize(vectors.groupBy("width").agg(*partition_count_agg))
    assigned = dimension_join(vectors, partition_counts, ["width"])
    assigned = assigned.withColumns(
        columns(**{partition_col: "int(pmod(xxhash64(vec_id), parts))"})
    )
    return (
        assigned.drop("parts"),
        partition_counts.selectExpr("max(parts)").first()[0] or 0,
    )


def _build_shard_index(graph_params: GraphParams, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    unique_vectors, inverse = np.unique(
        _to_matrix(rows["embedding"]), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[order]
    node_ids = np.argsort(order)[inverse]
    vec_ids = rows["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
    return pa.table(
        {
            "width": rows["width"][: len(vectors)],
            "shard": rows["shard"][: len(vectors)],
            "node": np.arange(len(vectors), dtype=np.int32),
            "vec_ids": pa.ListArray.from_arrays(
                sizes_to_offsets(np.bincount(node_ids)).astype(np.int32), vec_ids
            ),
            "embedding": _to_list_array(vectors),
            "neighbours": _to_list_array(build_graph(vectors, graph_params)),
        }
    )


def _search_shard(
    k: int, beam_width: int, shard: pa.Table, query_block: pa.Table
) -> pa.Table:
    matches = [pa.schema(_MATCH_TYPES).empty_table()]
    if not len(shard) or not len(query_block):
        return matches[0]
    shard = shard.sort_by("node")
    vectors = _to_matrix(shard["embedding"])
    edges = _to_matrix(shard["neighbours"])
    vec_ids_by_node = shard["vec_ids"].combine_chunks()
    for batch in (
        query_block.sort_by("vec_id").combine_chunks().to_batches(_SCORING_BATCH_SIZE)
    ):
        queries = _to_matrix(batch["embedding"])
        nodes = search_graph(vectors, edges, queries, beam_width)
        scores = np.stack(
            [
                (vectors[candidates] * q).sum(axis=1)
                for candidates, q in zip(nodes, queries)
            ]
        )
        matches.append(
            _select_top_k_ids(
                k, batch["vec_id"].to_numpy(), nodes, scores, vec_ids_by_node
            )
        )
    return pa.concat_tables(matches)


def _select_top_k_ids(
    k: int,
    query_ids: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    vec_ids_by_node: pa.ListArray,
) -> pa.Table:
    """Return each query's top ``k`` ids. Only a node's ``k + 1`` smallest ids can qualify."""
    query_idx, beam_idx = np.nonzero(nodes != NO_NODE)
    node_ids = nodes[query_idx, beam_idx]
    offsets = vec_ids_by_node.offsets.to_numpy()
    bounds = sizes_to_offsets(np.minimum(np.diff(offsets), k + 1)[node_ids])
    match_idx = group_indices(bounds)
    vec_id = vec_ids_by_node.values.to_numpy()[
        offsets[node_ids][match_idx] + positions_in_group(bounds)
    ]
    query_idx, score = query_idx[match_idx], scores[query_idx, beam_idx][match_idx]

    order = np.lexsort([vec_id, -score, query_idx])
    order = order[(vec_id != query_ids[query_idx])[order]]
    top_k = order[
        positions_in_group(sizes_to_offsets(np.bincount(query_idx[order]))) < k
    ]
    return pa.table(
        [query_ids[query_idx[top_k]], vec_id[top_k], score[top_k]],
        pa.schema(_MATCH_TYPES),
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
