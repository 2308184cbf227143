"""Equi-joins that handle null keys and data skew.

All joins are many-to-one and can be inner, left, semi or anti joins. Salts are derived from row
hashes, so a retried task sends its rows to the same partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.sql import columns, aliased_columns

MAX_HOT_KEYS = 1_000
# Keys with fewer rows than this are never worth salting.
MIN_HOT_ROWS = 100
# Expected number of sampled rows for a key right at the hot key threshold.
SAMPLES_PER_PARTITION = 100
# Salts are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 8
# How much larger rows can be in a shuffle than in Parquet.
DECOMPRESSION_FACTOR = 32

MAX_BROADCAST_ROWS = 200_000
# Bloom filter size in 64-bit words. It stays selective up to about ten million keys.
BLOOM_FILTER_WORDS = 1 << 19

# Distinguishes even exact duplicates. Only available on rows read directly from Parquet files.
FILE_ROW_INDEX = "_metadata.row_index"


@dataclass(frozen=True)
class KeyProfile:
    """Materialized ``rows`` and their ``find_hot_keys`` results for several key sets."""

    rows: DataFrame
    hot: Mapping[tuple[str, ...], dict[int, float]]


# Input for hot key detection: a materialized DataFrame (scanned each time) or a precomputed profile.
KeySource = DataFrame | KeyProfile


def profile_keys(stored: DataFrame, *key_sets: Sequence[str]) -> KeyProfile:
    """Find the hot keys for several joins or aggregations with one count and one sample."""
    hash_exprs = [
        f"struct({i} AS n, {_key_hash_expr(keys)} AS key)"
        for i, keys in enumerate(key_sets)
    ]
    hot_keys = {tuple(keys): {} for keys in key_sets}
    for (i, key_hash), size in _estimate_hot_values(
        stored, f"explode(array({', '.join(hash_exprs)}))"
    ).items():
        hot_keys[tuple(key_sets[i])][key_hash] = size
    return KeyProfile(stored, hot_keys)


def find_hot_keys(stored: KeySource, keys: Sequence[str]) -> dict[int, float]:
    """Map the hash of each hot key to the estimated number of shuffle partitions it would fill.

    Counts the rows, then counts keys in a sample whose size depends only on the partition count.
    The result has at most about ``MAX_HOT_KEYS`` entries and affects only the query plan.
    """
    if isinstance(stored, KeyProfile):
        return stored.hot[tuple(keys)]
    return _estimate_hot_values(stored, _key_hash_expr(keys))


def hot_key_condition(stored: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL predicate matching keys with more rows than an average shuffle partition."""
    return _key_hash_in_expr(keys, find_hot_keys(stored, keys))


def repartition_unless_skewed(
    rows: DataFrame, keys: Sequence[str], keys_from: KeySource | None = None
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` so that all aggregations including them reuse one shuffle.

    If any key is hot, ``rows`` is returned unchanged and each aggregation shuffles by its own,
    more granular key. See ``salted_join`` for ``keys_from``.
    """
    is_skewed = find_hot_keys(rows if keys_from is None else keys_from, keys)
    return rows if is_skewed else rows.repartition(*keys)


class Salting:
    """Salts both sides of a join in proportion to each hot key's size. Other keys get one salt."""

    def __init__(self, stored: KeySource, keys: Sequence[str]):
        self._salts = "1"
        if hot_keys := find_hot_keys(stored, keys):
            map_entries = (
                f"{key}L, {math.ceil(SALTS_PER_PARTITION * hot_keys[key])}"
                for key in hot_keys
            )
            df = stored.rows if isinstance(stored, KeyProfile) else stored
            # Equal numbers of different widths hash differently, so cast both sides to these types.
            cast_keys = [
                f"try_cast({key} AS {dtype})" for key, dtype in df.select(*keys).dtypes
            ]
            salt_count = f"map({', '.join(map_entries)})[{_key_hash_expr(cast_keys)}]"
            self._salts = (
                f"IF({_key_hash_in_expr(cast_keys, hot_keys)}, {salt_count}, 1)"
            )
        self.join_keys = [*keys, "_salt"]

    def spread(self, rows: DataFrame, spread_by: str = "*") -> DataFrame:
        """Assign each row one of its key's salt values."""
        return rows.withColumns(
            columns(_salt=f"pmod(hash({spread_by}), {self._salts})")
        )

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        return lookup_df.withColumns(
            columns(_salt=f"explode(sequence(0, {self._salts} - 1))")
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return (
            self.spread(rows)
            .join(self.copy(lookup_df), self.join_keys, how)
            .drop("_salt")
        )


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    aliases = {key: f"other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_equal: bool = False,
    spread_by: str = "*",
    keys_from: KeySource | None = None,
) -> DataFrame:
    """Join a lookup table that grows with the data, salting hot keys across many tasks.

    Hot key detection scans ``rows``, so it should be materialized; otherwise pass its materialized
    source as ``keys_from``. ``spread_by`` must distinguish rows that share a key.
    """
    salting = Salting(rows if keys_from is None else keys_from, keys)
    salted_df = salting.spread(rows, spread_by)
    replicated_df = salting.copy(lookup_df)
    if nulls_equal:
        return null_safe_join(salted_df, replicated_df, salting.join_keys, how).drop(
            "_salt"
        )
    return salted_df.join(replicated_df, salting.join_keys, how).drop("_salt")


def dimension_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a materialized dimension table much smaller than ``rows``, e.g. a catalogue or taxonomy.

    The table is broadcast if it has at most ``max_broadcast_rows`` rows. Otherwise this falls back
    to ``salted_join``, which scans the keys of ``rows`` first so that only hot keys are replicated.
    """
    if dimension.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(dimension), list(keys), how)
    return salted_join(rows, dimension, keys, how)


def bloom_prefilter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the keys in ``lookup_df`` without shuffling it, allowing false positives.

    Broadcasts a Bloom filter of bounded size, so a subsequent exact join has little to shuffle.
    The keys must have the same types on both sides.
    """
    key_hash = _key_hash_expr(keys)
    word_index = f"pmod({key_hash}, {BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (40, 48, 56)
    )
    bloom_df = lookup_df.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bitmask})")
    )
    might_contain = F.expr(f"_word = {word_index} AND ({bitmask}) & ~_bits = 0")
    return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _estimate_hot_values(stored: DataFrame, value_expr: str) -> dict:
    if _fits_one_task(stored) or (row_count := stored.count()) <= MIN_HOT_ROWS:
        return {}
    num_partitions = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_threshold = max(row_count / min(num_partitions, MAX_HOT_KEYS), MIN_HOT_ROWS)
    fraction = min(1.0, SAMPLES_PER_PARTITION / hot_threshold)
    sample_df = stored.sample(fraction=fraction, seed=0)
    counts_df = (
        sample_df.select(*aliased_columns(key=value_expr)).groupBy("key").count()
    )
    hot_counts = counts_df.filter(F.col("count") > fraction * hot_threshold).collect()
    return {
        key: count / fraction / row_count * num_partitions
        for key, count in sorted(hot_counts)
    }


def _fits_one_task(stored: DataFrame) -> bool:
    """Return whether all rows would fit in one partition under the AQE skew threshold."""
    spark = stored.sparkSession
    skew_threshold = spark.conf.get(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    size_bytes = stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes * DECOMPRESSION_FACTOR < parse_bytes(skew_threshold)


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _key_hash_in_expr(keys: Sequence[str], hashes: Iterable[int]) -> str:
    in_list = ", ".join(f"{key_hash}L" for key_hash in hashes)
    return f"{_key_hash_expr(keys)} IN ({in_list})" if in_list else "false"
