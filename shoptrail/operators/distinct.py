"""Distinct counts and deduplication with partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, format_per_column, aliased_columns

BITS_PER_MASK = 63


def distinct_counts(
    df: DataFrame,
    group_columns: Sequence[str],
    counts: Mapping[str, Mapping[str, str]],
    sums: Mapping[str, str] | None = None,
    subtotals: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Count, per group, the distinct non-null IDs that have a row meeting each condition.

    Spark evaluates ``count(DISTINCT IF(condition, id, NULL))`` by expanding the input once per
    count. This expands each row once per ID column instead and encodes its conditions as a bitmask,
    which is OR-ed per group and ID and then counted. Both steps use partial aggregation and the
    first is also keyed by ID, so neither a hot ID nor a hot group overloads a single task.

    Args:
        group_columns: The grouping columns.
        counts: For each string ID column, a mapping of output name to condition.
        sums: Expressions to sum over all rows of the group, keyed by output name.
        subtotals: Subsets of ``group_columns`` to use as grouping sets. Columns outside a subset
            are null, and the added ``subtotal`` column holds the index of the subset.
    """
    sums = sums or {}
    count_specs = [
        (id_column, name, condition)
        for id_column, conditions in counts.items()
        for name, condition in conditions.items()
    ]
    bit_assignments = {
        name: (f"mask_{i // BITS_PER_MASK}", 1 << i % BITS_PER_MASK)
        for i, (_, name, _) in enumerate(count_specs)
    }
    mask_columns = list(dict.fromkeys(mask for mask, _ in bit_assignments.values()))

    def build_mask_expr(id_column: str, mask: str) -> str:
        bit_exprs = [
            f"IF({condition}, {bit_assignments[name][1]}L, 0L)"
            for spec_id_column, name, condition in count_specs
            if spec_id_column == id_column and bit_assignments[name][0] == mask
        ]
        return f"IF({id_column} IS NULL, 0L, {' | '.join(bit_exprs) or '0L'})"

    def case_by_copy(branches: Sequence[str]) -> str:
        return f"CASE copy {' '.join(f'WHEN {i} THEN {sql}' for i, sql in enumerate(branches))} END"

    copy_index = f"explode(sequence(0, {len(counts) - 1}))" if len(counts) > 1 else "0"
    expanded_df = df.withColumns(columns(copy=copy_index)).select(
        *group_columns,
        *aliased_columns(
            member=case_by_copy(list(counts)),
            **{
                mask: case_by_copy(
                    [build_mask_expr(id_column, mask) for id_column in counts]
                )
                for mask in mask_columns
            },
            **{name: case_by_copy([sql]) for name, sql in sums.items()},
        ),
    )
    per_id_aggs = aliased_columns(
        **format_per_column("bit_or({})", mask_columns),
        **format_per_column("sum({})", sums),
    )
    per_id_df = expanded_df.groupBy(*group_columns, "member").agg(*per_id_aggs)
    if subtotals is not None:
        per_id_df = _expand_subtotals(per_id_df, group_columns, subtotals)
        group_columns = ["subtotal", *group_columns]
        per_id_df = per_id_df.groupBy(*group_columns, "member").agg(*per_id_aggs)
    count_exprs = {
        name: f"count_if(({mask} & {bit}L) != 0)"
        for name, (mask, bit) in bit_assignments.items()
    }
    return per_id_df.groupBy(*group_columns).agg(
        *aliased_columns(**count_exprs, **format_per_column("sum({})", sums))
    )


def first_occurrences(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream of flat rows, emitting each in the first micro-batch that contains it.

    On a stream, ``dropDuplicates`` shuffles every row, so all duplicates of a hot row would reach
    one task. Deduplicating each Arrow batch first avoids this and saves state store lookups.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def _expand_subtotals(
    per_id_df: DataFrame,
    group_columns: Sequence[str],
    subtotals: Sequence[Sequence[str]],
) -> DataFrame:
    """Replicate each row per grouping set, after repartitioning so the copies are not shuffled.

    At this point each ID has at most one row per finest-grained group, however many input rows it had.
    """
    group_exprs = {}
    for name in group_columns:
        subtotal_conditions = [
            f"subtotal = {i}" for i, subset in enumerate(subtotals) if name in subset
        ]
        group_exprs[name] = (
            f"IF({' OR '.join(subtotal_conditions) or 'false'}, {name}, NULL)"
        )
    subtotal_index = columns(subtotal=f"explode(sequence(0, {len(subtotals) - 1}))")
    return (
        per_id_df.repartition("member")
        .withColumns(subtotal_index)
        .withColumns(columns(**group_exprs))
    )
