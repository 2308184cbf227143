"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources in proportion to their weights. A source that would exceed
the maximum number of epochs is capped, and its excess is redistributed to the others by weight
until no source is over its cap. Each document is then repeated once per full epoch of its source,
and a seeded sample of documents fills the final, fractional epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.llm.rows import unpack_rows, pack_rows
from shoptrail.llm.texts import WORD_PATTERN
from shoptrail.operators.joins import dimension_join
from shoptrail.operators.ordering import number_rows
from shoptrail.sources.scratch import materialize

# Sum each source's sizes over 2 ** 12 ranges of the sampling key (``lot``), so that only one range
# needs sorting.
_SAMPLE_KEY_RANGE_EXPR = "shiftright(lot, 52)"


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over sorted names, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    pattern_idx = ((F.col("row_position") - 1) % len(pattern)).cast("int")
    return sources.select(
        "source", F.lit(list(map(float, pattern)))[pattern_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and ``copies``.

    The targets sum to ``budget`` times the total word count, or less if every source reaches
    ``max_epochs``. The words sampled from a source differ from its target by at most half a
    document. Rows with the same id and text count as one document for this bound and get the same
    number of copies. The plan is deterministic for a given input and seed.

    A null source is treated like any other. A source without a positive ``weight`` has target 0,
    and multiple weights for one source are summed. A null text has size 0, and a source of size 0
    is included once. Empty input returns an empty DataFrame. ``docs`` is scanned twice, so it
    should be materialized.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("neither the budget nor the number of epochs can be negative")
    derived_cols = {
        "origin": _origin(),
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "long"
        ),
        "lot": F.xxhash64(F.lit(seed), "doc_id", "text"),
    }
    rows = pack_rows(docs, **derived_cols)
    doc_sizes = materialize(rows.drop("row"))
    source_weights = weights.groupBy(_origin().alias("origin")).agg(
        *aliased_columns(weight="sum(weight)")
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(*aliased_columns(source_size="sum(size)"))
        .join(source_weights, "origin", "left")
        .withColumns(
            columns(weight="greatest(weight, 0D)", cap=f"source_size * {max_epochs}D")
        )
    )
    targets = _allocate_budget(sources, budget).withColumns(
        columns(
            epochs="coalesce(floor(try_divide(target, source_size)), int(weight > 0))"
        )
    )
    quotas = materialize(
        targets.join(_compute_sampling_cutoffs(doc_sizes, targets), "origin", "left")
    )
    copies = columns(copies="epochs + IF(lot <= last_lot, 1, 0)")
    planned = dimension_join(rows, quotas, ["origin"]).withColumns(copies)
    return unpack_rows(planned, "size", "source_size", "target", "copies")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, once per copy assigned by ``plan_mix``."""
    rows = pack_rows(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    planned = plan_mix(rows, weights, budget, max_epochs, seed)
    return unpack_rows(
        planned.selectExpr("row", "explode(array_repeat(true, int(copies)))")
    )


def _origin() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _allocate_budget(sources: DataFrame, budget: float) -> DataFrame:
    """Add ``target`` by raising the words per unit of weight until no more sources are capped."""
    words_per_weight, num_capped = 0.0, None
    while True:
        is_capped = f"weight > 0 AND cap <= weight * {words_per_weight!r}D"
        stats = sources.agg(
            *aliased_columns(
                clamped=f"count_if({is_capped})",
                to_share=f"{budget}D * sum(source_size) - sum(IF({is_capped}, cap, 0))",
                open_weight=f"sum(IF({is_capped}, 0, weight))",
            )
        ).first()
        if stats.clamped == num_capped or not stats.open_weight:
            return sources.withColumns(
                columns(target=f"least(cap, weight * {words_per_weight!r}D)")
            )
        words_per_weight = max(words_per_weight, stats.to_share / stats.open_weight)
        num_capped = stats.clamped


def _compute_sampling_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's sampling key cutoff that most closely fills its fractional epoch."""
    remainders = targets.selectExpr("origin", "target - epochs * source_size AS wanted")
    cutoff_ranges = materialize(
        doc_sizes.groupBy("origin", *aliased_columns(range=_SAMPLE_KEY_RANGE_EXPR))
        .agg(*aliased_columns(size="sum(size)"))
        .join(remainders, "origin")
        .withColumns(
            columns(through="sum(size) OVER (PARTITION BY origin ORDER BY range)")
        )
        .filter("through - size < wanted AND wanted <= through")
        .selectExpr("origin", "range", "wanted - (through - size) AS wanted")
    )
    return (
        dimension_join(
            doc_sizes.withColumns(columns(range=_SAMPLE_KEY_RANGE_EXPR)),
            cutoff_ranges,
            ["origin", "range"],
        )
        .groupBy("origin", "wanted", "range", "lot")
        .agg(*aliased_columns(size="sum(size)"))
        .withColumns(
            columns(through="sum(size) OVER (PARTITION BY origin ORDER BY lot)")
        )
        .withColumns(columns(before_range="try_subtract(shiftleft(range, 52), 1)"))
        .groupBy("origin")
        .agg(
            *aliased_columns(
                last_lot="max(IF(through - size / 2 <= wanted, lot, before_range))"
            )
        )
    )
