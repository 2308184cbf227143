"""Document quality scores learnt from pairwise preferences (Bradley and Terry, 1952).

A document's strength is a linear function of its features, and the probability that one document is
preferred to another is the logistic function of the difference in their strengths. Strengths are
only relative, so the quality threshold is set at a quantile of the whole corpus.

The features are language-independent surface statistics of the text. Each is modelled as a
piecewise linear function, so that both low and high values can be penalised.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.llm.learning import resolve_labels, sigmoid
from shoptrail.llm.texts import (
    Spans,
    TextBuffer,
    map_texts,
    group_indices,
    sorted_distinct,
    sum_groups,
)
from shoptrail.operators.ordering import number_rows
from shoptrail.sources.scratch import materialize

KNOT_QUANTILES = (0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.95, 0.98, 1)
# Strengths are clipped to this range and binned, which bounds the size of their histogram.
MAX_STRENGTH = 100
STEPS_PER_UNIT = 1_000


class QualityModel(NamedTuple):
    """One piecewise linear function per feature, defined by its knots and its values at them."""

    knots: list[np.ndarray]
    heights: list[np.ndarray]

    def strength(self, features: Column | str) -> Column:
        """Compute the Bradley-Terry strength from a ``text_features`` column."""

        def compute_strengths(column: pa.Array) -> pa.Array:
            contributions = map(
                np.interp, _to_matrix(column).T, self.knots, self.heights
            )
            return pa.array(
                sum(contributions, np.zeros(len(column))).clip(
                    -MAX_STRENGTH, MAX_STRENGTH
                )
            )

        return F.arrow_udf(compute_strengths, "double")(features)


def text_features(text: Column | str) -> Column:
    """Return an array of document-level features, all 0 for null or empty text."""
    return map_texts(text, _compute_features, "ARRAY<FLOAT>")


def preferences_from_labels(
    docs: DataFrame, labels: DataFrame, pairs_per_doc: int = 2, seed: int = 0
) -> DataFrame:
    """Build pairs of ids from ``docs``: a ``winner`` with ``label`` 1 and a ``loser`` with label 0.

    Each majority-class document is paired with ``pairs_per_doc`` minority-class documents, assigned
    round-robin in a seeded order. Null ids and labels are dropped, and a duplicate id takes its
    maximum label.
    """
    labels_df = materialize(resolve_labels(docs, labels))
    num_bad, num_good = labels_df.agg(
        *aliased_columns(bad="count_if(label = 0)", good="count_if(label = 1)")
    ).first()
    minority_count = min(num_bad, num_good)
    minority_label = int(num_good < num_bad)
    sort_keys = [
        F.col("label") != minority_label,
        F.xxhash64(F.lit(seed), "doc_id"),
        "doc_id",
    ]
    numbered_df = number_rows(labels_df, sort_keys)
    minority_df = numbered_df.filter(f"label = {minority_label}").selectExpr(
        "doc_id AS rival", "row_position"
    )
    pairs_df = (
        numbered_df.filter(f"label != {minority_label}")
        .withColumns(columns(turn=f"explode(sequence(1, {pairs_per_doc}))"))
        .withColumns(
            columns(
                row_position=f"(row_position * {pairs_per_doc} + turn) % {minority_count or 1} + 1"
            )
        )
        .join(minority_df, "row_position")
    )
    winner_col, loser_col = (
        ("rival", "doc_id") if minority_label else ("doc_id", "rival")
    )
    return pairs_df.select(*aliased_columns(winner=winner_col, loser=loser_col))


def fit_quality(
    features_df: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    ridge: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on a seeded sample of at most ``max_pairs`` of the ``preferences``.

    ``features_df`` has the columns ``doc_id`` and ``measures``. Pairs with a null or unknown id are
    dropped, and a duplicate id takes its maximum ``measures``. With no pairs, all strengths are 0.
    """
    sample_key = F.xxhash64(F.lit(seed), "winner", "loser")
    sample_df = (
        preferences.select("winner", "loser")
        .dropna()
        .orderBy(sample_key)
        .limit(max_pairs)
    )
    unpivoted_df = sample_df.selectExpr(
        "*", "stack(2, true, winner, false, loser) AS (wins, doc_id)"
    )
    pairs = (
        features_df.select("doc_id", "measures")
        .join(F.broadcast(unpivoted_df), "doc_id")
        .groupBy("winner", "loser")
        .agg(
            *aliased_columns(
                better="max(IF(wins, measures, NULL))",
                worse="max(IF(wins, NULL, measures))",
            )
        )
        .dropna()
        .toArrow()
        .sort_by([("winner", "ascending"), ("loser", "ascending")])
    )
    if not len(pairs):
        return QualityModel([], [])
    winners, losers = (
        _to_matrix(pairs[name].combine_chunks()) for name in ("better", "worse")
    )
    knots = list(
        map(
            np.unique,
            np.quantile(np.vstack([winners, losers]), KNOT_QUANTILES, axis=0).T,
        )
    )
    weights = _fit_logistic(
        _piecewise_linear_basis(winners, knots)
        - _piecewise_linear_basis(losers, knots),
        ridge,
    )
    weights = np.split(
        weights, np.cumsum([len(feature_knots) - 1 for feature_knots in knots])[:-1]
    )
    return QualityModel(
        knots, [np.append(0, np.cumsum(feature_weights)) for feature_weights in weights]
    )


def threshold_by_quantile(
    strengths_df: DataFrame,
    drop_share: float | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Add a ``score`` from 0 to 1 that crosses 0.5 at a global quantile of ``strength``.

    The score is the probability of being preferred to a document at that threshold. The quantile is
    either ``drop_share`` or the one that agrees best with ``labels``. Rows of equal strength are
    never split, so the fraction below the threshold is the closest that ties allow. A null strength
    gives a null score. ``strengths_df`` is scanned several times, so it should be materialized.
    """
    if (drop_share is None) == (labels is None):
        raise ValueError("give either the share to drop or labels to choose it by")
    clipped_expr = f"least(greatest(strength, -{MAX_STRENGTH}), {MAX_STRENGTH})"
    bin_cols = aliased_columns(step=f"floor({clipped_expr} * {STEPS_PER_UNIT})")
    binned_df = strengths_df.filter("strength IS NOT NULL").select("doc_id", *bin_cols)
    counts_df = binned_df.selectExpr("step", "1 AS rows", "0 AS gain")
    if labels is not None:
        labelled_df = binned_df.distinct().join(
            resolve_labels(strengths_df, labels), "doc_id"
        )
        counts_df = counts_df.union(
            labelled_df.selectExpr("step", "0", "1 - 2 * label")
        )
    histogram = (
        counts_df.groupBy("step")
        .agg(*aliased_columns(rows="sum(rows)", gain="sum(gain)"))
        .toArrow()
    )
    bins, counts, gain = (
        column.to_numpy() for column in histogram.sort_by("step").columns
    )

    # Threshold n lies below bin n. The gain is +1 for dropping a bad document and -1 for a good one.
    share_below = np.append(0, counts.cumsum() / counts.sum())
    gain_below = np.append(0, gain.cumsum())
    if drop_share is None:
        drop_share = (
            np.median(share_below[gain_below == gain_below.max()]) if gain.any() else 0
        )
    thresholds = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2]
    )
    threshold = (
        thresholds[np.abs(share_below - drop_share).argmin()] / STEPS_PER_UNIT
        if len(bins)
        else 0
    )
    return strengths_df.withColumn(
        "score", 1 / (1 + F.exp(float(threshold) - F.col("strength")))
    )


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _piecewise_linear_basis(
    features: np.ndarray, knots: list[np.ndarray]
) -> np.ndarray:
    """Expand each feature into one ramp from 0 to 1 per interval between consecutive knots."""
    ramps = (
        (x[:, None] - x_knots[:-1]) / np.diff(x_knots)
        for x, x_knots in zip(features.T, knots)
    )
    return np.hstack([ramp.clip(0, 1).astype(np.float32) for ramp in ramps])


def _fit_logistic(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise the L2-regularised pairwise logistic loss with Newton's method."""
    differences = differences.astype(float)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(differences.shape[1])
    while True:
        error_prob = sigmoid(-(differences @ weights))
        gradient = ridge * weights - error_prob @ differences
        hessian = (differences.T * (error_prob * (1 - error_prob))) @ differences
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-8:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step


def _compute_features(column: pa.Array) -> pa.Array:
    texts = TextBuffer.of(column)
    text_sizes = np.diff(texts.bounds)
    words = texts.words()
    lines = texts.runs(texts.data != ord("\n"))
    byte_bins = group_indices(texts.bounds) * 256 + texts.data
    byte_counts = np.bincount(byte_bins, minlength=256 * len(text_sizes)).reshape(
        -1, 256
    )
    byte_ratios = _safe_ratio(byte_counts, text_sizes[:, None])
    word_count = np.diff(words.bounds)
    line_count = np.diff(lines.bounds)
    hashes = words.hashes()
    word_sizes = words.ends - words.starts
    mean_over_words = partial(_mean_per_text, words)

    def char_ratio(characters: str) -> np.ndarray:
        return byte_ratios[:, list(characters.encode())].sum(axis=1)

    def char_range_ratio(first: str, last: str) -> np.ndarray:
        return byte_ratios[:, ord(first) : ord(last) + 1].sum(axis=1)

    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][word_count > 0]] = 0
    features = {
        "length": np.log1p(word_count),
        "words per line": np.log1p(_safe_ratio(word_count, line_count)),
        "lower-case letters": char_range_ratio("a", "z")
        + char_range_ratio("\x80", "\xff"),
        "capitals": char_range_ratio("A", "Z"),
        "digits": char_range_ratio("0", "9"),
        "white space": char_ratio(" \t\n\v\f\r"),
        "full stops": char_ratio("."),
        "commas": char_ratio(",;:"),
        "exclamations": char_ratio("!?"),
        "symbols": char_ratio("#$%&*+=@^_~\\/"),
        "markup": char_ratio("|<>[]{}"),
        "byte entropy": -(byte_ratios * np.log(np.maximum(byte_ratios, 1e-12))).sum(
            axis=1
        ),
        "word length": mean_over_words(word_sizes),
        "short words": mean_over_words(word_sizes <= 3),
        "overlong words": mean_over_words(word_sizes > 20),
        "words said twice in a row": mean_over_words(hashes == prev_hashes),
        "repeated words": _duplicate_ratio(words, hashes),
        "repeated word pairs": _duplicate_ratio(
            words, prev_hashes * np.uint64(31) + hashes
        ),
        "repeated lines": _duplicate_ratio(lines, lines.hashes()),
        "finished lines": _mean_per_text(
            lines, np.isin(texts.data[lines.ends - 1], list(b'.!?"'))
        ),
    }
    matrix = np.column_stack(list(features.values())).astype(np.float32)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(features)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _mean_per_text(spans: Spans, values: np.ndarray) -> np.ndarray:
    return _safe_ratio(sum_groups(values, spans.bounds), np.diff(spans.bounds))


def _duplicate_ratio(spans: Spans, hashes: np.ndarray) -> np.ndarray:
    keys = sorted_distinct(
        group_indices(spans.bounds) << 44 | (hashes >> np.uint64(20)).view(np.int64)
    )
    counts = np.diff(spans.bounds)
    return _safe_ratio(counts - np.bincount(keys >> 44, minlength=len(counts)), counts)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
