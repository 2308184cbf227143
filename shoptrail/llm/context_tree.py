"""Context-tree weighting (CTW) computations (Willems, Shtarkov and Tjalkens, 1995).

A byte is coded as eight binary decisions. Each decision, given the preceding bits, has a tree of
contexts: the previous byte, the previous two bytes, and so on. A node counts the zeros and ones
seen in its context. Its weighted probability is the mean of its Krichevsky-Trofimov (KT) estimate
and the product of its children's weighted probabilities, which mixes all prunings of the tree.

An n-gram is a byte and its context, packed into one integer with later bytes more significant.
N-grams that share their last two context bytes form complete subtrees, so each bucket can be
weighted independently. Only the top level, the at most 65,280 nodes at depth 1, has to be
aggregated across buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from shoptrail.llm.texts import opens_run

SUBTREE_DEPTH = 2
MAX_DEPTH = 7


class TreeLevel(NamedTuple):
    """The nodes at one depth. A key is a decision followed by a context, most recent byte first."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's log weighted probability and the mixture weight of its KT estimate."""
        log_kt = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        log_kt -= _log_gamma(self.zeros + self.ones + 1.0) + math.log(math.pi)
        if self.log_children is None:
            return log_kt, np.ones(len(log_kt))
        log_sum = np.logaddexp(log_kt, self.log_children)
        return log_sum - math.log(2), np.exp(log_kt - log_sum)

    def above(self, log_weighted: np.ndarray) -> tuple[TreeLevel, np.ndarray]:
        """Return the parent level and the index of each node's parent in it."""
        keys = self.keys >> np.uint64(8)
        is_run_start = opens_run(keys)
        parent_idx = np.cumsum(is_run_start) - 1
        sums = (
            np.bincount(parent_idx, values)
            for values in (self.zeros, self.ones, log_weighted)
        )
        return TreeLevel(keys[is_run_start], *sums), parent_idx


def get_subtree_keys(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return _extract_contexts(ngrams, depth) >> np.uint64(8 * (depth - SUBTREE_DEPTH))


def compute_top_level_contributions(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[TreeLevel]:
    """Yield the partial sums that these complete subtrees contribute to the nodes at depth 1."""
    for level, _, _ in _iter_leaf_levels(ngrams, counts, depth):
        for _ in range(depth - 1):
            level, _ = level.above(level.weigh()[0])
        yield level


def log10_probabilities(
    ngrams: np.ndarray, counts: np.ndarray, depth: int, top_level: TreeLevel
) -> np.ndarray:
    """Return log10 P(byte | context) for each n-gram. The n-grams must form complete subtrees."""
    log_probs = np.zeros(len(ngrams))
    for level, node_idx, is_one in _iter_leaf_levels(ngrams, counts, depth):
        bit_probs = np.zeros(len(ngrams))
        for current_depth in range(depth, -1, -1):
            if current_depth == 1:
                level, node_idx = (
                    top_level,
                    np.searchsorted(top_level.keys, level.keys)[node_idx],
                )
            log_weighted, kt_weight = level.weigh()
            zeros = level.zeros[node_idx]
            ones = level.ones[node_idx]
            kt_estimate = (np.where(is_one, ones, zeros) + 0.5) / (zeros + ones + 1)
            bit_probs += kt_weight[node_idx] * (kt_estimate - bit_probs)
            level, parent_idx = level.above(log_weighted)
            node_idx = parent_idx[node_idx]
        log_probs += np.log10(bit_probs)
    return log_probs


def _iter_leaf_levels(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[tuple[TreeLevel, np.ndarray, np.ndarray]]:
    """For each bit of the byte, yield the leaf level and each n-gram's leaf index and bit value."""
    shift = np.uint64(8 * depth)
    contexts = _extract_contexts(ngrams, depth)
    byte_with_sentinel = (ngrams >> shift) | np.uint64(256)
    for bit_position in range(7, -1, -1):
        decision = byte_with_sentinel >> np.uint64(bit_position + 1)
        is_one = (byte_with_sentinel >> np.uint64(bit_position)) & np.uint64(1) == 1
        keys, node_idx = np.unique((decision << shift) | contexts, return_inverse=True)
        zeros, ones = (
            np.bincount(node_idx, counts * mask) for mask in (~is_one, is_one)
        )
        yield TreeLevel(keys, zeros, ones, None), node_idx, is_one


def _extract_contexts(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return ngrams & np.uint64((1 << 8 * depth) - 1)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.fromiter(map(math.lgamma, uniques.tolist()), float, len(uniques))[codes]
