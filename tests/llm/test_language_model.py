"""Test the distributed language models against a sequential context tree and unigram counts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm.language_model import score_texts
from tests.llm import corpus


class ReferenceContextTree:
    """Textbook context tree weighting: each bit updates the nodes along its context path."""

    def __init__(self, depth: int, texts: list[str | None]):
        self.depth, self.counts = depth, Counter()
        self.own, self.children, self.weighted = (defaultdict(float) for _ in range(3))
        for text in texts:
            for path, bit in self.decisions(text):
                for node, *values in self.after(path, bit):
                    self.own[node], self.children[node], self.weighted[node] = values
                    self.counts[node, bit] += 1

    def decisions(self, text: str | None):
        data = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for n, bit in enumerate(bits):
                yield [
                    (bits[:n], data[pos - d : pos]) for d in range(self.depth, -1, -1)
                ], bit

    def after(self, path: list, bit: str) -> list[tuple]:
        updates, delta = [], 0
        for node in path:
            total = self.counts[node, "0"] + self.counts[node, "1"]
            estimate = self.own[node] + math.log(
                (self.counts[node, bit] + 0.5) / (total + 1)
            )
            children = self.children[node] + delta
            weighted = (
                np.logaddexp(estimate, children) - math.log(2) if updates else estimate
            )
            delta = weighted - self.weighted[node]
            updates.append((node, estimate, children, weighted))
        return updates

    def log10_probability(self, text: str | None) -> float:
        roots = (self.after(path, bit)[-1] for path, bit in self.decisions(text))
        return sum(
            weighted - self.weighted[root] for root, *_, weighted in roots
        ) / math.log(10)


def collect_scores(spark, rows: list[tuple], **options) -> list:
    docs = corpus.documents(spark, rows).withColumn("original", F.col("text"))
    docs = corpus.with_clashing_columns(docs, "score", "n_known")
    return score_texts(docs, F.col("doc_id") % 2 == 0, **options).collect()


def training_texts(rows: list[tuple]) -> list[str | None]:
    return [text for doc_id, text in rows if doc_id is not None and doc_id % 2 == 0]


@pytest.mark.parametrize("depth", [2, 4, 7])
def test_scores_match_sequential_context_tree(spark, depth):
    rows = [(n, corpus.generate_text(n, 20)) for n in range(8)]
    rows += [
        (doc_id, text and text[:120])
        for doc_id, text in corpus.edge_case_rows(long_words=20)
    ]
    actual = collect_scores(spark, rows, depth=depth, block_bytes=600)
    tree = ReferenceContextTree(depth, training_texts(rows))
    assert Counter((row.doc_id, row.original) for row in actual) == Counter(rows)
    for row in actual:
        assert row.score == pytest.approx(
            tree.log10_probability(row.original), rel=1e-6
        )
        num_bytes = len((row.original or "").encode()) + 1
        assert row.bits_per_byte == pytest.approx(
            -row.score * math.log2(10) / num_bytes
        )


def test_baseline_matches_unigram_counts_and_noise_has_highest_bits_per_byte(spark):
    # Synthetic noise made by shuffling characters.
    noise = "".join(random.Random(0).sample(corpus.generate_text(1, 200), 1_000))
    rows = (
        [(n, corpus.generate_text(n, 200)) for n in range(100)]
        + [(101, noise)]
        + corpus.edge_case_rows()
    )
    actual = collect_scores(spark, rows, block_bytes=30_000)

    def tokenize(text):
        return [*corpus.split_words(text, lower=True), None]

    counts = Counter(token for text in training_texts(rows) for token in tokenize(text))
    for row in actual:
        token_counts = [counts[token] for token in tokenize(row.original)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == counts.total()
        probabilities = (np.array(token_counts) + 1) / (
            counts.total() + len(counts) + 1
        )
        assert row.base_score == pytest.approx(np.log10(probabilities).sum())
    held_out = {
        row.doc_id: row.bits_per_byte
        for row in actual
        if row.doc_id in range(1, 102, 2)
    }
    assert held_out.pop(101) > 2 * max(held_out.values())
    assert len(actual) == len(rows) and corpus.keeps_clashing_columns(actual)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = collect_scores(spark, [(1, "some words")])
    assert (row.bits_per_byte, row.train_tokens, row.n_known) == (
        pytest.approx(8),
        0,
        0,
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_scores(spark, []) == []
