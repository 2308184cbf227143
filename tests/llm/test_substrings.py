"""Anchor-based substring deduplication must match a brute-force comparison of all windows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from shoptrail.llm import jobs
from shoptrail.llm.substrings import deduplicate_substrings, remove_duplicate_spans
from tests.compare import assert_same_rows, run_reference_sql
from tests.llm import corpus


def brute_force_substring_dedup(rows: list[tuple], window: int) -> Counter:
    """Return a Counter of (doc_id, removed word indices, remaining words) over all rows."""
    tokenized_docs = [(doc_id, corpus.split_words(text)) for doc_id, text in rows]

    def iter_windows(doc_id, words):
        sort_key = math.inf if doc_id is None else doc_id
        for start in range(len(words) - window + 1):
            yield tuple(words[start : start + window]), (sort_key, start)

    first_occurrence = {}
    for doc in tokenized_docs:
        for ngram, position in iter_windows(*doc):
            first_occurrence[ngram] = min(
                position, first_occurrence.get(ngram, position)
            )
    results = Counter()
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            pos[1]
            for ngram, pos in iter_windows(doc_id, words)
            if pos > first_occurrence[ngram]
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc_id, tuple(sorted(removed_indices)), remaining_words] += 1
    return results


def generate_overlapping_documents(seed: int) -> list[tuple]:
    """Generate documents from overlapping spans of one source text, at arbitrary offsets."""
    rng = random.Random(seed)
    source_words = corpus.split_words(corpus.generate_text(seed, 900))
    rows = []
    for doc_id in rng.sample(range(120), 120):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(len(source_words))
            words += source_words[start : start + rng.randint(8, 32)]
            words += corpus.split_words(
                corpus.generate_text(rng.getrandbits(30), rng.randint(0, 12))
            )
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("window", [20, 7, 1])
def test_removed_spans_match_brute_force(spark, window):
    duplicate_rows = [(200 + i, corpus.generate_text(1, 30)) for i in range(70)]
    rows = (
        generate_overlapping_documents(window)
        + duplicate_rows
        + corpus.edge_case_rows()
        + [(None, corpus.generate_text(1, 30))]
    )
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, rows), "n_words")
    actual = remove_duplicate_spans(docs_df, window, block_bytes=12_000).collect()

    def check_and_normalize_row(row):
        removed_indices = tuple(i for span in row.removed for i in range(*span))
        assert (
            row.n_removed
            == len(removed_indices)
            == row.n_words - len(corpus.split_words(row.text))
        )
        assert all(a.stop < b.start for a, b in zip(row.removed, row.removed[1:]))
        return row.doc_id, removed_indices, tuple(corpus.split_words(row.text))

    assert Counter(map(check_and_normalize_row, actual)) == brute_force_substring_dedup(
        rows, window
    )
    assert corpus.keeps_clashing_columns(actual)


def test_removes_only_duplicate_words_and_their_trailing_whitespace(spark):
    rows = [(1, " a\tb  c\n"), (2, "x\n\na b\nc  y "), (3, "a b c")]
    rows += [(4, None), (5, " "), (6, "a b")]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, rows), "n_words")
    deduplicated_df = deduplicate_substrings(docs_df, window=3)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and corpus.keeps_clashing_columns(
        actual, "n_words"
    )
    assert sorted(row[:2] for row in actual) == [rows[0], (2, "x\n\ny "), *rows[3:]]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(corpus.documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_root):
    sample_dir = data_root / "sf0.001"
    expected = run_reference_sql("repeated_passages", sample_dir)
    assert_same_rows(jobs.repeated_passages(spark, str(sample_dir)), expected)
