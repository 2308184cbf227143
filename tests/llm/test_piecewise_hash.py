"""Test piecewise hashes against a byte-by-byte reference and check their similarity after edits."""

from __future__ import annotations

import base64

import numpy as np
import pytest

from shoptrail.llm.piecewise_hash import fingerprint_similarity, piecewise_hash
from shoptrail.llm.texts import splitmix64
from shoptrail.sources.literals import literal_table
from tests.llm import corpus


def reference_piecewise_hash(text: str | None) -> str:
    data = b"\xff" * 6 + (text or "").encode()
    windows = [
        int.from_bytes(data[n : n + 7], "little") + 1 for n in range(len(data) - 6)
    ]
    rolling = splitmix64(np.array(windows, np.uint64)).tolist()

    def signature(level: int) -> str:
        ends = [
            n + 1
            for n, h in enumerate(rolling)
            if h % 2**level == 0 or n + 1 == len(rolling)
        ]
        sums = [
            (sum(rolling[a:b]) + level) % 2**64 for a, b in zip([0, *ends], ends[:65])
        ]
        hashes = splitmix64(np.array(sums, np.uint64)).tolist()
        return "".join(chr(base64.b64encode(h.to_bytes(8))[0]) for h in hashes)

    level = next(level for level in range(64) if len(signature(level)) <= 64)
    return f"{2**level}:{signature(level)}:{signature(level + 1)}"


def test_fingerprints_match_reference_implementation(spark):
    rows = corpus.edge_case_rows() + [
        (n, corpus.generate_text(n, n * n)) for n in range(20)
    ]
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows))
    actual = docs.withColumn("fingerprint", piecewise_hash("text")).collect()
    assert [row.fingerprint for row in actual] == [
        reference_piecewise_hash(text) for _, text in rows
    ]
    assert actual[0].fingerprint == "1::" and corpus.keeps_clashing_columns(actual)


def test_similarity_is_high_for_edited_texts_and_low_for_unrelated_texts(spark):
    texts = [corpus.generate_text(n, 100 + 200 * n) for n in range(30)]
    rows = [
        (
            text,
            text[: len(text) // 3] + "an insertion" + text[len(text) // 3 :],
            text[40:],
            other,
        )
        for text, other in zip(texts, texts[1:])
    ]
    df = literal_table(
        spark, rows, "text STRING, grown STRING, cut STRING, other STRING"
    )
    fingerprints = df.select(*(piecewise_hash(name).alias(name) for name in df.columns))
    scores = fingerprints.select(
        *(fingerprint_similarity("text", name) for name in df.columns)
    )
    identical, inserted, truncated, unrelated = zip(*scores.collect())
    assert (
        set(identical) == {1}
        and min(inserted + truncated) > 0.75
        and max(unrelated) < 0.2
    )


def test_similarity_uses_edit_distance_at_common_block_size(spark):
    cases = [
        ("8:abcdefgh:wxyz", "8:abcdefXh:0123", 7 / 8),
        ("8:abcdefgh:vwxyz", "8:abcdXXXX:wxyz", 4 / 5),
        ("8:abcdefgh:vwxyz", "16:vwxyzz:12", 5 / 6),
        ("16:vwxyzz:12", "8:abcdefgh:vwxyz", 5 / 6),
        ("8:abcdefgh:wxyz", "32:abcdefgh:wxyz", 0),
        ("8:abcXefgX:", "8:abcdefgh:", 0),
        ("1::", "1::", 1),
        ("1::", "1:abcd:ab", 0),
        ("1::", None, None),
    ]
    df = literal_table(spark, cases, "one STRING, other STRING, expected DOUBLE")
    for actual, expected in df.select(
        fingerprint_similarity("one", "other"), "expected"
    ).collect():
        assert actual == pytest.approx(expected)


def test_empty_input_returns_no_rows(spark):
    assert corpus.documents(spark, []).select(piecewise_hash("text")).collect() == []
