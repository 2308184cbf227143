"""Test that encoding via a table of distinct words gives the same token IDs as SentencePiece."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from shoptrail.llm import pieces
from shoptrail.llm.blocks import ShuffleMessage
from shoptrail.llm.jobs import TOKENIZER_MODEL_FILE
from shoptrail.sources.literals import literal_table
from tests.llm import corpus


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file) -> pieces.SentencePieceModel:
    return pieces.SentencePieceModel.load(model_file)


def test_token_ids_and_decoded_texts_match_sentencepiece(spark, model, model_file):
    spacing_cases = [
        " ",
        "a ",
        " a",
        "a" + " " * 41 + "b",
        "tab\t \tx",
        "});\r\n  }\r\r",
        "▁",
        "12 3",
    ]
    rows = [
        *enumerate(spacing_cases),
        *((n, corpus.generate_text(n, 300)) for n in range(20, 60)),
    ]
    rows += corpus.edge_case_rows()
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows), "ids")
    encoded = pieces.encode(
        docs, model, add_end=True, round_trip=True, block_bytes=20_000
    )
    actual = encoded.withColumn("decoded", pieces.decode("ids", model)).collect()

    reference = SentencePieceProcessor(model_file=str(model_file))
    expected_ids = [reference.encode(text or "", add_eos=True) for _, text in rows]
    expected = [
        (row[0], tuple(ids), reference.decode(ids))
        for row, ids in zip(rows, expected_ids)
    ]
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in actual) == Counter(
        expected
    )
    assert all(
        row.decoded == row.text for row in actual
    ) and corpus.keeps_clashing_columns(actual)


def test_encode_handles_nondeterministic_row_order(spark, model):
    def shuffle_rows(batches):
        return (
            batch.take(random.sample(range(len(batch)), len(batch)))
            for batch in batches
        )

    docs = corpus.documents(
        spark, [(n, corpus.generate_text(n % 30, 50)) for n in range(60)]
    )
    encoded = pieces.encode(
        docs.mapInArrow(shuffle_rows, docs.schema), model, block_bytes=2_000
    )
    assert sorted(encoded.collect()) == sorted(pieces.encode(docs, model).collect())


def test_null_and_empty_texts_encode_to_only_bos_and_eos(spark, model):
    docs = corpus.documents(spark, [(1, None), (2, "")])
    encoded = pieces.encode(docs, model, add_begin=True, add_end=True)
    assert sorted(encoded.collect()) == [(1, [1, 2]), (2, [1, 2])]


def test_null_and_empty_ids_decode_to_empty_string(spark, model):
    encoded = literal_table(spark, [(None,), ([],)], "ids ARRAY<INT>")
    assert encoded.select(pieces.decode("ids", model)).collect() == [("",), ("",)]


def test_empty_input_returns_no_rows(spark, model):
    encoded = pieces.encode(corpus.documents(spark, []), model)
    assert encoded.select(pieces.decode("ids", model)).collect() == []


def test_each_distinct_word_is_segmented_once_across_blocks(model, monkeypatch):
    segmented = []
    original_encode = SentencePieceProcessor.encode

    def spy_encode(processor, words):
        segmented.extend(words)
        return original_encode(processor, words)

    monkeypatch.setattr(SentencePieceProcessor, "encode", spy_encode)
    requests = [[b" the", b" cat"], [b" the"], [b" dog", b" cat"]]
    messages = [
        ShuffleMessage(block, 0, (pa.array(words),), 1)
        for block, words in enumerate(requests)
    ]
    assert len(list(pieces._segment_words(model, iter(messages)))) == 3
    assert segmented == [b" the", b" cat", b" dog"]


def test_rejects_model_with_pieces_spanning_word_boundaries(model, tmp_path):
    # Patch the model so that one piece has a word boundary marker in the middle.
    patched_file = tmp_path / "spanning.model"
    patched_file.write_bytes(
        model.proto.replace("▁because".encode(), "be▁cause".encode(), 1)
    )
    with pytest.raises(ValueError, match="reaches into the next word"):
        pieces.SentencePieceModel.load(patched_file)
