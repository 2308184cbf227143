"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.llm import (
    language_model,
    mixing,
    neighbours,
    pieces,
    quality,
    simhash,
    substrings,
    toxicity,
)
from shoptrail.llm.learning import in_fold
from shoptrail.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7
SIMHASH_PARAMS = {"shingle_words": 4, "max_distance": 4}
REPEAT_WINDOW = 20
SOURCE_WEIGHTS = (3, 1, 2)
MIX_PARAMS = {"budget": 1.5, "max_epochs": 2}
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
# These folds are scored but excluded from training, so they can be used for evaluation.
HELD_OUT_LABELS = {"fold": 1, "folds": 3}
HELD_OUT_TEXTS = {"fold": 2, "folds": 7}
# Executors buffer each batch of texts off-heap, and their Python workers hold a second copy.
ARROW_BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(docs, data_dir).score("text")
    return _select_predictions(
        docs.select("doc_id", score.alias("score")), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being preferred to one at the quality threshold."""
    docs = read_table(spark, data_dir, "documents")
    labels = _load_training_labels(spark, data_dir, "quality")
    features = materialize(
        docs.select("doc_id", quality.text_features("text").alias("measures"))
    )
    model = quality.fit_quality(
        features, quality.preferences_from_labels(features, labels)
    )
    strengths = materialize(
        features.select("doc_id", model.strength("measures").alias("strength"))
    )
    return _select_predictions(
        quality.threshold_by_quantile(strengths, labels=labels), 0.5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document adds to the training mix and its source's target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_PARAMS
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize_documents(docs, tokenizer_dir).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH_PARAMS
    )
    return groups.withColumns(
        columns(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours by inner product for every twentieth id, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = materialize(neighbours.build_index(vectors))
    return neighbours.search_index(
        index, vectors.filter(f"vec_id % {QUERY_SAMPLE_INTERVAL} = 0"), NUM_NEIGHBOURS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level model of the corpus and a word unigram baseline."""
    held_out = in_fold(**HELD_OUT_TEXTS).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out, "text")
    baseline_cols = ("n_tokens", "n_known", "train_tokens", "base_score")
    scored = language_model.score_texts(docs, training=~F.col("held_out"))
    return scored.select("doc_id", "held_out", *baseline_cols, "score", "bits_per_byte")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    deduplicated = substrings.remove_duplicate_spans(docs, REPEAT_WINDOW)
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. Also caps the session's Arrow batch size unless it is already set."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, ARROW_BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(
    docs: DataFrame, data_dir: str
) -> toxicity.FactorizationMachine:
    return toxicity.fit_toxicity(
        docs, _load_training_labels(docs.sparkSession, data_dir, "toxic")
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace ``text`` with EOS-terminated token ``ids``, and add a token count and audit digests.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    model = pieces.SentencePieceModel.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    )
    audit_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("ids").cast("ARRAY<STRING>"), " "), 256
        ),
        "decoded_sha256": F.sha2("text", 256),
    }
    encoded = pieces.encode(docs, model, add_end=True, round_trip=True)
    return encoded.withColumns(audit_cols).drop("text")


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(**HELD_OUT_LABELS))
    return labels.select("doc_id", *aliased_columns(label=label_col))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    held_out = in_fold(**HELD_OUT_LABELS).alias("held_out")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted)
