"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a small vector of latent factors. A text's logit sums its term weights
and the pairwise dot products of their factors, so the model can learn that an insult and the name
of a group are toxic together even when neither is toxic alone.

Terms are lowercased words without punctuation, plus their byte prefixes, which inflected forms
share. A term that is predictive of the label, alone or in a pair, keeps its full value regardless
of text length. Other terms are normalised by the term count, so length alone is not a signal.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.llm.learning import resolve_labels, sigmoid
from shoptrail.llm.texts import (
    TextBuffer,
    sizes_to_offsets,
    map_texts,
    group_indices,
    positions_in_group,
    sorted_distinct,
    sum_groups,
)
from shoptrail.sources.scratch import materialize

PREFIX_LENGTHS = range(4, 9)
# Log-likelihood ratio at which a term's salience is 0.5. One term in 10,000 reaches it by chance.
EVIDENCE_THRESHOLD = 15
# Number of most frequent terms that are also tested for pairwise interactions.
MAX_PAIRED_TERMS = 512

_SAMPLE_SCHEMA = pa.schema(
    {"turn": pa.int32(), "label": pa.int32(), "terms": pa.list_(pa.int32())}
)


class TrainingConfig(NamedTuple):
    """Training hyperparameters. The sample is capped at ``max_rows`` texts and ``max_terms`` terms."""

    max_rows: int = 20_000
    max_terms: int = 8_000_000
    hash_bits: int = 20
    factors: int = 4
    steps: int = 300
    rows_per_step: int = 48
    learning_rate: float = 2.0
    seed: int = 0


class FactorizationMachine(NamedTuple):
    """Parameters for hashed terms seen in multiple training texts. Row 0 is out-of-vocabulary."""

    hash_bits: int
    terms: np.ndarray
    salience: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts use only the bias."""
        return map_texts(
            text, partial(_score_batch, self, _build_term_index(self)), "double"
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Fit the model to a seeded sample of the ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1.

    The sample is class-balanced where possible, and the bias is then corrected to the true class
    prior. Rows with a null id or label are dropped, and duplicate ids are deduplicated to their
    maximum label. Without labels, every text scores 0.5.

    Training runs in a single task on a sample bounded by ``training``. Only the model is collected.
    """
    resolved_labels = materialize(resolve_labels(docs, labels))
    toxic_count, row_count = resolved_labels.agg(
        *aliased_columns(toxic="count_if(label = 1)", rows="count(*)")
    ).first()
    fit = partial(_fit_sample, training, _log_odds(toxic_count, row_count))
    (model_row,) = (
        _sample_training_docs(docs, resolved_labels, training)
        .coalesce(1)
        .mapInArrow(fit, "model BINARY")
        .collect()
    )
    return FactorizationMachine(*pickle.loads(model_row.model))


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float
) -> DataFrame:
    """Filter ``docs`` to the rows whose ``text`` scores below ``threshold``."""
    return docs.filter(model.score("text") < threshold)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    hashed_labels = labels.withColumns(
        columns(lot=f"xxhash64({training.seed}, doc_id)")
    )
    non_toxic, toxic = (
        hashed_labels.filter(f"label = {label}")
        .orderBy("lot")
        .limit(training.max_rows // 2)
        for label in (0, 1)
    )
    rank_column = columns(turn="row_number() OVER (PARTITION BY label ORDER BY lot)")
    sampled_labels = F.broadcast(non_toxic.union(toxic).withColumns(rank_column))
    terms = map_texts(
        "text", partial(_hash_terms_to_list_array, training.hash_bits), "ARRAY<INT>"
    )
    sample = materialize(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("turn", "label", terms.alias("terms"))
        .groupBy("turn", "label")
        .agg(*aliased_columns(terms="max(terms)"))
    )
    sizes = sample.selectExpr("turn", "size(terms) AS size").toArrow()
    cumulative_terms = np.cumsum(
        np.bincount(sizes["turn"].to_numpy(), sizes["size"].to_numpy())
    )
    return sample.filter(
        f"turn < {np.searchsorted(cumulative_terms, training.max_terms, 'right')}"
    )


def _fit_sample(
    training: TrainingConfig, true_odds: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    terms, bounds, labels = _collect_in_sample_order(batches)
    # The Python worker is reused for scoring, and Arrow would otherwise retain the sample's memory.
    pa.default_memory_pool().release_unused()
    model = _fit(terms, bounds, labels, training)
    model = model._replace(
        bias=model.bias + true_odds - _log_odds(labels.sum(), len(labels))
    )
    yield pa.record_batch({"model": [pickle.dumps(tuple(model))]})


def _collect_in_sample_order(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, ...]:
    """Return the sample's flattened terms, per-text offsets and labels."""
    sample = pa.Table.from_batches(
        (batch.cast(_SAMPLE_SCHEMA) for batch in batches), _SAMPLE_SCHEMA
    )
    sample = sample.sort_by([("turn", "ascending"), ("label", "ascending")])
    terms = pc.list_flatten(sample["terms"])
    sizes = pc.list_value_length(sample["terms"])
    return (
        terms.to_numpy().copy(),
        sizes_to_offsets(sizes.to_numpy()),
        sample["label"].to_numpy(),
    )


def _hash_terms(hash_bits: int, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed terms of each text, flattened, and the per-text offsets."""
    texts = TextBuffer.of(pc.utf8_lower(column))
    words = texts.runs(
        texts.within("a", "z") | texts.within("0", "9") | (texts.data >= 0x80)
    )
    doc_keys = group_indices(words.bounds) << hash_bits
    shift = np.uint64(64 - hash_bits)
    keys = [doc_keys | (words.hashes() >> shift).view(np.int64)]
    for prefix_len in PREFIX_LENGTHS:
        long_words = np.flatnonzero(words.ends - words.starts > prefix_len)
        prefixes = words._replace(
            starts=words.starts[long_words], ends=words.starts[long_words] + prefix_len
        )
        keys.append(doc_keys[long_words] | (prefixes.hashes() >> shift).view(np.int64))
    keys = sorted_distinct(np.concatenate(keys))
    bounds = np.searchsorted(keys, np.arange(len(column) + 1) << hash_bits)
    return (keys & ((1 << hash_bits) - 1)).astype(np.int32), bounds


def _hash_terms_to_list_array(hash_bits: int, column: pa.Array) -> pa.Array:
    terms, bounds = _hash_terms(hash_bits, column)
    return pa.ListArray.from_arrays(bounds.astype(np.int32), terms)


def _build_term_index(model: FactorizationMachine) -> np.ndarray:
    row_of_term = np.zeros(1 << model.hash_bits, np.int32)
    row_of_term[model.terms] = np.arange(1, len(model.terms) + 1)
    return row_of_term


def _score_batch(
    model: FactorizationMachine, row_of_term: np.ndarray, column: pa.Array
) -> pa.Array:
    terms, bounds = _hash_terms(model.hash_bits, column)
    return pa.array(sigmoid(_forward(model, row_of_term[terms], bounds)[0]))


def _forward(
    model: FactorizationMachine, term_rows: np.ndarray, bounds: np.ndarray
) -> tuple:
    """Return each text's logit, plus the intermediate feature values, scaled factors and sums."""
    term_counts = np.diff(bounds)
    min_values = np.repeat(
        1 / np.maximum(term_counts, 1).astype(np.float32), term_counts
    )
    feature_values = np.maximum(model.salience[term_rows], min_values)
    scaled_factors = model.factors.take(term_rows, axis=0) * feature_values[:, None]
    factor_sums = sum_groups(scaled_factors, bounds)
    # The pairwise interactions sum to (square of the sum - sum of the squares) / 2.
    term_scores = (
        model.weights[term_rows] * feature_values
        - np.einsum("ij,ij->i", scaled_factors, scaled_factors) / 2
    )
    logits = (
        model.bias + sum_groups(term_scores, bounds) + (factor_sums**2).sum(axis=1) / 2
    )
    return logits, feature_values, scaled_factors, factor_sums


def _fit(
    terms: np.ndarray, bounds: np.ndarray, labels: np.ndarray, training: TrainingConfig
) -> FactorizationMachine:
    """Minimise the logistic loss with AdaGrad on random mini-batches."""
    rng = np.random.default_rng(training.seed)
    model = _init_model(terms, bounds, labels, training, rng)
    row_of_term = _build_term_index(model)
    term_counts = np.diff(bounds)
    bias_sq_grad_sum = 1.0
    sq_grad_sums = np.full((2, len(model.weights)), 0.01)
    for _ in range(training.steps if len(labels) else 0):
        batch = rng.integers(len(labels), size=training.rows_per_step)
        batch_bounds = sizes_to_offsets(term_counts[batch])
        doc_indices = group_indices(batch_bounds)
        term_rows = row_of_term[
            terms[bounds[batch][doc_indices] + positions_in_group(batch_bounds)]
        ]
        logits, feature_values, scaled_factors, factor_sums = _forward(
            model, term_rows, batch_bounds
        )
        errors = sigmoid(logits) - labels[batch]

        term_grads = errors[doc_indices] * feature_values
        active_rows, inverse = np.unique(term_rows, return_inverse=True)
        weight_grad = np.bincount(inverse, term_grads)
        factor_grad = np.zeros((len(active_rows), training.factors))
        for factor, other_terms_sum in enumerate(
            (factor_sums[doc_indices] - scaled_factors).T
        ):
            factor_grad[:, factor] = np.bincount(inverse, term_grads * other_terms_sum)
        sq_grad_sums[:, active_rows] += weight_grad**2, (factor_grad**2).sum(axis=1)
        weight_lr, factor_lr = training.learning_rate / np.sqrt(
            sq_grad_sums[:, active_rows]
        )
        model.weights[active_rows] -= weight_lr * weight_grad
        model.factors[active_rows] -= 0.2 * factor_lr[:, None] * factor_grad
        bias_sq_grad_sum += errors.sum() ** 2
        bias_step = training.learning_rate * errors.sum() / np.sqrt(bias_sq_grad_sum)
        model = model._replace(bias=model.bias - bias_step)
    return model


def _init_model(
    terms: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> FactorizationMachine:
    doc_freq, toxic_freq = np.zeros((2, 1 << training.hash_bits), np.int32)
    for start, stop, label in zip(bounds, bounds[1:], labels):
        doc_freq[terms[start:stop]] += 1
        toxic_freq[terms[start:stop]] += label
    vocab = np.flatnonzero(doc_freq > 1).astype(np.int32)
    evidence = _log_likelihood_ratio(
        toxic_freq[vocab], doc_freq[vocab], labels.sum(), len(labels)
    )
    top_indices = np.argsort(-doc_freq[vocab], kind="stable")[:MAX_PAIRED_TERMS]
    # There are far more pairs than terms to test, so a pair needs twice the evidence.
    pair_evidence = _pairwise_evidence(vocab[top_indices], terms, bounds, labels) / 2
    evidence[top_indices] = np.maximum(evidence[top_indices], pair_evidence)
    factors = rng.normal(0, 0.05, (len(vocab) + 1, training.factors)).astype(np.float32)
    factors[0] = 0
    return FactorizationMachine(
        hash_bits=training.hash_bits,
        terms=vocab,
        salience=np.append(0, sigmoid((evidence - EVIDENCE_THRESHOLD) / 2)).astype(
            np.float32
        ),
        bias=_log_odds(labels.sum(), len(labels)),
        weights=np.zeros(len(vocab) + 1, np.float32),
        factors=factors,
    )


def _pairwise_evidence(
    top_terms: np.ndarray, terms: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Score each frequent term by its best pair, using the lower of the two conditional LLRs."""
    doc_term_matrix = np.zeros((len(labels), len(top_terms)), np.float32)
    for doc_index, doc_terms in enumerate(np.split(terms, bounds[1:])[:-1]):
        doc_term_matrix[doc_index] = doc_terms.searchsorted(
            top_terms, "right"
        ) > doc_terms.searchsorted(top_terms)
    pair_freq, toxic_pair_freq = (
        (matrix.T @ matrix).astype(float)
        for matrix in (doc_term_matrix, doc_term_matrix[labels == 1])
    )
    conditional_llr = _log_likelihood_ratio(
        toxic_pair_freq, pair_freq, toxic_pair_freq.diagonal(), pair_freq.diagonal()
    )
    return np.minimum(conditional_llr, conditional_llr.T).max(axis=1, initial=0)


def _log_likelihood_ratio(
    toxic_freq: np.ndarray, doc_freq: np.ndarray, toxic_count: int, doc_count: int
) -> np.ndarray:
    """Return the G-test statistic comparing the toxicity rates of texts with and without a term."""
    alt_log_likelihood = _log_likelihood(toxic_freq, doc_freq)
    alt_log_likelihood += _log_likelihood(
        toxic_count - toxic_freq, doc_count - doc_freq
    )
    return 2 * (alt_log_likelihood - _log_likelihood(toxic_count, doc_count))


def _log_likelihood(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the maximum Bernoulli log-likelihood of ``positives`` out of ``total`` trials."""
    return sum(
        n * np.log(np.maximum(n, 1) / np.maximum(total, 1))
        for n in (positives, total - positives)
    )


def _log_odds(positives: int, total: int) -> float:
    return float(np.log((positives + 1) / (total - positives + 1)))
