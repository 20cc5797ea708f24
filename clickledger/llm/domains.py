"""A classifier that predicts each document's probability distribution over a few domains."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from clickledger.llm.tasks import map_partitions
from clickledger.llm.texts import doc_id, doc_key, text_bytes

TRAINING_ROWS = 5_000

_WORD_FEATURES = 1 << 18
_NUM_FEATURES = _WORD_FEATURES + 256
_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
# Feature selection: the maximum number of word features and their minimum chi-square score.
_MAX_WORD_FEATURES = 1024
_MIN_FEATURE_SCORE = 25.0
_L2_PENALTY = 0.05
_NUM_ITERATIONS = 400


def _extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse indices and values: hashed word indicators and scaled sqrt byte frequencies."""
    words = set(text.lower().translate(_PUNCTUATION_TO_SPACE).split())
    word_indices = np.fromiter(map(crc32, words), np.int64, len(words)) % _WORD_FEATURES
    byte_counts = np.bincount(np.frombuffer(text, np.uint8))
    byte_indices = np.flatnonzero(byte_counts)
    byte_features = 4 * np.sqrt(byte_counts[byte_indices] / max(len(text), 1))
    return np.append(word_indices, byte_indices + _WORD_FEATURES), np.append(
        np.ones(len(word_indices)), byte_features
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression. Model size depends only on the number of domains."""

    domains: list[str]
    weights: np.ndarray
    intercepts: np.ndarray

    def posterior(self, text: bytes) -> np.ndarray:
        indices, values = _extract_features(text)
        return _softmax(values @ self.weights[indices] + self.intercepts)

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, doc_key, n_tokens`` and the ``posterior`` in the order of ``domains``.

        Tokens are split on ASCII whitespace.
        """

        def predict(records: Iterator[tuple]) -> Iterator[tuple]:
            for document_id, key, text in records:
                yield document_id, key, len(text.split()), self.posterior(text)

        schema = (
            "doc_id bigint, doc_key string, n_tokens bigint, posterior array<double>"
        )
        return map_partitions(
            docs.select(doc_id(), doc_key(), text_bytes()), predict, schema
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return domains and features of up to ``max_rows`` hash-sampled documents in one partition."""
    doc_labels = labels.groupBy(doc_id()).agg(
        F.min(col("domain").cast("string")).alias("domain")
    )
    labelled = doc_labels.dropna().join(docs.select(doc_id()), "doc_id", "left_semi")
    sampled = labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select(doc_id(), text_bytes().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    texts = texts.groupBy(xxhash64("doc_id").alias("draw"), "domain").agg(F.max("text"))

    def featurize(records: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (id_hash, domain, *_extract_features(text))
            for id_hash, domain, text in records
        )

    schema = "draw bigint, domain string, places array<int>, values array<float>"
    features = map_partitions(texts, featurize, schema)
    return features.repartition(1).sortWithinPartitions("draw").drop("draw")


def _select_features(samples: list[tuple], domains: list[str]) -> np.ndarray:
    """Return the indices of the top word features by chi-square score, plus all byte features.

    Excluding the long tail of rare words keeps posteriors calibrated.
    """
    observed = np.zeros((_WORD_FEATURES, len(domains)))
    for domain, indices, _ in samples:
        observed[indices[indices < _WORD_FEATURES], domains.index(domain)] += 1
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    chi2 = ((observed - expected) ** 2 / (expected + 1)).sum(axis=1)
    top_k = np.argsort(-chi2, kind="stable")[:_MAX_WORD_FEATURES]
    return np.append(
        top_k[chi2[top_k] >= _MIN_FEATURE_SCORE], range(_WORD_FEATURES, _NUM_FEATURES)
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize L2-regularized log loss using Nesterov acceleration and Böhning's Hessian bound."""
    # LU-based inversion can deadlock in OpenBLAS after a fork, and Spark forks its Python workers.
    eigenvalues, eigenvectors = np.linalg.eigh(features.T @ features / 2)
    preconditioner = eigenvectors / (eigenvalues + _L2_PENALTY) @ eigenvectors.T
    weights = prev_weights = np.zeros((features.shape[1], labels.shape[1]))
    for step in range(_NUM_ITERATIONS):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        gradient = (
            features.T @ (_softmax(features @ lookahead) - labels)
            + _L2_PENALTY * lookahead
        )
        prev_weights = weights
        weights = lookahead - preconditioner @ gradient
    return weights


def _train(records: Iterator[tuple]) -> Iterator[tuple]:
    """Fit the model and yield each domain with its feature indices, weights and intercept."""
    samples = list(records)
    domains = sorted({domain for domain, _, _ in samples})
    selected = _select_features(samples, domains)
    feature_to_column = np.full(_NUM_FEATURES, len(selected))
    feature_to_column[selected] = range(len(selected))
    features = np.zeros((len(samples), len(selected) + 1))
    labels = np.zeros((len(samples), len(domains)))
    for row, (domain, indices, values) in enumerate(samples):
        features[row] = np.bincount(
            feature_to_column[indices], values, minlength=len(selected) + 1
        )
        labels[row, domains.index(domain)] = 1
    # Reuse the last column, which accumulated the unselected features, for the intercept.
    features[:, -1] = 1
    for domain, coefficients in zip(
        domains, _fit_logistic_regression(features, labels).T.tolist()
    ):
        yield domain, selected, coefficients[:-1], coefficients[-1]


def train_classifier(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> DomainClassifier:
    """Train the classifier on the full text of up to ``training_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``domain``. Null ids, null domains and ids without a matching
    document are ignored. Rows are deduplicated by id, keeping the minimum domain and the maximum
    text in byte order. If there are no labelled documents, the classifier has no domains.
    """
    schema = (
        "domain string, used array<bigint>, weights array<double>, intercept double"
    )
    model_rows = sorted(
        map_partitions(
            _sample_training_data(docs, labels, training_rows), _train, schema
        ).collect()
    )
    weights = np.zeros((_NUM_FEATURES, len(model_rows)), np.float32)
    for domain_idx, row in enumerate(model_rows):
        weights[row.used, domain_idx] = row.weights
    intercepts = np.array([row.intercept for row in model_rows])
    return DomainClassifier([row.domain for row in model_rows], weights, intercepts)
