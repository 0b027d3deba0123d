"""Language identification: multinomial logistic regression on TF-IDF character n-grams."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.texts import (
    CHARACTER_CLASSES,
    MARK,
    UPPER,
    Flat,
    offsets_to_row_indices,
    iter_text_slices,
    make_text_udf,
)
from meterworks.llm.training import MAX_CLASSES, balanced_sample, sum_partition_arrays
from meterworks.session import run_concurrently

UNDETERMINED = "und"
_HAS_LETTER = r"text RLIKE '\\p{L}'"
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
# Odd hash multipliers, one for each of the three positions in an n-gram.
_POSITION_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Every Nth training text is held out for temperature calibration.
_CALIBRATION_STRIDE = 4

# One text's n-gram buckets, their TF-IDF values, and its language index.
Example = tuple[np.ndarray, np.ndarray, int]


def _count_ngrams(flat: Flat) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, bucket and count of the 1- to 3-grams within words, including word boundaries, sorted by row."""
    is_letter = CHARACTER_CLASSES.take(flat.codes) >= MARK
    codes = np.zeros(len(is_letter) + 2, np.uint32)
    np.multiply(flat.codes, is_letter, out=codes[1:-1])
    unigrams = codes[1:-1] * _POSITION_MULTIPLIERS[0]
    bigrams = (unigrams ^ (codes[2:] + 1)) * _POSITION_MULTIPLIERS[1]
    trigrams = (bigrams ^ (codes[:-2] + 1)) * _POSITION_MULTIPLIERS[2]
    rows = offsets_to_row_indices(flat.offsets).astype(np.uint32) << _BUCKET_BITS
    hashes_and_masks = (
        (unigrams, is_letter),
        (bigrams, is_letter | (codes[2:] > 0)),
        (trigrams, is_letter),
    )
    keys = np.concatenate(
        [
            (hashes >> (32 - _BUCKET_BITS) | rows)[mask]
            for hashes, mask in hashes_and_masks
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    return (
        (keys >> _BUCKET_BITS).astype(np.intp),
        (keys % _BUCKETS).astype(np.intp),
        counts,
    )


def _tf_idf(flat: Flat, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, bucket and TF-IDF value of each feature, using sublinear TF and L2-normalised rows."""
    rows, buckets, counts = _count_ngrams(flat)
    values = (1 + np.log(counts)) * idf[buckets]
    return rows, buckets, values / np.sqrt(np.bincount(rows, values**2))[rows]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with an elastic-net penalty (McMahan et al., "Ad click prediction", 2013)."""

    rate: float = 2.0
    smoothing: float = 0.05
    l1: float = 0.002
    l2: float = 0.002
    epochs: int = 2

    def fit(
        self, examples: list[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Fit a weight per feature and class. Weights whose accumulated gradient stays within ``l1`` are exactly zero."""

        def compute_weights(
            linear_term: np.ndarray, grad_norm: np.ndarray
        ) -> np.ndarray:
            return (np.clip(linear_term, -self.l1, self.l1) - linear_term) / (
                (self.smoothing + grad_norm) / self.rate + self.l2
            )

        linear_terms, grad_norms = np.zeros((2, n_features, n_classes), np.float32)
        for features, values, label in examples * self.epochs:
            linear_term, grad_norm = linear_terms.take(
                features, axis=0
            ), grad_norms.take(features, axis=0)
            weights = compute_weights(linear_term, grad_norm)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            new_grad_norm = np.sqrt(grad_norm**2 + gradient**2)
            linear_terms[features] = (
                linear_term
                + gradient
                - (new_grad_norm - grad_norm) / self.rate * weights
            )
            grad_norms[features] = new_grad_norm
        return compute_weights(linear_terms, grad_norms)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier. ``feature`` maps each n-gram bucket to a row of ``weights``; unseen buckets share row 0."""

    languages: list[str]
    idf: np.ndarray
    feature: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its calibrated probability."""
        flat = Flat.of_characters(texts, lower=True)
        rows, buckets, values = _tf_idf(flat, self.idf)
        weights_by_class = self.weights.take(self.feature[buckets], axis=0).T
        logits = np.column_stack(
            [
                np.bincount(rows, values * weights, len(texts))
                for weights in weights_by_class
            ]
        )
        probabilities = _softmax(logits / self.temperature)
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        predictions[
            np.maximum.reduceat(CHARACTER_CLASSES.take(flat.codes), flat.offsets[:-1])
            < UPPER
        ] = UNDETERMINED
        scores = np.where(predictions == UNDETERMINED, 0.0, probabilities.max(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def accumulate_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        acc[-1] += len(batch)
        for text_slice in iter_text_slices(batch["text"]):
            np.add.at(
                acc,
                _count_ngrams(
                    Flat.of_characters(batch["text"][text_slice], lower=True)
                )[1],
                1.0,
            )

    counts = sum_partition_arrays(texts, (_BUCKETS + 1,), accumulate_counts)
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def fit_temperature(logits: np.ndarray, labels: list[int]) -> float:
    """Return the temperature that minimises log loss. Label smoothing keeps it finite when all predictions are correct."""
    n_rows, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_rows + 1 / n_classes) / (n_rows + 1)
    candidates = np.geomspace(0.05, 20, 121)
    losses = [
        -(targets * np.log(_softmax(logits / candidate) + 1e-300)).sum()
        for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])


def fit_languages(
    docs: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 8 << 20,
    max_languages: int = MAX_CLASSES,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a language classifier on documents that have a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such documents. Weights and temperature are fitted on separate
    splits of a deduplicated sample of whole texts, balanced by language and limited by ``max_rows``,
    ``max_bytes`` and ``max_languages``. A model with no training data always predicts ``und``.
    """
    labelled = docs.select("text", F.col("lang").alias("label")).filter(
        f"label IS NOT NULL AND {_HAS_LETTER}"
    )
    idf, sample = run_concurrently(
        docs.sparkSession,
        lambda: _inverse_document_frequencies(labelled.select("text")),
        lambda: balanced_sample(labelled, max_rows, max_bytes, max_languages).toArrow(),
    )
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_pylist()
    languages = sorted(set(labels)) or [UNDETERMINED]
    vectors, seen = [], np.zeros(_BUCKETS, bool)
    for text_slice in iter_text_slices(texts):
        rows, buckets, values = _tf_idf(
            Flat.of_characters(texts[text_slice], lower=True), idf
        )
        bounds = np.searchsorted(
            rows, np.arange(text_slice.stop - text_slice.start + 1)
        )
        vectors += [
            (buckets[start:stop], values[start:stop].astype(np.float32))
            for start, stop in pairwise(bounds)
        ]
        seen[buckets] = True
    feature_index = (np.cumsum(seen) * seen).astype(np.int32)
    examples = [
        (feature_index[buckets], values, languages.index(lang))
        for (buckets, values), lang in zip(vectors, labels)
    ]

    holdout_slice = slice(_CALIBRATION_STRIDE - 1, None, _CALIBRATION_STRIDE)
    holdout = examples[holdout_slice]
    del examples[holdout_slice]
    weights = learner.fit(examples, seen.sum() + 1, len(languages))
    logits = np.array(
        [values @ weights[features] for features, values, _ in holdout], float
    )
    temperature = (
        fit_temperature(logits, [label for *_, label in holdout]) if holdout else 1.0
    )
    return LanguageModel(languages, idf, feature_index, weights, temperature)


def predict_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct column of ``lang_pred`` and its probability ``score``, based only on the full text.

    A text that is null or has no letters gets ``und`` with score 0. Identical texts get identical predictions,
    and ties between languages are broken alphabetically. As a column expression, it leaves other columns
    unchanged, scores every row including duplicates, and gives empty output for empty input.
    """
    return make_text_udf(model.predict, "lang_pred string, score double")(text)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language has a probability of at least ``min_score`` (must be > 0).

    A model with no training data drops only texts that contain no letters.
    """
    if model.languages == [UNDETERMINED]:
        return docs.filter(_HAS_LETTER)
    return docs.filter(predict_language(model)["score"] >= min_score)
