"""A toxicity classifier: a convolutional network over hashed word embeddings.

The architecture follows Kim, "Convolutional neural networks for sentence classification", 2014, with
one static channel alongside the trainable ones. The static channel is a target encoding computed over
all labelled texts: how far the toxic rate of texts containing a word exceeds the base rate. This lets
max pooling detect a single insult in a long text from the first training step.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.llm.texts import (
    DIGIT,
    CHARACTER_CLASSES,
    Flat,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_text_slices,
    make_text_udf,
)
from meterworks.llm.training import balanced_sample, sum_partition_arrays
from meterworks.operators.frames import broadcast_if_small, alias_columns
from meterworks.session import materialize, run_concurrently

_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
# Prefixes of these lengths approximate a word's stem, so unseen inflections share features with known ones.
_STEM_LENGTHS = (4, 7)
# One static channel plus the trainable ones. The full word and each of its stems get an embedding of this size.
_CHANNELS = 4
# Pseudocount that smooths each word's toxic rate towards the base rate.
_PRIOR_TEXTS = 3.0
_BATCH_SIZE = 24
_SCORE_BINS = 1_000


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two hash buckets for each word and each of its stems, plus the word offsets of each text.

    Each embedding is the sum of two buckets, so a single hash collision cannot make a harmless word look toxic.
    """
    flat = Flat.of_characters(texts, lower=True)
    words = flat.words(CHARACTER_CLASSES.take(flat.codes) >= DIGIT)
    hash_halves = np.column_stack(
        [words.hashes(length) for length in (None, *_STEM_LENGTHS)]
    ).view(np.uint32)
    return (hash_halves >> (32 - _BUCKET_BITS)).astype(np.int32), words.offsets


@dataclass(frozen=True)
class WordCounts:
    """Document frequencies per hash bucket, over all labelled texts and over toxic texts only."""

    texts: np.ndarray
    toxic: np.ndarray
    base_rate: float

    @classmethod
    def of(cls, cells: np.ndarray) -> "WordCounts":
        """Build from a label-by-bucket count matrix whose last column holds the number of texts per label."""
        n_texts = cells.sum(axis=0).astype(np.float32)
        n_toxic = cells[1].astype(np.float32)
        return cls(n_texts[:-1], n_toxic[:-1], float(n_toxic[-1] / max(n_texts[-1], 1)))

    def evidence(self, n_texts: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
        """Return the smoothed toxic rate minus the base rate."""
        return (n_toxic - self.base_rate * n_texts) / (n_texts + _PRIOR_TEXTS)

    def evidence_of_others(
        self, buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return leave-one-out word evidence for training texts, excluding each text from the counts."""
        word_labels = np.repeat(labels.astype(np.float32), np.diff(offsets))[:, None]
        return self.evidence(
            self.texts.take(buckets) - 1, self.toxic.take(buckets) - word_labels
        )


def _count_words(cells: np.ndarray, batch: pa.RecordBatch) -> None:
    labels = batch["label"].to_numpy()
    cells[:, -1] += np.bincount(labels, minlength=2)
    for row_slice in iter_text_slices(batch["text"]):
        buckets, offsets = _hash_words(batch["text"][row_slice])
        keys = np.sort(
            offsets_to_row_indices(offsets).astype(np.int64)[:, None] << _BUCKET_BITS
            | buckets,
            axis=None,
        )
        keys = keys[np.diff(keys, prepend=-1) > 0]
        np.add.at(
            cells.ravel(),
            labels[row_slice][keys >> _BUCKET_BITS] * cells.shape[1] + keys % _BUCKETS,
            1.0,
        )


@dataclass(frozen=True)
class TextCnn:
    """A text CNN with embeddings, convolution, max pooling and a logistic output. Narrow filters are zero-padded."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(
        self,
        buckets: np.ndarray,
        offsets: np.ndarray,
        evidence: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature maps, the input windows, and the padded word positions and text offsets.

        Zero padding after each text prevents windows from overlapping the next text.
        """
        n_forms = buckets.shape[1] // 2
        n_taps = self.filters.shape[1]
        width = n_taps // (n_forms * _CHANNELS)
        vectors = self.embeddings.take(buckets, axis=0)
        if evidence is not None:
            vectors[:, :, 0] = evidence
        positions = np.arange(len(buckets)) + width * offsets_to_row_indices(offsets)
        bounds = offsets + width * np.arange(len(offsets))
        padded = np.zeros((bounds[-1] + width - 1, n_forms, _CHANNELS), np.float32)
        padded[positions] = vectors[:, 0::2] + vectors[:, 1::2]
        windows = np.ascontiguousarray(
            sliding_window_view(padded.ravel(), n_taps)[:: n_forms * _CHANNELS]
        )
        return self.filters @ windows.T, windows, positions, bounds

    def decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the hidden activations and output probability from each text's max-pooled features."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, (1 + np.tanh((hidden @ self.output + self.output_bias) / 2)) / 2

    def scores(
        self,
        buckets: np.ndarray,
        offsets: np.ndarray,
        evidence: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the probability that each text is toxic."""
        feature_maps, _, _, bounds = self.convolve(buckets, offsets, evidence)
        return self.decide(np.maximum.reduceat(feature_maps, bounds[:-1], axis=1).T)[1]

    def gradients(
        self,
        buckets: np.ndarray,
        offsets: np.ndarray,
        evidence: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Compute the mean log loss gradients for the four dense parameters and for each word's embeddings."""
        feature_maps, windows, positions, bounds = self.convolve(
            buckets, offsets, evidence
        )
        max_indices = np.array(
            [
                start + feature_maps[:, start:stop].argmax(axis=1)
                for start, stop in pairwise(bounds)
            ]
        )
        hidden, probs = self.decide(
            feature_maps[np.arange(len(feature_maps)), max_indices]
        )
        d_logits = (probs - labels) / len(labels)
        d_pooled = np.outer(d_logits, self.output) * (hidden > 0)
        dense_grads = [
            np.einsum("tf,tfw->fw", d_pooled, windows[max_indices]),
            d_pooled.sum(axis=0),
            d_logits @ hidden,
            d_logits.sum(),
        ]
        kernels = self.filters.reshape(
            len(self.filters), -1, buckets.shape[1] // 2, _CHANNELS
        )
        d_padded = np.zeros((len(windows) + kernels.shape[1], *kernels.shape[2:]))
        np.add.at(
            d_padded,
            max_indices[:, :, None] + np.arange(kernels.shape[1]),
            d_pooled[:, :, None, None, None] * kernels,
        )
        return dense_grads, d_padded[positions]


def _train(
    sample: pa.Table, counts: WordCounts, widths: np.ndarray, steps: int, seed: int
) -> TextCnn:
    """Train on class-balanced mini-batches, using Adam for the dense parameters and SGD for the embeddings."""
    rng = np.random.default_rng(seed)
    word_dim = (1 + len(_STEM_LENGTHS)) * _CHANNELS
    filter_mask = np.arange(widths.max() * word_dim) < widths[:, None] * word_dim
    embeddings = np.zeros((_BUCKETS, _CHANNELS), np.float32)
    embeddings[:, 0] = counts.evidence(counts.texts, counts.toxic)
    filters = (rng.normal(0, 0.3, filter_mask.shape) * filter_mask).astype(np.float32)
    dense_params = [filters, np.zeros(len(widths)), np.zeros(len(widths)), np.zeros(1)]
    network = TextCnn(embeddings, *dense_params)
    if not len(sample):
        return network

    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    hashed_slices = (
        _hash_words(texts[row_slice]) for row_slice in iter_text_slices(texts)
    )
    words = [
        text_buckets
        for buckets, offsets in hashed_slices
        for text_buckets in np.split(buckets, offsets[1:-1])
    ]
    weights = 1 / np.bincount(labels)[labels]
    moments = [np.zeros((2, *param.shape)) for param in dense_params]
    for step, batch in enumerate(
        rng.choice(len(labels), (steps, _BATCH_SIZE), p=weights / weights.sum()), 1
    ):
        batch = np.unique(batch)
        buckets, offsets = np.concatenate(
            [words[row] for row in batch]
        ), lengths_to_offsets([len(words[row]) for row in batch])
        evidence = counts.evidence_of_others(buckets, offsets, labels[batch])
        dense_grads, word_grads = network.gradients(
            buckets, offsets, evidence, labels[batch]
        )
        lr = 0.04 * (1 - (step - 1) / steps)
        for param, grad, (first_moment, second_moment) in zip(
            dense_params, dense_grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
        filters *= filter_mask
        active_words = np.flatnonzero(word_grads[:, 0, 1])
        np.subtract.at(
            embeddings[:, 1:],
            buckets[active_words],
            lr * word_grads[active_words, :, 1:].repeat(2, axis=1),
        )
    return network


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and a ``threshold`` table for each ``lang`` with both toxic and clean examples."""

    network: TextCnn
    thresholds: DataFrame


def find_best_thresholds(scored: DataFrame) -> DataFrame:
    """Find the ``threshold`` on ``score`` that maximizes F1 against ``label`` for each ``lang``.

    Scores are grouped into 1,000 bins to bound the window size. Each threshold lies halfway to the next
    lower score, and ties go to the highest threshold. Languages missing either label are omitted.
    """
    histogram = scored.groupBy(
        "lang", *alias_columns(step=f"floor(score * {_SCORE_BINS})")
    ).agg(*alias_columns(n_rows="count(*)", n_toxic="sum(label)"))
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    total_toxic = F.sum("n_toxic").over(lang_window)
    candidate_cols = alias_columns(
        f1=2
        * F.sum("n_toxic").over(desc_window)
        / (F.sum("n_rows").over(desc_window) + total_toxic),
        threshold=(F.col("step") + F.lead("step", 1, -1).over(desc_window) + 1)
        / (2 * _SCORE_BINS),
        mixed=total_toxic.between(1, F.sum("n_rows").over(lang_window) - 1),
    )
    best_threshold = alias_columns(threshold="max(struct(f1, threshold)).threshold")
    return (
        histogram.select("lang", *candidate_cols)
        .filter("mixed")
        .groupBy("lang")
        .agg(*best_threshold)
    )


def fit_toxicity(
    labelled: DataFrame,
    widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 8,
    steps: int = 250,
    max_rows: int = 4_000,
    max_bytes: int = 12 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on rows of ``text``, ``lang`` and ``label`` (1 for toxic, 0 for clean).

    Word counts and thresholds use all rows. Gradient descent uses a sample of untruncated texts, bounded
    by ``max_rows`` and ``max_bytes``. The language only affects thresholds. Unlabelled and duplicate rows
    are dropped. If there are no labelled rows, every text scores 0.5.
    """
    labelled = materialize(
        labelled.select("text", "lang", "label").filter("label IS NOT NULL").distinct()
    )
    count_matrix, sample = run_concurrently(
        labelled.sparkSession,
        lambda: sum_partition_arrays(labelled, (2, _BUCKETS + 1), _count_words),
        lambda: balanced_sample(labelled, max_rows, max_bytes).toArrow(),
    )
    counts = WordCounts.of(count_matrix)
    network = _train(sample, counts, np.repeat(widths, filters_per_width), steps, seed)

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            words = _hash_words(chunk["text"])
            scores = network.scores(
                *words, counts.evidence_of_others(*words, chunk["label"].to_numpy())
            )
            yield pa.record_batch(
                [chunk["lang"], chunk["label"], pa.array(scores)],
                ["lang", "label", "score"],
            )

    scored = labelled.mapInArrow(
        score_leave_one_out, labelled.drop("text").schema.add("score", "double")
    )
    return ToxicityModel(network, materialize(find_best_thresholds(scored)))


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the toxicity probability of the full text. Null texts and texts with no words get the same score."""
    network = model.network
    return make_text_udf(
        lambda texts: pa.array(network.scores(*_hash_words(texts))), "double"
    )(text)


def flag_toxic(
    docs: DataFrame, model: ToxicityModel, default_threshold: float = 0.7
) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, per-language ``threshold`` and ``flagged`` (score >= threshold).

    Null languages and languages without a threshold use the default. Duplicate rows are kept, empty input
    gives empty output, and only ``doc_id``, ``lang`` and ``text`` are read.
    """
    scored = docs.select("doc_id", "lang", toxicity_score(model).alias("score"))
    joined = scored.join(broadcast_if_small(model.thresholds), "lang", "left").fillna(
        {"threshold": default_threshold}
    )
    return joined.select(
        "doc_id", "score", "threshold", *alias_columns(flagged="score >= threshold")
    )
