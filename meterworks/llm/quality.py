"""A quality classifier: kernel ridge regression on document statistics, calibrated by isotonic regression.

The Gaussian kernel is approximated by random Fourier features (Rahimi and Recht, 2007), so training
reduces to a fixed-size aggregation over all labelled rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.texts import (
    DIGIT,
    CHARACTER_CLASSES,
    LETTER,
    Flat,
    list_array,
    offsets_to_row_indices,
    make_text_udf,
)
from meterworks.llm.training import sum_partition_arrays
from meterworks.session import materialize

_N_TEXT_STATISTICS = 17
# For calibration, labelled rows are binned by their ridge score rounded to this many decimal places.
_SCORE_DIGITS = 3


def _count_repetitions(
    hashes: np.ndarray, rows: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's total duplicate count and the duplicate count of its most frequent item."""
    keys, counts = np.unique(
        rows.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16),
        return_counts=True,
    )
    key_rows = (keys >> np.uint64(48)).astype(np.intp)
    max_repeats = np.zeros(n_rows, np.int64)
    np.maximum.at(max_repeats, key_rows, counts - 1)
    return np.bincount(key_rows, counts - 1, n_rows), max_repeats


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per text: length, character class distribution, word lengths and repetition."""
    flat = Flat.of_characters(texts, lower=False)
    n_rows = len(texts)
    char_classes = CHARACTER_CLASSES.take(flat.codes)
    n_characters = np.diff(flat.offsets)
    class_counts = np.bincount(
        offsets_to_row_indices(flat.offsets) * (LETTER + 1) + char_classes,
        minlength=n_rows * (LETTER + 1),
    )
    n_newlines = np.diff(
        np.searchsorted(np.flatnonzero(flat.codes == ord("\n")), flat.offsets)
    )

    words = flat.words(char_classes >= DIGIT)
    hashes = words.hashes()
    rows = offsets_to_row_indices(words.offsets)
    n_words = np.diff(words.offsets)
    in_same_text = rows[2:] == rows[:-2]
    trigram_hashes = (
        hashes[:-2] + hashes[1:-1] * np.uint64(3) + hashes[2:] * np.uint64(11)
    )[in_same_text]
    word_stats = (
        np.bincount(rows, np.log(words.lengths), n_rows),
        np.bincount(rows, words.lengths <= 3, n_rows),
        np.bincount(rows, words.lengths >= 20, n_rows),
        np.bincount(
            rows[1:], (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]), n_rows
        ),
        *_count_repetitions(hashes, rows, n_rows),
        *_count_repetitions(trigram_hashes, rows[2:][in_same_text], n_rows),
    )
    return np.column_stack(
        [
            np.log1p(n_words),
            np.sqrt(n_newlines / n_characters),
            np.sqrt(class_counts.reshape(n_rows, -1) / n_characters[:, None]),
            np.column_stack(word_stats) / np.maximum(n_words, 1)[:, None],
        ]
    )


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    return list_array(
        _compute_text_statistics(texts).ravel(),
        np.arange(len(texts) + 1) * _N_TEXT_STATISTICS,
    )


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _N_TEXT_STATISTICS)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot product approximates ``exp(-d**2 / 2)`` for two rows at scaled distance ``d``."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, n_features: int, seed: int) -> "FourierFeatures":
        """Sample random frequencies and phases, using ``scales`` as the length scale of each statistic."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(scales), n_features)) / scales[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with intercept ``base_rate`` and an isotonic curve that maps its scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    curve: tuple[list[float], list[float]]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        return pa.array(
            np.interp(
                self.base_rate
                + self.features(_compute_text_statistics(texts)) @ self.weights,
                *self.curve,
            )
        )


def fit_isotonic_curve(
    bins: list[tuple[float, int, int]],
) -> tuple[list[float], list[float]]:
    """Fit an isotonic regression to (score, row count, positive count) bins and return its knots.

    Uses the pool adjacent violators algorithm.
    """
    pools = []
    for score, n_rows, n_positive in sorted(bins):
        low = score
        while pools and pools[-1][3] * n_rows >= n_positive * pools[-1][2]:
            low, _, prev_rows, prev_positive = pools.pop()
            n_rows, n_positive = n_rows + prev_rows, n_positive + prev_positive
        pools.append((low, score, n_rows, n_positive))
    knots = {
        score: n_positive / n_rows
        for low, high, n_rows, n_positive in pools
        for score in (low, high)
    } or {0.0: 0.5}
    return list(knots), list(knots.values())


def fit_quality(
    labelled_df: DataFrame,
    n_features: int = 384,
    bandwidth: float = 5.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on ``text`` and ``label`` (1 for high quality, 0 for low), without sampling rows.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Each partition accumulates
    its part of the normal equations. Calibration uses leave-one-out scores to avoid in-sample bias.
    Unlabelled rows are skipped and rows are not deduplicated. With a single class, every text gets
    that label as its score. With no labelled rows, every text gets 0.5.
    """
    statistics = make_text_udf(_compute_statistics_array, "array<double>")("text")
    train_df = materialize(
        labelled_df.filter("label IS NOT NULL").select(
            statistics.alias("statistics"), "label"
        )
    )
    stddev_exprs = (
        f"nvl(stddev_pop(statistics[{i}]), 0)" for i in range(_N_TEXT_STATISTICS)
    )
    base_rate, *stddevs = train_df.selectExpr(
        "nvl(avg(label), 0.5D)", *stddev_exprs
    ).first()
    # Floor the standard deviations so that a near-constant training statistic does not turn unseen texts into outliers.
    features = FourierFeatures.draw(
        bandwidth * np.maximum(stddevs, 0.05), n_features, seed
    )

    def accumulate_equations(equations: np.ndarray, batch: pa.RecordBatch) -> None:
        feature_matrix = features(_as_matrix(batch["statistics"]))
        equations[:-1] += feature_matrix.T @ feature_matrix
        equations[-1] += (batch["label"].to_numpy() - base_rate) @ feature_matrix

    equations = sum_partition_arrays(
        train_df, (n_features + 1, n_features), accumulate_equations
    )
    inverse = np.linalg.inv(equations[:-1] + ridge * np.eye(n_features))
    weights = inverse @ equations[-1]

    @F.arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        feature_matrix = features(_as_matrix(statistics))
        y_true = labels.to_numpy()
        leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
        return pa.array(
            np.clip(
                y_true
                - (y_true - base_rate - feature_matrix @ weights) / (1 - leverage),
                -1,
                2,
            )
        )

    bins = train_df.groupBy(
        F.round(score_leave_one_out("statistics", "label"), _SCORE_DIGITS)
    )
    return QualityModel(
        features,
        weights,
        base_rate,
        fit_isotonic_curve(bins.agg(F.count("*"), F.sum("label")).collect()),
    )


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality, computed without truncating it.

    Null text is scored as an empty text with no words, and identical texts get the same score. The result
    is a column expression with one value per input row, including duplicates, and does not affect other columns.
    """
    return make_text_udf(model.predict, "double")(text)


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.filter(quality_score(model) >= min_score)
