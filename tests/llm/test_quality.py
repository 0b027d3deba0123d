"""Test the quality classifier on held-out texts, and its components against their mathematical definitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterworks.llm import quality
from tests.helpers import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_text,
)


def generate_pages(ids):
    """Generate ``(doc_id, text)`` rows, with low-quality text for IDs divisible by five."""
    return [
        (
            doc_id,
            (
                generate_text(doc_id, 20 + doc_id % 200)
                if doc_id % 5
                else generate_low_quality_text(doc_id)
            ),
        )
        for doc_id in ids
    ]


def create_labelled_df(spark, rows):
    return documents(spark, rows).withColumn("label", F.expr("int(doc_id % 5 > 0)"))


def scores(spark, model, rows):
    return [
        score
        for (score,) in collect_rows(
            documents(spark, rows).select(quality.quality_score(model)), ordered=True
        )
    ]


@pytest.fixture(scope="module")
def training(spark):
    return create_labelled_df(
        spark,
        [
            *generate_pages(range(300)),
            *generate_pages([1] * 100),
            (0, None),
            (None, "no label"),
        ],
    )


@pytest.fixture(scope="module")
def model(training):
    return quality.fit_quality(training)


def test_filter_keeps_exactly_the_high_quality_held_out_rows(spark, model):
    docs = documents(spark, generate_pages([*range(1_000, 1_100), 1_001]))
    assert collect_rows(quality.filter_by_quality_score(docs, model)) == collect_rows(
        docs.filter("doc_id % 5 > 0")
    )


def test_edge_cases_get_valid_scores_and_long_text_is_not_truncated(spark, model):
    *edge_case_scores, repetitive_score = scores(
        spark,
        model,
        list(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    generate_text(1, 150_000),
                    generate_text(1) + " ka lo" * 300,
                ]
            )
        ),
    )
    assert (
        all(0 <= score <= 1 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
        and repetitive_score < 0.3
    )


def test_fit_is_independent_of_partitioning(training, model):
    assert quality.fit_quality(training.repartition(5)).weights == pytest.approx(
        model.weights, abs=1e-6
    )


@pytest.mark.parametrize(("ids", "expected"), [([], 0.5), ([1], 1.0), ([0, 5], 0.0)])
def test_empty_or_single_class_training_data_gives_constant_score(spark, ids, expected):
    assert (
        scores(
            spark,
            quality.fit_quality(create_labelled_df(spark, generate_pages(ids))),
            generate_pages([10, 11]),
        )
        == [expected] * 2
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = quality.FourierFeatures.draw(scales, 20_000, seed=1)(points)
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 6, size=30)
    positives = rng.binomial(counts, np.linspace(0, 1, 30))
    curve = quality.fit_isotonic_curve(list(zip(range(30), counts, positives)))
    for i in range(30):
        means = (
            [positives[a:b].sum() / counts[a:b].sum() for b in range(i + 1, 31)]
            for a in range(i + 1)
        )
        assert np.interp(i, *curve) == pytest.approx(max(map(min, means)))
