"""Test the toxicity classifier on held-out texts and check its gradients against finite differences."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterworks.llm import toxicity
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.made_up import TOXIC_WORDS, EDGE_CASE_TEXTS, documents, generate_text


def generate_posts(doc_ids):
    """Yield synthetic posts, inserting a toxic word at a random position when the ID is a multiple of four."""
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        lang = "aa" if doc_id % 3 else "bb"
        words = generate_text(doc_id, rng.randint(5, 80), lang).split()
        if doc_id % 4 == 0:
            words.insert(rng.randint(0, len(words)), rng.choice(TOXIC_WORDS))
        yield doc_id, " ".join(words), lang


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(1, text) for text in EDGE_CASE_TEXTS] + [(None, TOXIC_WORDS[0])]
    train_df = documents(
        spark,
        [*generate_posts(range(400)), *generate_posts([0] * 200), *edge_case_rows],
    )
    return toxicity.fit_toxicity(
        train_df.withColumn("label", F.expr("int(doc_id % 4 = 0)"))
    )


def test_classifies_held_out_posts(spark, model):
    predictions = collect_rows(
        toxicity.flag_toxic(
            documents(spark, list(generate_posts(range(1_000, 1_200)))), model
        )
    )
    assert len(predictions) == 200
    assert all(
        (score >= 0.7) == flagged == (doc_id % 4 == 0)
        for doc_id, score, _, flagged in predictions
    )


def test_edge_case_texts_are_not_flagged_and_long_texts_are_not_truncated(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, generate_text(1, 100_000)),
        *[(11, f"{generate_text(1, 100_000)} {TOXIC_WORDS[0].upper()}!")] * 2,
    ]
    predictions_df = toxicity.flag_toxic(documents(spark, rows), model)
    assert_rows_equal(
        predictions_df.drop("score"),
        [(doc_id, 0.7, doc_id == 11) for doc_id, _ in rows],
    )


def test_empty_training_set_gives_neutral_score(spark):
    model = toxicity.fit_toxicity(documents(spark, []).withColumn("label", F.lit(1)))
    assert_rows_equal(
        toxicity.flag_toxic(documents(spark, [(1, "word", "aa")]), model),
        [(1, 0.5, 0.7, False)],
    )
    assert_rows_equal(toxicity.flag_toxic(documents(spark, []), model), [])


def test_finds_best_threshold_per_language(spark):
    rows = [("aa", 0.1, 0), ("aa", 0.3, 1), ("cc", 0.5, 0)]
    rows += [("bb", 0.6, 0), ("bb", 0.9, 1), ("bb", 0.95, 0), ("bb", 1.0, 1)]
    scored_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), ["lang", "score", "label"])
    )
    assert dict(
        collect_rows(toxicity.find_best_thresholds(scored_df))
    ) == pytest.approx({"aa": 0.2, "bb": 0.75}, abs=1e-3)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    embeddings, *dense_params = (
        rng.normal(0, 0.4, shape) for shape in ((36, 4), (5, 24), 5, 5, 1)
    )
    network = toxicity.TextCnn(embeddings, *dense_params)
    inputs = (np.arange(36).reshape(9, 4), np.array([0, 6, 6, 9]), None)
    labels = np.array([1, 0, 0])

    def estimate_gradient(param, index):
        losses, original = [], param[index]
        for delta in (1e-3, -1e-3):
            param[index] = original + delta
            losses.append(-np.log(np.abs(1 - labels - network.scores(*inputs))).mean())
        param[index] = original
        return (losses[0] - losses[1]) / 2e-3

    dense_gradients, word_gradients = network.gradients(*inputs, labels)
    for param, gradient in zip(
        [*dense_params, embeddings],
        [*dense_gradients, word_gradients.repeat(2, axis=1)],
    ):
        expected = [
            estimate_gradient(param, index) for index in np.ndindex(param.shape)
        ]
        assert np.ravel(gradient) == pytest.approx(expected, abs=1e-3)
