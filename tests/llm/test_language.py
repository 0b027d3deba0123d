"""Test language identification on held-out texts, and its components against their mathematical definitions."""

import numpy as np
import pytest

from meterworks.llm import language
from tests.helpers import collect_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text


def generate_multilingual_rows(seeds, n_words):
    return [
        (seed, generate_text(seed, n_words, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(0, text, "zz") for text in EDGE_CASE_TEXTS[:4]] + [
        (None, generate_text(1), None)
    ]
    rows = (
        generate_multilingual_rows(range(40), 30)
        + invalid_rows
        + [(7, generate_text(7), "aa")] * 100
    )
    return language.fit_languages(documents(spark, rows))


def collect_predictions(spark, model, rows):
    predictions_df = documents(spark, rows).select(
        language.predict_language(model).alias("found")
    )
    return collect_rows(predictions_df.select("found.*"), ordered=True)


def test_predicts_language_of_held_out_texts(spark, model):
    rows = generate_multilingual_rows(range(100, 130), 8)
    predictions = collect_predictions(spark, model, rows)
    assert [lang for lang, _ in predictions] == [lang for *_, lang in rows]
    assert all(
        0.6 < score <= 1 for _, score in predictions
    ) and model.languages == list(SYLLABLES)


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_predictions(spark, model, [*enumerate(EDGE_CASE_TEXTS)] * 2)
    assert predictions[:4] == [("und", 0.0)] * 4 and all(
        lang in SYLLABLES for lang, _ in predictions[4 : len(EDGE_CASE_TEXTS)]
    )
    assert predictions[: len(EDGE_CASE_TEXTS)] == predictions[len(EDGE_CASE_TEXTS) :]


def test_long_text_is_not_truncated(spark, model):
    [(lang, _)] = collect_predictions(
        spark, model, [(1, "kalo " * 20_000 + generate_text(1, 100_000, "cc"))]
    )
    assert lang == "cc"


def test_filter_returns_passing_rows_unchanged(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_text(500)),
            (1, generate_text(500)),
            (2, None),
            (3, "123"),
            (4, "漢字のみ"),
        ],
    )
    assert collect_rows(language.filter_by_language_score(docs, model)) == collect_rows(
        docs.filter("doc_id = 1")
    )


def test_idf_uses_all_rows_regardless_of_sample_size(spark):
    docs = documents(spark, [(1, "q", "aa")] * 9 + [(2, "z", "bb")])
    idf = language.fit_languages(docs, max_rows=1).idf
    assert np.unique(idf) == pytest.approx(1 + np.log([11 / 10, 11 / 2, 11]))


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = language.fit_languages(documents(spark, []))
    assert (
        collect_predictions(spark, model, [(1, "word")]) == [("und", 0.0)]
        and collect_predictions(spark, model, []) == []
    )
    assert collect_rows(
        language.filter_by_language_score(
            documents(spark, [(1, "word"), (2, "3")]), model
        )[["doc_id"]]
    ) == [(1,)]


def test_l1_penalty_zeroes_uninformative_features():
    examples = [
        (np.array([label, 2]), np.array([1.0, 0.1]), label) for label in (0, 1) * 50
    ]
    weights = language.Ftrl(l1=0.2).fit(examples, n_features=3, n_classes=2)
    assert weights[0, 0] > 0 > weights[0, 1] and not weights[2].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(4 * logits, list(labels)) == pytest.approx(
        4, rel=0.1
    )
