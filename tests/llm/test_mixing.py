"""Test mixture sampling rates against their targets and a direct least-squares solution."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterworks.llm import mixing
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    recorded_plans,
    collect_rows,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed in range(20)
        for lang in ("aa", "bb")
    ]
    return mixing.fit_domains(
        documents(spark, [*rows, (1, None, "aa"), (2, "x")]).withColumn(
            "domain", F.col("lang")
        )
    )


@pytest.fixture(scope="module")
def members(spark, model):
    """Return domain posteriors for a corpus skewed toward one language and source, with some bilingual texts."""
    rows = []
    for doc_id in range(300):
        langs = [("aa", "aa"), ("aa", "aa"), ("aa", "aa"), ("aa", "bb"), ("bb", "bb")][
            doc_id % 5
        ]
        text = " ".join(generate_text(doc_id, 2 + doc_id % 17, lang) for lang in langs)
        rows.append(
            (
                doc_id,
                text,
                None,
                ["web", "web", "web", "web", "books", "news", None][doc_id % 7],
            )
        )
    return mixing.predict_domain_posteriors(documents(spark, rows), model)


def extract_mixture_solution(rates_df):
    """Return per-document domain and source memberships, token counts and sampling rates as NumPy arrays."""
    pdf = rates_df.toPandas()
    source_masks = [
        pdf.source == "web",
        pdf.source == "books",
        ~pdf.source.isin(["web", "books"]),
    ]
    return (
        np.column_stack([np.stack(pdf.posterior), *source_masks]),
        pdf.n_tokens.to_numpy(),
        pdf.rate.to_numpy(),
    )


def test_posteriors_reflect_language_mix(members):
    aa_posteriors = {
        doc_id: posterior[0]
        for doc_id, posterior in collect_rows(members.select("doc_id", "posterior"))
    }
    means = [
        np.mean([aa_posteriors[doc_id] for doc_id in range(offset, 300, 5)])
        for offset in (0, 3, 4)
    ]
    assert means[0] > 0.95 and 0.3 < means[1] < 0.7 and means[2] < 0.05


def test_rates_meet_targets_and_match_least_squares_solution(members, model):
    weights = {"aa": 3, "bb": 2}, {"web": 2, "books": 1, None: 1}
    membership, tokens, rates = extract_mixture_solution(
        mixing.fit_rates(members, model.domains, *weights, tolerance=1e-6)
    )
    targets = tokens.sum() * np.array([0.6, 0.4, 0.5, 0.25, 0.25])
    assert rates * tokens @ membership == pytest.approx(targets, rel=1e-4)
    multipliers = np.linalg.lstsq(
        membership.T * tokens @ membership, targets - tokens @ membership, rcond=1e-9
    )[0]
    assert rates == pytest.approx(1 + membership @ multipliers, abs=1e-4)


def test_rates_stay_within_bounds_for_infeasible_targets(members, model, caplog):
    rates_df = mixing.fit_rates(
        members,
        model.domains,
        {"bb": 1},
        {"books": 1, "absent": 1},
        max_rate=2.0,
        max_steps=4,
    )
    _, _, rates = extract_mixture_solution(rates_df)
    assert rates.min() == 0 and rates.max() == 2 and "is missed by" in caplog.text


def test_many_equal_sized_sources_get_equal_rates(spark):
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 5), "aa", f"site {doc_id}")
            for doc_id in range(1_000)
        ],
    )
    rates = (
        mixing.plan_tempered_mix(docs, docs.withColumn("domain", F.col("lang")))
        .toPandas()
        .rate
    )
    assert (len(rates), rates.min(), rates.max()) == pytest.approx((1_000, 1, 1))


@pytest.mark.parametrize("broadcast", [True, False])
def test_each_source_meets_its_tempered_target(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(mixing, "BROADCAST_ROWS", 0)
    sources = [None, "", *(f"site {number}" for number in range(1_200)), *["web"] * 300]
    rows = [
        (doc_id, source, 1 + doc_id % 40, [1.0])
        for doc_id, source in enumerate(sources)
    ]
    posteriors_df = spark.createDataFrame(
        rows, "doc_id bigint, source string, n_tokens bigint, posterior array<double>"
    )
    token_counts = Counter(
        source for _, source, n_tokens, _ in rows for _ in range(n_tokens)
    )
    scale = token_counts.total() / sum(
        n_tokens**0.7 for n_tokens in token_counts.values()
    )
    rates_df = mixing.fit_rates(
        posteriors_df, ["aa"], *mixing.compute_tempered_weights(posteriors_df, ["aa"])
    )
    rates = rates_df.orderBy("doc_id").toPandas().rate
    assert list(rates) == pytest.approx(
        [scale * token_counts[source] ** -0.3 for source in sources], abs=1e-3
    )


def test_edge_case_rows_get_rates_and_are_resampled_as_planned(spark):
    rows = [
        (doc_id, text, "aa")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)])
    ]
    rows += [
        (None, generate_text(2), "bb", "web"),
        *[(20, generate_text(3, 50, "bb"), "bb", "web")] * 2,
    ]
    docs = documents(spark, rows)
    with recorded_plans(spark) as physical_plans:
        mix_plan = mixing.plan_tempered_mix(
            docs, docs.withColumn("domain", F.col("lang"))
        )
    plan_by_id = {
        doc_id: values
        for doc_id, *values in collect_rows(
            mix_plan.select("doc_id", "n_tokens", "rate", "copies")
        )
    }
    assert [plan_by_id[doc_id][0] for doc_id in (0, 1, 2, 7, None, 20)] == [
        0,
        0,
        0,
        30_000,
        60,
        100,
    ]
    assert all(
        0 <= rate <= 4 and abs(copies - rate) < 1
        for _, rate, copies in plan_by_id.values()
    )

    resampled_df = mixing.resample(docs, mix_plan)
    assert_rows_equal(
        resampled_df.select("doc_id", "text"),
        [row[:2] for row in rows for _ in range(plan_by_id[row[0]][2])],
    )
    assert resampled_df.columns == docs.columns and "Python" not in "".join(
        [*physical_plans, get_physical_plan(resampled_df)]
    )


def test_mean_copy_count_matches_sampling_rate(spark):
    rates_df = spark.range(20_000).selectExpr("id AS doc_id", "1.25D AS rate")
    histogram = Counter(
        collect_rows(mixing.with_sampled_copies(rates_df).select("copies"))
    )
    assert histogram.keys() == {(1,), (2,)} and histogram[(2,)] == pytest.approx(
        5_000, rel=0.05
    )


@pytest.mark.parametrize("rows", [[], [(1, "no domain"), (2, None)]])
def test_falls_back_to_unknown_domain_without_labels(spark, rows):
    docs = documents(spark, rows)
    mix_plan = mixing.plan_tempered_mix(docs, docs.withColumn("domain", F.col("lang")))
    assert_rows_equal(
        mix_plan.select("doc_id", "domain", "rate"),
        [(doc_id, "unknown", 1.0) for doc_id, _ in rows],
    )
