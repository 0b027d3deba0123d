"""Test the Jaccard similarity join against a brute-force comparison of shingle sets."""

import random

import pytest

from meterworks.llm import jaccard
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.brute_force import jaccard_links, find_connected_components, shingles
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def texts():
    """Generate edited texts near the threshold, a long transitive chain, templated texts, duplicates and edge cases."""
    rng = random.Random(1)
    corpus = [generate_text(seed, rng.randint(3, 120)) for seed in range(25)]
    for _ in range(200):
        words = rng.choice(corpus).split()
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(4)] = generate_text(
            rng.random(), rng.randint(1, 3)
        ).split()
        corpus.append(" ".join(words))
    corpus += [
        make_numbered_words(1_000 + 6 * step, 1_060 + 6 * step) for step in range(25)
    ]
    corpus += [
        make_numbered_words(2_000, 2_080) + " " + generate_text(seed, 10 + seed % 9)
        for seed in range(40)
    ]
    # Boundary cases: sharing 3 of 4 shingles is exactly at the threshold, and 74 of 99 is just below it.
    corpus += [
        make_numbered_words(0, 7),
        make_numbered_words(0, 8),
        make_numbered_words(100, 178),
        make_numbered_words(100, 203),
    ]
    corpus += [
        *EDGE_CASE_TEXTS * 2,
        "Few  Words",
        "few\x0bwords\r",
        "É",
        "é",
        "few\xa0words",
        *[corpus[0]] * 50,
    ]
    corpus += [
        generate_text(9, 20_000),
        generate_text(9, 20_000) + " tail",
        generate_text(9, 10_000),
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "similarity",
    [jaccard.Similarity(), jaccard.Similarity(width=2, percent=40, orders=3)],
)
def test_clusters_match_brute_force(spark, texts, similarity, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_ROWS", 5)
    shingle_sets = {
        doc_id: shingles(text, similarity.width) for doc_id, text in enumerate(texts)
    }
    components = find_connected_components(
        shingle_sets, jaccard_links(shingle_sets, similarity.percent)
    )
    docs = documents(
        spark, [*enumerate(texts), *enumerate(texts[:20]), (None, texts[0])]
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    ]
    assert_rows_equal(jaccard.near_copy_classes(docs, similarity), expected)


def test_finds_all_similar_pairs_of_distinct_texts(spark, texts):
    expected_pairs = jaccard_links(
        {texts.index(text): shingles(text) for text in set(texts)}
    )
    pairs_df = jaccard.find_similar_pairs(documents(spark, list(enumerate(texts))))
    assert_rows_equal(
        pairs_df, [(*pair, similarity) for pair, similarity in expected_pairs.items()]
    )
    assert 0.75 in expected_pairs.values()


def test_duplicate_id_with_different_texts_counts_as_one_document(spark):
    clusters_df = jaccard.near_copy_classes(
        documents(
            spark,
            [
                (1, make_numbered_words(0, 9)),
                (1, make_numbered_words(50, 59)),
                (2, None),
            ],
        )
    )
    assert_rows_equal(clusters_df, [(1, 5, 1), (2, 0, 2)])


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(jaccard.near_copy_classes(documents(spark, []))) == []
