"""Test SimHash fingerprints against a reference implementation, and the block index against brute-force search."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from meterworks.llm import simhash
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    recorded_plans,
    collect_rows,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    terms = [
        (xxhash.xxh64_intdigest(term.encode(), 42), min(len(term), 10) ** 2)
        for term in text.lower().split()
    ]
    bit_sums = (
        sum(weight if term_hash >> bit & 1 else -weight for term_hash, weight in terms)
        for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Tied VOTE",
        generate_text(1),
        generate_text(2, 20_000),
        "heaviestterm " * 3_000 + generate_text(3),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "another text under one id")]
    fingerprints_df = simhash.fingerprints(documents(spark, rows + rows[-4:]))
    assert_rows_equal(
        fingerprints_df,
        [(doc_id, reference_simhash(text or "")) for doc_id, text in rows],
    )
    assert "Python" not in get_physical_plan(fingerprints_df)


@pytest.fixture(scope="module")
def clustered():
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(300)
    )
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]


@pytest.mark.parametrize(("radius", "blocks", "tile_rows"), [(3, 6, 256), (5, 6, 8)])
def test_neighbour_summary_matches_brute_force(
    spark, clustered, radius, blocks, tile_rows
):
    fingerprints_df = spark.createDataFrame(
        pa.table({"doc_id": range(301), "fingerprint": [*clustered, None]})
    )
    neighbour_ids = [
        [
            doc_id
            for doc_id, candidate in enumerate(clustered)
            if distance(query, candidate) <= radius
        ]
        for query in clustered
    ]
    with recorded_plans(spark) as physical_plans:
        summary_df = simhash.summarise_neighbours(
            fingerprints_df, radius, blocks, tile_rows
        )
    assert_rows_equal(
        summary_df,
        [
            (doc_id, clustered[doc_id], len(ids) - 1, ids[0])
            for doc_id, ids in enumerate(neighbour_ids)
        ],
    )
    assert not any(
        node in "".join(physical_plans)
        for node in ("Python", "Cartesian", "NestedLoop")
    )


def test_each_near_pair_is_returned_once(spark, clustered):
    expected = [
        (*pair, distance(*pair))
        for pair in combinations(sorted(set(clustered)), 2)
        if distance(*pair) <= 3
    ]
    assert_rows_equal(
        simhash.find_near_pairs(
            spark.createDataFrame(pa.table({"fingerprint": clustered})), tile_rows=4
        ),
        expected,
    )


def test_false_positive_bucket_collisions_are_excluded(spark):
    rng = random.Random(2)
    random_fingerprints = [rng.getrandbits(63) for _ in range(2_000)]
    pair = [random_fingerprints[0], random_fingerprints[0] ^ 0b101]
    distinct_df = spark.createDataFrame(
        pa.table({"fingerprint": [*random_fingerprints, pair[1]]})
    )
    neighbours_df = simhash._find_neighbours(
        distinct_df, radius=8, blocks=10, tile_rows=256
    )
    assert neighbours_df.count() == 2
    assert_rows_equal(
        neighbours_df.selectExpr("fingerprint", "explode(near.fingerprint)"),
        [tuple(pair), tuple(reversed(pair))],
    )


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (1, 64), (2, 3), (8, 10)])
def test_counts_each_neighbour_once_with_skewed_buckets_and_null_or_duplicate_ids(
    spark, radius, blocks
):
    rng = random.Random(3)
    fingerprints = [
        to_signed_int64(
            sum(1 << bit for bit in rng.sample(range(3, 64, 6), rng.randrange(6)))
        )
        for _ in range(150)
    ]
    assert len(set(fingerprints)) > 64
    rows = [(i % 50 or None, fingerprint) for i, fingerprint in enumerate(fingerprints)]
    neighbour_ids = [
        [doc_id for doc_id, candidate in rows if distance(query, candidate) <= radius]
        for query in fingerprints
    ]
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"doc_id": [doc_id for doc_id, _ in rows], "fingerprint": fingerprints}
        )
    )
    expected = [
        (*row, len(ids) - 1, min(filter(None, ids), default=None))
        for row, ids in zip(rows, neighbour_ids)
    ]
    assert_rows_equal(
        simhash.summarise_neighbours(fingerprints_df, radius, blocks, tile_rows=1),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            simhash.summarise_neighbours(simhash.fingerprints(documents(spark, [])))
        )
        == []
    )
