"""Test the aggregation, sampling and join utilities shared by several operators."""

from collections import Counter

import numpy as np
import pytest

from meterworks.llm import hot_keys
from meterworks.llm.training import balanced_sample, sum_partition_arrays
from tests.helpers import assert_rows_equal, collect_rows


def test_partition_sums_match_global_sum(spark):
    def accumulate(acc, batch):
        np.add.at(acc, (batch["id"].to_numpy() % 3, batch["id"].to_numpy() % 500), 1.0)

    assert (
        sum_partition_arrays(spark.range(3_000, numPartitions=5), (3, 500), accumulate)
        == 2
    ).all()


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(9_000).selectExpr(
        "repeat(string(id % 6000), 10) AS text", "int(id < 20) AS label"
    )
    sample = collect_rows(
        balanced_sample(df, max_rows=200, max_bytes=1 << 20), ordered=True
    )
    assert sample == collect_rows(
        balanced_sample(df.repartition(3), 200, 1 << 20), ordered=True
    )
    label_counts = Counter(label for _, label in set(sample))
    assert (
        label_counts[1] == 20
        and 40 < label_counts[0] <= 100
        and label_counts.total() == len(sample)
    )
    assert (
        sum(
            len(text)
            for text, _ in collect_rows(balanced_sample(df, 10_000, max_bytes=4_000))
        )
        < 4_000
    )


@pytest.mark.parametrize(
    ("max_rows", "max_bytes"), [(1_000, 1 << 30), (1_000_000, 10_000)]
)
def test_duplicates_do_not_reduce_per_label_sample_size(spark, max_rows, max_bytes):
    df = spark.range(100_400).selectExpr(
        "string(least(id, 399)) AS text", "int(id >= 200) AS label"
    )
    assert Counter(
        label for _, label in collect_rows(balanced_sample(df, max_rows, max_bytes))
    ) == {0: 200, 1: 200}


@pytest.mark.parametrize("n_hot", [1, 1_000])
def test_skew_joins_match_regular_join(spark, monkeypatch, n_hot):
    monkeypatch.setattr(hot_keys, "_HOT_KEYS", n_hot)
    skewed_df = spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 400, 7)) AS key", "id"
    )
    counts_df = skewed_df.groupBy("key").count().filter("key IS DISTINCT FROM 5")
    assert_rows_equal(
        hot_keys.join_skewed_groups(skewed_df, counts_df, ["key"], "count"),
        skewed_df.join(counts_df, "key"),
    )
    assert_rows_equal(
        hot_keys.join_salted(skewed_df, counts_df, "key", "id"),
        skewed_df.join(counts_df, "key"),
    )
