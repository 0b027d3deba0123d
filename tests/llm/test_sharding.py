"""Test shard assignment against a pure-Python cumulative sum implementation."""

from collections import Counter

import pytest

from meterworks.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def assign_shards_sequentially(rows, n_shards):
    doc_sizes = sorted(
        (doc_id is not None, doc_id, len((text or "").encode()) + 8)
        for doc_id, text in rows
    )
    total_size = sum(size for *_, size in doc_sizes)
    offset = 0
    row_counts = Counter()
    for _, doc_id, size in doc_sizes:
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        yield doc_id, size, shard, row_counts[shard]
        offset, row_counts[shard] = offset + size, row_counts[shard] + 1


@pytest.mark.parametrize("n_shards", [1, 7, 500])
def test_sharding_with_edge_cases_matches_sequential_reference(spark, n_shards):
    rows = [
        (doc_id * 7919 % 1009 - 500, generate_text(doc_id, doc_id % 90))
        for doc_id in range(200)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (2**63 - 1, "é" * 40_000),
        (-(2**63), ""),
        *[(5, "again")] * 60,
    ]
    sharded_df = assign_shards(documents(spark, rows), n_shards)
    assert_rows_equal(
        sharded_df.select("doc_id", "size", "shard", "slot"),
        list(assign_shards_sequentially(rows, n_shards)),
    )
    assert sharded_df.columns[-4:] == ["a.b", "size", "shard", "slot"]
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "SinglePartition" not in get_physical_plan(sharded_df)


def test_written_shards_are_contiguous_and_balanced(spark, tmp_path):
    write_shards(
        documents(spark, [(doc_id, "x" * 92) for doc_id in range(90)]),
        f"{tmp_path}/shards",
        3,
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards").select(
        "doc_id", "shard", "slot", "text"
    )
    assert_rows_equal(
        written_df, [(doc_id, *divmod(doc_id, 30), "x" * 92) for doc_id in range(90)]
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert collect_rows(assign_shards(documents(spark, []), 3)) == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
