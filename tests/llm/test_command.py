"""Test the CLI that runs a single corpus operator."""

import pytest
from pyspark.errors import AnalysisException

from meterworks.llm.__main__ import main
from tests.helpers import assert_rows_equal
from tests.llm.made_up import write_corpus


def test_writes_query_result_and_refuses_to_overwrite(spark, tmp_path):
    args = [
        "balanced_shards",
        write_corpus(tmp_path, [(1, "ab"), (2, None)], {}),
        str(tmp_path / "manifest"),
    ]
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    assert_rows_equal(
        spark.read.parquet(args[-1]).select("doc_id", "size"), [(1, 10), (2, 8)]
    )


def test_rejects_helper_function_as_query_name():
    with pytest.raises(SystemExit):
        main(["read_documents", "data", "result"])
