"""Test the built-in queries on the sample tables against reference SQL or held-out labels."""

import duckdb
import pyarrow as pa
import pytest

from meterworks.llm import queries, queries_sql
from meterworks.llm.corpus import CORPUS_TABLES
from tests.helpers import assert_rows_equal


@pytest.fixture(scope="module")
def sql(sample_dir):
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        yield lambda query: pa.table(connection.sql(query))


@pytest.fixture(scope="module")
def truth(sql):
    return sql(
        "SELECT doc_id, lang, quality, toxic FROM documents LEFT JOIN labels USING (doc_id)"
    ).to_pandas()


@pytest.mark.parametrize(
    "name", ["balanced_shards", "embedding_near_duplicates", "jaccard_near_duplicates"]
)
def test_query_matches_reference_sql(spark, sample_dir, sql, name):
    actual = getattr(queries, name)(spark, sample_dir)
    expected = sql(getattr(queries_sql, name.upper()))
    assert_rows_equal(actual.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("query", "answer", "label", "least_recall"),
    [
        (queries.language_id, "lang_pred", "lang", 0.97),
        (queries.quality_scores, "predicted", "quality", 0.95),
        # Lower threshold: the sample has only about 30 toxic training examples across four languages.
        (queries.toxicity_scores, "predicted", "toxic", 0.5),
    ],
)
def test_per_class_recall_meets_threshold_on_held_out_documents(
    spark, sample_dir, truth, query, answer, label, least_recall
):
    predictions = query(spark, sample_dir).toPandas().merge(truth, on="doc_id")
    assert len(predictions) == len(truth) and predictions.score.between(0, 1).all()
    held_out = predictions[predictions.held_out]
    assert (held_out[answer] == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= least_recall
