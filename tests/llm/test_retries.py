"""Test that operators return the same rows when every task reading their input fails midway and is retried."""

import pytest
from pyspark import TaskContext

from meterworks.llm import jaccard, language, mixing, pieces, sharding, simhash
from tests.helpers import assert_rows_equal
from tests.llm.made_up import documents, generate_text

OPERATORS = {
    "shards": lambda docs: sharding.assign_shards(docs, 3),
    "fingerprints": simhash.fingerprints,
    "languages": lambda docs: docs.select(
        language.predict_language(language.fit_languages(docs))["score"]
    ),
    "copies": jaccard.near_copy_classes,
    "mixture": lambda docs: mixing.plan_tempered_mix(
        docs, docs.withColumnRenamed("lang", "domain")
    ).drop("posterior"),
    "pieces": lambda docs: pieces.encode_documents(docs, pieces.load_vocabulary()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_is_deterministic_under_task_retries(spark, name):
    def reverse_rows_and_fail_first_attempt(batches):
        for batch in batches:
            yield batch[::-1]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made up for the test")

    lang_source_pairs = [
        ("aa", "web"),
        ("aa", "web"),
        ("bb", "web"),
        ("aa", "books"),
    ] * 10
    rows = [
        (doc_id, generate_text(doc_id % 32, 60 + doc_id // 36, pair[0]), *pair)
        for doc_id, pair in enumerate(lang_source_pairs)
    ]
    docs = documents(spark, rows).select("doc_id", "text", "lang", "source")
    assert_rows_equal(
        OPERATORS[name](
            docs.mapInArrow(reverse_rows_and_fail_first_attempt, docs.schema)
        ),
        OPERATORS[name](docs),
    )
