"""Test each pipeline stage on a corpus with injected data quality issues."""

import pytest

import corpus_pipeline
from tests.helpers import collect_rows
from tests.llm.made_up import (
    create_documents_table,
    generate_low_quality_text,
    generate_text,
    write_corpus,
)

CLEAN_DOCS = [
    (
        doc_id,
        generate_text(doc_id, 40 + doc_id, lang),
        lang,
        "web" if doc_id % 4 else "books",
    )
    for doc_id, lang in enumerate(["aa", "aa", "bb"] * 60)
] + [(180, generate_text(180, 5_000), None, None)]
NON_ALPHABETIC_DOCS = [(200, None), (201, "", "aa"), (202, "12 34", "aa")]
LOW_QUALITY_DOCS = [
    (doc_id, generate_low_quality_text(doc_id), "aa", "web")
    for doc_id in range(300, 340)
]
DUPLICATE_DOCS = [
    (400, *CLEAN_DOCS[0][1:]),
    (400, *CLEAN_DOCS[0][1:]),
    (401, CLEAN_DOCS[99][1] + " kalo", "aa", "web"),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the output of each stage as a DataFrame."""
    quality_by_id = {
        row[0]: int(row in CLEAN_DOCS) for row in (CLEAN_DOCS + LOW_QUALITY_DOCS)[::2]
    } | {1: None, 999: 1}
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + NON_ALPHABETIC_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS,
        quality_by_id,
    )
    output_dir = corpus_pipeline.run(spark, data_dir).inputFiles()[0].rsplit("/", 2)[0]
    return [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (0, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS),
        (1, CLEAN_DOCS + DUPLICATE_DOCS),
        (2, CLEAN_DOCS),
    ],
)
def test_each_filter_drops_targeted_rows_and_preserves_others(stages, stage, kept):
    assert collect_rows(stages[stage]) == collect_rows(create_documents_table(kept))


def test_mixing_downsamples_largest_source_without_duplicates(stages):
    mixed_rows = collect_rows(stages[3])
    assert len(set(mixed_rows)) == len(mixed_rows) and set(mixed_rows) < set(
        collect_rows(stages[2])
    )
    assert (
        sum(row[3] == "books" for row in mixed_rows) / 45
        > sum(row[3] == "web" for row in mixed_rows) / 135
    )


def test_every_mixed_document_is_encoded(stages):
    assert collect_rows(
        stages[4].filter("lossless AND n_pieces > 0").select("doc_id")
    ) == collect_rows(stages[3].select("doc_id"))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}))) == []
    )
