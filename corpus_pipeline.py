"""Convert raw documents to training tokens in five sequential stages.

Every stage except the last only filters rows, preserving all input columns and values. Empty input
produces empty output. Run with ``python corpus_pipeline.py DATA_DIR DESTINATION``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm import jaccard, language, mixing, pieces, quality
from meterworks.llm.corpus import read_corpus_table, read_documents, join_labels
from meterworks.session import build_session, new_work_dir

# Fraction of tokens retained by source mixing. Leaves room to upweight small sources without duplicating documents.
TOKEN_BUDGET = 0.6


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the ``lang`` column.

    If no document has a language label, all documents containing a letter are kept.
    """
    return language.filter_by_language_score(docs, language.fit_languages(docs))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop low-quality documents. Keep all documents if none is labelled."""
    labelled_df = join_labels(
        docs, read_corpus_table(spark, sf_dir, "labels"), "quality"
    )
    return quality.filter_by_quality_score(docs, quality.fit_quality(labelled_df))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` per cluster. Texts without words are kept."""
    return jaccard.deduplicate_similar_texts(
        docs, jaccard.Similarity(width=5, percent=75)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and languages towards temperature-scaled weights, without replacement."""
    labelled_df = docs.select("text", F.col("lang").alias("domain"))
    return mixing.resample(
        docs,
        mixing.plan_tempered_mix(docs, labelled_df, budget=TOKEN_BUDGET, max_rate=1.0),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as sampled SentencePiece IDs and check that they decode to the original text."""
    return pieces.encode_documents(docs, pieces.load_vocabulary())


STAGES = [
    ("language_id", identify_languages),
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared work directory."""
    docs = read_documents(spark, sf_dir)
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline and write the tokens as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents and labels into training tokens."
    )
    parser.add_argument("data_dir")
    parser.add_argument("destination")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.destination)


if __name__ == "__main__":
    main()
