"""Predefined queries that run each corpus operator over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm import (
    embedding_dedup,
    jaccard,
    language,
    mixing,
    pieces,
    quality,
    sharding,
    toxicity,
)
from meterworks.llm.corpus import (
    in_fold,
    read_corpus_table,
    read_documents,
    join_labels,
)
from meterworks.operators.frames import alias_columns
from meterworks.session import materialize

SHARDS = 24
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 contiguous, size-balanced shards with each document's position, size and checksum."""
    metadata_cols = alias_columns(
        size=sharding.stored_size(), text_crc32="crc32(nvl(text, ''))"
    )
    docs = materialize(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", *metadata_cols)
    )
    sharded_df = sharding.assign_shards(
        docs, SHARDS, size=F.col("size"), tie=F.col("text_crc32")
    )
    strategy_col, grown_shard_col = alias_columns(
        law="'bytes'", grown_shard="int(NULL)"
    )
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy_col, "shard", "slot", grown_shard_col
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one third from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    prediction = language.predict_language(
        language.fit_languages(docs.filter(~held_out))
    )
    return docs.select(
        "doc_id", *alias_columns(held_out=held_out, found=prediction)
    ).select("doc_id", "held_out", "found.*")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label at cosine similarity >= 0.98 and mark one representative per cluster."""
    return embedding_dedup.cluster_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity and apply fixed and per-language thresholds, holding out one third from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    labelled_df = join_labels(
        docs.filter(~held_out), read_corpus_table(spark, data_dir, "labels"), "toxic"
    )
    prediction_cols = alias_columns(
        held_out=held_out, score="score", predicted=f"int(score >= {MIN_TOXICITY}D)"
    )
    flags = toxicity.flag_toxic(docs, toxicity.fit_toxicity(labelled_df), MIN_TOXICITY)
    return flags.select(
        "doc_id",
        *prediction_cols,
        *alias_columns(language_threshold="threshold", flagged="flagged"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out one fifth from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    labelled_df = join_labels(
        docs.filter(~held_out), read_corpus_table(spark, data_dir, "labels"), "quality"
    )
    score = quality.quality_score(quality.fit_quality(labelled_df))
    scored = docs.select("doc_id", *alias_columns(held_out=held_out, score=score))
    return scored.select("*", *alias_columns(predicted=f"int(score >= {MIN_QUALITY}D)"))


def jaccard_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.75 over five-word shingles."""
    return jaccard.near_copy_classes(
        read_documents(spark, data_dir), jaccard.Similarity(width=5, percent=75)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling rates that upweight small sources and languages while preserving corpus size."""
    docs = read_documents(spark, data_dir)
    return mixing.plan_tempered_mix(
        docs, docs.select("text", F.col("lang").alias("domain"))
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of every document and check that it round-trips."""
    return pieces.encode_documents(
        read_documents(spark, data_dir), pieces.load_vocabulary()
    )
