"""Corpus table schemas and readers, and train/test splitting of documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.frames import broadcast_if_small, repartition_if_small
from meterworks.sources.tables import table_bytes, table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, including any columns not listed in :data:`CORPUS_TABLES`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if the input files are too small to use all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return repartition_if_small(
        docs, table_bytes(spark, data_dir, "documents"), "doc_id"
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a document is in ``fold``, using the CRC-32 of its ID string modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def join_labels(docs: DataFrame, labels_df: DataFrame, label_col: str) -> DataFrame:
    """Inner join documents to labels where ``label_col`` is 0 or 1, exposing that value as ``label``."""
    binary_labels_df = labels_df.filter(F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )
    return docs.drop("label").join(broadcast_if_small(binary_labels_df), "doc_id")
