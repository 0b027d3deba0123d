"""Readers for landed Parquet files that tolerate schema drift and corrupt files.

Spark's Parquet reader requires one schema for all files and fails on the first mismatch. Here each
file is a row with ``file_path`` and ``modified_at``, and each task decodes its own files: from the
``content`` column if present, otherwise in batches from storage, which must be accessible to pyarrow.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.labels import generate_month_partitions, parse_partition_path
from meterworks.functions.times import parse_time_text
from meterworks.operators.frames import (
    generate_rows,
    alias_columns,
    union_by_name,
    sum_or_zero,
)
from meterworks.schemas import PARTITION_KEY, TRIP_COLUMNS, TRIP_TIMES, to_ddl
from meterworks.sources import parquet_bytes
from meterworks.sources.filesystem import list_input_files, normalize_file_uri


def list_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """List all files under a directory, including empty ones, with their ``n_bytes`` but not their content."""
    scan_df = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    path_col = normalize_file_uri(F.col("_metadata.file_path")).alias("file_path")
    files_df = scan_df.select(
        path_col, *alias_columns(modified_at="modificationTime", n_bytes="length")
    )
    # The scan skips zero-byte files, but they still appear in its input file listing.
    empty_files_df = list_input_files(scan_df).join(
        scan_df.select(path_col), "file_path", "left_anti"
    )
    return union_by_name(files_df, empty_files_df.withColumn("n_bytes", F.lit(0)))


def describe_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``n_bytes``, ``n_rows`` and column ``types``; the last two are null if it is unreadable."""
    describe_udf = F.arrow_udf(
        parquet_bytes.describe_files, "n_rows bigint, types map<string,string>"
    )
    if "content" in files_df.columns:
        files_df = files_df.withColumn("n_bytes", F.length("content").cast("bigint"))
    return files_df.withColumn(
        "found", describe_udf(_content_or_path(files_df))
    ).select("file_path", "modified_at", "n_bytes", "found.*")


def _content_or_path(files_df: DataFrame) -> Column:
    return F.col("content" if "content" in files_df.columns else "file_path")


def build_file_inventory(metadata_df: DataFrame, year: int) -> DataFrame:
    """Count files, bytes and rows per partition, marking each ``present``, ``missing`` or ``unexpected`` for a year."""
    actual_df = metadata_df.withColumns(parse_partition_path(F.col("file_path")))
    expected_df = generate_rows(
        metadata_df.sparkSession,
        generate_month_partitions(year),
        F.lit(True).alias("expected"),
    )
    status = "CASE WHEN count(expected) = 0 THEN 'unexpected' WHEN count(n_bytes) = 0 THEN 'missing' ELSE 'present' END"
    by_month = union_by_name(actual_df, expected_df).groupBy(*PARTITION_KEY)
    return by_month.agg(
        *alias_columns(
            status=status,
            n_files="count(n_bytes)",
            n_bytes=sum_or_zero("n_bytes"),
            n_unreadable="count(n_bytes) - count(n_rows)",
            n_rows=sum_or_zero("n_rows"),
            last_modified="max(modified_at)",
        )
    )


def detect_schema_drift(
    metadata_df: DataFrame, columns: Mapping[str, str] = TRIP_COLUMNS
) -> DataFrame:
    """Return one row per file and drifted column, classified as ``missing``, ``extra`` or ``type_changed``.

    An ``unreadable`` file produces one row with an empty column name. Column name case and order are ignored.
    """
    expected_entries = ", ".join(
        f"'{name}', '{data_type}'" for name, data_type in columns.items()
    )
    type_pairs_sql = f"map_zip_with(map({expected_entries}), types, (name, a, b) -> named_struct('expected_type', a, 'found_type', b))"
    type_pairs_df = metadata_df.select(
        "file_path", F.explode_outer(F.expr(type_pairs_sql))
    ).select("file_path", "key", "value.*")
    issue = """CASE WHEN key IS NULL THEN 'unreadable'
                    WHEN found_type IS NULL THEN 'missing'
                    WHEN expected_type IS NULL THEN 'extra'
                    WHEN found_type != expected_type THEN 'type_changed' END"""
    classified_df = type_pairs_df.select(
        "file_path",
        *alias_columns(column_name="nvl(key, '')", issue=issue),
        "expected_type",
        "found_type",
    )
    return classified_df.filter("issue IS NOT NULL")


def read_conformed_rows(
    files_df: DataFrame, columns: Mapping[str, str] = TRIP_COLUMNS
) -> DataFrame:
    """Read all files into the declared schema, adding partition columns, ``file_path`` and ``fault``.

    Column names match case-insensitively, missing columns are null and extra columns are not read.
    Timestamps become epoch microseconds; integer columns keep only whole numbers within range. An
    unreadable file produces a single row with the error in ``fault``, which is null for all other rows.
    """
    time_text_columns = {f"{name}_text": "string" for name in TRIP_TIMES}
    decoded_df = files_df.select(
        "file_path", _content_or_path(files_df).alias("given")
    ).mapInArrow(
        partial(parquet_bytes.decode_files, columns=dict(columns), times=TRIP_TIMES),
        to_ddl(
            {**columns, **time_text_columns, "file_path": "string", "fault": "string"}
        ),
    )
    micros_exprs = {
        name: F.coalesce(name, F.unix_micros(parse_time_text(F.col(f"{name}_text"))))
        for name in TRIP_TIMES
    }
    return decoded_df.withColumns(
        micros_exprs | parse_partition_path(F.col("file_path"))
    ).select(*columns, *PARTITION_KEY, "file_path", "fault")
