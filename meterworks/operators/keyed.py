"""Upsert and deduplication operators for tables that should have unique keys. Key comparison is null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.operators.frames import alias_columns


def upserted(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``stored`` by key. Nulls in an update also overwrite existing values.

    Multiple updates for the same key are ambiguous and fail the job.
    """
    value_cols = [name for name in stored.columns if name not in key]
    combined_df = stored.withColumn("is_update", F.lit(False)).union(
        updates.select(*stored.columns, F.lit(True))
    )
    merged_df = combined_df.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), "is_update").alias("winner"),
        F.count_if("is_update").alias("n_updates"),
    )
    error_message = F.concat(
        F.lit("More than one update for the key "), F.to_json(F.struct(*key))
    )
    return merged_df.filter(
        F.assert_true(F.col("n_updates") <= 1, error_message).isNull()
    ).select(*key, "winner.*")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _one_per_key(df, key, order_by, F.min)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``. Equivalent to upserting the rows in that order."""
    return _one_per_key(df, key, order_by, F.max)


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Deduplicate with an aggregation instead of a window, so hot keys are reduced map-side before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*key, *order_by)]
    deduplicated_df = df.groupBy(*key).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("picked")
    )
    return deduplicated_df.select(
        *(name if name in key else f"picked.{name}" for name in df.columns)
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return duplicate keys with their row counts and the number of distinct versions of ``value_cols``."""
    versions = df.groupBy(*key, *value_cols).count()
    counts = versions.groupBy(*key).agg(
        *alias_columns(
            n_rows="sum(count)", surplus_rows="sum(count) - 1", n_versions="count(*)"
        )
    )
    return counts.filter("n_rows > 1")
