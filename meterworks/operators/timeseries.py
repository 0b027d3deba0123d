"""Rolling and cumulative aggregates that avoid moving an entire series into one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.times import floor_to
from meterworks.session import cached, materialize

_MERGE_FUNCTIONS = {
    "sum": lambda left, right: F.coalesce(left + right, left, right),
    "count": lambda left, right: left + right,
    "min": F.least,
    "max": F.greatest,
}


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    window_size: int,
    aggregations: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    """Add rolling aggregates per key over the inclusive range ``[position - window_size, position]``.

    ``position`` must be an integer column. Each aggregation pairs ``sum``, ``count``, ``min`` or ``max`` with a column.

    The series is split into buckets of width ``window_size``, and each row is copied one bucket ahead.
    A row's window is then a prefix of its bucket's original rows plus a suffix of the shifted rows. Both
    are running aggregates, so the cost is linear regardless of density, and hot keys are spread across buckets.
    """
    exploded = df.withColumn("is_carried", F.explode(F.lit([False, True])))
    is_shifted = F.col("is_carried")
    with_position = exploded.withColumn(
        "place", position + F.when(is_shifted, window_size).otherwise(0)
    )
    bucketed = with_position.withColumn("block", floor_to(F.col("place"), window_size))
    bucket_window = Window.partitionBy("block", *keys)
    prefix_window = bucket_window.orderBy("place")
    suffix_window = bucket_window.orderBy(F.desc("place"))

    def build_rolling_aggregate(func_name: str, value: Column) -> Column:
        prefix_agg = F.call_function(func_name, F.when(~is_shifted, value)).over(
            prefix_window
        )
        suffix_agg = F.call_function(func_name, F.when(is_shifted, value)).over(
            suffix_window
        )
        return _MERGE_FUNCTIONS[func_name](prefix_agg, suffix_agg)

    aggregated = bucketed.withColumns(
        {name: build_rolling_aggregate(*spec) for name, spec in aggregations.items()}
    )
    return aggregated.filter(~is_shifted).drop("is_carried", "place", "block")


def with_preceding_max(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the running maximum of ``value_col`` over all preceding rows, excluding the current row.

    ``order_by`` must define a unique global ordering. Rows are range-partitioned evenly, and each
    partition is scanned independently, seeded with the maximum of all earlier partitions from a lookup
    table with one row per partition.
    """
    with cached(df):
        partitioned = materialize(
            df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
        )
    preceding_frame = (Window.unboundedPreceding, -1)
    partition_maxima = partitioned.groupBy("range").agg(
        F.max(value_col).alias("maximum")
    )
    preceding_maxima = partition_maxima.select(
        "range",
        F.max("maximum")
        .over(Window.orderBy("range").rowsBetween(*preceding_frame))
        .alias("start"),
    )
    local_max = F.max(value_col).over(
        Window.partitionBy("range").orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "range"
    )
    joined = repartitioned.join(F.broadcast(preceding_maxima), "range")
    return joined.select(*df.columns, F.greatest(local_max, "start").alias(output_col))
