"""DataFrame utilities shared across operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Maximum row count for broadcasting a table with a few narrow columns.
BROADCAST_ROWS = 1_000_000
# Spark assigns at least 4 MB to each scan task, so most cores are idle below this many bytes per core.
_SCAN_BYTES_PER_CORE = 2 << 20
# Minimum input size that justifies the overhead of a task.
_MIN_TASK_BYTES = 128 << 10


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column or SQL expression to its keyword name, for use in ``select`` and ``agg``."""
    return [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def prevent_filter_pushdown(df: DataFrame, *col_names: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating expensive columns. Defaults to all columns.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which would parse the same JSON several times per row. It does not push filters
    through a generator, and a single-row generator adds negligible overhead.
    """
    col_names = col_names or tuple(df.columns)
    other_cols = [name for name in df.columns if name not in col_names]
    return df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(col_names)})))"
    ).selectExpr(*df.columns)


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is at most ``BROADCAST_ROWS``."""
    n_rows = df.count() if n_rows is None else n_rows
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df


def repartition_if_small(
    df: DataFrame, input_bytes: int, key: str, per_core: int = _SCAN_BYTES_PER_CORE
) -> DataFrame:
    """Repartition by ``key`` if the input files are too small to use all cores. Larger inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, input_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions, key)
        if n_partitions > 1 and input_bytes < n_cores * per_core
        else df
    )


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank as the first column. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def generate_rows(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a DataFrame from a generator expression that needs no input, such as a date sequence.

    Unioning these rows with the data before aggregating includes empty groups without an outer join.
    """
    return spark.range(1, numPartitions=1).select(*columns)


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def ensure_total_row(rollup_df: DataFrame, count_col: str) -> DataFrame:
    """Ensure rollup counts include a grand total, using 0 for an empty input where Spark would return no row."""
    combined_df = union_by_name(
        rollup_df, generate_rows(rollup_df.sparkSession, F.lit(0).alias(count_col))
    )
    return combined_df.groupBy(*rollup_df.drop(count_col).columns).agg(
        F.sum(count_col).alias(count_col)
    )
