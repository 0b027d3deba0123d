"""Profiling of raw trips, used to tune quality rules and detect skew and duplicate loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.labels import format_partition_month
from meterworks.operators.frames import alias_columns, sum_or_zero
from meterworks.operators.graphs import page_rank
from meterworks.operators.trips import with_typed_times
from meterworks.schemas import DROPOFF, PARTITION_KEY, PICKUP, ROUTE, TRIP_NATURAL_KEY
from meterworks.session import materialize

SKETCH_COLUMNS = {
    "year": "string",
    "month": "string",
    "n_rows": "bigint",
    "sketch": "binary",
}

# Sketches of 2^14 buckets take at most 16 kB and have a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000


def profile_columns(
    df: DataFrame, group_cols: Sequence[str] = PARTITION_KEY
) -> DataFrame:
    """Compute row, null and exact distinct counts, plus min, max and mean, per group and numeric column.

    Value counts for all columns are computed in one aggregation. Integers are kept separate from
    floating-point values, because casting large bigints to double loses precision.
    """
    numeric_types = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype in ("int", "bigint", "double") and name not in group_cols
    }
    stack_args = ", ".join(
        (
            f"{index}, bigint(NULL), `{name}`"
            if dtype == "double"
            else f"{index}, bigint(`{name}`), double(NULL)"
        )
        for index, (name, dtype) in enumerate(numeric_types.items())
    )
    unpivoted_df = df.selectExpr(
        *group_cols,
        f"stack({len(numeric_types)}, {stack_args}) AS (at, whole, fraction)",
    )
    counts = unpivoted_df.groupBy(*group_cols, "at", "whole", "fraction").count()
    value_counts = counts.withColumn(
        "value", F.expr("coalesce(double(whole), fraction)")
    )
    return value_counts.groupBy(
        *group_cols, F.lit(list(numeric_types))[F.col("at")].alias("column_name")
    ).agg(
        *alias_columns(
            n_rows="sum(count)",
            n_null="sum(if(value IS NULL, count, 0))",
            n_distinct="count(value)",
            min_value="min(value)",
            max_value="max(value)",
            mean_value="sum(value * count) / sum(if(value IS NULL, NULL, count))",
        )
    )


def estimate_monthly_quantiles(
    trips: DataFrame, per_mille: Sequence[int] = (10, 500, 950, 990)
) -> DataFrame:
    """Estimate distance, fare and duration quantiles per monthly partition using bounded-size sketches."""
    duration = (F.unix_seconds(DROPOFF) - F.unix_seconds(PICKUP)).cast("double")
    probabilities = [level / 1000 for level in per_mille]
    summaries = [
        F.struct(
            *alias_columns(
                measure=F.lit(name),
                n_values=F.count(name),
                estimates=F.percentile_approx(name, probabilities, _QUANTILE_ACCURACY),
            )
        )
        for name in ("trip_distance", "fare_amount", "duration_seconds")
    ]
    trips_with_duration = with_typed_times(trips).withColumn(
        "duration_seconds", duration
    )
    monthly_df = trips_with_duration.groupBy(*PARTITION_KEY).agg(
        F.array(*summaries).alias("measures")
    )
    quantiles = monthly_df.select(*PARTITION_KEY, F.inline("measures")).select(
        "*", F.posexplode("estimates").alias("at", "estimate")
    )
    per_mille_col = F.lit(list(per_mille))[F.col("at")].alias("per_mille")
    return quantiles.select(
        *PARTITION_KEY, "measure", per_mille_col, "n_values", "estimate"
    )


def build_monthly_sketches(trips: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of trip natural keys per monthly partition."""
    # xxhash64 skips nulls, so include a null indicator for each field.
    key_hash = F.xxhash64(
        *TRIP_NATURAL_KEY, *(F.isnull(name) for name in TRIP_NATURAL_KEY)
    )
    hashed_df = trips.select(*PARTITION_KEY, key_hash.alias("identity"))
    return hashed_df.groupBy(*PARTITION_KEY).agg(
        *alias_columns(
            n_rows="count(*)", sketch=F.hll_sketch_agg("identity", SKETCH_BITS)
        )
    )


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct trips per month, per year and overall, using only monthly sketches."""
    agg_exprs = alias_columns(
        n_rows=sum_or_zero("n_rows"),
        distinct_trips="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    period_sketches = sketches.withColumn(
        "period", F.explode(F.array(format_partition_month(), "year"))
    )
    return (
        period_sketches.groupBy("period")
        .agg(*agg_exprs)
        .union(sketches.agg(F.lit("all"), *agg_exprs))
    )


def count_trips_by_route(trips: DataFrame) -> DataFrame:
    """Count trips per route, excluding those with a null origin or destination."""
    return trips.dropna(subset=ROUTE).groupBy(*ROUTE).count()


def find_frequent_routes(trips: DataFrame, min_support: float = 0.0015) -> DataFrame:
    """Return routes that account for at least a ``min_support`` fraction of trips with a known route.

    Map-side aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    route_counts = materialize(count_trips_by_route(trips))
    (total,) = route_counts.agg(sum_or_zero("count")).first()
    return route_counts.filter(F.col("count") >= min_support * total).withColumnRenamed(
        "count", "estimated_trips"
    )


def rank_locations_by_flow(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each location's departure and arrival counts and its PageRank score, weighted by trip count."""
    edges = materialize(count_trips_by_route(trips).toDF("source", "target", "weight"))
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (location_id, leaving, arriving)"
    )
    traffic = endpoints.groupBy("location_id").agg(
        *alias_columns(n_departures="sum(leaving)", n_arrivals="sum(arriving)")
    )
    return traffic.join(
        page_rank(edges, damping).toDF("location_id", "score"), "location_id"
    )
