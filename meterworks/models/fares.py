"""Predict trip fares to detect anomalies that pass the fixed range checks.

The model mirrors a taxi meter: each tariff has a base charge, a per-mile rate and a per-minute
rate. The coefficients form a small table, so scoring is a join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.times import MINUTE
from meterworks.operators.frames import alias_columns
from meterworks.operators.quality import screened
from meterworks.schemas import DROPOFF, PICKUP
from meterworks.session import materialize
from meterworks.sources.versioned import VersionedTable

# The null-tariff row is fitted on all trips and is the fallback for rare, unknown or null tariffs.
MODEL_COLUMNS = {
    "tariff": "int",
    "base": "double",
    "per_mile": "double",
    "per_minute": "double",
}

# A tariff needs a minimum trip count and a minimum share (1 in N trips) to get its own coefficients.
# The share threshold bounds the size of the model, which is broadcast.
_MIN_TRIPS = 30
_MAX_TARIFF_RARITY = 10_000
# Each iteration downweights trips by their residual from the previous fit, using these decreasing scales.
# The scales are fractions of the typical fare.
_ERROR_SCALES = (2.0, 0.4, 0.1)
# Keeps the fit solvable when distance and duration are constant or collinear.
_RIDGE = 1e-3


def filter_priced_trips(trips: DataFrame) -> DataFrame:
    """Return raw trips that pass all quality rules and have a distance and fare, for training or scoring."""
    return screened(trips).dropna(subset=["trip_distance", "fare_amount"])


def model_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the versioned table that stores the fitted coefficients."""
    return VersionedTable(spark, root, MODEL_COLUMNS)


def _duration_minutes() -> Column:
    return (F.col(DROPOFF).cast("double") - F.col(PICKUP)) / MINUTE


def fit(trips: DataFrame) -> DataFrame:
    """Fit per-tariff coefficients with iteratively reweighted least squares to limit the influence of outliers."""
    features = trips.select(
        "ratecodeid",
        *alias_columns(
            miles="trip_distance", minutes=_duration_minutes(), fare="fare_amount"
        ),
    )
    tariff_and_fallback = F.expr(
        "if(ratecodeid IS NULL, array(NULL), array(ratecodeid, NULL))"
    )
    examples = features.withColumn("tariff", F.explode(tariff_and_fallback))
    model = _initialise_model(examples)
    for scale in _ERROR_SCALES:
        model = materialize(_fit_weighted_least_squares(examples, model, scale))
    return model.select(*MODEL_COLUMNS)


def _initialise_model(examples: DataFrame) -> DataFrame:
    """Split each tariff's ``usual`` fare evenly between base and distance, using geometric means to resist outliers."""
    aggs = alias_columns(
        n="count(*)", usual="exp(avg(ln(1 + fare)))", miles="exp(avg(ln(1 + miles)))"
    )
    tariff_stats = materialize(examples.groupBy("tariff").agg(*aggs))
    (n_trips,) = tariff_stats.selectExpr("nvl(max(n), 0)").first()
    eligible = tariff_stats.filter(
        f"tariff IS NULL OR (n >= {_MIN_TRIPS} AND n * {_MAX_TARIFF_RARITY} >= {n_trips})"
    )
    return eligible.select(
        "tariff",
        "usual",
        *alias_columns(base="usual / 2", per_mile="usual / 2 / miles", per_minute="0D"),
    )


def _fit_weighted_least_squares(
    examples: DataFrame, model: DataFrame, scale: float
) -> DataFrame:
    """Refit each tariff by computing weighted moments in one aggregation and solving the 2x2 normal equations."""
    coefficients = model.withColumnRenamed("tariff", "own").withColumn(
        "tolerance", scale * F.col("usual")
    )
    joined = examples.join(F.broadcast(coefficients), F.expr("tariff <=> own"))
    residual = "fare - base - per_mile * miles - per_minute * minutes"
    weighted = joined.withColumn(
        "weight", F.expr(f"1 / pow(1 + pow(({residual}) / tolerance, 2), 2)")
    )

    def mean(expr: str) -> str:
        return f"(sum(weight * {expr}) / sum(weight))"

    def covariance(x: str, y: str) -> str:
        return f"{mean(f'{x} * {y}')} - {mean(x)} * {mean(y)}"

    moments = weighted.groupBy("tariff", "usual").agg(
        *alias_columns(
            mean_miles=mean("miles"),
            mean_minutes=mean("minutes"),
            mean_fare=mean("fare"),
            miles_miles=f"{covariance('miles', 'miles')} + {_RIDGE}",
            minutes_minutes=f"{covariance('minutes', 'minutes')} + {_RIDGE}",
            miles_minutes=covariance("miles", "minutes"),
            miles_fare=covariance("miles", "fare"),
            minutes_fare=covariance("minutes", "fare"),
        )
    )
    determinant = "(miles_miles * minutes_minutes - miles_minutes * miles_minutes)"
    slopes = alias_columns(
        per_mile=f"nvl(try_divide(miles_fare * minutes_minutes - minutes_fare * miles_minutes, {determinant}), 0)",
        per_minute=f"nvl(try_divide(minutes_fare * miles_miles - miles_fare * miles_minutes, {determinant}), 0)",
    )
    intercept = "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS base"
    return moments.select("*", *slopes).selectExpr(
        "tariff", intercept, "per_mile", "per_minute", "usual"
    )


def with_expected_fare(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_fare`` to each trip. Return no rows if the model was trained on empty input."""
    coefficients = model.select(
        "tariff", F.struct("base", "per_mile", "per_minute").alias("charges")
    )
    fallback = coefficients.filter("tariff IS NULL").select("charges").scalar()
    joined = trips.join(
        F.broadcast(coefficients), F.expr("ratecodeid = tariff"), "left"
    )
    scorable = joined.withColumn("charges", F.coalesce("charges", fallback)).filter(
        "charges IS NOT NULL"
    )
    fare = (
        F.expr("charges.base + charges.per_mile * trip_distance")
        + F.col("charges.per_minute") * _duration_minutes()
    )
    return scorable.select(*trips.columns, fare.alias("expected_fare"))
