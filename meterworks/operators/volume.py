"""Daily trip volumes: historical baselines and anomaly checks for incoming data."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.times import TimeRange, utc_date
from meterworks.operators.frames import (
    generate_rows,
    alias_columns,
    union_by_name,
    sum_or_zero,
)
from meterworks.operators.trips import with_typed_times
from meterworks.schemas import PICKUP

# Lookback offsets, in days, used to compute each day's baseline.
_BASELINE_LAGS = (7, 14, 21, 28)


def explode_date_range(start: date, end: date) -> Column:
    """Return a generator column with one ``pickup_date`` per day in ``[start, end)``."""
    return F.explode(F.sequence(F.lit(start), F.lit(end - timedelta(days=1)))).alias(
        "pickup_date"
    )


def daily_pickups(
    trips: DataFrame, start: date, end: date, *group_cols: str
) -> DataFrame:
    """Return the ``count`` of raw trips in ``[start, end)``, grouped by UTC ``pickup_date`` and ``group_cols``."""
    trips_in_range = trips.filter(
        TimeRange.between(str(start), str(end)).holds_micros(F.col(PICKUP))
    )
    typed_trips = with_typed_times(trips_in_range).filter(F.col(PICKUP).isNotNull())
    return typed_trips.groupBy(
        utc_date(F.col(PICKUP)).alias("pickup_date"), *group_cols
    ).count()


def check_daily_volume(
    trips: DataFrame, start: date, end: date, factor: float = 2.0
) -> DataFrame:
    """Compare each day's trip count with the median for the same weekday over the previous four weeks.

    A day is flagged ``low`` or ``high`` if it deviates by a ratio greater than ``factor``, which suggests
    a missing or duplicate load. Days without trips count as 0.
    """
    lags = (0, *_BASELINE_LAGS)
    counts = daily_pickups(trips, start - timedelta(days=max(lags)), end)
    # Replicate each count to the later dates whose baseline includes it.
    exploded = counts.withColumn("lag", F.explode(F.lit(list(lags))))
    shifted = exploded.withColumn("pickup_date", F.expr("pickup_date + lag"))
    date_spine = generate_rows(trips.sparkSession, explode_date_range(start, end))
    days = union_by_name(shifted, date_spine).filter(
        F.col("pickup_date").between(start, end - timedelta(days=1))
    )
    current_count, *lagged_counts = (
        sum_or_zero(F.expr(f"if(lag = {lag}, count, NULL)")) for lag in lags
    )
    sorted_counts = F.sort_array(F.array(*lagged_counts))
    with_baseline = days.groupBy("pickup_date").agg(
        *alias_columns(
            n_trips=current_count, baseline=(sorted_counts[1] + sorted_counts[2]) / 2
        )
    )
    n_trips = F.col("n_trips")
    baseline = F.col("baseline")
    volume_status = (
        F.when(n_trips < baseline / factor, "low")
        .when(n_trips > baseline * factor, "high")
        .otherwise("normal")
    )
    return with_baseline.withColumn("verdict", volume_status)
