"""Forecast daily pickups per zone for the coming weeks to estimate the next delivery's volume.

Individual zones are too noisy to forecast directly. Instead, recent citywide volume per weekday is
adjusted by last year's seasonal change and allocated by zone share. A zone's weekday share is
shrunk towards its overall share when data is sparse.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.operators.frames import alias_columns
from meterworks.operators.volume import daily_pickups, explode_date_range
from meterworks.session import materialize

# The window for baseline citywide volume, and a 52-week year to keep weekdays aligned.
_RECENT_WINDOW = timedelta(weeks=5)
_YEAR = timedelta(weeks=52)
# Larger changes in last year's volume are treated as missing data rather than seasonality.
_MAX_SEASONAL_CHANGE = 0.3
# At this many expected pickups on a weekday, a zone's weekday share and overall share have equal weight.
_PRIOR_PICKUPS = 200


def forecast(
    trips: DataFrame,
    zones: DataFrame,
    start: date,
    end: date,
    lookback: timedelta = _YEAR + _RECENT_WINDOW,
) -> DataFrame:
    """Return forecast and actual pickups per zone and day from ``start`` up to ``end``.

    Trains on the ``lookback`` period before ``start``. The default is the minimum that captures last year's seasonality.
    """
    counts = daily_pickups(trips, start - lookback, end, "pulocationid")
    counts = materialize(counts.withColumnRenamed("pulocationid", "location_id"))
    day = F.col("pickup_date")
    history = counts.filter(day < start).withColumn("weekday", F.weekday(day))

    by_weekday = history.groupBy("location_id", "weekday").agg(
        F.sum("count").alias("zone_on_weekday")
    )
    by_zone = history.groupBy("location_id").agg(F.sum("count").alias("zone_total"))
    grid = (
        zones.select("location_id", explode_date_range(start, end))
        .withColumn("weekday", F.weekday(day))
        .join(
            F.broadcast(_estimate_city_weekday_volume(history, start, end)),
            "weekday",
            "left",
        )
        .join(by_zone, "location_id", "left")
        .join(by_weekday, ["location_id", "weekday"], "left")
        .join(counts, ["location_id", "pickup_date"], "left")
    )
    share = "zone_total / city_total"
    weekday_factor = f"(nvl(zone_on_weekday, 0) + {_PRIOR_PICKUPS}) / ({share} * city_on_weekday + {_PRIOR_PICKUPS})"
    pickups = alias_columns(
        actual_pickups="nvl(count, 0)",
        forecast_pickups=f"nvl(volume * {share} * {weekday_factor}, 0)",
    )
    return grid.select("location_id", day, *pickups)


def _estimate_city_weekday_volume(
    history: DataFrame, start: date, end: date
) -> DataFrame:
    """Return citywide historical pickups and expected ``volume`` for each day of the week."""

    def median_pickups(window_start: date, window_end: date) -> Column:
        """Return the median daily count, which is robust to holidays and to missing or duplicated days."""
        day = F.col("pickup_date")
        return F.median(
            F.when((day >= window_start) & (day < window_end), F.col("count"))
        )

    daily_counts = history.groupBy("weekday", "pickup_date").agg(
        F.sum("count").alias("count")
    )
    weekday_stats = daily_counts.groupBy("weekday").agg(
        *alias_columns(
            city_on_weekday="sum(count)",
            recent=F.coalesce(
                median_pickups(start - _RECENT_WINDOW, start), F.median("count")
            ),
            change=median_pickups(start - _YEAR, end - _YEAR)
            / median_pickups(start - _YEAR - _RECENT_WINDOW, start - _YEAR)
            - 1,
        )
    )
    global_window = Window.partitionBy()
    change = F.avg("change").over(global_window)
    seasonal_factor = 1 + F.when(
        F.abs(change) <= _MAX_SEASONAL_CHANGE, change
    ).otherwise(0)
    city_total = F.sum("city_on_weekday").over(global_window)
    return weekday_stats.withColumns(
        {"volume": F.col("recent") * seasonal_factor, "city_total": city_total}
    )
