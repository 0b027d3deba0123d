"""Estimate each device's normal temperature range with iterative sigma clipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.operators.frames import broadcast_if_small, alias_columns, union_by_name
from meterworks.session import materialize

# Prevents floating-point error from clipping a value that is exactly on the limit.
_TOLERANCE = 1e-9


def compute_temperature_limits(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Return each device's sigma-clipped mean temperature and limits.

    Each iteration permanently removes values more than ``sigmas`` standard deviations from the mean
    by narrowing the device's inlier interval. Iterations run on a temperature histogram and skip
    devices that have converged, meaning their interval contains no outliers.
    """
    histogram = materialize(
        readings.groupBy("device_id", F.col("temperature_c").alias("value")).count()
    )
    initial_stats = alias_columns(
        n_readings="sum(count)",
        low="min(value)",
        high="max(value)",
        mean_c="avg(value)",
    )
    pending = materialize(histogram.groupBy("device_id").agg(*initial_stats))
    n_pending, converged = pending.count(), []
    has_outliers = F.expr("coldest < low OR hottest > high")
    while n_pending or not converged:
        clipped = materialize(
            _sigma_clip_once(histogram, broadcast_if_small(pending, n_pending), sigmas)
        )
        converged.append(clipped.filter(~has_outliers))
        pending = clipped.filter(has_outliers)
        n_pending = pending.count()
    bounds = alias_columns(
        low_c=f"mean_c - {sigmas} * deviation", high_c=f"mean_c + {sigmas} * deviation"
    )
    return union_by_name(*converged).select(
        "device_id", "n_readings", "n_kept", "mean_c", *bounds
    )


def _sigma_clip_once(
    histogram: DataFrame, devices: DataFrame, sigmas: float
) -> DataFrame:
    """Run one clipping iteration. Sums are centred on the previous mean to keep the variance numerically stable."""
    inliers = histogram.join(devices, "device_id").filter("value BETWEEN low AND high")
    stats = inliers.groupBy(
        "device_id", "n_readings", F.col("mean_c").alias("centre")
    ).agg(
        *alias_columns(
            n_kept="sum(count)",
            shift="sum(count * (value - mean_c)) / sum(count)",
            square="sum(count * pow(value - mean_c, 2)) / sum(count)",
            coldest="min(value)",
            hottest="max(value)",
        )
    )
    moments = alias_columns(
        mean_c="centre + shift", deviation="sqrt(greatest(square - shift * shift, 0))"
    )
    threshold = f"({sigmas} * deviation + {_TOLERANCE})"
    bounds = alias_columns(
        low=f"greatest(coldest, mean_c - {threshold})",
        high=f"least(hottest, mean_c + {threshold})",
    )
    return stats.select("*", *moments).select("*", *bounds)
