"""Test approximate aggregates and previews against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from meterworks.queries import streams, trip_reports
from meterworks.queries.inputs_sql import EVENTS, FLAGGED_TRIPS
from tests.helpers import collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts_close(estimates, exact):
    """Assert that the last column is within 5% or 2, whichever is larger, and all other columns are equal."""
    for (*actual, estimate), (*expected, exact_count) in zip(
        collect_rows(estimates), collect_rows(exact), strict=True
    ):
        assert actual == expected and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""
        WITH {FLAGGED_TRIPS}
        SELECT year, month, measure, list_sort(list(value))
        FROM (UNPIVOT (SELECT *, epoch(dropoff) - epoch(pickup) AS duration_seconds FROM judged)
              ON trip_distance, fare_amount, duration_seconds INTO NAME measure VALUE value)
        GROUP BY ALL"""
    values_by_group = {row[:3]: row[3] for row in collect_rows(run_sql(data_dir, sql))}
    quantiles = collect_rows(trip_reports.approx_trip_quantiles(spark, data_dir))
    assert len(quantiles) == 4 * len(values_by_group)
    for year, month, measure, per_mille, n, estimate in quantiles:
        values = values_by_group[year, month, measure]
        assert n == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (per_mille + 1) / 1000 * n + 1
        assert bisect_right(values, estimate) >= (per_mille - 1) / 1000 * n - 1


def test_approx_distinct_trips_are_within_tolerance(spark, data_dir):
    count_exprs = "count(*), count(DISTINCT (tpep_pickup_datetime, pulocationid, dolocationid, fare_amount))"
    sql = f"""
        SELECT year || '-' || month, {count_exprs} FROM trips_raw GROUP BY 1
        UNION ALL SELECT year, {count_exprs} FROM trips_raw GROUP BY 1
        UNION ALL SELECT 'all', {count_exprs} FROM trips_raw"""
    assert_distinct_counts_close(
        trip_reports.approx_distinct_trips(spark, data_dir), run_sql(data_dir, sql)
    )


def test_approx_active_devices_are_within_tolerance(spark, data_dir):
    sql = f"""
        WITH {EVENTS}
        SELECT date_trunc('hour', event_ts), site, count(*), count(DISTINCT device_id)
        FROM events WHERE is_keyed GROUP BY ALL"""
    assert_distinct_counts_close(
        streams.stream_approx_active_devices(spark, data_dir), run_sql(data_dir, sql)
    )


def test_preview_returns_subset_of_partition_rows(spark, data_dir):
    sql = f"""
        WITH {FLAGGED_TRIPS}
        SELECT year, month, pickup::VARCHAR, dropoff::VARCHAR FROM judged WHERE year = '2019' AND month = '01'"""
    preview_rows = collect_rows(trip_reports.preview_partition(spark, data_dir))
    partition_rows = collect_rows(run_sql(data_dir, sql))
    assert len(preview_rows) == min(10, len(partition_rows)) and Counter(
        preview_rows
    ) <= Counter(partition_rows)
