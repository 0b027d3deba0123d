"""Tests for data quality rules, reports, gates and the quality-gated load."""

import pytest
from meterworks.operators.trips import count_partition_drift
from tests.helpers import assert_rows_equal, create_dataframe, trip


@pytest.fixture
def trips(spark):
    rows = [
        trip(),
        trip(
            "2019-01-10 11:00:00.1",
            "2019-01-10 11:00:00.9",
            trip_distance=0.0,
            fare_amount=0.0,
            total_amount=20.0,
        ),
        trip(
            "2019-01-31 23:50",
            "2019-02-01",
            passenger_count=2,
            trip_distance=300.0,
            total_amount=1000.0,
        ),
        trip(
            "2018-12-31 23:00",
            "2018-12-31 23:30",
            passenger_count=None,
            trip_distance=300.5,
            fare_amount=-1.0,
        ),
        trip(
            0,
            passenger_count=2,
            trip_distance=None,
            fare_amount=None,
            total_amount=None,
        ),
        trip(
            dropoff=None,
            passenger_count=0,
            trip_distance=-0.5,
            fare_amount=1000.5,
            total_amount=5.0,
        ),
    ]
    return create_dataframe(spark, "trips_raw", rows)


def test_null_timestamps_do_not_count_as_partition_drift(trips):
    assert_rows_equal(count_partition_drift(trips), [("2019", "01", 6, 1, 2, 2, 1)])
