"""Tests that evaluate the models on held-out data."""

import math
import statistics
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterworks.functions.times import epoch_micros, timestamp_literal
from meterworks.models import failures, fares, pickups, rule_mining
from meterworks.operators.sensors import get_curated_readings
from meterworks.queries import inputs, predictions
from meterworks.queries.inputs_sql import CURATED, FLAGGED_TRIPS
from meterworks.schemas import PICKUP
from meterworks.session import materialize
from tests.helpers import (
    assert_rows_equal,
    create_dataframe,
    collect_rows,
    run_sql,
    trip,
)


def load_trips_with_fares(data_dir, partition_filter):
    sql = f"""
        WITH {FLAGGED_TRIPS}
        SELECT tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, fare_amount FROM judged
        WHERE len(broken) = 0 AND trip_distance + fare_amount IS NOT NULL AND year || month {partition_filter}"""
    return collect_rows(run_sql(data_dir, sql))


def test_fare_model_halves_median_baseline_error(spark, sample_dir):
    scored = predictions.fare_model(spark, sample_dir)
    assert_rows_equal(
        scored.drop("expected_fare"), load_trips_with_fares(sample_dir, ">= '201910'")
    )
    median_fare = statistics.median(
        row[-1] for row in load_trips_with_fares(sample_dir, "< '201910'")
    )
    fare_pairs = collect_rows(scored.select("fare_amount", "expected_fare"))
    median_abs_error = statistics.median(
        abs(fare - predicted) for fare, predicted in fare_pairs
    )
    assert (
        median_abs_error
        <= statistics.median(abs(fare - median_fare) for fare, _ in fare_pairs) / 2
    )


def test_fare_model_handles_outliers_and_unseen_rate_codes(spark):
    metered = [
        trip(trip_distance=miles / 10, fare_amount=3 + miles / 4)
        for miles in range(100)
    ]
    outliers = [trip(trip_distance=290.0), trip(fare_amount=990.0)] * 3
    flat_rate = [
        trip(ratecodeid=2, trip_distance=15 + miles / 10, fare_amount=52.0)
        for miles in range(30)
    ]
    model = fares.fit(
        create_dataframe(spark, "trips_raw", metered * 5 + outliers + flat_rate)
    )
    holdout = create_dataframe(
        spark,
        "trips_raw",
        [
            trip(ratecodeid=rate_code, trip_distance=4.0)
            for rate_code in (1, 2, 77, None)
        ],
    )
    predicted_fares = dict(
        collect_rows(
            fares.with_expected_fare(holdout, model).select(
                "ratecodeid", "expected_fare"
            )
        )
    )
    assert predicted_fares == pytest.approx({1: 13, 2: 52, 77: 13, None: 13}, abs=0.1)
    assert fares.with_expected_fare(holdout, fares.fit(holdout.limit(0))).isEmpty()


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_failure_model_scores_holdout_readings_and_meets_auc_threshold(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    sql = f"""
        WITH {CURATED}
        SELECT device_id, event_ts, EXISTS (
            SELECT 1 FROM curated AS failed
            WHERE failed.device_id = now.device_id AND failed.status = 'FAIL'
              AND failed.event_ts BETWEEN now.event_ts AND now.event_ts + INTERVAL 10 MINUTE)
        FROM curated AS now WHERE status IS DISTINCT FROM 'FAIL' AND event_ts >= '2025-03-03'"""
    scored = predictions.predict_device_failure(spark, data_dir)
    assert_rows_equal(scored.drop("risk"), run_sql(data_dir, sql))
    fails_soon, risk = map(
        pd.Series, zip(*collect_rows(scored.select("fails_soon", "risk")))
    )
    assert risk.between(0, 1).all()
    if data == "sample_dir":
        assert (risk.rank()[fails_soon].mean() - (fails_soon.sum() + 1) / 2) / (
            ~fails_soon
        ).sum() >= 0.8


def test_failure_features_and_training_do_not_leak_future_data(spark, sample_dir):
    readings = get_curated_readings(inputs.messages(spark, sample_dir))
    cutoff = epoch_micros("2025-03-01 12:00")
    before_cutoff = F.col("event_ts") < timestamp_literal(cutoff)
    all_examples, past_examples = (
        materialize(failures.build_training_examples(df))
        for df in (readings, readings.where(before_cutoff))
    )
    assert_rows_equal(
        all_examples.where(before_cutoff).drop("fails_soon"),
        past_examples.drop("fails_soon"),
    )
    assert failures.fit(all_examples, cutoff).weights == pytest.approx(
        failures.fit(past_examples, cutoff).weights
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    sql = f"WITH {FLAGGED_TRIPS} SELECT pulocationid, pickup::DATE, count(*) FROM judged GROUP BY ALL"
    counts = {(zone, day): n for zone, day, n in collect_rows(run_sql(sample_dir, sql))}
    rows = collect_rows(predictions.forecast_daily_pickups(spark, sample_dir))
    assert len(rows) == 31 * inputs.zones(spark, sample_dir).count()
    error = naive_error = 0
    for zone, day, actual, forecast in rows:
        assert actual == counts.get((zone, day), 0) and 0 <= forecast < math.inf
        error += (actual - forecast) ** 2
        naive_error += (
            actual - counts.get((zone, day - timedelta(weeks=(day.day + 6) // 7)), 0)
        ) ** 2
    assert error < naive_error


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    trips = inputs.trips(spark, sample_dir)
    zones = inputs.zones(spark, sample_dir)
    full_data_forecast, past_data_forecast = (
        pickups.forecast(df, zones, date(2019, 7, 1), date(2019, 7, 8)).drop(
            "actual_pickups"
        )
        for df in (trips, trips.where(F.col(PICKUP) < epoch_micros("2019-07-01")))
    )
    assert_rows_equal(full_data_forecast, past_data_forecast)


def test_mined_rules_pass_normal_month_and_detect_drift(spark, sample_dir):
    trips = inputs.trips(spark, sample_dir)
    proposals = rule_mining.propose_rules(trips.where("year < '2020'"))
    holdout = trips.where("year = '2020'")
    overrides = {
        "month": "'02'",
        "trip_distance": "trip_distance * 1609",
        "vendorid": "int(NULL)",
        "payment_type": "9",
    }
    drifted = holdout.withColumns(
        {name: F.expr(value) for name, value in overrides.items()}
    )
    failed = (
        rule_mining.evaluate_proposals(holdout.union(drifted), proposals)
        .where("NOT passed")
        .select("month", "rule_name")
    )
    assert_rows_equal(
        failed,
        [
            ("02", "trip_distance_in_range"),
            ("02", "vendorid_filled"),
            ("02", "payment_type_known"),
        ],
    )


def test_suggested_rules_cover_all_categories(spark, sample_dir):
    categories = (
        predictions.suggest_quality_rules(spark, sample_dir)
        .select("category")
        .distinct()
    )
    assert_rows_equal(categories, [("accuracy",), ("completeness",), ("validity",)])


@pytest.mark.parametrize(
    "name",
    [
        "fare_model",
        "predict_device_failure",
        "forecast_daily_pickups",
        "suggest_quality_rules",
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, name):
    assert getattr(predictions, name)(spark, empty_dir).isEmpty()
