"""Model queries that use a time-based split: train on earlier data and score later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.labels import is_before_partition
from meterworks.functions.times import epoch_micros, timestamp_literal
from meterworks.models import failures, fares, pickups, rule_mining
from meterworks.operators.sensors import get_curated_readings
from meterworks.queries.inputs import YEAR, messages, trips, zones
from meterworks.schemas import PICKUP, READING_KEY, ROUTE
from meterworks.session import materialize, new_work_dir
from meterworks.sources.tables import read_table

# Training cutoffs: the first partition and the first day used for scoring instead of training.
_FARES_SCORED_FROM = (2019, 10)
_RISKS_SCORED_FROM = "2025-03-03"


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model of each tariff's charges, then predict fares for the later trips."""
    priced_trips = fares.filter_priced_trips(trips(spark, data_dir))
    is_training = is_before_partition(*_FARES_SCORED_FROM)
    model = fares.model_table(spark, new_work_dir(spark, "fare-model"))
    model.overwrite(fares.fit(priced_trips.filter(is_training)))
    scored = fares.with_expected_fare(priced_trips.filter(~is_training), model.read())
    return scored.select(
        PICKUP, *ROUTE, "trip_distance", "fare_amount", "expected_fare"
    )


def predict_device_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the device failure model, then predict failure risk for the later readings."""
    examples = materialize(
        failures.build_training_examples(
            get_curated_readings(messages(spark, data_dir))
        )
    )
    cutoff = epoch_micros(_RISKS_SCORED_FROM)
    model_path = f"{new_work_dir(spark, 'failure-model')}/model.json"
    failures.fit(examples, cutoff).save(spark, model_path)
    risk = failures.FailureModel.load(spark, model_path).risk()
    return examples.filter(F.col("event_ts") >= timestamp_literal(cutoff)).select(
        *READING_KEY, "fails_soon", risk.alias("risk")
    )


def forecast_daily_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per zone for the following January."""
    return pickups.forecast(
        trips(spark, data_dir),
        zones(spark, data_dir),
        date(YEAR + 1, 1, 1),
        date(YEAR + 1, 2, 1),
    )


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer quality rules from the stored trips and evaluate each resent month against each rule."""
    proposals = rule_mining.propose_rules(trips(spark, data_dir))
    return rule_mining.evaluate_proposals(
        read_table(spark, data_dir, "trips_resent"), proposals
    )
