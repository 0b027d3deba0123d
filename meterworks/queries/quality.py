"""Data quality reports and gates for trips and summaries."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators import quality
from meterworks.operators.keyed import find_duplicate_keys
from meterworks.operators.trips import filter_by_partition
from meterworks.plans.gated_load import GateFailure, gated_load
from meterworks.plans.landing import quarantine_invalid_trips
from meterworks.queries.inputs import YEAR, landed, stored_summary, trips
from meterworks.schemas import SUMMARY_KEY, SUMMARY_MEASURES
from meterworks.session import run_concurrently, new_work_dir
from meterworks.sources.tables import read_table


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the year's trip rule violations, per rule and in total."""
    return quality.trip_report(filter_by_partition(trips(spark, data_dir), YEAR))


def gate_resent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each resent month passes the trip quality rules."""
    return quality.gate_months(read_table(spark, data_dir, "trips_resent"))


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invalid trip rate by meter vendor and month, with subtotals."""
    return quality.vendor_scorecard(trips(spark, data_dir))


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips into clean and quarantine stores, and count both by month and violated rules."""
    work_dir = new_work_dir(spark, "screened")
    return quarantine_invalid_trips(
        trips(spark, data_dir), f"{work_dir}/clean", f"{work_dir}/quarantine"
    )


def summary_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule violations and duplicate keys in the served summary and the summary load log."""

    def build_report(table: str) -> DataFrame:
        metrics = quality.summary_report(read_table(spark, data_dir, table))
        return metrics.select(F.lit(table).alias("table_name"), "metric", "value")

    return build_report("summary_served").union(build_report("summary_loads"))


def summary_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the summary load log and flag those with conflicting values."""
    return find_duplicate_keys(
        read_table(spark, data_dir, "summary_loads"), SUMMARY_KEY, SUMMARY_MEASURES
    )


def gated_summary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage results for three gated loads: raw trips, valid trips, and valid trips into the served summary."""
    raw_path, valid_path, served_path = run_concurrently(
        spark,
        partial(landed, spark, data_dir, lambda df: filter_by_partition(df, YEAR)),
        partial(
            landed,
            spark,
            data_dir,
            lambda df: quality.screened(filter_by_partition(df, YEAR)),
        ),
        partial(stored_summary, read_table(spark, data_dir, "summary_served")),
    )

    def run_load(name: str, source: str, target: str) -> list[dict]:
        try:
            stages = gated_load(spark, source, target, YEAR)
        except GateFailure as failure:
            stages = failure.stages
        return [{"run_name": name, **stage._asdict()} for stage in stages]

    runs = run_concurrently(
        spark,
        partial(run_load, "raw", raw_path, new_work_dir(spark, "summary")),
        partial(run_load, "screened", valid_path, new_work_dir(spark, "summary")),
        partial(run_load, "screened_served", valid_path, served_path),
    )
    outcomes = pa.Table.from_pylist([stage for stages in runs for stage in stages])
    return spark.createDataFrame(
        outcomes, "run_name string, stage string, outcome string, n bigint"
    )
