"""Tests for physical plan properties that determine how the jobs scale."""

import pytest

from meterworks.operators import frames
from meterworks.queries.index import all_queries
from meterworks.session import session_settings
from tests.helpers import get_physical_plan


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda name: get_physical_plan(all_queries()[name](spark, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "trip_quality_report",
        "vendor_quality_scorecard",
        "partition_drift",
        "daily_volume_check",
        "duplicate_trips_by_month",
        "trip_column_profile",
        "approx_trip_quantiles",
        "metrics_epoch_audit",
    ],
)
def test_report_scans_input_once(plan, name):
    assert plan(name).count("FileScan") == 1


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("lookup_pickups", "parseJson"),
        ("reconcile_documents", "parseJson"),
        ("trip_id_clashes", "parseJson"),
        ("nearest_pickup", "parseJson"),
        ("audit_file_schemas", "ArrowEvalPython"),
    ],
)
def test_filters_do_not_duplicate_parsing(plan, name, parser):
    assert plan(name).count(parser) == 1


@pytest.mark.parametrize("name", ["latest_metrics", "latest_windows", "nearest_pickup"])
def test_top_n_query_avoids_global_sort(plan, name):
    physical_plan = plan(name)
    assert (
        "TakeOrderedAndProject" in physical_plan
        and "rangepartitioning" not in physical_plan
    )


def test_only_small_inputs_are_repartitioned_or_broadcast(spark):
    df = spark.range(10)
    assert frames.repartition_if_small(df, 1 << 40, "id") is df
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_physical_plan(
            df.join(frames.broadcast_if_small(df), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            df.join(frames.broadcast_if_small(df, frames.BROADCAST_ROWS + 1), "id")
        )
