"""Test the graph, time series and spatial operators against brute-force implementations."""

import math
import random
import re
import statistics

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterworks.functions.geo import EARTH_RADIUS_METRES
from meterworks.operators import graphs
from meterworks.operators.device_limits import compute_temperature_limits
from meterworks.operators.graphs import connected_components, page_rank
from meterworks.operators.spatial import nearest_per_zone
from meterworks.operators.timeseries import with_preceding_max, with_rolling_aggregates
from meterworks.queries.index import all_queries
from meterworks.queries.trip_reports import zone_flow_rank
from meterworks.session import session_settings
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    recorded_plans,
    collect_rows,
    run_sql,
)


@pytest.fixture
def table(spark):
    return lambda rows, *columns: spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), list(columns))
    )


def compute_exact_pagerank(edges, damping=0.85):
    """Solve for the stationary distribution of the random walk using its full transition matrix."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(source), nodes.index(target)] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return list(zip(nodes, scores.tolist()))


def test_connected_components_handles_long_chains_and_stars(table):
    nodes = random.Random(1).sample(range(-(2**61), 2**61), 300)
    chain = nodes[:200]
    star = nodes[200:297]
    pair = nodes[297:299]
    self_loop = nodes[299:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        pair,
        pair[::-1],
        self_loop * 2,
    ]
    components_df = connected_components(table(edges, "source", "target"))
    assert_rows_equal(
        components_df,
        [
            (node, min(group))
            for group in (chain, star, pair, self_loop)
            for node in group
        ],
    )


def test_hub_does_not_skew_partitions_when_graph_is_too_large_to_broadcast(
    spark, monkeypatch
):
    partition_sizes = []
    original_materialize = graphs.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        partition_sizes.extend(
            n_rows
            for _, n_rows in materialized_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return materialized_df

    for name, value in {
        "BROADCAST_ROWS": 10,
        "_HUBS": 2,
        "materialize": materialize_spy,
    }.items():
        monkeypatch.setattr(graphs, name, value)
    edges_df = spark.range(400, numPartitions=4).selectExpr(
        "id AS source", "if(id < 390, 1000, id + 1000) AS target"
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        components_df = connected_components(edges_df)
    pairs = [(node + offset, node) for node in range(390, 400) for offset in (0, 1000)]
    assert_rows_equal(
        components_df, [(node, 0) for node in [*range(390), 1000]] + pairs
    )
    assert max(partition_sizes) < 200


@pytest.mark.parametrize(
    "name",
    [
        "zone_flow_rank",
        "near_duplicate_trip_groups",
        "pickup_hotspots",
        "device_temperature_limits",
    ],
)
def test_iterative_queries_avoid_python_udfs_and_single_partition_stages(
    spark, awkward_dir, name
):
    with recorded_plans(spark) as plans:
        plans.append(get_physical_plan(all_queries()[name](spark, awkward_dir)))
    assert len(plans) > 2
    assert not re.search("Python|Pandas|Arrow|SinglePartition", "".join(plans))


def test_pagerank_handles_self_loops_and_dangling_nodes(table):
    edges = [(1, 1, 1), (1, 2, 9), (2, 3, 7), (2, 1, 1), (4, 2, 2)]
    ranks_df = page_rank(table(edges, "source", "target", "weight"), 0.5)
    assert_rows_equal(ranks_df, compute_exact_pagerank(edges, 0.5))


def test_pagerank_meets_tolerance_on_slow_mixing_graph(table):
    ring = [(node, (node + 1) % 5, 1) for node in range(5)]
    edges = [*ring, (5, 0, 1), (5, 6, 3), (7, 7, 50), (7, 5, 1)]
    ranks = dict(
        collect_rows(
            page_rank(table(edges, "source", "target", "weight"), tolerance=0.01)
        )
    )
    assert (
        sum(abs(ranks[node] - score) for node, score in compute_exact_pagerank(edges))
        <= 0.01
    )
    assert sum(ranks.values()) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_zone_flow_rank_matches_exact_pagerank(request, spark, data):
    data_dir = request.getfixturevalue(data)
    routes_sql = "SELECT pulocationid a, dolocationid b, count(*) FROM trips_raw WHERE a + b IS NOT NULL GROUP BY ALL"
    edges = collect_rows(run_sql(data_dir, routes_sql))
    expected = [
        (
            node,
            sum(n for a, _, n in edges if a == node),
            sum(n for _, b, n in edges if b == node),
            score,
        )
        for node, score in compute_exact_pagerank(edges)
    ]
    assert_rows_equal(zone_flow_rank(spark, data_dir), expected)


def test_rolling_aggregates_match_brute_force(table):
    rng = random.Random(2)
    rows = [
        (rng.randrange(2), rng.randrange(-60, 60), rng.choice([None, *range(9)]))
        for _ in range(150)
    ]
    measures = {agg: (agg, F.col("value")) for agg in ("count", "sum", "min", "max")}
    expected = []
    for key, time, value in rows:
        window = [
            v
            for k, t, v in rows
            if k == key and time - 10 <= t <= time and v is not None
        ]
        expected.append(
            (
                key,
                time,
                value,
                len(window),
                *((sum(window), min(window), max(window)) if window else [None] * 3),
            )
        )
    assert_rows_equal(
        with_rolling_aggregates(
            table(rows, "key", "time", "value"), ["key"], F.col("time"), 10, measures
        ),
        expected,
    )


def test_preceding_max_propagates_across_range_partitions(spark, table):
    rng = random.Random(3)
    values = [i + rng.randrange(80) for i in range(200)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = with_preceding_max(
            table(list(enumerate(values))[::-1], "at", "value"),
            ["at"],
            "value",
            "front",
        )
    assert_rows_equal(
        actual_df,
        [(i, value, max(values[:i], default=None)) for i, value in enumerate(values)],
    )


def test_temperature_limits_match_iterative_sigma_clipping(table):
    rng = random.Random(4)
    devices = {
        "single": [5.0],
        "constant": [60.1] * 7,
        "on the limit": [0.0] * 9 + [10.0],
        "heavy tail": [rng.gauss(60, 1) for _ in range(80)]
        + [60 + 2.0**power for power in range(2, 7)],
    }
    expected = []
    for device, values in devices.items():
        inliers, next_inliers = None, values
        while inliers != next_inliers:
            inliers = next_inliers
            mean, margin = statistics.fmean(inliers), 3 * statistics.pstdev(inliers)
            next_inliers = [
                value for value in inliers if abs(value - mean) <= margin + 1e-9
            ]
        expected.append(
            (device, len(values), len(inliers), mean, mean - margin, mean + margin)
        )
    readings_df = table(
        [(name, value) for name in devices for value in devices[name]],
        "device_id",
        "temperature_c",
    )
    assert_rows_equal(compute_temperature_limits(readings_df), expected)


@pytest.mark.parametrize("crowd", [100, 5_000])
def test_nearest_neighbours_match_brute_force_worldwide(table, crowd):
    def distance_metres(origin, destination):
        endpoints = [np.radians(coord) for coord in (origin, destination)]
        chord = math.dist(
            *(
                (np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat))
                for lon, lat in endpoints
            )
        )
        return 2 * EARTH_RADIUS_METRES * math.asin(min(chord / 2, 1))

    rng = random.Random(5)
    coords = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(150)]
    coords += [(rng.gauss(10, 5e-5), rng.gauss(10, 5e-5)) for _ in range(crowd)] + [
        (-180.0, 0.0)
    ] * 100
    centres = [
        (180.0, 0.0),
        (0.0, 90.0),
        (10.0, 10.0),
        (10.5, 9.0),
        (-170.0, -10.0),
        *coords[:5],
    ]
    expected = []
    for zone, centre in enumerate(centres):
        by_distance = sorted(
            (round(distance_metres(centre, coord), 3), doc_id)
            for doc_id, coord in enumerate(coords)
        )
        expected += [
            (zone, rank, doc_id) for rank, (_, doc_id) in enumerate(by_distance[:4], 1)
        ]
    points_df = table(
        [(doc_id, *coord) for doc_id, coord in enumerate(coords)],
        "doc_id",
        "lon",
        "lat",
    )
    zones_df = table(
        [(zone, *centre) for zone, centre in enumerate(centres)],
        "location_id",
        "lon",
        "lat",
    )
    assert_rows_equal(nearest_per_zone(points_df, zones_df, k=4).drop("d"), expected)
    assert nearest_per_zone(points_df.limit(2), zones_df, k=4).count() == 2 * len(
        centres
    )
