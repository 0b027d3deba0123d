"""Detect redelivered trips: exact duplicates, changed records and near duplicates with shifted timestamps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.labels import in_partitions
from meterworks.functions.money import exact_sum
from meterworks.functions.times import floor_to
from meterworks.operators.frames import alias_columns
from meterworks.operators.graphs import connected_components
from meterworks.operators.trips import list_partitions, with_typed_times
from meterworks.schemas import (
    DROPOFF,
    PARTITION_KEY,
    PICKUP,
    ROUTE,
    TRIP_COLUMNS,
    TRIP_NATURAL_KEY,
)
from meterworks.session import materialize

# Near duplicates must match exactly on these columns.
_RIDE_MATCH_KEY = (*ROUTE, "trip_distance", "fare_amount")
# Block size used to prune isolated trips, in multiples of the time tolerance.
_SHIFTS_PER_BLOCK = 120


def count_duplicates_by_month(trips: DataFrame) -> DataFrame:
    """Count duplicate groups and surplus rows per partition, both by exact match and by natural key."""
    exact_counts = trips.groupBy(*PARTITION_KEY, *TRIP_COLUMNS).count()
    key_counts = exact_counts.groupBy(*PARTITION_KEY, *TRIP_NATURAL_KEY).agg(
        *alias_columns(
            copies="sum(count)",
            versions="count(*)",
            repeated_versions="count_if(count > 1)",
        )
    )
    return key_counts.groupBy(*PARTITION_KEY).agg(
        *alias_columns(
            n_rows="sum(copies)",
            exact_groups="sum(repeated_versions)",
            exact_surplus="sum(copies - versions)",
            key_groups="count_if(copies > 1)",
            key_surplus="sum(copies - 1)",
        )
    )


def diff_delivery(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Preview a partition overwrite: count unchanged, removed and added rows and the change in total amount.

    Only stored partitions present in the delivery are read. Both sides are counted in a single
    aggregation, which avoids a many-to-many join on duplicate rows.
    """
    existing = stored.filter(in_partitions(list_partitions(delivery))).withColumn(
        "is_new", F.lit(False)
    )
    combined = existing.unionByName(delivery.withColumn("is_new", F.lit(True)))
    counts = combined.groupBy(*PARTITION_KEY, *TRIP_COLUMNS).agg(
        *alias_columns(old="count_if(NOT is_new)", new="count_if(is_new)")
    )
    return counts.groupBy(*PARTITION_KEY).agg(
        *alias_columns(
            n_old="sum(old)",
            n_new="sum(new)",
            n_same="sum(least(old, new))",
            n_removed="sum(greatest(old - new, 0))",
            n_added="sum(greatest(new - old, 0))",
            total_change=exact_sum(F.col("total_amount"), F.expr("new - old")),
        )
    )


def find_near_duplicate_groups(
    trips: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Find groups of duplicate trips whose timestamps differ slightly.

    Two trips match if they have the same route, distance and fare, and neither timestamp differs by
    more than ``tolerance_seconds``. Each group is a connected component of these matches.

    To avoid a trip-level self-join, pickup and dropoff times are bucketed into grid cells small
    enough that all trips in a cell match, and only adjacent cells are compared.
    """
    epoch_seconds = alias_columns(
        start=F.unix_seconds(PICKUP), end=F.unix_seconds(DROPOFF)
    )
    points = (
        with_typed_times(trips)
        .select(*_RIDE_MATCH_KEY, *epoch_seconds)
        .dropna()
        .groupBy(*_RIDE_MATCH_KEY, "start", "end")
        .count()
    )
    cells = _build_grid_cells(
        _drop_isolated_trips(points, tolerance_seconds), tolerance_seconds + 1
    )
    cells = materialize(cells.withColumn("node", F.monotonically_increasing_id()))
    components = connected_components(_find_linked_cells(cells, tolerance_seconds))
    grouped_cells = cells.join(components, "node", "left").withColumn(
        "group", F.coalesce("component", "node")
    )
    groups = grouped_cells.groupBy(*_RIDE_MATCH_KEY, "group").agg(
        *alias_columns(
            first_pickup="timestamp_seconds(min(first_start))",
            last_pickup="timestamp_seconds(max(last_start))",
            last_dropoff="timestamp_seconds(max(last_end))",
            n_rows="sum(n_rows)",
        )
    )
    return groups.filter("n_rows > 1").drop("group")


def _drop_isolated_trips(points: DataFrame, tolerance: int) -> DataFrame:
    """Prune trips that cannot have a match, which is nearly all of them.

    Each time block is sorted independently. Trips near a block edge are kept, as they may match across it.
    """
    block_size = (tolerance + 1) * _SHIFTS_PER_BLOCK
    start, end = F.col("start"), F.col("end")
    window = Window.partitionBy(
        floor_to(start, block_size), floor_to(end, block_size), *_RIDE_MATCH_KEY
    ).orderBy(start)
    gaps = points.withColumn(
        "gap",
        F.least(start - F.lag(start).over(window), F.lead(start).over(window) - start),
    )

    def is_near_edge(time: Column) -> Column:
        return F.pmod(time + tolerance, block_size) < 2 * tolerance

    return gaps.filter(
        (F.col("count") > 1)
        | (F.col("gap") <= tolerance)
        | is_near_edge(start)
        | is_near_edge(end)
    )


def _build_grid_cells(points: DataFrame, cell_size: int) -> DataFrame:
    """Group points into grid cells. Times are whole seconds, so a cell has at most ``cell_size ** 2`` points."""
    return points.groupBy(
        *alias_columns(x=f"start div {cell_size}", y=f"end div {cell_size}"),
        *_RIDE_MATCH_KEY,
    ).agg(
        *alias_columns(
            points="collect_list(struct(start, end))",
            first_start="min(start)",
            last_start="max(start)",
            last_end="max(end)",
            n_rows="sum(count)",
        )
    )


def _find_linked_cells(cells: DataFrame, tolerance: int) -> DataFrame:
    """Return pairs of adjacent cells connected by at least one pair of matching trips.

    Among points with the same start, the one with the minimum or maximum end is closest to any
    other cell, so only these boundary points are compared.
    """
    is_boundary = "(p, i) -> NOT (p.start <=> get(points, i - 1).start AND p.start <=> get(points, i + 1).start)"
    boundaries = cells.withColumn("points", F.sort_array("points")).select(
        *_RIDE_MATCH_KEY,
        "x",
        "y",
        "node",
        F.expr(f"filter(points, {is_boundary})").alias("outline"),
    )
    sources = boundaries.withColumnsRenamed({"node": "source", "outline": "ours"})
    targets = boundaries.selectExpr(
        *_RIDE_MATCH_KEY,
        "node AS target",
        "outline AS theirs",
        "stack(4, x, y + 1, x + 1, y - 1, x + 1, y, x + 1, y + 1) AS (x, y)",
    )
    is_match = (
        f"abs(a.start - b.start) <= {tolerance} AND abs(a.end - b.end) <= {tolerance}"
    )
    return sources.join(targets, ["x", "y", *_RIDE_MATCH_KEY]).filter(
        f"exists(ours, a -> exists(theirs, b -> {is_match}))"
    )
