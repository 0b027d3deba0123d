"""Spatial queries over pickup points, given as rows of ``doc_id``, ``lon`` and ``lat``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions import geo, variants
from meterworks.operators.documents import DOC, fields
from meterworks.operators.frames import alias_columns, sum_or_zero
from meterworks.operators.graphs import connected_components
from meterworks.session import materialize

_AXES = ("x", "y", "z")
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]
# Level 0 grid cells are 0.5 m cubes. Cells are 32 times wider at each level, and one top-level cell covers the Earth.
_MIN_CELL_SIZE_METRES = 0.5
_BITS_PER_LEVEL = 5
_TOP_LEVEL = 5
# Up to this many points per cell, a brute-force comparison costs no more than expanding the child cells.
_POINT_COUNT_THRESHOLD = 1_000
# Avoids pruning points that tie with the k-th nearest after distances are rounded to millimetres.
_TOLERANCE_METRES = 0.01


def extract_pickup_points(documents: DataFrame) -> DataFrame:
    """Extract pickup coordinates, skipping documents without a valid point."""
    points = fields(documents, "doc_id", point=variants.point_at(DOC, "pickup.loc"))
    return points.filter("point IS NOT NULL").select("doc_id", "point.*")


def _distance_sort_keys() -> list[Column]:
    return [F.floor(F.col("d") * 1000 + 0.5), F.col("doc_id")]


def nearest(points: DataFrame, lon: float, lat: float, k: int = 1) -> DataFrame:
    """Return the ``k`` points nearest to the given coordinates, with their distance ``d`` in metres."""
    distance = geo.haversine_metres(F.lit(lon), F.lit(lat), F.col("lon"), F.col("lat"))
    return points.withColumn("d", distance).orderBy(*_distance_sort_keys()).limit(k)


def nearest_per_zone(points: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each zone's centre, with no distance limit.

    To avoid a cross join, the search traverses a hierarchical grid index top-down. At each level it
    prunes the cells that cannot contain any of a zone's ``k`` nearest neighbours.
    """
    coordinate_window = Window.partitionBy("lon", "lat").orderBy("doc_id")
    capped_points = (
        points.withColumn("copy", F.row_number().over(coordinate_window))
        .filter(F.col("copy") <= k)
        .drop("copy")
    )
    cartesian_points = materialize(_with_cartesian_coords(capped_points))
    grid_index = materialize(
        _build_grid_index(_with_grid_cells(cartesian_points, level=0))
    )
    sparse_levels = (
        grid_index.groupBy("level")
        .agg(F.max("n_points").alias("fullest"))
        .filter(f"fullest <= {_POINT_COUNT_THRESHOLD}")
    )
    (leaf_level,) = sparse_levels.selectExpr("nvl(max(level), 0)").first()

    centres = _with_cartesian_coords(
        zones.filter(geo.is_valid_coordinate(F.col("lon"), F.col("lat"))).select(
            "location_id", "lon", "lat"
        )
    )
    candidate_cells = _with_grid_cells(centres, _TOP_LEVEL).withColumnsRenamed(
        {"lon": "zone_lon", "lat": "zone_lat"}
    )
    for level in reversed(range(leaf_level, _TOP_LEVEL)):
        candidate_cells = _expand_candidate_cells(
            candidate_cells, grid_index.filter(F.col("level") == level), k
        )

    distance = geo.haversine_metres(
        F.col("zone_lon"), F.col("zone_lat"), F.col("lon"), F.col("lat")
    )
    candidate_points = candidate_cells.join(
        _with_grid_cells(cartesian_points, leaf_level).drop(*_AXES), _CELL_COLUMNS
    ).withColumn("d", distance)
    distance_rank = F.row_number().over(
        Window.partitionBy("location_id").orderBy(*_distance_sort_keys())
    )
    return candidate_points.select(
        "location_id", distance_rank.alias("nearness"), "doc_id", "d"
    ).filter(F.col("nearness") <= k)


def _with_cartesian_coords(points: DataFrame) -> DataFrame:
    return points.withColumns(geo.to_cartesian(F.col("lon"), F.col("lat")))


def _with_grid_cells(points: DataFrame, level: int) -> DataFrame:
    cell_size = _MIN_CELL_SIZE_METRES * 2 ** (_BITS_PER_LEVEL * level)
    cell_exprs = {
        f"cell_{axis}": F.expr(
            f"int(({axis} + {geo.EARTH_RADIUS_METRES}) / {cell_size})"
        )
        for axis in _AXES
    }
    return points.withColumns(cell_exprs)


def _build_grid_index(points: DataFrame) -> DataFrame:
    """Return one row per level and non-empty ``child`` cell, with its parent cell, point count and bounding box."""
    points_by_level = points.withColumn(
        "level", F.explode(F.lit(list(range(_TOP_LEVEL))))
    )
    child_exprs = {
        f"child_{axis}": f"shiftright(cell_{axis}, level * {_BITS_PER_LEVEL})"
        for axis in _AXES
    }
    bbox_exprs = {
        f"{bound}_{axis}": f"{bound}({axis})"
        for bound in ("min", "max")
        for axis in _AXES
    }
    cells = points_by_level.groupBy("level", *alias_columns(**child_exprs)).agg(
        *alias_columns(n_points="count(*)", **bbox_exprs)
    )
    return cells.withColumns(
        {
            f"cell_{axis}": F.shiftright(f"child_{axis}", _BITS_PER_LEVEL)
            for axis in _AXES
        }
    )


def _expand_candidate_cells(
    candidate_cells: DataFrame, index_cells: DataFrame, k: int
) -> DataFrame:
    """Replace each zone's candidate cells with the child cells within its search radius.

    The search radius is the smallest distance that fully encloses bounding boxes totalling at least ``k`` points.
    """
    min_deltas = [
        f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)" for axis in _AXES
    ]
    max_deltas = [
        f"greatest({axis} - min_{axis}, max_{axis} - {axis})" for axis in _AXES
    ]
    min_distance, max_distance = (
        F.expr(f"sqrt({' + '.join(f'pow({delta}, 2)' for delta in deltas)})")
        for deltas in (min_deltas, max_deltas)
    )
    zone_window = Window.partitionBy("location_id")
    # Few rows remain here, but the next join fans out, so they must not be coalesced into one partition.
    n_partitions = candidate_cells.sparkSession.sparkContext.defaultParallelism
    children = (
        candidate_cells.join(index_cells, _CELL_COLUMNS)
        .repartition(n_partitions, "location_id")
        .withColumns({"near": min_distance, "far": max_distance})
        .withColumn("supplied", F.sum("n_points").over(zone_window.orderBy("far")))
        .withColumn(
            "reach",
            F.min(F.expr(f"if(supplied >= {k}, far, double('inf'))")).over(zone_window),
        )
    )
    cells_in_radius = children.filter(
        F.col("near") <= F.col("reach") + _TOLERANCE_METRES
    )
    return cells_in_radius.withColumns(
        {f"cell_{axis}": F.col(f"child_{axis}") for axis in _AXES}
    ).select(*candidate_cells.columns)


def find_hotspots(
    points: DataFrame, min_points: int = 2, max_dense_cells: int = 5_000
) -> DataFrame:
    """Cluster dense grid cells that share an edge or corner, identifying each cluster by its minimum (x, y) cell.

    Cells are 0.001 degrees wide. A cell is dense if it contains at least ``min_points`` points and at least
    ``1 / max_dense_cells`` of all points, which bounds the number of dense cells by ``max_dense_cells``.
    """
    cell_exprs = {
        axis: f"int(floor(cast({name} AS decimal(8,5)) * 1000))"
        for axis, name in (("x", "lon"), ("y", "lat"))
    }
    cells = materialize(points.groupBy(*alias_columns(**cell_exprs)).count())
    (total_points,) = cells.agg(sum_or_zero("count")).first()
    # Node IDs sort cells by x, then y. The stride exceeds the range of y, so IDs cannot collide.
    stride = 1_000_000
    dense_cells = cells.filter(
        f"count >= {min_points} AND count * {max_dense_cells} >= {total_points}"
    ).withColumn("node", F.expr(f"bigint(x) * {stride} + y"))
    neighbour_offsets = F.explode(F.lit([1, stride - 1, stride, stride + 1])).alias(
        "step"
    )
    candidate_edges = dense_cells.select("node", neighbour_offsets).selectExpr(
        "node AS source", "node + step AS target"
    )
    edges = candidate_edges.join(dense_cells.selectExpr("node AS target"), "target")
    clusters = dense_cells.join(connected_components(edges), "node", "left").groupBy(
        F.expr("nvl(component, node) AS area")
    )
    return clusters.agg(
        *alias_columns(
            cell_x="min(x)",
            cell_y="min_by(y, node)",
            n_cells="count(*)",
            n_points="sum(count)",
        )
    ).drop("area")
