"""Exact near-duplicate detection for embeddings, using dual-tree traversal of one cover tree per label.

The upper levels of each tree are stored in DataFrames. Their nodes, called cells, are split around sampled
centres until each fits in a task. Cell pairs are expanded at each level: a pair is pruned if its covering
radii rule out every link, and settled without comparing points if they guarantee every link. The subtree
of each cell is then built once. Sibling cells are grouped into bundles, and each task continues the
traversal for the unresolved pairs between two bundles.

Pruning relies on clustered data. If vectors are spread uniformly over many dimensions, every cell pair
within a label stays unresolved, and the cost is quadratic in the number of vectors with that label.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    find_close_pairs,
)
from meterworks.llm.hot_keys import join_skewed_groups
from meterworks.llm.texts import lengths_to_offsets
from meterworks.operators.frames import (
    broadcast_if_small,
    prevent_filter_pushdown,
    alias_columns,
    union_by_name,
)
from meterworks.operators.graphs import connected_components
from meterworks.session import materialize

_FAN_OUT = 16
# Target number of vectors per bundle, as a multiple of the maximum cell size.
_CELLS_PER_BUNDLE = 2
_TREE_COLUMNS = "cell bigint, nodes array<bigint>, copies array<bigint>, tree binary"


def _euclidean_distance_sql(left: str, right: str) -> str:
    return f"sqrt(aggregate(zip_with({left}, {right}, (a, b) -> (a - b) * (a - b)), 0D, (total, x) -> total + x))"


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``vec_id`` with its ``digest`` (null if invalid), and one unit vector per digest in its root cell."""
    rows = (
        vectors.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(*alias_columns(row="max(struct(label, embedding))"))
    )
    max_abs = "array_max(transform(embedding, x -> nvl(abs(double(x)), double('nan'))))"
    digest = "struct(xxhash64(0, label, embedding) AS low, xxhash64(1, label, embedding) AS high)"
    is_valid = "label IS NOT NULL AND peak > 0 AND peak < double('inf')"
    members = rows.select("vec_id", "row.*").select("*", *alias_columns(peak=max_abs))
    members = materialize(
        members.select("*", *alias_columns(digest=f"if({is_valid}, {digest}, NULL)"))
    )

    aggregations = alias_columns(
        node="min(vec_id)",
        copies="count(*)",
        row="first(struct(label, embedding, peak))",
    )
    unique_vectors = (
        members.filter("digest IS NOT NULL").groupBy("digest").agg(*aggregations)
    )
    # Divide by the largest absolute component first so the squares do not overflow or underflow.
    scaled = unique_vectors.withColumn(
        "scaled", F.expr("transform(row.embedding, x -> x / row.peak)")
    )
    scaled = scaled.withColumn(
        "norm", F.expr("sqrt(aggregate(scaled, 0D, (total, x) -> total + x * x))")
    )
    root_cols = alias_columns(
        unit="transform(scaled, x -> x / norm)",
        cell="xxhash64(row.label, size(scaled))",
        gap="2D",
    )
    return members, materialize(
        prevent_filter_pushdown(scaled, "norm").select(
            "digest", "node", "copies", *root_cols
        )
    )


def _summarise_cells(points: DataFrame) -> DataFrame:
    """Return one row per cell with its covering ``radius`` and its ``centre`` (null for a root).

    ``parent`` is the cell one level up, which may be the cell itself. ``family`` is the cell it was split from.
    """
    stats = alias_columns(
        size="count(*)",
        weight="sum(copies)",
        first="min(node)",
        radius="max(gap)",
        width="max(size(unit))",
    )
    centres = points.filter("node = cell").select("cell", F.col("unit").alias("centre"))
    return materialize(
        points.groupBy("family", "parent", "cell")
        .agg(*stats)
        .join(centres, "cell", "left")
    )


def _split_oversized_cells(
    points: DataFrame, oversized: DataFrame, n_values: int, level: int, cell_rows: int
) -> DataFrame:
    """Sample centres from each oversized cell and reassign its points to the nearest one.

    Ties are broken by hash, so even identical points are split across cells.
    """
    sampled = points.join(
        broadcast_if_small(oversized.select("cell", "size"), n_values), "cell"
    )
    sampled = sampled.withColumn("draw", F.xxhash64(F.lit(level), "node")).filter(
        f"pmod(draw, size) < {4 * _FAN_OUT}"
    )
    n_centres = f"int(least({_FAN_OUT}, ceil(2 * max(size) / {cell_rows})))"
    centres = sampled.groupBy("cell").agg(
        *alias_columns(
            centres=f"slice(sort_array(collect_list(struct(draw, node, unit))), 1, {n_centres})"
        )
    )
    sort_key = f"struct({_euclidean_distance_sql('unit', 'c.unit')} AS gap, c.node != node, xxhash64(node, c.node), c.node AS cell)"
    with_centres = points.join(
        broadcast_if_small(materialize(centres), n_values * _FAN_OUT), "cell", "left"
    )
    assigned = with_centres.withColumn(
        "nearest", F.expr(f"array_min(transform(centres, c -> {sort_key}))")
    )
    lineage_cols = alias_columns(
        family="if(nearest IS NULL, family, cell)", parent="cell"
    )
    assignment_cols = alias_columns(
        cell="nvl(nearest.cell, cell)", gap="nvl(nearest.gap, gap)"
    )
    return materialize(
        assigned.select("node", "copies", "unit", *lineage_cols, *assignment_cols)
    )


def _expand_cell_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Expand ``pairs`` into child cell pairs that may contain a link. ``whole`` flags those whose points all link."""
    left_cells = cells.select(
        *alias_columns(one="parent", ours="struct(cell, radius, centre)")
    )
    right_cells = cells.select(
        *alias_columns(other="parent", theirs="struct(cell, radius, centre)")
    )
    expanded = (
        pairs.join(left_cells, "one")
        .join(right_cells, "other")
        .filter("one != other OR ours.cell <= theirs.cell")
    )
    distance = f"if(ours.cell = theirs.cell, 0, {_euclidean_distance_sql('ours.centre', 'theirs.centre')})"
    expanded = expanded.select(
        *alias_columns(
            one="ours.cell",
            other="theirs.cell",
            apart=distance,
            radii="ours.radius + theirs.radius",
        )
    )
    fully_linked = alias_columns(
        whole=f"apart + radii <= {max_distance - DISTANCE_TOLERANCE}"
    )
    return materialize(
        expanded.filter(f"apart - radii <= {max_distance + DISTANCE_TOLERANCE}").select(
            "one", "other", *fully_linked
        )
    )


def _aggregate_fully_linked_pairs(
    pairs: DataFrame, cells: DataFrame, points: DataFrame
) -> DataFrame:
    """Compute per-point link counts and anchors for fully linked cell pairs, without enumerating point pairs."""
    directed = union_by_name(pairs, pairs.filter("one != other").toDF("other", "one"))
    directed = directed.join(
        cells.select(*alias_columns(other="cell", weight="weight", anchor="first")),
        "other",
    )
    directed = directed.join(
        cells.select(*alias_columns(one="cell", first="first")), "one"
    )
    cell_totals = directed.groupBy(F.col("one").alias("cell")).agg(
        *alias_columns(
            gain="sum(weight)", with_itself="any(one = other)", anchor="min(first)"
        )
    )
    link_count = alias_columns(links="gain - if(with_itself, copies, 0)")
    cell_edges = directed.select("anchor", *alias_columns(node="first", links="0L"))
    linked_points = points.join(broadcast_if_small(cell_totals, cells.count()), "cell")
    return union_by_name(
        linked_points.select("node", "anchor", *link_count), cell_edges
    )


def _build_tree_row(cell: pa.Table) -> pa.Table:
    """Return one row with a cell's serialized cover ``tree``, and its ``nodes`` and ``copies`` in the tree's point order."""
    cell = cell.sort_by("node")
    tree = CoverTree.of(_flatten_to_numpy(cell["unit"]).reshape(len(cell), -1))
    list_cols = {
        "nodes": [cell["node"].to_numpy()],
        "copies": [cell["copies"].to_numpy()],
    }
    return pa.table({"cell": cell["cell"][:1], **list_cols, "tree": [tree.to_bytes()]})


def _build_comparison_tasks(
    pairs: DataFrame, cells: DataFrame, points: DataFrame, cell_rows: int
) -> DataFrame:
    """Return the trees needed by each bundle pair (``low``, ``high``), each with the ``partners`` to compare it to."""
    row_offset = F.sum("size").over(
        Window.partitionBy("family").orderBy("cell")
    ) - F.col("size")
    bundles = cells.select(
        "cell",
        F.xxhash64("family", F.floor(row_offset / (_CELLS_PER_BUNDLE * cell_rows))),
        "size",
    )
    bundled_pairs = pairs.join(bundles.toDF("one", "ours", "size"), "one").filter(
        "one != other OR size > 1"
    )
    bundled_pairs = bundled_pairs.join(
        bundles.drop("size").toDF("other", "theirs"), "other"
    )
    endpoints = bundled_pairs.select(
        *alias_columns(low="least(ours, theirs)", high="greatest(ours, theirs)"),
        F.expr("stack(2, one, other, other, NULL) AS (cell, partner)"),
    )
    task_cells = materialize(
        endpoints.groupBy("low", "high", "cell").agg(
            F.collect_list("partner").alias("partners")
        )
    )
    task_points = points.select("cell", "node", "copies", "unit").join(
        task_cells, "cell", "left_semi"
    )
    return (
        task_points.groupBy("cell")
        .applyInArrow(_build_tree_row, _TREE_COLUMNS)
        .join(task_cells.hint("shuffle_hash"), "cell")
    )


def _traverse_cell_pairs(
    points: DataFrame, min_cosine: float, cell_rows: int, settle: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Return tasks from :func:`_build_comparison_tasks` for unresolved cell pairs, and link counts for settled pairs."""
    points = points.withColumns({"family": F.col("cell"), "parent": F.col("cell")})
    cells = _summarise_cells(points)
    settled_counts = []
    pairs = cells.select(*alias_columns(one="cell", other="cell"))
    for level in count():
        oversized = cells.filter(F.col("size") > cell_rows)
        if not (n_values := oversized.agg(F.sum("width")).first()[0]):
            break
        points = _split_oversized_cells(points, oversized, n_values, level, cell_rows)
        cells = _summarise_cells(points)
        pairs = _expand_cell_pairs(pairs, cells, float(chord_distance(min_cosine)))
        if settle:
            settled_counts.append(
                _aggregate_fully_linked_pairs(
                    pairs.filter("whole").drop("whole"), cells, points
                )
            )
            pairs = pairs.filter("NOT whole")
    return _build_comparison_tasks(pairs, cells, points, cell_rows), settled_counts


def _find_links(task: pa.Table, min_cosine: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of linked point indices and their cosine similarities. A task's points are indexed in node order."""
    cells = task["cell"].to_pylist()
    trees = {
        cell: CoverTree.from_bytes(serialized.as_py())
        for cell, serialized in zip(cells, task["tree"])
    }
    offsets = lengths_to_offsets([len(tree.points) for tree in trees.values()])
    point_indices = dict(
        zip(
            cells,
            np.split(
                _flatten_to_numpy(task["nodes"]).argsort().argsort(), offsets[1:-1]
            ),
        )
    )
    for cell, partners in zip(cells, task["partners"].to_pylist()):
        for partner in partners:
            for left, right, cosines in find_close_pairs(
                trees[cell], trees[partner], min_cosine
            ):
                yield point_indices[cell][left], point_indices[partner][right], cosines


def _aggregate_links(task: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked point's ``links`` count and ``anchor``, the smallest node in its component within the task."""
    nodes = _flatten_to_numpy(task["nodes"])
    nodes, copies = np.sort(nodes), _flatten_to_numpy(task["copies"])[nodes.argsort()]
    link_counts = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for left, right, _ in _find_links(task, min_cosine):
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
    return pa.table(
        {"node": nodes, "anchor": nodes[root], "links": link_counts}
    ).filter(link_counts > 0)


def find_similar_vector_pairs(
    vectors: DataFrame, min_cosine: float = 0.98, cell_rows: int = 4_096
) -> DataFrame:
    """Return all similar pairs of distinct vectors: their smallest ids ``source`` and ``target``, and their ``cosine``.

    The output is quadratic in the size of a near-duplicate group; :func:`cluster_similar_vectors` avoids this.
    """

    def collect_pairs(task: pa.Table) -> pa.Table:
        empty_batch = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        *endpoints, cosines = map(
            np.concatenate, zip(empty_batch, *_find_links(task, min_cosine))
        )
        source, target = np.sort(_flatten_to_numpy(task["nodes"]))[
            np.sort(endpoints, axis=0)
        ]
        return pa.table({"source": source, "target": target, "cosine": cosines})

    tasks, _ = _traverse_cell_pairs(
        _deduplicate_vectors(vectors)[1], min_cosine, cell_rows, settle=False
    )
    return tasks.groupBy("low", "high").applyInArrow(
        collect_pairs, "source bigint, target bigint, cosine double"
    )


def cluster_similar_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, cell_rows: int = 4_096
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its component) and a ``kept`` flag.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their ``embedding``,
    in double precision, is at least ``min_cosine``. Exact duplicates are counted rather than paired.
    A cell has at most ``cell_rows`` vectors. A task holds at most six times that, and returns one row
    per linked vector regardless of how many links it finds.

    A vector has no links if its label is null, or if it is null, empty, zero, or has a null or non-finite
    element. Vectors of different dimensions are never linked. Rows with a null id are dropped, and rows
    with the same id are deduplicated to the greatest one. Empty input gives empty output; other columns are not read.
    """
    members, points = _deduplicate_vectors(vectors)
    tasks, settled_counts = _traverse_cell_pairs(
        points, min_cosine, cell_rows, settle=True
    )
    task_counts = tasks.groupBy("low", "high").applyInArrow(
        lambda task: _aggregate_links(task, min_cosine),
        "node bigint, anchor bigint, links bigint",
    )
    link_counts = materialize(union_by_name(task_counts, *settled_counts))
    components = connected_components(
        link_counts.filter("node != anchor").select(
            *alias_columns(source="node", target="anchor")
        )
    )
    totals = (
        link_counts.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    result_cols = alias_columns(
        n_links="nvl(links, 0) + copies - 1", component_id="nvl(component, node)"
    )
    groups = materialize(
        points.join(totals, "node", "left").select("digest", "copies", *result_cols)
    )

    members = members.select("vec_id", "digest")
    valid = join_skewed_groups(
        members.filter("digest IS NOT NULL"), groups, ["digest"], "copies"
    )
    invalid = members.filter("digest IS NULL").select(
        "vec_id", *alias_columns(n_links="0L", component_id="vec_id")
    )
    return union_by_name(valid, invalid).select(
        "vec_id",
        "n_links",
        "component_id",
        *alias_columns(kept="vec_id = component_id"),
    )
