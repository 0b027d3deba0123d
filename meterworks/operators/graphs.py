"""Graph algorithms implemented as iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.operators.frames import (
    BROADCAST_ROWS,
    broadcast_if_small,
    alias_columns,
    union_by_name,
)
from meterworks.session import materialize

_HUBS = 1_000
_PASSES_PER_ORDER = 3
_STEPS_PER_CHECKPOINT = 5
# Stop iterating when the total score change is below this, since it may be only floating-point error.
_ROUNDING_NOISE = 1e-13


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given undirected edges between ``source`` and ``target``.

    Node IDs are bigints, and each component is labelled with its minimum node ID. Each iteration merges
    every node into the neighbour with the lowest hash. This removes a constant fraction of the nodes
    regardless of topology, so even a long chain converges in a logarithmic number of iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each ordering is
    reused for several iterations, because a star graph needs two with the same ordering. The first ordering
    is by node ID, which is enough for shallow graphs such as groups of duplicates. Neither the edges of a
    high-degree node nor the nodes of a giant component are ever collected in a single task.
    """
    edges = materialize(edges.select("source", "target"))
    n_edges, contractions = edges.count(), []
    while n_edges or not contractions:
        leaders = materialize(
            _select_leaders(edges, seed=len(contractions) // _PASSES_PER_ORDER)
        )
        contractions.append((leaders, 2 * n_edges))
        edges = materialize(_contract_edges(edges, *contractions[-1]))
        n_edges = edges.count()
    (nodes, max_nodes), *remaining_contractions = contractions
    for leaders, max_leaders in remaining_contractions:
        remapped_df = _left_join_lookup(
            nodes, leaders.toDF("leader", "moved_to"), "leader", max_leaders
        )
        nodes = remapped_df.select(
            "node", *alias_columns(leader="nvl(moved_to, leader)")
        )
    if len(contractions) <= _PASSES_PER_ORDER:
        return nodes.toDF("node", "component")
    nodes = materialize(nodes)
    component_ids = materialize(
        nodes.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return _left_join_lookup(nodes, component_ids, "leader", max_nodes).select(
        "node", "component"
    )


def _left_join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, max_keys: int
) -> DataFrame:
    """Left join materialized rows to a narrow, materialized lookup table with at most ``max_keys`` unique keys.

    If the lookup table is too large to broadcast, only the 1,000 most frequent join keys are broadcast.
    The remaining rows are shuffled, which limits skew: none of their keys covers more than 0.1% of all rows.
    """
    if max_keys <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key, "left")
    hot_keys = F.broadcast(
        materialize(
            rows.groupBy(key)
            .count()
            .orderBy(F.desc("count"), key)
            .limit(_HUBS)
            .select(key)
        )
    )
    hot_df = rows.join(hot_keys, key, "left_semi").join(
        F.broadcast(lookup_df.join(hot_keys, key, "left_semi")), key, "left"
    )
    return materialize(
        union_by_name(
            hot_df, rows.join(hot_keys, key, "left_anti").join(lookup_df, key, "left")
        )
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, source, source, source, target, target, source, target, target) AS (node, neighbour)"
    )
    sort_key = F.xxhash64(F.lit(seed), "neighbour") if seed else F.col("neighbour")
    return neighbours.groupBy("node").agg(
        F.min_by("neighbour", sort_key).alias("leader")
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, max_leaders: int
) -> DataFrame:
    joined_df = _left_join_lookup(
        edges, leaders.toDF("source", "one"), "source", max_leaders
    )
    joined_df = _left_join_lookup(
        joined_df, leaders.toDF("target", "other"), "target", max_leaders
    )
    endpoint_cols = alias_columns(
        source="least(one, other)", target="greatest(one, other)"
    )
    return joined_df.filter("one != other").select(*endpoint_cols).distinct()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    With probability ``damping``, the random walk follows an edge from ``source`` to ``target`` in proportion
    to its ``weight``. Otherwise, and always at a dangling node, it teleports to a random node. Iteration stops
    when the L1 error bound is below ``tolerance``. The teleport mass is recomputed only at checkpoints and held
    constant between them. The update is still a positive linear map with the same fixed point.
    ``edges`` is read several times and should be materialized.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), target, 0D) AS (node, weight)"
    )
    nodes = materialize(endpoints.groupBy("node").agg(F.sum("weight").alias("leaving")))
    n_nodes = nodes.count()
    uniform_prob = 1 / max(n_nodes, 1)
    out_edges = edges.join(
        broadcast_if_small(nodes.toDF("source", "leaving"), n_nodes), "source"
    )
    # Add zero-probability self-loops to retain nodes with no incoming edges.
    transitions = materialize(
        union_by_name(
            out_edges.select(
                *alias_columns(
                    node="source",
                    target="target",
                    chance=f"{damping} * weight / leaving",
                )
            ),
            nodes.select("node", *alias_columns(target="node", chance="0D")),
        )
    )

    def propagate_scores(scores: DataFrame) -> DataFrame:
        agg_exprs = alias_columns(
            arriving="sum(chance * score)", earlier="max(if(node = target, score, 0))"
        )
        return (
            transitions.join(broadcast_if_small(scores, n_nodes), "node")
            .groupBy("target")
            .agg(*agg_exprs)
        )

    scores, teleport, error = (
        nodes.select("node", F.lit(uniform_prob).alias("score")),
        (1 - damping) * uniform_prob,
        2.0,
    )
    while n_nodes and error > max(tolerance, _ROUNDING_NOISE / (1 - damping)):
        for _ in range(_STEPS_PER_CHECKPOINT - 1):
            scores = propagate_scores(scores).select(
                *alias_columns(node="target", score=F.col("arriving") + teleport)
            )
        contributions = materialize(propagate_scores(scores))
        stat_exprs = ("sum(earlier)", "sum(arriving)", "stddev_pop(arriving - earlier)")
        total_mass, propagated_mass, delta_stddev = contributions.selectExpr(
            *stat_exprs
        ).first()
        teleport = (1 - propagated_mass / total_mass) * uniform_prob
        scores = contributions.select(
            *alias_columns(
                node="target", score=F.col("arriving") / total_mass + teleport
            )
        )
        # The score deltas have zero mean, so their standard deviation gives a bound on their L1 norm.
        error = damping / (1 - damping) * n_nodes * delta_stddev / total_mass
    return scores
