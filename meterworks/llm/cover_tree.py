"""Cover tree construction and dual-tree traversal for the unit vectors in one cell.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor", 2006.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

import numpy as np

from meterworks.llm.texts import lengths_to_offsets, offsets_to_positions

# Added to every bound so that floating-point error cannot prune a valid pair.
DISTANCE_TOLERANCE = 1e-6
# Nodes at or below this radius store their points as direct children.
_MIN_RADIUS = 1 / 64
_BLOCK_NODES = 256
# Small nodes are traversed in batches with roughly this many children in total.
_CHILDREN_PER_BATCH = 64


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True, eq=False)
class CoverTree:
    """A tree of nested balls whose radius halves at each level. Leaves (points) are stored first and the root last.

    A node's centre is one of its points and is also the centre of its first child. Sibling centres
    are separated by more than the radius of their level. The ``children`` of node ``i`` start at
    ``offsets[i]``, and each leaf has itself as its only child.
    """

    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    children: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "CoverTree":
        """Build a tree from one or more unit vectors."""
        nodes = [(point_id, 0.0, [point_id]) for point_id in range(len(points))]

        def build_subtree(point_ids: np.ndarray) -> int:
            if len(point_ids) == 1:
                return point_ids[0]
            vectors = points[point_ids]
            radius = chord_distance(vectors @ vectors[0]).max()
            child_ids = (
                point_ids
                if radius <= _MIN_RADIUS
                else [
                    build_subtree(point_ids[ball])
                    for ball in _greedy_cover(vectors, radius)
                ]
            )
            nodes.append((point_ids[0], radius, [child_ids[0], *sorted(child_ids[1:])]))
            return len(nodes) - 1

        build_subtree(np.arange(len(points)))
        centres, radii, children = zip(*nodes)
        offsets = lengths_to_offsets([len(child_ids) for child_ids in children])
        return cls(
            points,
            np.array(centres),
            np.array(radii),
            np.concatenate(children),
            offsets,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree produced by :meth:`to_bytes`."""
        return cls(**np.load(BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        buffer = BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @property
    def root(self) -> int:
        """Index of the root node, which covers all points."""
        return len(self.centres) - 1

    def n_children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the number of children of each node."""
        return self.offsets[nodes + 1] - self.offsets[nodes]

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """Deduplicate the given nodes and return their children."""
        nodes = np.unique(nodes)
        counts = self.n_children(nodes)
        return self.children[
            np.repeat(self.offsets[nodes], counts)
            + offsets_to_positions(lengths_to_offsets(counts))
        ]


def _greedy_cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily partition points into balls whose radius is the largest power of two below ``radius``.

    Centres are selected from a block of unassigned points, then all unassigned points they cover are
    assigned in one matrix multiplication.
    """
    min_cosine = 1 - (2 ** (np.ceil(np.log2(radius - DISTANCE_TOLERANCE)) - 1)) ** 2 / 2
    assignments = np.zeros(len(points), int)
    unassigned = np.arange(len(points))
    while len(unassigned):
        block = unassigned[:_BLOCK_NODES]
        covers = np.triu(points[block] @ points[block].T >= min_cosine, 1)
        is_centre = np.ones(len(block), bool)
        for i in np.flatnonzero(covers.any(axis=1)):
            if is_centre[i]:
                is_centre &= ~covers[i]
        within_radius = points[unassigned] @ points[block[is_centre]].T >= min_cosine
        is_covered = within_radius.any(axis=1)
        assignments[unassigned[is_covered]] = block[is_centre][
            within_radius[is_covered].argmax(axis=1)
        ]
        unassigned = unassigned[~is_covered]
    sort_order = np.argsort(assignments, kind="stable")
    return np.split(sort_order, np.flatnonzero(np.diff(assignments[sort_order])) + 1)


def _batch_node_pairs(
    tree: CoverTree, nodes: np.ndarray, paired_nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate node pairs in batches, each covering one large node or several small nodes of ``tree``."""
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    batch_ids = (np.cumsum(tree.n_children(unique_nodes)) // _CHILDREN_PER_BATCH)[
        inverse
    ]
    for batch_id in np.unique(batch_ids):
        yield nodes[batch_ids == batch_id], paired_nodes[batch_ids == batch_id]


def find_close_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (left indices, right indices, cosines) for all point pairs at or above ``min_cosine``.

    Uses dual-tree traversal. A node pair is pruned when the distance between its centres, minus both
    radii, exceeds the distance threshold. A self-join yields each pair once.
    """
    max_distance = chord_distance(min_cosine) + DISTANCE_TOLERANCE
    stack = [(np.array([left.root]), np.array([right.root]))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        right_centres = right.points[right.centres[right_nodes]]
        right_bounds = right.radii[right_nodes] + max_distance
        for start in range(0, len(left_nodes), _BLOCK_NODES):
            block = left_nodes[start : start + _BLOCK_NODES]
            cosines = left.points[left.centres[block]] @ right_centres.T
            # Most blocks contain only leaves, which have zero radius and can share one row of bounds.
            bounds = (
                left.radii[block, None] + right_bounds
                if left.radii[block].any()
                else right_bounds
            )
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= 1 - bounds**2 / 2), len(right_nodes)
            )
            left_ids = block[rows]
            right_ids = right_nodes[columns]
            cosines = cosines[rows, columns]
            left_is_leaf = left_ids < len(left.points)
            right_is_leaf = right_ids < len(right.points)
            is_match = (
                left_is_leaf
                & right_is_leaf
                & (cosines >= min_cosine)
                & ((left_ids < right_ids) | (left is not right))
            )
            if is_match.any():
                yield left_ids[is_match], right_ids[is_match], cosines[is_match]
            for nodes, paired_nodes in _batch_node_pairs(
                left, left_ids[~left_is_leaf], right_ids[~left_is_leaf]
            ):
                stack.append((left.below(nodes), right.below(paired_nodes)))
            expand_right_only = left_is_leaf & ~right_is_leaf
            for nodes, paired_nodes in _batch_node_pairs(
                right, right_ids[expand_right_only], left_ids[expand_right_only]
            ):
                stack.append((np.unique(paired_nodes), right.below(nodes)))
