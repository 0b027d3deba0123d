"""Brute-force reference implementations used to verify the operators."""

import re
from itertools import combinations


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if component_ids[src] != component_ids[dst]:
                component_ids[src] = component_ids[dst] = min(
                    component_ids[src], component_ids[dst]
                )
                changed = True
    return component_ids


def shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_links(sets, min_percent=75):
    """Return the Jaccard similarity of each ID pair that reaches ``min_percent``. ``sets`` is keyed by ID."""
    overlaps = (
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(sorted(sets), 2)
    )
    pair_sizes = (
        (left, right, overlap, len(sets[left]) + len(sets[right]) - overlap)
        for left, right, overlap in overlaps
    )
    return {
        (left, right): overlap / union
        for left, right, overlap, union in pair_sizes
        if 100 * overlap >= min_percent * union > 0
    }
