"""An M-tree (Ciaccia, Patella and Zezula, 1997) for exact maximum inner product search.

The inner product is not a metric, so each vector gets an extra coordinate that places it on a
common sphere. Queries are zero in that coordinate, which makes the nearest neighbour the vector
with the largest inner product.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np

# Pruning bounds are widened by this fraction of the maximum possible distance. This far exceeds
# rounding error, so top-k results and ties are never pruned.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Internal entries route to child pages; a leaf has no ``children``.

    Attributes:
        ids: Vector id of each entry.
        vectors: Vector of each entry.
        parent_distances: Distance from each entry to this page's routing vector.
        radii: Covering radius of each entry's subtree; zero in a leaf.
        children: Child page index of each entry.
    """

    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray | None


class MTree:
    """A bulk-loaded tree over one or more vectors. ``computed`` counts inner products evaluated."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        leaf_entries: int = 512,
        fanout: int = 16,
    ) -> None:
        points = vectors.astype(float)
        squared_norms = np.einsum("ij,ij->i", points, points)
        self._sphere = squared_norms.max()
        self._pages: list[Page] = []
        self.computed = 0
        augmented = np.column_stack([points, np.sqrt(self._sphere - squared_norms)])

        def build_subtree(rows: np.ndarray) -> tuple[int, float, int]:
            """Build pages for ``rows``; return the routing row, covering radius and root index."""
            members = augmented[rows]
            routing_row = rows[_distances(members, members.mean(axis=0)).argmin()]
            entries = rows
            radii = np.zeros(len(rows))
            children = None
            if len(rows) > leaf_entries:
                groups = [rows]
                while len(groups) < fanout and max(map(len, groups)) > leaf_entries:
                    groups = [
                        half
                        for group in groups
                        for half in _bisect_rows(augmented, group)
                    ]
                entries, radii, children = map(
                    np.array, zip(*map(build_subtree, groups))
                )
            parent_distances = _distances(augmented[entries], augmented[routing_row])
            self._pages.append(
                Page(ids[entries], vectors[entries], parent_distances, radii, children)
            )
            return (
                routing_row,
                _distances(members, augmented[routing_row]).max(),
                len(self._pages) - 1,
            )

        routing_row, _, self._root = build_subtree(np.arange(len(ids)))
        self._root_vector = vectors[routing_row]

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and inner products, largest first, breaking ties by smaller id.

        Pages are visited best-first, ordered by a lower bound on their distance to the query. The
        triangle inequality often prunes an entry from its stored parent distance alone, without
        computing its distance to the query.
        """
        squared_norm_sum = self._sphere + float(np.square(query, dtype=float).sum())
        tolerance = _TOLERANCE * math.sqrt(2 * squared_norm_sum)

        def to_distance(products: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(squared_norm_sum - 2.0 * products, 0))

        top_ids = np.empty(0, np.int64)
        top_products = np.empty(0, query.dtype)
        search_radius = math.inf
        queue = [(0.0, self._root, to_distance(self._root_vector @ query))]
        while queue and queue[0][0] <= search_radius:
            _, page_idx, query_to_parent = heapq.heappop(queue)
            page = self._pages[page_idx]
            candidates = np.flatnonzero(
                np.abs(query_to_parent - page.parent_distances) - page.radii
                <= search_radius
            )
            products = page.vectors.take(candidates, axis=0) @ query
            self.computed += len(candidates)
            if page.children is not None:
                distances = to_distance(products)
                for entry in zip(
                    distances - page.radii[candidates],
                    page.children[candidates],
                    distances,
                ):
                    heapq.heappush(queue, entry)
                continue
            meets_cutoff = (
                products >= top_products[-1]
                if len(top_products) == k
                else np.ones(len(candidates), bool)
            )
            if meets_cutoff.any():
                top_ids = np.concatenate([top_ids, page.ids[candidates[meets_cutoff]]])
                top_products = np.concatenate([top_products, products[meets_cutoff]])
                order = np.lexsort((top_ids, -top_products))[:k]
                top_ids = top_ids[order]
                top_products = top_products[order]
                search_radius = (
                    to_distance(top_products[-1]) + tolerance
                    if len(top_products) == k
                    else math.inf
                )
        return top_ids, top_products


def _distances(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - origin, axis=1)


def _bisect_rows(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split rows between two distant pivots. Halves stay balanced even with duplicate vectors."""
    members = points[rows]
    pivot_a = members[_distances(members, members[0]).argmax()]
    pivot_b = members[_distances(members, pivot_a).argmax()]
    sorted_rows = rows[np.argsort(members @ (pivot_a - pivot_b), kind="stable")]
    return np.array_split(sorted_rows, min(2, len(rows)))
