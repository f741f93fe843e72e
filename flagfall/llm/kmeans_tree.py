"""A hierarchical k-means tree over unit vectors with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_STEPS = 10
_MAX_DEPTH = 24


class _Branch(NamedTuple):
    """An internal node with one cluster center per child. Each child is another branch or a leaf id."""

    centers: np.ndarray
    children: list["_Branch | int"]


class KMeansTree:
    """A tree built by recursively splitting a sample into ``branching`` clusters.

    Splitting stops when a node has at most ``leaf_size`` vectors or only identical ones. Leaf ids are assigned depth
    first, so leaves with adjacent ids tend to be close in the vector space.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ):
        self.leaf_count = 0
        self._root = self._grow(
            sample, branching, leaf_size, np.random.default_rng(seed), _MAX_DEPTH
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by descending to the nearest center at every level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[indices] = node
            elif len(indices):
                nearest = (vectors[indices] @ node.centers.T).argmax(axis=1)
                stack += [
                    (child, indices[nearest == i])
                    for i, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, starting with the query's own leaf.

        Each descent pushes the unvisited children onto a priority queue, and the search resumes from the nearest one.
        """
        heap, push_count = [(0.0, 0, self._root)], 0
        while heap:
            node = heapq.heappop(heap)[-1]
            while not isinstance(node, int):
                similarities = (node.centers @ query).tolist()
                nearest = similarities.index(max(similarities))
                for i, child in enumerate(node.children):
                    if i != nearest:
                        push_count += 1
                        heapq.heappush(heap, (-similarities[i], push_count, child))
                node = node.children[nearest]
            yield node

    def _grow(
        self,
        vectors: np.ndarray,
        branching: int,
        leaf_size: int,
        rng: np.random.Generator,
        remaining_depth: int,
    ) -> _Branch | int:
        if len(vectors) > leaf_size and remaining_depth:
            centers = _spherical_kmeans(vectors, min(branching, len(vectors)), rng)
            labels = (vectors @ centers.T).argmax(axis=1)
            if len(unique_labels := np.unique(labels)) > 1:
                clusters = (vectors[labels == label] for label in unique_labels)
                children = [
                    self._grow(cluster, branching, leaf_size, rng, remaining_depth - 1)
                    for cluster in clusters
                ]
                return _Branch(centers[unique_labels], children)
        self.leaf_count += 1
        return self.leaf_count - 1


def _spherical_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centers = vectors[rng.choice(len(vectors), n_clusters, replace=False)]
    for _ in range(_LLOYD_STEPS):
        membership = (vectors @ centers.T).argmax(axis=1) == np.arange(n_clusters)[
            :, None
        ]
        sums = membership.astype(vectors.dtype) @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centers, where=norms > 0)
    return centers
