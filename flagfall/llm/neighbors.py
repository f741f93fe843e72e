"""Approximate nearest neighbor search by cosine similarity, using a k-means tree with sharded leaves.

The tree is fitted on a bounded sample and broadcast, and every vector is assigned to a leaf. The leaves are
concatenated and split into equal-sized shards, so small leaves share a shard and an oversized leaf spans several. Each
query is routed to the shards of the leaves it probes, and is compared only with the vectors in those leaves.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr, size

from flagfall.frames import literal_table
from flagfall.llm.common.arrays import offsets
from flagfall.llm.common.tasks import share
from flagfall.llm.kmeans_tree import KMeansTree
from flagfall.operators.joins import broadcast_if_within_limit
from flagfall.operators.ranking import top_per_group
from flagfall.storage import materialize_as_parquet

log = logging.getLogger(__name__)

SHARD_ROWS = 4096
QUERIES_PER_TILE = 1024

_NEIGHBORS_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_PROBES_TYPE = pa.list_(
    pa.struct({"shard": pa.int64(), "leaves": pa.list_(pa.int32())})
)


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the recall measured at that setting."""

    visits: int
    recall: float


def nearest_neighbors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, target_recall: float = 0.97
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the double-precision cosine
    similarity, with ties broken by the smaller id. A query never matches its own id, and returns fewer than ``k`` rows
    only if there are not enough vectors. The result is empty if there are no valid vectors or queries.

    Rows are dropped if their id is null, or their vector is null, is zero, has a null or non-finite component, or does
    not have the most common dimension. Duplicate ids are deduplicated by keeping the greatest vector.
    """
    index = build_index(vectors)
    visits, recall = index.calibrate(queries, k, target_recall)
    log.info(
        "Visiting %d of %d leaves gives recall %.3f",
        visits,
        index.tree.leaf_count,
        recall,
    )
    return index.search(queries, k, visits)


def build_index(
    vectors: DataFrame,
    branching: int = 8,
    leaf_rows: int = 128,
    max_sample_values: int = 1 << 22,
) -> "VectorIndex":
    """Index all valid vectors in a k-means tree with up to about ``leaf_rows`` vectors per leaf.

    The tree is fitted on a sample of at most ``max_sample_values`` scalars, e.g. 65,536 vectors of dimension 64. This
    caps the tree size, so leaves hold more vectors on much larger tables.
    """
    if branching < 2:
        raise ValueError("branching must be at least 2")
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
    dimension, count = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        1,
    )
    valid_vectors = _deduplicate_vectors(valid_vectors, dimension)
    sample = _l2_normalize(
        _to_scaled_matrix(
            _sample_by_hash(
                valid_vectors, count, max(max_sample_values // dimension, 1)
            )["embedding"],
            dimension,
        )
    )
    tree = KMeansTree(
        sample, branching, max(branching, leaf_rows * len(sample) // count)
    )
    broadcast_tree = share(vectors.sparkSession, tree)

    @arrow_udf("int")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_tree.value.leaves_of(
                _l2_normalize(_to_scaled_matrix(embeddings, dimension))
            )
        )

    rows = materialize_as_parquet(
        valid_vectors.withColumn("leaf", assign_leaves("embedding"))
    )
    leaf_sizes = dict(rows.groupBy("leaf").count().collect())
    return VectorIndex(
        tree,
        rows,
        dimension,
        offsets([leaf_sizes.get(leaf, 0) for leaf in range(tree.leaf_count)]).tolist(),
    )


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree index over vectors.

    ``rows`` has ``vec_id``, ``embedding`` and ``leaf``. ``leaf_starts`` holds the starting row offset of each leaf.
    """

    tree: KMeansTree
    rows: DataFrame
    dimension: int
    leaf_starts: list[int]

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float, sample_size: int = 512
    ) -> Calibration:
        """Find the minimum number of leaves to probe to reach ``target_recall`` on a sample of queries.

        The ground truth comes from a brute-force search of all indexed vectors for the sampled queries.
        """
        if k < 1 or not 0 < target_recall <= 1:
            raise ValueError(
                "k must be at least 1, and target_recall above 0 and at most 1"
            )
        valid_queries = _deduplicate_vectors(
            _filter_valid_vectors(queries), self.dimension
        )
        sample = _sample_by_hash(valid_queries, valid_queries.count(), sample_size)
        true_leaves = defaultdict(list)
        for query_id, leaf in (
            self._compare_with_all(sample, k).select("query_id", "leaf").collect()
        ):
            true_leaves[query_id].append(leaf)
        if not true_leaves:
            return Calibration(1, 1.0)
        hits_per_probe = np.zeros(self.tree.leaf_count)
        for query_id, query in zip(
            sample["vec_id"].to_pylist(),
            _l2_normalize(_to_scaled_matrix(sample["embedding"], self.dimension)),
        ):
            leaf_ranks = np.argsort(list(self.tree.best_bins(query)))
            np.add.at(hits_per_probe, leaf_ranks[true_leaves[query_id]], 1)
        recalls = hits_per_probe.cumsum() / hits_per_probe.sum()
        cutoff = int(np.searchsorted(recalls, target_recall))
        return Calibration(cutoff + 1, float(recalls[cutoff]))

    def search(
        self, queries: DataFrame, k: int, visits: int, shard_rows: int = SHARD_ROWS
    ) -> DataFrame:
        """Return the top ``k`` vectors in each query's first ``visits`` leaves, probing more if those hold too few."""
        probes = materialize_as_parquet(
            self._probes(
                _deduplicate_vectors(_filter_valid_vectors(queries), self.dimension),
                k,
                visits,
                shard_rows,
            )
        )
        # Salt hot shards: replicate each across several tiles to bound both the queries and the vectors per tile.
        tile_counts = probes.groupBy("shard").agg(
            expr(f"ceil(count(*) / {QUERIES_PER_TILE}) AS tiles")
        )
        tile_counts = broadcast_if_within_limit(
            tile_counts, self.leaf_starts[-1] // shard_rows + 1
        )
        salted_queries = probes.join(tile_counts, "shard").selectExpr(
            "shard",
            "pmod(xxhash64(vec_id), tiles) AS tile",
            "vec_id",
            "embedding",
            "leaves",
        )
        candidates = self._sharded(shard_rows).join(tile_counts, "shard")
        candidates = candidates.selectExpr(
            "shard",
            "explode(sequence(0, tiles - 1)) AS tile",
            "vec_id",
            "embedding",
            "leaf",
        )
        dimension = self.dimension

        def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
            return _search_top_k(tile_queries, tile_vectors, dimension, k)

        tiles = salted_queries.groupBy("shard", "tile").cogroup(
            candidates.groupBy("shard", "tile")
        )
        return _rank_neighbors(
            tiles.applyInArrow(search_tile, _NEIGHBORS_SCHEMA), k
        ).select("query_id", "rank", "vec_id", "score")

    def _probes(
        self, queries: DataFrame, k: int, visits: int, shard_rows: int
    ) -> DataFrame:
        """Return one row per query and ``shard``, with the ``leaves`` to probe in that shard."""
        broadcast_index = share(queries.sparkSession, (self.tree, self.leaf_starts))
        dimension = self.dimension

        def plan_probes(query: np.ndarray) -> list[tuple[int, list[int]]]:
            tree, starts = broadcast_index.value
            leaves_by_shard = defaultdict(list)
            candidate_count = 0
            for probe_count, leaf in enumerate(tree.best_bins(query)):
                if probe_count >= visits and candidate_count > k:
                    break
                candidate_count += starts[leaf + 1] - starts[leaf]
                for shard in range(
                    starts[leaf] // shard_rows, math.ceil(starts[leaf + 1] / shard_rows)
                ):
                    leaves_by_shard[shard].append(leaf)
            return list(leaves_by_shard.items())

        def add_probe_plans(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, max(1, (1 << 18) // visits)):
                plans = [
                    plan_probes(query)
                    for query in _l2_normalize(
                        _to_scaled_matrix(batch["embedding"], dimension)
                    )
                ]
                yield batch.append_column("visits", pa.array(plans, _PROBES_TYPE))

        schema = "vec_id long, embedding array<double>, visits array<struct<shard: long, leaves: array<int>>>"
        return queries.mapInArrow(add_probe_plans, schema).selectExpr(
            "vec_id", "embedding", "inline(visits)"
        )

    def _sharded(self, shard_rows: int) -> DataFrame:
        leaf_ranges = zip(
            range(self.tree.leaf_count),
            self.leaf_starts,
            islice(self.leaf_starts, 1, None),
        )
        leaves = literal_table(
            self.rows.sparkSession,
            leaf_ranges,
            "leaf int, first_slot long, end_slot long",
        )
        shard_expr = f"(first_slot + pmod(xxhash64(vec_id), greatest(end_slot - first_slot, 1))) div {shard_rows}"
        return self.rows.join(
            broadcast_if_within_limit(leaves, self.tree.leaf_count), "leaf"
        ).withColumn("shard", expr(shard_expr))

    def _compare_with_all(self, queries: pa.Table, k: int) -> DataFrame:
        broadcast_queries = share(self.rows.sparkSession, queries)
        dimension = self.dimension

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, SHARD_ROWS):
                yield from _search_top_k(
                    broadcast_queries.value, pa.table(batch), dimension, k
                ).to_batches()

        return _rank_neighbors(
            self.rows.mapInArrow(search_partition, _NEIGHBORS_SCHEMA), k
        )


def _search_top_k(
    queries: pa.Table, candidates: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest candidates, restricted to its ``leaves`` if that column is present."""
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    leaves = candidates["leaf"].to_numpy()
    query_matrix = _to_scaled_matrix(queries["embedding"], dimension)
    candidate_matrix = _to_scaled_matrix(candidates["embedding"], dimension)
    if "leaves" in queries.column_names:
        cosines = _cosines_by_leaf(
            _l2_normalize(query_matrix),
            queries["leaves"].combine_chunks(),
            _l2_normalize(candidate_matrix),
            leaves,
        )
    else:
        cosines = _cosine_similarities(
            _l2_normalize(query_matrix), _l2_normalize(candidate_matrix)
        )
    cosines[query_ids[:, None] == candidate_ids] = -np.inf

    pairs = [np.empty((2, 0), int)]
    query_rows = np.arange(len(query_matrix))
    for _ in range(min(k, len(candidate_ids))):
        best = cosines.argmax(axis=1)
        pairs.append(
            np.stack((query_rows, best))[:, cosines[query_rows, best] > -np.inf]
        )
        cosines[query_rows, best] = -np.inf
    query_idx, neighbor_idx = np.concatenate(pairs, axis=1)
    left = query_matrix[query_idx]
    right = candidate_matrix[neighbor_idx]
    scores = (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": candidate_ids[neighbor_idx],
            "leaf": leaves[neighbor_idx],
            "score": scores,
        }
    )


def _cosines_by_leaf(
    queries: np.ndarray, visits: pa.ListArray, vectors: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Compute cosine similarities of unit vectors, with ``-inf`` where a query does not probe the vector's leaf."""
    cosines = np.full((len(queries), len(vectors)), -np.inf)
    query_idx = pc.list_parent_indices(visits).to_numpy()
    probed_leaves = visits.flatten().to_numpy()
    for leaf in np.intersect1d(probed_leaves, leaves):
        rows = query_idx[probed_leaves == leaf]
        columns = np.flatnonzero(leaves == leaf)
        cosines[np.ix_(rows, columns)] = _cosine_similarities(
            queries[rows], vectors[columns]
        )
    return cosines


def _cosine_similarities(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities of unit vectors.

    Vectors are deduplicated first, because a matrix product may round identical ones differently and break their tie.
    """
    as_bytes = vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
    _, unique_idx, inverse_idx = np.unique(
        as_bytes, return_index=True, return_inverse=True
    )
    return (queries @ vectors[unique_idx].T).take(inverse_idx, axis=1)


def _rank_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, ["query_id"], "score DESC, vec_id", k, "rank")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    return typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _deduplicate_vectors(valid_vectors: DataFrame, dimension: int) -> DataFrame:
    return (
        valid_vectors.filter(f"size(embedding) = {dimension}")
        .groupBy("vec_id")
        .agg(expr("max(embedding) AS embedding"))
    )


def _sample_by_hash(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Deterministically sample at most ``sample_size`` of about ``row_count`` rows by hashing their ids."""
    uniform_hash = expr("xxhash64('sample', vec_id) / pow(2, 64) + 0.5")
    return (
        df.filter(uniform_hash < 2 * sample_size / max(row_count, 1))
        .orderBy(uniform_hash)
        .limit(sample_size)
        .toArrow()
    )


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert embeddings to a matrix with one vector per row.

    Each row is scaled by a power of two, which preserves cosines and avoids overflow or underflow when squaring.
    """
    matrix = pc.list_flatten(embeddings).to_numpy().reshape(-1, dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )
