import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from flagfall.frames import literal_table
from flagfall.llm import jobs
from flagfall.llm.kmeans_tree import KMeansTree
from flagfall.llm.neighbors import build_index, nearest_neighbors
from tests.compare import rows
from tests.llm.samples import with_colliding_columns


def make_vectors_df(spark, records):
    return literal_table(spark, records, "vec_id long, embedding array<double>")


def brute_force_neighbors(
    matrix: np.ndarray, query_id: int, k: int
) -> dict[int, float]:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = (normalized * normalized[query_id]).sum(axis=1)
    nearest = [
        int(row)
        for row in np.argsort(-similarities, kind="stable")[: k + 1]
        if row != query_id
    ]
    return {row: similarities[row] for row in nearest[:k]}


def test_job_meets_target_recall_with_exact_scores(spark, sample_tables):
    table = pq.read_table(sample_tables / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    matrix = np.array(table["embedding"].to_pylist())
    ground_truth = {
        query_id: brute_force_neighbors(matrix, query_id, 5)
        for query_id in range(0, len(matrix), 50)
    }
    result = rows(jobs.nearest_embeddings(spark, str(sample_tables / "sf0.1")))
    assert [row[:2] for row in result] == [
        (query_id, rank) for query_id in ground_truth for rank in range(1, 6)
    ]
    hits = [
        (score, ground_truth[query_id][vec_id])
        for query_id, _, vec_id, score in result
        if vec_id in ground_truth[query_id]
    ]
    assert len(hits) >= 0.95 * len(result)
    np.testing.assert_allclose(*zip(*hits), rtol=1e-12)


def test_calibration_on_clustered_vectors_probes_few_leaves_and_generalizes_to_unseen_queries(
    spark,
):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(40, 16)).repeat(100, axis=0) + rng.normal(
        scale=0.2, size=(4000, 16)
    )
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, leaf_rows=32)
    calibration = index.calibrate(vectors_df, 5, target_recall=0.95, sample_size=200)
    assert calibration.recall >= 0.95 and calibration.visits < index.tree.leaf_count / 8
    result = rows(index.search(vectors_df, 5, calibration.visits))
    assert len(result) == 5 * 4000
    assert (
        np.mean(
            [
                vec_id in brute_force_neighbors(matrix, query_id, 5)
                for query_id, _, vec_id, _ in result[::37]
            ]
        )
        >= 0.9
    )


def test_shards_leaf_of_duplicate_vectors_and_breaks_ties_by_lowest_id(spark):
    matrix = np.random.default_rng(4).normal(size=(300, 9))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, leaf_rows=16)
    result = rows(
        index.search(vectors_df, 3, visits=index.tree.leaf_count, shard_rows=20),
        "query_id",
        "rank",
        "vec_id",
    )
    expected = [
        (query_id, *ranked)
        for query_id in range(300)
        for ranked in enumerate(brute_force_neighbors(matrix, query_id, 3), 1)
    ]
    assert result == expected


def test_best_bin_first_starts_at_assigned_leaf_and_visits_all_leaves():
    sample = np.random.default_rng(5).normal(size=(200, 4))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    tree = KMeansTree(sample, branching=3, leaf_size=10)
    visit_orders = [list(tree.best_bins(vector)) for vector in sample]
    assert [order[0] for order in visit_orders] == tree.leaves_of(sample).tolist()
    assert all(sorted(order) == list(range(tree.leaf_count)) for order in visit_orders)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [0.0, 1e-300]),
    ]
    vectors_df = with_colliding_columns(
        make_vectors_df(
            spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
        ),
        "score",
        "rank",
    )
    result = rows(
        nearest_neighbors(vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10"))
    )
    assert result == [(1, 1, 2, pytest.approx(0.6)), (1, 2, 3, 0.0)]


@pytest.mark.parametrize("records", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_empty_or_single_vector_input_returns_no_neighbors(spark, records):
    assert (
        nearest_neighbors(
            make_vectors_df(spark, records), make_vectors_df(spark, records)
        ).collect()
        == []
    )
