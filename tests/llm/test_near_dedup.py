import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flagfall.frames import literal_table
from flagfall.llm import near_dedup
from flagfall.llm.hamming_join import find_shared_buckets
from flagfall.llm.minhash import SignatureLayout, shingle_sets
from flagfall.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.compare import rows
from tests.llm.samples import (
    colliding_columns_preserved,
    documents,
    make_text,
    with_colliding_columns,
    words,
)


def brute_force_components(
    texts: list[str], shingle_size: int, threshold_pct: int
) -> list[int]:
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(shingle_size))))
        for text in texts
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(shingles[i] & shingles[j]) >= threshold_pct * len(
            shingles[i] | shingles[j]
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(original)), num_edits)
    return [
        f"edit{rng.random()}" if pos in positions else word
        for pos, word in enumerate(original)
    ]


@pytest.fixture(scope="module")
def families() -> list[str]:
    """Build a loose cluster and a long chain of near duplicates, exact duplicates, and unrelated texts sharing a passage."""
    rng = random.Random(2)
    cluster = [
        apply_random_edits(words(120, 1), rng.randint(1, 5), rng) for _ in range(70)
    ]
    chain = [words(100, 2)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    shared_passage_texts = [
        words(80, 3) + words(rng.randint(5, 40), seed) for seed in range(10, 40)
    ]
    texts = [
        " ".join(text)
        for text in cluster + chain + shared_passage_texts + cluster[:5] * 10
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "block_bytes, is_split",
    [(6 << 20, False), (16 << 10, True)],
    ids=["whole", "split"],
)
def test_components_match_brute_force_for_any_block_size(
    spark, families, monkeypatch, block_bytes, is_split
):
    calls = []
    original_block_pairs = near_dedup._block_pairs
    monkeypatch.setattr(
        near_dedup,
        "_block_pairs",
        lambda *args: calls.append(args) or original_block_pairs(*args),
    )
    result_df = group_near_duplicates(
        documents(spark, enumerate(families)),
        SimilarityConfig(3, 85, block_bytes=block_bytes),
    )
    assert rows(result_df, "doc_id", "component_id") == list(
        enumerate(brute_force_components(families, 3, 85))
    )
    assert bool(calls) == is_split


def test_similarity_threshold_is_inclusive(spark):
    pairs = [
        (words(102, seed), num_trimmed)
        for seed in range(40)
        for num_trimmed in [15 + seed % 2]
    ]
    texts = [
        " ".join(text)
        for tokens, num_trimmed in pairs
        for text in (tokens, tokens[:-num_trimmed])
    ]
    duplicates_df = group_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(3, 85)
    ).filter("NOT kept")
    assert rows(duplicates_df, "doc_id", "n_shingles", "component_id") == [
        (n + 1, 85, n) for n in range(0, 80, 4)
    ]


def test_signatures_within_max_distance_share_an_index_key():
    layout = SignatureLayout.for_similarity(0.85, 1e-6)
    rng = np.random.default_rng(1)
    for _ in range(50):
        signature = rng.integers(
            0, 256, (layout.chunks, layout.chunk_symbols), np.uint8
        )
        far_mask = rng.permuted(
            np.tile(np.arange(layout.chunk_symbols) < 2, (layout.chunks, 1)), axis=1
        )
        near_mask = far_mask.copy()
        near_mask.flat[rng.choice(np.flatnonzero(near_mask))] = False
        keys, near_keys, far_keys = layout.index_keys(
            np.array([signature, signature ^ near_mask, signature ^ far_mask])
        )
        assert near_mask.sum() == layout.max_distance
        assert (
            len(np.intersect1d(keys, near_keys)) == 1
            and len(np.intersect1d(keys, far_keys)) == 0
        )


def test_finds_min_node_of_each_shared_bucket_across_partitions(spark, either_routing):
    layout = SignatureLayout(chunks=3, chunk_symbols=4)
    signatures = (
        np.random.default_rng(2).geometric(0.4, (400, layout.symbols)).astype(np.uint8)
    )
    keys = layout.index_keys(signatures)
    expected_buckets = [
        {
            matches.argmax() - 200
            for matches in (keys == node_keys).T
            if matches.sum() > 1
        }
        for node_keys in keys
    ]
    nodes_df = literal_table(
        spark, enumerate(map(bytes, signatures), -200), "node long, signature binary"
    ).repartition(3)
    actual = {
        node: set(buckets)
        for node, buckets in find_shared_buckets(nodes_df, layout).collect()
    }
    assert actual == {
        node: buckets for node, buckets in enumerate(expected_buckets, -200) if buckets
    }


def test_signature_distances_follow_binomial_distribution():
    layout = SignatureLayout.for_similarity(0.8, 1e-6)
    texts = [
        " ".join(words(100, seed)[:length])
        for seed in range(2000)
        for length in (100, 80)
    ]
    signatures = layout.sign(shingle_sets(pa.array(texts), 1))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    mismatch_prob = 0.2 * 255 / 256
    # The layout's false negative rate assumes binomially distributed distances.
    assert distances.mean() == pytest.approx(layout.symbols * mismatch_prob, rel=0.02)
    assert distances.var() == pytest.approx(
        layout.symbols * mismatch_prob * (1 - mismatch_prob), rel=0.12
    )
    assert distances.max() <= layout.max_distance


LONG_TEXT = make_text(200_000, 7)
EDGE_CASE_ROWS = [
    *[(1, "Two words")] * 2,
    (1, "others"),
    (None, "two\nWORDS"),
    (2, None),
    (3, ""),
    (4, " \n"),
    (5, "É"),
    (6, "é"),
    (7, f"{LONG_TEXT} end"),
    (8, LONG_TEXT),
    (9, LONG_TEXT[: len(LONG_TEXT) // 2]),
]


def test_handles_edge_case_rows(spark):
    result_df = group_near_duplicates(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS), "kept")
    ).filter("doc_id IS DISTINCT FROM 9")
    assert rows(result_df) == [
        (None, 1, 1, False),
        *[(1, 1, 1, True)] * 3,
        *((doc_id, 0, doc_id, True) for doc_id in (2, 3, 4)),
        *((doc_id, 1, doc_id, True) for doc_id in (5, 6)),
        (7, 199_997, 7, True),
        (8, 199_996, 7, False),
    ]


def test_drop_near_duplicates_deduplicates_identical_rows_and_preserves_columns(spark):
    result = drop_near_duplicates(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS), "kept")
    ).collect()
    assert sorted(row.doc_id for row in result) == [1, 1, 2, 3, 4, 5, 6, 7, 9]
    assert colliding_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
