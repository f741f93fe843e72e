"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures and exact Jaccard verification.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no comparison cost.
2. Index nodes by their signature keys. Nodes that share a key form a bucket, identified by its smallest node id
   (``hub``). Every pair within the maximum signature distance shares at least one bucket.
3. A node belongs to many buckets, so group overlapping buckets into neighborhoods and shuffle each text to only one.
   Partition neighborhoods into tiles of bounded size. Each tile verifies edges and returns only their spanning forest.
4. Compare blocks pairwise for any bucket that was split across tiles and still spans several components. Blocks in the
   same component are skipped, so a large group of near duplicates takes linear work once it is connected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, explode, expr

from flagfall.llm.common.arrays import offsets
from flagfall.llm.common.components import connected_components
from flagfall.llm.common.corpus import Corpus, broadcast_if_small
from flagfall.llm.common.groups import SaltedGroups
from flagfall.llm.common.tasks import limit_arrow_batch_size, text_blocks
from flagfall.llm.hamming_join import find_shared_buckets
from flagfall.llm.minhash import SignatureLayout, set_digest, shingle_sets
from flagfall.operators.ranking import top_per_group
from flagfall.storage import materialize, materialize_as_parquet, scratch_tables

_SIGNATURE_SCHEMA = (
    "key long, doc_id long, n_shingles long, digest binary, signature binary"
)
_NEIGHBORHOOD_HOPS = 2
_LARGE_BUCKET_SHARE = 0.1
# Minimum weight of a text in bytes, so that the size limit also bounds the number of nodes per tile.
_MIN_WEIGHT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent`` percent.
    ``miss_rate`` bounds the false negative rate exactly at the threshold; it is far lower for more similar pairs.
    ``block_bytes`` is the text size per block, and each task holds two blocks. It affects cost but not the matches.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    block_bytes: int = 6 << 20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )

    def layout(self) -> SignatureLayout:
        return SignatureLayout.for_similarity(self.percent / 100, self.miss_rate)


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is the one kept. Words
    are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size produces a single shingle.
    Texts that are null or have no words match nothing and are kept. Texts are never truncated.

    Null ids sort last. Rows with the same id and text get the same result, and different texts with the same id are
    separate documents, ordered by hash. Other columns are ignored.
    """
    return _assign_components(Corpus(docs), config).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, unchanged and deduplicated by id and text."""
    corpus = Corpus(docs)
    duplicates = (
        _assign_components(corpus, config).filter("NOT kept").select("key", "kept")
    )
    if corpus.ids_are_unique:
        return corpus.joined(duplicates).filter("kept IS NULL").select("doc.*")
    canonical_docs = corpus.joined(duplicates.distinct()).filter("kept IS NULL")
    return top_per_group(
        canonical_docs, ["key"], "xxhash64(to_json(doc))", 1, "copy"
    ).select("doc.*")


def _assign_components(corpus: Corpus, config: SimilarityConfig) -> DataFrame:
    limit_arrow_batch_size(corpus.texts.sparkSession)
    with scratch_tables(corpus.texts.sparkSession) as save:
        signatures = save(_compute_signatures(corpus.texts, config))
        by_digest = SaltedGroups(signatures, "digest", spread_by="key")
        nodes = by_digest.summarize(
            "min(key) AS node",
            "min(struct(doc_id IS NULL AS unnumbered, doc_id, key)) AS keeper",
            "first(signature) AS signature",
            "count(*) AS copies",
        )
        nodes = save(nodes.filter("digest IS NOT NULL"))
        roots = _find_component_roots(
            nodes.select("node", "signature"), corpus.texts, config, save
        )

        nodes_with_roots = nodes.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        if corpus.ids_are_unique:
            duplicate_nodes = nodes_with_roots.filter("copies > 1 OR root != node")
            canonical_ids = duplicate_nodes.selectExpr(
                "*", "root AS first_id", "root AS first_key"
            )
        else:
            components = SaltedGroups(nodes_with_roots, "root", spread_by="node")
            canonical_ids = components.with_summary(
                "min(keeper).doc_id AS first_id", "min(keeper).key AS first_key"
            )
        assignments = by_digest.attach(
            canonical_ids.select("digest", "salts", "first_id", "first_key"), "left"
        ).selectExpr(
            "key",
            "doc_id",
            "n_shingles",
            "coalesce(first_id, doc_id) AS component_id",
            "coalesce(first_key = key, true) AS kept",
        )
        return materialize_as_parquet(assignments)


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    layout = config.layout()

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = shingle_sets(block["text"], config.shingle_words)
            columns = {
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": pa.array(
                    [
                        set_digest(shingles) if len(shingles) else None
                        for shingles in sets
                    ],
                    pa.binary(),
                ),
                "signature": [row.tobytes() for row in layout.sign(sets)],
            }
            yield pa.record_batch(
                {"key": block["key"], "doc_id": block["doc_id"], **columns}
            )

    return texts.mapInArrow(compute_batch_signatures, _SIGNATURE_SCHEMA)


def _find_component_roots(
    nodes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    save: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is directly or transitively connected to a smaller one."""
    buckets = materialize(find_shared_buckets(nodes, config.layout()))
    neighborhoods = materialize(_assign_neighborhoods(buckets).join(nodes, "node"))
    candidates = texts.selectExpr("key AS node", "text").join(
        broadcast_if_small(neighborhoods.select("node")), "node", "semi"
    )
    weighted = candidates.withColumn(
        "weight", expr(f"greatest(octet_length(text), {_MIN_WEIGHT})")
    )
    node_texts = save(weighted.join(neighborhoods, "node").dropDuplicates(["node"]))

    by_neighborhood = SaltedGroups(
        node_texts.select("node", "home", "weight"), "home", spread_by="node"
    )
    blocks = by_neighborhood.with_summary(
        "sum(weight) AS home_weight",
        f"ceil(sum(weight) / {config.block_bytes}) AS blocks",
    )
    blocks = materialize(
        blocks.withColumn("block", expr("pmod(xxhash64(node), blocks)"))
    )
    # Each tile holds two consecutive blocks, so tiles overlap and a component can span the whole neighborhood.
    step_expr = "explode(sequence(greatest(block - 1, 0), greatest(least(block, blocks - 2), 0))) AS step"
    tiles = blocks.selectExpr("node", "home", step_expr).selectExpr(
        "node", "array(home, step) AS tile", "node AS root"
    )
    roots = connected_components(_verify_candidates(tiles, node_texts, config))

    members = (
        blocks.join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .join(buckets, "node")
    )
    by_bucket = SaltedGroups(
        members.withColumn("hub", explode("hubs")), "hub", spread_by="node"
    )
    unresolved = materialize(_find_unresolved_buckets(by_bucket))
    if unresolved.count() == 0:
        return roots
    pooled = materialize(
        by_bucket.attach(unresolved)
        .selectExpr("pool AS hub", "node", "root", "weight")
        .distinct()
    )
    remaining_edges = _verify_candidates(
        _block_pairs(pooled, config.block_bytes), node_texts, config
    )
    return connected_components(roots.unionByName(remaining_edges))


def _assign_neighborhoods(buckets: DataFrame) -> DataFrame:
    """Assign each ``node`` a neighborhood (``home``): the smallest bucket id within a few hops of overlapping buckets.

    Nodes with the same smallest bucket id (``family``) are assigned together, which greatly shrinks the graph.
    """
    node_groups = buckets.withColumn("family", array_min("hubs"))
    edges = materialize(
        node_groups.select("family", explode("hubs").alias("hub")).distinct()
    )
    labels = edges.groupBy("family").agg(expr("min(hub) AS home"))
    for _ in range(_NEIGHBORHOOD_HOPS):
        by_bucket = SaltedGroups(
            edges.join(labels, "family"), "hub", spread_by="family"
        )
        labels = (
            by_bucket.with_summary("min(home) AS nearby")
            .groupBy("family")
            .agg(expr("min(nearby) AS home"))
        )
    by_group = SaltedGroups(
        node_groups.select("node", "family"), "family", spread_by="node"
    )
    return by_group.attach(by_group.summarize().join(labels, "family")).select(
        "node", "home"
    )


def _find_unresolved_buckets(buckets: SaltedGroups) -> DataFrame:
    """Return the buckets that were split across tiles and still span several components, each with its ``pool`` id.

    Buckets that cover a large share of a neighborhood mostly contain the same nodes, so they are pooled under its id.
    """
    was_split = "min(home) != max(home) OR max(block) - min(block) > 1"
    is_large = f"sum(weight) >= {_LARGE_BUCKET_SHARE} * max(home_weight)"
    return buckets.summarize(
        f"({was_split}) AND min(root) != max(root) AS open",
        f"IF({is_large}, max(struct(home_weight, home)).home, hub) AS pool",
    ).filter("open")


def _block_pairs(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign tiles so that any two members of a bucket share one, unless they are already known to be connected.

    A bucket's largest component by weight (``core``) goes into blocks with negative ids. Each non-core block is paired
    with itself, every other non-core block and every core block.
    """
    component_weights = SaltedGroups(
        members, "hub", "root", spread_by="node"
    ).with_summary("sum(weight) AS share")
    block_counts = SaltedGroups(
        component_weights, "hub", spread_by="node"
    ).with_summary(
        "max(struct(share, root)).root AS core",
        f"ceil(max(share) / {block_bytes}) AS core_blocks",
        f"ceil((sum(weight) - max(share)) / {block_bytes}) AS loose_blocks",
    )
    block_expr = "IF(root = core, -1 - pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), loose_blocks)) AS block"
    partner_expr = "explode(sequence(IF(root = core, 0, -core_blocks), loose_blocks - 1)) AS partner"
    pairs = block_counts.selectExpr(
        "hub", "node", "root", block_expr, partner_expr
    ).filter("block != partner")
    return pairs.selectExpr(
        "node",
        "array(hub, least(block, partner), greatest(block, partner)) AS tile",
        "root",
    )


def _verify_candidates(
    tile_assignments: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs in each ``tile`` and return a spanning forest over the known components (``root``)."""
    layout = config.layout()

    def verify_tile(tile: pa.Table) -> pa.Table:
        roots = tile["root"].to_numpy()
        sets = shingle_sets(tile["text"].combine_chunks(), config.shingle_words)
        new_roots = _merge_similar_components(
            roots,
            layout.matrix(tile["signature"]),
            sets,
            layout.max_distance,
            config.percent,
        )
        return pa.table(
            {"node": roots[new_roots != roots], "root": new_roots[new_roots != roots]}
        )

    tiles = tile_assignments.join(
        node_texts.select("node", "signature", "text"), "node"
    ).groupBy("tile")
    return tiles.applyInArrow(verify_tile, "node long, root long")


def _merge_similar_components(
    roots: np.ndarray,
    signatures: np.ndarray,
    sets: list[np.ndarray],
    max_distance: int,
    percent: int,
) -> np.ndarray:
    """Merge the components of node pairs that meet the Hamming and Jaccard thresholds, and return each node's root."""
    roots = roots.copy()
    sizes = np.array([len(shingles) for shingles in sets])
    unique_shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets, in_current_set = np.split(shingle_ids, offsets(sizes)[1:-1]), np.zeros(
        len(unique_shingles), bool
    )
    for i in range(1, len(roots)):
        candidates = np.flatnonzero(roots[:i] != roots[i])
        candidates = candidates[
            np.count_nonzero(signatures[candidates] != signatures[i], axis=1)
            <= max_distance
        ]
        if not len(candidates):
            continue
        in_current_set[sets[i]] = True
        is_shared = in_current_set[
            np.concatenate([sets[candidate] for candidate in candidates.tolist()])
        ]
        in_current_set[sets[i]] = False
        intersection_sizes = np.add.reduceat(
            is_shared, offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * intersection_sizes
            >= percent * (sizes[i] + sizes[candidates] - intersection_sizes)
        ]
        roots_to_merge = np.append(roots[matches], roots[i])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots
