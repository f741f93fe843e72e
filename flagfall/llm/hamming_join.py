"""Bucket signatures by shared index key for a multi-index Hamming join.

A signature has hundreds of keys, and near-duplicates share most of them. Keys are therefore shuffled in packets rather
than as rows, and each bucket is identified by its smallest node, called its hub. Buckets with the same hub are merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.llm.common.arrays import run_bounds
from flagfall.llm.common.packets import (
    PACKET_SCHEMA,
    BucketPartitioner,
    decode_locations,
)
from flagfall.llm.common.repeats import Occurrences, Repeats, find_repeats
from flagfall.llm.minhash import SignatureLayout

_SIGNATURES_PER_BATCH = 512


def find_shared_buckets(nodes: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return each ``node`` whose ``signature`` shares an index key with another, with the ``hubs`` of those buckets."""
    partitioner = BucketPartitioner.for_entries(
        nodes.sparkSession, nodes.count() * layout.symbols
    )

    def extract_index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
        for batch in batches:
            for start in range(0, len(batch), _SIGNATURES_PER_BATCH):
                chunk = batch.slice(start, _SIGNATURES_PER_BATCH)
                keys = layout.index_keys(layout.matrix(chunk["signature"])).ravel()
                slots = np.tile(np.arange(layout.symbols, dtype=np.int16), len(chunk))
                yield Occurrences(
                    np.repeat(chunk["key"].to_numpy(), layout.symbols),
                    slots,
                    hash=keys,
                    route=keys,
                )

    def partition_by_witness(repeats: Repeats) -> pa.RecordBatch:
        return partitioner.send(
            repeats.witness,
            (
                repeats.witness,
                repeats.position,
                repeats.key,
                _find_bucket_hubs(repeats),
            ),
        )

    signatures = nodes.selectExpr("node AS key", "signature")
    hub_packets = find_repeats(
        signatures, partitioner, extract_index_keys, partition_by_witness, PACKET_SCHEMA
    )
    partial_hubs = partitioner.receive(hub_packets).applyInArrow(
        _collect_hubs_by_node, "node long, hubs array<long>"
    )
    return partial_hubs.groupBy("node").agg(
        expr("array_distinct(flatten(collect_list(hubs))) AS hubs")
    )


def _find_bucket_hubs(repeats: Repeats) -> np.ndarray:
    """Return the smallest node with each occurrence's index key: the global hub for those counted in this task."""
    order = np.lexsort((repeats.key, repeats.hash))
    bounds = run_bounds(repeats.hash[order])
    hubs = np.empty_like(repeats.key)
    hubs[order] = np.repeat(repeats.key[order[bounds[:-1]]], np.diff(bounds))
    return hubs


def _collect_hubs_by_node(packets: pa.Table) -> pa.Table:
    """Collect distinct hubs per node. Each occurrence inherits the hub of its same-slot witness, which sorts first."""
    witness, slot, node, hub = locations = decode_locations(packets)
    witness, slot, node, hub = locations[:, np.lexsort((node, slot, witness))]
    hub = hub[np.maximum.accumulate(np.where(node == witness, np.arange(len(node)), 0))]
    node_hubs = (
        pa.table({"node": node, "hub": hub})
        .group_by("node", use_threads=False)
        .aggregate([("hub", "distinct")])
    )
    return pa.table({"node": node_hubs["node"], "hubs": node_hubs["hub_distinct"]})
