"""Find the locations of duplicate hashes at scale using a Spark shuffle."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flagfall.llm.common.packets import (
    PACKET_SCHEMA,
    BucketPartitioner,
    coalesce_batches,
    decode_locations,
    decode_hashes,
)


class Occurrences(NamedTuple):
    """Parallel arrays recording that a value occurs in document ``key`` at ``position``.

    ``route`` and ``hash`` are two 64-bit hashes of the value. ``route`` selects the bucket and ``hash`` is compared
    within it, so the collision probability stays near 2^-44 regardless of input size.
    """

    key: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    route: np.ndarray


class Repeats(NamedTuple):
    """Parallel arrays of duplicate occurrences.

    ``witness`` is the occurrence's own key if it was counted on the reduce side. If it was marked as a duplicate on the
    map side, it is the smallest key with the same hash in its batch, whose occurrence was counted on the reduce side.
    """

    key: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    witness: np.ndarray


def find_repeats(
    df: DataFrame,
    partitioner: BucketPartitioner,
    extract_occurrences: Callable[[Iterator[pa.RecordBatch]], Iterable[Occurrences]],
    build_output: Callable[[Repeats], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Find the occurrences with duplicate hashes and apply ``build_output`` to those in each bucket.

    Batches are pre-aggregated on the map side. Two occurrences are enough to detect a duplicate, so any others are
    marked before the shuffle and partitioned by document. This keeps a hot hash from skewing its bucket. Each partition
    of ``df`` is first sorted by ``key``, so a task retried after executor loss marks the same occurrences.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(
            extract_occurrences(batches),
            lambda piece: len(piece.key),
            _concat_occurrences,
        ):
            premarked, witness = _preaggregate_occurrences(batch)
            partition_keys = np.where(premarked, batch.key.view(np.uint64), batch.route)
            yield partitioner.send(
                partition_keys,
                (batch.key, batch.position, premarked, batch.key - witness),
                batch.hash,
            )

    def reduce_bucket(packets: pa.Table) -> pa.Table:
        key, position, premarked, witness_delta = decode_locations(packets)
        hashes = decode_hashes(packets)
        order = np.argsort(hashes)
        match_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
        is_duplicate = premarked.astype(bool)
        is_duplicate[order[match_indices]] = is_duplicate[order[match_indices + 1]] = (
            True
        )
        repeats = Repeats(
            *(
                column[is_duplicate]
                for column in (key, position, hashes, key - witness_delta)
            )
        )
        return pa.Table.from_batches([build_output(repeats)])

    packets = df.sortWithinPartitions("key").mapInArrow(map_partition, PACKET_SCHEMA)
    return partitioner.receive(packets).applyInArrow(reduce_bucket, schema)


def _preaggregate_occurrences(batch: Occurrences) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of all but the first and last occurrence of each hash, and the witness of every occurrence."""
    order = np.argsort(batch.hash)
    adjacent_equal = (np.diff(batch.hash[order]) == 0) & (
        np.diff(batch.route[order]) == 0
    )
    equals_prev = np.append(False, adjacent_equal)
    equals_next = np.append(adjacent_equal, False)
    duplicates = order[equals_prev | equals_next]
    run_starts = np.flatnonzero(~equals_prev[equals_prev | equals_next])
    run_lengths = np.diff(run_starts, append=len(duplicates))
    first, last = (
        np.repeat(ufunc.reduceat(duplicates, run_starts), run_lengths)
        for ufunc in (np.minimum, np.maximum)
    )
    is_interior = (duplicates != first) & (duplicates != last)
    premarked = np.zeros(len(order), bool)
    witness = batch.key.copy()
    premarked[duplicates[is_interior]], witness[duplicates[is_interior]] = (
        True,
        batch.key[first[is_interior]],
    )
    return premarked, witness


def _concat_occurrences(pieces: list[Occurrences]) -> Occurrences:
    return Occurrences(*map(np.concatenate, zip(*pieces)))
