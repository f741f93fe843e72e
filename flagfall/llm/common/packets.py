"""Shuffle large numbers of small entries, such as hashes and their locations, without per-row overhead.

One Spark row per entry would take several times the size of the text. Entries are instead encoded as packets: one row
per batch and bucket, at about nine bytes per hash. The bucket count scales with the input, so a bucket always fits in
one task. If there are too many buckets for a batch to fill a packet for each, the shuffle runs in two stages: entries
go to a relay partition that covers a range of buckets, where they are repacked and sent to their destination bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from flagfall.llm.common.arrays import mix64, run_bounds
from flagfall.llm.common.tasks import slices_by_size

PACKET_SCHEMA = "bucket int, size long, width int, places binary, hashes binary"
ENTRIES_PER_BUCKET = 1 << 20
# Keeps the average packet at 128 entries or more for up to 2^46 total entries (the words in about 400 TB of text).
PACKETS_PER_BATCH = 1 << 13

_BUCKETS_PER_TASK = 16

Piece = TypeVar("Piece")
Batch = TypeVar("Batch")


@dataclass(frozen=True)
class BucketPartitioner:
    """Partitions entries into ``count`` buckets, ``per_relay`` per relay. Relays are skipped if ``per_relay`` is 1."""

    count: int
    per_relay: int

    @classmethod
    def for_entries(cls, spark: SparkSession, expected: int) -> Self:
        num_buckets = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(expected / ENTRIES_PER_BUCKET),
        )
        return cls(num_buckets, math.ceil(num_buckets / PACKETS_PER_BATCH))

    def send(
        self,
        partition_keys: np.ndarray,
        places: Sequence[np.ndarray],
        hashes: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Encode a batch of entries as packets. Entries with equal ``partition_keys`` go to the same bucket."""
        bucket = (mix64(partition_keys) % self.count).astype(
            np.min_scalar_type(self.count)
        )
        if self.per_relay == 1:
            return encode_packets(bucket, places, hashes)
        return encode_packets(bucket // self.per_relay, (bucket, *places), hashes)

    def receive(self, packets: DataFrame) -> GroupedData:
        """Shuffle the packets produced by ``send`` and group them by bucket.

        Buckets are assigned to tasks round-robin, because hash partitioning would give some tasks several times their
        share. The task count exceeds the session's shuffle partitions if each would otherwise sort too many buckets.
        """
        if self.per_relay > 1:
            num_relays = math.ceil(self.count / self.per_relay)
            packets = packets.repartitionById(num_relays, "bucket").mapInArrow(
                _relay_packets, PACKET_SCHEMA
            )
        shuffle_partitions = int(
            packets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_tasks = max(
            min(self.count, shuffle_partitions),
            math.ceil(self.count / _BUCKETS_PER_TASK),
        )
        return packets.repartitionById(num_tasks, "bucket").groupBy("bucket")


def encode_packets(
    bucket: np.ndarray, places: Sequence[np.ndarray], hashes: np.ndarray | None = None
) -> pa.RecordBatch:
    """Build one packet per bucket. Integer columns in ``places`` are delta-encoded, byte-shuffled and compressed."""
    order = np.argsort(bucket, kind="stable")
    bounds = run_bounds(bucket[order])
    codec = pa.Codec("zstd")
    packed_locations = []
    packed_hashes = []
    for start, end in pairwise(bounds):
        indices = order[start:end]
        deltas = np.diff(
            np.array([column[indices] for column in places], np.int64), prepend=0
        )
        byte_planes = (
            deltas.view(np.uint8).reshape(len(places), -1, 8).transpose(0, 2, 1)
        )
        packed_locations.append(codec.compress(byte_planes.tobytes(), asbytes=True))
        packed_hashes.append(None if hashes is None else hashes[indices].tobytes())
    return pa.record_batch(
        {
            "bucket": bucket[order[bounds[:-1]]].astype(np.int32),
            "size": np.diff(bounds),
            "width": np.full(len(packed_locations), len(places), np.int32),
            "places": pa.array(packed_locations, pa.binary()),
            "hashes": pa.array(packed_hashes, pa.binary()),
        }
    )


def decode_locations(packets: pa.Table) -> np.ndarray:
    """Decode the ``places`` of all packets into an array of shape (columns, entries)."""
    codec, decoded = pa.Codec("zstd"), []
    for size, width, payload in zip(
        *(packets[name].to_pylist() for name in ("size", "width", "places"))
    ):
        byte_planes = np.frombuffer(
            codec.decompress(payload, width * size * 8), np.uint8
        ).reshape(width, 8, size)
        decoded.append(
            byte_planes.transpose(0, 2, 1)
            .copy()
            .view(np.int64)
            .reshape(width, size)
            .cumsum(axis=1)
        )
    return np.concatenate(decoded, axis=1)


def decode_hashes(packets: pa.Table) -> np.ndarray | None:
    """Decode the ``hashes`` of all packets, or return None if they were encoded without hashes."""
    hashes = packets["hashes"]
    return (
        None
        if hashes.null_count
        else np.frombuffer(b"".join(hashes.to_pylist()), np.uint64)
    )


def coalesce_batches(
    pieces: Iterable[Piece],
    count_entries: Callable[[Piece], int],
    concat: Callable[[list[Piece]], Batch],
) -> Iterator[Batch]:
    """Concatenate small pieces into larger batches to avoid producing undersized packets."""
    buffer, num_entries = [], 0
    for piece in pieces:
        buffer.append(piece)
        num_entries += count_entries(piece)
        if num_entries >= ENTRIES_PER_BUCKET:
            batch, buffer, num_entries = concat(buffer), [], 0
            yield batch
    if num_entries:
        yield concat(buffer)


def _relay_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repack a stream of entries by destination bucket. Routing depends only on the bucket, so retries are safe."""
    pieces = (
        batch[rows]
        for batch in batches
        for rows in slices_by_size(batch["size"].to_numpy(), ENTRIES_PER_BUCKET)
    )
    for packets in coalesce_batches(
        pieces, lambda piece: piece["size"].to_numpy().sum(), pa.Table.from_batches
    ):
        bucket, *locations = decode_locations(packets)
        yield encode_packets(bucket, locations, decode_hashes(packets))
