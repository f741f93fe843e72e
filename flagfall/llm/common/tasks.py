"""Bound Python worker memory with size-checked broadcasts and batches limited by bytes rather than rows."""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

BROADCAST_BYTE_LIMIT = 256 << 20
BLOCK_BYTES = 1 << 19

_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


class _PickledPayload:
    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    By default a batch of texts can reach 64 MB, and several copies of it are held outside the executor's heap.
    """
    if spark.conf.get(_BATCH_OPTION, None) is None:
        spark.conf.set(_BATCH_OPTION, _BATCH_BYTES)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model with its code. Each Python worker loads it once and reuses it and its caches across tasks."""
    limit_arrow_batch_size(spark)
    payload = cloudpickle.dumps(model)
    if len(payload) > BROADCAST_BYTE_LIMIT:
        raise ValueError(
            f"A {type(model).__name__} of {len(payload):,} bytes is too large to broadcast"
        )
    return spark.sparkContext.broadcast(_PickledPayload(payload))


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    cumulative, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices of about ``max_bytes`` each, without splitting any text. Texts must be non-null."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks whose ``text`` column holds about ``max_bytes``."""
    for batch in batches:
        for rows in text_slices(batch["text"], max_bytes):
            yield batch[rows]
