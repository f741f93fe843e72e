"""Vectorized word splitting and hashing for a block of texts, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa

from flagfall.llm.common.arrays import HASH_BASE, enumerate_segments, mix64, offsets

_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class Words:
    """The words of non-null texts, split on ASCII whitespace (space, and tab through carriage return).

    ``data`` holds the UTF-8 bytes of all texts, and text ``i`` begins at ``text_starts[i]``. Word ``j`` is
    ``data[starts[j]:ends[j]]``. The words of text ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        joined = b" ".join([b"", *encoded, b" " * 8])
        self.data = np.frombuffer(joined.lower() if lower_ascii else joined, np.uint8)
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = offsets([len(text) + 1 for text in encoded]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends - self.starts)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each full byte span. Reads are 8 bytes wide, so 7 more must follow the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[positions] & _LOW_BYTES[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * HASH_BASE
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    segment_idx, chunk_idx = enumerate_segments((lengths[long_spans] - 1) // 8)
    span_idx = long_spans[segment_idx]
    byte_offset = 8 * (chunk_idx + 1)
    np.add.at(
        hashes,
        span_idx,
        hash_chunks(starts[span_idx] + byte_offset, lengths[span_idx] - byte_offset),
    )
    return hashes
