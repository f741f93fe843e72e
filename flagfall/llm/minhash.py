"""Shingle sets, b-bit MinHash signatures (Li and Koenig, 2010) and multi-index hash keys (Norouzi et al., 2012)."""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from flagfall.llm.common.arrays import (
    HASH_BASE,
    RollingHash,
    enumerate_segments,
    mix64,
    offsets,
    run_bounds,
)
from flagfall.llm.common.tasks import text_slices
from flagfall.llm.common.words import Words

SYMBOL_BITS = 8

_MAX_SYMBOLS = 256
_MAX_CHUNK_SYMBOLS = 64 // SYMBOL_BITS


@dataclass(frozen=True)
class SignatureLayout:
    """A signature layout of ``chunks`` chunks with ``chunk_symbols`` symbols, each the low eight bits of a MinHash.

    By the pigeonhole principle, two signatures that differ in fewer than ``2 * chunks`` symbols have a chunk with at
    most one mismatch. Each chunk is therefore indexed once per possible mismatch position, with that symbol masked
    out. Any two signatures within a Hamming distance of ``max_distance`` then share a key.
    """

    chunks: int
    chunk_symbols: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> Self:
        """Return the layout with the longest (most selective) chunks and a false negative rate within ``miss_rate``."""
        for chunk_symbols in range(_MAX_CHUNK_SYMBOLS, 2, -1):
            for chunks in range(1, _MAX_SYMBOLS // chunk_symbols + 1):
                if (layout := cls(chunks, chunk_symbols)).miss_rate(
                    similarity
                ) <= miss_rate:
                    return layout
        raise ValueError(
            f"A similarity of {similarity} is too low for a Hamming index at a miss rate of {miss_rate}"
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return 2 * self.chunks - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that the signature distance exceeds ``max_distance`` at this Jaccard similarity."""
        p_mismatch = (1 - similarity) * (1 - 2**-SYMBOL_BITS)
        return sum(
            math.comb(self.symbols, distance)
            * p_mismatch**distance
            * (1 - p_mismatch) ** (self.symbols - distance)
            for distance in range(self.max_distance + 1, self.symbols + 1)
        )

    def sign(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row per shingle set. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(sizes)
        values = np.concatenate(sets).astype(np.uint32)
        starts = offsets(sizes)[non_empty]
        multipliers = mix64(np.arange(1, self.symbols + 1)).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.symbols, len(non_empty)), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(sets), self.symbols), np.uint8)
        signatures[non_empty] = min_hashes.T.astype(np.uint8)
        return signatures

    def index_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of index keys per signature, with one key for each chunk and masked symbol position."""
        padded = np.zeros((len(signatures), self.chunks, _MAX_CHUNK_SYMBOLS), np.uint8)
        padded[:, :, : self.chunk_symbols] = signatures.reshape(
            -1, self.chunks, self.chunk_symbols
        )
        masks = ~(
            np.uint64(0xFF)
            << np.arange(self.chunk_symbols, dtype=np.uint64) * SYMBOL_BITS
        )
        masked_chunks = (padded.view("<u8") & masks).reshape(-1, self.symbols)
        return (
            mix64(masked_chunks) + np.arange(self.symbols, dtype=np.uint64) * HASH_BASE
        )

    def matrix(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
            -1, self.symbols
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
    """
    sets = []
    for batch in text_slices(texts):
        words = Words(texts[batch], lower_ascii=True)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        doc, position = enumerate_segments(counts)
        starts = words.bounds[doc] + position
        hashes = mix64(
            RollingHash(words.hashes()).between(
                starts, np.minimum(starts + width, words.bounds[doc + 1])
            )
        )
        sorted_hashes = (
            np.sort(hashes[start:end])
            for start, end in pairwise(offsets(counts).tolist())
        )
        sets += [shingles[run_bounds(shingles)[:-1]] for shingles in sorted_hashes]
    return sets


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.sha256(shingles).digest()[:16]
