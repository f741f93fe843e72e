"""A per-word token cache for tokenizers whose tokens never extend past the end of a word."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flagfall.llm.common.arrays import offsets
from flagfall.llm.common.tasks import text_slices
from flagfall.llm.common.words import span_hashes

TOKEN_IDS = pa.list_(pa.int32())

# Texts are split before whitespace that follows a word, and before these punctuation marks when they follow a letter.
WORD_END_MARKS = '!"#$%&()*,.:;?'

_NEW_WORD_BYTES = 1 << 13


class WordCache:
    """Caches token ids for up to ``capacity`` bytes of words. When full, it evicts the newer (and so rarer) half.

    The cache is direct-mapped: a word's hash selects one slot, which points to the entry to compare against. A slot
    collision only causes one of the words to be tokenized again.
    """

    def __init__(self, capacity: int = 16 << 20):
        self._capacity = capacity
        self._slots = np.zeros(1 << (capacity // 8).bit_length(), np.int32)
        self._words = _ListBuffer(np.uint8)
        self._ids = _ListBuffer(np.int32)

    def encode(
        self, texts: pa.Array, encode_words: Callable[[list[str]], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each non-null text, calling ``encode_words`` only for cache misses."""
        while self._words.total_size > self._capacity:
            self._words.count = self._ids.count = self._words.count // 2
            self._slots[self._slots >= self._words.count] = 0
        words, hashes, bounds = _split_at_word_ends(texts)
        slots = (hashes & (len(self._slots) - 1)).view(np.int64)
        entries = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.as_strings().take(entries), words)
        )
        uncached = pc.dictionary_encode(words.take(misses))
        entries[misses] = self._words.count + uncached.indices.to_numpy()
        for rows in text_slices(uncached.dictionary, _NEW_WORD_BYTES):
            batch = uncached.dictionary[rows].to_pylist()
            token_ids = encode_words(batch)
            self._ids.append(token_ids.flatten(), token_ids.value_lengths())
            self._words.append(
                np.frombuffer("".join(batch).encode(), np.uint8),
                pc.binary_length(uncached.dictionary[rows]),
            )
        self._slots[slots[misses]] = entries[misses]
        ids_per_word = self._ids.as_lists().take(entries)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(bounds), ids_per_word.values
        )


class _ListBuffer:
    """A growable, contiguous buffer of lists with zero-copy Arrow views. The first list is always empty."""

    def __init__(self, dtype: type):
        self._values = np.zeros(0, dtype)
        self._offsets = np.zeros(2, np.int32)
        self.count = 1

    @property
    def total_size(self) -> int:
        return int(self._offsets[self.count])

    def append(self, values: pa.Array | np.ndarray, sizes: pa.Array) -> None:
        self._values = _write_with_resize(
            self._values, self.total_size, np.asarray(values)
        )
        self._offsets = _write_with_resize(
            self._offsets, self.count + 1, self.total_size + np.cumsum(sizes)
        )
        self.count += len(sizes)

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self._offsets[: self.count + 1], self._values)

    def as_strings(self) -> pa.StringArray:
        return pa.StringArray.from_buffers(
            self.count, pa.py_buffer(self._offsets), pa.py_buffer(self._values)
        )


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at offset ``start`` and return the array, reallocating it if they do not fit."""
    if (end := start + len(values)) > len(array):
        prefix = array[:start]
        array = np.empty(2 * end, array.dtype)
        array[:start] = prefix
    array[start:end] = values
    return array


def _split_at_word_ends(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at unambiguous word ends. Return the words, their hashes and the index of each text's first word."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    padding = bytes(8)
    joined = b"".join([padding, *encoded, padding])
    data = np.frombuffer(joined, np.uint8)
    text_starts = offsets([len(text) for text in encoded]) + len(padding)

    positions = np.flatnonzero(
        np.frombuffer(
            joined.translate(_byte_lookup_table(string.whitespace + WORD_END_MARKS)),
            bool,
        )
    )
    prev1 = data[positions - 1]
    prev2 = data[positions - 2]
    prev3 = data[positions - 3]
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1, E2 or E3.
    may_follow_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_word_end = np.where(
        data[positions] <= 0x20,
        ~may_follow_space,
        _byte_lookup_table(string.ascii_letters)[prev1],
    )

    is_split = np.zeros(len(data) + 1, bool)
    is_split[positions[is_word_end]] = is_split[text_starts] = True
    splits = np.flatnonzero(is_split)
    words = pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits.astype(np.int32)), pa.py_buffer(data)
    )
    return (
        words,
        span_hashes(data, splits[:-1], np.diff(splits)),
        np.searchsorted(splits, text_starts),
    )


def _byte_lookup_table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))
