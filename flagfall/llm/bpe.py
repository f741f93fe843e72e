"""Byte-pair encoding (BPE) and decoding using the vocabulary and merges from a tokenizer file.

Each word is stored as a contiguous array of token ids, with a parallel array of merge ranks for adjacent pairs. Each
step scans for the lowest rank, merges that pair and updates the two neighboring ranks. Only normalization and
pre-tokenization are delegated to the ``tokenizers`` library, because they depend on its Unicode tables.
"""

import heapq
import json
import re
import sys
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from tokenizers import Tokenizer

from flagfall.llm.common.arrays import offsets
from flagfall.llm.common.corpus import text_or_empty
from flagfall.llm.common.tasks import BLOCK_BYTES, share, slices_by_size, text_blocks
from flagfall.llm.common.tokenizer_files import supports_per_word_encoding
from flagfall.llm.common.word_cache import TOKEN_IDS, WordCache

# Scanning takes quadratic time, so longer words use a min-heap instead. Both produce the same merges.
SHORT_WORD_LIMIT = 128

_NO_MERGE = sys.maxsize


def encode_texts(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each input row, without a shuffle.

    The ids match the ``tokenizers`` library with no added special tokens, truncation or padding; a special token that
    appears literally in a text maps to its own id. Ties in merge rank are resolved leftmost first.
    ``with_decoded`` adds the ``decoded`` column (see ``decode_ids``) in the same pass.

    Null and empty texts produce no tokens. Texts and words may have any length. Document ids are passed through, so
    they may be null or duplicated. Other columns are ignored.
    """
    broadcast_codec = share(docs.sparkSession, BytePairCodec(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            ids = broadcast_codec.value.encode(block["text"])
            decoded = (
                {"decoded": broadcast_codec.value.decode(ids)} if with_decoded else {}
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, matching the ``tokenizers`` library with special tokens included.

    If the file defines no decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a null or empty
    array decodes to an empty string. An existing ``decoded`` column is replaced; all other columns pass through.
    """
    broadcast_codec = share(encoded.sparkSession, BytePairCodec(tokenizer_file))

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return encoded.withColumn("decoded", decode(coalesce("ids", array())))


class MergeTable:
    """BPE merge rules, mapping each mergeable token id pair to its rank and each rank to the merged token id."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str] | str]):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._results = [vocabulary[left + right] for left, right in pairs]

    def by_scanning(self, ids: list[int]) -> list[int]:
        get_rank = self._ranks.get
        merged_ids = self._results
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            merged_id = ids[pos] = merged_ids[min_rank]
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged_id), _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, ids[pos + 1]), _NO_MERGE)
        return ids

    def by_heap(self, symbols: list[int]) -> list[int]:
        ids = [None, *symbols, None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (self._ranks[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in self._ranks
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if self._ranks.get((ids[pos], ids[right])) != rank:
                continue
            ids[pos], ids[right] = self._results[rank], None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if (pair := (ids[left], ids[next_pos[left]])) in self._ranks:
                    heapq.heappush(heap, (self._ranks[pair], left))
        return [token_id for token_id in ids if token_id is not None]


class BytePairCodec:
    """BPE encoder and decoder for a tokenizer file. Rejects unsupported options that would change the output.

    Lookup tables are built lazily, so only the file contents are broadcast and the tables exist only on executors.
    """

    def __init__(self, tokenizer_file: str):
        self._source = Path(tokenizer_file).read_text(encoding="utf-8")
        if unsupported := _unsupported_options(json.loads(self._source)):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-pair model: {', '.join(unsupported)}"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._tables.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        return self._tables.decode(ids)

    @cached_property
    def _tables(self) -> "_Tables":
        return _Tables(json.loads(self._source))


class _Tables:
    def __init__(self, spec: dict):
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._vocabulary = spec["model"]["vocab"]
        self._word_end = spec["model"].get("end_of_word_suffix") or ""
        self._merges = MergeTable(self._vocabulary, spec["model"]["merges"])
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._decodes_bytes = spec["decoder"] is not None
        self._word_by_word = supports_per_word_encoding(spec)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._word_by_word:
            return self._cache.encode(texts, self._encode_all)
        return self._encode_all(texts.to_pylist())

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        row_slices = slices_by_size(
            ids.value_lengths().to_numpy() + 1, BLOCK_BYTES // 4
        )
        return pa.concat_arrays(
            [self._decode_block(ids[row_slice]) for row_slice in row_slices]
        )

    def _decode_block(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten()
        bounds = offsets(ids.value_lengths().to_numpy())
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        if tokens.null_count:
            tokens, bounds = (
                tokens.drop_null(),
                offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[bounds],
            )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(bounds, tokens),
            b"" if self._decodes_bytes else b" ",
        )
        if self._decodes_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())

    def _encode_all(self, texts: list[str]) -> pa.ListArray:
        return pa.array([self._encode_text(text) for text in texts], TOKEN_IDS)

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for segment in self._specials.split(text):
            if segment in self._special_ids:
                ids.append(self._special_ids[segment])
                continue
            normalized = (
                segment
                if self._normalizer is None
                else self._normalizer.normalize_str(segment)
            )
            for word, _ in self._splitter.pre_tokenize_str(normalized):
                ids += self._encode_word(word)
        return ids

    def _encode_word(self, word: str) -> list[int]:
        symbols = [*word[:-1], word[-1] + self._word_end]
        ids = [
            token_id
            for token_id in map(self._vocabulary.get, symbols)
            if token_id is not None
        ]
        return (
            self._merges.by_scanning(ids)
            if len(ids) <= SHORT_WORD_LIMIT
            else self._merges.by_heap(ids)
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        """The decoded bytes of each token, indexed by token id."""
        id_to_token = {
            token_id: token
            for token, token_id in (self._vocabulary | self._special_ids).items()
        }
        char_to_byte = _byte_alphabet() if self._decodes_bytes else {}
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
            for token_id, token in id_to_token.items()
        }
        return pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible Latin-1 bytes map to themselves; the rest start at U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _unsupported_options(spec: dict) -> list[str]:
    model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "another kind of model": spec["model"].get("type") != "BPE",
        "no word splitter": spec["pre_tokenizer"] is None,
        "another decoder": spec["decoder"] is not None
        and spec["decoder"]["type"] != "ByteLevel",
        **{option: spec["model"].get(option) for option in model_options},
        **{
            option: any(token[option] for token in spec["added_tokens"])
            for option in token_options
        },
    }
    return [name for name, present in checks.items() if present]
