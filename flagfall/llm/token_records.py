"""Store token ids as length-delimited binary records, with an offset index for random access.

A dataset is a directory with three entries:

- ``records``: files of frames. A frame is the payload length (8 bytes), a checksum of that length (4), the payload,
  and a checksum of the payload (4). A payload is the document id (8), a has-id flag (1), the bytes per token id (1)
  and the token ids. Numbers are little-endian, and checksums are masked CRC-32.
- ``index``: a Parquet table with the file, offset and size of each frame.
- ``files``: a Parquet table with each file's starting token offset. It is written last and marks the dataset complete.

Each task attempt writes to a uniquely named file, and only attempts that Spark commits are added to the index. A lost
executor can therefore leave an orphaned file, but never an incorrect or duplicate record.
"""

import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, xxhash64
from tokenizers import Tokenizer

from flagfall import storage
from flagfall.llm.common.arrays import offsets
from flagfall.llm.common.corpus import text_or_empty
from flagfall.llm.common.tasks import share, slices_by_size, text_blocks
from flagfall.llm.common.tokenizer_files import supports_per_word_encoding
from flagfall.llm.common.word_cache import TOKEN_IDS, WordCache

_INDEX_SCHEMA = "doc_id long, file string, offset long, size long, n_tokens long, start_in_file long"
_FILES_SCHEMA = "file string, n_records long, n_tokens long, file_start long"
_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_PAYLOAD_HEADER_FORMAT = "<q?B"
_MASK_OFFSET = 0xA282EAD8
_READ_BYTES = 4 << 20


class CorruptRecord(ValueError):
    """Raised when a frame fails length or checksum validation."""


def write_token_records(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write a new dataset to ``path`` in ascending ``doc_id`` order.

    No special tokens are added, and nothing is truncated or padded. A null or empty text produces a record with only
    the end id. Every row becomes a record: null ids sort last, and rows with duplicate ids are ordered by text hash.
    Other columns are ignored, and empty input produces an empty dataset. One file is written per shuffle partition.
    """
    spark = docs.sparkSession
    if storage.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    broadcast_encoder = share(spark, _SequenceEncoder(tokenizer_file, end_id))
    root = storage.uri(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = text_blocks(batches)
        if (first_block := next(blocks, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.rec"
        file_system, records_dir = FileSystem.from_uri(f"{root}/records")
        file_system.create_dir(records_dir)
        token_offset = 0
        with file_system.open_output_stream(f"{records_dir}/{name}") as file:
            for block in chain([first_block], blocks):
                frames, token_counts = broadcast_encoder.value.frames(
                    block["doc_id"], block["text"]
                )
                sizes = [len(frame) for frame in frames]
                entries = {"doc_id": block["doc_id"], "file": [name] * len(frames)}
                entries |= {"offset": file.tell() + offsets(sizes)[:-1], "size": sizes}
                entries |= {
                    "n_tokens": token_counts,
                    "start_in_file": token_offset + offsets(token_counts)[:-1],
                }
                file.write(b"".join(frames))
                token_offset += int(token_counts.sum())
                yield pa.record_batch(entries)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{path}/index"
    )

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    files = index.groupBy("file").agg(
        expr("count(*) AS n_records"), expr("sum(n_tokens) AS n_tokens")
    )
    files.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS file_start"
    ).write.parquet(f"{path}/files")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``doc_id``, ``file``, ``offset``, ``size``, ``n_tokens`` and global token offset ``start``."""
    files = (
        spark.read.schema(_FILES_SCHEMA)
        .parquet(f"{path}/files")
        .select("file", "file_start")
    )
    index = (
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index").join(files, "file")
    )
    return index.selectExpr(
        "doc_id",
        "file",
        "offset",
        "size",
        "n_tokens",
        "file_start + start_in_file AS start",
    )


def read_token_records(
    spark: SparkSession,
    path: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read all records as ``doc_id``, ``start`` and ``ids``. A corrupt frame fails the job with ``CorruptRecord``.

    Records are returned in write order, or in a reproducible random order if ``shuffle_seed`` is set. Only the index
    is shuffled. With ``packed``, the ids are returned as little-endian uint32 bytes instead of an array.
    """
    root = storage.uri(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, records_dir = FileSystem.from_uri(f"{root}/records")
        for batch in batches:
            for rows in slices_by_size(batch["size"].to_numpy(), _READ_BYTES):
                doc_ids, sequences = zip(
                    *map(
                        decode_record,
                        _read_frames(file_system, records_dir, batch[rows]),
                    )
                )
                if packed:
                    ids = pa.array(
                        [sequence.astype("<u4").tobytes() for sequence in sequences],
                        pa.binary(),
                    )
                else:
                    ids = pa.array(
                        [sequence.astype(np.int32) for sequence in sequences], TOKEN_IDS
                    )
                columns = {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": batch["start"][rows],
                    "ids": ids,
                }
                yield pa.record_batch(columns)

    # The index is much smaller than the records, so partitioning by its size would give too little parallelism.
    num_partitions = max(
        spark.read.schema(_FILES_SCHEMA).parquet(f"{path}/files").count(), 1
    )
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64(lit(shuffle_seed), "start")
    )
    entries = (
        read_index(spark, path)
        .repartitionByRange(num_partitions, sort_key)
        .sortWithinPartitions(sort_key)
    )
    return entries.mapInArrow(
        read_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def encode_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Encode one document's unsigned little-endian token ids as a frame."""
    payload = (
        struct.pack(
            _PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, ids.itemsize
        )
        + ids.tobytes()
    )
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def decode_record(frame: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a complete frame and return its document id and token ids."""
    header_size = _LENGTH_BYTES + _CHECKSUM_BYTES
    payload = frame[header_size:-_CHECKSUM_BYTES]
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    if frame[:header_size] != length + _masked_checksum(length):
        raise CorruptRecord("A record's length is damaged, or the record is cut short")
    if frame[-_CHECKSUM_BYTES:] != _masked_checksum(payload):
        raise CorruptRecord("A record's content is damaged")
    doc_id, has_id, width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )


def _masked_checksum(data: bytes) -> bytes:
    """Compute a CRC-32, rotated and offset to stay reliable on data with embedded CRCs, such as a file of frames."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def _read_frames(
    file_system: FileSystem, records_dir: str, entries: pa.RecordBatch
) -> list[bytes]:
    """Read the frames for the given index entries, opening each file once and coalescing adjacent reads."""
    locations = list(
        zip(*(entries[name].to_pylist() for name in ("file", "offset", "size")))
    )
    frames = {}
    for name, group in groupby(sorted(locations), lambda entry: entry[0]):
        starts, ends = np.array(
            [(offset, offset + size) for _, offset, size in group]
        ).T
        gaps = np.flatnonzero(starts[1:] != ends[:-1]) + 1
        with file_system.open_input_file(f"{records_dir}/{name}") as file:
            for first, last in pairwise([0, *gaps, len(starts)]):
                base = int(starts[first])
                data = file.read_at(int(ends[last - 1]) - base, base)
                for start, end in zip(
                    starts[first:last].tolist(), ends[first:last].tolist()
                ):
                    frames[name, start] = data[start - base : end - base]
    return [frames[name, offset] for name, offset, _ in locations]


class _SequenceEncoder:
    """Encodes texts as frames with the ``tokenizers`` library, using two bytes per id if the vocabulary fits."""

    def __init__(self, tokenizer_file: str, end_id: int):
        if not 0 <= end_id < 1 << 31:
            raise ValueError("end_id must be a non-negative 32-bit integer")
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        spec = json.loads(tokenizer_json)
        self._word_by_word = supports_per_word_encoding(spec)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._end = np.array([end_id], "<u2" if max_id < 1 << 16 else "<u4")
        self._separator = next(
            (token for token in spec["added_tokens"] if not token["lstrip"]), None
        )

    def frames(
        self, doc_ids: pa.Array, texts: pa.Array
    ) -> tuple[list[bytes], np.ndarray]:
        """Return the encoded frame and token count for each text."""
        if self._word_by_word:
            encoded = self._cache.encode(texts, self._encode_words)
        else:
            encoded = self._encode_each(texts.to_pylist())
        ids = encoded.flatten().to_numpy().astype(self._end.dtype)
        counts = encoded.value_lengths().to_numpy()
        sequences = (
            np.concatenate((ids[start:end], self._end))
            for start, end in pairwise(offsets(counts))
        )
        return (
            list(map(encode_record, doc_ids.to_pylist(), sequences)),
            counts.astype(np.int64) + 1,
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words as one string delimited by a special token, which is much faster than encoding each separately.

        Falls back to separate encoding if there is no such token or a word contains it.
        """
        if self._separator:
            ids = self._encode_each(
                [self._separator["content"].join(words)]
            ).values.to_numpy()
            separator_idx = np.flatnonzero(ids == self._separator["id"])
            if len(separator_idx) == len(words) - 1:
                sizes = np.diff(separator_idx, prepend=-1, append=len(ids)) - 1
                return pa.ListArray.from_arrays(
                    offsets(sizes), np.delete(ids, separator_idx)
                )
        return self._encode_each(words)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()
