"""Tests for byte-pair encoding and token record files, using the ``tokenizers`` library as the reference."""

import hashlib
import json
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from flagfall.frames import literal_table
from flagfall.llm import jobs
from flagfall.llm.bpe import BytePairCodec, MergeTable, decode_ids, encode_texts
from flagfall.llm.common.tokenizer_files import tokenizer_path
from flagfall.llm.common.word_cache import TOKEN_IDS, WordCache
from flagfall.llm.token_records import (
    CorruptRecord,
    decode_record,
    encode_record,
    read_index,
    read_token_records,
    write_token_records,
)
from tests.compare import rows
from tests.llm.samples import (
    colliding_columns_preserved,
    documents,
    make_text,
    with_colliding_columns,
)

BYTE_FILE = tokenizer_path(jobs.BYTE_TOKENIZER)
WORD_FILE = tokenizer_path(jobs.WORD_TOKENIZER)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000.,!'\0",
    "  ",
    "the",
    "It's",
    "'LL",
    "e\u0301",
    "ΟΔΟΣ",
    "İ",
    "12",
    "日本",
    "😀",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
EDGE_CASE_ROWS = [
    (None, "no id"),
    (-5, "".join(EDGE_CASE_FRAGMENTS)),
    *[(1, "twice")] * 2,
    (2, None),
    (3, ""),
    (4, make_text(100_000, 1)),
    (5, "abracadabra" * 10_000),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def write_modified_copy(source_path: str, target_dir: Path, **overrides) -> str:
    path = target_dir / "tokenizer.json"
    path.write_text(
        json.dumps(
            json.loads(Path(source_path).read_text(encoding="utf-8")) | overrides
        )
    )
    return str(path)


@pytest.fixture(scope="module", params=[BYTE_FILE, WORD_FILE], ids=["bytes", "words"])
def both(request) -> tuple[BytePairCodec, Tokenizer]:
    return BytePairCodec(request.param), Tokenizer.from_file(request.param)


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> list[tuple]:
    return rows(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=20
        ).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference(both, input_texts):
    codec, tokenizer = both
    ids = codec.encode(pa.array(input_texts, pa.string()))
    assert ids.to_pylist() == [
        reference_token_ids(tokenizer, text) for text in input_texts
    ]
    assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


@given(st.lists(st.integers(0, 1), max_size=40))
def test_heap_and_scan_merges_are_equivalent(symbols):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "aa", "ab", "aab", "aaaa", "bab"])
    }
    merges = MergeTable(vocabulary, ["aa aa", "a a", "a b", "aa b", "b ab"])
    assert merges.by_heap(symbols) == merges.by_scanning(symbols.copy())


def test_word_cache_eviction_does_not_change_results():
    def encode_as_bytes(words: list[str]) -> pa.ListArray:
        return pa.array([list(word.encode()) for word in words], TOKEN_IDS)

    cache = WordCache(capacity=300)
    for text in (make_text(30, seed % 3) for seed in range(9)):
        assert cache.encode(pa.array([text]), encode_as_bytes) == encode_as_bytes(
            [text]
        )


def test_rejects_unsupported_tokenizer_options(tmp_path):
    with pytest.raises(ValueError, match="another decoder"):
        BytePairCodec(
            write_modified_copy(
                WORD_FILE, tmp_path, decoder={"type": "BPEDecoder", "suffix": "</w>"}
            )
        )


def test_round_trip_job_matches_reference(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(WORD_FILE)
    encoded = [(doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in texts]
    assert rows(jobs.bpe_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    ]


def test_edge_case_rows_round_trip_through_codec(spark):
    tokenizer = Tokenizer.from_file(BYTE_FILE)
    encoded_df = encode_texts(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS), "ids").coalesce(1),
        BYTE_FILE,
        with_decoded=True,
    )
    assert rows(encoded_df) == [
        (doc_id, reference_token_ids(tokenizer, text), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert encode_texts(documents(spark, []), BYTE_FILE).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = literal_table(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    result = decode_ids(
        with_colliding_columns(ids_df, "decoded").coalesce(1), BYTE_FILE
    ).collect()
    assert [row.decoded for row in result] == [
        "",
        "",
        "ab",
    ] and colliding_columns_preserved(result)


def test_record_files_match_reference_and_are_readable_without_index(
    spark, data_dir, texts, out_dir
):
    tokenizer = Tokenizer.from_file(BYTE_FILE)
    sequences = [[*reference_token_ids(tokenizer, text), 2] for _, text in texts]
    starts = accumulate(map(len, sequences), initial=0)
    assert rows(jobs.token_record_files(spark, data_dir, out_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, _), start, ids in zip(texts, starts, sequences)
    ]
    data = b"".join(
        path.read_bytes()
        for path in sorted(Path(out_dir).glob("token_records/records/*"))
    )
    decoded_sequences, offset = [], 0
    while offset < len(data):
        end = offset + 16 + struct.unpack_from("<Q", data, offset)[0]
        decoded_sequences.append(decode_record(data[offset:end])[1].tolist())
        offset = end
    assert decoded_sequences == sequences


def test_edge_case_rows_round_trip_across_files_ordered_and_shuffled(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "with space")
    tokenizer = Tokenizer.from_file(BYTE_FILE)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    write_token_records(
        with_colliding_columns(documents(session, EDGE_CASE_ROWS), "file", "start"),
        path,
        BYTE_FILE,
        end_id=70_000,
    )
    # Simulate a partial file left by a task that failed mid-write.
    Path(path, "records", "part-00000000-lost.rec").write_bytes(b"half a frame")

    ordered = read_token_records(session, path).collect()
    expected = [
        (doc_id, [*reference_token_ids(tokenizer, text), 70_000])
        for doc_id, text in [*EDGE_CASE_ROWS[1:], EDGE_CASE_ROWS[0]]
    ]
    assert [(row.doc_id, row.ids) for row in ordered] == expected
    assert [row.start for row in ordered] == list(
        accumulate((len(ids) for _, ids in expected[:-1]), initial=0)
    )
    assert read_index(session, path).select("file").distinct().count() == 3
    shuffled = read_token_records(session, path, shuffle_seed=1).collect()
    assert (
        shuffled != ordered and sorted(shuffled, key=lambda row: row.start) == ordered
    )
    with pytest.raises(FileExistsError):
        write_token_records(documents(session, []), path, BYTE_FILE, 2)


def test_encodes_whole_texts_when_tokenizer_does_not_split_words(
    spark, tmp_path, out_dir
):
    pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": True,
        "trim_offsets": True,
        "use_regex": False,
    }
    tokenizer_file = write_modified_copy(
        BYTE_FILE, tmp_path, pre_tokenizer=pre_tokenizer
    )
    expected = reference_token_ids(
        Tokenizer.from_file(tokenizer_file), "One, two.\nThree"
    )
    assert BytePairCodec(tokenizer_file).encode(
        pa.array(["One, two.\nThree"])
    ).to_pylist() == [expected]
    write_token_records(
        documents(spark, [(1, "One, two.\nThree")]), out_dir, tokenizer_file, 2
    )
    assert rows(read_token_records(spark, out_dir)) == [(1, 0, [*expected, 2])]

    # Simulate corruption by truncating the file by one byte.
    (record_file,) = Path(out_dir).glob("records/*")
    record_file.write_bytes(record_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_token_records(spark, out_dir).collect()


def test_detects_corruption_in_any_frame_byte():
    frame = encode_record(7, np.array([1, 2, 3], "<u2"))
    for offset in range(len(frame)):
        with pytest.raises(CorruptRecord):
            decode_record(
                frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :]
            )


def test_empty_input_writes_empty_dataset(spark, out_dir):
    write_token_records(documents(spark, []), out_dir, BYTE_FILE, 2)
    assert read_token_records(spark, out_dir).collect() == []
