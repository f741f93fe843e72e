"""Substring deduplication using Rabin-Karp hashes of sliding word windows.

Every window is hashed, and the hashes are counted in a shuffle. Duplicate windows are then shuffled by document and
merged into maximal intervals. The texts themselves are shuffled only in the final join with those intervals.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from flagfall.llm.common.arrays import (
    SECOND_HASH_BASE,
    RollingHash,
    enumerate_segments,
    run_bounds,
)
from flagfall.llm.common.corpus import Corpus, text_or_empty, unwrap_doc
from flagfall.llm.common.packets import (
    PACKET_SCHEMA,
    BucketPartitioner,
    decode_locations,
)
from flagfall.llm.common.repeats import Occurrences, Repeats, find_repeats
from flagfall.llm.common.tasks import limit_arrow_batch_size, text_blocks, text_slices
from flagfall.llm.common.words import Words
from flagfall.storage import materialize_as_parquet

# Only used to size buckets. A word plus its separator takes at least two bytes, so buckets are at most 3x oversized.
_BYTES_PER_WORD = 6


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs elsewhere, even in the same text.

    All occurrences are removed, including the first, and duplicates are detected on the original input. Words are split
    on ASCII whitespace and compared without normalization. The remaining text keeps its formatting.

    Every input row is returned with its deduplicated ``text``, plus ``n_words`` (before removal), ``n_removed`` and
    ``removed``, the maximal intervals of word positions from ``start`` to ``end`` (exclusive). These overwrite input
    columns of the same name, and other columns pass through. A null text has no words and stays null, and a text
    shorter than the window is unchanged. Ids do not affect the result, so they may be null or duplicated, and duplicate
    rows are treated like any other repeated text. Long texts are not truncated.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    limit_arrow_batch_size(docs.sparkSession)
    corpus = Corpus(docs)
    with_intervals = corpus.joined(
        materialize_as_parquet(_removal_intervals(corpus.texts, window))
    )
    with_intervals = with_intervals.withColumn(
        "removed", expr("coalesce(removed, array())")
    )
    remove_intervals_udf = arrow_udf(_remove_intervals, "text string, n_words long")
    return unwrap_doc(
        with_intervals.withColumn(
            "cut", remove_intervals_udf(text_or_empty("doc.text"), "removed")
        ),
        text=expr("IF(doc.text IS NULL, NULL, cut.text)"),
        n_words=col("cut.n_words"),
        n_removed=expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
        ),
        removed=col("removed"),
    )


def _removal_intervals(texts: DataFrame, window: int) -> DataFrame:
    text_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    partitioner = BucketPartitioner.for_entries(
        texts.sparkSession, text_bytes // _BYTES_PER_WORD
    )

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
        for block in text_blocks(batches):
            words = Words(block["text"])
            doc_idx, position = enumerate_segments(
                np.maximum(words.counts - window + 1, 0)
            )
            word_hashes = words.hashes()
            first_word = words.bounds[doc_idx] + position
            yield Occurrences(
                key=block["key"].to_numpy()[doc_idx],
                position=position.astype(np.int32),
                hash=RollingHash(word_hashes).windows(window)[first_word],
                route=RollingHash(word_hashes, SECOND_HASH_BASE).windows(window)[
                    first_word
                ],
            )

    def partition_by_doc(windows: Repeats) -> pa.RecordBatch:
        return partitioner.send(windows.key, (windows.key, windows.position))

    def merge_bucket(packets: pa.Table) -> pa.Table:
        return _merge_windows(*decode_locations(packets), window)

    duplicates = find_repeats(
        texts.select("key", "text"),
        partitioner,
        hash_windows,
        partition_by_doc,
        PACKET_SCHEMA,
    )
    return partitioner.receive(duplicates).applyInArrow(
        merge_bucket, "key long, removed array<struct<start: long, end: long>>"
    )


def _merge_windows(key: np.ndarray, position: np.ndarray, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent windows into intervals."""
    order = np.lexsort((position, key))
    key, position = key[order], position[order]
    breaks = (key[1:] != key[:-1]) | (np.diff(position) > window)
    is_start = np.append(True, breaks)
    is_end = np.append(breaks, True)
    intervals = pa.StructArray.from_arrays(
        [position[is_start], position[is_end] + window], ["start", "end"]
    )
    bounds = run_bounds(key[is_start])
    return pa.table(
        {
            "key": key[is_start][bounds[:-1]],
            "removed": pa.ListArray.from_arrays(bounds, intervals),
        }
    )


def _remove_intervals(texts: pa.Array, removed: pa.Array) -> pa.Array:
    text_chunks, word_counts = [], []
    for rows in text_slices(texts):
        words = Words(texts[rows])
        deduplicated = [
            _remove_intervals_from_text(words, doc_idx, intervals)
            for doc_idx, intervals in enumerate(removed[rows].to_pylist())
        ]
        text_chunks.append(pa.array(deduplicated, pa.binary()).view(pa.string()))
        word_counts.extend(words.counts.tolist())
    return pa.StructArray.from_arrays(
        [pa.concat_arrays(text_chunks), pa.array(word_counts, pa.int64())],
        ["text", "n_words"],
    )


def _remove_intervals_from_text(
    words: Words, doc_idx: int, intervals: list[dict]
) -> bytes:
    """Remove the words in ``intervals``, and their trailing whitespace, from one text."""
    text_end = words.text_starts[doc_idx + 1] - 1
    first_word = words.bounds[doc_idx]
    segments, cursor = [], words.text_starts[doc_idx]
    for interval in intervals:
        segments.append(
            words.data[cursor : words.starts[first_word + interval["start"]]]
        )
        cursor = (
            words.starts[first_word + interval["end"]]
            if interval["end"] < words.counts[doc_idx]
            else text_end
        )
    return b"".join([*segments, words.data[cursor:text_end]])
