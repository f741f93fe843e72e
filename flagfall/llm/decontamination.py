"""Detect benchmark contamination in training texts using word-level approximate matching.

An item allowed k word edits is split into k + 1 segments. Each edit affects at most one segment, so by the pigeonhole
principle every match contains an unchanged segment. Exact segment matches are found by hash, and the surrounding text
is verified with Myers' bit-parallel edit distance algorithm (1999).

A small benchmark is indexed and broadcast, so the corpus is scanned without a shuffle. A large benchmark is segmented
on the executors, and its segment hashes are joined with the hashes of sliding word windows over the documents.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from flagfall.llm.common.arrays import RollingHash, mix64
from flagfall.llm.common.corpus import (
    Corpus,
    broadcast_if_small,
    text_or_empty,
    unwrap_doc,
)
from flagfall.llm.common.groups import SaltedGroups
from flagfall.llm.common.tasks import (
    limit_arrow_batch_size,
    share,
    text_blocks,
    text_slices,
)
from flagfall.llm.common.words import Words
from flagfall.storage import materialize_as_parquet, scratch_tables

ITEM_BYTES_PER_PASS = 16 << 20

_FILTER_BITS = 22
_MAX_BLOOM_FILTER_CELLS = 1 << 22
_SPANS_PER_BATCH = 1024
_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "item_words": pa.int32()})
)
_SEGMENT_TYPE = pa.struct(
    {"hash": pa.int64(), "start": pa.int64(), "width": pa.int64()}
)
_PATTERNS_SCHEMA = pa.schema(
    {
        "item": pa.int64(),
        "item_id": pa.int64(),
        "pattern": pa.binary(),
        "pieces": pa.list_(_SEGMENT_TYPE),
    }
)
_SPANS_SCHEMA = pa.schema(
    {"key": pa.int64(), "item": pa.int64(), "stretch": pa.binary()}
)


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 20,
    min_words: int = 5,
    item_bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``items`` (``item_id``, ``text``) found in each document, closest first.

    An item matches if a span of the text differs from it by inserting, deleting or substituting at most
    ``error_percent`` of its words. Each leak has the ``item_id``, the minimum edit ``distance`` and ``item_words``;
    ties are ordered by id. Case, punctuation and spacing are ignored, and each Chinese or Japanese character is a word.

    Items that are null or shorter than ``min_words`` words are not evidence of contamination and never match. Items are
    deduplicated, and ``item_id`` may be null. Matching depends only on a document's full text, regardless of length, so
    its id may be null or duplicated. A null or empty text has no leaks. An existing ``leaks`` column is replaced, and
    all other columns pass through.

    Benchmarks of up to ``item_bytes_per_pass`` are held in memory and matched in one pass over the texts. Larger ones
    are never collected to the driver: a join finds the same leaks in two passes, regardless of the number of items.
    """
    annotated = _annotate_leaks(
        docs, items, error_percent, min_words, item_bytes_per_pass
    )
    sorted_leaks_expr = (
        "sort_array(transform(leaks, leak -> struct(leak.distance, leak AS leak))).leak"
    )
    return unwrap_doc(annotated, leaks=expr(sorted_leaks_expr))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_percent: int = 20, min_words: int = 5
) -> DataFrame:
    """Drop documents in which ``with_leaks`` finds a benchmark item, leaving the other rows unchanged."""
    return (
        _annotate_leaks(docs, items, error_percent, min_words, ITEM_BYTES_PER_PASS)
        .where("size(leaks) = 0")
        .select("doc.*")
    )


def min_substring_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> int:
    """Return the minimum edit distance between a non-empty ``pattern`` and any substring of ``text``.

    Each column of the dynamic programming table is stored as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_bit) - bool(horiz_neg & last_row_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


class SegmentIndex:
    """An in-memory index of benchmark items as sequences of word hashes, with their segments sorted by hash."""

    def __init__(self, items: pa.Table, error_percent: int, min_words: int):
        words = _normalize_words(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._bounds = words.bounds
        self._lengths = words.counts.tolist()
        self._budgets = [length * error_percent // 100 for length in self._lengths]
        item, start, end, hashes = _compute_segments(
            self._words, self._bounds, error_percent, min_words
        )
        order = np.argsort(hashes)
        self._piece_hashes = hashes[order]
        self._piece_places = np.column_stack((item, start))[order]
        self._piece_widths = np.unique(end - start).tolist()
        self._may_be_piece = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_piece[hashes >> (64 - _FILTER_BITS)] = True

    def leaks(self, texts: pa.Array) -> list[list[tuple[int | None, int, int]]]:
        """Return the id, edit distance and word count of the items found in each non-null text."""
        words = _normalize_words(texts)
        hashes = words.hashes()
        leaks_by_doc = [[] for _ in range(len(texts))]
        for (doc, item), candidate_starts in self._piece_hits(
            hashes, words.bounds
        ).items():
            pattern = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
            doc_hashes, max_edits = (
                hashes[words.bounds[doc] : words.bounds[doc + 1]],
                self._budgets[item],
            )
            spans = _merge_candidate_spans(
                candidate_starts, max_edits, len(pattern) + max_edits
            )
            distance = min(
                min_substring_edit_distance(pattern, doc_hashes[span].tolist())
                for span in spans
            )
            if distance <= max_edits:
                leaks_by_doc[doc].append((self._ids[item], distance, len(pattern)))
        return leaks_by_doc

    def _piece_hits(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (document, item) to the item's candidate start positions, assuming no edits before a segment hit."""
        rolling_hash = RollingHash(hashes)
        candidate_starts = defaultdict(set)
        for width in self._piece_widths:
            windows = rolling_hash.windows(width)
            indices = np.flatnonzero(self._may_be_piece[windows >> (64 - _FILTER_BITS)])
            first, last = (
                np.searchsorted(self._piece_hashes, windows[indices], side)
                for side in ("left", "right")
            )
            docs = np.searchsorted(bounds, indices, "right") - 1
            hits = np.column_stack((docs, indices - bounds[docs], first, last))[
                first < last
            ]
            for doc, position, low, high in hits.tolist():
                for item, start in self._piece_places[low:high].tolist():
                    candidate_starts[doc, item].add(position - start)
        return candidate_starts


def _annotate_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int,
    min_words: int,
    max_collect_bytes: int,
) -> DataFrame:
    """Return each input row as a ``doc`` struct alongside its ``leaks``."""
    if not 0 <= error_percent < 100 or min_words < 1:
        raise ValueError("error_percent must be from 0 to 99, and min_words at least 1")
    items = items.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items.selectExpr("coalesce(sum(octet_length(text) + 8), 1)").first()[
        0
    ]
    if total_bytes <= max_collect_bytes:
        index = SegmentIndex(items.toArrow(), error_percent, min_words)
        leaks = _leaks_column(docs.sparkSession, index, text_or_empty())
        return docs.select(struct("*").alias("doc"), leaks.alias("leaks"))
    corpus = Corpus(docs)
    leaks_by_key = _find_leaks_by_join(
        corpus.texts.select("key", "text"), items, error_percent, min_words
    )
    return corpus.joined(leaks_by_key).selectExpr(
        "doc", "coalesce(leaks, array()) AS leaks"
    )


def _find_leaks_by_join(
    texts: DataFrame, items: DataFrame, error_percent: int, min_words: int
) -> DataFrame:
    """Return ``leaks`` per contaminated ``key``. Joins are salted, as a segment or item may be in most documents."""
    limit_arrow_batch_size(texts.sparkSession)

    @arrow_udf("int")
    def edit_distance_udf(patterns: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(patterns.to_pylist(), spans.to_pylist())
        unpacked = (
            [np.frombuffer(packed, np.uint64).tolist() for packed in pair]
            for pair in pairs
        )
        return pa.array(
            [min_substring_edit_distance(*pair) for pair in unpacked], pa.int32()
        )

    with scratch_tables(texts.sparkSession) as save:
        patterns = save(_segment_items(items, error_percent, min_words))
        segments = patterns.selectExpr("item", "item_words", "inline(pieces)")
        windows = SaltedGroups(
            save(_find_candidate_windows(texts, segments)), "hash", spread_by="key"
        )
        hits = windows.attach(windows.summarize().join(segments.hint("merge"), "hash"))
        hits_agg = expr(
            "collect_set(struct(item, item_words, position - start AS origin)) AS hits"
        )
        candidate_docs = texts.join(
            broadcast_if_small(save(hits.groupBy("key").agg(hits_agg))), "key"
        )
        spans = SaltedGroups(
            save(_extract_candidate_spans(candidate_docs, error_percent)),
            "item",
            spread_by="key",
        )
        pairs = spans.attach(
            spans.summarize().join(patterns.drop("pieces").hint("merge"), "item")
        )
        scored = pairs.withColumn("distance", edit_distance_udf("pattern", "stretch"))
        min_distances = scored.groupBy("key", "item", "item_id", "item_words").agg(
            F.min("distance").alias("distance")
        )
        leaks = min_distances.where(
            f"distance <= bigint(item_words) * {error_percent} div 100"
        ).groupBy("key")
        return materialize_as_parquet(
            leaks.agg(
                expr("collect_list(struct(item_id, distance, item_words)) AS leaks")
            )
        )


def _segment_items(items: DataFrame, error_percent: int, min_words: int) -> DataFrame:
    """Return one row per item, keyed by ``item``, with packed word hashes in ``pattern`` and segments in ``pieces``."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = _normalize_words(block["text"])
            hashes = words.hashes()
            item, start, end, segment_hashes = _compute_segments(
                hashes, words.bounds, error_percent, min_words
            )
            structs = pa.StructArray.from_arrays(
                [mix64(segment_hashes).view(np.int64), start, end - start],
                type=_SEGMENT_TYPE,
            )
            segments = pa.ListArray.from_arrays(
                np.searchsorted(item, np.arange(len(block) + 1)), structs
            )
            patterns = [
                hashes[first:last].tobytes() for first, last in pairwise(words.bounds)
            ]
            yield pa.record_batch(
                [block["item"], block["item_id"], patterns, segments],
                schema=_PATTERNS_SCHEMA,
            )

    keyed_items = items.selectExpr("xxhash64(item_id, text) AS item", "item_id", "text")
    patterns = keyed_items.mapInArrow(
        segment_batches, from_arrow_schema(_PATTERNS_SCHEMA)
    )
    return patterns.selectExpr("*", "int(length(pattern) div 8) AS item_words")


def _find_candidate_windows(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the ``key``, ``position`` and ``hash`` of each word window matching a segment, plus some false positives.

    A bounded-size Bloom filter drops the rest before the shuffle: each segment sets three bits in one 64-bit cell.
    A fuller filter passes more false positives to the join but never produces false negatives.
    """
    num_segments, widths = segments.selectExpr("count(*)", "collect_set(width)").first()
    num_cells = min(1 << num_segments.bit_length(), _MAX_BLOOM_FILTER_CELLS)
    shifts = (46, 52, 58)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in shifts
    )
    cells = (
        segments.groupBy(expr(f"hash & {num_cells - 1} AS cell"))
        .agg(expr(f"bit_or({mask_expr}) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_cells, np.int64)
    bloom_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    broadcast_filter = share(texts.sparkSession, bloom_filter)

    def scan_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = _normalize_words(block["text"])
            keys = block["key"].to_numpy()
            rolling_hash = RollingHash(words.hashes())
            for width in widths:
                hashes = mix64(rolling_hash.windows(width)).view(np.int64)
                masks = np.bitwise_or.reduce(
                    [1 << ((hashes >> shift) & 63) for shift in shifts]
                )
                indices = np.flatnonzero(
                    (broadcast_filter.value[hashes & (num_cells - 1)] & masks) == masks
                )
                docs = np.searchsorted(words.bounds, indices, "right") - 1
                candidates = pa.record_batch(
                    {
                        "key": keys[docs],
                        "position": indices - words.bounds[docs],
                        "hash": hashes[indices],
                    }
                )
                yield candidates.filter(indices + width <= words.bounds[docs + 1])

    return texts.mapInArrow(scan_windows, "key long, position long, hash long")


def _extract_candidate_spans(
    candidate_docs: DataFrame, error_percent: int
) -> DataFrame:
    """Extract the packed word hashes around each document's ``hits``, along with the item to verify them against."""

    def iter_spans(block: pa.RecordBatch) -> Iterator[dict]:
        words = _normalize_words(block["text"])
        hashes_by_doc = np.split(words.hashes(), words.bounds[1:-1])
        for key, doc_hashes, hits in zip(
            block["key"].to_pylist(), hashes_by_doc, block["hits"]
        ):
            starts_by_item = defaultdict(set)
            for hit in hits.as_py():
                starts_by_item[hit["item"], hit["item_words"]].add(hit["origin"])
            for (item, length), candidate_starts in starts_by_item.items():
                max_edits = length * error_percent // 100
                for span in _merge_candidate_spans(
                    candidate_starts, max_edits, length + max_edits
                ):
                    yield {
                        "key": key,
                        "item": item,
                        "stretch": doc_hashes[span].tobytes(),
                    }

    def build_span_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spans = (span for block in text_blocks(batches) for span in iter_spans(block))
        while rows := list(islice(spans, _SPANS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _SPANS_SCHEMA)

    return candidate_docs.mapInArrow(
        build_span_batches, from_arrow_schema(_SPANS_SCHEMA)
    )


def _compute_segments(
    word_hashes: np.ndarray, bounds: np.ndarray, error_percent: int, min_words: int
) -> tuple[np.ndarray, ...]:
    """Split the items delimited by ``bounds``. Return each segment's item, start and end within that item, and hash."""
    lengths = np.diff(bounds).tolist()
    edit_limits = [length * error_percent // 100 for length in lengths]
    segments = (
        (item, start, end)
        for item, (length, max_edits) in enumerate(zip(lengths, edit_limits))
        if length >= min_words
        for start, end in pairwise(
            length * i // (max_edits + 1) for i in range(max_edits + 2)
        )
    )
    item, start, end = np.fromiter(segments, np.dtype((np.int64, 3))).T
    return (
        item,
        start,
        end,
        RollingHash(word_hashes).between(bounds[item] + start, bounds[item] + end),
    )


def _leaks_column(spark: SparkSession, index: SegmentIndex, text: Column) -> Column:
    broadcast_index = share(spark, index)

    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def find_leaks(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                leaks
                for rows in text_slices(texts)
                for leaks in broadcast_index.value.leaks(texts[rows])
            ],
            _LEAKS_TYPE,
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when the result is both filtered on and selected.
    return find_leaks.asNondeterministic()(text)


def _normalize_words(texts: pa.Array) -> Words:
    spaced_texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return Words(
        pc.replace_substring_regex(pc.utf8_lower(spaced_texts), r"[^\pL\pM\pN ]+", " ")
    )


def _merge_candidate_spans(
    candidate_starts: set[int], words_before: int, words_after: int
) -> Iterator[slice]:
    """Yield the spans around ``candidate_starts``, merging overlaps so that no word is verified twice."""
    first, *remaining = sorted(candidate_starts)
    last = first
    for start in remaining:
        if start - words_before > last + words_after:
            yield slice(max(first - words_before, 0), last + words_after)
            first = start
        last = start
    yield slice(max(first - words_before, 0), last + words_after)
