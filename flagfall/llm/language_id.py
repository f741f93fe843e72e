"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct character n-grams (up to a maximum length)
that two texts share, divided by the geometric mean of their distinct n-gram counts. N-grams are hashed to the columns
of a presence matrix, so the kernel between two batches of texts is a single matrix product. The Nystroem method
restricts each language's one-vs-rest regression to the span of a few landmark texts.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, desc, expr, lit

from flagfall.frames import literal_table
from flagfall.llm.common.corpus import text_or_empty
from flagfall.llm.common.tasks import share, slices_by_size, text_slices
from flagfall.operators.joins import broadcast_if_within_limit
from flagfall.operators.ranking import top_per_group

UNDETERMINED = "und"

_BATCH_ROWS = 32
_BATCH_CHARACTERS = 1 << 16
_FIT_BYTES = 32
_NGRAM_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams (lengths 1 to ``longest``) of lowercased words into ``2 ** bits`` feature columns."""

    longest: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield boolean n-gram presence matrices in small batches, with one row per untruncated text."""
        for block in text_slices(texts):
            normalized = pc.replace_substring_regex(
                pc.utf8_lower(texts[block]), r"[^\pL\pM ][^\pL\pM]*", " "
            )
            padded = [f" {text.strip()} " for text in normalized.to_pylist()]
            lengths = np.array([len(text) for text in padded])
            for batch in slices_by_size(
                np.maximum(lengths, _BATCH_CHARACTERS // _BATCH_ROWS), _BATCH_CHARACTERS
            ):
                yield self._mark_grams("".join(padded[batch]), lengths[batch])

    def _mark_grams(self, joined_text: str, lengths: np.ndarray) -> np.ndarray:
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        row_offsets = np.repeat(np.arange(len(lengths)) << self.bits, lengths)
        presence = np.zeros(len(lengths) << self.bits, bool)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for shift in range(min(self.longest, len(code_points))):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[shift:]
            ) * _NGRAM_HASH_MULTIPLIER
            offsets = row_offsets[shift:]
            presence[
                (offsets + (hashes >> (32 - self.bits)))[
                    offsets == row_offsets[: len(offsets)]
                ]
            ] = True
        return presence.reshape(len(lengths), -1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``weights`` has one column per language: the landmarks' presence matrix times their regression coefficients.
    Multiplying a batch's presence matrix by these weights is equivalent to multiplying its landmark kernel by the
    coefficients, but makes the cost of scoring independent of the number of landmarks.
    """

    spectrum: NgramHasher
    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text. Texts must be non-null."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            outputs = np.concatenate(
                [self._regress(batch) for batch in self.spectrum.presence(texts)]
            )[has_letter]
            labels[has_letter] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[has_letter] = outputs.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _regress(self, presence: np.ndarray) -> np.ndarray:
        features = presence.astype(np.float32)
        return features @ self.weights / np.sqrt(features.sum(axis=1, keepdims=True))


def fit_language_model(
    labeled_docs: DataFrame,
    sample_size: int = 4000,
    n_landmarks: int = 256,
    reg_param: float = 0.01,
    hasher: NgramHasher = NgramHasher(),
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of at most ``sample_size`` rows, balanced across languages.

    Rows are sampled by text hash, so the sample is independent of row order and duplicates count once. Rows with a
    null ``lang`` or no letters are ignored. If no rows remain, the model has no languages.
    """

    def fit(sample: pa.Table) -> pa.Table:
        return _fit_kernel_ridge(sample, n_landmarks, reg_param, hasher)

    sample = _sample_features(labeled_docs, sample_size, hasher)
    fitted = sorted(
        sample.groupBy(lit(True))
        .applyInArrow(fit, "lang string, weights binary")
        .collect()
    )
    weights = np.frombuffer(
        b"".join(row.weights for row in fitted), np.float32
    ).reshape(-1, 1 << hasher.bits)
    return LanguageModel(hasher, tuple(row.lang for row in fitted), weights.T.copy())


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the top-scoring language, and ``score``, its regression output clipped to [0, 1].

    Only ``text`` is read, without truncation, so duplicate rows and null ids need no special handling. Texts that are
    null or have no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the
    language that sorts first. Existing columns with these names are overwritten, and other columns pass through.
    """
    prediction = _prediction_column(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """Filter to rows that ``with_language`` assigns to ``languages`` (default: any) with at least ``min_score``.

    A paragraph in a known language scores near 1, and an even mix of two languages near 0.5. Text in an unknown
    language scores below the default threshold, and a single word may too. If ``languages`` is None and the model has
    no languages, only texts without letters are dropped. Rows are returned unchanged.
    """
    if languages is None and not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = _prediction_column(docs.sparkSession, model)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    shared_model = share(spark, model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return shared_model.value.predict(texts)

    return predict(text_or_empty())


def _sample_features(
    labeled_docs: DataFrame, sample_size: int, hasher: NgramHasher
) -> DataFrame:
    """Return a stratified sample with ``lang``, bit-packed ``presence`` and ``turn`` (the row number per language)."""
    docs = labeled_docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    counts = (
        docs.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(sample_size)
        .collect()
    )
    rows_per_lang = sample_size // max(len(counts), 1)
    # Oversample to allow for duplicates and texts without letters.
    rates = [(lang, 3 * rows_per_lang / count) for lang, count in counts]
    rate_table = literal_table(
        labeled_docs.sparkSession, rates, "lang string, rate double"
    )
    candidates = (
        docs.join(broadcast_if_within_limit(rate_table, len(rates)), "lang")
        .withColumn("draw", expr("xxhash64(text) / pow(2, 64) + 0.5"))
        .filter(r"draw < rate AND text RLIKE '\\p{L}'")
        .distinct()
    )

    @arrow_udf("binary")
    def extract_packed_features(texts: pa.Array) -> pa.Array:
        packed = [
            row.tobytes()
            for batch in hasher.presence(texts)
            for row in np.packbits(batch, axis=1)
        ]
        return pa.array(packed, pa.binary())

    sample = top_per_group(candidates, ["lang"], "draw", rows_per_lang, "turn")
    return sample.select(
        "turn", "lang", extract_packed_features("text").alias("presence")
    )


def _fit_kernel_ridge(
    sample: pa.Table, n_landmarks: int, reg_param: float, hasher: NgramHasher
) -> pa.Table:
    """Fit the ``weights`` for each ``lang``. Runs in a single task because the sample size is bounded."""
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    packed = np.empty((len(labels), (1 << hasher.bits) // 8), np.uint8)
    for row, presence in zip(packed, sample["presence"]):
        row[:] = np.frombuffer(presence.as_buffer(), np.uint8)
    # Select landmarks round-robin so that languages are evenly represented.
    landmarks = np.lexsort((labels, sample["turn"].to_numpy()))[:n_landmarks]
    norms = np.sqrt(
        sum(block.sum(axis=1, dtype=float) for block in _unpack_column_blocks(packed))
    )
    kernel = sum(
        block @ block[landmarks].T for block in _unpack_column_blocks(packed)
    ) / np.outer(norms, norms[landmarks])

    eigenvalues, eigenvectors = np.linalg.eigh(kernel[landmarks])
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernel @ whitening
    one_hot = labels[:, None] == np.arange(len(languages))
    solution = np.linalg.solve(
        features.T @ features + reg_param * np.eye(above_tolerance.sum()),
        features.T @ one_hot,
    )
    coefficients = (whitening @ solution / norms[landmarks, None]).astype(np.float32)
    weights = np.concatenate(
        [block.T @ coefficients for block in _unpack_column_blocks(packed[landmarks])]
    )
    return pa.table(
        {
            "lang": languages.tolist(),
            "weights": [column.tobytes() for column in weights.T],
        }
    )


def _unpack_column_blocks(packed: np.ndarray) -> Iterator[np.ndarray]:
    """Unpack a bit-packed matrix to float32, one block of columns at a time."""
    for start in range(0, packed.shape[1], _FIT_BYTES):
        yield np.unpackbits(packed[:, start : start + _FIT_BYTES], axis=1).astype(
            np.float32
        )
