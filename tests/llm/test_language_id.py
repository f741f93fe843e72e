import zlib

import numpy as np
import pyarrow as pa
import pytest

from flagfall.frames import literal_table
from flagfall.llm import jobs
from flagfall.llm.language_id import (
    NgramHasher,
    fit_language_model,
    keep_languages,
    with_language,
)
from tests.compare import rows
from tests.llm.samples import (
    colliding_columns_preserved,
    documents,
    with_colliding_columns,
)

LABELLED_TEXTS = [
    ("the quick brown fox jumps over the lazy dog", "en"),
    ("she sells sea shells on the shore with them", "en"),
    ("der schnelle braune Fuchs springt über den Hund", "de"),
    ("zwölf Boxkämpfer jagen ihn quer über den Deich", "de"),
    ("быстрая бурая лиса прыгает через ленивую собаку", "ru"),
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (None, "en"),
        ("", "xx"),
        ("123", "xx"),
        ("unlabelled words", None),
        *LABELLED_TEXTS[:1] * 50,
    ]
    return fit_language_model(
        with_colliding_columns(
            literal_table(
                spark, LABELLED_TEXTS + ignored_rows, "text string, lang string"
            )
        )
    )


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    true_labels = dict(
        rows(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "lang")
    )
    predictions = jobs.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_keeps_known_languages_and_rejects_unknown(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    unknown_language_rows = [
        (-1, LABELLED_TEXTS[-1][0]),
        (-2, "法国的首都是哪里" * 20),
        (-3, "hyvää päivää kaikki, mitä kuuluu tänään"),
    ]
    filtered_df = keep_languages(
        docs_df.select("doc_id", "text").union(documents(spark, unknown_language_rows)),
        fit_language_model(docs_df),
    )
    ids = [doc_id for (doc_id,) in rows(filtered_df, "doc_id")]
    assert ids[0] >= 0 and len(ids) >= 0.99 * docs_df.count()


def test_held_out_labels_are_excluded_from_training(spark):
    labelled_rows = [
        (n, f"text {'x' * n}", "seen" if zlib.crc32(str(n).encode()) % 5 else "secret")
        for n in range(30)
    ]
    docs_df = literal_table(
        spark,
        [*labelled_rows, (None, "no id", "secret")],
        "doc_id long, text string, lang string",
    )
    assert jobs.fit_on_training_fold(docs_df).languages == ("seen",)


def test_presence_dot_products_count_shared_ngrams():
    texts = ["Abc, ABD!", "abd x"]
    ngram_sets = [
        {text[pos : pos + n] for n in range(1, 5) for pos in range(len(text))}
        for text in (" abc abd ", " abd x ")
    ]
    (presence,) = NgramHasher(bits=20).presence(pa.array(texts))
    assert (presence.astype(int) @ presence.T).tolist() == [
        [len(left & right) for right in ngram_sets] for left in ngram_sets
    ]


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    (presence,) = model.spectrum.presence(
        pa.array([text for text, _ in LABELLED_TEXTS] + ["über the Hund"])
    )
    normalized = presence / np.sqrt(presence.sum(axis=1, keepdims=True))
    kernel = normalized @ normalized[:-1].T
    targets = np.array(
        [
            [lang == model_lang for model_lang in model.languages]
            for _, lang in LABELLED_TEXTS
        ]
    )
    expected = kernel[-1] @ np.linalg.solve(
        kernel[:-1] + 0.01 * np.eye(len(LABELLED_TEXTS)), targets
    )
    assert normalized[-1] @ model.weights == pytest.approx(expected, abs=1e-4)


def test_handles_edge_case_rows(spark, model):
    long_prefix_text = "1 " * 400_000 + "über den Hund"
    edge_cases = [
        (None, "the lazy dog"),
        (1, "лиса"),
        (1, "лиса"),
        (2, None),
        (3, ""),
        (4, "12 + ½"),
        (5, long_prefix_text),
    ]
    docs_df = with_colliding_columns(documents(spark, edge_cases), "score")
    result = with_language(docs_df, model).collect()
    assert [row.lang_pred for row in result] == [
        "en",
        "ru",
        "ru",
        "und",
        "und",
        "und",
        "de",
    ]
    assert [row.score > 0 for row in result] == [
        row.lang_pred != "und" for row in result
    ]
    assert colliding_columns_preserved(result)
    assert rows(keep_languages(docs_df, model, ["ru", "de"]), "doc_id", "score") == [
        (1, "mine"),
        (1, "mine"),
        (5, "mine"),
    ]


def test_breaks_ties_alphabetically_by_language(spark):
    tied_df = literal_table(
        spark, [("same", "zz"), ("same", "aa")], "text string, lang string"
    )
    expected_score = pytest.approx(1 / 2.01)
    assert (
        rows(with_language(tied_df, fit_language_model(tied_df)), "lang_pred", "score")
        == [("aa", expected_score)] * 2
    )


def test_empty_model_predicts_undetermined_and_only_rejects_texts_without_letters(
    spark,
):
    empty_model = fit_language_model(
        literal_table(spark, [], "text string, lang string")
    )
    docs_df = documents(spark, [(1, "words"), (2, "...")])
    assert (
        rows(with_language(docs_df, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert rows(keep_languages(docs_df, empty_model)) == [(1, "words")]
    assert with_language(documents(spark, []), empty_model).collect() == []
