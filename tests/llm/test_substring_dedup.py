from collections import Counter

import pytest

from flagfall.llm.substring_dedup import remove_repeated_passages
from tests.compare import rows
from tests.llm.samples import (
    colliding_columns_preserved,
    documents,
    make_text,
    with_colliding_columns,
    words,
)


def brute_force_substring_dedup(texts: list[list[str]], window: int) -> list[list[str]]:
    doc_ngrams = [
        [tuple(text[i : i + window]) for i in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    removed_indices = [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        for ngrams in doc_ngrams
    ]
    return [
        [word for i, word in enumerate(text) if i not in removed]
        for text, removed in zip(texts, removed_indices)
    ]


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (6, 5)])
def test_matches_brute_force_on_random_texts(spark, either_routing, window, vocabulary):
    texts = [words(seed, seed, vocabulary) for seed in range(80)]
    deduplicated_df = remove_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts))), window
    )
    actual = rows(deduplicated_df, "doc_id", "text", "n_words", "n_removed", "removed")
    assert [text.split() for _, text, *_ in actual] == brute_force_substring_dedup(
        texts, window
    )
    for _, text, n_words, n_removed, removed in actual:
        assert n_words - n_removed == len(text.split())
        assert all(
            span.end < next_span.start for span, next_span in zip(removed, removed[1:])
        )


def test_handles_edge_case_rows(spark):
    long_text = make_text(300_000, 1)
    edge_cases = [
        (1, "r s t"),
        (1, "r s t"),
        (1, "u v w"),
        (None, " keep\ta b\nc  this\n"),
        (2, None),
        (3, ""),
        (4, "a b"),
    ]
    edge_cases += [(5, "A b c"), (6, f"{long_text} a b c"), (7, "z " * 5000)]
    result_df = remove_repeated_passages(
        with_colliding_columns(documents(spark, edge_cases), "removed"), window=3
    )
    assert rows(result_df, "doc_id", "n_words", "n_removed", "text") == [
        (None, 5, 3, " keep\tthis\n"),
        (1, 3, 0, "u v w"),
        (1, 3, 3, ""),
        (1, 3, 3, ""),
        (2, 0, 0, None),
        (3, 0, 0, ""),
        (4, 2, 0, "a b"),
        (5, 3, 0, "A b c"),
        (6, 300_003, 3, f"{long_text} "),
        (7, 5000, 5000, ""),
    ]
    assert colliding_columns_preserved(result_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
