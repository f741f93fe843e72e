import random
from collections import defaultdict

import pytest

import corpus_pipeline
from flagfall.llm.line_dedup import remove_repeated_runs
from tests.compare import rows
from tests.llm.samples import (
    colliding_columns_preserved,
    documents,
    make_text,
    with_colliding_columns,
)


def brute_force_line_dedup(texts: list[str], min_run: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        for start in range(len(non_blank) - min_run + 1):
            line_numbers, run = zip(*non_blank[start : start + min_run])
            if run in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        results.append(
            "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            )
        )
    return results


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_matches_brute_force_on_random_texts(spark, min_run):
    rng = random.Random(min_run)
    texts = [
        "\n".join(rng.choices(["a", "b", "c", "d", " a\r", ""], k=rng.randrange(25)))
        for _ in range(60)
    ]
    deduped_df = remove_repeated_runs(documents(spark, enumerate(texts)), min_run)
    assert rows(deduped_df, "doc_id", "text") == list(
        enumerate(brute_force_line_dedup(texts, min_run))
    )


@pytest.mark.parametrize("min_run", [2, 3, 5])
def test_matches_brute_force_on_mixed_line_lengths(spark, min_run):
    rng = random.Random(min_run)
    line_pool = [
        str(i).ljust(rng.choice([1, 2, 3, 9, 10, 19, 20, 60]), "é") for i in range(120)
    ]
    weights = [1 / rank for rank in range(1, 122)]
    texts = [
        rng.choices(["", *line_pool], weights, k=rng.randrange(1, 14))
        for _ in range(120)
    ]
    occurrences_by_run = defaultdict(list)
    removed = [set() for _ in texts]
    for doc_id, lines in enumerate(texts):
        non_blank = [(line_no, line) for line_no, line in enumerate(lines) if line]
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                line_numbers, run = zip(*non_blank[start:end])
                occurrences_by_run[run].append(
                    (doc_id, range(line_numbers[0], line_numbers[-1] + 1))
                )
    for run, occurrences in occurrences_by_run.items():
        char_count = sum(map(len, run))
        if (
            len(run) >= min_run
            or char_count >= 20
            or (len(run) == 1 and char_count >= 3 and len(occurrences) >= 5)
        ):
            for doc_id, line_numbers in occurrences[1:]:
                removed[doc_id].update(line_numbers)
    deduped_df = remove_repeated_runs(
        documents(spark, enumerate(map("\n".join, texts))), min_run
    )
    assert rows(deduped_df, "doc_id", "removed_lines") == list(
        enumerate(map(sorted, removed))
    )


def test_deduplicates_single_line_paragraph(spark, data_dir):
    paragraph = make_text(50, 1)
    docs_df = documents(
        spark, enumerate([paragraph, f"top\n {paragraph}\r\nend", paragraph])
    )
    assert rows(remove_repeated_runs(docs_df), "doc_id", "text") == [
        (0, paragraph),
        (1, "top\nend"),
        (2, ""),
    ]
    assert rows(
        corpus_pipeline.deduplicate_lines(spark, docs_df, data_dir), "doc_id"
    ) == [(0,), (1,)]


def test_removes_boilerplate_line_but_keeps_rare_short_lines_and_punctuation(spark):
    # The pages are synthetic test data.
    pages = [(doc_id, f"Share this\n{make_text(9, doc_id)}\n}}") for doc_id in range(5)]
    rare_line_docs = [(5, "Yes."), *[(6, "Yes.")] * 5]
    deduped_pages = [
        (doc_id, text.removeprefix("Share this\n")) for doc_id, text in pages[1:]
    ]
    assert rows(
        remove_repeated_runs(documents(spark, pages + rare_line_docs)), "doc_id", "text"
    ) == [pages[0], *deduped_pages, *rare_line_docs]


def test_removes_repeated_short_lines_when_combined_length_meets_threshold(spark):
    line_pair = "first half\n\nother half"
    docs_df = documents(
        spark, enumerate([line_pair, f"top\n{line_pair}", "first half\nend"])
    )
    assert rows(remove_repeated_runs(docs_df), "doc_id", "text") == [
        (0, line_pair),
        (1, "top"),
        (2, "first half\nend"),
    ]


def test_handles_edge_case_rows(spark):
    run = "a\nb\nc"
    long_text = "\n".join(map(str, range(40_000)))
    edge_cases = [
        (1, run),
        (1, run),
        (1, "x\ny"),
        (None, f"{run}\nz"),
        (2, None),
        (3, ""),
        (4, "a\nb"),
        (5, "a\n\nb\nc\n"),
    ]
    edge_cases += [(6, long_text), (7, f"top\n{long_text}\nend")]
    result_df = remove_repeated_runs(
        with_colliding_columns(documents(spark, edge_cases), "n_lines")
    )
    assert rows(result_df, "doc_id", "n_lines", "n_removed", "text") == [
        (None, 4, 3, "z"),
        (1, 2, 0, "x\ny"),
        (1, 3, 0, run),
        (1, 3, 0, run),
        (2, 0, 0, None),
        (3, 0, 0, ""),
        (4, 2, 0, "a\nb"),
        (5, 5, 4, ""),
        (6, 40_000, 0, long_text),
        (7, 40_002, 40_000, "top\nend"),
    ]
    assert colliding_columns_preserved(result_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []
