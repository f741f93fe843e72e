import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.frames import literal_table
from flagfall.llm import jobs
from flagfall.llm.decontamination import (
    ITEM_BYTES_PER_PASS,
    drop_contaminated,
    min_substring_edit_distance,
    with_leaks,
)
from tests.compare import rows
from tests.llm.samples import (
    colliding_columns_preserved,
    documents,
    make_text,
    with_colliding_columns,
    words,
)


def benchmark(spark, items):
    return literal_table(spark, items, "item_id long, text string")


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    "item_bytes_per_pass",
    [ITEM_BYTES_PER_PASS, 300],
    ids=["one pass", "several passes"],
)
def test_matches_brute_force_on_random_texts(spark, item_bytes_per_pass):
    rng = random.Random(9)
    items = [words(rng.randint(5, 30), seed, vocabulary=6) for seed in range(12)]
    texts = []
    for seed in range(100, 220):
        edited_item = list(rng.choice(items))
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(edited_item) + 1)
            edited_item[pos : pos + rng.randrange(2)] = ["other"] * rng.randrange(2)
        texts.append(
            words(rng.randrange(20), seed, 6)
            + edited_item
            + words(rng.randrange(3), seed, 6)
        )
    expected = []
    for text in texts:
        distances = sorted(
            (reference_edit_distance(item, text), item_id, len(item))
            for item_id, item in enumerate(items)
        )
        expected.append(
            [
                (item_id, distance, size)
                for distance, item_id, size in distances
                if distance <= size // 5
            ]
        )

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    result_df = with_leaks(
        docs_df, benchmark_df, item_bytes_per_pass=item_bytes_per_pass
    )
    assert rows(result_df, "doc_id", "leaks") == list(enumerate(expected))
    assert 30 < sum(map(bool, expected)) < 110


def test_job_flags_all_exact_matches_and_few_other_documents(spark, data_dir):
    texts = rows(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    items = rows(spark.read.parquet(f"{data_dir}/benchmark.parquet"), "text")
    exact_match_ids = {
        doc_id for doc_id, text in texts if any(item in text for (item,) in items)
    }
    result = jobs.benchmark_leaks(spark, data_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert (
        len(result) == len(texts)
        and exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )


def test_handles_edge_case_rows(spark):
    question = "What is the capital of France?"
    benchmark_df = benchmark(
        spark,
        [
            (1, question),
            (1, question),
            (None, "法国的首都是哪里"),
            (2, None),
            (3, ""),
            (4, "Paris"),
        ],
    )
    edge_cases = [
        (None, "WHAT is the\ncapital, of france"),
        *[(1, "请问法国的首都是哪里呢")] * 2,
        (2, None),
        (3, ""),
        (4, "Paris"),
    ]
    edge_cases += [
        (5, f"{make_text(200_000, 1)} What was the capital of France"),
        (6, "What is the"),
        (7, "capital of France"),
    ]
    docs_df = with_colliding_columns(documents(spark, edge_cases), "leaks").coalesce(1)
    result = with_leaks(docs_df, with_colliding_columns(benchmark_df)).collect()
    assert [row.leaks for row in result] == [
        [(1, 0, 6)],
        *[[(None, 0, 8)]] * 2,
        [],
        [],
        [],
        [(1, 1, 6)],
        [],
        [],
    ]
    assert colliding_columns_preserved(result)
    assert rows(drop_contaminated(docs_df, benchmark_df), "doc_id", "leaks") == [
        (doc_id, "mine") for doc_id in (2, 3, 4, 6, 7)
    ]


def test_multi_pass_matches_single_pass_on_edge_case_rows(spark):
    benchmark_df = benchmark(spark, [(seed, make_text(10, seed)) for seed in range(6)])
    all_items_text = " ".join(make_text(10, seed) for seed in range(6))
    edge_cases = [
        *[(1, all_items_text)] * 2,
        (1, make_text(10, 9)),
        (None, make_text(10, 2)),
        (None, None),
        (2, ""),
    ]
    docs_df = with_colliding_columns(documents(spark, edge_cases), "leaks")
    multi_pass_rows = with_leaks(
        docs_df, benchmark_df, item_bytes_per_pass=200
    ).collect()
    assert sorted(multi_pass_rows, key=str) == sorted(
        with_leaks(docs_df, benchmark_df).collect(), key=str
    )
    assert sorted(len(row.leaks) for row in multi_pass_rows) == [
        0,
        0,
        0,
        1,
        6,
        6,
    ] and colliding_columns_preserved(multi_pass_rows)


def test_large_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    benchmark_df = benchmark(spark, [(seed, make_text(10, seed)) for seed in range(8)])
    docs_df = documents(
        spark, [(1, " ".join(["changed", *words(10, 3)[1:]])), (2, make_text(10, 99))]
    )
    collected_dtypes = []
    original_to_arrow = type(benchmark_df).toArrow
    monkeypatch.setattr(
        type(benchmark_df),
        "toArrow",
        lambda df: collected_dtypes.extend(df.dtypes) or original_to_arrow(df),
    )
    assert rows(
        with_leaks(docs_df, benchmark_df, item_bytes_per_pass=200), "doc_id", "leaks"
    ) == [(1, [(3, 1, 10)]), (2, [])]
    assert {dtype for _, dtype in collected_dtypes} <= {"bigint"}


def test_large_benchmark_of_short_items_matches_nothing(spark):
    benchmark_df = benchmark(spark, [(1, "two words"), (2, None), (None, "")])
    assert rows(
        with_leaks(
            documents(spark, [(1, "two words")]), benchmark_df, item_bytes_per_pass=1
        ),
        "leaks",
    ) == [([],)]


def test_filtering_on_leaks_evaluates_udf_once(spark, capsys):
    result_df = with_leaks(
        documents(spark, [(1, make_text(9, 1))]),
        benchmark(spark, [(1, make_text(9, 1))]),
    )
    result_df.filter("size(leaks) > 0").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_handles_empty_inputs(spark):
    assert rows(
        drop_contaminated(
            documents(spark, [(1, make_text(9, 1))]), benchmark(spark, [])
        ),
        "doc_id",
    ) == [(1,)]
    assert (
        with_leaks(
            documents(spark, []), benchmark(spark, [(1, make_text(9, 1))])
        ).collect()
        == []
    )
