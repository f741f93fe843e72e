from tokenizers import Tokenizer

import corpus_pipeline
from flagfall.frames import literal_table
from flagfall.llm.common.tokenizer_files import tokenizer_path
from flagfall.llm.jobs import WORD_TOKENIZER
from flagfall.storage import materialize_as_parquet
from tests.compare import rows
from tests.llm.samples import make_text, with_colliding_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LINES = "\n".join(make_text(8, seed) for seed in range(3))
BENCHMARK_ITEM = make_text(20, 9)
TEXTS = [
    (None, make_text(30, 4)),
    (1, LINES),
    (2, f"{LINES}\nits own end"),
    (3, LINES),
    *[(4, make_text(200, 5))] * 2,
    (5, f"{make_text(200, 5)} and more"),
    (6, f"{make_text(50, 6)} {BENCHMARK_ITEM}"),
    (7, None),
    (8, ""),
    (9, "12345"),
    (10, make_text(100_000, 7)),
]


def tables(spark, data_dir, texts) -> str:
    doc_rows = [
        (doc_id, text, None if doc_id == 1 else "en", None, len(text or ""))
        for doc_id, text in texts
    ]
    docs_df = with_colliding_columns(
        literal_table(spark, doc_rows, SCHEMA),
        "score",
        "n_removed",
        "kept",
        "leaks",
        "ids",
    )
    docs_df.coalesce(1).write.parquet(f"{data_dir}/documents.parquet")
    literal_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_output_and_preserves_schema(spark, tmp_path):
    data_dir = tables(spark, tmp_path, TEXTS)
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs_df, "doc_id")])
    assert doc_ids_by_stage == [
        [None, 1, 2, 3, 4, 4, 5, 6, 10],
        [None, 1, 2, 4, 4, 5, 6, 10],
        [None, 1, 2, 4, 6, 10],
        [None, 1, 2, 4, 10],
    ]
    assert rows(docs_df.filter("doc_id = 2"), "text", "n_chars", "n_removed") == [
        ("its own end", 11, "mine")
    ]

    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = [
        (doc_id, reference_tokenizer.encode(text).ids)
        for doc_id, text in rows(docs_df, "doc_id", "text")
    ]
    assert rows(corpus_pipeline.run(spark, data_dir), "doc_id", "ids") == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [])).collect() == []
