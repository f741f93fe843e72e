"""Text preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages but the last
preserve the input columns, including extra ones, and all return an empty DataFrame for empty input. Texts are never
truncated. See each operator's docstring for its tie-breaking rules.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from flagfall.llm.bpe import encode_texts
from flagfall.llm.common.corpus import read_table, unwrap_doc
from flagfall.llm.common.tokenizer_files import tokenizer_path
from flagfall.llm.decontamination import drop_contaminated
from flagfall.llm.jobs import WORD_TOKENIZER, fit_on_training_fold
from flagfall.llm.language_id import keep_languages
from flagfall.llm.line_dedup import remove_repeated_runs
from flagfall.llm.near_dedup import drop_near_duplicates
from flagfall.storage import materialize_as_parquet, scratch_tables


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents that match no known language.

    Texts that are null or contain no letters are dropped. Each row is classified by its text, even if its id or
    ``lang`` is null or the row is a duplicate. Without labelled training data, every text containing a letter is kept.
    """
    return keep_languages(docs, fit_on_training_fold(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of long lines, frequent lines and line runs, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Documents with no lines removed, including null and empty ones, pass
    through unchanged. Null ids sort last, and rows with the same id and text have the same lines removed.
    """
    deduplicated = remove_repeated_runs(
        docs.select("doc_id", "text", struct("*").alias("doc"))
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            col("doc.n_chars")
        )
    return unwrap_doc(
        deduplicated.filter(r"n_removed = 0 OR text RLIKE '\\S'"), **updated_columns
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates by 80% overlap of five-word shingles and keep the smallest id in each cluster.

    Null ids sort last, and one copy of duplicate rows is kept. Texts without words are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table, allowing up to 20% of its words to differ.

    Matching uses only the text, so null and empty texts are kept, and ids may be null or duplicated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and ``decoded_sha256`` for each input row.

    The digest is computed on the decoded text so consumers can verify that they use the same vocabulary. Null and
    empty texts produce no tokens, and document ids may be null or duplicated.
    """
    encoded = encode_texts(docs, tokenizer_path(WORD_TOKENIZER), with_decoded=True)
    return encoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor only reruns
    tasks of the current stage. Intermediate tables are deleted; the final one is kept until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, encode) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize_as_parquet(encode(spark, docs, sf_dir))
