"""Jobs that run each operator on a full table with its production settings and return a compact result per row.

The data directory contains ``documents``, ``pages``, ``embeddings`` and ``benchmark`` as ``<name>.parquet``. Long
outputs are reduced to digests so that runs are cheap to compare. Call the operators directly for texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from flagfall.llm.bpe import encode_texts
from flagfall.llm.common.corpus import read_table
from flagfall.llm.common.tokenizer_files import tokenizer_path
from flagfall.llm.decontamination import with_leaks
from flagfall.llm.language_id import LanguageModel, fit_language_model, with_language
from flagfall.llm.line_dedup import remove_repeated_runs
from flagfall.llm.near_dedup import SimilarityConfig, group_near_duplicates
from flagfall.llm.neighbors import nearest_neighbors
from flagfall.llm.secret_scan import BASE_RULES, find_secrets
from flagfall.llm.substring_dedup import remove_repeated_passages
from flagfall.llm.token_records import read_token_records, write_token_records
from flagfall.llm.url_filter import SiteRule, classify_urls
from flagfall.storage import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Site-level allow/block rules, which take precedence over the terms in a URL.
SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines, frequent lines and line runs, and return each text with its removed line numbers."""
    deduped = remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_removed",
        _join_with_commas("removed_lines").alias("removed_lines"),
        "text",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding 20% out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    predictions = with_language(docs, fit_on_training_fold(docs))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to the terms in its URL."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return classified.drop("url").withColumn("terms", _join_with_commas("terms"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word passages and compute a digest of the remaining words."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=35
    )
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, returning counts and a digest for the base rules and spans for all rules."""
    scanned = find_secrets(read_table(spark, data_dir, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbors of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard similarity threshold on three-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def token_record_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records, read them back, and return each record's offset, length and checksum.

    Without ``out_dir``, the records go to a scratch directory that is removed when the application ends.
    """
    path = f"{out_dir or scratch_folder(spark)}/token_records"
    docs = read_table(spark, data_dir, "documents")
    write_token_records(
        docs, path, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    records = read_token_records(spark, path, packed=True)
    return records.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items with at most 20% of their words changed, and list those items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        expr("size(leaks) > 0 AS contaminated"),
        expr("bigint(size(leaks)) AS n_items"),
        expr("array_min(leaks.distance) AS min_distance"),
        _join_with_commas("leaks.item_id").alias("items"),
    )


def fit_on_training_fold(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model, excluding the held-out documents."""
    return fit_language_model(docs.filter(~_is_held_out()))


def _is_held_out() -> Column:
    """Return a predicate that holds out 20% of documents by id hash. Documents with a null id are always held out."""
    return expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")


def _join_with_commas(array_col: str) -> Column:
    return concat_ws(",", col(array_col).cast("array<string>"))
