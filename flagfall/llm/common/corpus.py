"""Utilities for reading corpus tables and joining per-document results back to the input rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from flagfall.storage import size_in_bytes

BROADCAST_ENTRY_LIMIT = 2_000_000

_SMALL_TABLE_BYTES = 64 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning a small table with few files so that all cores are used."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    table_bytes = size_in_bytes(spark, path)
    num_tasks = min(
        spark.sparkContext.defaultParallelism, table_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_tasks)
        if table_bytes < _SMALL_TABLE_BYTES and len(df.inputFiles()) < num_tasks
        else df
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


class Corpus:
    """Documents identified by ``key``, a non-null join key of type long.

    The key is ``doc_id`` if that column is unique and non-null. Otherwise it is a hash of the id and text, so a result
    is never joined to a different text with a duplicate or null id. Rows share a key only if both id and text match.
    """

    def __init__(self, docs: DataFrame):
        self._docs = docs
        self.ids_are_unique = docs.selectExpr(
            "count(*) = count(DISTINCT doc_id)"
        ).first()[0]
        doc_id = col("doc_id").cast("long")
        self._key = (
            doc_id if self.ids_are_unique else xxhash64(doc_id, text_or_empty())
        ).alias("key")
        self.texts = docs.select(
            self._key, doc_id.alias("doc_id"), text_or_empty().alias("text")
        )

    def joined(self, results: DataFrame) -> DataFrame:
        """Wrap each input row in a ``doc`` struct and left join ``results`` on ``key``.

        The struct prevents name collisions between the caller's columns and the operator's.
        """
        return self._docs.select(self._key, struct("*").alias("doc")).join(
            broadcast_if_small(results), "key", "left"
        )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table with few entries, to avoid shuffling the texts it is joined to.

    Larger tables fall back to a shuffle join. Columns must be fixed-width types or arrays of fixed-width elements.
    """
    size_exprs = [
        f"size({name})" for name, dtype in df.dtypes if dtype.startswith("array")
    ]
    num_entries = df.selectExpr(
        f"coalesce(sum({' + '.join(['1', *size_exprs])}), 0)"
    ).first()[0]
    return broadcast(df) if num_entries <= BROADCAST_ENTRY_LIMIT else df


def unwrap_doc(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``doc`` struct into top-level columns, adding or replacing the given ``columns``."""
    doc = col("doc")
    for name, value in columns.items():
        doc = doc.withField(name, value)
    return df.select(doc.alias("doc")).select("doc.*")
