"""Builders for small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flagfall.frames import literal_table

# Names that the operators use for their intermediate columns.
COLLIDING_COLUMNS = (
    "key",
    "doc",
    "salt",
    "lines",
    "cut",
    "hits",
    "root",
    "copy",
    "draw",
    "leaf",
    "meets_0",
    "odd.name",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return literal_table(spark, rows, "doc_id long, text string")


def with_colliding_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``extra_cols``, each set to the sentinel value 'mine'."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*COLLIDING_COLUMNS, *extra_cols))
    )


def colliding_columns_preserved(result: list) -> bool:
    return bool(result) and all(
        row[name] == "mine" for row in result for name in COLLIDING_COLUMNS
    )


def words(count: int, seed: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))
