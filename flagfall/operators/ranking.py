"""Deduplication by key and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def best_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_cols`` values.

    Uses an aggregate rather than a window, so skewed keys are partially aggregated before the shuffle.
    """
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    top_row = expr(
        f"max_by(struct({value_cols}), struct({', '.join(order_cols)})) AS best"
    )
    return (
        df.groupBy(*keys)
        .agg(top_row)
        .selectExpr(*keys, "best.*")
        .selectExpr(*df.columns)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per group by the SQL ordering ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the per-group limit within each task before the shuffle.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_col}",
    )
    return ranked.filter(f"{rank_col} <= {limit}")
