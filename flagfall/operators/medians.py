"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.operators.joins import broadcast_if_within_limit

_BUCKETS_PER_E_FOLD = 16


def log_bucket_sql(value: str) -> str:
    """Return a SQL expression for the logarithmic bucket of a value."""
    return f"floor(signum({value}) * log1p(abs({value})) * {_BUCKETS_PER_E_FOLD})"


def middle_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_groups: int,
    sums: Sequence[str] = (),
    min_rows: int = 1,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """Return the row count ``n``, two middle values and totals of ``sums`` for each group of at least ``min_rows``.

    ``lower_middle`` and ``upper_middle`` are equal when the row count is odd. Keys and values must not be null.

    The built-in ``median`` collects all values of a group in one task, so this uses histogram-based selection instead.
    The first scan counts each group's rows in a few hundred logarithmic buckets to find the median bucket. The second
    counts the occurrences of each value in that bucket only. Both shuffle counts rather than raw rows. To skip the
    first scan, pass a precomputed histogram as ``buckets``, with ``size`` and ``sums`` per group and ``bucket``.
    """
    partition_by = ", ".join(keys)
    lower_rank = "(n + 1) div 2"
    upper_rank = "n div 2 + 1"
    bucketed = df.selectExpr(
        *keys, value_col, *sums, f"{log_bucket_sql(value_col)} AS bucket"
    )
    if buckets is None:
        sum_aggs = [expr(f"sum({name}) AS {name}") for name in sums]
        buckets = bucketed.groupBy(*keys, "bucket").agg(
            expr("count(*) AS size"), *sum_aggs
        )
    median_buckets = (
        buckets.selectExpr(
            *keys,
            "bucket",
            "size",
            f"sum(size) OVER (PARTITION BY {partition_by} ORDER BY bucket) - size AS below",
            f"sum(size) OVER (PARTITION BY {partition_by}) AS n",
            *(
                f"sum({name}) OVER (PARTITION BY {partition_by}) AS {name}"
                for name in sums
            ),
        )
        .filter(
            f"n >= {min_rows} AND below < {upper_rank} AND below + size >= {lower_rank}"
        )
        .drop("size")
    )
    passthrough_aggs = [expr(f"first({name}) AS {name}") for name in ("n", *sums)]
    return (
        bucketed.drop(*sums)
        .join(
            broadcast_if_within_limit(median_buckets, 2 * max_groups), [*keys, "bucket"]
        )
        .groupBy(*keys, value_col)
        .agg(
            expr("count(*) AS copies"), expr("first(below) AS below"), *passthrough_aggs
        )
        .selectExpr(
            "*",
            f"min(below) OVER (PARTITION BY {partition_by} ORDER BY {value_col})"
            f" + sum(copies) OVER (PARTITION BY {partition_by} ORDER BY {value_col}) AS last_rank",
        )
        .groupBy(*keys)
        .agg(
            expr(
                f"min({value_col}) FILTER (WHERE last_rank >= {lower_rank}) AS lower_middle"
            ),
            expr(
                f"min({value_col}) FILTER (WHERE last_rank >= {upper_rank}) AS upper_middle"
            ),
            *passthrough_aggs,
        )
    )
