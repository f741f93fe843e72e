"""Trailing window sums over an hourly series. The series may have gaps; missing hours count as zero."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_BLOCK_HOURS = 8_760


def trailing_sum(column: str, window: str, span: int) -> str:
    """Return SQL that sums ``column`` over the ``span`` hours before each row, in a window ordered by ``hour_no``.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums costs the same for any span, but
    requires finite values.
    """
    end_sum, start_sum = (
        f"coalesce(sum({column}) OVER ({window} RANGE BETWEEN UNBOUNDED PRECEDING AND {offset} PRECEDING), 0)"
        for offset in (1, span + 1)
    )
    return f"({end_sum} - {start_sum})"


def with_trailing_sums(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], spans: Sequence[int]
) -> DataFrame:
    """Add a trailing sum ``<column>_<span>h`` for each column and span, partitioned by ``keys``.

    The window is also partitioned into time blocks, each overlapping the end of the previous one. This avoids moving a
    long series into a single partition, even if ``keys`` is empty.
    """
    block_hours = max(_BLOCK_HOURS, *spans)
    row_block = f"hour_no div {block_hours}"
    last_block = f"(hour_no + {max(spans)}) div {block_hours}"
    blocks = df.selectExpr(
        "*", f"explode(sequence({row_block}, {last_block})) AS block"
    )
    window = f"PARTITION BY {', '.join([*keys, 'block'])} ORDER BY hour_no"
    sum_exprs = [
        f"{trailing_sum(name, window, span)} AS {name}_{span}h"
        for name in columns
        for span in spans
    ]
    return (
        blocks.selectExpr("*", *sum_exprs).filter(f"block = {row_block}").drop("block")
    )
