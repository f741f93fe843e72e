"""Declarative data quality checks. A suite is evaluated in one scan and returns a report with one row per check.

A report has ``check_name``, ``column_name``, ``success``, ``element_count``, ``unexpected_count`` and
``unexpected_percent``. The last three are null for table-level checks.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. ``violation`` is a SQL predicate: true for failing rows, null for rows not evaluated."""

    name: str
    column: str
    operands: tuple[str, ...]
    violation: str


@dataclass(frozen=True)
class TableCheck:
    """A table-level check. ``holds`` is a SQL predicate over ``row_count`` and ``footer`` (column names and types)."""

    name: str
    column: str
    holds: str


Check = RowCheck | TableCheck


def between(column: str, min_value: float, max_value: float | None = None) -> RowCheck:
    """Expect values within inclusive bounds. Nulls are not evaluated, and NaN is greater than any number."""
    max_clause = "" if max_value is None else f" OR `{column}` > {max_value}"
    return RowCheck(
        "between", column, (column,), f"`{column}` < {min_value}{max_clause}"
    )


def pair_order(later_col: str, earlier_col: str) -> RowCheck:
    """Expect ``later_col >= earlier_col``. Rows with a null in either column are not evaluated."""
    return RowCheck(
        "pair_order",
        later_col,
        (later_col, earlier_col),
        f"`{later_col}` < `{earlier_col}`",
    )


def not_null(column: str) -> RowCheck:
    return RowCheck("not_null", column, (column,), f"`{column}` IS NULL")


def has_rows(min_rows: int = 1) -> TableCheck:
    return TableCheck("row_count", "*", f"row_count >= {min_rows}")


def columns_match(columns: Iterable[str], exact: bool) -> TableCheck:
    """Expect all of ``columns``, in any order. If ``exact`` is set, extra columns fail the check."""
    expected = f"array({', '.join(map(_sql_string_literal, columns))})"
    exact_clause = (
        f" AND size(array_except(footer.column_name, {expected})) = 0" if exact else ""
    )
    return TableCheck(
        "columns_match",
        "*",
        f"size(array_except({expected}, footer.column_name)) = 0{exact_clause}",
    )


def column_exists(column: str) -> TableCheck:
    return TableCheck(
        "column_exists",
        column,
        f"array_contains(footer.column_name, {_sql_string_literal(column)})",
    )


def column_type(column: str, allowed: Iterable[str]) -> TableCheck:
    return TableCheck(
        "column_type",
        column,
        f"arrays_overlap(footer, {_footer_literal((column, dtype) for dtype in allowed)})",
    )


def check_table(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run ``checks`` on a DataFrame and return the report. A missing column fails only the checks that use it."""
    counts = df.agg(*_check_aggregates(df, checks)).selectExpr(
        "*", f"{_footer_literal(df.dtypes)} AS footer"
    )
    return counts.selectExpr(_results(checks)).drop("check_no")


def check_files(
    files: DataFrame,
    rows: DataFrame,
    checks: Sequence[Check],
    unreadable_cols: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Run ``checks`` on each of ``files`` (``file_name``, ``footer``), including files with no ``rows``.

    ``unreadable_cols`` maps file names to columns that could not be read; their checks fail for that file with a null
    violation count. In the returned report, ``check_no`` is the check's index in ``checks``.
    """
    counts = rows.groupBy(F.expr("source_file AS file_name")).agg(
        *_check_aggregates(rows, checks)
    )
    violations = {}
    for index, check in _row_checks(checks):
        if _is_applicable(check, rows):
            skipped_files = [
                name
                for name, columns in unreadable_cols.items()
                if set(columns) & set(check.operands)
            ]
            count = coalesce(f"violating_{index}", lit(0))
            violations[f"violating_{index}"] = when(
                ~col("file_name").isin(skipped_files), count
            )
    per_file = (
        files.join(counts, "file_name", "left")
        .fillna(0, ["row_count"])
        .withColumns(violations)
    )
    return per_file.selectExpr("file_name", _results(checks))


def describe_failure(result: Row) -> str:
    """Format a failed report row as a readable message."""
    label = f"{result.check_name}({result.column_name})"
    if not result.unexpected_count:
        return label
    return f"{label}: {result.unexpected_count} of {result.element_count} rows, {result.unexpected_percent:.3f}%"


def _row_checks(checks: Sequence[Check]) -> list[tuple[int, RowCheck]]:
    return [
        (index, check)
        for index, check in enumerate(checks)
        if isinstance(check, RowCheck)
    ]


def _is_applicable(check: RowCheck, df: DataFrame) -> bool:
    return set(check.operands) <= set(df.columns)


def _check_aggregates(df: DataFrame, checks: Sequence[Check]) -> list[Column]:
    agg_exprs = ["count(*) AS row_count"]
    for index, check in _row_checks(checks):
        for name, function in (("evaluated", "count"), ("violating", "count_if")):
            count_expr = (
                f"{function}({check.violation})"
                if _is_applicable(check, df)
                else "bigint(NULL)"
            )
            agg_exprs.append(f"{count_expr} AS {name}_{index}")
    return [F.expr(expr) for expr in agg_exprs]


def _results(checks: Sequence[Check]) -> str:
    if not checks:
        raise ValueError("A suite needs at least one check")
    results = []
    for index, check in enumerate(checks):
        if isinstance(check, RowCheck):
            violation_count = f"violating_{index}"
            violation_percent = (
                f"try_divide(100D * {violation_count}, evaluated_{index})"
            )
            outcome = f"({violation_count} = 0) IS TRUE, row_count, {violation_count}, {violation_percent}"
        else:
            outcome = (
                f"({check.holds}) IS TRUE, bigint(NULL), bigint(NULL), double(NULL)"
            )
        results.append(
            f"{index}, {_sql_string_literal(check.name)}, {_sql_string_literal(check.column)}, {outcome}"
        )
    report_cols = "check_no, check_name, column_name, success, element_count, unexpected_count, unexpected_percent"
    return f"stack({len(checks)}, {', '.join(results)}) AS ({report_cols})"


def _footer_literal(columns: Iterable[tuple[str, str]]) -> str:
    entries = (
        f"struct({_sql_string_literal(name)} AS column_name, {_sql_string_literal(dtype)} AS column_type)"
        for name, dtype in columns
    )
    return f"array({', '.join(entries)})"


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
