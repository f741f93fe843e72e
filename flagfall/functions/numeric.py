"""Ratios and statistics that return null instead of raising when undefined."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return expr(f"try_divide(100D * ({numerator}), {denominator})")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return expr(f"IF(abs({column}) < double('Infinity'), {column}, NULL)")


def money_sum(column: str) -> Column:
    """Sum a monetary column and round to two decimal places, keeping the column name."""
    return expr(f"round(sum({column}), 2) AS {column}")


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation aggregate over non-null pairs, or null if either column is constant.

    The built-in ``corr`` raises on constant input in ANSI mode, such as snowfall during the summer.
    """
    non_null_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    both_vary = " AND ".join(
        f"min({column}) {non_null_filter} < max({column}) {non_null_filter}"
        for column in (x, y)
    )
    return expr(
        f"IF({both_vary}, try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))), NULL)"
    )
