"""Combine the estimates into one verdict per outcome.

Two designs with different assumptions are compared. Difference-in-differences assumes parallel trends between treated
and control zones. The controlled time series instead assumes that any trend in the difference between them would have
continued linearly.

Trends are considered parallel if neither the placebo dates nor the pre-toll months show a significant effect. Each
family is tested jointly by comparing its largest absolute t-statistic with a Bonferroni-corrected critical value. With
parallel trends, a finding requires both estimates to be significant and not significantly different from each other.
Otherwise, only the controlled time series is used. In both cases, every cross-check must have the same sign.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.frames import literal_table
from flagfall.functions.numeric import finite_or_null

_SIGNIFICANCE_LEVEL = 0.05

_OUTCOMES = (
    ("trips", "demand", "log points"),
    ("fares", "revenue", "log points"),
    ("distance", "trip pattern", "miles per trip"),
    ("minutes", "trip pattern", "minutes per trip"),
    ("fare", "trip pattern", "dollars per trip"),
)
_DESIGNS = ("main", "adjusted")
_DIAGNOSTICS = ("placebo", "pre_trend")


def assign_verdicts(estimates: DataFrame, max_tests: int) -> DataFrame:
    """Assign one verdict per outcome from rows of ``outcome``, ``role``, ``effect`` and ``std_error``.

    The roles are ``main``, ``adjusted`` (for trend, weather and holidays), any number of ``cross_check``, and up to
    ``max_tests`` each of ``placebo`` and ``pre_trend``. ``basis`` names the design whose ``effect`` is reported.
    """
    z = f"{_critical_value(1)}D"
    summary = _run_diagnostics(estimates, max_tests)
    selected_estimates = summary.selectExpr(
        "*",
        *(
            f"IF(parallel_trends, main_{name}, adjusted_{name}) AS {name}"
            for name in ("effect", "std_error")
        ),
    )
    main_significant, adjusted_significant = (
        f"(abs({role}_effect) > {z} * {role}_std_error) IS TRUE" for role in _DESIGNS
    )
    return selected_estimates.selectExpr(
        "outcome",
        "topic",
        "unit",
        f"""CASE WHEN effect IS NULL OR std_error IS NULL THEN 'not estimable'
                 WHEN NOT ({main_significant} OR {adjusted_significant}) THEN 'no detectable effect'
                 WHEN NOT parallel_trends AND NOT ({adjusted_significant}) THEN 'confounded by an earlier trend'
                 WHEN NOT estimators_agree OR parallel_trends AND NOT designs_agree THEN 'estimators disagree'
                 WHEN parallel_trends AND NOT ({main_significant} AND {adjusted_significant}) THEN 'not confirmed by both designs'
                 WHEN effect < 0 THEN 'decrease'
                 ELSE 'increase'
            END AS verdict""",
        "IF(parallel_trends, 'difference in differences', 'controlled time series') AS basis",
        "effect",
        f"effect - {z} * std_error AS ci_low",
        f"effect + {z} * std_error AS ci_high",
        "IF(unit = 'log points', 100 * expm1(effect), NULL) AS percent_change",
        *summary.drop("outcome", "topic", "unit").columns,
    )


def _run_diagnostics(estimates: DataFrame, max_tests: int) -> DataFrame:
    """Return both designs' estimates and all diagnostic test results for each outcome."""
    agg_exprs = [
        f"max({name}) FILTER (WHERE role = '{role}') AS {role}_{name}"
        for role in _DESIGNS
        for name in ("effect", "std_error")
    ]
    critical_values = ", ".join(
        f"{_critical_value(num_tests)}D" for num_tests in range(1, max_tests + 1)
    )
    for role in _DIAGNOSTICS:
        num_tests, max_t = (
            f"{function}(t) FILTER (WHERE role = '{role}')"
            for function in ("count", "max")
        )
        passed = f"{max_t} <= get(array({critical_values}), int({num_tests}) - 1)"
        agg_exprs += [
            f"{num_tests} AS {role}_tests",
            f"{max_t} AS {role}_max_t",
            f"{passed} AS {role}_passed",
        ]
    signs = f"(signum(effect)) FILTER (WHERE role NOT IN {_DIAGNOSTICS})"
    agreement_threshold = (
        f"{_critical_value(1)}D * hypot(main_std_error, adjusted_std_error)"
    )
    outcomes = literal_table(
        estimates.sparkSession, _OUTCOMES, "outcome string, topic string, unit string"
    )
    return (
        outcomes.join(estimates, "outcome", "left")
        .withColumns({name: finite_or_null(name) for name in ("effect", "std_error")})
        .withColumn("t", expr("abs(try_divide(effect, std_error))"))
        .groupBy(*outcomes.columns)
        .agg(
            *map(expr, agg_exprs), expr(f"min{signs} = max{signs} AS estimators_agree")
        )
        .selectExpr(
            "*",
            f"abs(main_effect - adjusted_effect) <= {agreement_threshold} AS designs_agree",
            "least(placebo_passed, pre_trend_passed) IS TRUE AS parallel_trends",
        )
    )


def _critical_value(num_tests: int) -> float:
    """Return the two-sided Bonferroni critical value for ``num_tests`` tests at a 5% family-wise error rate."""
    return NormalDist().inv_cdf(1 - _SIGNIFICANCE_LEVEL / 2 / num_tests)
