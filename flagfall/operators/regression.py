"""Ordinary least squares regression on many short time series in parallel."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, map_from_arrays

_SINGULAR_TOLERANCE = 1e-11


def fit_series(
    df: DataFrame,
    keys: Sequence[str],
    regressors: Mapping[str, str],
    max_lags: int | None = None,
) -> DataFrame:
    """Regress ``y`` on an intercept and named SQL terms for each series, grouped by ``keys`` and ordered by ``t``.

    Returns ``coefficient`` and ``std_error`` as maps from term name to value. Both are null for perfectly collinear
    terms. Standard errors are classical by default, or autocorrelation-robust Newey-West (1987) errors if ``max_lags``
    is set. Each series is fitted in a single task, so the input must be pre-aggregated.
    """

    def fit_group(series: pa.Table) -> pa.Table:
        series = series.sort_by("t")
        coefficients, std_errors = _least_squares(
            np.stack(series["x"].to_numpy()), series["y"].to_numpy(), max_lags
        )
        result = series.select(keys).slice(0, 1)
        for name, values in (("coefficient", coefficients), ("std_error", std_errors)):
            result = result.append_column(
                name, pa.array([values], pa.list_(pa.float64()), from_pandas=True)
            )
        return result

    terms = {"intercept": "1", **regressors}
    terms_sql = ", ".join(f"double({term})" for term in terms.values())
    design = df.selectExpr(*keys, "t", "y", f"array({terms_sql}) AS x")
    schema = f"{design.select(*keys).schema.toDDL()}, coefficient array<double>, std_error array<double>"
    term_names = lit(list(terms))
    fits = design.groupBy(*keys).applyInArrow(fit_group, schema)
    return fits.withColumns(
        {
            column: map_from_arrays(term_names, column)
            for column in ("coefficient", "std_error")
        }
    )


def _least_squares(
    x: np.ndarray, y: np.ndarray, max_lags: int | None
) -> tuple[np.ndarray, np.ndarray]:
    x_pinv = np.linalg.pinv(x, _SINGULAR_TOLERANCE)
    coefficients = x_pinv @ y
    residuals = y - x @ coefficients
    resolution = np.diag(x_pinv @ x)
    residual_dof = len(y) - round(resolution.sum()) or np.nan
    if max_lags is None:
        variances = (x_pinv**2).sum(axis=1) * (residuals @ residuals) / residual_dof
    else:
        scores = x_pinv * residuals
        variances = (scores**2).sum(axis=1)
        for lag in range(1, max_lags + 1):
            variances += (
                2
                * (1 - lag / (max_lags + 1))
                * (scores[:, lag:] * scores[:, :-lag]).sum(axis=1)
            )
        variances *= len(y) / residual_dof
    identified = np.isclose(resolution, 1, rtol=0, atol=1e-9)
    return np.where(identified, coefficients, np.nan), np.where(
        identified, np.sqrt(np.abs(variances)), np.nan
    )
