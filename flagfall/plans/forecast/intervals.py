"""Prediction intervals using split conformal calibration (Lei et al., 2018).

The last months of the training period are held out for calibration. Each holdout error is scaled by the model's
expected standard deviation. The 5th and 95th percentiles of the scaled errors set the bounds for later forecasts.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

log = logging.getLogger(__name__)

# The 5th and 95th percentiles of the standard normal distribution.
_NORMAL_PERCENTILES = {"lower": -1.645, "upper": 1.645}

# Prior weight of the normal percentiles, as an equivalent number of observed errors.
_PRIOR_ERRORS = 20


def error_percentiles(scaled_error: str) -> list[Column]:
    """Return aggregates for the count (``errors``) and the 5th and 95th ``percentiles`` of a SQL expression.

    Errors are rounded first, so the exact percentile only has to count a few thousand distinct values.
    """
    percentiles = f"percentile(rint(1000 * ({scaled_error})) / 1000, array(0.05, 0.95))"
    return [
        expr(f"count({scaled_error}) AS errors"),
        expr(f"{percentiles} AS percentiles"),
    ]


def error_bounds() -> dict[str, str]:
    """Return SQL for the ``lower`` and ``upper`` bounds: empirical percentiles shrunk towards the normal ones."""
    return {
        side: f"(nvl(errors * percentiles[{i}], 0) + {_PRIOR_ERRORS * z_score}D) / (nvl(errors, 0) + {_PRIOR_ERRORS})"
        for i, (side, z_score) in enumerate(_NORMAL_PERCENTILES.items())
    }


def log_coverage(intervals: DataFrame, measure: str) -> None:
    """Log the empirical coverage and mean width of the prediction intervals for ``measure``."""
    coverage, width = intervals.selectExpr(
        f"round(100 * avg(double(actual_{measure} BETWEEN lower_{measure} AND upper_{measure})), 1)",
        f"round(avg(upper_{measure} - lower_{measure}), 3)",
    ).first()
    log.info(
        "The %s intervals cover %s%% of the scored rows, with a mean width of %s",
        measure,
        coverage,
        width,
    )
