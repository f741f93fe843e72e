"""Exact two-way fixed effects regression, without iterating over the data."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flagfall.frames import literal_table
from flagfall.operators.joins import broadcast_if_within_limit

_PERIODS_PER_TASK = 256

# Variation below this fraction of the total weight is treated as rounding error.
_SINGULAR_TOLERANCE = 1e-11


@dataclass(frozen=True)
class TwoWayFit:
    """An observation-level regression on a treatment indicator with unit and period fixed effects.

    Observations of the same unit and period have the same regressors, so the fit needs only ``cells``: one row per
    ``unit`` (1 to ``units``) and integer ``period``, with the observation count as ``weight``, a ``treated`` flag and
    the sum of each outcome.

    Tasks demean blocks of periods by period and compute their cross products, which Spark then sums. Only that matrix,
    whose dimensions scale with the number of units, is collected and solved on the driver.
    """

    cells: DataFrame
    outcomes: Sequence[str]
    effects: Sequence[float | None]
    weight: int
    treated_weight: int
    unit_effects: np.ndarray
    treatment_variation: float

    @classmethod
    def of(cls, cells: DataFrame, outcomes: Sequence[str], units: int) -> "TwoWayFit":
        """Fit all outcomes at once. Effects are ``None`` if the treatment is collinear with the fixed effects."""
        products = _sum_cross_products(cells, outcomes, units)
        unit_gram = products[:units, :units]
        value_products = products[:units, units:-1]
        weights = products[:, -1]
        unit_effects = _pseudo_inverse(unit_gram, weights[:units]) @ value_products

        # Partial out unit effects from the treatment's products with itself and each outcome (Frisch-Waugh-Lovell).
        variation, *covariations = (
            products[units, units:-1] - value_products[:, 0] @ unit_effects
        )
        identified = variation > _SINGULAR_TOLERANCE * max(weights[units], 1)
        effects = [
            float(covariation / variation) if identified else None
            for covariation in covariations
        ]
        total_weight = int(weights[:units].sum())
        treated_weight = int(weights[units])
        return cls(
            cells,
            outcomes,
            effects,
            total_weight,
            treated_weight,
            unit_effects,
            float(variation),
        )

    def clustered_errors(self) -> list[float | None]:
        """Return the effects' standard errors, clustered by unit to allow arbitrary within-unit correlation."""
        if None in self.effects:
            return [None] * len(self.outcomes)
        variables = {"treatment": "double(treated)"} | {
            name: f"{name} / weight" for name in self.outcomes
        }
        unit_effects_df = literal_table(
            self.cells.sparkSession,
            [(unit, *effects) for unit, effects in enumerate(self.unit_effects, 1)],
            "unit bigint, " + ", ".join(f"unit_{name} double" for name in variables),
        )
        cells = self.cells.join(
            broadcast_if_within_limit(unit_effects_df, len(self.unit_effects)), "unit"
        )
        unit_adjusted = cells.withColumns(
            {name: F.expr(f"{expr} - unit_{name}") for name, expr in variables.items()}
        )
        window = "OVER (PARTITION BY period)"
        demeaned = unit_adjusted.withColumns(
            {
                name: F.expr(
                    f"{name} - sum(weight * {name}) {window} / sum(weight) {window}"
                )
                for name in variables
            }
        )
        scores = demeaned.groupBy("unit").agg(
            *(
                F.sum(
                    F.expr("weight * treatment")
                    * (col(name) - effect * col("treatment"))
                ).alias(name)
                for name, effect in zip(self.outcomes, self.effects)
            )
        )
        score_norms = scores.selectExpr(
            *(
                f"sqrt(sum({name} * {name}) * count(*) / (count(*) - 1))"
                for name in self.outcomes
            )
        ).first()
        return [norm / self.treatment_variation for norm in score_norms]


def _pseudo_inverse(gram: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a pseudo-inverse of the Gram matrix, which is singular because only relative unit effects are identified.

    Scaling by the unit weights first lets one threshold separate rounding error from a unit with very few observations.
    """
    sqrt_weights = np.sqrt(np.maximum(weights, 1))
    scale = np.outer(sqrt_weights, sqrt_weights)
    eigenvalues, eigenvectors = np.linalg.eigh(gram / scale)
    nonzero = eigenvalues > _SINGULAR_TOLERANCE
    return (
        (eigenvectors[:, nonzero] / eigenvalues[nonzero])
        @ eigenvectors[:, nonzero].T
        / scale
    )


def _sum_cross_products(
    cells: DataFrame, outcomes: Sequence[str], units: int
) -> np.ndarray:
    """Compute the period-demeaned cross-product matrix.

    Rows are the units and the treatment. Columns are the same, followed by the outcomes and the row's total weight.
    """

    def compute_block_products(block: pa.Table) -> pa.Table:
        unit = block["unit"].to_numpy() - 1
        weight = block["weight"].to_numpy().astype(float)
        periods, period = np.unique(block["period"].to_numpy(), return_inverse=True)
        counts = np.zeros((len(periods), units))
        counts[period, unit] = weight
        sums = np.zeros((1 + len(outcomes), *counts.shape))
        sums[:, period, unit] = [
            weight * block["treated"].to_numpy(),
            *(block[name].to_numpy() for name in outcomes),
        ]

        shares = counts / counts.sum(axis=1, keepdims=True)
        demeaned = sums - shares * sums.sum(axis=2, keepdims=True)
        unit_rows = np.c_[
            np.diag(counts.sum(axis=0)) - counts.T @ shares,
            demeaned.sum(axis=1).T,
            counts.sum(axis=0),
        ]
        treatment_row = np.r_[
            demeaned[0].sum(axis=0), demeaned[:, sums[0] > 0].sum(axis=1), sums[0].sum()
        ]
        return pa.table(
            {"row": np.arange(units + 1), "products": [*unit_rows, treatment_row]}
        )

    blocks = cells.groupBy(F.expr(f"period div {_PERIODS_PER_TASK}"))
    block_products = blocks.applyInArrow(
        compute_block_products, "row bigint, products array<double>"
    )
    sum_expr = "reduce(collect_list(products), array(0D), (a, b) -> zip_with(a, b, (x, y) -> coalesce(x, 0) + y))"
    matrix = np.zeros((units + 1, units + len(outcomes) + 2))
    for row, products in block_products.groupBy("row").agg(F.expr(sum_expr)).collect():
        matrix[row] = products
    return matrix
