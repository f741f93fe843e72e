"""Fitting, saving and applying the linear regression inside each forecast."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from flagfall.storage import materialize

# A slight ridge penalty keeps rare terms, such as snow on a holiday, from taking wild coefficients.
_RIDGE_PENALTY = 1e-4


def fit_and_save(
    rows: DataFrame, label: str, terms: Sequence[str], path: str, weight: str = "1"
) -> None:
    """Regress ``label`` on ``terms`` with a ``weight``, all SQL expressions, and replace the model at ``path``.

    One neutral example is added as a prior, so that with nothing else to learn from, the model corrects nothing.
    """
    design = rows.selectExpr(
        f"double({label}) AS label",
        f"double({weight}) AS weight",
        f"array({', '.join(f'double({term})' for term in terms)}) AS features",
    )
    neutral = rows.sparkSession.sql(f"SELECT 0D, 1D, array_repeat(0D, {len(terms)})")
    examples = materialize(design.union(neutral)).withColumn(
        "features", array_to_vector("features")
    )
    GeneralizedLinearRegression(weightCol="weight", regParam=_RIDGE_PENALTY).fit(
        examples
    ).write().overwrite().save(path)


def load_predictor(path: str, terms: Sequence[str]) -> Column:
    """The prediction of the saved model, as a native expression instead of a vector UDF."""
    model = GeneralizedLinearRegressionModel.load(path)
    products = (
        f"({weight}D) * double({term})"
        for weight, term in zip(model.coefficients, terms, strict=True)
    )
    return expr(f"{model.intercept}D + {' + '.join(products)}")
