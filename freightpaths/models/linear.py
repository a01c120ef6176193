"""Fit linear models and return them as SQL expressions.

Scoring with an expression stays inside whole-stage code generation and needs no vector column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightpaths.functions.expressions import literal

#: Hold out one in five flight numbers so that models can be evaluated on unseen flights.
HOLDOUT_FLIGHT_CONDITION = "op_flight % 5 = 0"


def fit_linear_regression(
    examples: DataFrame, label: str, features: Sequence[str]
) -> str:
    """Fit a least-squares regression on the feature expressions and return a SQL expression predicting ``label``."""
    return _fit(
        LinearRegression(solver="normal", regParam=1e-6),
        examples,
        label,
        features,
        "{}",
    )


def fit_logistic_regression(
    examples: DataFrame, label: str, features: Sequence[str]
) -> str:
    """Fit a logistic regression and return a SQL expression for the probability that ``label`` is true."""
    estimator = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50)
    return _fit(estimator, examples, label, features, "1 / (1 + exp(-{}))")


def one_hot_encode(expr: str, categories: Sequence[int]) -> list[str]:
    """Return one indicator expression for each category of ``expr``."""
    return [f"{expr} = {category}" for category in categories]


def _fit(
    estimator: Estimator,
    examples: DataFrame,
    label: str,
    features: Sequence[str],
    inverse_link: str,
) -> str:
    """Fit a model and return its SQL expression. Null features become 0; constant labels or empty input give a constant."""
    min_label, max_label = examples.selectExpr(
        f"min(double({label}))", f"max(double({label}))"
    ).first()
    if min_label == max_label:
        return literal(min_label or 0.0)
    terms = [f"coalesce(double({feature}), 0)" for feature in features]
    train_set = examples.select(
        F.expr(f"double({label}) AS label"),
        array_to_vector(F.expr(f"array({', '.join(terms)})")).alias("features"),
    )
    model = estimator.fit(train_set)
    weighted_terms = (
        f"{literal(float(weight))} * {term}"
        for weight, term in zip(model.coefficients.toArray(), terms, strict=True)
    )
    return inverse_link.format(
        f"({' + '.join([literal(model.intercept), *weighted_terms])})"
    )
