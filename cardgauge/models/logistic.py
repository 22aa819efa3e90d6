"""Logistic regression that returns the fitted model as a plain column expression."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardgauge.errors import JobError

_NEWTON_STEPS = 25


def fit_logistic_regression(
    training_df: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    l2_penalty: float,
    standardize: bool = False,
    count: str = "1",
) -> Column:
    """Fit a Spark ML logistic regression and return the predicted probability as a column expression.

    The loss is the mean log loss plus ``l2_penalty`` times the sum of the squared weights (those of the
    standardised features if ``standardize`` is set). Each row represents ``count`` examples. The input is
    scanned several times, so it should be materialised. If all labels are equal the probability is that label,
    and if the input is empty it is null.
    """
    weighted_df = training_df.selectExpr(
        *feature_columns, f"double({label_column}) AS label", f"{count} AS count"
    )
    min_label, max_label = weighted_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label).cast("double")
    estimator = LogisticRegression(
        weightCol="count", regParam=2 * l2_penalty, standardization=standardize
    )
    model = estimator.fit(
        VectorAssembler(
            inputCols=list(feature_columns), outputCol="features"
        ).transform(weighted_df)
    )
    terms = ["1", *feature_columns]
    weights = np.array([model.intercept, *model.coefficients])
    if not standardize:
        weights = _refine_weights(weighted_df, terms, weights, l2_penalty)
    return F.expr(_probability_sql(terms, weights))


def _refine_weights(
    weighted_df: DataFrame, terms: Sequence[str], weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Refine ``weights`` to the exact optimum, so that scores do not depend on where Spark's solver stopped.

    Each Newton step takes one aggregation, and convergence is quadratic.
    """
    penalty_hessian = np.diag([0, *[2 * l2_penalty] * (len(terms) - 1)])
    gradient_exprs = [f"(p - label) * {term}" for term in terms]
    hessian_exprs = [
        f"p * (1 - p) * {term_i} * {term_j}" for term_i in terms for term_j in terms
    ]
    for _ in range(_NEWTON_STEPS):
        predictions = weighted_df.selectExpr(
            "*", f"{_probability_sql(terms, weights)} AS p"
        )
        means = predictions.selectExpr(
            *(
                f"sum(count * {expr}) / sum(count)"
                for expr in gradient_exprs + hessian_exprs
            )
        ).first()
        gradient, *hessian = np.reshape(means, (-1, len(terms)))
        step = np.linalg.solve(
            hessian + penalty_hessian, gradient + penalty_hessian @ weights
        )
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            return weights
    raise JobError("the logistic regression did not converge")


def _probability_sql(terms: Sequence[str], weights: np.ndarray) -> str:
    margin = " + ".join(
        f"{term} * {weight!r}D"
        for term, weight in zip(terms, weights.tolist(), strict=True)
    )
    return f"1 / (1 + exp(-({margin})))"
