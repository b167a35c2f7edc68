"""Linear models fitted with MLlib and returned as SQL, so scoring is a plain column expression.

Each training iteration is a single scan, and only sums of feature products leave the executors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.sources.workspace import materialize

log = logging.getLogger(__name__)

TOLERANCE = 1e-3

# MLlib requires an iteration limit. This one is high enough that the tolerance determines when training stops.
_UNLIMITED_ITERATIONS = 2**31 - 1


def fit_median_regression(
    samples: DataFrame,
    features: Sequence[str],
    label: str,
    baseline: str,
    tolerance: float = TOLERANCE,
) -> str:
    """Fit ``label`` on the ``features`` columns, minimizing absolute error, and return the prediction as SQL.

    Sales are lumpy, and bulk orders would skew least squares. Iteratively reweighted least squares (IRLS)
    gives a median regression instead, stopping once the relative error reduction falls below ``tolerance``.
    The model learns a correction to ``baseline``, a rough non-negative prediction. An L2 penalty with
    the weight of one sample keeps the correction small when there are few samples.
    """
    count = samples.count()
    if count == 0:
        log.warning(
            "there is no case from which to learn %s, so it is guessed as %s",
            label,
            baseline,
        )
        return baseline
    estimator = GeneralizedLinearRegression(weightCol="weight", regParam=1 / count)
    weight = f"1 / ({baseline} + 2)"
    previous_error = math.inf
    while True:
        weighted = samples.selectExpr("*", f"double({weight}) AS weight")
        prediction = f"({baseline} + {_fit_linear_expr(estimator, weighted, features, f'{label} - {baseline}')})"
        error = samples.selectExpr(f"sum(abs({label} - {prediction}))").first()[0]
        if not error < previous_error * (1 - tolerance):
            return prediction
        weight = f"1 / greatest(abs({label} - {prediction}), 1)"
        previous_error = error


def fit_logistic_regression(
    samples: DataFrame,
    features: Sequence[str],
    label: str,
    tolerance: float = TOLERANCE,
) -> str:
    """Fit a boolean ``label`` and return its probability as SQL, or a smoothed base rate if the label is constant.

    Each iteration reduces the loss. Training stops when the coefficients are within about ``tolerance`` of the optimum.
    """
    # Collapse duplicate samples into one weighted row, which saves most of the work in each iteration.
    distinct_samples = materialize(
        samples.groupBy(*features, label).agg(*named_exprs(copies="count(*)"))
    )
    count, positives = distinct_samples.agg(
        *sum_columns(count="copies", hits=f"if({label}, copies, 0)")
    ).first()
    if positives in (0, count):
        log.warning(
            "%s is the same in all %d cases, so every case gets the same chance",
            label,
            count,
        )
        return f"{(positives + 1) / (count + 2)}D"
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=0.01,
        tol=tolerance**2,
        maxIter=_UNLIMITED_ITERATIONS,
    )
    weighted = distinct_samples.selectExpr("*", f"copies / {count} AS weight")
    return f"1 / (1 + exp(-{_fit_linear_expr(estimator, weighted, features, label)}))"


def _fit_linear_expr(
    estimator: Estimator, samples: DataFrame, features: Sequence[str], label: str
) -> str:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(
        assembler.transform(samples.selectExpr("*", f"double({label}) AS label"))
    )
    # Round to six decimals to remove floating-point noise from summation order, so reruns are reproducible.
    terms = [
        f"{coefficient:.6f}D * {name}"
        for name, coefficient in zip(features, model.coefficients.toArray())
    ]
    return f"({' + '.join(terms)} + {model.intercept:.6f}D)"
