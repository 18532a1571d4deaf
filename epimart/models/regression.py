"""MLlib regressions whose fitted model comes back as a plain column expression.

Scoring then stays in generated code, without building a vector for every row.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Ridge penalties. The first gives a unique solution when features are collinear or classes are
# separable. The second is divided by the number of examples, and so reins in a fit on few of them.
_RIDGE_PENALTY = 1e-4
_SMALL_SAMPLE_RIDGE_PENALTY = 10.0


def fit_linear(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """The ridge regression's prediction of `label`. Without any example it is 0, and logged."""
    count = examples.count()
    if not count:
        log.warning("no example to learn %s from; predicting 0", label)
        return F.lit(0.0)
    estimator = LinearRegression(
        regParam=_RIDGE_PENALTY + _SMALL_SAMPLE_RIDGE_PENALTY / count, solver="normal"
    )
    model = estimator.fit(_build_training_set(examples, features, label))
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """The probability that `label` is true, by a ridge logistic regression.

    The fit is undefined unless both outcomes occur. That is logged, and every row then gets the
    observed rate with one more example of each outcome.
    """
    true, count = examples.agg(F.count_if(label), F.count(label)).first()
    if true in (0, count):
        log.warning(
            "%s is true in %d of %d examples; predicting a constant", label, true, count
        )
        return F.lit((true + 1) / (count + 2))
    estimator = LogisticRegression(regParam=_RIDGE_PENALTY + 1 / count, tol=1e-4)
    model = estimator.fit(_build_training_set(examples, features, label))
    return sigmoid(_weighted_sum(features, model.coefficients, model.intercept))


def sigmoid(score: Column) -> Column:
    """Log odds as a probability."""
    return 1 / (1 + F.exp(-score))


def _build_training_set(
    examples: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    return examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def _weighted_sum(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = (F.col(name) * float(weight) for name, weight in zip(features, weights))
    return sum(terms, F.lit(float(intercept)))
