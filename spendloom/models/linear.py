"""Linear models fitted by MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.numbers import total
from spendloom.workspace import cached, checkpoint

# Partial sums are merged in nondeterministic order. Round weights so floating-point noise cannot change predictions.
_WEIGHT_DIGITS = 6
_IRLS_ITERATIONS = 3
_MIN_RESIDUAL = 0.05
_RIDGE_PENALTY = 1e-4


def _linear_predictor(model, features: Sequence[str]) -> Column:
    terms = (
        round(float(weight), _WEIGHT_DIGITS) * F.col(name)
        for name, weight in zip(features, model.coefficients)
    )
    return total(terms) + round(model.intercept, _WEIGHT_DIGITS)


def fit_median_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a median regression of ``label`` by iteratively reweighted least squares and return the prediction column.

    Unlike ordinary least squares, this is robust to outliers such as sudden jumps or misreported records. Predicts 0
    if the training set is empty.
    """
    prediction = F.lit(0.0)
    with cached(train_df.select(*features, label)) as train_df:
        if train_df.isEmpty():
            return prediction
        estimator = LinearRegression(
            labelCol=label, weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal"
        )
        for _ in range(_IRLS_ITERATIONS):
            weight = 1 / F.greatest(
                F.abs(F.col(label) - prediction), F.lit(_MIN_RESIDUAL)
            )
            weighted = train_df.withColumns(
                {"weight": weight, "features": array_to_vector(F.array(*features))}
            )
            prediction = _linear_predictor(estimator.fit(weighted), features)
    return prediction


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str, bin_width: float
) -> Column:
    """Fit a logistic regression and return a column with the probability that the boolean ``label`` is true.

    Features are first rounded to multiples of ``bin_width`` and rows are counted per bin, so the data is scanned once
    and the solver iterates over only a few bins. If either class is missing, returns the smoothed positive rate.
    """
    binned_features = [
        (F.rint(F.col(name) / bin_width) * bin_width).alias(name) for name in features
    ]
    bin_counts = checkpoint(
        train_df.groupBy(
            *binned_features, F.col(label).cast("double").alias("label")
        ).count()
    )
    n_positive, n_total = bin_counts.selectExpr(
        "zeroifnull(sum(label * count))", "zeroifnull(sum(count))"
    ).first()
    if n_positive in (0, n_total):
        return F.lit((n_positive + 1) / (n_total + 2))
    estimator = LogisticRegression(weightCol="count", regParam=_RIDGE_PENALTY, tol=1e-5)
    model = estimator.fit(
        bin_counts.withColumn("features", array_to_vector(F.array(*features)))
    )
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))
