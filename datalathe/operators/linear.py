"""Linear and logistic regression, fitted by Spark ML and applied as plain column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from datalathe.functions.columns import ColumnOrName, as_column, quoted
from datalathe.functions.numeric import sigmoid

MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per element of a feature array column."""

    coefficients: Sequence[float]
    intercept: float

    def predict(self, features: str = "features") -> Column:
        """Return the intercept plus the dot product of the coefficients and features."""
        terms = (
            f"{float(weight)!r}D * {quoted(features)}[{index}]"
            for index, weight in enumerate(self.coefficients)
        )
        return self.intercept + expr(" + ".join(terms))

    def probability(self, features: str = "features") -> Column:
        """Return the probability of label 1 under a logistic model."""
        return sigmoid(self.predict(features))


def fit_least_squares(
    df: DataFrame, label: ColumnOrName, features: ColumnOrName = "features"
) -> LinearModel:
    """Fit ordinary least squares with an intercept and no regularization, in a single pass over the data."""
    estimator = LinearRegression(solver="normal", maxIter=MAX_ITERATIONS, tol=1e-14)
    model = estimator.fit(prepare_training_data(df, label, features))
    return LinearModel(model.coefficients.toArray().tolist(), model.intercept)


def fit_logistic(
    df: DataFrame,
    label: ColumnOrName,
    features: ColumnOrName = "features",
    weight: ColumnOrName | None = None,
    ridge: float = 0.0,
    tolerance: float = 1e-8,
) -> LinearModel:
    """Fit a logistic regression with optional L2 regularization.

    Minimizes the mean log loss plus ``ridge`` / 2 times the sum of squared coefficients. The intercept is unpenalized.
    """
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=ridge,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
    )
    model = estimator.fit(prepare_training_data(df, label, features, weight))
    return LinearModel(model.coefficients.toArray().tolist(), model.intercept)


def prepare_training_data(
    df: DataFrame,
    label: ColumnOrName,
    features: ColumnOrName = "features",
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Select ``features``, ``label`` and ``weight`` columns in the format that Spark ML estimators expect."""
    return df.select(
        array_to_vector(as_column(features)).alias("features"),
        as_column(label).cast("double").alias("label"),
        (lit(1.0) if weight is None else as_column(weight)).alias("weight"),
    )
