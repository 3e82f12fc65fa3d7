"""Least-squares regression that returns its prediction as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

# Too small to bias the fit; it only keeps the normal equations solvable when features are constant or collinear.
RIDGE_PENALTY = 1e-6


def fit_least_squares(
    train_df: DataFrame, feature_cols: Sequence[Column], label_col: str
) -> Column:
    """Regress ``label_col`` on ``feature_cols`` with an intercept in one pass and return the prediction expression."""
    features = array_to_vector(
        array(*(feature.cast("double") for feature in feature_cols))
    )
    assembled_df = train_df.select(
        features.alias("features"), col(label_col).cast("double").alias("label")
    )
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(assembled_df)
    return sum(
        (
            feature * float(weight)
            for feature, weight in zip(feature_cols, model.coefficients)
        ),
        lit(model.intercept),
    )
