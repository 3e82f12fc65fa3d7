"""Forecast airport traffic one hour ahead."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit

from aerolake.functions.clock import instant
from aerolake.plans.learning.regression import fit_least_squares
from aerolake.session import materialize

LAGS = (1, 2, 3)
LEVEL_HOURS = 24


def forecast_next_hour(series: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Return the ``actual`` count and ``forecast`` for each hour of a gap-filled series from ``train_cutoff`` onwards.

    One linear model is shared by all airports, since most have too little traffic to train their own. Its features are
    an airport's last three counts and trailing 24-hour mean, so it only uses data from before the predicted hour.
    """
    airport_window = Window.partitionBy("airport_iata").orderBy("hour")
    features = {f"lag_{lag}": F.lag("actual", lag).over(airport_window) for lag in LAGS}
    features["level"] = avg("actual").over(airport_window.rowsBetween(-LEVEL_HOURS, -1))
    features_df = materialize(
        series.withColumnRenamed("unique_aircraft", "actual").withColumns(features)
    )

    is_train = col("hour") < instant(train_cutoff)
    train_df = features_df.filter(is_train).dropna()
    prediction = (
        col("lag_1")
        if train_df.isEmpty()
        else fit_least_squares(train_df, [*map(col, features)], "actual")
    )
    forecast = greatest(prediction, lit(0.0)).alias("forecast")
    return features_df.filter(~is_train).select(
        "airport_iata", "hour", "actual", forecast
    )
