"""Report-level models: expected speed, ground state classification and flight phase clustering."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    when,
)

from aerolake.functions.clock import instant
from aerolake.functions.columns import all_of, all_not_null
from aerolake.operators.quantiles import exact_quantiles
from aerolake.operators.ranking import top_per_key
from aerolake.plans.learning.regression import fit_least_squares
from aerolake.session import materialize, materialize_iteration

CEILING_METRES = 15_000

# Knot altitudes of the piecewise linear speed curve: the top of the terminal area and the start of the cruise levels.
SPEED_CURVE_KNOTS = (3000, 9000)

# Weight of the linear prior, in training rows. Small samples cover few flights, so the piecewise fit would overfit.
LINEAR_PRIOR_WEIGHT = 5000

# Valid range of each feature used for flight phase clustering.
PHASE_FEATURE_RANGES = {
    "baro_altitude": (0, CEILING_METRES),
    "velocity": (0, 340),
    "vertical_rate": (-50, 50),
}
CELLS_PER_STDDEV = 8

# Ground classifier features as (bin width, lower bound, upper bound). Values outside the bounds are clipped.
GROUND_FEATURE_BINS = {
    "velocity": (1, 0, 100),
    "baro_altitude": (100, -500, 5000),
    "vertical_rate": (1, -5, 5),
}


def compute_speed_residuals(facts: DataFrame, train_before: datetime) -> DataFrame:
    """Fit speed as a piecewise linear function of altitude and score facts ingested at or after ``train_before``.

    The piecewise fit is shrunk towards a linear fit, less so as the training set grows. A fact is flagged ``unusual``
    if its residual exceeds the 95th percentile of the scored residuals.
    """
    altitude = col("baro_altitude")
    is_valid = (
        ~col("on_ground")
        & all_not_null("velocity", "ingestion_ts")
        & altitude.between(0, CEILING_METRES)
    )
    train_df, test_df = _split_train_test(
        facts.filter(is_valid),
        ["seq", "icao24", "baro_altitude", "velocity"],
        train_before,
    )

    train_count = train_df.count()
    expected = lit(0.0)
    if train_count:
        hinge_terms = [
            greatest(altitude - knot, lit(0.0)) for knot in SPEED_CURVE_KNOTS
        ]
        linear_fit, piecewise_fit = (
            fit_least_squares(train_df, features, "velocity")
            for features in ([altitude], [altitude, *hinge_terms])
        )
        expected = linear_fit + (piecewise_fit - linear_fit) * (
            train_count / (train_count + LINEAR_PRIOR_WEIGHT)
        )
    test_df = (test_df if train_count else test_df.limit(0)).withColumns(
        {"expected_velocity": expected, "residual": col("velocity") - expected}
    )
    threshold = (
        exact_quantiles(test_df, [], "residual", {"p95": 0.95}).select("p95").scalar()
    )
    return test_df.withColumn("unusual", col("residual") > threshold)


def classify_ground_state(facts: DataFrame, train_before: datetime) -> DataFrame:
    """Predict ``on_ground`` from speed, altitude and vertical rate for facts ingested at or after ``train_before``.

    Earlier facts are aggregated into a fixed grid in one pass. The decision tree is trained on the count-weighted
    grid cells, so its input size is bounded regardless of data volume.
    """
    valid_df = facts.filter(all_not_null("velocity", "ingestion_ts", "on_ground"))
    train_df, test_df = _split_train_test(
        valid_df, ["seq", "icao24", "on_ground", *GROUND_FEATURE_BINS], train_before
    )
    binned_features = [
        _bin_feature(name, *bin_spec).alias(name)
        for name, bin_spec in GROUND_FEATURE_BINS.items()
    ]
    cells = materialize(
        train_df.groupBy(
            *binned_features, col("on_ground").cast("double").alias("label")
        ).count()
    )

    if cells.select("label").distinct().count() < 2:
        test_df = test_df.limit(0).withColumn("ground_probability", lit(0.0))
    else:
        classifier = DecisionTreeClassifier(
            weightCol="count",
            maxDepth=4,
            maxBins=128,
            minWeightFractionPerNode=0.005,
            seed=1,
        )
        model = classifier.fit(
            cells.withColumn("features", array_to_vector(array(*GROUND_FEATURE_BINS)))
        )
        predictions = model.transform(
            test_df.withColumn("features", array_to_vector(array(*binned_features)))
        )
        test_df = predictions.withColumn(
            "ground_probability", vector_to_array(col("probability"))[1]
        )
    predicted_ground = (col("ground_probability") >= 0.5).alias("predicted_ground")
    return test_df.select(
        "seq", "icao24", "on_ground", "ground_probability", predicted_ground
    )


def cluster_flight_phases(facts: DataFrame, num_phases: int = 5) -> DataFrame:
    """Cluster airborne facts by standardized altitude, speed and vertical rate, ordering ``phase`` by mean altitude.

    Facts are pre-aggregated into small grid cells in one pass and k-means runs on the weighted cell means, so every
    fact contributes without being rescanned on each iteration. Each fact is then assigned to its nearest centroid.
    """
    in_range = all_of(
        col(name).between(*bounds) for name, bounds in PHASE_FEATURE_RANGES.items()
    )
    airborne_df = materialize_iteration(
        facts.filter(~col("on_ground") & in_range).select(
            "seq", "icao24", *PHASE_FEATURE_RANGES
        )
    )
    moments = airborne_df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in PHASE_FEATURE_RANGES)
    ).first()
    scaled_features = [
        (col(name) - (mean or 0.0)) / (stddev or 1.0)
        for name, (mean, stddev) in zip(PHASE_FEATURE_RANGES, moments)
    ]

    centroids = _fit_centroids(airborne_df, scaled_features, num_phases)
    distances = array(
        *(
            sum(
                F.pow(feature - coord, 2)
                for feature, coord in zip(scaled_features, centroid)
            )
            for centroid in centroids
        )
    )
    clustered_df = airborne_df.withColumn(
        "group", array_position(distances, array_min(distances))
    )
    mean_altitudes = (
        clustered_df.groupBy("group")
        .agg(avg("baro_altitude").alias("altitude"))
        .collect()
    )
    cluster_order = [
        row.group
        for row in sorted(mean_altitudes, key=lambda row: (row.altitude, row.group))
    ] or [0]
    return clustered_df.withColumn(
        "phase", (array_position(lit(cluster_order), col("group")) - 1).cast("int")
    ).drop("group")


def _fit_centroids(
    df: DataFrame, scaled_features: list[Column], k: int
) -> list[list[float]]:
    """Return the k-means centroids. With at most ``k`` grid cells, skip clustering and use data points as centroids."""
    cell = array(
        *(floor(feature * CELLS_PER_STDDEV) for feature in scaled_features)
    ).alias("cell")
    agg_exprs = [
        array(*map(avg, scaled_features)).alias("point"),
        count("*").alias("weight"),
    ]
    cells = materialize(df.groupBy(cell).agg(*agg_exprs))
    if cells.count() <= k:
        points = top_per_key(
            df.select(cell, array(*scaled_features).alias("point")).distinct(),
            ["cell"],
            ["point"],
            k,
        )
        return [row.point for row in points.orderBy("rank_no", "point").take(k)] or [
            [0.0] * len(scaled_features)
        ]
    features_df = cells.withColumn("features", array_to_vector(col("point")))
    model = KMeans(k=k, weightCol="weight", maxIter=50, tol=0.005, seed=1).fit(
        features_df
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _split_train_test(
    facts: DataFrame, columns: list[str], train_before: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split facts into train and test sets by ingestion time, materializing so upstream deduplication runs once."""
    flagged_df = materialize_iteration(
        facts.select(
            *columns, (col("ingestion_ts") < instant(train_before)).alias("training")
        )
    )
    return flagged_df.filter("training").drop("training"), flagged_df.filter(
        "NOT training"
    ).drop("training")


def _bin_feature(name: str, bin_width: int, lower: int, upper: int) -> Column:
    """Clip a feature to its bounds and return its bin index. Nulls get a separate bin below the lower bound."""
    bin_index = floor(least(greatest(name, lit(lower)), lit(upper)) / bin_width)
    return (
        when(col(name).isNull(), lower // bin_width - 1)
        .otherwise(bin_index)
        .cast("double")
    )
