"""Anomaly scoring of flights against their route's typical path, altitude and timing.

Each route is split into sections along its great circle. A flight has three metrics per section: cross-track offset,
altitude and lost time (elapsed time beyond that needed to cover the net displacement at the flight's own speed).

Each flight is compared with a leave-one-out profile of its route. That profile is shrunk towards the profile of all
routes of similar length, which is in turn shrunk towards a fixed prior, so one formula works for any sample size.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    atan2,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log2,
    percentile,
    radians,
    rint,
    sequence,
    sign,
    sin,
    sqrt,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from aerolake.functions.geo import EARTH_RADIUS_KM, bearing, haversine_km
from aerolake.functions.text import SHARED_ADDRESS
from aerolake.operators.joins import broadcast_if_small
from aerolake.operators.sequences import time_block
from aerolake.plans.airports.network import ROUTE_KEY, extract_trips
from aerolake.plans.detail.facts import track_points
from aerolake.plans.tracks.flights import (
    MAX_GAP_SECONDS,
    MIN_FLYING_SPEED,
    is_jump,
    steps,
)
from aerolake.session import materialize_iteration


class MetricScale(NamedTuple):
    """A metric's ``resolution``, prior mean (``usual``), prior stddev (``spread``) and stddev floor (``least_spread``)."""

    resolution: int
    usual: float
    spread: float
    least_spread: float


METRIC_SCALES = {
    "offset_km": MetricScale(1, 0, 20, 8),
    "altitude": MetricScale(25, 8000, 4000, 400),
    "lost_seconds": MetricScale(10, 0, 60, 60),
}

NUM_SECTIONS = 10
ANOMALY_SCORE_THRESHOLD = 3.0

# Weight of the prior (the broader profile) when refining a profile, expressed as a number of flights.
PRIOR_FLIGHTS = 2

# A normal distribution's interquartile range in standard deviations.
IQR_PER_STDDEV = 1.349

# A flight matches a route if, a third of the way through, its bearing from the origin is this close to the course.
COURSE_TOLERANCE_DEGREES = 3.0

FLIGHT_KEY = ["icao24", "departed", "arrived", *ROUTE_KEY]


def score_flights(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per trip observed en route, with its deviations, a standardized ``score`` and a ``finding``.

    The finding names the largest deviation above three standard deviations: ``off_route``, ``off_level`` or
    ``holding``. Three findings take precedence: ``shared_address`` (multiple aircraft use the address), ``stopover``
    (the aircraft taxied en route where no airport is listed) and ``diversion`` (the flight deviated from its final
    route because it was following a busier route to ``intended_iata``).
    """
    columns = [
        "icao24",
        "time_position",
        "latitude",
        "longitude",
        "baro_altitude",
        "velocity",
        "on_ground",
    ]
    points = materialize_iteration(track_points(facts).select(*columns))
    sections = materialize_iteration(
        _compute_section_metrics(
            _build_flight_steps(points, extract_trips(points, airports), airports)
        )
    )

    priors = {
        f"usual_{name}": lit(scale.usual) for name, scale in METRIC_SCALES.items()
    }
    priors |= {
        f"spread_{name}": lit(scale.spread) for name, scale in METRIC_SCALES.items()
    }
    # Routes in the same length class differ in length by a factor of at most 1.4.
    profiled_df = sections.withColumns(
        {"length_class": floor(2 * log2("route_km")), **priors}
    )
    for peer_keys in (["length_class"], ROUTE_KEY):
        profiled_df = materialize_iteration(
            _refine_profile(profiled_df, [*peer_keys, "section"])
        )

    def deviation(name: str) -> Column:
        return col(name) - col(f"usual_{name}")

    def rms_z_score(name: str) -> Column:
        return coalesce(
            sqrt(avg(F.pow(deviation(name) / col(f"spread_{name}"), 2))), lit(0.0)
        )

    scores = {
        "off_route": rms_z_score("offset_km"),
        "off_level": rms_z_score("altitude"),
        "holding": greatest(
            F.max(deviation("lost_seconds") / col("spread_lost_seconds")), lit(0.0)
        ),
    }
    flights = profiled_df.groupBy(*FLIGHT_KEY, "route_km", "course").agg(
        *(
            F.sum(name).alias(name)
            for name in ("points", "ground_points", "lost_seconds")
        ),
        F.max(F.abs(deviation("offset_km"))).alias("max_offset_km"),
        F.max(F.abs(deviation("altitude"))).alias("max_altitude_gap"),
        *(score.alias(f"{name}_score") for name, score in scores.items()),
        F.min("early").alias("early"),
    )
    top_finding = greatest(
        *(
            struct(col(f"{name}_score").alias("score"), lit(name).alias("name"))
            for name in scores
        )
    )
    return _add_intended_destination(materialize_iteration(flights)).withColumns(
        {
            "departed": timestamp_seconds("departed"),
            "arrived": timestamp_seconds("arrived"),
            "score": top_finding["score"],
            "finding": when(col("icao24") == SHARED_ADDRESS, "shared_address")
            .when(col("ground_points") > 0, "stopover")
            .when(col("intended_iata").isNotNull(), "diversion")
            .when(top_finding["score"] > ANOMALY_SCORE_THRESHOLD, top_finding["name"])
            .otherwise("usual"),
        }
    )


def _refine_profile(sections: DataFrame, group_keys: list[str]) -> DataFrame:
    """Update each section's ``usual_*`` and ``spread_*`` priors with its group's leave-one-out mean and variance.

    Values are clipped to three IQR-based standard deviations from the median, so one outlier cannot mask another.
    The metrics have a fixed resolution and range, which bounds the memory needed for exact quartiles.
    """

    def join_group_stats(df: DataFrame, agg_exprs: list[Column]) -> DataFrame:
        return df.join(
            broadcast_if_small(
                materialize_iteration(df.groupBy(*group_keys).agg(*agg_exprs))
            ),
            group_keys,
        )

    train_values = {
        name: when(col("icao24") != SHARED_ADDRESS, col(name)) for name in METRIC_SCALES
    }
    stats_df = join_group_stats(
        sections,
        [
            percentile(x, [0.25, 0.5, 0.75]).alias(f"q_{name}")
            for name, x in train_values.items()
        ],
    )
    clipped_columns = {}
    for name, scale in METRIC_SCALES.items():
        q1, median, q3 = (col(f"q_{name}")[i] for i in range(3))
        max_deviation = ANOMALY_SCORE_THRESHOLD * greatest(
            (q3 - q1) / IQR_PER_STDDEV, lit(scale.least_spread)
        )
        clipped_value = least(
            greatest(name, median - max_deviation), median + max_deviation
        )
        clipped_columns[f"x_{name}"] = when(
            train_values[name].isNotNull(), clipped_value
        )
    moments = [
        array(count(x), F.sum(x), F.sum(F.pow(x, 2))).alias(f"sums_{x}")
        for x in clipped_columns
    ]
    stats_df = join_group_stats(stats_df.withColumns(clipped_columns), moments)

    posteriors = {}
    for name, scale in METRIC_SCALES.items():
        value, sums = col(f"x_{name}"), col(f"sums_x_{name}")
        peer_count, peer_sum, peer_sum_sq = (
            zeroifnull(sums[power]) - zeroifnull(F.pow(value, power))
            for power in range(3)
        )
        sum_sq_deviations = greatest(
            peer_sum_sq - peer_sum * peer_sum / greatest(peer_count, lit(1)), lit(0)
        )
        variance = (sum_sq_deviations + PRIOR_FLIGHTS * F.pow(f"spread_{name}", 2)) / (
            peer_count + PRIOR_FLIGHTS - sign(peer_count)
        )
        posteriors[f"usual_{name}"] = (
            peer_sum + PRIOR_FLIGHTS * col(f"usual_{name}")
        ) / (peer_count + PRIOR_FLIGHTS)
        posteriors[f"spread_{name}"] = greatest(sqrt(variance), lit(scale.least_spread))
    return stats_df.withColumns(posteriors).select(*sections.columns)


def _add_intended_destination(flights: DataFrame) -> DataFrame:
    """Add ``route_flights`` and, for off-route flights, the destination of the route followed as ``intended_iata``."""
    routes = materialize_iteration(
        flights.groupBy(*ROUTE_KEY, "route_km", "course").agg(
            count("*").alias("route_flights")
        )
    )
    flights = flights.join(
        broadcast_if_small(routes.select(*ROUTE_KEY, "route_flights")), ROUTE_KEY
    )
    candidate_routes = routes.select(
        "origin_iata", struct("route_flights", "destination_iata", "route_km", "course")
    )
    diversions = (
        flights.filter(col("off_route_score") > ANOMALY_SCORE_THRESHOLD)
        .join(
            broadcast_if_small(candidate_routes.toDF("origin_iata", "other")),
            "origin_iata",
        )
        .filter("other.route_flights > route_flights AND other.route_km > early.km")
        .filter(_is_on_course(col("other.course")) & ~_is_on_course(col("course")))
        .groupBy(*FLIGHT_KEY)
        .agg(F.max("other")["destination_iata"].alias("intended_iata"))
    )
    return flights.join(diversions, FLIGHT_KEY, "left").drop(
        "route_km", "course", "early"
    )


def _is_on_course(course: Column) -> Column:
    return cos(col("early.bearing") - course) >= cos(
        radians(lit(COURSE_TOLERANCE_DEGREES))
    )


def _build_flight_steps(
    points: DataFrame, flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return each flight's points with the ``previous`` point and the route's ``origin``, ``course`` and ``route_km``.

    The range join of points to flights is bucketed by time block. An aircraft's flights do not overlap and last from
    ten minutes to a day, which bounds both the flights per block and the points per flight.
    """
    airport_coords = broadcast_if_small(
        airports.select("iata", struct("latitude", "longitude"))
    )
    endpoints = (
        "origin.latitude",
        "origin.longitude",
        "destination.latitude",
        "destination.longitude",
    )
    flight_blocks = (
        flights.join(airport_coords.toDF("origin_iata", "origin"), "origin_iata")
        .join(
            airport_coords.toDF("destination_iata", "destination"), "destination_iata"
        )
        .withColumns(
            {
                "course": bearing(*endpoints),
                "route_km": greatest(haversine_km(*endpoints), lit(1)),
            }
        )
        .withColumn(
            "block", explode(sequence(time_block("departed"), time_block("arrived")))
        )
    )
    return (
        steps(points, ["latitude", "longitude", "velocity"])
        .withColumn("block", time_block())
        .join(flight_blocks.drop("seconds").hint("merge"), ["icao24", "block"])
        .filter("departed < time_position AND time_position < arrived")
    )


def _compute_section_metrics(flight_steps: DataFrame) -> DataFrame:
    """Aggregate metrics per flight and observed section. Position jumps are excluded from position-based metrics."""
    point = struct("time_position", "latitude", "longitude")
    projected_df = flight_steps.withColumns(
        {
            "here": _project_onto_route(point),
            "before": _project_onto_route(col("previous")),
            "sound": ~is_jump(col("previous"), point),
        }
    )
    raw_section = floor(NUM_SECTIONS * col("here.along") / col("route_km"))
    section = least(greatest(raw_section, lit(0)), lit(NUM_SECTIONS - 1))

    # Use the lower of a step's two speeds to suppress spikes. Skip long gaps, where the path flown is unknown.
    speed = least("velocity", "previous.velocity")
    is_valid_step = (
        col("sound") & (speed >= MIN_FLYING_SPEED) & (col("seconds") <= MAX_GAP_SECONDS)
    )

    def sum_valid_steps(value: Column) -> Column:
        return F.sum(when(is_valid_step, value))

    displacement_km = hypot(
        *(
            sum_valid_steps(col(f"here.{axis}") - col(f"before.{axis}"))
            for axis in ("along", "aside")
        )
    )
    lost_fraction = 1 - 1000 * displacement_km / sum_valid_steps(speed * col("seconds"))
    metrics = {
        "offset_km": F.median(when(col("sound"), col("here.aside"))),
        "altitude": F.median(
            when(col("baro_altitude").between(-500, 20_000), col("baro_altitude"))
        ),
        "lost_seconds": sum_valid_steps(col("seconds"))
        * greatest(lost_fraction, lit(0)),
    }
    offset_from_one_third = F.abs(expr("3 * time_position - 2 * departed - arrived"))
    return projected_df.groupBy(
        *FLIGHT_KEY, "route_km", "course", section.alias("section")
    ).agg(
        count("*").alias("points"),
        count_if(col("on_ground") & (col("velocity") < MIN_FLYING_SPEED)).alias(
            "ground_points"
        ),
        F.min(
            when(col("sound"), struct(offset_from_one_third, "here.km", "here.bearing"))
        ).alias("early"),
        *(
            (rint(metrics[name] / resolution) * resolution).alias(name)
            for name, (resolution, *_) in METRIC_SCALES.items()
        ),
    )


def _project_onto_route(point: Column) -> Column:
    """Return ``km`` and ``bearing`` from the origin, plus along-track (``along``) and cross-track (``aside``) distance."""
    endpoints = (
        "origin.latitude",
        "origin.longitude",
        point["latitude"],
        point["longitude"],
    )
    angular_distance = haversine_km(*endpoints) / EARTH_RADIUS_KM
    relative_bearing = bearing(*endpoints) - col("course")
    return struct(
        haversine_km(*endpoints).alias("km"),
        bearing(*endpoints).alias("bearing"),
        (
            EARTH_RADIUS_KM
            * atan2(
                sin(angular_distance) * cos(relative_bearing), cos(angular_distance)
            )
        ).alias("along"),
        (EARTH_RADIUS_KM * asin(sin(angular_distance) * sin(relative_bearing))).alias(
            "aside"
        ),
    )
