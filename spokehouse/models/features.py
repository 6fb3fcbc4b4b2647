"""Feature engineering on raw trips for the per-ride models.

The models discretize their inputs, so rides fall into a bounded number of *groups* with identical features.
They train on these groups, weighted by ride count, and predict once per group. Every ride contributes, but
the cost of an iteration is independent of the number of rides.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    cos,
    greatest,
    lit,
    log,
    rint,
    sin,
    when,
    zeroifnull,
    zip_with,
)

from spokehouse.functions.geo import great_circle_m, is_valid_position
from spokehouse.schema import END, START

logger = logging.getLogger(__name__)

# A ride that ends within this distance of its start counts as a loop (round trip).
_LOOP_THRESHOLD_M = 50

_LABEL_HASH_BUCKETS = 128


@dataclass(frozen=True)
class FitLimits:
    """Caps on sample weight and distance that keep training robust without dropping any rides."""

    # A group's weight saturates at this fraction of all rides, so no single group can dominate the model.
    max_kind_share: float = 0.02
    # An end position this far from the start is treated as a GPS error, and the ride's distance as missing.
    max_distance_m: float = 30_000.0


def warn_if_not_converged(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    if iterations >= max_iterations:
        logger.warning(
            "The fit of %s was cut short by its limit of %d iterations",
            model_name,
            iterations,
        )


def with_distance(raw_trips: DataFrame, limits: FitLimits) -> DataFrame:
    """Add ``metres``, ``is_loop`` and ``log_km``, which is null for loops and trips with implausible coordinates."""
    has_valid_coords = is_valid_position(START.lat, START.lng) & is_valid_position(
        END.lat, END.lng
    )
    distance_m = col("metres")
    same_station = col(START.station_name) == col(END.station_name)
    return (
        raw_trips.withColumn(
            "metres",
            when(
                has_valid_coords, great_circle_m(START.lat, START.lng, END.lat, END.lng)
            ),
        )
        .withColumn(
            "is_loop",
            (same_station | (distance_m < _LOOP_THRESHOLD_M)).eqNullSafe(True),
        )
        .withColumn(
            "log_km",
            when(
                ~col("is_loop") & (distance_m < limits.max_distance_m),
                log(distance_m / 1000),
            ),
        )
    )


def round_to_nearest(value: Column, step: float) -> Column:
    return rint(value / step) * step


def capped_sample_weight(num_rides: int, limits: FitLimits) -> Column:
    """Return a group's sample weight: its ``rides`` count, soft-capped at ``max_kind_share`` of all rides."""
    return col("rides") / (1 + col("rides") / (limits.max_kind_share * num_rides))


def hinge_terms(value: Column, knots: Sequence[float]) -> list[Column]:
    """Return piecewise linear basis terms that let a linear model change slope at each knot."""
    return [value, *(greatest(value - knot, lit(0.0)) for knot in knots)]


def daily_fourier_terms() -> list[Column]:
    """Return Fourier terms of ``hour`` for daily seasonality, with enough harmonics to fit two rush-hour peaks."""
    return [
        trig_fn(col("hour") * (harmonic * math.tau / 24))
        for trig_fn in (sin, cos)
        for harmonic in (1, 2, 3)
    ]


def with_features(
    df: DataFrame, numeric_features: Sequence[Column], categorical_cols: Sequence[str]
) -> DataFrame:
    """Add a ``features`` vector column, filling null numeric features with 0.

    Categorical columns are hashed into a fixed number of buckets, so no vocabulary is collected and
    categories unseen in training need no special handling.
    """
    # Round first: the solvers standardize features, which would amplify floating-point noise such as sin(pi).
    vector = array_to_vector(
        array(
            *(
                round_to_nearest(zeroifnull(feature.cast("double")), 1e-6)
                for feature in numeric_features
            )
        )
    )
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="hashed_labels",
        numFeatures=_LABEL_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=["numbers", "hashed_labels"], outputCol="features"
    )
    return assembler.transform(hasher.transform(df.withColumn("numbers", vector))).drop(
        "numbers", "hashed_labels"
    )


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the linear predictor over ``features`` as a column expression, which avoids serializing the model."""
    terms = zip_with(
        vector_to_array("features"),
        lit(model.coefficients.toArray()),
        lambda x, weight: x * weight,
    )
    return aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
