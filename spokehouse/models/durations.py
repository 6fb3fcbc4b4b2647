"""Predict ride duration from distance, start time, vehicle type and rider type."""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, hour, least, lit, log

from spokehouse.functions.measures import total_rides
from spokehouse.functions.times import (
    MAX_VALID_SECONDS,
    MIN_VALID_SECONDS,
    has_valid_duration,
    is_weekend,
    midnight,
    valid_minutes,
)
from spokehouse.models.features import (
    FitLimits,
    hinge_terms,
    daily_fourier_terms,
    capped_sample_weight,
    linear_score,
    round_to_nearest,
    with_distance,
    with_features,
)
from spokehouse.operators.lookups import Lookup
from spokehouse.schema import RIDER, VEHICLE
from spokehouse.sources.scratch import stage

_FEATURE_COLUMNS = (
    RIDER.label,
    VEHICLE.label,
    "log_km",
    "is_loop",
    "is_weekend",
    "hour",
)
_LOG_KM_KNOTS = (-1.55, -0.55, 0.55)
_HUBER_DELTA = 0.3
_FALLBACK_DURATION_MIN = 10.0


def _derive_trip_features(
    raw_trips: DataFrame, cutoff: date, limits: FitLimits
) -> DataFrame:
    started_at = col("started_at")
    return with_distance(raw_trips.where(has_valid_duration()), limits).withColumns(
        {
            "duration_min": valid_minutes(),
            "is_past": started_at < midnight(cutoff),
            "log_km": round_to_nearest(col("log_km"), 0.1),
            "is_weekend": is_weekend(started_at),
            "hour": hour(started_at),
        }
    )


def _featurize(ride_groups: DataFrame) -> DataFrame:
    numeric_features = [
        *hinge_terms(col("log_km"), _LOG_KM_KNOTS),
        col("log_km").isNull(),
        col("is_loop"),
        col("is_weekend"),
        *daily_fourier_terms(),
    ]
    return with_features(ride_groups, numeric_features, [RIDER.label, VEHICLE.label])


def _fit_robust_regression(train_groups: DataFrame) -> LinearRegressionModel:
    """Fit by least squares, then refit with Huber weights to downweight outliers such as detours and long stops."""
    regression = LinearRegression(weightCol="weight", solver="normal", regParam=1e-3)
    abs_residual = F.abs(col("label") - linear_score(regression.fit(train_groups)))
    return regression.fit(
        train_groups.withColumn(
            "weight", col("weight") / greatest(abs_residual, lit(_HUBER_DELTA))
        )
    )


def predict_durations(
    raw_trips: DataFrame, cutoff: date, limits: FitLimits = FitLimits()
) -> DataFrame:
    """Return actual and predicted minutes for valid rides on or after the cutoff, training on earlier rides.

    Effects on speed are multiplicative, so the model is linear in log duration.
    """
    rides = _derive_trip_features(raw_trips, cutoff, limits)
    holdout_rides = rides.where(~col("is_past"))
    ride_groups = stage(
        rides.groupBy("is_past", *_FEATURE_COLUMNS).agg(
            count("*").alias("rides"), avg(log("duration_min")).alias("label")
        )
    )
    train_groups = ride_groups.where("is_past")
    (num_rides,) = train_groups.agg(total_rides()).first()
    if num_rides == 0:
        return holdout_rides.select(
            "row_seq",
            "duration_min",
            lit(_FALLBACK_DURATION_MIN).alias("predicted_min"),
        )

    model = _fit_robust_regression(
        _featurize(train_groups).withColumn(
            "weight", capped_sample_weight(num_rides, limits)
        )
    )
    minutes = greatest(exp(linear_score(model)), lit(MIN_VALID_SECONDS / 60))
    predictions = _featurize(ride_groups.where(~col("is_past"))).select(
        *_FEATURE_COLUMNS,
        least(minutes, lit(MAX_VALID_SECONDS / 60)).alias("predicted_min")
    )
    prediction_lookup = Lookup(predictions, _FEATURE_COLUMNS, nulls_match=True)
    return prediction_lookup.attach(holdout_rides).select(
        "row_seq", "duration_min", "predicted_min"
    )
