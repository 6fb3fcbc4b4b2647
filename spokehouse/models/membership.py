"""Identify casual rides that resemble member rides as leads for a trial membership offer."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    hour,
    lit,
    log,
    when,
    zeroifnull,
)

from spokehouse.functions.measures import is_casual, is_member, sum_where, total_rides
from spokehouse.functions.times import is_weekend, midnight, valid_minutes
from spokehouse.models.features import (
    FitLimits,
    hinge_terms,
    daily_fourier_terms,
    capped_sample_weight,
    linear_score,
    warn_if_not_converged,
    round_to_nearest,
    with_distance,
    with_features,
)
from spokehouse.operators.lookups import Lookup
from spokehouse.schema import RIDER, VEHICLE
from spokehouse.sources.scratch import stage

_FEATURE_COLUMNS = (
    VEHICLE.label,
    "log_km",
    "slowness",
    "is_loop",
    "is_weekend",
    "hour",
)
_FALLBACK_MEMBER_SHARE = 0.5

# Log of a typical ride's pace in minutes per kilometre.
_TYPICAL_LOG_PACE = 1.8

# L2 regularization strength, in rides: a category needs a few rides before it influences the score.
_PRIOR_RIDES = 2.0


def _derive_trip_features(
    raw_trips: DataFrame, cutoff: date, limits: FitLimits
) -> DataFrame:
    started_at = col("started_at")
    labelled_trips = raw_trips.where(
        (is_member() | is_casual()) & started_at.isNotNull()
    )
    # Fall back to duration alone when the distance is missing.
    centred_log_pace = log(valid_minutes()) - zeroifnull("log_km") - _TYPICAL_LOG_PACE
    return with_distance(labelled_trips, limits).withColumns(
        {
            "is_past": started_at < midnight(cutoff),
            "slowness": round_to_nearest(centred_log_pace, 0.1),
            "log_km": round_to_nearest(col("log_km"), 1.0),
            "is_weekend": is_weekend(started_at),
            "hour": hour(started_at),
        }
    )


def _featurize(feature_groups: DataFrame) -> DataFrame:
    log_km = col("log_km")
    centred_log_pace = col("slowness")
    numeric_features = [
        *hinge_terms(when(log_km.isNotNull(), centred_log_pace), (-0.55, 0.55)),
        *hinge_terms(log_km, (0.0,)),
        when(log_km.isNull(), centred_log_pace),
        log_km.isNull(),
        centred_log_pace.isNull(),
        col("is_loop"),
        col("is_weekend"),
        *(
            when(col("is_weekend") == on_weekend, term)
            for on_weekend in (False, True)
            for term in daily_fourier_terms()
        ),
    ]
    return with_features(feature_groups, numeric_features, [VEHICLE.label])


def _flag_leads(scored_rides: DataFrame, member_share: float) -> DataFrame:
    is_lead = is_casual() & (col("member_score") >= member_share)
    return scored_rides.select(
        "row_seq", RIDER.label, "member_score", is_lead.alias("is_lead")
    )


def score_leads(
    raw_trips: DataFrame,
    cutoff: date,
    limits: FitLimits = FitLimits(),
    max_iterations: int = 100,
) -> DataFrame:
    """Predict the probability that each ride on or after the cutoff is a member ride.

    Fits a logistic regression on earlier rides using pace, distance, time of week and vehicle type.
    A casual ride is a lead if its score is at least the base rate, the member share of the training rides.
    Logs a warning if the fit reaches ``max_iterations`` without converging.
    """
    rides = _derive_trip_features(raw_trips, cutoff, limits)
    rides_to_score = rides.where(~col("is_past"))
    feature_groups = stage(
        rides.groupBy("is_past", *_FEATURE_COLUMNS).agg(
            count("*").alias("rides"), count_if(is_member()).alias("by_members")
        )
    )
    training_groups = feature_groups.where("is_past")
    ride_count, member_ride_count = training_groups.agg(
        total_rides(), sum_where("by_members")
    ).first()
    member_share = (
        member_ride_count / ride_count if ride_count else _FALLBACK_MEMBER_SHARE
    )
    if member_ride_count in (0, ride_count):
        return _flag_leads(
            rides_to_score.withColumn("member_score", lit(member_share)), member_share
        )

    training_examples = (
        _featurize(training_groups)
        .selectExpr(
            "*",
            "stack(2, 1D, by_members, 0D, rides - by_members) AS (label, with_label)",
        )
        .where(col("with_label") > 0)
        .withColumn(
            "weight",
            capped_sample_weight(ride_count, limits) * col("with_label") / col("rides"),
        )
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_RIDES / ride_count,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    model = regression.fit(training_examples)
    warn_if_not_converged(
        "member scores", model.summary.totalIterations, max_iterations
    )
    probability = 1 / (1 + exp(-linear_score(model)))
    scores = _featurize(feature_groups.where(~col("is_past"))).select(
        *_FEATURE_COLUMNS, probability.alias("member_score")
    )
    return _flag_leads(
        Lookup(scores, _FEATURE_COLUMNS, nulls_match=True).attach(rides_to_score),
        member_share,
    )
