"""Test models for holdout accuracy, robustness to outliers and missing data, and data leakage."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, when

from spokehouse.functions.times import midnight
from spokehouse.models import demand, destinations, durations, membership, station_types
from spokehouse.queries import predictions
from spokehouse.queries.predictions import DELIVERY_CUTOFF, WAREHOUSE_CUTOFF
from spokehouse.sources.tables import read_table, read_tables
from tests.support import (
    ALL_DATA_FIXTURES,
    assert_rows,
    read_trips_with_known_stations,
    read_rows,
    table,
    valid_seconds,
)

MIN_TRAINING_ROWS = 5000
parametrize_all_datasets = pytest.mark.parametrize(
    "data_dir", ALL_DATA_FIXTURES, indirect=True
)


def split_at_cutoff(cutoff, trips: list[dict]) -> tuple[list[dict], list[dict]]:
    dated_trips = [trip for trip in trips if trip["started_at"]]
    cutoff_ts = datetime.combine(cutoff, time())
    return [trip for trip in dated_trips if trip["started_at"] < cutoff_ts], [
        t for t in dated_trips if t["started_at"] >= cutoff_ts
    ]


def overwrite_column_from_cutoff(cutoff, trips, column: str, value):
    return trips.withColumn(
        column,
        when(col("started_at") >= midnight(cutoff), value).otherwise(col(column)),
    )


def area_under_curve(scored_rows: list) -> float:
    is_member = np.array([row.member_casual == "member" for row in scored_rows])
    member_ranks = pd.Series([row.member_score for row in scored_rows]).rank()[
        is_member
    ]
    return (member_ranks.mean() - (is_member.sum() + 1) / 2) / (~is_member).sum()


@parametrize_all_datasets
def test_demand_forecast_beats_recent_station_mean_baseline(spark, data_dir):
    results = predictions.forecast_station_demand(spark, data_dir).collect()
    known_stations = set()
    for side, time_column, target_column in (
        ("start", "started_at", "departures"),
        ("end", "ended_at", "arrivals"),
    ):
        events = [
            (trip[f"{side}_station_id"], trip[time_column])
            for trip in read_rows(data_dir, "trips")
        ]
        event_days = [
            (station, (ts.date() - WAREHOUSE_CUTOFF).days)
            for station, ts in events
            if ts and station != "-1"
        ]
        known_stations |= {station for station, day in event_days if day < 0}
        daily_counts, recent_counts = Counter(event_days), Counter(
            station for station, day in event_days if -28 <= day < 0
        )
        observed = np.array(
            [
                daily_counts[row.station_id, (row.ride_date - WAREHOUSE_CUTOFF).days]
                for row in results
            ]
        )
        forecast = np.array(
            [row[f"forecast_{target_column}"] for row in results], float
        )
        assert [row[target_column] for row in results] == list(observed)
        assert np.isfinite(forecast).all() and (forecast >= 0).all()
        if len(event_days) >= MIN_TRAINING_ROWS:
            baseline = np.array([recent_counts[row.station_id] / 28 for row in results])
            assert ((forecast - observed) ** 2).sum() < (
                (baseline - observed) ** 2
            ).sum()
    expected_keys = [
        (station, WAREHOUSE_CUTOFF + timedelta(day))
        for station in sorted(known_stations)
        for day in range(14)
    ]
    assert sorted(row[:2] for row in results) == expected_keys


def test_demand_forecast_ignores_post_cutoff_data(spark, awkward_data):
    trips = read_table(spark, awkward_data, "trips")
    cutoff_ts = midnight(WAREHOUSE_CUTOFF)
    masked_trips = trips.withColumns(
        {
            name: when(col(name) < cutoff_ts, col(name))
            for name in ("started_at", "ended_at")
        }
    )
    full_forecast, masked_forecast = (
        demand.backtest_forecast(df, WAREHOUSE_CUTOFF).drop("departures", "arrivals")
        for df in (trips, masked_trips)
    )
    assert_rows(full_forecast, masked_forecast.collect())


def test_demand_forecast_uses_prior_year_history_with_or_without_recent_data(spark):
    def compute_mean_forecast(*periods: tuple[range, int]) -> float:
        day_offsets = [
            day
            for day_range, daily_rides in periods
            for day in day_range
            for _ in range(daily_rides)
        ]
        start_times = [
            datetime.combine(WAREHOUSE_CUTOFF, time(9)) + timedelta(day)
            for day in day_offsets
        ]
        trips = table(
            spark,
            "trips",
            [{"start_station_id": "A", "started_at": ts} for ts in start_times],
        )
        return (
            demand.backtest_forecast(trips, WAREHOUSE_CUTOFF)
            .agg(avg("forecast_departures"))
            .first()[0]
        )

    recent_period = (range(-56, 0), 10)
    prior_year_period = (range(-420, -364), 14)
    assert compute_mean_forecast(prior_year_period) == pytest.approx(14)
    assert compute_mean_forecast(recent_period, prior_year_period) != pytest.approx(
        10, abs=0.01
    )


def test_clustering_logs_when_max_iterations_is_reached(spark, awkward_data, caplog):
    station_types.cluster_stations(
        read_table(spark, awkward_data, "trips"), max_iterations=1
    )
    assert "limit of 1 iterations" in caplog.text


@parametrize_all_datasets
def test_predicted_durations_beat_median_baseline(spark, data_dir):
    training, holdout = split_at_cutoff(
        DELIVERY_CUTOFF, list(filter(valid_seconds, read_rows(data_dir, "raw_trips")))
    )
    results = predictions.predict_trip_duration(spark, data_dir).collect()
    assert sorted(row[:2] for row in results) == sorted(
        (trip["row_seq"], valid_seconds(trip) / 60) for trip in holdout
    )
    assert all(1 <= row.predicted_min <= 1440 for row in results)
    if len(training) >= MIN_TRAINING_ROWS:
        log_observed, log_predicted = np.log([row[1:] for row in results]).T
        median = np.median([valid_seconds(trip) / 60 for trip in training])
        assert (
            np.abs(log_predicted - log_observed).mean()
            <= 0.7 * np.abs(np.log(median) - log_observed).mean()
        )


def test_predicted_durations_ignore_holdout_end_times(spark, awkward_data):
    trips = read_table(spark, awkward_data, "raw_trips")
    short_ride_predictions, long_ride_predictions = (
        durations.predict_durations(
            overwrite_column_from_cutoff(
                DELIVERY_CUTOFF,
                trips,
                "ended_at",
                col("started_at") + timedelta(minutes=minutes),
            ),
            DELIVERY_CUTOFF,
        ).drop("duration_min")
        for minutes in (2, 200)
    )
    assert_rows(short_ride_predictions, long_ride_predictions.collect())


@parametrize_all_datasets
def test_member_scores_separate_members_from_casual_riders(spark, data_dir):
    labelled_trips = [
        trip
        for trip in read_rows(data_dir, "raw_trips")
        if trip["member_casual"] in ("member", "casual")
    ]
    training, holdout = split_at_cutoff(DELIVERY_CUTOFF, labelled_trips)
    results = predictions.score_membership_leads(spark, data_dir).collect()
    assert sorted(row[:2] for row in results) == sorted(
        (trip["row_seq"], trip["member_casual"]) for trip in holdout
    )
    member_ride_count = sum(trip["member_casual"] == "member" for trip in training)
    for row in results:
        assert 0 <= row.member_score <= 1
        assert row.is_lead == (
            row.member_casual == "casual"
            and row.member_score >= member_ride_count / len(training)
        )
    if len(training) >= MIN_TRAINING_ROWS:
        assert area_under_curve(results) >= 0.7


def test_member_scores_ignore_holdout_labels(spark, awkward_data):
    trips = read_table(spark, awkward_data, "raw_trips")
    member_rows, casual_rows = (
        membership.score_leads(
            overwrite_column_from_cutoff(
                DELIVERY_CUTOFF, trips, "member_casual", label
            ),
            DELIVERY_CUTOFF,
        )
        .orderBy("row_seq")
        .collect()
        for label in ("member", "casual")
    )
    assert member_rows and [row.member_score for row in member_rows] == pytest.approx(
        [row.member_score for row in casual_rows]
    )


def test_ride_models_are_robust_to_duplicated_outlier(spark, sample_data):
    trips = read_table(spark, sample_data, "raw_trips")
    outlier = {
        "started_at": datetime(2024, 6, 1, 14),
        "ended_at": datetime(2024, 6, 1, 15),
        "member_casual": "member",
    }
    outlier |= {
        "rideable_type": "electric_bike",
        "start_lat": 40,
        "start_lng": 7,
        "end_lat": 40.01,
        "end_lng": 7,
    }
    duplicates = table(
        spark,
        "raw_trips",
        [outlier | {"row_seq": -i} for i in range(trips.count() // 2)],
    )
    mean_abs_log_error = avg(F.abs(log(col("predicted_min") / col("duration_min"))))
    baseline_error, error_with_outliers = (
        durations.predict_durations(df, DELIVERY_CUTOFF)
        .agg(mean_abs_log_error)
        .first()[0]
        for df in (trips, trips.union(duplicates))
    )
    assert error_with_outliers <= 1.15 * baseline_error
    assert (
        area_under_curve(
            membership.score_leads(trips.union(duplicates), DELIVERY_CUTOFF).collect()
        )
        >= 0.7
    )


@pytest.mark.parametrize("training_rides", [0, 1])
def test_ride_models_handle_empty_or_single_row_training_set(spark, training_rides):
    start_times = [datetime(2024, 9, 1), *[datetime(2024, 1, 1)] * training_rides]
    rides = [
        {
            "row_seq": i,
            "member_casual": "casual",
            "started_at": ts,
            "ended_at": ts + timedelta(minutes=7),
        }
        | {"start_station_id": f"S{i}", "end_station_id": "E"}
        for i, ts in enumerate(start_times)
    ]
    raw_trips = table(spark, "raw_trips", rides)
    trips = table(spark, "trips", rides)
    assert (
        1
        <= durations.predict_durations(raw_trips, DELIVERY_CUTOFF).first().predicted_min
        <= 1440
    )
    assert (
        0
        <= membership.score_leads(raw_trips, DELIVERY_CUTOFF).first().member_score
        <= 1
    )
    predicted_destinations = destinations.predict_destinations(
        trips, table(spark, "stations", []), DELIVERY_CUTOFF
    )
    assert predicted_destinations.first().predicted_ids == ["E"] * training_rides


@parametrize_all_datasets
def test_predicted_destinations_beat_popularity_baseline(spark, data_dir):
    training, holdout = split_at_cutoff(
        WAREHOUSE_CUTOFF, read_trips_with_known_stations(data_dir)
    )
    results = predictions.predict_destination(spark, data_dir).collect()
    columns = ("ride_id", "started_at", "start_station_id", "end_station_id")
    assert Counter(row[:4] for row in results) == Counter(
        tuple(trip[name] for name in columns) for trip in holdout
    )
    destination_counts = Counter(trip["end_station_id"] for trip in training)
    for row in results:
        assert (
            len(row.predicted_ids)
            == len(set(row.predicted_ids) & set(destination_counts))
            == min(5, len(destination_counts))
        )
        assert row.is_hit == (row.end_station_id in row.predicted_ids)
    if len(training) >= MIN_TRAINING_ROWS:
        top_destinations = dict(destination_counts.most_common(5))
        assert sum(row.is_hit for row in results) >= 1.4 * sum(
            row.end_station_id in top_destinations for row in results
        )


def test_predicted_destinations_ignore_holdout_end_stations(spark, awkward_data):
    trips, stations = read_tables(spark, awkward_data, "trips", "stations")
    first_predictions, second_predictions = (
        destinations.predict_destinations(
            overwrite_column_from_cutoff(
                WAREHOUSE_CUTOFF, trips, "end_station_id", end_id
            ),
            stations,
            WAREHOUSE_CUTOFF,
        ).drop("end_station_id", "is_hit")
        for end_id in ("P", "813")
    )
    assert_rows(first_predictions, second_predictions.collect())


@parametrize_all_datasets
def test_stations_are_assigned_to_nearest_centroid(spark, data_dir):
    hourly_counts = defaultdict(lambda: np.zeros(48))
    for trip in read_rows(data_dir, "trips"):
        if trip["started_at"] and trip["start_station_id"] != "-1":
            hourly_counts[trip["start_station_id"]][
                trip["started_at"].hour + 24 * (trip["started_at"].weekday() >= 5)
            ] += 1
    results = sorted(predictions.cluster_station_profiles(spark, data_dir).collect())
    assert [row[:2] for row in results] == [
        (station, hourly_counts[station].sum()) for station in sorted(hourly_counts)
    ]
    assert {row.cluster_no for row in results} == set(range(4) if hourly_counts else ())

    cluster_totals = defaultdict(lambda: np.zeros(48))
    for row in results:
        cluster_totals[row.cluster_no] += hourly_counts[row.station_id]
    for row in results:
        profile = hourly_counts[row.station_id] / row.departures
        distances = {
            cluster: np.linalg.norm(profile - totals / totals.sum())
            for cluster, totals in cluster_totals.items()
        }
        assert row.weekend_share == pytest.approx(profile[24:].sum())
        assert row.centre_distance == pytest.approx(distances[row.cluster_no], abs=1e-9)
        assert row.centre_distance <= min(distances.values()) + 1e-9


@pytest.mark.parametrize("profiles", [1, 3, 4])
def test_clustering_assigns_one_cluster_per_distinct_profile_up_to_k(spark, profiles):
    rides = [
        {
            "start_station_id": f"{hour}-{station}",
            "started_at": datetime(2024, 5, 1, hour),
        }
        for hour in range(profiles)
        for station in range(1, 200 if hour == 0 else 3)
        for _ in range(station % 3 + 1)
    ]
    results = station_types.cluster_stations(table(spark, "trips", rides)).collect()
    assert len({row.cluster_no for row in results}) == profiles
    assert len({(row.station_id[0], row.cluster_no) for row in results}) == profiles


def test_empty_kmeans_clusters_are_repopulated(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(
        KMeansModel,
        "transform",
        lambda _, stations: stations.withColumn("cluster_no", lit(0)),
    )
    clustered_stations = predictions.cluster_station_profiles(spark, awkward_data)
    assert_rows(
        clustered_stations.select("cluster_no").distinct(), [(0,), (1,), (2,), (3,)]
    )
