"""Test the code paths that only run on large datasets and the query plan properties needed at scale."""

import random
import re
import statistics
from collections import Counter

import pytest

from spokehouse.operators.lookups import BROADCAST_LIMIT_SETTING, Lookup
from spokehouse.operators.medians import compute_exact_medians
from spokehouse.plans.dashboards import refresh_trip_model
from spokehouse.queries import (
    cleaning,
    cleaning_sql,
    dashboards,
    dashboards_sql,
    network,
    network_sql,
)
from spokehouse.queries.targets import read_warehouse_tables
from spokehouse.sources.scratch import stage
from spokehouse.sources.table_store import TableStore
from spokehouse.sources.tables import create_metadata_table, read_tables
from tests.support import assert_matches_sql, assert_rows, settings

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
SALTED_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": False}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (cleaning.build_star_schema, cleaning_sql.BUILD_STAR_SCHEMA),
        (cleaning.repeated_ride_ids, cleaning_sql.REPEATED_RIDE_IDS),
        (cleaning.snap_to_nearest_station, cleaning_sql.SNAP_TO_NEAREST_STATION),
        (dashboards.refresh_trip_model, dashboards_sql.REFRESH_TRIP_MODEL),
        (network.station_idle_gaps, network_sql.STATION_IDLE_GAPS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
@pytest.mark.parametrize("hot_keys", [{}, SALTED_JOIN_CONF], ids=["adaptive", "salted"])
def test_query_matches_sql_with_broadcast_disabled(
    spark, awkward_data, query, sql, hot_keys
):
    with settings(
        spark,
        NO_BROADCAST_CONF
        | hot_keys
        | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        assert_matches_sql(query(spark, awkward_data), sql, awkward_data)


@pytest.mark.parametrize(
    "query", [network.station_flow_centrality, network.travel_time_from_hub]
)
def test_graph_results_are_unchanged_with_broadcast_disabled(
    spark, awkward_data, query
):
    expected = query(spark, awkward_data).collect()
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows(query(spark, awkward_data), expected)


def test_lookup_is_broadcast_only_below_threshold(spark, sample_data, capsys):
    trips, stations = read_tables(spark, sample_data, "trips", "stations")
    assert "BroadcastHashJoin" in get_query_plan(
        Lookup(stations, ["station_id"]).attach(trips, ["end_station_id"]), capsys
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in get_query_plan(
            Lookup(stations, ["station_id"]).attach(trips, ["end_station_id"]), capsys
        )


def test_shuffled_lookup_uses_aqe_skew_join(spark, capsys):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        joined_df = Lookup(skewed_df.groupBy("key").count(), ["key"]).attach(skewed_df)
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize(
    ("hot_key", "nulls_match"), [("0", False), ("NULL", False), ("NULL", True)]
)
def test_hot_key_is_spread_across_partitions_without_aqe(spark, hot_key, nulls_match):
    skewed_df = spark.range(60_000, numPartitions=33).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    int_key_counts = skewed_df.selectExpr("int(key) AS key").groupBy("key").count()
    with settings(
        spark,
        NO_BROADCAST_CONF
        | {"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False},
    ):
        joined_df = Lookup(int_key_counts, ["key"], nulls_match).attach(skewed_df)
        results = joined_df.selectExpr("count", "spark_partition_id()").collect()
    assert joined_df.columns == ["key", "count"]
    hot_key_count = 20_000 if hot_key == "0" or nulls_match else None
    assert Counter(count for count, _ in results) == {1: 40_000, hot_key_count: 20_000}
    assert max(Counter(partition for _, partition in results).values()) < 8_000


@pytest.mark.parametrize(
    "query",
    [
        cleaning.delivery_quality_report,
        cleaning.raw_column_profile,
        cleaning.snap_to_nearest_station,
        dashboards.key_findings_report,
        dashboards.sliced_station_views,
        dashboards.warehouse_integrity_audit,
        network.daily_dock_out_exposure,
        network.station_flow_matrix,
        network.station_idle_gaps,
    ],
)
def test_query_plans_have_no_cross_joins_or_python_udfs(
    spark, sample_data, query, capsys
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas",
        get_query_plan(query(spark, sample_data), capsys),
    )


def test_scans_prune_unused_columns(spark, sample_data, capsys):
    plan = get_query_plan(dashboards.station_ride_share(spark, sample_data), capsys)
    assert "ReadSchema: struct<start_station_id:string>" in plan


def test_month_filter_prunes_trip_model_partitions(
    spark, awkward_data, tmp_path, capsys
):
    trip_model = refresh_trip_model(
        read_warehouse_tables(spark, awkward_data),
        TableStore(spark, str(tmp_path)),
        "by_month",
    )
    march_trips = spark.sql(
        "SELECT * EXCEPT (start_month) FROM by_month.trip_model WHERE start_month = '2024-03-01'"
    )
    assert re.search(
        r"PartitionFilters: .*start_month#\d+ = 2024-03-01",
        get_query_plan(march_trips, capsys),
    )
    assert_rows(march_trips, trip_model.where("month(started_at) = 3").collect())


def test_top_routes_applies_window_group_limit_before_shuffle(
    spark, sample_data, capsys
):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(network.top_routes(spark, sample_data), capsys),
    )


def test_medians_are_exact_when_groups_exceed_max_sorted_rows(spark):
    rng = random.Random(3)
    groups = {
        "cloud": [43.5 + rng.gauss(0, 1e-5) for _ in range(3000)] + [-90.0, 90.0],
        "two clouds": [rng.gauss(mean, 1e-9) for mean in (1, 2) for _ in range(500)],
        "mostly one value": [7.0] * 999 + [rng.random() * 14 for _ in range(100)],
        "single": [-3.0],
    }
    rows = [
        (name, value, weight)
        for name, values in groups.items()
        for value, weight in Counter(values).items()
    ]
    histogram = stage(
        create_metadata_table(spark, rows, "name STRING, value DOUBLE, weight BIGINT")
    )
    medians = dict(
        compute_exact_medians(histogram, ["name"], max_sorted_rows=20).collect()
    )
    assert medians == {
        name: statistics.median(values) for name, values in groups.items()
    }
