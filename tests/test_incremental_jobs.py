"""Test that merges and streams are idempotent across retries and restarts. Their results are checked against SQL."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spokehouse.operators.lookups import BROADCAST_LIMIT_SETTING, BROADCAST_ROWS_SETTING
from spokehouse.plans import incremental, loading
from spokehouse.plans.dashboards import read_warehouse
from spokehouse.queries.targets import read_warehouse_tables
from spokehouse.sources.commit_log import CommitLog
from spokehouse.sources.csv_export import CsvExport, write_export
from spokehouse.sources.scratch import stage
from spokehouse.sources.table_store import TableStore, publish_tables
from spokehouse.sources.tables import TABLE_SCHEMAS, read_table
from spokehouse.streaming import ingest, stations
from spokehouse.streaming.runner import read_parquet_stream
from tests.datasets import FACT_HEADER, TRIP_HEADER, build_arrow_table
from tests.support import (
    assert_rows,
    collect_exchange_metrics,
    recorded_exchanges,
    recorded_scans,
    settings,
    table,
    write_files,
)

NOON = datetime(2024, 5, 1, 12)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes rows to a new Parquet file in a source folder and returns that folder's stream."""
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def add_file(table_name: str, rows: list[dict]):
        pq.write_table(
            build_arrow_table(table_name, rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return read_parquet_stream(spark, str(source_dir), TABLE_SCHEMAS[table_name])

    return add_file


def minutes_after_noon(minute: int) -> datetime:
    return NOON + timedelta(minutes=minute)


def departure(minute: int) -> dict:
    return {
        "start_station_id": "A",
        "started_at": minutes_after_noon(minute),
        "end_station_id": "-1",
    }


def test_merge_delivery_is_idempotent(spark, awkward_data, store):
    publish_tables(store, read_warehouse_tables(spark, awkward_data).tables())
    raw_trips = read_table(spark, awkward_data, "raw_trips")
    table_names = (
        "members",
        "rideable",
        "stations",
        "trips",
        "daily_measures",
        "merged_files",
    )
    incremental.merge_delivery(raw_trips, store)
    after_first_merge = {name: store.read(name).collect() for name in table_names}
    incremental.merge_delivery(raw_trips, store)
    for name, rows in after_first_merge.items():
        assert_rows(store.read(name), rows)


def test_upsert_does_not_rewrite_files_without_updates(spark, store):
    with store.transaction() as transaction:
        for ride_ids in (["r1", "r1", None], ["r2"]):
            transaction.append(
                "trips",
                table(
                    spark, "trips", [{"ride_id": ride_id} for ride_id in ride_ids]
                ).coalesce(1),
            )
    files_before = set(store.read("trips").inputFiles())
    station_ids = {"start_station_id": "A", "end_station_id": "B"}
    delivery = table(
        spark,
        "raw_trips",
        [station_ids | {"row_seq": n, "ride_id": f"r{n}"} for n in (1, 3)],
    )
    merged = incremental.upsert_trip_facts(
        delivery, table(spark, "members", []), table(spark, "rideable", []), store
    )
    expected = [("r1", "updated"), (None, "kept"), ("r2", "kept"), ("r3", "inserted")]
    assert_rows(merged.select("ride_id", "change_type"), expected)
    assert len(files_before & set(merged.inputFiles())) == 1


def upsert(store: TableStore, ride_ids: list[str | None]):
    station_ids = {"start_station_id": "A", "end_station_id": "B"}
    rows = [
        station_ids
        | {"row_seq": n, "ride_id": ride_id, "started_at": minutes_after_noon(n)}
        for n, ride_id in enumerate(ride_ids)
    ]
    dimensions = (table(store.spark, name, []) for name in ("members", "rideable"))
    return incremental.upsert_trip_facts(
        table(store.spark, "raw_trips", rows), *dimensions, store
    )


def test_upsert_sets_change_type_in_one_scan_without_shuffling_fact_table(spark, store):
    (original_file,) = store.replace(
        "trips", table(spark, "trips", [{"ride_id": "a"}, {}]).coalesce(1)
    ).inputFiles()
    with settings(
        spark, {BROADCAST_ROWS_SETTING: 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        with recorded_scans() as scans:
            merged = upsert(store, list("abcd"))
            exchanges = collect_exchange_metrics(merged)
    assert scans[original_file] == 2
    assert {scans[file] for file in store.read("trips").inputFiles()} == {1}
    assert [(exchange.kind, exchange.rows) for exchange in exchanges] == [
        ("Broadcast", 1)
    ]


@pytest.mark.parametrize("limit", [0, 2**20], ids=["shuffled", "broadcast"])
def test_upsert_sets_change_type_for_null_duplicate_and_empty_ids(spark, store, limit):
    def assert_merge(
        ride_ids: list[str | None], changed: list[tuple], unchanged: list[tuple]
    ):
        merged = upsert(store, ride_ids)
        assert_rows(
            merged.select("ride_id", "started_at", "change_type"),
            changed + [(*row, "kept") for row in unchanged],
        )
        assert_rows(store.read("trips"), merged.drop("change_type").collect())
        assert_rows(
            store.read("trip_changes"),
            [(ride_id, change_type) for ride_id, _, change_type in changed],
        )

    with settings(
        spark,
        {BROADCAST_LIMIT_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        assert_merge([], [], [])
        unchanged_rows = [(None, None), (None, None), ("twice", None), ("twice", None)]
        existing_ids = [ride_id for ride_id, _ in unchanged_rows] + [
            "",
            "fixed",
            "fixed",
        ]
        store.replace(
            "trips",
            table(spark, "trips", [{"ride_id": ride_id} for ride_id in existing_ids]),
        )
        changed_rows = [
            ("", minutes_after_noon(1), "updated"),
            ("fixed", minutes_after_noon(3), "updated"),
            ("new", minutes_after_noon(5), "inserted"),
        ]
        assert_merge(
            [None, "", "fixed", "fixed", "new", "new"], changed_rows, unchanged_rows
        )
        assert_merge([None], [], unchanged_rows + [row[:2] for row in changed_rows])


def test_warehouse_stays_consistent_across_load_merge_sql_export_and_reload(
    spark, store, tmp_path
):
    files = {
        "member_df.csv": ["label,id", "member,0"],
        "rideable_df.csv": ["label,id"],
        "stations_df.csv": ["id,name,lat,lng", "A,Alder,43.551,7"],
        "cleaned_df.csv": [FACT_HEADER, "r1,,0,,,A,A", "r2,,0,,,A,A"],
    }
    loading.reload_warehouse(
        CsvExport.open(spark, write_files(tmp_path / "in", files)),
        store,
        database="merged",
    )
    dtypes_by_table = {
        name: df.dtypes for name, df in read_warehouse(store).tables().items()
    }

    def build_delivery(**month_by_ride: int):
        ride = {
            "start_station_id": "B",
            "start_station_name": "Birch",
            "start_lat": 43.5,
            "end_station_id": "A",
        }
        ride |= {"source_file": "".join(month_by_ride), "member_casual": "casual"}
        ride_fields = [
            {"ride_id": ride_id, "row_seq": n, "started_at": datetime(2024, n, 1)}
            for ride_id, n in month_by_ride.items()
        ]
        return table(spark, "raw_trips", [ride | fields for fields in ride_fields])

    incremental.merge_delivery(build_delivery(r2=2, r3=3, r4=4), store)
    unchanged_files = {
        file for file in store.read("trips").inputFiles() if "2024-03" not in file
    }
    merged = incremental.upsert_trip_facts(
        build_delivery(r3=3, r5=5), store.read("members"), store.read("rideable"), store
    )
    expected_changes = [
        ("r1", "kept"),
        ("r2", "kept"),
        ("r3", "updated"),
        ("r4", "kept"),
        ("r5", "inserted"),
    ]
    assert_rows(merged.select("ride_id", "change_type"), expected_changes)
    assert len(unchanged_files) == 3 and unchanged_files < set(
        store.read("trips").inputFiles()
    )
    assert {
        name: df.dtypes for name, df in read_warehouse(store).tables().items()
    } == dtypes_by_table

    counts_query = "SELECT member_casual, count(*) FROM merged.trips JOIN merged.members USING (member_type_id) GROUP BY 1"
    assert_rows(spark.sql(counts_query), [("member", 1), ("casual", 4)])
    active_files = {
        Path(file).parts[-2:]
        for name in dtypes_by_table
        for file in spark.table(f"merged.{name}").inputFiles()
    }
    stale_files = {Path(file).parts[-2:] for file in store.stale_files()}
    assert stale_files and active_files and stale_files.isdisjoint(active_files)

    trips_before_export = store.read("trips").collect()
    export = write_export(read_warehouse(store).tables(), str(tmp_path / "out"))
    records = (tmp_path / "out/stations_df.csv").read_text().splitlines()[1:]
    assert sorted(records) == ["A,Alder,43.5510,7.0000", "B,Birch,43.5000,"]
    loading.reload_warehouse(export, store, database="merged")
    assert_rows(spark.table("merged.trips"), trips_before_export)


@pytest.mark.parametrize("is_committed", [False, True])
def test_batch_failing_before_or_after_commit_is_applied_exactly_once(
    store, deliver, monkeypatch, is_committed
):
    original_commit = CommitLog.commit

    def failing_commit(log, *args, **kwargs):
        if is_committed:
            original_commit(log, *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CommitLog, "commit", failing_commit)
        ingest.start_ride_deduplication_stream(
            deliver("raw_trips", [{"ride_id": "r", "row_seq": 9}]), store
        ).awaitTermination()
    older_version = {"ride_id": "r", "row_seq": 1, "member_casual": "casual"}
    ingest.start_ride_deduplication_stream(
        deliver("raw_trips", [older_version]), store
    ).awaitTermination()
    assert_rows(
        ingest.read_distinct_rides(store).select("row_seq", "member_casual", "copies"),
        [(9, None, 2)],
    )


def test_deduplication_stores_one_row_per_ride_after_each_batch(store, deliver):
    def run_batch(*rides: tuple[str, int, int]):
        rows = [
            {"ride_id": ride_id, "row_seq": n, "started_at": datetime(2024, month, 1)}
            for ride_id, n, month in rides
        ]
        ingest.start_ride_deduplication_stream(
            deliver("raw_trips", rows), store
        ).awaitTermination()
        return store.read("rides").selectExpr(
            "ride_id", "row_seq", "month(started_at)", "copies"
        )

    first_snapshot = run_batch(("once", 1, 1), ("moved", 2, 2), ("late", 9, 3))
    second_snapshot = run_batch(("moved", 3, 4), ("late", 4, 5), ("new", 5, 1))
    assert_rows(
        second_snapshot,
        [("once", 1, 1, 1), ("moved", 3, 4, 2), ("late", 9, 3, 2), ("new", 5, 1, 1)],
    )
    assert (
        len(set(first_snapshot.inputFiles()) & set(second_snapshot.inputFiles())) == 1
    )


def test_rides_without_duplicates_are_shuffled_only_once(store, deliver):
    station_name = "x" * 5000
    with recorded_exchanges() as exchanges:
        for batch_id, ride_ids in enumerate((range(100), range(99, 200))):
            rows = [
                {
                    "ride_id": str(n),
                    "row_seq": batch_id + n,
                    "start_station_name": station_name,
                }
                for n in ride_ids
            ]
            ingest.start_ride_deduplication_stream(
                deliver("raw_trips", rows), store
            ).awaitTermination()
        rides = stage(ingest.read_distinct_rides(store))
    expected = [(str(n), n + (n >= 99), 1 + (n == 99)) for n in range(200)]
    assert_rows(rides.select("ride_id", "row_seq", "copies"), expected)
    assert (
        0
        < sum(
            exchange.size_bytes for exchange in exchanges if exchange.kind == "Shuffle"
        )
        < 1.2 * 200 * len(station_name)
    )


def test_rides_are_merged_when_duplicate_ids_exceed_broadcast_limit(
    spark, store, deliver
):
    with settings(spark, {BROADCAST_LIMIT_SETTING: 0}):
        for rides in (
            [("a", 9), ("a", 1), ("b", 2), ("c", 3)],
            [("a", 4), ("b", 5), ("d", 6)],
        ):
            rows = [{"ride_id": ride_id, "row_seq": n} for ride_id, n in rides]
            ingest.start_ride_deduplication_stream(
                deliver("raw_trips", rows), store
            ).awaitTermination()
    expected = [("a", 9, 3), ("b", 5, 2), ("c", 3, 1), ("d", 6, 1)]
    assert_rows(store.read("rides").select("ride_id", "row_seq", "copies"), expected)


def test_duplicate_ride_scans_stored_ids_once_and_rescans_only_matching_file(
    store, deliver
):
    rides = [
        {"ride_id": str(n), "row_seq": n, "started_at": datetime(2024, n // 2, 1)}
        for n in (2, 3, 4)
    ]
    ingest.start_ride_deduplication_stream(
        deliver("raw_trips", rides), store
    ).awaitTermination()
    january_file, february_file = sorted(store.read("rides").inputFiles())
    with recorded_scans() as scans:
        ingest.start_ride_deduplication_stream(
            deliver("raw_trips", [{"ride_id": "2", "row_seq": 5}]), store
        ).awaitTermination()
    assert (scans[january_file], scans[february_file]) == (2, 1)


def test_merged_rides_are_not_deduplicated_again_on_read(store, deliver):
    rides = [{"ride_id": ride_id, "row_seq": n} for n, ride_id in enumerate("aab")]
    ingest.start_ride_deduplication_stream(
        deliver("raw_trips", rides), store
    ).awaitTermination()
    distinct_rides = ingest.read_distinct_rides(store)
    with recorded_scans() as scans:
        assert_rows(
            distinct_rides.select("ride_id", "row_seq", "copies"),
            [("a", 1, 2), ("b", 2, 1)],
        )
    assert scans == dict.fromkeys(store.read("rides").inputFiles(), 1)


@pytest.mark.parametrize(
    "limit", [0, 200, 2**20], ids=["no_ids_fit", "resent_ids_fit", "all_ids_fit"]
)
def test_deduplication_handles_nulls_and_ties_and_counts_copies(
    spark, store, deliver, limit
):
    unique_rides = [(f"other{n}", n, None) for n in range(50)]
    batches = (
        [(None, 1, "member")],
        [
            ("", 2, None),
            ("tie", 3, "member"),
            ("unnumbered", None, "casual"),
            ("blanked", 4, "member"),
        ],
        [],
        [
            ("", 2, None),
            ("", 2, None),
            ("tie", 3, "casual"),
            ("unnumbered", None, None),
            ("blanked", 5, None),
            *unique_rides,
        ],
    )
    columns = ("ride_id", "row_seq", "member_casual")
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        for rides in batches:
            rows = [dict(zip(columns, ride, strict=True)) for ride in rides]
            ingest.start_ride_deduplication_stream(
                deliver("raw_trips", rows), store
            ).awaitTermination()
    deduplicated_rides = [
        ("", 2, None, 3),
        ("tie", 3, "member", 2),
        ("unnumbered", None, "casual", 2),
        ("blanked", 5, None, 2),
    ]
    for rides in (store.read("rides"), ingest.read_distinct_rides(store)):
        assert_rows(
            rides.select(*columns, "copies"),
            deduplicated_rides + [(*ride, 1) for ride in unique_rides],
        )


def test_versions_appended_without_merging_are_deduplicated(spark, store, deliver):
    with store.transaction() as transaction:
        for row_seq in range(3):
            versions = table(
                spark,
                "raw_trips",
                [{"ride_id": ride_id, "row_seq": row_seq} for ride_id in "ab"],
            )
            transaction.append(
                "rides", versions.drop("source_file").selectExpr("*", "1L AS copies")
            )
    ingest.start_ride_deduplication_stream(
        deliver("raw_trips", [{"ride_id": "a", "row_seq": 9}]), store
    ).awaitTermination()
    assert_rows(
        ingest.read_distinct_rides(store).select("ride_id", "row_seq", "copies"),
        [("a", 9, 4), ("b", 2, 3)],
    )
    assert store.read("rides").where("ride_id = 'a'").count() == 1


def test_late_arrival_event_retracts_dock_out_alerts(store, deliver):
    stations.start_dock_out_alerts_stream(
        deliver("trips", [departure(0), departure(20)]), store
    ).awaitTermination()
    assert_rows(
        stations.read_dock_out_alerts(store),
        [("A", minutes_after_noon(start), 2, 0, 2) for start in (-30, -15, 0)],
    )
    arrival = {
        "start_station_id": "-1",
        "end_station_id": "A",
        "ended_at": minutes_after_noon(30),
    }
    query = stations.start_dock_out_alerts_stream(deliver("trips", [arrival]), store)
    query.awaitTermination()
    assert_rows(
        stations.read_dock_out_alerts(store), [("A", minutes_after_noon(-30), 2, 0, 2)]
    )
    assert query.lastProgress["stateOperators"] == []


def test_alerts_span_week_boundary_and_respect_broadcast_limit(spark, store, deliver):
    monday_offset = (4 * 24 + 12) * 60
    with settings(
        spark, {BROADCAST_LIMIT_SETTING: 0}
    ), recorded_exchanges() as exchanges:
        for minutes in (
            [0, 50, monday_offset - 10, monday_offset + 5],
            [monday_offset + 20],
        ):
            stations.start_dock_out_alerts_stream(
                deliver("trips", list(map(departure, minutes))), store
            ).awaitTermination()
    expected = [
        ("A", minutes_after_noon(monday_offset + start), count, 0, count)
        for start, count in ((-45, 2), (-30, 3), (-15, 3), (0, 2))
    ]
    assert_rows(
        stations.read_dock_out_alerts(store),
        [("A", minutes_after_noon(0), 2, 0, 2), *expected],
    )
    assert {exchange.kind for exchange in exchanges} == {"Shuffle"}


def test_late_departure_event_merges_busy_periods_across_batches(store, deliver):
    for minutes in ([0, 5], [35], [200, 201]):
        stations.start_busy_periods_stream(
            deliver("trips", list(map(departure, minutes))), store
        ).awaitTermination()
    assert_rows(
        stations.read_busy_periods(store),
        [
            ("A", minutes_after_noon(0), minutes_after_noon(5), 2),
            ("A", minutes_after_noon(200), minutes_after_noon(201), 2),
        ],
    )
    stations.start_busy_periods_stream(
        deliver("trips", [departure(20)]), store
    ).awaitTermination()
    assert_rows(
        stations.read_busy_periods(store),
        [
            ("A", minutes_after_noon(0), minutes_after_noon(35), 4),
            ("A", minutes_after_noon(200), minutes_after_noon(201), 2),
        ],
    )


def test_watch_landing_folder_processes_each_csv_once(store, tmp_path):
    batches = (
        {
            "a.csv": [TRIP_HEADER, "r1"],
            "bad.csv": ["a,b"],
            "zero.csv": [],
            "notes.txt": ["x"],
        },
        {"b.csv": [TRIP_HEADER, "r2"], "sub/d.csv": [TRIP_HEADER, "r4"]},
        {"_c.csv": [TRIP_HEADER, "r3"]},
        {".e.csv": [TRIP_HEADER, "r5"]},
        {"last.csv": []},
        {},
    )
    for files in batches:
        ingest.watch_landing_folder(
            write_files(tmp_path / "landing", files), store
        ).awaitTermination()
    assert_rows(
        store.read("raw_trips").select("ride_id"), [("r1",), ("r2",), ("r3",), ("r5",)]
    )
    rejected = (
        store.read("files").where("status <> 'valid'").select("file_path", "status")
    )
    assert_rows(
        rejected,
        [("bad.csv", "missing_columns"), ("zero.csv", "empty"), ("last.csv", "empty")],
    )
