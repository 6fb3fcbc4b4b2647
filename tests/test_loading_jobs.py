import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from spokehouse.plans import backfill, loading
from spokehouse.queries.targets import read_warehouse_tables
from spokehouse.sources.csv_export import CsvExport, write_export
from spokehouse.sources.jdbc import copy_to_database
from spokehouse.sources.table_store import TableStore, Transaction, publish_tables
from spokehouse.sources.typed_records import REJECTED, FileLoadResult
from tests.datasets import FACT_HEADER
from tests.support import assert_rows, table, write_files

_FILES = {
    "member_df.csv": ["label,id", "member,0"],
    "rideable_df.csv": ["label,id", "classic_bike,0", f"{'x' * 21},1"],
    "stations_df.csv": ["id,name,lat,lng", "A1,Alder,40.71,-74.01"],
    "cleaned_df_1.csv": [FACT_HEADER, "r1,0,0,,,A1,A1", "r1,0,0,,,A1,A1"],
    "cleaned_df_2.csv": [FACT_HEADER, "r2,0,0,,,A1,A1", "r3,0,0,noon,,A1,A1", "r4"],
    "cleaned_df_3.csv": [FACT_HEADER, "r5,0,0,,,A1,A1"],
}


@pytest.fixture
def export(spark, tmp_path):
    return CsvExport.open(spark, write_files(tmp_path / "export", _FILES))


def test_export_and_reload_round_trip(spark, sample_data, tmp_path):
    tables = read_warehouse_tables(spark, sample_data).tables()
    write_export(
        tables, str(tmp_path / "export"), prefix="2024_", max_rows_per_file=3000
    )
    store = TableStore(spark, str(tmp_path / "warehouse"))
    loading.reload_warehouse(CsvExport.open(spark, str(tmp_path / "export")), store)
    for name, df in tables.items():
        assert_rows(store.read(name), df.collect())


def test_reload_reports_rejected_files_and_recreates_typed_tables(
    spark, export, tmp_path
):
    store = TableStore(spark, str(tmp_path / "warehouse"))
    loading.reload_warehouse(export, store, database="reloaded")
    load_results = loading.reload_warehouse(export, store, database="reloaded")
    assert [result for result in load_results if result.status == REJECTED] == [
        FileLoadResult(
            "rideable_df.csv", REJECTED, 2, 1, 3, "too_long", "rideable_type"
        ),
        FileLoadResult(
            "cleaned_df_2.csv", REJECTED, 3, 2, 3, "bad_timestamp", "started_at"
        ),
    ]
    assert_rows(
        spark.sql("SELECT ride_id FROM reloaded.trips"), [("r1",), ("r1",), ("r5",)]
    )
    assert spark.table("reloaded.rideable").isEmpty()
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(f"INSERT INTO reloaded.members VALUES ('{'x' * 21}', 1)")


def test_retry_after_ledger_write_failure_does_not_duplicate_rows(
    spark, export, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path / "facts"))
    loading.append_fact_files(export, store, max_files=1)
    original_append = Transaction.append

    def fail_on_ledger_append(transaction, table_name, df):
        if table_name == "ledger":
            raise InterruptedError
        original_append(transaction, table_name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "append", fail_on_ledger_append)
        loading.append_fact_files(export, store)
    retry_results = loading.append_fact_files(export, store)
    assert [result.file_path for result in retry_results] == [
        "cleaned_df_2.csv",
        "cleaned_df_3.csv",
    ]
    assert loading.append_fact_files(export, store) == []
    assert_rows(store.read("trips").select("ride_id"), [("r1",), ("r1",), ("r5",)])


def test_jdbc_copy_sets_varchar_lengths_and_does_not_overwrite_tables(
    spark, empty_data, monkeypatch
):
    jdbc_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda _, url, *args: jdbc_calls.append(args)
    )
    copy_to_database(read_warehouse_tables(spark, empty_data).tables(), "jdbc:made-up")
    assert [call[:2] for call in jdbc_calls] == [
        (name, "error") for name in ("members", "rideable", "stations", "trips")
    ]
    assert (
        jdbc_calls[2][2]["createTableColumnTypes"]
        == "station_id varchar(20), station_name varchar(100)"
    )


def test_first_line_is_treated_as_header_even_if_it_looks_like_data(spark, tmp_path):
    export = CsvExport.open(
        spark,
        write_files(tmp_path / "export", {"cleaned_df.csv": ["r1,0,0,,,A1,A1"] * 3}),
    )
    store = TableStore(spark, str(tmp_path / "facts"))
    assert loading.append_fact_files(export, store) == [
        FileLoadResult("cleaned_df.csv", data_lines=2)
    ]
    assert_rows(store.read("trips").select("ride_id"), [("r1",), ("r1",)])


def test_backfill_remaps_dimension_ids_and_inserts_each_new_ride_once(spark, tmp_path):
    existing_tables = {
        "members": [("casual", 0), ("member", 4)],
        "rideable": [],
        "stations": [("A", "Alder", None, None)],
        "trips": [("old", None, 4, None, None, "A", "B")] * 2
        + [(None, None, None, None, None, "-1", "-1")],
    }
    files = {
        "member_df.csv": [
            "label,id",
            "member,0",
            "staff,1",
            "guest,2",
            "casual,2",
            ",3",
        ],
        "rideable_df.csv": ["label,id", "tandem,7"],
        "stations_df.csv": [
            "id,name,lat,lng",
            "A,Renamed,,",
            "B,,,",
            "B,Birch,,",
            "B,Later,,",
        ],
        "cleaned_df_1.csv": [
            FACT_HEADER,
            "old,7,1,,,B,B",
            "new,7,0,,,B,A",
            "new,7,1,,,A,A",
            ",7,1,,,A,A",
        ],
        "cleaned_df_2.csv": [
            FACT_HEADER,
            "new,7,1,,,A,A",
            "vague,8,2,,,C,A",
            "late,,1,,,A,A",
        ],
        "cleaned_df_3.csv": [FACT_HEADER, "refused,7,1.0,,,A,A"],
    }
    store = TableStore(spark, str(tmp_path / "warehouse"))
    publish_tables(
        store,
        {name: table(spark, name, rows) for name, rows in existing_tables.items()},
    )
    for _ in range(2):
        load_results = backfill.backfill_warehouse(
            CsvExport.open(spark, write_files(tmp_path / "export", files)), store
        )
    assert [
        result.file_path for result in load_results if result.status == REJECTED
    ] == ["cleaned_df_3.csv"]
    assert_rows(
        store.read("members"),
        [("casual", 0), ("member", 4), ("guest", 5), ("staff", 6)],
    )
    assert all(
        store.read(name).dtypes == table(spark, name, []).dtypes
        for name in existing_tables
    )
    assert_rows(
        backfill.read_backfilled_trips(store).drop("started_at", "ended_at"),
        [
            *[("old", None, 4, "A", "B", "member", None, "Alder", "Birch", False)] * 2,
            (None, None, None, "-1", "-1", None, None, None, None, False),
            ("new", 0, 4, "B", "A", "member", "tandem", "Birch", "Alder", True),
            ("vague", None, None, "C", "A", None, None, None, "Alder", True),
            ("late", None, 6, "A", "A", "staff", None, "Alder", "Alder", True),
        ],
    )
