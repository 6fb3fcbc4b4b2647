import logging
from itertools import batched
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from spokehouse.operators.delivery_quality import has_unique_ride_ids
from spokehouse.operators.star_schema import clean_trips
from spokehouse.plans import cleaning, end_to_end
from spokehouse.queries.files import output_size_report
from spokehouse.sources.commit_log import CommitLog
from spokehouse.sources.csv_export import CsvExport, describe_files, read_as_text
from spokehouse.sources.filesystem import FileSystem
from spokehouse.sources.landing import Delivery
from spokehouse.sources.scratch import stage
from spokehouse.sources.table_store import TableStore
from tests import golden
from tests.datasets import FACT_HEADER, files_to_line_rows, write_tables
from tests.support import assert_rows, write_files


@pytest.fixture(scope="module")
def golden_trips(spark, tmp_path_factory):
    folder = write_files(tmp_path_factory.mktemp("golden"), {"a.csv": golden.LINES})
    return stage(Delivery.in_folder(spark, folder).read_trips())


def test_valid_star_schema_is_published(spark, golden_trips, tmp_path, caplog):
    with caplog.at_level(logging.WARNING, logger="spokehouse"):
        staged, report = cleaning.build_star_schema(
            golden_trips, str(tmp_path), database="golden_star"
        )
    assert_rows(staged.members, golden.MEMBERS)
    assert_rows(staged.rideable, golden.RIDEABLE)
    assert_rows(staged.stations, golden.STATIONS)
    assert_rows(
        spark.table("golden_star.trips").select(*golden.KEY_COLUMNS), golden.KEYS
    )
    assert (report.rows_in, report.rows_dropped, report.drop_pct) == (8, 1, 12.5)
    assert report.unknown_station_pct == pytest.approx(100 * 2 / 14)
    assert "2 stations share a name" in caplog.text
    shared_names_df = TableStore(spark, str(tmp_path)).read(cleaning.SHARED_NAMES_TABLE)
    assert_rows(
        shared_names_df.select("station_id", "station_name"),
        [("A1", "Alder"), ("A9", "Alder")],
    )


def test_duplicate_ride_ids_are_staged_but_not_published(spark, golden_trips, tmp_path):
    trips_with_null_ids = golden_trips.withColumn(
        "ride_id", when(col("ride_id") > "r02", col("ride_id"))
    )
    staged, report = cleaning.build_star_schema(trips_with_null_ids, str(tmp_path))
    assert (report.status, staged.trips.count()) == (cleaning.REPEATED_RIDE_IDS, 7)
    assert not TableStore(spark, str(tmp_path)).has("trips")
    assert not has_unique_ride_ids(trips_with_null_ids)


def test_uniqueness_check_ignores_duplicates_in_dropped_trips(golden_trips):
    assert has_unique_ride_ids(
        golden_trips.union(golden_trips.where("ride_id = 'r03'"))
    )


def test_coordinate_lookup_can_be_used_as_fallback(golden_trips):
    trips_df = clean_trips(golden_trips, coordinates="fallback").trips.select(
        *golden.KEY_COLUMNS
    )
    assert_rows(
        trips_df,
        [
            ("r07", 1, 1, "C3", "A1") if keys[0] == "r07" else keys
            for keys in golden.KEYS
        ],
    )


def test_rerun_replaces_export_and_rejected_run_preserves_it(
    spark, tmp_path, monkeypatch
):
    output_dir = write_files(tmp_path / "out", {"theirs.csv": ["foreign"]})

    def run_cleaning(lines: list[str], **options) -> cleaning.FolderRun:
        return cleaning.clean_folder(
            spark, write_files(tmp_path / "in", {"a.csv": lines}), output_dir, **options
        )

    first_run = run_cleaning(golden.LINES, prefix="jan_", max_rows_per_file=3)
    parts = [
        Path(file.location.removeprefix("file:")).read_text().splitlines()
        for file in first_run.export.files("trips")
    ]
    assert sorted(len(part) - 1 for part in parts) == [1, 3, 3]
    assert {part[0] for part in parts} == {FACT_HEADER}
    assert [file.file_path for file in first_run.export.files("members")] == [
        "jan_member_df.csv"
    ]

    original_rename = FileSystem.rename

    def fail_on_second_part(filesystem, source, target):
        if target.endswith("feb_cleaned_df_part2.csv"):
            raise InterruptedError
        original_rename(filesystem, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "rename", fail_on_second_part)
        run_cleaning(golden.LINES, prefix="feb_", max_rows_per_file=2)
    with pytest.raises(RuntimeError, match="stopped"):
        CsvExport.open(spark, output_dir)

    run_cleaning(golden.LINES[:2])
    assert (
        run_cleaning(golden.LINES + golden.LINES[1:2]).report.status
        == cleaning.REPEATED_RIDE_IDS
    )
    assert run_cleaning(["no,header"]).report.status == cleaning.NO_VALID_FILES
    assert_rows(
        read_as_text(CsvExport.open(spark, output_dir), "trips").select("ride_id"),
        [("r01",)],
    )
    csv_names = {file.name for file in Path(output_dir).rglob("*.csv")}
    assert csv_names == {
        "cleaned_df.csv",
        "member_df.csv",
        "rideable_df.csv",
        "stations_df.csv",
        "theirs.csv",
    }
    assert len(list(Path(output_dir, "_history").rglob("jan_*.old"))) == len(parts) + 3


def test_loader_files_are_filled_in_order_and_prefixed_by_first_valid_input(
    spark, tmp_path
):
    lines = [
        golden.LINES[0],
        *(f"{id_prefix}{line}" for id_prefix in "zyx" for line in golden.LINES[1:]),
    ]
    landing_dir = write_files(
        tmp_path / "in",
        {"may_1.csv": lines[:1], "may_2.csv": lines, "a.csv": ["no,header"]},
    )
    existing_files = {
        "may_cleaned_df_part12.csv": ["left over"],
        "april_cleaned_df.csv": ["kept"],
    }
    output_dir = write_files(tmp_path / "out", existing_files)
    export = cleaning.publish_loader_files(
        spark, landing_dir, output_dir, max_rows_per_file=2
    ).export
    ride_ids = [f"{id_prefix}{keys[0]}" for id_prefix in "zyx" for keys in golden.KEYS]
    expected_parts = [
        (
            f"may_cleaned_df_part{part_number}.csv",
            "trips",
            part_number,
            FACT_HEADER,
            len(part),
            part[0],
            part[-1],
        )
        for part_number, part in enumerate(batched(ride_ids, 2), 1)
    ]
    expected_dimensions = [
        (
            "may_member_df.csv",
            "members",
            None,
            "member_casual,member_type_id",
            2,
            "member",
            "casual",
        ),
        (
            "may_rideable_df.csv",
            "rideable",
            None,
            "rideable_type,ride_type_id",
            3,
            "electric_bike",
            "cargo_bike",
        ),
        (
            "may_stations_df.csv",
            "stations",
            None,
            "station_id,station_name,lat,lng",
            5,
            "A1",
            "D4",
        ),
    ]
    assert_rows(describe_files(export), expected_parts + expected_dimensions)
    assert Path(output_dir, "april_cleaned_df.csv").read_text() == "kept\n"


def test_size_report_totals_match_files_on_disk(spark, tmp_path):
    lines = [
        golden.LINES[0],
        *(
            f"{id_prefix}{line}"
            for id_prefix in range(400)
            for line in golden.LINES[1:]
        ),
    ]
    data_dir = write_tables(
        tmp_path / "tables", {"inbox_lines": files_to_line_rows({"data/a.csv": lines})}
    )
    rows = {
        row.output_name: row for row in output_size_report(spark, data_dir).collect()
    }
    total = rows.pop("TOTAL")
    row_counts = {name: row.data_rows for name, row in rows.items()}
    assert row_counts == {"trips": 2800, "members": 2, "rideable": 3, "stations": 5}
    assert rows["members"].size_bytes == len(
        "member_casual,member_type_id\nmember,0\ncasual,1\n"
    )
    assert all(
        row.size_mb == round(row.size_bytes / 2**20, 2) and row.saved_pct is None
        for row in rows.values()
    )
    assert (total.data_rows, total.size_bytes) == (
        2810,
        sum(row.size_bytes for row in rows.values()),
    )
    assert total.input_mb == round(sum(len(line) + 1 for line in lines) / 2**20, 2)
    assert total.saved_pct == pytest.approx(
        100 * (total.input_mb - total.size_mb) / total.input_mb
    )


def test_size_report_is_empty_if_nothing_was_written(spark, empty_data):
    assert output_size_report(spark, empty_data).isEmpty()


def test_pipeline_resumes_after_interruption_and_restarts_for_new_files(
    spark, tmp_path, monkeypatch
):
    landing_dir = write_files(tmp_path / "in", {"a.csv": golden.LINES})
    output_dir = str(tmp_path / "out")

    def simulate_interruption(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "reload_warehouse", simulate_interruption)
        end_to_end.run_pipeline(spark, landing_dir, output_dir)
    assert CommitLog(spark, f"{output_dir}/progress").current()["failed"] == "load"
    resumed_run = end_to_end.run_pipeline(spark, landing_dir, output_dir)
    assert resumed_run.stages_run == ["load", "report"]
    assert_rows(resumed_run.report, golden.STATION_MEASURES)
    assert end_to_end.run_pipeline(spark, landing_dir, output_dir).stages_run == []

    write_files(
        tmp_path / "in", {"b.csv": [golden.LINES[0], "r09,,noon,,Alder,A1,Alder,A1"]}
    )
    failed_run = end_to_end.run_pipeline(spark, landing_dir, output_dir)
    assert (failed_run.stages_run, failed_run.failed_stage) == (
        ["validate", "clean", "load"],
        "load",
    )
    assert failed_run.report.isEmpty()
