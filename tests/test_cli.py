import re

from spokehouse.cli import main
from spokehouse.sources.table_store import TableStore
from tests import golden
from tests.support import assert_rows, write_files


def test_pipeline_runs_end_to_end(spark, tmp_path):
    landing = write_files(tmp_path / "landing", {"a.csv": golden.LINES})
    export, warehouse, dashboards = (
        str(tmp_path / name) for name in ("export", "warehouse", "dashboards")
    )
    assert main(["validate", landing]) == 0
    assert main(["clean", landing, export, "--prefix", "202401_"]) == 0
    assert main(["load", export, warehouse]) == 0
    assert main(["refresh", warehouse, dashboards, "--database", "from_cli"]) == 0
    totals_query = "SELECT total_rides, avg_duration_min, member_share FROM from_cli.usage_measures WHERE rolled_up = 15"
    assert_rows(spark.sql(totals_query), [(7, 295.2, 3 / 7)])
    expected_options = [("All Stations",), ("Top 10 Busy",), ("Bottom 10 Busy",)]
    assert_rows(spark.table("from_cli.station_view_options"), expected_options)


def test_invalid_input_returns_exit_code_one(spark, sample_data, tmp_path):
    assert main(["validate", write_files(tmp_path, {"a.csv": ["no,header"]})]) == 1
    assert main(["check-ids", f"{sample_data}/raw_trips.parquet"]) == 1


def test_query_writes_result_to_parquet(spark, sample_data, tmp_path):
    assert (
        main(
            [
                "query",
                "headline_measures",
                sample_data,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().total_rides > 0


def test_validate_prints_total_and_writes_full_report_for_many_files(
    spark, tmp_path, capsys
):
    landing = write_files(
        tmp_path / "landing", {f"{i}.csv": golden.LINES for i in range(60)}
    )
    assert main(["validate", landing, "--output", str(tmp_path / "report")]) == 0
    assert re.search(r"TOTAL *\|60 .*\|480 ", capsys.readouterr().out)
    assert spark.read.parquet(str(tmp_path / "report")).count() == 60


def test_multiline_station_name_is_exported_with_derived_prefix_and_loaded(
    spark, tmp_path
):
    lines = [line.replace("Dogwood", '"Dog\r\nwood"') for line in golden.LINES]
    landing = write_files(tmp_path / "landing", {"2024_1.csv": lines})
    export = tmp_path / "export"
    assert main(["clean", landing, str(export), "--multiline"]) == 0
    assert (export / "2024_stations_df.csv").exists() and any(
        export.glob("2024_cleaned_df*.csv")
    )
    assert main(["load", str(export), str(tmp_path / "warehouse"), "--multiline"]) == 0
    stations = TableStore(spark, str(tmp_path / "warehouse")).read("stations")
    assert_rows(
        stations.where("station_id = 'D4'").select("station_name"), [("Dog\r\nwood",)]
    )
