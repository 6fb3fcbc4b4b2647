import csv
import random
from itertools import accumulate
from pathlib import Path

import pytest

from spokehouse.sources.landing import (
    UNREADABLE,
    VALID,
    Delivery,
    list_csv_files,
    summarize_files,
)
from spokehouse.sources.line_archive import unpack_lines
from spokehouse.sources.scratch import stage
from spokehouse.sources.text_lines import read_lines
from tests.datasets import TRIP_HEADER, files_to_line_rows
from tests.support import (
    assert_rows,
    collect_exchange_metrics,
    recorded_exchanges,
    recorded_scans,
    settings,
    table,
    write_files,
)

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": 512,
    "spark.sql.files.openCostInBytes": 1,
}


def test_preserves_file_and_line_order_across_input_splits(spark, tmp_path):
    rides = {
        name: [f"{name}{row_no}" for row_no in range(1, 801)]
        for name in ("B.csv", "a.csv", "b.csv")
    }
    files = {name: [*[""] * 700, TRIP_HEADER, *lines] for name, lines in rides.items()}
    # A repeated header is treated as a data row.
    files["a.csv"][750], rides["a.csv"][49] = TRIP_HEADER, "ride_id"
    with settings(spark, SMALL_PARTITION_CONF):
        delivery = Delivery.in_folder(spark, write_files(tmp_path, files))
        numbered_rows = (
            delivery.read_numbered_trips()
            .select("file_name", "row_no", "ride_id")
            .collect()
        )
        sequenced_rows = delivery.read_trips().select("row_seq", "ride_id").collect()
    assert sorted(numbered_rows) == [
        (name, row_no, ride_id)
        for name in rides
        for row_no, ride_id in enumerate(rides[name], 1)
    ]
    assert [ride_id for _, ride_id in sorted(sequenced_rows)] == [
        ride_id for name in rides for ride_id in rides[name]
    ]


def test_parses_multiline_quoted_fields_across_input_splits(spark, tmp_path):
    rng = random.Random(4)
    station_names = [
        "".join(
            rng.choices(["x", "\n", "\r\n", '"', ",", " "], k=rng.choice([1, 3, 9]))
        )
        for _ in range(200)
    ]
    station_names[70] = "over several splits\n\n" * 90
    expected, line_no = [], 2
    with open(tmp_path / "a.csv", "w", newline="") as file:
        file.write(f"{TRIP_HEADER}\n")
        for row_no, name in enumerate(station_names, 1):
            csv.writer(file).writerow([row_no, "", "", "", name])
            file.write("\n" * (row_no % 2))
            expected.append((row_no, line_no, str(row_no), name))
            line_no += name.count("\n") + 1 + row_no % 2
    with settings(spark, SMALL_PARTITION_CONF):
        delivery = Delivery.in_folder(spark, str(tmp_path), multiline=True)
        actual = (
            delivery.read_numbered_trips()
            .select("row_no", "first_line", "ride_id", "start_station_name")
            .collect()
        )
    assert sorted(actual) == expected and delivery.valid[0].data_rows == 200


def test_multiline_record_reassembly_shuffles_few_lines(spark, tmp_path):
    rng = random.Random(5)
    records = [f'{i},"' + "x\n" * rng.randrange(4) + '"' for i in range(3000)]
    records[900] = '"' + "a long field\n" * 400 + '"'
    files = {"a.csv": [*records, '"never\nclosed'], "b.csv": records[:200]}
    expected = []
    for name, file_records in files.items():
        first_lines = accumulate(
            (text.count("\n") + 1 for text in file_records), initial=1
        )
        expected += [
            (name, row_no, *record)
            for row_no, record in enumerate(
                zip(first_lines, file_records, strict=False), 1
            )
        ]
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": 9000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 300,
    }
    with settings(
        spark, SMALL_PARTITION_CONF | conf_overrides
    ), recorded_exchanges() as exchanges:
        actual = stage(
            read_lines(
                spark,
                list_csv_files(spark, write_files(tmp_path, files)),
                multiline=True,
            )
        )
    assert_rows(actual.select("file_path", "line_key", "first_line", "line"), expected)
    assert (
        0
        < sum(exchange.rows for exchange in exchanges if exchange.kind == "Shuffle")
        < 300
    )


def test_multiline_files_are_validated_and_read_in_one_scan(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": [TRIP_HEADER, '"r', '1"', "r2"], "rejected.csv": ["a,b", "1,2"]},
    )
    with recorded_scans() as scans:
        trips = Delivery.in_folder(spark, folder, multiline=True).read_numbered_trips()
        assert_rows(
            trips.select("row_no", "first_line", "ride_id"),
            [(1, 2, "r\n1"), (2, 4, "r2")],
        )
    assert [count for file, count in scans.items() if file.endswith(".csv")] == [1, 1]
    assert "Shuffle" not in {
        exchange.kind for exchange in collect_exchange_metrics(trips)
    }


@pytest.mark.parametrize("lines_per_batch", [2, 10_000])
def test_multiline_read_skips_blank_lines_and_rejected_files(
    spark, tmp_path, lines_per_batch
):
    files = {
        "a.csv": [
            "\ufeff",
            " " * 9,
            TRIP_HEADER,
            "r1",
            "\t" * 9,
            "r1",
            "",
            '"r',
            "",
            '2"',
            ",",
            *[""] * 9,
        ],
        "open.csv": [TRIP_HEADER, 'r3,"never', "", "closed"],
        "header.csv": [TRIP_HEADER],
        "blank.csv": [" " * 9, ""],
        "zero.csv": [],
        "narrow.csv": ["ride_id", "r4"],
        "damaged.csv": [TRIP_HEADER, "r5"],
    }
    folder = write_files(tmp_path, files)
    # Simulate unreadable files with a non-UTF-8 encoding and a checksum mismatch.
    (tmp_path / "latin.csv").write_bytes(f"{TRIP_HEADER}\ncafé\n".encode("latin-1"))
    (tmp_path / ".damaged.csv.crc").write_bytes(
        b"crc\x00\x00\x00\x02\x00\x01\x02\x03\x04"
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": lines_per_batch}
    ):
        delivery = Delivery.in_folder(spark, folder, multiline=True)
        resumed_delivery = Delivery(
            spark, list_csv_files(spark, folder), delivery.checks, multiline=True
        )
        expected = [
            ("a.csv", 1, 4, "r1"),
            ("a.csv", 2, 6, "r1"),
            ("a.csv", 3, 8, "r\n\n2"),
            ("a.csv", 4, 11, None),
        ]
        for trips in (
            delivery.read_numbered_trips(),
            resumed_delivery.read_numbered_trips(),
        ):
            actual = trips.select("file_name", "row_no", "first_line", "ride_id")
            assert_rows(actual, [*expected, ("open.csv", 1, 2, "r3")])
    assert {
        check.file_path: (check.status, check.data_rows) for check in delivery.checks
    } == {
        "a.csv": (VALID, 4),
        "open.csv": (VALID, 1),
        "header.csv": (VALID, 0),
        "blank.csv": ("empty", 0),
        "zero.csv": ("empty", 0),
        "narrow.csv": ("missing_columns", 1),
        "damaged.csv": (UNREADABLE, 0),
        "latin.csv": (UNREADABLE, 0),
    }


def test_reads_hidden_files_and_names_with_colons_in_place(spark):
    names = ["_a.csv", ".b [1] 100%.csv", "2024-09-01T10:00.csv"]
    files = {name: [TRIP_HEADER, name] for name in names} | {"0:0.csv": []}
    folder = unpack_lines(table(spark, "inbox_lines", files_to_line_rows(files)))
    delivery = Delivery.in_folder(spark, folder)
    assert sorted(delivery.read_trips().select("file_name", "ride_id").collect()) == [
        (n, n) for n in sorted(names)
    ]
    assert len(delivery.checks) == 4


def test_header_detection_does_not_sort_lines(spark, tmp_path, capsys):
    files = list_csv_files(spark, write_files(tmp_path, {"a.csv": [TRIP_HEADER, "r1"]}))
    summarize_files(read_lines(spark, files)).explain()
    _, shuffle_marker, pre_shuffle_plan = capsys.readouterr().out.rpartition(
        "Exchange hashpartitioning"
    )
    assert (
        shuffle_marker
        and "HashAggregate" in pre_shuffle_plan
        and "Sort" not in pre_shuffle_plan
    )


def test_lists_thousands_of_files_in_few_py4j_calls_and_validates_all(
    spark, tmp_path, monkeypatch
):
    folder = write_files(
        tmp_path, {f"{i}.csv": [TRIP_HEADER, "r1"] for i in range(2000)}
    )
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send_command = client.send_command

    def count_call(command, *args, **kwargs):
        # Count only Py4J call commands. The others just release objects whenever Python's garbage collector runs.
        calls.append(command.startswith("c"))
        return original_send_command(command, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(client, "send_command", count_call)
        files = list_csv_files(spark, folder)
    assert 0 < sum(calls) < 200
    with settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": 8}
    ):
        assert sum(check.data_rows for check in Delivery(spark, files).valid) == 2000


def test_unreadable_files_are_skipped(spark, tmp_path):
    folder = write_files(
        tmp_path, {name: [TRIP_HEADER, "r1"] for name in ("good.csv", "damaged.csv")}
    )
    # Simulate unreadable files with a non-UTF-8 encoding and a checksum mismatch.
    (tmp_path / "latin.csv").write_bytes(f"{TRIP_HEADER}\ncafé\n".encode("latin-1"))
    (tmp_path / ".damaged.csv.crc").write_bytes(
        b"crc\x00\x00\x00\x02\x00\x01\x02\x03\x04"
    )
    delivery = Delivery.in_folder(spark, folder)
    statuses = {check.file_path: check.status for check in delivery.checks}
    assert statuses == {
        "good.csv": VALID,
        "damaged.csv": UNREADABLE,
        "latin.csv": UNREADABLE,
    }
    assert delivery.read_trips().select("file_name").collect() == [("good.csv",)]


def test_counts_last_line_without_trailing_newline(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{TRIP_HEADER}\nr1\nr2")
    assert [
        check.data_rows for check in Delivery.in_folder(spark, str(tmp_path)).valid
    ] == [2]


def test_list_csv_files_returns_empty_list_for_missing_folder(spark, tmp_path):
    assert list_csv_files(spark, str(tmp_path / "absent")) == []


def test_archived_lines_are_restored_byte_for_byte(spark):
    files = {"a b/[1].csv": ["\ufeffx\r", None, "", "é"], "empty.csv": []}
    folder = Path(
        unpack_lines(
            table(spark, "inbox_lines", files_to_line_rows(files)[::-1])
        ).removeprefix("file:")
    )
    assert (folder / "a b/[1].csv").read_bytes() == "\ufeffx\r\n\né\n".encode()
    assert (folder / "empty.csv").read_bytes() == b""


def test_unpack_lines_reassembles_chunks_in_order(spark):
    rows = [("a.csv", n**2, str(n)) for n in range(200, 0, -1)]
    folder = Path(
        unpack_lines(
            table(spark, "inbox_lines", rows), lines_per_piece=15
        ).removeprefix("file:")
    )
    assert [file.name for file in folder.iterdir()] == ["a.csv"]
    assert (folder / "a.csv").read_text() == "".join(f"{n}\n" for n in range(1, 201))


@pytest.mark.parametrize("file_path", ["../outside.csv", "/absolute.csv"])
def test_unpack_lines_rejects_path_traversal(spark, file_path):
    with pytest.raises(ValueError, match="relative path"):
        unpack_lines(table(spark, "inbox_lines", [(file_path, 1, "x")]))
