from datetime import datetime

import pytest
from pyspark.sql.functions import col, struct

from spokehouse.functions import csv_fields, geo, times
from spokehouse.functions.measures import megabytes
from spokehouse.functions.station_ids import normalize_station_id
from spokehouse.sources.tables import create_metadata_table


def evaluate(spark, expression, schema: str, rows) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in create_metadata_table(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def assert_expression_results(spark, expression, schema: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, schema, cases), strict=True))
        == cases
    )


def test_normalize_station_id_strips_whitespace_then_underscores_then_zero_fraction(
    spark,
):
    cases = {
        " 5329.03 ": "5329.03",
        "\u00a05329.00__\t": "5329",
        "5329.10": "5329.10",
        "0813": "0813",
        "100": "100",
        "5329_.0": "5329_",
        "7.0.0": "7.0",
        "7 _": "7 ",
        "NaN": "NaN",
        "nano": "nano",
    }
    cases |= dict.fromkeys(["nan", "None", " nan.0_", "___", ".0", "", None])
    assert_expression_results(
        spark, normalize_station_id(col("id")), "id STRING", cases
    )


def test_normalize_station_id_second_pass_strips_newly_exposed_suffixes(spark):
    cases = {
        "5329_.0": "5329",
        "7.0.0.0": "7.0",
        "nan_.0": None,
        "7 _": "7",
        "___": None,
    }
    assert_expression_results(
        spark, normalize_station_id(col("id"), passes=2), "id STRING", cases
    )


def test_valid_minutes_counts_wall_clock_second_boundaries_and_nulls_outliers(spark):
    intervals = {
        ("2024-01-01 00:00:00.9", "2024-01-01 00:01:00.1"): 1.0,
        ("2024-01-01 00:00:00", "2024-01-01 00:00:59.9"): None,
        ("2024-01-01 00:00:00", "2024-01-02 00:00:00.9"): 1440.0,
        ("2024-01-01 00:00:00", "2024-01-02 00:00:01"): None,
        ("2024-01-01 00:10:00", "2024-01-01 00:00:00"): None,
        ("2024-03-10 01:50:00", "2024-03-10 02:30:00"): 40.0,
        ("1969-12-31 23:59:00.5", "1970-01-01 00:00:00.4"): 1.0,
    }
    cases = {
        tuple(map(datetime.fromisoformat, interval)): minutes
        for interval, minutes in intervals.items()
    }
    assert_expression_results(
        spark,
        times.valid_minutes(),
        "started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ",
        cases,
    )


def test_date_parts_ignore_dst_and_propagate_nulls(spark):
    time_col = col("time")
    weekday = times.weekday_number(time_col)
    date_parts = struct(
        times.hour_start(time_col),
        weekday,
        times.weekday_name(weekday),
        times.day_type(time_col),
    )
    cases = {
        datetime(2024, 3, 10, 2, 30): (
            datetime(2024, 3, 10, 2),
            7,
            "Sunday",
            "weekend",
        ),
        datetime(2024, 3, 11, 0, 0): (datetime(2024, 3, 11, 0), 1, "Monday", "workday"),
        None: (None, None, None, None),
    }
    assert_expression_results(spark, date_parts, "time TIMESTAMP_NTZ", cases)


def test_coordinates_round_half_to_even_in_floating_point(spark):
    ties = [(4070000 + 10 * step + 5) / 1e5 for step in range(200)]
    assert_expression_results(
        spark,
        geo.round_coordinate("x"),
        "x DOUBLE",
        {tie: round(tie * 1e4) / 1e4 for tie in ties},
    )


def test_great_circle_distance_handles_antimeridian_and_antipodal_points(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (12.0, 7.0, -12.0, -173.0),
        (1.0, 1.0, 1.0, None),
    ]
    distances_m = evaluate(
        spark,
        geo.great_circle_m(*"abcd"),
        "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE",
        pairs,
    )
    assert distances_m == [
        pytest.approx(111_194.9266),
        pytest.approx(20_015_086.796),
        None,
    ]


def test_split_fields_preserves_whitespace_and_distinguishes_empty_string_from_null(
    spark,
):
    fields = csv_fields.split_fields(col("line"))
    long_field = 'a, "b" ' * 20_000
    cases = {
        " a,,b ": [" a", None, "b "],
        '"",",","""x""",': ["", ",", '"x"', None],
        "": [None],
        '1,"' + long_field.replace('"', '""') + '",2': ["1", long_field, "2"],
    }
    assert_expression_results(spark, fields, "line STRING", cases)


def test_megabytes_rounds_half_to_even(spark):
    assert_expression_results(
        spark,
        megabytes("size").cast("double"),
        "size BIGINT",
        {131_072: 0.12, 393_216: 0.38, 5_243: 0.01},
    )
