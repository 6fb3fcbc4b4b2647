"""Data quality checks on incoming trips before they are loaded into the warehouse."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampNTZType

from spokehouse.functions.measures import safe_ratio, sum_where
from spokehouse.functions.times import month_start, valid_seconds
from spokehouse.operators.lookups import Lookup
from spokehouse.operators.sides import (
    drop_stationless_trips,
    is_stationless,
    replace_nan_coordinates,
)
from spokehouse.schema import (
    CATEGORIES,
    RAW_TRIP_SCHEMA,
    END,
    LABEL_TYPE,
    RIDE_ID_TYPE,
    SIDES,
    START,
    STATION_ID_TYPE,
    STATION_NAME_TYPE,
    TRIP_COLUMNS,
)
from spokehouse.sources.tables import create_metadata_table

_LENGTH_LIMITS = {
    "ride_id": RIDE_ID_TYPE.length,
    **{category.label: LABEL_TYPE.length for category in CATEGORIES},
    **{side.station_id: STATION_ID_TYPE.length for side in SIDES},
    **{side.station_name: STATION_NAME_TYPE.length for side in SIDES},
}
_VALUE_SLOTS = {
    "text": StringType(),
    "time": TimestampNTZType(),
    "number": DoubleType(),
}


@dataclass(frozen=True)
class RideIdCheck:
    """Result and counts of the ride id uniqueness check, which must pass before publishing."""

    trips: int
    repeated_ids: int

    @property
    def passes(self) -> bool:
        return self.repeated_ids == 0


def _count_by_ride_id(trips: DataFrame) -> DataFrame:
    return trips.groupBy("ride_id").agg(count("*").alias("copies"))


def check_ride_ids(cleaned_trips: DataFrame) -> RideIdCheck:
    """Check that ride ids are unique, treating nulls as equal. Only the id column is shuffled."""
    return RideIdCheck(
        *_count_by_ride_id(cleaned_trips)
        .agg(sum_where("copies"), count_if(col("copies") > 1))
        .first()
    )


def has_unique_ride_ids(raw_trips: DataFrame) -> bool:
    """Return whether ride ids would be unique after cleaning; duplicates among dropped trips are ignored."""
    return check_ride_ids(drop_stationless_trips(raw_trips)).passes


def repeated_ride_ids(raw_trips: DataFrame) -> DataFrame:
    """Return the ride ids that are duplicated after cleaning. ``versions`` above 1 means the duplicates conflict.

    Duplicates are detected from the id column alone, so only their rows are shuffled with all columns.
    """
    trips = drop_stationless_trips(raw_trips)
    duplicate_ids = Lookup(
        _count_by_ride_id(trips).where(col("copies") > 1), ["ride_id"], nulls_match=True
    )
    return (
        duplicate_ids.attach(trips)
        .where(col("copies").isNotNull())
        .groupBy("ride_id", "copies")
        .agg(
            count_distinct(struct(*TRIP_COLUMNS)).alias("versions"),
            count_distinct("source_file").alias("files"),
            F.min("row_seq").alias("first_row_seq"),
            F.max("row_seq").alias("last_row_seq"),
        )
    )


def row_drop_metrics(raw_trips: DataFrame) -> DataFrame:
    """Return one row with the cleaning step's input, output and dropped row counts and the percentage dropped."""
    dropped_count = count_if(is_stationless())
    return raw_trips.agg(
        count("*").alias("rows_in"),
        (count("*") - dropped_count).alias("rows_out"),
        dropped_count.alias("rows_dropped"),
        safe_ratio(100 * dropped_count, count("*")).alias("drop_pct"),
    )


def delivery_quality_report(raw_trips: DataFrame) -> DataFrame:
    """Report dropped trips, missing station ids, invalid durations, resent rides and late rows per source file.

    A row is late if it starts before its file's ``main_month``, the most frequent start month in the file.
    """
    monthly_stats = raw_trips.groupBy(
        "source_file", month_start(col("started_at")).alias("month")
    ).agg(
        count("*").alias("rows"),
        count_if(is_stationless()).alias("dropped"),
        (count(START.station_id) + count(END.station_id)).alias("station_ids"),
        count(valid_seconds()).alias("timed"),
        count("ride_id").alias("identified"),
    )
    month_sort_key = when(col("month").isNotNull(), struct(-col("rows"), "month"))
    main_month = min_by("month", month_sort_key).over(Window.partitionBy("source_file"))
    file_stats = (
        monthly_stats.withColumn("main_month", main_month)
        .groupBy("source_file", "main_month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows", "dropped", "station_ids", "timed", "identified")
            ),
            sum_where("rows", col("month") < col("main_month")).alias("late_rows"),
        )
    )
    # Resent rows are rows with a ride id minus first occurrences, which avoids a window over each ride's rows.
    first_occurrence_counts = (
        raw_trips.where(col("ride_id").isNotNull())
        .groupBy("ride_id")
        .agg(min_by("source_file", "row_seq").alias("source_file"))
        .groupBy("source_file")
        .agg(count("*").alias("first_deliveries"))
    )
    row_count = col("rows")
    return file_stats.join(first_occurrence_counts, "source_file", "left").select(
        "source_file",
        row_count.alias("rows_in"),
        col("dropped").alias("rows_dropped"),
        (100 * col("dropped") / row_count).alias("drop_pct"),
        (100 * (2 * row_count - col("station_ids")) / (2 * row_count)).alias(
            "missing_id_pct"
        ),
        (row_count - col("timed")).alias("bad_durations"),
        (col("identified") - zeroifnull("first_deliveries")).alias("resent_rows"),
        "main_month",
        "late_rows",
    )


def _to_unpivot_struct(column_no: int, field: StructField) -> Column:
    value_columns = (
        (
            col(field.name)
            if field.dataType == data_type
            else lit(None).cast(data_type)
        ).alias(name)
        for name, data_type in _VALUE_SLOTS.items()
    )
    return struct(lit(column_no).alias("column_no"), *value_columns)


def column_profile(raw_trips: DataFrame) -> DataFrame:
    """Count nulls, exact distinct values and strings over the warehouse length limit for each trip column.

    The columns are unpivoted and grouped by value, so profiling needs only one scan and one large shuffle.
    """
    column_metadata = create_metadata_table(
        raw_trips.sparkSession,
        [
            (column_no, name, _LENGTH_LIMITS.get(name))
            for column_no, name in enumerate(TRIP_COLUMNS)
        ],
        "column_no INT, column_name STRING, length_limit INT",
    )
    value_structs = array(
        *(
            _to_unpivot_struct(column_no, field)
            for column_no, field in enumerate(RAW_TRIP_SCHEMA)
        )
    )
    is_null = col("text").isNull() & col("time").isNull() & col("number").isNull()
    counts_by_length = (
        replace_nan_coordinates(raw_trips)
        .select(inline(value_structs))
        .groupBy("column_no", *_VALUE_SLOTS)
        .agg(count("*").alias("rows"))
        .groupBy("column_no", is_null.alias("is_null"), length("text").alias("length"))
        .agg(F.sum("rows").alias("rows"), count("*").alias("values"))
    )
    too_long_count = sum_where("rows", col("length") > col("length_limit"))
    return (
        column_metadata.join(counts_by_length, "column_no", "left")
        .groupBy("column_name", "length_limit")
        .agg(
            sum_where("rows", col("is_null")).alias("null_values"),
            sum_where("values", ~col("is_null")).alias("distinct_values"),
            F.max("length").alias("max_length"),
            when(col("length_limit").isNotNull(), too_long_count).alias("too_long"),
        )
        .drop("length_limit")
    )
