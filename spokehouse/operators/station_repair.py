"""Repair station names and ids using other trips that reference the same station.

A single scan aggregates trips into *spellings*: distinct combinations of side, name and id, each with its
first row and coordinates. The imputation donors and the station dimension are small tables derived from
these and joined back to the trips. As long as they can be broadcast, the trips are never shuffled, so
data skew (such as a hub with a third of all trips) adds no cost.
"""

from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, min_by, when

from spokehouse.functions.geo import round_coordinate
from spokehouse.functions.measures import sum_where
from spokehouse.functions.station_ids import (
    is_known,
    normalize_station_id,
    fill_unknown_station_id,
)
from spokehouse.operators.lookups import Lookup, get_first_per_key, get_last_per_key
from spokehouse.operators.sides import (
    STACKED,
    drop_stationless_trips,
    is_end,
    stack_sides,
    with_normalized_ids,
)
from spokehouse.schema import AXES, END, SIDES, START, TripSide
from spokehouse.sources.scratch import stage

# Whether an exact coordinate match overrides the reported station id or is used only as a last resort.
CoordinateRule = Literal["override", "fallback"]

_ID_SOURCES = {
    "override": ("by_position_station_id", "own_station_id", "by_name_station_id"),
    "fallback": ("own_station_id", "by_name_station_id", "by_position_station_id"),
}

# Sort all starts before all ends, then by ingestion order within each side.
OBSERVATION_ORDER = ("is_end", "row_seq")


def get_distinct_observations(trips: DataFrame) -> DataFrame:
    """Return distinct raw station observations per side, with their first ``row_seq`` and ``uses`` count."""
    return (
        stack_sides(trips, STACKED.station_columns, keep=["row_seq"])
        .groupBy("side", *STACKED.station_columns)
        .agg(F.min("row_seq").alias("row_seq"), count("*").alias("uses"))
    )


def lacks_name_or_id(side: TripSide) -> Column:
    return col(side.station_name).isNull() | col(side.station_id).isNull()


def get_distinct_spellings(observations: DataFrame) -> DataFrame:
    """Return the first ``row_seq``, its coordinates and the ``uses`` count per side, name and raw id.

    Starts missing a name or id are also grouped by coordinates, which are the join key for imputation.
    """
    is_incomplete_start = ~is_end() & lacks_name_or_id(STACKED)
    coordinate_keys = [when(is_incomplete_start, col(axis)) for axis in AXES]
    return (
        observations.groupBy("side", "station_name", "station_id", *coordinate_keys)
        .agg(
            *(min_by(axis, "row_seq").alias(axis) for axis in AXES),
            F.min("row_seq").alias("row_seq"),
            count("*").alias("uses"),
        )
        .select("side", *STACKED.station_columns, "row_seq", "uses")
    )


class StartStationImputer:
    """Impute start station names and ids from the first start that has both at the same coordinates.

    Coordinate matching is exact and null-safe. Most coordinates are one-off GPS fixes, so the donor
    search is limited to those in ``asked``.
    """

    def __init__(self, trips: DataFrame, asked: DataFrame):
        coordinate_keys = [START.lat, START.lng]
        requested = Lookup(
            asked.distinct().withColumn("is_asked", lit(True)),
            asked.columns,
            nulls_match=True,
        )

        def deduplicate_starts(starts: DataFrame) -> DataFrame:
            return starts.groupBy(*START.station_columns).agg(
                F.min("row_seq").alias("row_seq")
            )

        complete = trips.where(~lacks_name_or_id(START))
        candidates = requested.attach(
            complete if requested.is_broadcast else deduplicate_starts(complete),
            coordinate_keys,
        )
        donors = get_first_per_key(
            deduplicate_starts(candidates.where("is_asked")),
            coordinate_keys,
            ["row_seq"],
        )
        self._lookup = Lookup(
            stage(donors.toDF(*STACKED.station_columns, "row_seq")),
            AXES,
            nulls_match=True,
        )

    def fill(self, df: DataFrame, side: TripSide = START) -> DataFrame:
        """Fill null names and ids independently and add ``donor_row_seq``."""
        return (
            self._lookup.attach(
                df, [side.lat, side.lng], "donor_", needed=lacks_name_or_id(side)
            )
            .withColumns(
                {
                    side.station_name: coalesce(
                        side.station_name, "donor_station_name"
                    ),
                    side.station_id: coalesce(side.station_id, "donor_station_id"),
                }
            )
            .drop("donor_station_name", "donor_station_id")
        )


class EndNameImputer:
    """Impute end station names from the first named end with the same raw id."""

    def __init__(self, ends: DataFrame, side: TripSide = END):
        spellings = (
            ends.where(~lacks_name_or_id(side))
            .groupBy(
                col(side.station_id).alias("station_id"),
                col(side.station_name).alias("station_name"),
            )
            .agg(F.min("row_seq").alias("row_seq"))
        )
        self._lookup = Lookup(
            get_first_per_key(spellings, ["station_id"], ["row_seq"]), ["station_id"]
        )

    def fill(self, df: DataFrame, side: TripSide = END) -> DataFrame:
        """Fill null names and add ``donor_row_seq``."""
        return (
            self._lookup.attach(
                df, [side.station_id], "donor_", needed=col(side.station_name).isNull()
            )
            .withColumn(
                side.station_name, coalesce(side.station_name, "donor_station_name")
            )
            .drop("donor_station_name")
        )


class StationIndex:
    """Look up station ids by exact coordinates or name. Duplicate keys resolve to the last row by ``order``."""

    def __init__(self, stations: DataFrame, order: tuple[str, ...]):
        typed_stations = stations.withColumns(
            {axis: col(axis).cast("double") for axis in AXES}
        )
        self.positions = get_last_per_key(
            typed_stations.dropna(subset=AXES), AXES, order
        ).select(*AXES, "station_id")
        self.names = get_last_per_key(typed_stations, ["station_name"], order).select(
            "station_name", "station_id"
        )
        self._by_position = Lookup(self.positions, AXES)
        self._by_name = Lookup(self.names, ["station_name"])

    def with_candidates(self, df: DataFrame, side: TripSide) -> DataFrame:
        """Add a side's three candidate ids: the coordinate match, normalized reported id and name match."""
        df = self._by_position.attach(df, [side.lat, side.lng], "by_position_")
        df = self._by_name.attach(df, [side.station_name], "by_name_")
        return df.withColumn(
            "own_station_id", normalize_station_id(col(side.station_id))
        )

    def resolve(
        self, trips: DataFrame, coordinates: CoordinateRule = "override"
    ) -> DataFrame:
        """Set each side's station id to its first non-null candidate, or null if there is none."""
        candidate_columns = _ID_SOURCES[coordinates]
        for side in SIDES:
            trips = self.with_candidates(trips, side).withColumn(
                side.station_id, coalesce(*candidate_columns)
            )
            trips = trips.drop(*candidate_columns)
        return trips


def get_first_observation_per_id(observations: DataFrame, passes: int) -> DataFrame:
    """Return the first named observation per normalized id, with coordinates rounded to four decimals."""
    named_observations = with_normalized_ids(
        observations.where(col("station_name").isNotNull()), passes
    ).select(
        "station_id",
        "station_name",
        round_coordinate("lat").alias("lat"),
        round_coordinate("lng").alias("lng"),
        "side",
        is_end().alias("is_end"),
        "row_seq",
    )
    return get_first_per_key(named_observations, ["station_id"], OBSERVATION_ORDER)


def _normalize_id_or_unknown(candidate: Column) -> Column:
    return fill_unknown_station_id(normalize_station_id(candidate))


class StationRepair:
    """Derive and repair station data from raw trips. Intermediate results are built on first use and reused."""

    def __init__(self, raw_trips: DataFrame):
        self._trips = drop_stationless_trips(raw_trips)

    @cached_property
    def _spellings(self) -> DataFrame:
        return stage(
            get_distinct_spellings(
                stack_sides(self._trips, STACKED.station_columns, keep=["row_seq"])
            )
        )

    @cached_property
    def _start_donors(self) -> StartStationImputer:
        return StartStationImputer(
            self._trips,
            self._spellings.where(~is_end() & lacks_name_or_id(STACKED)).select(*AXES),
        )

    @cached_property
    def _end_donors(self) -> EndNameImputer:
        return EndNameImputer(self._spellings.where(is_end()), STACKED)

    @cached_property
    def _stations(self) -> DataFrame:
        return stage(
            get_first_per_key(
                self._first_sightings(),
                ["station_name", "lat", "lng"],
                OBSERVATION_ORDER,
            )
        )

    @cached_property
    def index(self) -> StationIndex:
        """Index of the derived stations by coordinates and by name."""
        return StationIndex(self._stations, OBSERVATION_ORDER)

    def _recovered_spellings(self) -> DataFrame:
        """Return the spellings with missing names and ids imputed. Ids are not yet normalized."""
        starts = self._start_donors.fill(self._spellings.where(~is_end()), STACKED)
        ends = self._end_donors.fill(self._spellings.where(is_end()), STACKED)
        return starts.unionByName(ends).drop("donor_row_seq")

    def _recovered_trips(self) -> DataFrame:
        trips = self._start_donors.fill(self._trips).drop("donor_row_seq")
        return self._end_donors.fill(trips).drop("donor_row_seq")

    def _first_sightings(self) -> DataFrame:
        # Ids are normalized twice: after imputation and again when building the dimension.
        return get_first_observation_per_id(self._recovered_spellings(), passes=2)

    def _candidates(self) -> DataFrame:
        """Return the distinct combinations of candidate ids per side."""
        observations = stack_sides(
            self._recovered_trips(), STACKED.station_columns, keep=["row_seq"]
        )
        return (
            self.index.with_candidates(observations, STACKED)
            .groupBy("side", *_ID_SOURCES["override"])
            .agg(F.min("row_seq").alias("row_seq"), count("*").alias("uses"))
        )

    def stations_by_id(self) -> DataFrame:
        """Return the first observation per id, before deduplication by name and coordinates."""
        return self._first_sightings().drop("is_end")

    def stations(self) -> DataFrame:
        """Return the station dimension, keeping the first observation per id, then per name and coordinates."""
        return self._stations.drop("is_end")

    def repaired_trips(self, coordinates: CoordinateRule = "override") -> DataFrame:
        """Return the retained trips with imputed names and resolved, non-null station ids."""
        return self.index.resolve(self._recovered_trips(), coordinates).withColumns(
            {
                side.station_id: _normalize_id_or_unknown(col(side.station_id))
                for side in SIDES
            }
        )

    def merged_ids(self) -> DataFrame:
        """Return ids dropped from the dimension as duplicates, with the number of starts and ends using each."""
        dedup_window = Window.partitionBy("station_name", "lat", "lng").orderBy(
            *OBSERVATION_ORDER
        )
        normalized = with_normalized_ids(self._recovered_spellings(), passes=2)
        usage_counts = normalized.groupBy("station_id").agg(F.sum("uses").alias("uses"))
        return (
            self._first_sightings()
            .withColumn("kept_station_id", first("station_id").over(dedup_window))
            .where(col("station_id") != col("kept_station_id"))
            .join(usage_counts, "station_id")
            .select("station_id", "kept_station_id", "station_name", "uses")
        )

    def id_provenance(self) -> DataFrame:
        """Count total, overridden, unknown and orphaned station references by side and final id source."""
        station_lookup = Lookup(
            self._stations.select("station_id", lit(True).alias("is_listed")),
            ["station_id"],
        )
        id_source = (
            when(col("by_position_station_id").isNotNull(), "coordinates")
            .when(col("own_station_id").isNotNull(), "own_id")
            .when(col("by_name_station_id").isNotNull(), "name")
            .otherwise("none")
        )
        resolved = self._candidates().withColumn(
            "final_id", _normalize_id_or_unknown(coalesce(*_ID_SOURCES["override"]))
        )
        is_overridden = normalize_station_id(col("own_station_id")) != col("final_id")
        return (
            station_lookup.attach(resolved, ["final_id"])
            .groupBy("side", id_source.alias("id_source"))
            .agg(
                sum_where("uses").alias("trip_rows"),
                sum_where("uses", is_overridden).alias("overridden"),
                sum_where("uses", ~is_known("final_id")).alias("unknown_ids"),
                sum_where(
                    "uses", is_known("final_id") & col("is_listed").isNull()
                ).alias("orphan_ids"),
            )
        )

    def override_conflicts(self) -> DataFrame:
        """Return the id pairs where the override and fallback rules disagree, with occurrence counts."""
        return (
            self._candidates()
            .groupBy(
                _normalize_id_or_unknown(coalesce(*_ID_SOURCES["fallback"])).alias(
                    "fallback_id"
                ),
                _normalize_id_or_unknown(coalesce(*_ID_SOURCES["override"])).alias(
                    "assigned_id"
                ),
            )
            .agg(
                sum_where("uses", ~is_end()).alias("start_sides"),
                sum_where("uses", is_end()).alias("end_sides"),
                F.min("row_seq").alias("first_row_seq"),
            )
            .where(col("fallback_id") != col("assigned_id"))
        )


def recover_start_stations(raw_trips: DataFrame) -> DataFrame:
    """Return imputation results for retained trips missing a start station name or id."""
    trips = drop_stationless_trips(raw_trips)
    incomplete = trips.where(lacks_name_or_id(START))
    imputed = StartStationImputer(
        trips, asked=incomplete.select(START.lat, START.lng)
    ).fill(incomplete)
    return imputed.select(
        "row_seq", START.station_name, START.station_id, "donor_row_seq"
    )


def recover_end_names(raw_trips: DataFrame) -> DataFrame:
    """Return imputation results for retained trips missing an end station name."""
    trips = drop_stationless_trips(raw_trips)
    imputed = EndNameImputer(trips).fill(trips.where(col(END.station_name).isNull()))
    return imputed.select("row_seq", END.station_id, END.station_name, "donor_row_seq")


def summarize_station_id_spellings(raw_trips: DataFrame) -> DataFrame:
    """Return each raw station id with its usage count and its value after one and two normalization passes."""
    raw_id = col("raw_id")
    return (
        stack_sides(raw_trips, ["station_id"])
        .groupBy(col("station_id").alias("raw_id"))
        .agg(count("*").alias("uses"))
        .where(raw_id.isNotNull())
        .select(
            raw_id,
            normalize_station_id(raw_id).alias("station_id"),
            normalize_station_id(raw_id, passes=2).alias("second_pass_id"),
            "uses",
        )
    )
