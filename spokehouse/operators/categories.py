"""Rider and vehicle dimensions, which map labels to the integer surrogate keys used in the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from spokehouse.operators.lookups import Lookup
from spokehouse.schema import CATEGORIES, RIDER, VEHICLE, CategoryDimension
from spokehouse.sources.scratch import stage


def observed_labels(raw_trips: DataFrame) -> DataFrame:
    """Return each dimension's non-null labels with their ``first_row_seq`` and ``trip_rows``, in a single scan."""
    label_structs = [
        struct(
            lit(category.dimension).alias("dimension"),
            col(category.label).alias("label"),
        )
        for category in CATEGORIES
    ]
    return (
        raw_trips.groupBy(*(category.label for category in CATEGORIES))
        .agg(F.min("row_seq").alias("row_seq"), count("*").alias("trips"))
        .select(inline(array(*label_structs)), "row_seq", "trips")
        .where(col("label").isNotNull())
        .groupBy("dimension", "label")
        .agg(F.min("row_seq").alias("first_row_seq"), F.sum("trips").alias("trip_rows"))
    )


def assign_label_ids(labels: DataFrame) -> DataFrame:
    """Assign zero-based ids to each dimension's labels in order of first appearance."""
    label_id = (
        row_number().over(Window.partitionBy("dimension").orderBy("first_row_seq")) - 1
    )
    return labels.select(
        "dimension", "label", label_id.alias("label_id"), "first_row_seq", "trip_rows"
    )


def as_dimension(labels: DataFrame, category: CategoryDimension) -> DataFrame:
    """Project one category's labels and ids to the schema of its dimension table."""
    return labels.where(col("dimension") == category.dimension).select(
        col("label").alias(category.label),
        col("label_id").alias(category.dimension_key),
    )


def derive_dimensions(raw_trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the ``members`` and ``rideable`` dimension tables from the labels in the trips."""
    labels = stage(assign_label_ids(observed_labels(raw_trips)))
    return as_dimension(labels, RIDER), as_dimension(labels, VEHICLE)


def union_dimension_labels(members: DataFrame, rideable: DataFrame) -> DataFrame:
    """Union both dimension tables into rows of ``dimension``, ``label`` and ``label_id``."""
    riders, vehicles = (
        dimension.select(
            lit(category.dimension).alias("dimension"),
            col(category.label).alias("label"),
            col(category.dimension_key).alias("label_id"),
        )
        for category, dimension in ((RIDER, members), (VEHICLE, rideable))
    )
    return riders.union(vehicles)


def new_labels(
    raw_trips: DataFrame, members: DataFrame, rideable: DataFrame
) -> DataFrame:
    """Return incoming labels missing from the dimensions, with ids continuing from each dimension's maximum."""
    existing_labels = union_dimension_labels(members, rideable)
    next_ids = existing_labels.groupBy("dimension").agg(
        (F.max("label_id") + 1).alias("next_id")
    )
    return (
        assign_label_ids(
            observed_labels(raw_trips).join(
                existing_labels, ["dimension", "label"], "left_anti"
            )
        )
        .join(next_ids, "dimension", "left")
        .select(
            "dimension",
            "label",
            (col("label_id") + zeroifnull("next_id")).alias("label_id"),
        )
    )


def encode_labels(
    trips: DataFrame, members: DataFrame, rideable: DataFrame
) -> DataFrame:
    """Replace rider and vehicle labels with their surrogate keys; null or unmatched labels map to null."""
    for category, dimension in ((VEHICLE, rideable), (RIDER, members)):
        label_ids = dimension.select(
            category.label, col(category.dimension_key).alias(category.fact_key)
        )
        trips = Lookup(label_ids, [category.label]).attach(trips).drop(category.label)
    return trips
