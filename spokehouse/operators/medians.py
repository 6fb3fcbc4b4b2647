"""Exact medians of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    struct,
    try_divide,
)

from spokehouse.operators.lookups import Lookup
from spokehouse.sources.scratch import stage

_NUM_BINS = 1024


def compute_exact_medians(
    histogram: DataFrame, keys: Sequence[str], max_sorted_rows: int = 1_000_000
) -> DataFrame:
    """The ``median`` per key of rows with a finite ``value`` and a whole, positive ``weight``.

    For an even total weight it is the mean of the middle two. ``median`` and ``percentile`` would
    gather all of a group's values in one task. Here the range that holds a group's middle is narrowed
    by counting rows in bins, until at most ``max_sorted_rows`` are left to sort. The input is read
    once per narrowing, so it should be stored.
    """
    keys = list(keys)
    ranges = histogram.groupBy(*keys).agg(
        F.sum("weight").alias("total"),
        lit(0).cast("long").alias("below"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("rows"),
    )
    middles = array(expr("(total + 1) div 2"), expr("total div 2 + 1"))
    ranges = stage(
        ranges.withColumn("position", explode(array_distinct(middles))).drop("total")
    )
    is_open = col("low") < col("high")
    while not ranges.where(is_open & (col("rows") > max_sorted_rows)).isEmpty():
        fraction = try_divide(col("value") - col("low"), col("high") - col("low"))
        ranges = stage(
            _narrow_ranges(histogram, ranges, keys, floor(fraction * _NUM_BINS))
        )
    return (
        _narrow_ranges(histogram, ranges, keys, col("value"))
        .groupBy(*keys)
        .agg(avg("low").alias("median"))
    )


def _narrow_ranges(
    histogram: DataFrame, ranges: DataFrame, keys: list[str], bin_no: Column
) -> DataFrame:
    """Shrink each range to the bin in which the cumulative weight reaches its ``position``."""
    per_key = ranges.groupBy(*keys).agg(
        collect_list(struct("position", "below", "low", "high")).alias("ranges")
    )
    reached = col("below") + F.sum("weight").over(
        Window.partitionBy(*keys, "position").orderBy("bin_no")
    )
    return (
        Lookup(per_key, keys)
        .attach(histogram)
        .select(*keys, "value", "weight", inline("ranges"))
        .where(col("value").between(col("low"), col("high")))
        .groupBy(*keys, "position", "below", bin_no.alias("bin_no"))
        .agg(
            F.sum("weight").alias("weight"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("rows"),
        )
        .withColumn("below", reached - col("weight"))
        .where((col("position") - col("below")).between(1, col("weight")))
        .select(*keys, "position", "below", "low", "high", "rows")
    )
