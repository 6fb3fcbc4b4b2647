"""Many-to-one joins that broadcast after a size check, falling back to a shuffle join with skew handling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from spokehouse.session import is_skew_join_enabled
from spokehouse.sources.filesystem import FileSystem
from spokehouse.sources.scratch import stage

BROADCAST_LIMIT_SETTING = "spark.spokehouse.broadcastLimitBytes"
BROADCAST_ROWS_SETTING = "spark.spokehouse.broadcastLimitRows"
_DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
_DEFAULT_BROADCAST_ROWS = 500_000
_NARROW_BROADCAST_ROWS = 20_000
# Hash buckets per partition for skew detection. Salting then replicates about 1 in 64 lookup rows.
_BUCKETS_PER_PARTITION = 64


class Lookup:
    """A lookup table with at most one row per key, derived from stored tables by filtering or grouping.

    The table is broadcast if its source files are small. Otherwise it is staged to measure its actual
    size, and a shuffle join is used if it is still too large. In that case, probe-side keys are counted
    and hot keys salted, unless the session configures AQE to split every skewed join.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], nulls_match: bool = False):
        self._rows, self.is_broadcast = self._prepare(df)
        self._keys = list(keys)
        self._nulls_match = nulls_match

    def _prepare(self, df: DataFrame) -> tuple[DataFrame, bool]:
        """Return the DataFrame to join and whether to broadcast it."""
        if fits_broadcast(df):
            return df, True
        df = stage(df)
        return df, fits_broadcast(df)

    def attach(
        self,
        df: DataFrame,
        on: Sequence[str] | None = None,
        prefix: str = "",
        needed: Column | None = None,
    ) -> DataFrame:
        """Left join the lookup's non-key columns onto ``df``, preserving its row count.

        ``on`` names the join keys in ``df`` if they differ from the lookup's. ``needed`` is a predicate
        for the rows that use the result; all other rows bypass the shuffle.
        """
        key_aliases = [f"_key_{index}" for index in range(len(self._keys))]
        lookup_df = self._rows.select(
            *(
                col(name).alias(key)
                for name, key in zip(self._keys, key_aliases, strict=True)
            ),
            *(
                col(name).alias(prefix + name)
                for name in self._rows.columns
                if name not in self._keys
            ),
        )
        key_pairs = list(zip(on or self._keys, key_aliases, strict=True))
        conditions = [
            (
                col(name).eqNullSafe(col(key))
                if self._nulls_match
                else col(name) == col(key)
            )
            for name, key in key_pairs
        ]
        if self.is_broadcast:
            return df.join(broadcast(lookup_df), conditions, "left").drop(*key_aliases)
        probe_df = df if needed is None else df.where(needed)
        # Salting needs key counts up front, which are unavailable for a stream.
        if df.isStreaming or is_skew_join_enabled(df.sparkSession):
            joined = probe_df.join(lookup_df, conditions, "left").drop(*key_aliases)
        else:
            joined = _salted_left_join(probe_df, lookup_df, key_pairs, conditions).drop(
                *key_aliases
            )
        if needed is None:
            return joined
        return joined.unionByName(
            df.where(~needed.eqNullSafe(True)), allowMissingColumns=True
        )


class NarrowLookup(Lookup):
    """A lookup on a staged table, for narrow rows that are cheap to shuffle.

    Only tables with a very small memory footprint are broadcast, because broadcasts are retained until
    garbage collection and accumulate in jobs with many steps.
    """

    def _prepare(self, df: DataFrame) -> tuple[DataFrame, bool]:
        if df.count() <= _NARROW_BROADCAST_ROWS and fits_broadcast(df):
            return df, True
        return df.hint("merge"), False


def _salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_pairs: list[tuple[str, str]],
    conditions: list[Column],
) -> DataFrame:
    """Left join with salting, spreading each skewed key bucket across partitions in proportion to its size."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def hash_bucket(pairs: list[tuple[str, str]], other_df: DataFrame) -> Column:
        # Hashes depend on the data type, so coerce both keys to the common type the join condition uses.
        coerced_keys = (
            coalesce(key, lit(None).cast(other_df.select(other_key).schema[0].dataType))
            for key, other_key in pairs
        )
        return pmod(
            F.hash(xxhash64(*coerced_keys)),
            lit(num_partitions * _BUCKETS_PER_PARTITION),
        )

    probe_bucket = hash_bucket(key_pairs, lookup_df)
    lookup_bucket = hash_bucket([pair[::-1] for pair in key_pairs], df)
    bucket_sizes = dict(df.groupBy(probe_bucket).count().collect())
    target_size = max(sum(bucket_sizes.values()) / num_partitions, 1)
    salt_counts = {
        bucket: math.ceil(size / target_size)
        for bucket, size in bucket_sizes.items()
        if size > target_size
    }
    if not salt_counts:
        return df.join(lookup_df, conditions, "left")
    salt_map = map_from_arrays(lit(list(salt_counts)), lit(list(salt_counts.values())))
    # Salt by source partition id: it spreads even identical rows and is stable across task retries.
    salted = df.withColumn(
        "_salt", spark_partition_id() % coalesce(salt_map[probe_bucket], lit(1))
    )
    replicated = lookup_df.withColumn(
        "_copy",
        explode(sequence(lit(0), coalesce(salt_map[lookup_bucket], lit(1)) - 1)),
    )
    return salted.join(
        replicated, [*conditions, col("_salt") == col("_copy")], "left"
    ).drop("_salt", "_copy")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's per-join broadcast limit in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is backed by Parquet files within the session's broadcast byte and row limits."""
    spark = df.sparkSession
    max_bytes = get_broadcast_limit(spark)
    max_rows = int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)))
    uris = df.inputFiles()
    if not uris or not all(uri.endswith(".parquet") for uri in uris):
        return False
    fs = FileSystem(spark)
    return fs.are_within(uris, max_bytes) and fs.parquet_rows(uris) <= max_rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df


def broadcast_or_shuffle(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, otherwise a sort-merge join.

    Use instead of ``broadcast_if_small`` for data that compresses so well that Spark would
    auto-broadcast millions of rows.
    """
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ``order_by`` order, deduplicating map-side before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in ``order_by`` order."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *value_columns)).alias("picked")
    )
    return deduplicated.select(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )
