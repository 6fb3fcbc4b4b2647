"""Memory-efficient filtering of wide rows by a set of keys, avoiding a shuffle where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from spokehouse.operators.lookups import get_broadcast_limit

_KEYS_PER_BUCKET = 32
# Estimated bytes per key: its slot in the bucket array plus its share of the row overhead.
_SLOT_BYTES = 10


class KeySet:
    """A set of keys from one column of a staged table. Duplicates are allowed, and nulls never match.

    Broadcasting one row per key costs about 70 bytes per numeric key. Hashing the keys into buckets and
    broadcasting one array per bucket reduces that to about 10. If the result still exceeds the session's
    broadcast limit, a shuffle join is used instead.
    """

    def __init__(self, keys_df: DataFrame, name: str):
        self._name = name
        self._keys = keys_df.select(col(name).alias("_key")).where(
            col("_key").isNotNull()
        )
        self._type = self._keys.schema[0].dataType
        padded_string_bytes = octet_length(col("_key").cast("string")) + 8
        payload_bytes = (
            lit(0) if isinstance(self._type, IntegralType) else padded_string_bytes
        )
        key_count, size_bytes = self._keys.agg(
            count("*"), zeroifnull(F.sum(payload_bytes + _SLOT_BYTES))
        ).first()
        self._buckets = key_count // _KEYS_PER_BUCKET + 1
        self.is_empty = key_count == 0
        self.is_broadcast = size_bytes <= get_broadcast_limit(keys_df.sparkSession)

    def select(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set (semi join). The key column must have the same name in ``df``."""
        return self._filter(df, is_listed=True)

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set (anti join)."""
        return self._filter(df, is_listed=False)

    def thin_out(self, df: DataFrame) -> DataFrame:
        """Prefilter with ``select`` only if no shuffle is needed. Downstream steps must ignore unmatched rows."""
        return self.select(df) if self.is_broadcast else df

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a non-null boolean ``flag_column`` indicating whether each row's key is in the set."""
        row_key = col(self._name)
        set_key = col("_key")
        if not self.is_broadcast:
            joined = df.join(
                self._keys.distinct().hint("merge"), row_key == set_key, "left"
            )
            return joined.withColumn(flag_column, set_key.isNotNull()).drop("_key")
        # Hashes depend on the data type, so coerce both keys to the common type a comparison would use.
        set_key = coalesce(
            set_key, lit(None).cast(df.select(row_key).schema[0].dataType)
        )
        row_key = coalesce(row_key, lit(None).cast(self._type))
        buckets = self._keys.groupBy(self._bucket_of(set_key).alias("_bucket")).agg(
            collect_set(set_key).alias("_keys")
        )
        is_match = coalesce(array_contains("_keys", row_key), lit(False))
        joined = df.join(
            broadcast(buckets), self._bucket_of(row_key) == col("_bucket"), "left"
        )
        return joined.withColumn(flag_column, is_match).drop("_bucket", "_keys")

    def _filter(self, df: DataFrame, is_listed: bool) -> DataFrame:
        row_key = col(self._name)
        set_key = col("_key")
        is_match = col("_found")
        if not self.is_broadcast:
            return df.join(
                self._keys.hint("merge"),
                row_key == set_key,
                "semi" if is_listed else "anti",
            )
        return (
            self.mark(df, "_found")
            .where(is_match if is_listed else ~is_match)
            .drop("_found")
        )

    def _bucket_of(self, key: Column) -> Column:
        return pmod(xxhash64(key), lit(self._buckets))
