"""Parquet tables with transactional replace, append and merge that neither lose nor duplicate rows."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from spokehouse.concurrency import run_concurrently
from spokehouse.operators.key_sets import KeySet
from spokehouse.operators.lookups import broadcast_or_shuffle
from spokehouse.sources.catalog import register_in_catalog, list_catalog_entry_files
from spokehouse.sources.commit_log import CommitLog, new_version_name, version_path
from spokehouse.sources.filesystem import FileSystem, escape_glob_path
from spokehouse.sources.tables import create_empty_table

Transform = Callable[[DataFrame], DataFrame]


class TableStore:
    """A job's named tables. The commit log tracks the folders and files (*parts*) that make up each table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._log = CommitLog(spark, folder)
        self.folder = self._log.folder

    def has(self, name: str) -> bool:
        return name in self._log.current().get("tables", {})

    def read(self, name: str, fallback_schema: str | None = None) -> DataFrame:
        """Read a snapshot of the table. Later commits don't affect the returned DataFrame."""
        like = (
            None
            if fallback_schema is None
            else create_empty_table(self.spark, fallback_schema)
        )
        return Transaction(self.spark, self._log).read(name, like)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, since a stream may replay a committed batch."""
        last_batch_id = self._log.current().get("batch_id", -1)
        # Spark replays only its last batch; anything older would be silently skipped or duplicated.
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.folder} holds batch {last_batch_id}, but its stream's checkpoint is at {batch_id}"
            )
        return batch_id == last_batch_id

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator["Transaction"]:
        """Open a multi-table transaction that commits atomically on exit, or not at all if the block raises."""
        transaction = Transaction(self.spark, self._log)
        yield transaction
        transaction.commit(batch_id)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the committed result."""
        publish_tables(self, {name: df})
        return self.read(name)

    def stale_files(self) -> list[str]:
        """List data files not referenced by any table or catalog entry, for a retention job to delete."""
        live_parts = Transaction(self.spark, self._log).live_parts()
        return [
            file.location
            for file in FileSystem(self.spark).list_files(self.folder, recursive=True)
            if version_path(file.file_path) == file.file_path
            and file.file_path.endswith(".parquet")
            and live_parts.isdisjoint(
                (
                    file.file_path,
                    file.file_path.partition("/")[0],
                    file.file_path.rpartition("/")[0],
                )
            )
        ]


def publish_tables(
    store: TableStore,
    tables: Mapping[str, DataFrame],
    database: str | None = None,
    partition_by: str | None = None,
    schemas: Mapping[str, StructType] | None = None,
) -> None:
    """Overwrite the tables in one commit, writing the last after the rest, and register them in ``database`` if given."""
    with store.transaction() as transaction:
        *concurrent_writes, final_write = (
            partial(transaction.replace, name, df, partition_by)
            for name, df in tables.items()
        )
        run_concurrently(store.spark, concurrent_writes)
        final_write()
        for name, df in tables.items():
            transaction.list_in_catalog(
                name, database, schemas[name] if schemas else df.schema, partition_by
            )


class Transaction:
    """Pending changes to a store's tables. Every write goes to a new folder.

    The ``by`` argument is the partition expression: a low-cardinality date or number.
    """

    def __init__(self, spark: SparkSession, log: CommitLog):
        self._spark = spark
        self._log = log
        self._changed = set()
        self.commits_before, self._entry = log.last()
        self._tables, self._catalog = self._entry.setdefault(
            "tables", {}
        ), self._entry.setdefault("catalog", {})

    def read(
        self,
        name: str,
        like: DataFrame | None = None,
        parts: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table or its ``parts``, with pending changes. A missing table is empty, with the schema of ``like``."""
        if name not in self._tables:
            if like is None:
                raise LookupError(f"{self._log.folder} has no table {name}")
            return like.limit(0)
        paths = [
            escape_glob_path(f"{self._log.folder}/{part}")
            for part in (self._parts(name) if parts is None else parts)
        ]
        schema = StructType.fromJson(self._tables[name]["schema"])
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_table(self._spark, schema.toDDL())
        )

    def partitions(self, name: str, df: DataFrame, by: Column) -> list[str]:
        """Return the parts of a partitioned table that match the partition values in ``df``."""
        partition_dirs = {
            f"partition={value}"
            for (value,) in df.select(_partition_value(by)).distinct().collect()
        }
        return [
            part
            for part in self._parts(name)
            if not partition_dirs.isdisjoint(part.split("/"))
        ]

    def with_files(self, name: str, like: DataFrame) -> DataFrame:
        """Read the table with a ``file`` column containing each row's source file path."""
        file_path = col("_metadata.file_path") if self._parts(name) else lit("")
        return self.read(name, like).withColumn("file", file_path)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table. If partitioned by its last column, it can only be changed by another overwrite."""
        part = f"{new_version_name()}-{name}"
        df.write.parquet(f"{self._log.folder}/{part}", partitionBy=partition_by)
        self._set(name, df.schema, {"parts": [part]})

    def promote(self, source: str, name: str, columns: Sequence[str]) -> None:
        """Replace a table with a projection of ``source``, sharing its files instead of copying them."""
        self._set(
            name,
            self.read(source).select(*columns).schema,
            {"parts": self._parts(source)},
        )

    def append(self, name: str, df: DataFrame, by: Column | None = None) -> list[str]:
        """Append rows to a table and return the new parts, which contain only those rows."""
        new_parts = self._write(name, df, by)
        self._set(
            name, df.schema, self._log.extended(self._tables.get(name, {}), new_parts)
        )
        return new_parts

    def rewrite(
        self,
        name: str,
        like: DataFrame,
        parts: Sequence[str],
        transform: Transform,
        by: Column,
        regroup: bool = True,
    ) -> None:
        """Rewrite the given parts or files by applying ``transform`` to their rows, leaving the rest untouched.

        Filtered rows remain clustered by partition, so filter-only transforms can skip the shuffle with ``regroup=False``.
        """
        new_parts = self._write(
            name, transform(self.read(name, like, parts)), by, regroup
        )
        existing_parts = set(self._parts(name))
        if parent_dirs := existing_parts & {part.rpartition("/")[0] for part in parts}:
            existing_parts = existing_parts - parent_dirs | set(
                map(
                    version_path,
                    self.read(name, like, sorted(parent_dirs)).inputFiles(),
                )
            )
        self._set(
            name,
            like.schema,
            {"parts": sorted(existing_parts - set(parts)) + new_parts},
        )

    def take_out(
        self, name: str, like: DataFrame, parts: Sequence[str], keys: KeySet, by: Column
    ) -> DataFrame:
        """Delete rows matching ``keys`` from the given parts or files, and return the deleted rows.

        The parts are scanned once: the rewrite routes deleted rows to a partition that the table doesn't reference.
        """
        target_partition = when(col("partition"), "taken").otherwise(
            _partition_value(by)
        )
        self.rewrite(
            name,
            like,
            parts,
            lambda df: keys.mark(df, "partition"),
            target_partition,
            regroup=False,
        )
        removed_parts = [
            part for part in self._parts(name) if part.endswith("/partition=taken")
        ]
        self._set(
            name,
            like.schema,
            {
                "parts": [
                    part for part in self._parts(name) if part not in removed_parts
                ]
            },
        )
        return self.read(name, parts=removed_parts)

    def upsert(
        self,
        name: str,
        changes: DataFrame,
        keys: list[str],
        by: Column,
        keep: Column | None = None,
    ) -> None:
        """Upsert changes by key, treating those that fail ``keep`` as deletes. The keys must determine ``by``."""
        upserts = changes if keep is None else changes.where(keep)
        affected_parts = self.partitions(name, changes, by)
        changed_keys = broadcast_or_shuffle(changes.select(*keys))
        self.rewrite(
            name,
            changes,
            affected_parts,
            lambda df: upserts.unionByName(df.join(changed_keys, keys, "anti")),
            by,
        )

    def list_in_catalog(
        self,
        name: str,
        database: str | None,
        schema: StructType,
        partition_by: str | None = None,
    ) -> None:
        """Register the table in ``database``, if given, on commit and keep the entry in sync on later commits."""
        if database is not None:
            self._catalog[name] = {
                "database": database,
                "schema": schema.jsonValue(),
                "partition_by": partition_by,
            }

    def commit(self, batch_id: int | None) -> None:
        if self._changed:
            self._log.commit(
                self._entry | ({} if batch_id is None else {"batch_id": batch_id}),
                self.commits_before,
            )
        for name, entry in self._catalog.items():
            if name in self._changed:
                schema = StructType.fromJson(entry["schema"])
                parts = self._parts(name)
                database = entry["database"]
                partition_by = entry["partition_by"]
                register_in_catalog(
                    self._spark,
                    database,
                    name,
                    schema,
                    self._log.folder,
                    parts,
                    partition_by,
                )

    def live_parts(self) -> set[str]:
        # If a job stopped right after committing, the catalog still points to the previous version.
        files_per_table = (
            list_catalog_entry_files(self._spark, entry["database"], name)
            for name, entry in self._catalog.items()
        )
        catalog_uris = (uri for uris in files_per_table for uri in uris)
        return {part for name in self._tables for part in self._parts(name)} | set(
            map(version_path, catalog_uris)
        )

    def _parts(self, name: str) -> list[str]:
        return self._log.all_parts(self._tables.get(name, {}))

    def _set(self, name: str, schema: StructType, parts: dict) -> None:
        self._tables[name] = parts | {"schema": schema.jsonValue()}
        self._changed.add(name)

    def _write(
        self, name: str, df: DataFrame, by: Column | None, regroup: bool = True
    ) -> list[str]:
        version = f"{new_version_name()}-{name}"
        folder = f"{self._log.folder}/{version}"
        if by is None:
            df.write.parquet(folder)
            return [version]
        df = df.withColumn("partition", _partition_value(by))
        output_df = df.hint("rebalance", "partition") if regroup else df
        output_df.write.parquet(folder, partitionBy="partition")
        files = FileSystem(self._spark).list_files(folder, recursive=True)
        partition_dirs = (file.file_path.rpartition("/")[0] for file in files)
        return sorted(
            {f"{version}/{partition}" for partition in partition_dirs if partition}
        )


def _partition_value(by: Column) -> Column:
    return coalesce(by.cast("string"), lit("none"))


def list_source_files(df: DataFrame) -> list[str]:
    """List the source files of rows from ``Transaction.with_files``, in the format ``Transaction.rewrite`` expects."""
    return sorted(
        version_path(uri) for (uri,) in df.select("file").distinct().collect()
    )
