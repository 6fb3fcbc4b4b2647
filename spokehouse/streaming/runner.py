"""Start streaming queries and replay stored tables through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spokehouse.session import is_local
from spokehouse.sources.filesystem import FileSystem, escape_glob_path
from spokehouse.sources.scratch import create_scratch_folder, scratch_scope, stage
from spokehouse.sources.table_store import TableStore, Transaction

# Moved files keep their modification time, and by default Spark ignores files more than a week old.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder or its subfolders."""
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": max_files_per_batch,
    } | _MAX_FILE_AGE_OPTIONS
    return (
        _create_stream_session(spark)
        .readStream.schema(schema)
        .options(**options)
        .parquet(escape_glob_path(folder))
    )


def with_trigger(
    writer: DataStreamWriter, folder: str, every: str | None
) -> DataStreamWriter:
    """Checkpoint under the output folder and trigger at the interval ``every``, or use ``availableNow`` if unset."""
    writer = writer.option("checkpointLocation", f"{folder}/_checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_stream_to_store(
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[DataFrame, Transaction], None],
    summarize: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "update",
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that applies each micro-batch, or its summary, exactly once to a dedicated store.

    The batch id is committed with the changes, so a batch that Spark replays after a restart is
    detected. It is still computed, because streaming state only advances when the batch is executed.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Adaptive query execution is disabled in a stateful stream's session, so merge in the store's session.
            changes = stage(summarize(batch) if summarize else batch, store.spark)
            if not store.has_batch(batch_id):
                with store.transaction(batch_id) as transaction:
                    apply_batch(changes, transaction)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return with_trigger(writer, store.folder, every).start()


def _create_stream_session(spark: SparkSession) -> SparkSession:
    """Clone the session so that stream-specific settings don't affect other jobs."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    if is_local(spark):
        # Every state partition writes files in every batch; in local mode, the default 200 partitions only add latency.
        cores = spark.sparkContext.defaultParallelism
        session.conf.set(
            _SHUFFLE_PARTITIONS_SETTING,
            min(int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), cores),
        )
    return session


def replay_table(
    df: DataFrame,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job with all rows of a table.

    Rows arrive in batches, out of event-time order. The job processes each batch, stops, and resumes
    from its checkpoint for the next, as it does when run on a schedule.
    """
    spark = df.sparkSession
    fs = FileSystem(spark)
    with scratch_scope():
        work_dir = create_scratch_folder(spark, "replay")
        hash_bucket = pmod(xxhash64(*df.columns), lit(num_batches))
        df.withColumn("wave", hash_bucket).write.partitionBy("wave").parquet(
            f"{work_dir}/waiting"
        )
        fs.make_folder(f"{work_dir}/arrived")
        for batch_index in range(num_batches):
            if fs.exists(f"{work_dir}/waiting/wave={batch_index}"):
                fs.rename(
                    f"{work_dir}/waiting/wave={batch_index}",
                    f"{work_dir}/arrived/wave-{batch_index}",
                )
            start_job(
                read_parquet_stream(spark, f"{work_dir}/arrived", df.schema)
            ).awaitTermination()
