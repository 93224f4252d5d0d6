"""Shared streaming utilities: query startup, triggers and exactly-once writes.

Spark may replay a micro-batch after a restart. Each batch therefore gets a load ID, built from the
checkpointed query ID and the batch ID, and a table accepts each load ID only once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.operators.versions import first_by
from ledgerline.plans.report import Report
from ledgerline.runtime import cached, default_settings
from ledgerline.sources.catalog import Namespace

POLL_SECONDS = 60

_UNLIMITED_PARTITIONS = 2**31 - 1
# Some streams keep state for every key indefinitely, so use RocksDB to let state grow beyond memory.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    ``poll_seconds`` overrides the job's default trigger interval. With ``drain``, the query processes
    all available data and stops. ``progress_folder`` is the checkpoint location, by default inside the
    namespace. ``on_report`` is called with each batch's report, which is also logged.
    """

    poll_seconds: int | None = None
    drain: bool = False
    progress_folder: str | None = None
    on_report: Callable[[Report], None] | None = None


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory, oldest first, with the given schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def read_table_stream(
    namespace: Namespace, table: str, schema: StructType
) -> DataFrame:
    """Stream the rows written to a table in the namespace.

    Rows are unordered and are redelivered if a write is retried or the table is rewritten. This is safe
    for the notice streams, which deduplicate, but not for streams that count rows or require ordering.
    """
    return read_landing_stream(
        namespace.spark, f"{namespace.folder_of(table)}/*", schema
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *order_by: str
) -> DataFrame:
    """Keep the first row per key, ordered by batch and then ``order_by``. Requires ``update`` output mode.

    ``dropDuplicates`` would pick an arbitrary row within a batch and shuffle every duplicate. An
    aggregation respects the ordering and combines duplicates before the shuffle. State is never
    evicted, since a duplicate may arrive at any time.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    first_rows = first_by(timestamped, keys, struct("_batch_time", *order_by))
    return first_rows.filter(col("_batch_time") == current_timestamp()).drop(
        "_batch_time"
    )


def start_stream(
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], Report],
    namespace: Namespace,
    options: StreamOptions,
    poll_seconds: int = POLL_SECONDS,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, load_id)`` for each non-empty micro-batch."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # An aggregated batch can carry a stale sort order that breaks caching. The coalesce clears it.
        with cached(batch_df.coalesce(_UNLIMITED_PARTITIONS)) as cached_df:
            # count() materializes the whole batch once, which also commits the state store.
            if cached_df.count():
                report = process_batch(cached_df, f"{query_id}-{batch_id}")
                if options.on_report is not None:
                    options.on_report(report)

    writer = (
        stream.writeStream.queryName(f"{namespace.name}.{job_name}")
        .outputMode(output_mode)
        .option(
            "checkpointLocation",
            options.progress_folder or f"{namespace.location}/_progress/{job_name}",
        )
        .foreachBatch(on_batch)
    )
    with default_settings(stream.sparkSession, _ROCKSDB_STATE_STORE_CONFIG):
        if options.drain:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{options.poll_seconds or poll_seconds} seconds"
        ).start()
