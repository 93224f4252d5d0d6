"""Streaming jobs that poll the bank and process its responses, which must arrive in ``response_id`` order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.functions.times import format_month
from ledgerline.operators.fetch_audit import FAILURE_RUNS_SCHEMA, find_failure_runs
from ledgerline.operators.review import notices
from ledgerline.operators.staging import StagingOptions
from ledgerline.plans import ingest
from ledgerline.plans.ledger import poll_bank
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.staging import append_staged
from ledgerline.plans.tables import Tables
from ledgerline.plans.writes import upsert_periods
from ledgerline.runtime import cached
from ledgerline.schemas import (
    CURSORS_SCHEMA,
    RAW_CORE_SCHEMA,
    RESPONSES_SCHEMA,
    STAGING_SCHEMA,
)
from ledgerline.sources.bank import StatementReader
from ledgerline.sources.catalog import Load, Namespace
from ledgerline.streaming.runner import StreamOptions, start_stream

# Table property on the stream starts table: the initial cursor for accounts that have none in that table.
DEFAULT_START_PROPERTY = "ledgerline.default_start"
OUTAGE_FAILURE_THRESHOLD = 3

INGESTED_SCHEMA = StructType([*RAW_CORE_SCHEMA, RESPONSES_SCHEMA["response_id"]])


def start_polling(
    namespace: Namespace,
    reader: StatementReader,
    tables: Tables = Tables(),
    staging_options: StagingOptions = StagingOptions(),
    most_time_drift: int | None = None,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Fetch, ingest and stage on every trigger, in one long-lived session.

    Progress is tracked in the cursor table. Stream offsets cannot be used because they are fixed
    before the batch is read, whereas a cursor depends on the bank's response.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> Report:
        now = int(reader.policy.clock.now())
        return poll_bank(
            namespace, reader, now, tables, staging_options, most_time_drift
        )

    rate_source = namespace.spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return start_stream(
        "polling", rate_source.load(), process_batch, namespace, options
    )


def start_ingest(
    responses: DataFrame,
    namespace: Namespace,
    as_of: int | None = None,
    tables: Tables = Tables(),
    most_time_drift: int | None = None,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Write each transaction to the raw table exactly once and update the cursors."""
    ingest_batch = _make_ingest_handler(namespace, as_of, tables, most_time_drift)

    def process_batch(batch_df: DataFrame, load_id: str) -> Report:
        return build_report("ingest", *ingest_batch(batch_df, load_id))

    return start_stream("ingest", responses, process_batch, namespace, options)


def start_statements_to_notices(
    responses: DataFrame,
    namespace: Namespace,
    as_of: int | None = None,
    tables: Tables = Tables(),
    staging_options: StagingOptions = StagingOptions(),
    most_time_drift: int | None = None,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Ingest, stage and write review notices in a single job.

    Each step reads only the load written by the previous step. As a result, no high watermark is needed,
    late transactions are staged too, and a replayed batch completes any unfinished steps.
    """
    ingest_batch = _make_ingest_handler(namespace, as_of, tables, most_time_drift)

    def process_batch(batch_df: DataFrame, load_id: str) -> Report:
        ingest_loads = ingest_batch(batch_df, load_id)
        raw = namespace.read_loads(tables.raw, [load_id], RAW_CORE_SCHEMA)
        staging_load = append_staged(namespace, raw, tables, staging_options, load_id)
        messages = notices(
            namespace.read_loads(tables.staging, [load_id], STAGING_SCHEMA)
        ).distinct()
        notices_load = namespace.append(tables.notices, messages, load_id)
        return build_report(
            "statements_to_notices", *ingest_loads, staging_load, notices_load
        )

    return start_stream(
        "statements_to_notices", responses, process_batch, namespace, options
    )


def _make_ingest_handler(
    namespace: Namespace, as_of: int | None, tables: Tables, most_time_drift: int | None
) -> Callable[[DataFrame, str], list[Load]]:
    """Build the function that ingests one micro-batch of responses.

    It filters on a snapshot of the cursors taken when the stream first started. Filtering on the live
    cursors would drop late transactions, and which ones would depend on the batch boundaries.
    """
    if not namespace.exists(tables.stream_starts):
        cursors = namespace.read_or_empty(tables.cursors, CURSORS_SCHEMA)
        namespace.replace(
            tables.stream_starts,
            cursors,
            properties={DEFAULT_START_PROPERTY: ingest.get_initial_cursor(as_of)},
        )
    initial_cursors = namespace.read(tables.stream_starts)
    default_start = int(
        namespace.properties(tables.stream_starts)[DEFAULT_START_PROPERTY]
    )

    def ingest_batch(batch_df: DataFrame, load_id: str) -> list[Load]:
        progress = ingest.store_responses(
            namespace,
            batch_df,
            initial_cursors,
            default_start,
            tables,
            load_id,
            most_time_drift,
        )
        return [*progress.loads, ingest.save_cursors(namespace, progress, tables)]

    return ingest_batch


def start_outage_watch(
    responses: DataFrame,
    namespace: Namespace,
    tables: Tables = Tables(),
    least_failures: int = OUTAGE_FAILURE_THRESHOLD,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Publish an account outage after ``least_failures`` consecutive failed calls; update it until one succeeds.

    Open failure runs are stored in a table rather than in per-key state, which would cause skew by
    sending all calls for a high-volume account to a single task.
    """
    outage_keys = ["account_id", "first_response_id"]

    def process_batch(batch_df: DataFrame, load_id: str) -> Report:
        if namespace.has_load(tables.open_failure_runs, load_id):
            return build_report("outage_watch")
        previous_open_runs = namespace.read_or_empty(
            tables.open_failure_runs, FAILURE_RUNS_SCHEMA
        )
        with cached(find_failure_runs(batch_df, previous_open_runs)) as failure_runs:
            outages = failure_runs.filter(col("failures") >= least_failures)
            outages = outages.withColumn("month", format_month("started_at"))
            outages_load = upsert_periods(
                namespace,
                tables.outages,
                outages,
                "month",
                lambda existing: existing.join(
                    outages, outage_keys, "left_anti"
                ).unionByName(outages),
            )
            open_runs = failure_runs.filter(col("recovered_at").isNull())
            open_runs_load = namespace.replace(
                tables.open_failure_runs, open_runs, load_id=load_id
            )
        return build_report("outage_watch", outages_load, open_runs_load)

    calls = responses.select("account_id", "response_id", "requested_at", "status")
    return start_stream("outage_watch", calls, process_batch, namespace, options)
