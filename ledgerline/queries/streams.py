"""Streaming jobs, backfilled from an export in several batches with restarts in between."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerline.operators.fetch_audit import FAILURE_RUNS_SCHEMA
from ledgerline.plans.staging_table import read_staging, read_staging_with_edits
from ledgerline.queries.export import AS_OF, TABLES, create_scratch_namespace
from ledgerline.schemas import STAGING_SCHEMA
from ledgerline.sources.catalog import Namespace
from ledgerline.sources.files import read_exported_table
from ledgerline.streaming import loads, notices, review, statements
from ledgerline.streaming.backfill import BackfillSource, backfill


def _read_history(
    spark: SparkSession, folder: str, table: str, order_by: str | None = None
) -> BackfillSource:
    return BackfillSource(read_exported_table(spark, folder, table), order_by)


def stream_statements(
    spark: SparkSession, folder: str, as_of: int = AS_OF
) -> DataFrame:
    """Return the raw table built by streaming ingestion, with each transaction exactly once."""
    namespace = create_scratch_namespace(spark, folder, reads=[TABLES.cursors])
    start_query = partial(statements.start_ingest, namespace=namespace, as_of=as_of)
    backfill(start_query, _read_history(spark, folder, TABLES.responses, "response_id"))
    return namespace.read_or_empty(TABLES.raw, statements.INGESTED_SCHEMA)


def stream_statements_to_notices(
    spark: SparkSession, folder: str, as_of: int = AS_OF
) -> DataFrame:
    """Run ingestion, staging and the review feed as one streaming job and return the notices."""
    namespace = create_scratch_namespace(
        spark, folder, reads=[TABLES.cursors, TABLES.dictionary_en, TABLES.rules]
    )
    start_query = partial(
        statements.start_statements_to_notices, namespace=namespace, as_of=as_of
    )
    backfill(start_query, _read_history(spark, folder, TABLES.responses, "response_id"))
    return namespace.read_or_empty(TABLES.notices, review.NOTICES_SCHEMA)


def stream_fetch_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's periods of consecutive fetch failures and their recovery times."""
    namespace = Namespace.scratch(spark)
    start_query = partial(statements.start_outage_watch, namespace=namespace)
    backfill(start_query, _read_history(spark, folder, TABLES.responses, "response_id"))
    return namespace.read_or_empty(TABLES.outages, FAILURE_RUNS_SCHEMA)


def stream_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rows above each account's watermark into staging and return the table."""
    namespace = create_scratch_namespace(
        spark, folder, reads=[TABLES.dictionary_en, TABLES.rules]
    )
    start_query = partial(loads.start_staging, namespace=namespace)
    backfill(start_query, _read_history(spark, folder, TABLES.raw, "loaded_at"))
    return read_staging(namespace)


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows dropped by the watermark, classified as late (lost data) or redelivered."""
    namespace = Namespace.scratch(spark)
    start_query = partial(loads.start_late_row_capture, namespace=namespace)
    backfill(start_query, _read_history(spark, folder, TABLES.raw, "loaded_at"))
    return namespace.read_or_empty(TABLES.late_rows, loads.LATE_ROWS_SCHEMA)


def stream_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's daily totals, excluding redeliveries and rows beyond the allowed lateness."""
    namespace = Namespace.scratch(spark)
    start_query = partial(loads.start_daily_spend, namespace=namespace)
    backfill(start_query, _read_history(spark, folder, TABLES.raw, "loaded_at"))
    return namespace.read_or_empty(TABLES.daily_spend, loads.DAILY_SPEND_SCHEMA)


def stream_review_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outbox of deduplicated notices, one per pending transaction."""
    namespace = Namespace.scratch(spark)
    start_query = partial(review.start_review_feed, namespace=namespace)
    backfill(start_query, _read_history(spark, folder, TABLES.staging))
    return namespace.read_or_empty(TABLES.notices, review.NOTICES_SCHEMA)


def stream_open_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the notices still open after staged rows, decisions and patches arrive in any order."""
    namespace = Namespace.scratch(spark)
    start_query = partial(notices.start_open_notices, namespace=namespace)
    backfill(
        start_query,
        *(
            _read_history(spark, folder, table)
            for table in (TABLES.staging, TABLES.replies, TABLES.patches)
        )
    )
    return namespace.read_or_empty(TABLES.open_notices, notices.OPEN_NOTICES_SCHEMA)


def stream_review_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return staging after processing out-of-order decisions, with the ``seq`` of the one applied."""
    namespace = create_scratch_namespace(spark, folder, reads=[TABLES.staging])
    start_query = partial(review.start_decision_log, namespace=namespace)
    backfill(start_query, _read_history(spark, folder, TABLES.replies))
    edited_df = read_staging_with_edits(namespace)
    return edited_df.select(
        *STAGING_SCHEMA.names, col("last_edit_seq").alias("decided_seq")
    )


def stream_category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published category ranking across all accounts."""
    namespace = Namespace.scratch(spark)
    start_query = partial(review.start_category_ranking, namespace=namespace)
    backfill(start_query, _read_history(spark, folder, TABLES.staging))
    return namespace.read_or_empty(TABLES.overall_ranking, review.RANKING_SCHEMA)


def stream_overdue_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reminder for each pending transaction with no decision within seven days."""
    namespace = Namespace.scratch(spark)
    backfill(
        partial(review.start_reminders, namespace=namespace),
        _read_history(spark, folder, TABLES.staging, "trn_unix"),
        _read_history(spark, folder, TABLES.replies, "replied_at"),
    )
    review.pass_deadlines(namespace)
    return namespace.read(TABLES.reminders)
