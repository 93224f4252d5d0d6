"""Queries for fetching and ingesting bank statements."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cursors, fetch_audit, statements
from ledgerline.operators.schema_drift import describe_columns, undeclared_keys
from ledgerline.plans import ingest
from ledgerline.queries.export import AS_OF, TABLES, read, create_scratch_namespace
from ledgerline.schemas import RAW_CORE_SCHEMA, RESPONSES_SCHEMA
from ledgerline.sources.calls import replay_requests

_INGEST_INPUT_TABLES = [TABLES.cursors, TABLES.responses]


def fetch_windows(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Return the 30-day fetch windows needed to backfill each account."""
    backfill_ranges = cursors.get_backfill_ranges(
        *read(spark, folder, TABLES.cursors), ingest.get_initial_cursor(as_of), as_of
    )
    return cursors.split_into_fetch_windows(backfill_ranges).drop("owner_id")


def fetch_with_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recorded request's response after at most two attempts, keeping failures as rows."""
    return replay_requests(*read(spark, folder, TABLES.responses))


def statement_pagination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether pagination completed, was interrupted or stalled for each fetch window."""
    return fetch_audit.page_chains(*read(spark, folder, TABLES.responses))


def fetch_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time ranges to refetch because no successful fetch covered them."""
    return fetch_audit.coverage_gaps(*read(spark, folder, TABLES.responses))


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily bank API calls by outcome, along with those that exceeded the rate limit."""
    return fetch_audit.fetch_health(
        *read(spark, folder, TABLES.responses, TABLES.cursors)
    )


def statement_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid responses into one typed row per JSON object and quarantine malformed bodies."""
    namespace = create_scratch_namespace(spark, folder, reads=[TABLES.responses])
    decoded, rejected = statements.decode_statements_with_rejects(
        namespace.read(TABLES.responses, RESPONSES_SCHEMA)
    )
    ingest.quarantine_rejected(namespace, rejected)
    return decoded.drop("loaded_at")


def next_cursor(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Return each account's next fetch cursor and whether it advanced."""
    namespace = create_scratch_namespace(spark, folder, reads=_INGEST_INPUT_TABLES)
    return ingest.advance_cursors(namespace, as_of).drop("owner_id")


def ingest_transactions(
    spark: SparkSession, folder: str, as_of: int = AS_OF
) -> DataFrame:
    """Run ingestion and read back the transactions it appended to the raw table."""
    namespace = create_scratch_namespace(
        spark, folder, reads=_INGEST_INPUT_TABLES, appends_to=[TABLES.raw]
    )
    result = ingest.ingest_transactions(namespace, as_of)
    return namespace.read_loads(
        TABLES.raw, result.load_ids(TABLES.raw), RAW_CORE_SCHEMA
    )


def evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Evolve the raw table's schema to include every response key and describe the resulting columns."""
    namespace = create_scratch_namespace(
        spark, folder, reads=[TABLES.responses], appends_to=[TABLES.raw]
    )
    original_schema = namespace.read(TABLES.raw).schema
    ingest.append_all_objects(namespace)
    return describe_columns(namespace.read(TABLES.raw), original_schema)


def undeclared_statement_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report response keys outside the declared schema, with when they were seen and their value types."""
    return undeclared_keys(*read(spark, folder, TABLES.responses))


def cursor_audit(spark: SparkSession, folder: str, as_of: int = AS_OF) -> DataFrame:
    """Find accounts whose cursor is missing, in the future, stale or inconsistent with their stored rows."""
    return cursors.audit_cursors(
        *read(spark, folder, TABLES.cursors, TABLES.raw, TABLES.staging), as_of
    )
