"""Individual pipeline steps, each run over a full table so it can be inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.assignments import matches_all_conditions
from ledgerline.functions.columns import column_or_null
from ledgerline.functions.money import major_units
from ledgerline.functions.text import mcc_to_string
from ledgerline.functions.times import to_local_datetime, minute_label
from ledgerline.operators import cursors, edits, review, staging, statements
from ledgerline.operators.versions import (
    RAW_VALUE_COLUMNS,
    TRANSACTION_KEYS,
    current_transactions,
)
from ledgerline.plans.ingest import get_initial_cursor
from ledgerline.plans.staging import stage_transactions
from ledgerline.plans.staging_table import read_staging
from ledgerline.queries.export import AS_OF, TABLES, read, create_scratch_namespace
from ledgerline.runtime import materialize
from ledgerline.schemas import LONG, RAW_CORE_SCHEMA, STAGING_SCHEMA

UNCATEGORIZED = {"category": "Other", "handle_marker": "True"}


def month_start_cursor(
    spark: SparkSession, folder: str, as_of: int = AS_OF
) -> DataFrame:
    """Return each account's start cursor, defaulting to the start of the month if it was never loaded."""
    (cursors_df,) = read(spark, folder, TABLES.cursors)
    return cursors_df.withColumn(
        "start_unix", cursors.start_unix(get_initial_cursor(as_of))
    )


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union the stored raw rows with all decoded statement rows by column name, keeping duplicates."""
    raw_df, responses_df = read(spark, folder, TABLES.raw, TABLES.responses)
    return statements.union_batches(raw_df, statements.decode_statements(responses_df))


def append_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append all fetched transactions to the raw table by column name and return the table."""
    namespace = create_scratch_namespace(spark, folder, appends_to=[TABLES.raw])
    fetched_df = statements.decode_statements(*read(spark, folder, TABLES.responses))
    namespace.append(
        TABLES.raw, fetched_df.filter(statements.has_required_fields()).drop("position")
    )
    raw_df = namespace.read(TABLES.raw)
    # An empty batch adds no columns, so response_id may be missing.
    return raw_df.select(
        *RAW_CORE_SCHEMA.names, "loaded_at", column_or_null(raw_df, "response_id", LONG)
    )


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the raw table's data and schema with its latest transaction versions and return it."""
    namespace = create_scratch_namespace(spark, folder, reads=[TABLES.raw])
    namespace.replace(
        TABLES.raw, current_transactions(namespace.read(TABLES.raw), *RAW_VALUE_COLUMNS)
    )
    return namespace.read(TABLES.raw)


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Run an incremental staging load and return only the appended rows."""
    input_tables = [TABLES.raw, TABLES.dictionary_en, TABLES.rules]
    namespace = create_scratch_namespace(
        spark, folder, reads=input_tables, appends_to=[TABLES.staging]
    )
    result = stage_transactions(namespace)
    return namespace.read_loads(
        TABLES.staging, result.load_ids(TABLES.staging), STAGING_SCHEMA
    )


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staging table by namespace and name."""
    return read_staging(create_scratch_namespace(spark, folder, reads=[TABLES.staging]))


def _read_raw_with_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    raw_df, staging_df = read(spark, folder, TABLES.raw, TABLES.staging)
    return staging.with_watermarks(
        raw_df.select(*RAW_CORE_SCHEMA.names),
        materialize(staging.staging_marks(staging_df)),
    )


def high_water_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows above their account's watermark."""
    return _read_raw_with_watermarks(spark, folder).filter(staging.is_above_watermark())


def late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows that staging skips because they are at or below their account's watermark."""
    return _read_raw_with_watermarks(spark, folder).filter(
        ~staging.is_above_watermark()
    )


def staging_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Preview all raw rows in the staging schema without writing anything."""
    return staging.enrich(
        *read(spark, folder, TABLES.raw, TABLES.dictionary_en, TABLES.rules)
    )


def join_mcc_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Join each raw row to its MCC descriptions."""
    raw_df, dictionary_df = read(spark, folder, TABLES.raw, TABLES.dictionary_en)
    return staging.join_dictionary(
        raw_df.select(*TRANSACTION_KEYS, "originalmcc"), dictionary_df
    )


def join_handling_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Join each raw row to its MCC handling rule without applying defaults."""
    joined_df = staging.join_rules(*read(spark, folder, TABLES.raw, TABLES.rules))
    return joined_df.select(*TRANSACTION_KEYS, "originalmcc", *staging.RULE_DEFAULTS)


def rule_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Join each raw row to its MCC handling rule and fill null rule columns with defaults."""
    return join_handling_rules(spark, folder).withColumns(staging.rule_defaults())


def mcc_text_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row with its MCC as a string join key."""
    (raw_df,) = read(spark, folder, TABLES.raw)
    return raw_df.select(
        *TRANSACTION_KEYS, "originalmcc", mcc_to_string("originalmcc").alias("mcc_key")
    )


def local_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row with its local timestamp."""
    (raw_df,) = read(spark, folder, TABLES.raw)
    return raw_df.select(
        *TRANSACTION_KEYS, "time", to_local_datetime("time").alias("ts")
    )


def minor_to_major(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each raw row's amounts from minor to major currency units."""
    (raw_df,) = read(spark, folder, TABLES.raw)
    money_columns = (
        major_units(name).alias(name)
        for name in ("amount", "cashbackamount", "balance")
    )
    return raw_df.select(*TRANSACTION_KEYS, *money_columns)


def pending_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged rows that are pending review."""
    (staging_df,) = read(spark, folder, TABLES.staging)
    return staging_df.filter(review.is_pending())


def match_conditions(
    spark: SparkSession, folder: str, conditions: dict[str, str] | None = None
) -> DataFrame:
    """Return the staged rows that match a bulk edit's conditions (uncategorized rows by default)."""
    (staging_df,) = read(spark, folder, TABLES.staging)
    return staging_df.filter(
        matches_all_conditions(
            UNCATEGORIZED if conditions is None else conditions, STAGING_SCHEMA
        )
    )


def format_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Format each staged row's timestamp to minute precision for display."""
    (staging_df,) = read(spark, folder, TABLES.staging)
    return staging_df.select(
        "account_id", "trn_id", "ts", minute_label("ts").alias("dt")
    )


def review_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Select the columns a reviewer needs to identify each pending transaction."""
    return review.get_review_items(*read(spark, folder, TABLES.staging)).drop(
        "trn_unix"
    )


def review_message(spark: SparkSession, folder: str) -> DataFrame:
    """Build the review notice for each pending row."""
    return review.notices(*read(spark, folder, TABLES.staging))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged and pending rows per category across all accounts."""
    return review.category_counts(*read(spark, folder, TABLES.staging), by=[])


def coerce_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid patches with their values cast to the target column types."""
    return edits.get_accepted_patches(
        edits.validate_patches(*read(spark, folder, TABLES.patches))
    )
