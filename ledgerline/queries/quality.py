"""Data quality and maintenance queries for the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from ledgerline.operators import quality
from ledgerline.operators.versions import DELIVERY_KEYS, TRANSACTION_KEYS
from ledgerline.plans import maintenance
from ledgerline.queries.export import TABLES, read, create_scratch_namespace


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new transactions, redeliveries and duplicates written by each load."""
    return quality.load_counts(*read(spark, folder, TABLES.raw))


def raw_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per validation failure for each rejected delivery."""
    namespace = create_scratch_namespace(spark, folder, reads=[TABLES.raw])
    maintenance.validate_raw(namespace)
    rejected = namespace.read(TABLES.rejected_deliveries)
    return rejected.select(
        *DELIVERY_KEYS, explode("problems").alias("problem"), "copies"
    )


def compact_raw_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the raw table to the latest row per transaction and return its main columns."""
    namespace = create_scratch_namespace(spark, folder, reads=[TABLES.raw])
    maintenance.compact_raw(namespace)
    return namespace.read(TABLES.compacted).select(
        *TRANSACTION_KEYS,
        *maintenance.MERGED_COLUMNS,
        "loaded_at",
        "first_loaded_at",
        "deliveries",
        "month"
    )


def upsert_statement_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the fetched transactions and return all current rows with their change type."""
    namespace = create_scratch_namespace(
        spark, folder, reads=[TABLES.raw, TABLES.responses]
    )
    maintenance.upsert_statement_rows(namespace)
    return namespace.read(TABLES.current)


def reconcile_raw_and_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions that are missing, duplicated or have a mismatched amount in staging."""
    return quality.reconcile(*read(spark, folder, TABLES.raw, TABLES.staging))


def balance_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find discrepancies in the bank's running balance, which indicate missing or incorrect transactions."""
    return quality.balance_breaks(*read(spark, folder, TABLES.raw))


def hold_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each authorization hold with its settled amount, if any."""
    return quality.hold_settlements(*read(spark, folder, TABLES.raw))
