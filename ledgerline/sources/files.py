"""Readers for file-based tables and documents."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerline import schemas
from ledgerline.runtime import get_file_system
from ledgerline.sources.calls import CallPolicy, Transport, fetch_with_retry
from ledgerline.sources.http import HttpTransport

# A ledger export is a directory containing a ``<name>.parquet`` for some or all of these tables.
EXPORTED_TABLES = {
    "account_cursors": schemas.CURSORS_SCHEMA,
    "statement_responses": schemas.RESPONSES_SCHEMA,
    "raw_transactions": schemas.RAW_SCHEMA,
    "stg_transactions": schemas.STAGING_SCHEMA,
    "mcc_en": schemas.DICTIONARY_SCHEMA,
    "mcc_handling": schemas.RULES_SCHEMA,
    "dimension_files": schemas.DIMENSION_FILES_SCHEMA,
    "review_replies": schemas.REPLIES_SCHEMA,
    "trn_patches": schemas.PATCHES_SCHEMA,
    "bulk_edits": schemas.BULK_EDITS_SCHEMA,
    "bank_history": schemas.BANK_HISTORY_SCHEMA,
    "legacy_databases": schemas.LEGACY_DATABASES_SCHEMA,
    "legacy_raw": schemas.LEGACY_RAW_SCHEMA,
    "legacy_staging": schemas.LEGACY_STAGING_SCHEMA,
}


def get_export_path(export_dir: str, table: str) -> str:
    """Return the Parquet path of an exported table."""
    return f"{export_dir.rstrip('/')}/{table}.parquet"


def is_exported(spark: SparkSession, export_dir: str, table: str) -> bool:
    """Return whether the table exists in the export directory."""
    fs, path = get_file_system(spark, get_export_path(export_dir, table))
    return fs.exists(path)


def read_exported_table(spark: SparkSession, export_dir: str, table: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(EXPORTED_TABLES[table]).parquet(
        get_export_path(export_dir, table)
    )


def read_documents(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each file into one ``(kind, body)`` row. ``paths`` maps document kinds to paths."""
    documents = (
        spark.read.text(path, wholetext=True)
        .select(lit(kind), "value")
        .toDF("kind", "body")
        for kind, path in paths.items()
    )
    return reduce(DataFrame.union, documents)


def download_documents(
    spark: SparkSession,
    urls: Mapping[str, str],
    transport: Transport = HttpTransport(),
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Download the URL for each document kind into one ``(kind, body)`` row. Failed downloads are omitted."""
    requests = spark.createDataFrame(list(urls.items()), "kind string, url string")
    responses = fetch_with_retry(requests, transport, ["kind"], policy)
    return responses.filter("succeeded").select("kind", "body")
