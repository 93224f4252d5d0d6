"""Import legacy per-account databases into the shared tables.

Each legacy database has a raw and a staging table with no account column, and an optional cursor.
Only transactions missing from the shared tables are inserted, so neither side's edits are overwritten
and an interrupted or repeated import creates no duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructType

from ledgerline.functions.columns import coalesce_zero, quoted
from ledgerline.functions.times import resolve_as_of, to_utc_datetime
from ledgerline.operators.skew import join_lookup, anti_join_existing
from ledgerline.operators.versions import TRANSACTION_KEYS, last_by
from ledgerline.plans.raw_index import anti_join_raw
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.tables import Tables
from ledgerline.plans.writes import append_if_absent
from ledgerline.runtime import materialize, run_concurrently
from ledgerline.schemas import (
    CURSORS_SCHEMA,
    LEGACY_DATABASES_SCHEMA,
    LEGACY_RAW_SCHEMA,
    LEGACY_STAGING_SCHEMA,
    LONG,
    RAW_SCHEMA,
    STAGING_SCHEMA,
    align_columns,
    require_columns,
)
from ledgerline.sources.catalog import Load, Namespace
from ledgerline.sources.database import Database, TableName

_STAGING_TRANSACTION_KEYS = ("account_id", "trn_id")


def import_databases(
    namespace: Namespace, as_of: int | None = None, tables: Tables = Tables()
) -> Report:
    """Import legacy databases that have been consolidated into three input tables.

    If an account has several databases, the one with the highest id is used. Raw rows get ``as_of``
    (default: now) as their load time.
    """
    source_dfs = map(
        namespace.read,
        (tables.legacy_databases, tables.legacy_raw, tables.legacy_staging),
    )
    return build_report(
        "import_databases",
        import_legacy_databases(namespace, *source_dfs, as_of, tables),
    )


def import_account(
    namespace: Namespace,
    database: Database,
    schema: str,
    account_id: str,
    owner_id: int,
    start_unix: int | None = None,
    as_of: int | None = None,
    tables: Tables = Tables(),
) -> Report:
    """Import one account directly from its relational database and track it from ``start_unix``.

    By default, fetching resumes after the latest raw row. The source tables are unordered, so
    deduplication prefers the settled version of a transaction over a hold.
    """
    raw_df, staging_df = (
        database.read(TableName(schema, table), split_by=time_col).withColumn(
            "database_id", lit(0).cast(LONG)
        )
        for table, time_col in ((tables.raw, "time"), (tables.staging, "trn_unix"))
    )
    raw_df = materialize(_conform_to_schema(raw_df, RAW_SCHEMA, tables.raw))
    is_settled = ~col("hold").eqNullSafe(True)
    raw_df = raw_df.withColumn(
        "row_id", shiftleft(is_settled.cast(LONG), 32) + crc32(to_json(struct("*")))
    )
    cursor = (
        raw_df.agg(F.max("time") + 1).first()[0] if start_unix is None else start_unix
    )
    databases_df = namespace.spark.createDataFrame(
        [(0, account_id, owner_id, cursor)], LEGACY_DATABASES_SCHEMA
    )
    id_override = {"database_id": xxhash64(lit(account_id))}
    source_dfs = (
        df.withColumns(id_override)
        for df in (databases_df, raw_df, materialize(staging_df))
    )
    return build_report(
        "import_account", import_legacy_databases(namespace, *source_dfs, as_of, tables)
    )


def import_legacy_databases(
    namespace: Namespace,
    databases_df: DataFrame,
    raw_df: DataFrame,
    staging_df: DataFrame,
    as_of: int | None,
    tables: Tables,
) -> Report:
    """Append rows missing from the shared tables, including any extra columns, then save the cursors."""
    databases_df = require_columns(
        databases_df, LEGACY_DATABASES_SCHEMA, tables.legacy_databases
    )
    require_columns(
        _cast_numeric_columns(raw_df, RAW_SCHEMA), LEGACY_RAW_SCHEMA, tables.legacy_raw
    )
    require_columns(
        _cast_numeric_columns(staging_df, STAGING_SCHEMA),
        LEGACY_STAGING_SCHEMA,
        tables.legacy_staging,
    )
    latest_databases_df = materialize(
        last_by(databases_df, ["account_id"], "database_id")
    )
    latest_ids_df = latest_databases_df.select(
        "account_id", col("database_id").alias("superseded_by")
    )
    database_lookup_df = materialize(
        join_lookup(
            databases_df.select("database_id", "account_id"),
            latest_ids_df,
            ["account_id"],
        )
    )

    raw_df, rejected_raw_df = _split_valid_and_rejected(
        raw_df, database_lookup_df, ["id", "time"], tables.raw
    )
    staging_df, rejected_staging_df = _split_valid_and_rejected(
        staging_df, database_lookup_df, ["trn_id", "trn_unix", "ts"], tables.staging
    )
    raw_df = _conform_to_schema(
        raw_df.withColumn("loaded_at", to_utc_datetime(lit(resolve_as_of(as_of)))),
        RAW_SCHEMA,
        tables.legacy_raw,
    )
    staging_df = _conform_to_schema(staging_df, STAGING_SCHEMA, tables.legacy_staging)
    new_raw_df = anti_join_raw(
        namespace,
        last_by(raw_df, TRANSACTION_KEYS, "row_id").drop("row_id"),
        tables,
        within=raw_df,
    )
    new_staging_df = anti_join_existing(
        staging_df,
        namespace.read_or_empty(tables.staging, STAGING_SCHEMA),
        _STAGING_TRANSACTION_KEYS,
    )

    rejected_df = rejected_raw_df.union(rejected_staging_df)
    rejection_keys = ["table_name", "database_id", "reason"]
    superseded_df = database_lookup_df.filter(
        col("database_id") != col("superseded_by")
    )
    *loads, superseded_load = run_concurrently(
        namespace.spark,
        lambda: namespace.append(tables.raw, new_raw_df),
        lambda: namespace.append(tables.staging, new_staging_df),
        lambda: append_if_absent(
            namespace, tables.rejected_imports, rejected_df, rejection_keys
        ),
        lambda: namespace.replace(tables.superseded_databases, superseded_df),
    )
    cursors_load = _save_cursors(namespace, latest_databases_df, tables)
    return build_report(
        "take_over",
        *loads,
        superseded_load,
        cursors_load,
        superseded_databases=superseded_load.rows,
    )


def _cast_numeric_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast numeric columns to the numeric types in ``schema``, matching names case-insensitively."""
    target_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, NumericType)
    }
    numeric_cols = (
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name.lower() in target_types
    )
    return df.withColumns(
        {
            name: col(quoted(name)).cast(target_types[name.lower()])
            for name in numeric_cols
        }
    )


def _conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Return ``df`` with all columns of ``schema`` first, followed by any extra columns."""
    return align_columns(_cast_numeric_columns(df, schema), schema, table)[0]


def _split_valid_and_rejected(
    df: DataFrame, database_lookup_df: DataFrame, required_cols: list[str], table: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows of non-superseded databases, with account ids, and the rows to quarantine."""
    null_reasons = (when(isnull(name), f"no_{name}") for name in required_cols)
    reason = coalesce(when(isnull("superseded_by"), "unlisted_database"), *null_reasons)
    df = df.drop("account_id")
    joined_df = join_lookup(df, database_lookup_df, ["database_id"])
    valid_df = joined_df.filter(
        reason.isNull() & (col("database_id") == col("superseded_by"))
    )
    row_json = to_json(struct(*map(quoted, df.columns)))
    rejected_df = joined_df.filter(reason.isNotNull()).select(
        lit(table), "database_id", reason, row_json
    )
    return valid_df.drop("database_id", "superseded_by"), rejected_df.toDF(
        "table_name", "database_id", "reason", "content"
    )


def _save_cursors(
    namespace: Namespace, latest_databases_df: DataFrame, tables: Tables
) -> Load:
    """Upsert the imported cursors. Cursors only move forward, and tracked accounts keep their owner."""
    imported_df = latest_databases_df.select(
        "account_id",
        struct("owner_id", coalesce_zero("last_trn_unix").alias("unix")).alias(
            "brought"
        ),
    )
    max_cursor = when(
        isnotnull("brought"), greatest(coalesce_zero("last_trn_unix"), "brought.unix")
    )
    cursors_df = namespace.read_or_empty(tables.cursors, CURSORS_SCHEMA).join(
        imported_df, "account_id", "full"
    )
    merged_df = cursors_df.select(
        "account_id",
        coalesce("owner_id", "brought.owner_id").alias("owner_id"),
        coalesce(max_cursor, "last_trn_unix").alias("last_trn_unix"),
    )
    return namespace.replace(
        tables.cursors, merged_df, properties=namespace.properties(tables.cursors)
    )
