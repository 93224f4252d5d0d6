"""Schema definitions for the ledger's tables and input documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerline.functions.columns import quoted

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(19, 2)
MONEY_TOTAL = DecimalType(29, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, datatype) for name, datatype in columns.items()]
    )


# One transaction in a statement page, using the bank's original field names.
STATEMENT_OBJECT_SCHEMA = schema(
    id=STRING,
    time=LONG,
    description=STRING,
    mcc=LONG,
    originalMcc=LONG,
    amount=LONG,
    cashbackAmount=LONG,
    balance=LONG,
    operationAmount=LONG,
    currencyCode=LONG,
    hold=BOOLEAN,
    counterAccount=STRING,
    comment=STRING,
    receiptId=STRING,
)

RAW_SCHEMA = schema(
    account_id=STRING,
    **{field.name.lower(): field.dataType for field in STATEMENT_OBJECT_SCHEMA},
    loaded_at=TIMESTAMP_NTZ,
)

# The subset of raw columns that staging reads.
RAW_CORE_SCHEMA = schema(
    account_id=STRING,
    id=STRING,
    time=LONG,
    description=STRING,
    originalmcc=LONG,
    amount=LONG,
    cashbackamount=LONG,
    balance=LONG,
)

STAGING_SCHEMA = schema(
    account_id=STRING,
    trn_id=STRING,
    trn_unix=LONG,
    ts=TIMESTAMP_NTZ,
    bank_description=STRING,
    mcc=LONG,
    mcc_group_description=STRING,
    mcc_short_description=STRING,
    category=STRING,
    comment=STRING,
    handle_marker=BOOLEAN,
    amount=MONEY,
    cashback_amount=MONEY,
    rest_balance=MONEY,
)

CURSORS_SCHEMA = schema(account_id=STRING, owner_id=LONG, last_trn_unix=LONG)
WATERMARKS_SCHEMA = schema(account_id=STRING, mark=LONG)

RESPONSES_SCHEMA = schema(
    response_id=LONG,
    request_id=LONG,
    run_id=LONG,
    account_id=STRING,
    from_unix=LONG,
    to_unix=LONG,
    requested_at=TIMESTAMP_NTZ,
    status=INT,
    body=STRING,
)

DICTIONARY_SCHEMA = schema(
    mcc=STRING,
    group_type=STRING,
    group_description=STRING,
    short_description=STRING,
    full_description=STRING,
)
RULES_SCHEMA = schema(mcc=LONG, category=STRING, comment=STRING, handle_marker=BOOLEAN)
DIMENSION_FILES_SCHEMA = schema(
    file_id=LONG, kind=STRING, fetched_at=TIMESTAMP_NTZ, body=STRING
)

REPLIES_SCHEMA = schema(
    seq=LONG, trn_id=STRING, owner_id=LONG, replied_at=TIMESTAMP_NTZ, data=STRING
)
PATCHES_SCHEMA = schema(seq=LONG, trn_id=STRING, received_at=TIMESTAMP_NTZ, body=STRING)
BULK_EDITS_SCHEMA = schema(
    seq=LONG, account_id=STRING, set_dict=STRING, condition_dict=STRING
)

# Transaction history as the bank would currently return it.
BANK_HISTORY_SCHEMA = StructType(
    [column for column in RAW_SCHEMA if column.name != "loaded_at"]
)

# Legacy single-account databases to import, and the required columns of their unioned tables.
LEGACY_DATABASES_SCHEMA = StructType([*schema(database_id=LONG), *CURSORS_SCHEMA])
LEGACY_RAW_SCHEMA = StructType(
    [*schema(database_id=LONG, row_id=LONG), *RAW_CORE_SCHEMA[1:]]
)
LEGACY_STAGING_SCHEMA = StructType([*schema(database_id=LONG), *STAGING_SCHEMA[1:]])


class SchemaError(ValueError):
    """Raised when a required column is missing or has an unexpected type."""


def require_columns(
    df: DataFrame, required_schema: StructType, table: str
) -> DataFrame:
    """Select the required columns, or raise one ``SchemaError`` listing all missing or mistyped ones."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in required_schema:
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.select(*required_schema.names)


def align_columns(
    df: DataFrame, table_schema: StructType, table: str
) -> tuple[DataFrame, StructType]:
    """Align a DataFrame to a table schema, ignoring case, and return it with the schema of any new columns."""
    source_fields = {column.name.lower(): column for column in df.schema}
    select_exprs = []
    for column in table_schema:
        source_field = source_fields.pop(column.name.lower(), None)
        if source_field is None:
            select_exprs.append(_typed_null_sql(column))
        elif source_field.dataType.simpleString() == column.dataType.simpleString():
            select_exprs.append(f"{quoted(source_field.name)} AS {quoted(column.name)}")
        else:
            raise SchemaError(
                f"{table}: {column.name} is {column.dataType.simpleString()},"
                f" but the new rows hold {source_field.dataType.simpleString()}"
            )
    added_columns = StructType(list(source_fields.values()))
    return (
        df.selectExpr(*select_exprs, *map(quoted, added_columns.names)),
        added_columns,
    )


def empty_frame(spark: SparkSession, columns: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from joins."""
    return spark.sql(f"SELECT {', '.join(map(_typed_null_sql, columns))} WHERE false")


def _typed_null_sql(column: StructField) -> str:
    return f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
