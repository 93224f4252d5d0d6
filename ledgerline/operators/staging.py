"""Transform raw rows into staged rows with MCC descriptions, rule categories, local time and decimal amounts.

An account's watermark (the ``mark`` column) is the time of its latest staged row. Incremental
staging loads the raw rows strictly above the watermark.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, when

from ledgerline.functions.columns import coalesce_zero
from ledgerline.functions.money import major_units
from ledgerline.functions.text import code_number, mcc_to_string
from ledgerline.functions.times import to_local_datetime
from ledgerline.operators.skew import join_lookup, join_salted, anti_join_existing
from ledgerline.operators.timeline import Timeline, running_max
from ledgerline.operators.versions import (
    RAW_VALUE_COLUMNS,
    TRANSACTION_KEYS,
    current_transactions,
)
from ledgerline.runtime import materialize
from ledgerline.schemas import RAW_CORE_SCHEMA, STAGING_SCHEMA

# Defaults applied when no rule matches a transaction or a field of the matching rule is null.
RULE_DEFAULTS = {"category": "Other", "comment": "Other", "handle_marker": True}


@dataclass(frozen=True)
class StagingOptions:
    """Options for enriching raw rows.

    ``language`` selects the MCC dictionary, ``en`` or ``ua``. Codes are joined as unpadded strings, so
    742 does not match ``'0742'`` unless ``numeric_codes`` is set. ``zone`` names a time zone to use
    instead of the fixed UTC+2 offset.
    """

    language: str = "en"
    numeric_codes: bool = False
    zone: str | None = None


def rule_defaults() -> dict[str, Column]:
    """Return expressions that fill nulls in the three rule columns with their defaults."""
    return {
        name: coalesce(name, lit(default)) for name, default in RULE_DEFAULTS.items()
    }


def join_dictionary(
    raw: DataFrame, dictionary: DataFrame, numeric_codes: bool = False
) -> DataFrame:
    """Left-join MCC descriptions. A code with multiple dictionary entries yields one row per entry."""
    mcc_lookup = dictionary.select(
        (code_number("mcc") if numeric_codes else col("mcc")).alias("_code"),
        col("group_description").alias("mcc_group_description"),
        col("short_description").alias("mcc_short_description"),
    )
    join_key = col("originalmcc") if numeric_codes else mcc_to_string("originalmcc")
    return join_lookup(raw.withColumn("_code", join_key), mcc_lookup, ["_code"]).drop(
        "_code"
    )


def join_rules(raw: DataFrame, rules: DataFrame, *extra_keys: str) -> DataFrame:
    """Left-join rules by MCC, replacing the payer's comment. Multiple matches yield one row per rule."""
    rule_lookup = rules.select(
        col("mcc").alias("originalmcc"), *extra_keys, *RULE_DEFAULTS
    )
    return join_lookup(raw.drop("comment"), rule_lookup, ["originalmcc", *extra_keys])


def enrich(
    raw: DataFrame,
    dictionary: DataFrame,
    rules: DataFrame,
    options: StagingOptions = StagingOptions(),
) -> DataFrame:
    """Convert raw rows to the staging schema. Dimensions of typical size are broadcast, avoiding a shuffle."""
    with_descriptions = join_dictionary(
        raw.select(*RAW_CORE_SCHEMA.names), dictionary, options.numeric_codes
    )
    staging_columns = {
        "trn_id": col("id"),
        "trn_unix": col("time"),
        "ts": to_local_datetime("time", options.zone),
        "bank_description": col("description"),
        "mcc": col("originalmcc"),
        **rule_defaults(),
        "amount": major_units("amount"),
        "cashback_amount": major_units("cashbackamount"),
        "rest_balance": major_units("balance"),
    }
    return (
        join_rules(with_descriptions, rules)
        .withColumns(staging_columns)
        .select(*STAGING_SCHEMA.names)
    )


def staging_marks(staged: DataFrame, time_column: str = "trn_unix") -> DataFrame:
    """Return the watermark of each staged account."""
    return staged.groupBy("account_id").agg(F.max(time_column).alias("mark"))


def with_watermarks(raw: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Left-join each raw row to its account's watermark. ``watermarks`` should be materialized."""
    return join_lookup(raw, watermarks, ["account_id"])


def with_watermarks_by_load(raw: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add the watermark that would apply to each raw row if staging ran after every load."""
    load_keys = ["account_id", "loaded_at"]
    loads = raw.groupBy(*load_keys).agg(F.max("time").alias("newest"))
    loads = Timeline(raw, ["account_id"], ["loaded_at"]).scan(
        join_lookup(loads, watermarks, ["account_id"], like=raw),
        earlier=running_max("newest", include_own=False),
    )
    return join_salted(
        raw,
        loads.select(*load_keys, greatest("mark", "earlier").alias("mark")),
        load_keys,
    )


def is_above_watermark() -> Column:
    """Return whether a raw row is newer than its watermark or has no watermark. Never null."""
    return col("mark").isNull() | (col("time") > col("mark"))


def high_water_report(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Report each account's watermark, staging lag and how many raw rows the next run will load and skip."""
    watermarks = materialize(staging_marks(staged))
    counts = (
        with_watermarks(raw.select("account_id", "time"), watermarks)
        .groupBy("account_id")
        .agg(
            F.max("time").alias("newest_raw"),
            count_if(is_above_watermark()).alias("waiting_rows"),
            count_if(~is_above_watermark()).alias("skipped_rows"),
        )
    )
    lag_seconds = col("newest_raw") - col("mark")
    return watermarks.join(counts, "account_id", "full").withColumns(
        {
            "waiting_rows": coalesce_zero("waiting_rows"),
            "skipped_rows": coalesce_zero("skipped_rows"),
            "behind_seconds": when(lag_seconds < 0, 0).otherwise(lag_seconds),
        }
    )


def find_late_transactions(
    raw: DataFrame, staged: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return the latest version of each transaction at or below its watermark that was never staged.

    The two tables are compared by key only. Full rows are read only for the few missing keys.
    """
    skipped = with_watermarks(raw.select(*TRANSACTION_KEYS, "time"), watermarks).filter(
        ~is_above_watermark()
    )
    staged_ids = staged.select("account_id", col("trn_id").alias("id"))
    missing_ids = materialize(
        anti_join_existing(
            skipped.select(*TRANSACTION_KEYS).distinct(),
            staged_ids,
            TRANSACTION_KEYS,
            skipped,
        )
    )
    versions = join_lookup(raw, missing_ids, TRANSACTION_KEYS, "left_semi")
    latest_versions = materialize(current_transactions(versions, *RAW_VALUE_COLUMNS))
    # A later version may have moved above the watermark, in which case incremental staging loads it.
    return (
        with_watermarks(latest_versions, watermarks)
        .filter(~is_above_watermark())
        .drop("mark")
    )
