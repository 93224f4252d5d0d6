"""Data quality checks and maintenance for the raw table, which has one row per transaction delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    trim,
    when,
)

from ledgerline.functions.columns import nulls_last_key, coalesce_zero, quoted
from ledgerline.functions.money import major_units
from ledgerline.functions.times import format_month, to_utc_datetime
from ledgerline.operators.review import is_pending, is_reviewed
from ledgerline.operators.skew import join_salted
from ledgerline.operators.staging import staging_marks
from ledgerline.operators.timeline import Timeline, running_max
from ledgerline.operators.versions import (
    TRANSACTION_KEYS,
    current_transactions,
    first_by,
    last_by,
)
from ledgerline.schemas import STAGING_SCHEMA

CHANGE_TYPES = ("inserted", "updated", "unchanged")
QUALITY_ISSUES = ("no_amount", "no_balance", "bad_code", "no_description", "repeated")

# Maps each monetary staging column to its raw source column.
_MONEY_SOURCE_COLUMNS = {
    "amount": "amount",
    "cashback_amount": "cashbackamount",
    "rest_balance": "balance",
}


def load_counts(raw: DataFrame) -> DataFrame:
    """Return row counts and the resulting cursor position for each account and load."""
    load_keys = ["account_id", "loaded_at"]
    load_stats = raw.groupBy(*load_keys).agg(
        count("*").alias("rows_written"),
        count_distinct("id").alias("ids"),
        F.min("time").alias("oldest_unix"),
        F.max("time").alias("newest_unix"),
    )
    new_id_counts = (
        raw.groupBy(*TRANSACTION_KEYS)
        .agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy(*load_keys)
        .agg(count("*").alias("new_ids"))
    )
    running_stats = Timeline(raw, ["account_id"], ["loaded_at"]).scan(
        load_stats.join(new_id_counts, load_keys, "left"),
        newest_so_far=running_max("newest_unix"),
    )
    return running_stats.select(
        *load_keys,
        "rows_written",
        coalesce_zero("new_ids").alias("new_ids"),
        (col("ids") - coalesce_zero("new_ids")).alias("redelivered_ids"),
        (col("rows_written") - col("ids")).alias("copies"),
        "oldest_unix",
        "newest_unix",
        (col("newest_so_far") + 1).alias("cursor_after"),
    )


def deduplicate_transactions(raw: DataFrame) -> DataFrame:
    """Return the latest full row for each transaction, with its delivery count and UTC month.

    Delivery counts from previously compacted rows are carried forward.
    """
    first_loaded = col("loaded_at")
    deliveries = lit(1)
    if {"first_loaded_at", "deliveries"} <= set(raw.columns):
        raw = raw.withColumnsRenamed(
            {"first_loaded_at": "_first", "deliveries": "_deliveries"}
        )
        first_loaded = coalesce("_first", first_loaded)
        deliveries = coalesce("_deliveries", deliveries)
    latest = last_by(
        raw,
        TRANSACTION_KEYS,
        "loaded_at",
        first_loaded_at=F.min(first_loaded),
        deliveries=F.sum(deliveries),
    )
    return latest.drop("_first", "_deliveries").withColumn(
        "month", format_month(to_utc_datetime("time"))
    )


def upsert_transactions(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing entire rows and adding the ``change`` type.

    Both DataFrames must have the same columns and one row per transaction.
    """
    values = struct(*(name for name in target.columns if name not in TRANSACTION_KEYS))
    old, new = col("old"), col("new")
    inserted, updated, unchanged = CHANGE_TYPES
    change_type = (
        when(old.isNull(), inserted).when(old != new, updated).otherwise(unchanged)
    )
    return (
        target.select(*TRANSACTION_KEYS, values.alias("old"))
        .join(
            source.select(*TRANSACTION_KEYS, values.alias("new")),
            list(TRANSACTION_KEYS),
            "full",
        )
        .select(
            *TRANSACTION_KEYS,
            coalesce(new, old).alias("kept"),
            change_type.alias("change"),
        )
        .select(*TRANSACTION_KEYS, "kept.*", "change")
    )


def _quality_issue_conditions() -> tuple[Column, ...]:
    return (
        col("amount").isNull(),
        col("balance").isNull(),
        col("originalmcc").isNull() | ~col("originalmcc").between(0, 9999),
        col("description").isNull() | (trim("description") == ""),
        col("copies") > 1,
    )


def validate_deliveries(raw: DataFrame) -> DataFrame:
    """Return each distinct delivery with its number of ``copies`` and list of quality ``problems``."""
    issues = (
        when(check, name)
        for name, check in zip(QUALITY_ISSUES, _quality_issue_conditions(), strict=True)
    )
    deliveries = raw.groupBy(*map(quoted, raw.columns)).agg(count("*").alias("copies"))
    return deliveries.withColumn("problems", array_compact(array(*issues)))


def reconcile(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Report transactions that are missing, duplicated or have a mismatched amount in staging."""
    latest = current_transactions(raw, "time", "amount").select(
        "account_id",
        col("id").alias("trn_id"),
        "time",
        major_units("amount").alias("raw_amount"),
    )
    staged_stats = staged.groupBy("account_id", "trn_id").agg(
        count("*").alias("staged_rows"),
        count("amount").alias("amounts"),
        F.min("amount").alias("least"),
        F.max("amount").alias("greatest"),
    )
    raw_amount = col("raw_amount")
    staged_count = col("staged_rows")
    amounts_match = when(raw_amount.isNull(), col("amounts") == 0).otherwise(
        (col("amounts") == staged_count)
        & (col("least") == raw_amount)
        & (col("greatest") == raw_amount)
    )
    finding = (
        when(staged_count.isNull(), "missed")
        .when(col("time").isNotNull() & ~amounts_match, "amount_differs")
        .when(staged_count > 1, "repeated")
    )
    discrepancies = (
        latest.join(staged_stats, ["account_id", "trn_id"], "full")
        .select(
            "account_id",
            "trn_id",
            finding.alias("finding"),
            staged_count,
            raw_amount,
            "time",
        )
        .filter(col("finding").isNotNull())
    )
    accounts = raw.select("account_id").union(staged.select("account_id"))
    return (
        join_salted(
            discrepancies, staging_marks(staged), ["account_id"], "inner", like=accounts
        )
        .filter(staged_count.isNotNull() | (col("time") <= col("mark")))
        .select(
            "account_id",
            "trn_id",
            "finding",
            coalesce_zero(staged_count).alias("staged_rows"),
            raw_amount,
        )
    )


def balance_breaks(raw: DataFrame) -> DataFrame:
    """Find transactions whose reported balance differs from the previous balance plus the amount."""
    timeline = Timeline(raw, ["account_id"], ["time", "id"])
    latest = current_transactions(raw, "time", "amount", "balance")
    with_previous = timeline.scan(
        latest, previous=timeline.previous("amount", "balance")
    )
    balance_diff = (
        major_units("balance") - major_units("previous.balance") - major_units("amount")
    )
    return with_previous.select(
        *TRANSACTION_KEYS,
        "time",
        col("previous.id").alias("previous_id"),
        balance_diff.alias("gap"),
    ).filter(col("gap") != 0)


def hold_settlements(raw: DataFrame) -> DataFrame:
    """Return the held and settled amounts for each transaction that was delivered as a hold.

    Staging keeps the first amount it receives, so a non-zero ``difference`` means the staged amount
    is stale. The settlement columns are null unless the latest delivery is marked as settled.
    """
    hold_loaded_at = when(col("hold"), col("loaded_at"))
    is_settled = ~max_by("hold", "loaded_at")
    return (
        raw.groupBy(*TRANSACTION_KEYS)
        .agg(
            F.min(hold_loaded_at).alias("held_at"),
            major_units(min_by("amount", hold_loaded_at)).alias("held_amount"),
            when(is_settled, F.min(when(~col("hold"), col("loaded_at")))).alias(
                "settled_at"
            ),
            when(is_settled, major_units(max_by("amount", "loaded_at"))).alias(
                "settled_amount"
            ),
        )
        .filter(col("held_at").isNotNull())
        .withColumn("difference", col("settled_amount") - col("held_amount"))
    )


def repair_staged(staged: DataFrame, raw: DataFrame) -> DataFrame:
    """Deduplicate staged transactions and update monetary columns from the latest delivery, if any.

    Keeps one full row per transaction, preferring reviewed rows, then pending rows, with ties broken
    by the smallest values. ``merged_rows`` is the row count before deduplication, and ``corrected``
    indicates whether any monetary value changed.
    """
    staged, keys = staged.drop("merged_rows", "corrected"), ["account_id", "trn_id"]
    priority = when(is_reviewed(), 0).when(is_pending(), 1).otherwise(2)
    tiebreaker = to_json(
        struct(
            *(
                quoted(name)
                for name in staged.columns
                if name not in STAGING_SCHEMA.names
            )
        )
    )
    sort_key = struct(
        priority,
        nulls_last_key(*(name for name in STAGING_SCHEMA.names if name not in keys)),
        tiebreaker,
    )
    # The account's high-water mark must not decrease, or the merged rows would be staged again.
    high_water_mark = F.max(
        "staged_unix" if "staged_unix" in staged.columns else "trn_unix"
    )
    deduplicated = first_by(
        staged, keys, sort_key, merged_rows=count("*"), _newest=high_water_mark
    )

    amounts = struct(
        *(
            major_units(source).alias(name)
            for name, source in _MONEY_SOURCE_COLUMNS.items()
        )
    )
    latest = (
        current_transactions(raw, *_MONEY_SOURCE_COLUMNS.values())
        .select(*TRANSACTION_KEYS, amounts)
        .toDF(*keys, "_latest")
    )
    final_amounts = coalesce("_latest", struct(*_MONEY_SOURCE_COLUMNS))
    updates = {name: final_amounts[name] for name in _MONEY_SOURCE_COLUMNS}
    updates |= {
        "corrected": final_amounts != struct(*_MONEY_SOURCE_COLUMNS),
        "staged_unix": col("_newest"),
    }
    joined = deduplicated.join(latest, keys, "left").withColumns(updates)
    return joined.select(*map(quoted, staged.columns), "merged_rows", "corrected")
