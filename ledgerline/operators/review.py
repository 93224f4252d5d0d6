"""The review queue: staged rows awaiting manual categorisation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from ledgerline.functions.columns import nulls_last_key
from ledgerline.functions.times import minute_label
from ledgerline.operators.skew import join_lookup, join_salted
from ledgerline.operators.timeline import Timeline, running_row_number
from ledgerline.operators.versions import first_by
from ledgerline.runtime import materialize

# Template for notifications sent to account owners, and the placeholder for null values.
NOTIFICATION_LINES = (
    "🙀 New unknown transaction 🙀",
    "🗓 Date: %s",
    "💰 Amount: %s",
    "📜 Description: %s, %s (%s)",
)
NULL_PLACEHOLDER = "None"

_DETAIL_COLUMNS = (
    "amount",
    "bank_description",
    "mcc_group_description",
    "mcc_short_description",
)
_QUEUE_ORDER = ("trn_unix", "trn_id")
_DISPLAY_COLUMNS = (*_QUEUE_ORDER, "dt", *_DETAIL_COLUMNS)
_QUEUE_ITEM_KEY = ("account_id", *_QUEUE_ORDER)

# Staging columns included in a notification.
NOTIFICATION_COLUMNS = ("ts", *_DETAIL_COLUMNS)


def is_pending() -> Column:
    """Return whether a staged row needs review."""
    return col("handle_marker")


def is_reviewed() -> Column:
    """Return whether a staged row was categorised manually, which clears its flag and comment."""
    return ~is_pending() & (col("comment") == "")


def format_notification(date_label: Column | None = None) -> Column:
    """Format a row's review notification, dated by ``date_label`` or else its ``ts``. Never null."""
    date_label = minute_label("ts") if date_label is None else date_label
    values = (date_label, *(col(name).cast("string") for name in _DETAIL_COLUMNS))
    display_values = (coalesce(value, lit(NULL_PLACEHOLDER)) for value in values)
    return format_string("\n\n".join(NOTIFICATION_LINES), *display_values)


def notices(staged: DataFrame) -> DataFrame:
    """Return one notification per pending row."""
    return staged.filter(is_pending()).select(
        "account_id", "trn_id", format_notification().alias("message")
    )


def get_review_items(
    staged: DataFrame, by: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Return the pending rows with the columns a reviewer needs to identify them."""
    date_label = minute_label("ts").alias("dt")
    return staged.filter(is_pending()).select(
        *by, *_QUEUE_ORDER, date_label, *_DETAIL_COLUMNS
    )


def oldest_pending(staged: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Return the next item to review in each group, or overall if ``by`` is empty."""
    return first_by(get_review_items(staged, by), by, nulls_last_key(*_DISPLAY_COLUMNS))


def flag_next_item(staged: DataFrame, next_items: DataFrame) -> DataFrame:
    """Add ``is_next``, which flags pending rows that match their account's item in ``next_items``."""
    next_item_keys = next_items.select(
        "account_id", struct(*_QUEUE_ORDER).alias("next")
    )
    is_next = is_pending() & struct(*_QUEUE_ORDER).eqNullSafe(col("next"))
    return join_lookup(staged, next_item_keys, ["account_id"]).select(
        *staged.columns, is_next.alias("is_next")
    )


def review_queue(staged: DataFrame) -> DataFrame:
    """Return each pending row's notification and position in its account's queue, oldest first.

    Positions are computed over distinct items, so duplicates of a transaction share a position.
    """
    pending = materialize(
        staged.filter(is_pending()).select(*_QUEUE_ITEM_KEY, *NOTIFICATION_COLUMNS)
    )
    positions = Timeline(pending, ["account_id"], _QUEUE_ORDER).scan(
        pending.select(*_QUEUE_ITEM_KEY).distinct(), position=running_row_number()
    )
    return join_salted(pending, positions, _QUEUE_ITEM_KEY).select(
        "account_id", "trn_id", "position", format_notification().alias("message")
    )


def category_counts(
    staged: DataFrame, by: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Count total and pending rows per group and category. Supports streaming DataFrames."""
    return staged.groupBy(*by, "category").agg(
        count("*").alias("uses"), count_if(is_pending()).alias("pending")
    )


def rank_categories(
    counts: DataFrame, by: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Add each category's ``position``, ranked by descending usage with ties broken by name."""
    with_sort_key = counts.withColumn("rarity", -col("uses"))
    ranked = Timeline(with_sort_key, by, ["rarity", "category"]).scan(
        with_sort_key, position=running_row_number()
    )
    return ranked.select(*counts.columns, col("position").cast("int"))


def category_ranking(
    staged: DataFrame, by: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Rank categories by descending usage within each group, or overall if ``by`` is empty."""
    return rank_categories(materialize(category_counts(staged, by).drop("pending")), by)


def get_next_items_and_ranking(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute each account's ``oldest_pending`` and ``category_ranking`` in one pass over ``staged``."""
    oldest = min_by(
        struct(*_DISPLAY_COLUMNS), when(is_pending(), nulls_last_key(*_DISPLAY_COLUMNS))
    )
    categories = materialize(
        staged.withColumn("dt", when(is_pending(), minute_label("ts")))
        .groupBy("account_id", "category")
        .agg(count("*").alias("uses"), oldest.alias("oldest"))
    )
    candidates = categories.filter(isnotnull("oldest")).select("account_id", "oldest.*")
    return first_by(
        candidates, ["account_id"], nulls_last_key(*_DISPLAY_COLUMNS)
    ), rank_categories(categories.drop("oldest"))
