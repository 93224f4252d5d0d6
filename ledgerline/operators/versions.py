"""Deduplication of transactions that were delivered more than once.

These functions use aggregates rather than windows, so partial aggregation collapses any number of
duplicates before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

from ledgerline.functions.columns import quoted
from ledgerline.schemas import RAW_CORE_SCHEMA

TRANSACTION_KEYS = ("account_id", "id")
DELIVERY_KEYS = (*TRANSACTION_KEYS, "loaded_at")
RAW_VALUE_COLUMNS = tuple(
    name for name in RAW_CORE_SCHEMA.names if name not in TRANSACTION_KEYS
)


def first_by(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Return the full row with the lowest ``order_by`` for each key, plus ``extra_aggs``."""
    return _select_row_per_key(min_by, df, keys, order_by, extra_aggs)


def last_by(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Return the full row with the highest ``order_by`` for each key, plus ``extra_aggs``."""
    return _select_row_per_key(max_by, df, keys, order_by, extra_aggs)


def current_transactions(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per raw transaction, with ``columns`` taken from its latest delivery.

    A transaction's rows within one delivery are duplicates, so each column can be aggregated
    independently. This allows a hash aggregate for numeric columns; selecting a full row needs a sort.
    """
    return raw_df.groupBy(*TRANSACTION_KEYS).agg(
        *(max_by(name, "loaded_at").alias(name) for name in columns)
    )


def _select_row_per_key(
    agg_func: Callable[[Column, Column | str], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    extra_aggs: dict[str, Column],
) -> DataFrame:
    value_struct = struct(*(quoted(name) for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(value_struct, order_by).alias("_row"),
        *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    if not keys:
        deduplicated_df = deduplicated_df.filter(col("_row").isNotNull())
    return deduplicated_df.select(*keys, "_row.*", *extra_aggs)
