"""Helpers for incremental, idempotent writes."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from ledgerline.operators.skew import anti_join_existing
from ledgerline.schemas import require_columns
from ledgerline.sources.catalog import Load, Namespace

# Target table property: the last load processed from its source table.
SOURCE_BOOKMARK_KEY = "ledgerline.source_through"


@contextmanager
def taking_new_rows(
    namespace: Namespace, source: str, columns: StructType, target: str
) -> Iterator[DataFrame]:
    """Yield the unprocessed rows of ``source``, to be written to ``target`` inside the ``with`` block.

    The bookmark advances only if the block succeeds, so the rows are reprocessed after a failure.
    """
    increment = namespace.read_since(
        source, namespace.properties(target).get(SOURCE_BOOKMARK_KEY)
    )
    yield require_columns(increment.rows, columns, source)
    namespace.set_properties(target, {SOURCE_BOOKMARK_KEY: increment.bookmark})


def append_if_absent(
    namespace: Namespace, table: str, df: DataFrame, keys: Sequence[str]
) -> Load:
    """Append rows whose key is not already in the table. The input must be unique by key."""
    if namespace.exists(table):
        df = anti_join_existing(df, namespace.read(table), keys)
    return namespace.append(table, df)


def upsert_periods(
    namespace: Namespace,
    table: str,
    changes_df: DataFrame,
    period_column: str,
    merge: Callable[[DataFrame], DataFrame],
) -> Load:
    """Rewrite only the calendar periods that have changes, as ``merge`` of their stored rows."""
    changed_periods = changes_df.agg(collect_set(period_column)).first()[0]
    existing_df = namespace.read_or_empty(table, changes_df.schema).filter(
        col(period_column).isin(changed_periods)
    )
    return namespace.replace_partitions(
        table, merge(existing_df).hint("rebalance", period_column), period_column
    )
