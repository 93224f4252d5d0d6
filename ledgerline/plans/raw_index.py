"""Key index for exact existence checks against the raw table without shuffling it.

The index is a single bucketed, sorted key column. Small key sets use bucket and row group pruning.
Larger sets are broadcast to the index scan, and batches too large to broadcast are repartitioned to
match the buckets, so the index itself is never shuffled.

The index is derived from the raw table and may lag behind it. Unindexed loads are scanned directly
until their row count exceeds a threshold and are only then indexed, which avoids small files.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, length

from ledgerline import runtime
from ledgerline.operators.skew import is_broadcastable, join_salted
from ledgerline.operators.versions import TRANSACTION_KEYS
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.tables import Tables
from ledgerline.plans.writes import SOURCE_BOOKMARK_KEY
from ledgerline.sources.catalog import Increment, Namespace

# Index table property: the number of buckets.
BUCKET_COUNT_KEY = "ledgerline.buckets"

_KEY_COLUMN = "transaction_key"
_UNINDEXED_SLICES = 10
_KEYS_PER_BUCKET = 20_000_000
_MAX_BUCKETS = 100_000
_MAX_PUSHDOWN_KEYS = 1000


def anti_join_raw(
    namespace: Namespace,
    batch_df: DataFrame,
    tables: Tables = Tables(),
    within: DataFrame | None = None,
    pick: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Return the batch rows whose (``account_id``, ``id``) key is not in the raw table.

    If the batch is expensive to compute, pass a cheaper DataFrame containing all its keys as ``within``.
    ``pick`` deduplicates the batch by the given keys, sharing a shuffle with the lookup.
    """
    if not namespace.exists(tables.raw):
        return pick(batch_df, TRANSACTION_KEYS) if pick else batch_df
    lookup_keys_df = (batch_df if within is None else within).select(_build_index_key())
    can_broadcast = is_broadcastable(lookup_keys_df)
    unindexed = namespace.read_since(
        tables.raw, namespace.properties(tables.raw_index).get(SOURCE_BOOKMARK_KEY)
    )
    keyed_df = batch_df.withColumn(_KEY_COLUMN, _build_index_key())
    if pick:
        keyed_df = pick(keyed_df, [_KEY_COLUMN])

    if not can_broadcast:
        _append_to_index(namespace, unindexed, tables)
        num_buckets = int(namespace.properties(tables.raw_index)[BUCKET_COUNT_KEY])
        partitioned_keys_df = (
            lookup_keys_df.distinct()
            .repartition(num_buckets, _KEY_COLUMN)
            .hint("shuffle_hash")
        )
        matched_keys_df = namespace.read(tables.raw_index).join(
            partitioned_keys_df, _KEY_COLUMN, "left_semi"
        )
        return join_salted(
            keyed_df, matched_keys_df, [_KEY_COLUMN], "left_anti", like=lookup_keys_df
        ).drop(_KEY_COLUMN)

    if unindexed.rows.count() > _UNINDEXED_SLICES * runtime.slice_rows(namespace.spark):
        _append_to_index(namespace, unindexed, tables)
        existing_keys_df = _prune_index(
            namespace.read(tables.raw_index), lookup_keys_df
        )
    elif unindexed.is_whole:
        existing_keys_df = unindexed.rows.select(_build_index_key())
    else:
        existing_keys_df = _prune_index(
            namespace.read(tables.raw_index), lookup_keys_df
        ).union(unindexed.rows.select(_build_index_key()))
    matched_keys_df = existing_keys_df.join(
        broadcast(lookup_keys_df), _KEY_COLUMN, "left_semi"
    ).distinct()
    return keyed_df.join(broadcast(matched_keys_df), _KEY_COLUMN, "left_anti").drop(
        _KEY_COLUMN
    )


def rebuild_raw_index(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Rebuild the index with one file per bucket and a bucket count sized for the raw table."""
    _append_to_index(namespace, namespace.read_since(tables.raw, None), tables)
    return build_report(
        "rebuild_raw_index",
        buckets=int(namespace.properties(tables.raw_index)[BUCKET_COUNT_KEY]),
    )


def _build_index_key() -> Column:
    return concat_ws(":", length("account_id"), "account_id", "id").alias(_KEY_COLUMN)


def _prune_index(index_df: DataFrame, lookup_keys_df: DataFrame) -> DataFrame:
    """Push down small key sets as a filter so Spark can prune the index's buckets and row groups."""
    keys = [key for (key,) in lookup_keys_df.take(_MAX_PUSHDOWN_KEYS + 1)]
    return (
        index_df
        if len(keys) > _MAX_PUSHDOWN_KEYS
        else index_df.filter(col(_KEY_COLUMN).isin(keys))
    )


def _append_to_index(
    namespace: Namespace, increment: Increment, tables: Tables
) -> None:
    """Index an increment of the raw table. A retry may append duplicate keys, which is harmless."""
    if increment.is_unchanged:
        return
    if increment.is_whole:
        target_buckets = max(
            increment.rows.count() // _KEYS_PER_BUCKET,
            runtime.get_shuffle_partitions(namespace.spark),
        )
        num_buckets = min(target_buckets, _MAX_BUCKETS)
        namespace.start_bucketed(tables.raw_index, _KEY_COLUMN, num_buckets)
    else:
        num_buckets = int(namespace.properties(tables.raw_index)[BUCKET_COUNT_KEY])
    keys_df = (
        increment.rows.select(_build_index_key())
        .distinct()
        .repartition(num_buckets, _KEY_COLUMN)
    )
    keys_df.write.insertInto(namespace.identifier(tables.raw_index))
    namespace.set_properties(
        tables.raw_index,
        {BUCKET_COUNT_KEY: num_buckets, SOURCE_BOOKMARK_KEY: increment.bookmark},
    )
