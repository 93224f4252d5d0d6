"""Per-account cursors for incremental fetching.

A cursor is the next epoch second to fetch. An account whose cursor is 0 or missing has never been
loaded and starts at ``initial_cursor``, normally the first second of the current month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    posexplode,
    sequence,
    try_add,
    when,
)

from ledgerline.functions.times import DAY, month_start_epoch, resolve_as_of
from ledgerline.operators.skew import join_lookup
from ledgerline.operators.statements import has_required_fields

# The longest time range that the bank API accepts in one request.
WINDOW_SECONDS = 30 * DAY


def start_unix(initial_cursor: int) -> Column:
    """Return ``last_trn_unix``, falling back to ``initial_cursor`` if it is 0 or null."""
    return coalesce(
        nullif(col("last_trn_unix"), lit(0)), lit(initial_cursor).cast("long")
    )


def get_backfill_ranges(
    cursors: DataFrame, initial_cursor: int, as_of: int
) -> DataFrame:
    """Return each account's unfetched range, from ``start_unix`` (inclusive) to ``end_unix`` (exclusive)."""
    bounds = {
        "start_unix": start_unix(initial_cursor),
        "end_unix": lit(as_of).cast("long"),
    }
    return cursors.withColumns(bounds).drop("last_trn_unix")


def split_into_fetch_windows(
    ranges: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Split ranges into numbered windows. Adjacent windows overlap by one second; the last is not clipped."""
    start = col("start_unix")
    end = col("end_unix")
    window_starts = when(
        start < end, sequence(start, end - 1, lit(window_seconds).cast("long"))
    )
    return ranges.select(
        "*", posexplode(window_starts).alias("index", "from_unix")
    ).select(
        *ranges.drop("start_unix", "end_unix").columns,
        (col("index") + 1).alias("window_no"),
        "from_unix",
        (col("from_unix") + window_seconds).alias("to_unix"),
    )


def filter_from_cursor(
    objects: DataFrame, cursors: DataFrame, initial_cursor: int
) -> DataFrame:
    """Filter parsed objects to the valid transactions at or after their account's cursor."""
    positions = cursors.select("account_id", "last_trn_unix")
    joined = join_lookup(
        objects.filter(has_required_fields()), positions, ["account_id"]
    )
    return joined.filter(col("time") >= start_unix(initial_cursor)).drop(
        "last_trn_unix"
    )


def next_cursors(
    objects: DataFrame, cursors: DataFrame, initial_cursor: int
) -> DataFrame:
    """Return each account's current cursor, its next cursor after ``objects`` and whether it advanced.

    The next cursor is the latest transaction time plus 1. It never moves backwards.
    """
    after_latest = F.max(when(has_required_fields(), try_add("time", lit(1))))
    high_watermarks = objects.groupBy("account_id").agg(
        after_latest.alias("after_newest")
    )
    start = start_unix(initial_cursor)
    next_start = greatest(start, col("after_newest"))
    return cursors.join(high_watermarks, "account_id", "full").select(
        "account_id",
        "owner_id",
        start.alias("start_unix"),
        next_start.alias("next_unix"),
        (next_start > start).alias("moved"),
    )


def audit_cursors(
    cursors: DataFrame,
    raw: DataFrame,
    staged: DataFrame,
    as_of: int | None = None,
    stale_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return the accounts with cursor problems, each with the first ``finding`` that applies.

    An ``untracked`` account has stored rows but no cursor, and an ``in_future`` cursor would skip all
    transactions before it; neither account is being fetched. A ``behind_stored`` cursor refetches stored
    rows, and a ``stale`` one has not advanced for ``stale_seconds``. A cursor of 0 starts at the current
    month, so it is reported as ``skips_history`` if the stored rows end before that.

    ``gap_seconds`` is the gap between the latest stored row and the next fetch; it is negative for an overlap.
    """
    times = raw.select("account_id", "time").union(
        staged.select("account_id", "trn_unix")
    )
    latest_stored = times.groupBy("account_id").agg(
        F.max("time").alias("newest_stored")
    )
    cursor = col("last_trn_unix")
    as_of = resolve_as_of(as_of)
    start = when(cursor.isNotNull(), start_unix(month_start_epoch(as_of)))
    gap = start - col("newest_stored") - 1
    finding = (
        when(cursor.isNull(), "untracked")
        .when(start > as_of + 1, "in_future")
        .when(gap < 0, "behind_stored")
        .when(cursor == 0, when(gap > 0, "skips_history"))
        .when(start < as_of - stale_seconds, "stale")
    )
    audit_columns = {"start_unix": start, "gap_seconds": gap, "finding": finding}
    return (
        cursors.join(latest_stored, "account_id", "full")
        .withColumns(audit_columns)
        .filter(col("finding").isNotNull())
    )
