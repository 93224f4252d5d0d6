"""Review queue activity metrics and category suggestions based on past reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lower,
    posexplode,
    trim,
    when,
)

from ledgerline.functions.columns import latest_first_key
from ledgerline.functions.times import (
    DAY,
    epoch_seconds,
    to_epoch_decimal,
    to_utc_datetime,
)
from ledgerline.operators.calendar import fill_missing_days
from ledgerline.operators.edits import is_decision
from ledgerline.operators.review import is_pending, is_reviewed
from ledgerline.operators.skew import join_salted
from ledgerline.operators.timeline import (
    Timeline,
    running_row_number,
    running_max,
    running_min,
)
from ledgerline.runtime import materialize

SESSION_GAP_SECONDS = 30 * 60
REVIEW_DEADLINE_SECONDS = 7 * DAY


def _first_decisions(replies: DataFrame) -> DataFrame:
    return (
        replies.filter(is_decision())
        .groupBy("trn_id")
        .agg(F.min("replied_at").alias("decided_at"))
    )


def backlog(staged: DataFrame, replies: DataFrame) -> DataFrame:
    """Count the review items opened, closed and still outstanding on each UTC day."""
    opened_on = to_utc_datetime(F.min("trn_unix")).cast("date").alias("opened_on")
    items = staged.filter(is_pending()).groupBy("trn_id").agg(opened_on)
    decided_on = col("decided_at").cast("date")
    closed_on = when(decided_on.isNotNull(), greatest(decided_on, "opened_on"))
    daily_counts = (
        items.join(_first_decisions(replies), "trn_id", "left")
        .select(posexplode(array("opened_on", closed_on)).alias("closes", "day"))
        .filter(col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum(1 - col("closes")).alias("opened"), F.sum("closes").alias("closed"))
    )
    # An unpartitioned window is safe here: there is only one row per day, regardless of input size.
    backlog_size = F.sum(col("opened") - col("closed")).over(Window.orderBy("day"))
    return fill_missing_days(
        daily_counts.withColumn("backlog", backlog_size),
        keys=[],
        flows=["opened", "closed"],
    )


def turnaround(staged: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each account's total and decided item counts, with wait times in seconds.

    The median is exact and uses the lower middle value for an even count. It is computed by rank,
    because Spark's exact percentile collects all of a group's values in one task.
    """
    pending = staged.filter(is_pending())
    items = pending.groupBy("account_id", "trn_id").agg(
        F.min("trn_unix").alias("trn_unix")
    )
    wait_seconds = epoch_seconds("decided_at") - col("trn_unix")
    items = materialize(
        join_salted(items, _first_decisions(replies), ["trn_id"], like=pending).select(
            *items.columns,
            when(wait_seconds < 0, 0).otherwise(wait_seconds).alias("wait"),
        )
    )
    totals = items.groupBy("account_id").agg(
        count("*").alias("items"),
        count("wait").alias("decided"),
        F.max("wait").alias("longest_wait"),
        F.min(when(col("wait").isNull(), col("trn_unix"))).alias("oldest_open_unix"),
    )
    decided_items = items.filter(col("wait").isNotNull())
    ranked = Timeline(decided_items, ["account_id"], ["wait", "trn_id"]).scan(
        decided_items, rank=running_row_number()
    )
    median_candidates = ranked.select(
        "account_id", "rank", col("wait").alias("median_wait")
    )
    return (
        totals.withColumn("rank", ceil(col("decided") / 2))
        .join(median_candidates, ["account_id", "rank"], "left")
        .select(
            "account_id",
            "items",
            "decided",
            "median_wait",
            "longest_wait",
            "oldest_open_unix",
        )
    )


def sessions(replies: DataFrame, pause_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Group each owner's button presses into sessions, split on gaps longer than ``pause_seconds``."""
    events = replies.select(
        "owner_id",
        "replied_at",
        "seq",
        when(is_decision(), col("trn_id")).alias("decided_id"),
    ).distinct()
    timeline = Timeline(replies, ["owner_id"], ["replied_at", "seq"])
    events = timeline.scan(
        events, previous_at=running_max("replied_at", include_own=False)
    )
    is_same_session = (
        to_epoch_decimal("replied_at") - to_epoch_decimal("previous_at")
        <= pause_seconds
    )
    session_start = when(is_same_session, None).otherwise(col("replied_at"))
    return (
        timeline.scan(events, started_at=running_max(session_start))
        .groupBy("owner_id", "started_at")
        .agg(
            F.max("replied_at").alias("ended_at"),
            count("*").alias("presses"),
            count("decided_id").alias("decisions"),
            count_distinct("decided_id").alias("transactions"),
        )
    )


def precedents(staged: DataFrame) -> DataFrame:
    """Suggest each pending row's category from the previous reviewed row for its account and merchant."""
    item_columns = ["account_id", "trn_id", "trn_unix", "bank_description"]
    merchant = trim(lower("bank_description"))
    transactions = staged.filter(
        is_pending() | (is_reviewed() & (merchant != ""))
    ).select(
        *item_columns,
        merchant.alias("merchant"),
        (~is_pending()).alias("reviewed"),
        when(~is_pending(), col("category")).alias("category"),
    )
    # Pending rows sort first within a second, so they only match strictly earlier reviewed rows.
    timeline = Timeline(
        transactions, ["account_id", "merchant"], ["trn_unix", "reviewed", "trn_id"]
    )
    reviewed_key = when(
        col("reviewed"), latest_first_key("trn_unix", "trn_id", "category")
    )
    return (
        timeline.scan(transactions.distinct(), precedent=running_min(reviewed_key))
        .filter(~col("reviewed"))
        .select(
            *item_columns,
            col("precedent.category").alias("suggested_category"),
            col("precedent.trn_id").alias("precedent_id"),
        )
    )


def build_review_events(staged: DataFrame, replies: DataFrame) -> DataFrame:
    """Union pending items and decisions into a batch or streaming DataFrame with UTC event time ``at``.

    ``account_id`` and ``trn_unix`` are null for decisions.
    """
    items = staged.filter(is_pending()).select(
        "account_id", "trn_id", "trn_unix", to_utc_datetime("trn_unix").alias("at")
    )
    decisions = replies.filter(is_decision()).select(
        "trn_id", col("replied_at").alias("at")
    )
    return items.unionByName(decisions, allowMissingColumns=True)


def drop_answered(
    events: DataFrame, deadline_seconds: int = REVIEW_DEADLINE_SECONDS
) -> DataFrame:
    """Deduplicate ``build_review_events`` output, add each item's ``due_at`` and drop items decided in time.

    Each item is checked only against the last decision up to its deadline, which avoids a range join.
    """
    due_at = to_utc_datetime(col("trn_unix") + deadline_seconds)
    with_deadline = events.withColumns(
        {"due_at": due_at, "checked_at": coalesce(due_at, "at")}
    )
    decided_at = when(col("due_at").isNull(), col("at"))
    # Decisions have a null account_id and sort first, so one made exactly at the deadline counts.
    with_decision = Timeline(
        with_deadline, ["trn_id"], ["checked_at", "account_id"]
    ).scan(with_deadline.distinct(), decided_at=running_max(decided_at))
    is_answered = col("due_at").isNotNull() & (col("decided_at") >= col("at"))
    return with_decision.filter(~is_answered.eqNullSafe(True)).select(
        *events.columns, "due_at"
    )
