"""Streaming jobs for the review queue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sha2, struct, to_json, unhex, when
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.times import epoch_seconds, to_utc_datetime
from ledgerline.operators import edits, review
from ledgerline.operators.review_activity import (
    REVIEW_DEADLINE_SECONDS,
    drop_answered,
    build_review_events,
)
from ledgerline.operators.skew import join_lookup
from ledgerline.operators.statements import union_batches
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.staging_table import with_log_timestamp
from ledgerline.plans.tables import Tables
from ledgerline.plans.writes import append_if_absent
from ledgerline.runtime import cached
from ledgerline.schemas import TIMESTAMP_NTZ, INT, LONG, STRING, schema
from ledgerline.sources.catalog import Load, Namespace
from ledgerline.streaming.runner import StreamOptions, deduplicate_stream, start_stream

FEED_POLL_SECONDS = 10
# Table property on the open review events table: the latest decision time seen, in epoch seconds.
DECIDED_THROUGH_PROPERTY = "ledgerline.decided_through"

NOTICES_SCHEMA = schema(account_id=STRING, trn_id=STRING, message=STRING)
RANKING_SCHEMA = schema(category=STRING, uses=LONG, pending=LONG, position=INT)
REMINDERS_SCHEMA = schema(
    account_id=STRING, trn_id=STRING, trn_unix=LONG, due_at=TIMESTAMP_NTZ
)

_OPEN_EVENTS_SCHEMA = schema(
    account_id=STRING,
    trn_id=STRING,
    trn_unix=LONG,
    at=TIMESTAMP_NTZ,
    due_at=TIMESTAMP_NTZ,
)


def start_review_feed(
    staged: DataFrame,
    namespace: Namespace,
    tables: Tables = Tables(),
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append a notice to the outbox for each row staged as pending, deduplicating across batches.

    The state store holds only a digest of each notice and emits it in the batch where it first appears.
    For notices that reflect later edits, see ``start_open_notices``.
    """
    messages = review.notices(staged).withColumn(
        "digest", unhex(sha2(to_json(struct("*")), 256))
    )
    is_message = col("message").isNotNull()

    def process_batch(batch_df: DataFrame, load_id: str) -> Report:
        new_digests = batch_df.filter(~is_message).select("digest")
        new_messages = (
            batch_df.filter(is_message)
            .dropDuplicates(["digest"])
            .join(new_digests, "digest", "left_semi")
        )
        return build_report(
            "review_feed",
            namespace.append(tables.notices, new_messages.drop("digest"), load_id),
        )

    stream = union_batches(
        messages, deduplicate_stream(messages.select("digest"), ["digest"])
    )
    return start_stream(
        "review_feed",
        stream,
        process_batch,
        namespace,
        options,
        FEED_POLL_SECONDS,
        "update",
    )


def start_decision_log(
    replies: DataFrame,
    namespace: Namespace,
    tables: Tables = Tables(),
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert decisions into staging as they arrive, in any order.

    Each batch is appended to the decision log, and ``read_staging`` merges in the latest decision
    per transaction on read. The cost of a batch is independent of the staging table's size.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> Report:
        load = namespace.append(
            tables.decision_log, with_log_timestamp(batch_df.distinct()), load_id
        )
        return build_report("decision_log", load)

    return start_stream(
        "decision_log",
        edits.extract_decisions(replies),
        process_batch,
        namespace,
        options,
    )


def start_category_ranking(
    staged: DataFrame,
    namespace: Namespace,
    tables: Tables = Tables(),
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Publish the category ranking across all accounts after each batch."""

    def process_batch(batch_df: DataFrame, load_id: str) -> Report:
        ranking = review.rank_categories(batch_df, by=[])
        return build_report(
            "category_ranking",
            namespace.replace(tables.overall_ranking, ranking, load_id=load_id),
        )

    counts = review.category_counts(staged, by=[])
    return start_stream(
        "category_ranking",
        counts,
        process_batch,
        namespace,
        options,
        output_mode="complete",
    )


def start_reminders(
    staged: DataFrame,
    replies: DataFrame,
    namespace: Namespace,
    tables: Tables = Tables(),
    deadline_seconds: int = REVIEW_DEADLINE_SECONDS,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append one reminder for each pending transaction that has no decision by its deadline.

    Replies must arrive in ``replied_at`` order. Staged rows may be out of order and arbitrarily late.
    A deadline expires only once a later decision has arrived, so reminders never need to be retracted.
    When no replies arrive, use ``pass_deadlines`` to advance event time.

    All decision timestamps are retained. Each batch reads those at or after its oldest review item,
    and carries forward only the items that are not yet due.
    """
    is_review_item = col("trn_unix").isNotNull()

    def process_batch(batch_df: DataFrame, load_id: str) -> Report:
        if namespace.has_load(tables.open_review_events, load_id):
            return build_report("reminders")
        review_items = batch_df.filter(is_review_item)
        decisions = batch_df.filter(~is_review_item).select("trn_id", "at")
        namespace.append(tables.decision_times, decisions.distinct(), load_id)
        previous_watermark = lit(
            namespace.properties(tables.open_review_events).get(
                DECIDED_THROUGH_PROPERTY
            )
        ).cast(LONG)
        min_trn_unix, decision_watermark = batch_df.agg(
            F.min("trn_unix"),
            greatest(
                F.max(when(~is_review_item, epoch_seconds("at"))), previous_watermark
            ),
        ).first()
        recent_decisions = namespace.read(tables.decision_times).filter(
            col("at") >= _unix_to_timestamp(min_trn_unix)
        )
        matched_decisions = join_lookup(
            recent_decisions,
            review_items.select("trn_id").distinct(),
            ["trn_id"],
            "left_semi",
        )
        previous_open_events = namespace.read_or_empty(
            tables.open_review_events, _OPEN_EVENTS_SCHEMA
        ).drop("due_at")

        is_overdue = _is_before("due_at", decision_watermark)
        properties = (
            {}
            if decision_watermark is None
            else {DECIDED_THROUGH_PROPERTY: decision_watermark}
        )
        events = union_batches(batch_df, previous_open_events, matched_decisions)
        with cached(
            drop_answered(events, deadline_seconds).filter(is_review_item)
        ) as unanswered:
            reminders_load = _append_reminders(
                namespace, unanswered.filter(is_overdue), tables
            )
            open_events = unanswered.filter(~is_overdue)
            open_events_load = namespace.replace(
                tables.open_review_events,
                open_events,
                properties=properties,
                load_id=load_id,
            )
        return build_report("reminders", reminders_load, open_events_load)

    return start_stream(
        "reminders",
        build_review_events(staged, replies),
        process_batch,
        namespace,
        options,
    )


def pass_deadlines(
    namespace: Namespace, until: int | None = None, tables: Tables = Tables()
) -> Report:
    """Append reminders for open items due before ``until``. Omit it at the end of input to include all of them.

    Call this while ``start_reminders`` is stopped, after it has processed every reply up to that time.
    """
    open_events = namespace.read_or_empty(
        tables.open_review_events, _OPEN_EVENTS_SCHEMA
    )
    is_overdue = (
        col("due_at").isNotNull() if until is None else _is_before("due_at", until)
    )
    return build_report(
        "pass_deadlines",
        _append_reminders(namespace, open_events.filter(is_overdue), tables),
    )


def _is_before(timestamp_col: str, unix_seconds: int | None) -> Column:
    """Return whether ``timestamp_col`` is before ``unix_seconds``, or false if either is null."""
    return (col(timestamp_col) < _unix_to_timestamp(unix_seconds)).eqNullSafe(True)


def _unix_to_timestamp(unix_seconds: int | None) -> Column:
    return to_utc_datetime(lit(unix_seconds).cast(LONG))


def _append_reminders(
    namespace: Namespace, overdue_items: DataFrame, tables: Tables
) -> Load:
    return append_if_absent(
        namespace,
        tables.reminders,
        overdue_items.select(*REMINDERS_SCHEMA.names),
        REMINDERS_SCHEMA.names,
    )
