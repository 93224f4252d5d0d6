"""Tests for streaming output and recovery from mid-batch failures.

The chat replies are synthetic test data.
"""

import itertools
from decimal import Decimal
from functools import partial

import pytest

from ledgerline.plans.staging import fold_edits
from ledgerline.plans.staging_table import read_staging
from ledgerline.schemas import (
    PATCHES_SCHEMA,
    RAW_SCHEMA,
    REPLIES_SCHEMA,
    RESPONSES_SCHEMA,
    RULES_SCHEMA,
    STAGING_SCHEMA,
)
from ledgerline.streaming import loads, notices, review, statements
from ledgerline.streaming.runner import (
    StreamOptions,
    read_table_stream,
    read_landing_stream,
)
from tests.support import (
    AS_OF,
    DAY,
    WIDE_RECORD_FIELDS,
    MONTH_START,
    clock,
    collect_dicts,
    populate_tables,
    make_df,
    make_patch,
    make_raw_row,
    reply,
    make_response,
    make_staged_row,
    stopped_after_writing,
    values,
)


@pytest.fixture
def feeder(spark, namespace, tmp_path):
    """Return a factory for functions that write one batch per input, run a stream and return its reports."""
    landing_dirs = (str(tmp_path / f"inbox{n}") for n in itertools.count())

    def make_feed(start_query, *schemas):
        inputs = [(next(landing_dirs), schema) for schema in schemas]

        def run_query():
            reports = []
            streams = (
                read_landing_stream(spark, landing_dir, schema)
                for landing_dir, schema in inputs
            )
            options = StreamOptions(drain=True, on_report=reports.append)
            start_query(*streams, namespace, options=options).awaitTermination()
            return reports

        def feed(*batches, stop_after=None):
            for (landing_dir, schema), rows in zip(inputs, batches, strict=True):
                make_df(spark, schema, rows).write.mode("append").parquet(landing_dir)
            if stop_after:
                with stopped_after_writing(stop_after):
                    run_query()
            return run_query()

        return feed

    return make_feed


@pytest.mark.parametrize(
    "table", ["raw_transactions", "stg_transactions", "review_notices"]
)
def test_statements_reach_the_outbox_exactly_once(namespace, feeder, table):
    populate_tables(namespace, mcc_en=[], mcc_handling=[])
    feed = feeder(
        partial(statements.start_statements_to_notices, as_of=AS_OF), RESPONSES_SCHEMA
    )
    first_record = {"id": "first", "time": MONTH_START + 50}
    late_record = {"id": "late", "time": MONTH_START}
    feed([make_response(1, [first_record])])
    feed(
        [
            make_response(
                2, [first_record | {"amount": 1}, late_record, {"id": "timeless"}]
            )
        ],
        stop_after=table,
    )

    assert values(namespace.read("raw_transactions"), "id", "response_id") == [
        ("first", 1),
        ("late", 2),
    ]
    assert values(namespace.read("review_notices"), "trn_id") == ["first", "late"]
    assert values(namespace.read("account_cursors"), "last_trn_unix") == [
        MONTH_START + 51
    ]
    assert (
        read_staging(namespace).count() == 2
        and namespace.read("rejected_responses").count() == 1
    )


def test_stream_handles_wide_records_with_arbitrary_field_names(namespace, feeder):
    populate_tables(namespace, mcc_en=[], mcc_handling=[])
    feed = feeder(
        partial(statements.start_statements_to_notices, as_of=AS_OF), RESPONSES_SCHEMA
    )
    wide_record = {"id": "wide", "time": MONTH_START} | WIDE_RECORD_FIELDS
    minimal_record = {"id": "plain", "time": MONTH_START}
    feed([make_response(1, [wide_record])])
    feed(
        [
            make_response(2, [wide_record]),
            make_response(3, [minimal_record], account_id="b"),
        ]
    )

    stored_rows = sorted(
        collect_dicts(namespace.read("raw_transactions")), key=lambda row: row["id"]
    )
    assert [row["id"] for row in stored_rows] == ["plain", "wide"] and stored_rows[
        1
    ].items() >= WIDE_RECORD_FIELDS.items()
    assert values(namespace.read("review_notices"), "trn_id") == ["plain", "wide"]


@pytest.mark.parametrize("table", ["fetch_outages", "stream_open_failure_runs"])
def test_outage_is_published_on_third_failure_then_updated(namespace, feeder, table):
    def read_outages():
        return values(
            namespace.read("fetch_outages"),
            "first_response_id",
            "failures",
            "recovered_at",
        )

    feed = feeder(statements.start_outage_watch, RESPONSES_SCHEMA)
    feed([make_response(1, None, status=500), make_response(2, None, status=None)])
    assert read_outages() == []
    feed(
        [make_response(3, [], status=429), make_response(4, [], account_id="other")],
        stop_after=table,
    )
    assert read_outages() == [(1, 3, None)]
    feed(
        [
            make_response(5, None, status=500),
            make_response(6, None),
            make_response(7, None, status=500),
        ]
    )
    assert read_outages() == [(1, 4, clock(AS_OF + 6))]


def test_staging_uses_current_rules_and_reports_skipped_rows(spark, namespace, feeder):
    populate_tables(namespace, mcc_en=[], mcc_handling=[])
    feed = feeder(loads.start_staging, RAW_SCHEMA)
    feed(
        [make_raw_row("t1", 10), make_raw_row("t1", 10)], stop_after="stg_transactions"
    )
    assert feed([]) == []
    namespace.replace(
        "mcc_handling",
        make_df(spark, RULES_SCHEMA, [{"mcc": 5411, "category": "Food"}]),
    )
    (report,) = feed(
        [
            make_raw_row("late", 10, loaded_at=clock(500)),
            make_raw_row("t2", 11, loaded_at=clock(500)),
        ]
    )
    assert report.figures == {"skipped_rows": 1}
    assert values(read_staging(namespace), "trn_id", "category") == [
        ("t1", "Other"),
        ("t1", "Other"),
        ("t2", "Food"),
    ]


def test_replayed_batch_is_not_flagged_late_by_its_own_watermark(namespace, feeder):
    feed = feeder(loads.start_late_row_capture, RAW_SCHEMA)
    feed([make_raw_row("t1", 10)])
    feed([make_raw_row("t2", 20)], stop_after="stream_delivery_marks")
    feed(
        [make_raw_row(trn_id, 10, loaded_at=clock(500)) for trn_id in ("t1", "t3")],
        stop_after="late_rows",
    )
    assert values(namespace.read("late_rows"), "id", "seconds_behind", "reason") == [
        ("t1", 10, "redelivered"),
        ("t3", 10, "late"),
    ]


def test_daily_spend_counts_a_replayed_batch_once(namespace, feeder):
    feed = feeder(loads.start_daily_spend, RAW_SCHEMA)
    feed([make_raw_row("t1", 10)])
    redelivered_row = make_raw_row("t1", 10, amount=-999, loaded_at=clock(500))
    (report,) = feed(
        [
            redelivered_row,
            make_raw_row("t2", 900),
            make_raw_row("t3", 0, loaded_at=clock(4 * DAY)),
        ],
        stop_after="daily_spend",
    )
    assert report.figures == {"too_late_rows": 1}
    assert values(namespace.read("daily_spend"), "transactions", "spent") == [
        (2, Decimal("2.00"))
    ]


def test_daily_spend_rewrites_only_changed_days(namespace, feeder):
    feed = feeder(loads.start_daily_spend, RAW_SCHEMA)
    feed([make_raw_row(f"t{day}", day * DAY) for day in range(3)])
    (report,) = feed([make_raw_row("more", 2 * DAY + 5)])
    assert report.rows_written == {"daily_spend": 1}
    assert values(namespace.read("daily_spend"), "transactions") == [1, 1, 2]


def test_open_notices_reflect_decisions_and_patches(namespace, feeder):
    def read_open_notices():
        amount_expr = "regexp_extract(message, 'Amount: (.*)', 1) AS amount"
        return values(
            namespace.read("open_notices").selectExpr("trn_id", amount_expr, "reopened")
        )

    feed = feeder(
        notices.start_open_notices, STAGING_SCHEMA, REPLIES_SCHEMA, PATCHES_SCHEMA
    )
    feed(
        [
            make_staged_row("t1"),
            make_staged_row("t2"),
            make_staged_row("t3", handle_marker=False),
        ],
        [reply(9, "t4", "category:")],
        [],
    )
    assert read_open_notices() == [("t1", "-1.00", False), ("t2", "-1.00", False)]
    patches = [
        make_patch(1, "t2", amount="-2.5"),
        make_patch(2, "t3", handle_marker="yes"),
        make_patch(3, "t1", amount="lots"),
    ]
    feed(
        [make_staged_row("t4")],
        [reply(5, "t1", "category:Pets")],
        patches,
        stop_after="stream_open_notice_rows",
    )
    assert read_open_notices() == [("t2", "-2.50", False), ("t3", "-1.00", True)]
    feed(
        [make_staged_row("t2")],
        [reply(1, "t3", "category:Overtaken")],
        [make_patch(5, "t1", handle_marker="on")],
    )
    assert read_open_notices() == [
        ("t1", "-1.00", False),
        ("t2", "-2.50", False),
        ("t3", "-1.00", True),
    ]


def test_reviewed_transaction_gets_no_reminder_when_staged_late(namespace, feeder):
    feed = feeder(review.start_reminders, STAGING_SCHEMA, REPLIES_SCHEMA)
    decisions = [
        reply(1, "answered", "category:x", DAY),
        reply(2, "new", "category:x", 400 * DAY),
    ]
    feed([make_staged_row("new", 400 * DAY)], decisions)
    feed([make_staged_row("answered"), make_staged_row("ignored")], [])
    assert values(namespace.read("review_reminders"), "trn_id") == ["ignored"]


def test_review_feed_deduplicates_notices(namespace, feeder):
    feed = feeder(review.start_review_feed, STAGING_SCHEMA)
    feed(
        [
            make_staged_row("t1"),
            make_staged_row("t1"),
            make_staged_row("done", handle_marker=False),
        ]
    )
    feed([make_staged_row("t1"), make_staged_row("t2")], stop_after="review_notices")
    feed([make_staged_row("t2"), make_staged_row("t2", bank_description="other words")])
    assert values(namespace.read("review_notices"), "trn_id") == ["t1", "t2", "t2"]


def test_review_feed_handles_staging_appends_and_rewrites(namespace):
    for rows in ([make_staged_row("t1")], [make_staged_row("t2")]):
        populate_tables(namespace, stg_transactions=rows)
        staged_stream = read_table_stream(namespace, "stg_transactions", STAGING_SCHEMA)
        review.start_review_feed(
            staged_stream, namespace, options=StreamOptions(drain=True)
        ).awaitTermination()
        fold_edits(namespace)
    assert values(namespace.read("review_notices"), "trn_id") == ["t1", "t2"]


def test_latest_decision_applies_despite_out_of_order_arrival(namespace, feeder):
    populate_tables(namespace, stg_transactions=[make_staged_row("t1")])
    feed = feeder(review.start_decision_log, REPLIES_SCHEMA)
    for decision in (
        reply(2, "t1", "category:Latest"),
        reply(1, "t1", "category:Earlier"),
    ):
        feed([decision], stop_after="decision_log")
        assert values(read_staging(namespace), "category") == ["Latest"]
    assert namespace.read("decision_log").count() == 2


def test_running_stream_publishes_ranking_after_each_batch(spark, namespace, tmp_path):
    stream = read_landing_stream(spark, str(tmp_path), STAGING_SCHEMA)
    query = review.start_category_ranking(
        stream, namespace, options=StreamOptions(poll_seconds=1)
    )
    try:
        for categories, expected in ((["b"], ["b"]), (["a", "a"], ["a", "b"])):
            batch_df = make_df(
                spark,
                STAGING_SCHEMA,
                [make_staged_row("t", category=category) for category in categories],
            )
            batch_df.write.mode("append").parquet(str(tmp_path))
            query.processAllAvailable()
            ranking = values(
                namespace.read("overall_category_ranking"), "position", "category"
            )
            assert ranking == list(enumerate(expected, 1))
    finally:
        query.stop()


@pytest.mark.parametrize("table", ["review_reminders", "stream_open_review_events"])
def test_reminders_wait_until_reply_event_time_passes_deadline(
    namespace, feeder, table
):
    def read_reminder_trn_ids():
        return values(namespace.read("review_reminders"), "trn_id")

    feed = feeder(review.start_reminders, STAGING_SCHEMA, REPLIES_SCHEMA)
    feed(
        [
            make_staged_row("answered"),
            make_staged_row("ignored"),
            make_staged_row("recent", 90 * DAY),
        ],
        [],
    )
    assert read_reminder_trn_ids() == []
    decisions = [
        reply(1, "answered", "category:x", 7 * DAY),
        reply(2, "ignored", "category:x", 7 * DAY + 1),
    ]
    feed([], decisions, stop_after=table)
    assert read_reminder_trn_ids() == ["ignored"]
    review.pass_deadlines(namespace, until=97 * DAY)
    assert read_reminder_trn_ids() == ["ignored"]
    for _ in range(2):
        review.pass_deadlines(namespace)
    assert read_reminder_trn_ids() == ["ignored", "recent"]
