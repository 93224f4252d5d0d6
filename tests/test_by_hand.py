"""Boundary cases with hand-computed expected results. The chat replies are synthetic test data."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerline.plans.maintenance import (
    compact_raw,
    upsert_statement_rows,
    validate_raw,
)
from ledgerline.queries import dimensions, ingest, quality, review, spending
from tests.support import (
    AS_OF,
    DAY,
    MONTH_START,
    clock,
    make_mcc_dictionary_body,
    populate_tables,
    make_patch,
    make_raw_row,
    reply,
    make_response,
    make_staged_row,
    values,
    write_export,
)

ONE = Decimal("1.00")


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a query against the given tables and returns its sorted rows."""
    return lambda query, **tables: values(
        query(spark, write_export(tmp_path_factory.mktemp("export"), **tables))
    )


def make_statement_page(timestamps):
    return [{"id": f"t{n}", "time": time} for n, time in enumerate(timestamps)]


def epoch_day_to_date(epoch_day):
    return date(1970, 1, 1 + epoch_day)


def file(file_id, kind, body):
    return {
        "file_id": file_id,
        "kind": kind,
        "fetched_at": clock(100 * file_id),
        "body": body,
    }


def test_pagination_treats_500_records_as_full_page(run):
    responses = [
        make_response(1, make_statement_page([9] * 499), run_id=1, to_unix=9),
        make_response(2, make_statement_page([9] * 500), run_id=2, to_unix=9),
        make_response(3, make_statement_page([8] * 500), run_id=3, to_unix=9),
        make_response(4, make_statement_page([8] * 500), run_id=4, to_unix=9),
        make_response(5, make_statement_page([8]), run_id=4, to_unix=8),
        make_response(6, [], run_id=5, status=429),
    ]
    assert run(ingest.statement_pagination, statement_responses=responses) == [
        (1, "a", 0, 1, 0, 499, 499, "complete"),
        (2, "a", 0, 1, 1, 500, 500, "stalled"),
        (3, "a", 0, 1, 1, 500, 500, "broken"),
        (4, "a", 0, 2, 1, 501, 500, "complete"),
        (5, "a", 0, 0, 0, 0, 0, "failed"),
    ]


def test_full_page_coverage_starts_after_oldest_record(run):
    responses = [
        make_response(1, [], from_unix=0, to_unix=9),
        make_response(2, make_statement_page([15] * 499), from_unix=10, to_unix=19),
        make_response(3, make_statement_page([25] * 500), from_unix=20, to_unix=29),
        make_response(4, [], from_unix=31, to_unix=99, requested_at=clock(40.9)),
        make_response(5, [], from_unix=41, to_unix=49, status=500),
        make_response(6, [], from_unix=50, to_unix=59),
    ]
    gaps = run(ingest.fetch_coverage_gaps, statement_responses=responses)
    assert gaps == [("a", 20, 25, 6), ("a", 30, 30, 1), ("a", 41, 49, 9)]


def test_zero_cursor_defaults_to_month_start(run):
    cursors = {
        "ends in february": 0,
        "ends in april": 0,
        "ends with march": 0,
        "new": 0,
        "ahead": AS_OF + 2,
    }
    offsets = {
        "ends in february": -32 * DAY,
        "ends in april": 0,
        "ends with march": -1,
        "lost": 0,
    }
    assert run(
        ingest.cursor_audit,
        account_cursors=[
            {"account_id": a, "owner_id": 1, "last_trn_unix": unix}
            for a, unix in cursors.items()
        ],
        raw_transactions=[
            make_raw_row("t", MONTH_START + offset, account_id=a)
            for a, offset in offsets.items()
        ],
    ) == [
        ("ahead", 1, AS_OF + 2, None, AS_OF + 2, None, "in_future"),
        ("ends in april", 1, 0, MONTH_START, MONTH_START, -1, "behind_stored"),
        (
            "ends in february",
            1,
            0,
            MONTH_START - 32 * DAY,
            MONTH_START,
            32 * DAY - 1,
            "skips_history",
        ),
        ("lost", None, None, MONTH_START, None, None, "untracked"),
    ]


def test_change_impact_ignores_malformed_dictionary(run):
    stored = [
        {"mcc": code, "group_description": "Retail", "short_description": "Grocery"}
        for code in ("1", "5411")
    ]
    tables = {
        "mcc_en": [*stored, {"mcc": "2"}],
        "raw_transactions": [make_raw_row("t", 1)],
    }
    # The newer file is intentionally truncated.
    files = [
        file(1, "mcc_en", make_mcc_dictionary_body("1", "2", "3")),
        file(2, "mcc_en", "[{"),
    ]
    assert (
        run(dimensions.dictionary_change_impact, dimension_files=files[1:], **tables)
        == []
    )
    changes = run(dimensions.dictionary_change_impact, dimension_files=files, **tables)
    assert changes == [
        ("2", "changed", 0, 0),
        ("3", "added", 0, 0),
        ("5411", "dropped", 1, 1),
    ]


def test_reverted_rule_starts_new_validity_period(run):
    header = "mcc;category;comment;handle_marker\n"
    rules = [
        "5411;Food;;False",
        "5411;Food;NA;false",
        "5411;Home;;False",
        "5411;Food;;False",
    ]
    files = [file(n, "mcc_handling", header + rule) for n, rule in enumerate(rules, 1)]
    raw = [make_raw_row(f"t{ts}", 0, loaded_at=clock(ts)) for ts in (99, 100, 299, 300)]
    assert run(
        dimensions.rule_history, dimension_files=files, raw_transactions=raw
    ) == [
        (5411, "Food", None, False, clock(100), clock(300), 2),
        (5411, "Food", None, False, clock(400), None, 0),
        (5411, "Home", None, False, clock(300), clock(400), 1),
    ]


def test_load_counts_distinguish_new_redelivered_and_duplicate_rows(run):
    first_load = [
        make_raw_row(id, time, loaded_at=clock(100))
        for id, time in (("t1", 5), ("t1", 5), ("t2", 9))
    ]
    second_load = [
        make_raw_row(id, time, loaded_at=clock(200))
        for id, time in (("t1", 5), ("T1", 3))
    ]
    assert run(quality.load_counts, raw_transactions=first_load + second_load) == [
        ("a", clock(100), 3, 2, 0, 1, 5, 9, 10),
        ("a", clock(200), 2, 1, 1, 0, 3, 5, 10),
    ]


def test_balance_breaks_ignore_nulls_without_imputing(run):
    balances = [1000, 900, 750, None, 0, -100]
    raw = [
        make_raw_row(f"t{n}", n // 2, balance=balance)
        for n, balance in enumerate(balances)
    ]
    assert run(quality.balance_breaks, raw_transactions=raw) == [
        ("a", "t2", 1, "t1", Decimal("-0.50"))
    ]


def test_rolling_windows_exclude_lower_bound(run):
    timestamps = {"t1": 0, "t2": 1, "t3": DAY, "t4": DAY, "t5": 30 * DAY}
    raw = [
        *(make_raw_row(id, time) for id, time in timestamps.items()),
        make_raw_row("income", 1, amount=100),
    ]
    assert run(spending.rolling_spend, raw_transactions=raw) == [
        ("a", "t1", 0, 1, 1, 1),
        ("a", "t2", 1, 2, 2, 2),
        ("a", "t3", DAY, 3, 4, 4),
        ("a", "t4", DAY, 3, 4, 4),
        ("a", "t5", 30 * DAY, 1, 4, 4),
    ]


def test_refunds_match_1_second_to_90_days_after_purchase(run):
    refunds = [
        make_raw_row(f"r{n}", time, amount=100)
        for n, time in enumerate((0, 1, 90 * DAY, 90 * DAY + 1))
    ]
    raw = [
        make_raw_row("p2", 0),
        make_raw_row("p1", 0),
        *refunds,
        make_raw_row("partial", 5, amount=99),
    ]
    matches = run(spending.refund_matching, raw_transactions=raw)
    assert matches == [("a", "r1", "p1", 1, ONE), ("a", "r2", "p1", 90 * DAY, ONE)]


def test_transfer_legs_match_only_nearest_within_300_seconds(run):
    sent = [
        make_raw_row(f"out{n}", time, counteraccount="b")
        for n, time in enumerate((1000, 2000, 3000, 3100))
    ]
    received = {"in0": 700, "in1": 2301, "in2": 3090}
    raw = sent + [
        make_raw_row(id, time, account_id="b", counteraccount="a", amount=100)
        for id, time in received.items()
    ]
    cursors = [
        {"account_id": account, "owner_id": 1, "last_trn_unix": 0} for account in "ab"
    ]
    assert run(
        spending.transfer_matching, raw_transactions=raw, account_cursors=cursors
    ) == [
        ("a", "out0", "b", -ONE, "in0", True),
        ("a", "out1", "b", -ONE, None, True),
        ("a", "out2", "b", -ONE, None, True),
        ("a", "out3", "b", -ONE, "in2", True),
    ]


def test_recurring_payments_require_26_to_35_day_interval(run):
    gaps = [0, 26 * DAY, 35 * DAY, 35 * DAY + 1, 30 * DAY, 26 * DAY - 1, 30 * DAY]
    raw = [make_raw_row(f"t{n}", sum(gaps[: n + 1])) for n in range(len(gaps))]
    assert run(spending.recurring_payments, raw_transactions=raw) == [
        ("a", "Shop", -ONE, 0, 61 * DAY, 3)
    ]


def test_detects_double_charges_within_120_seconds(run):
    raw = [make_raw_row(f"t{n}", time) for n, time in enumerate((0, 0, 120, 241))]
    raw += [
        make_raw_row("t3", 241, loaded_at=clock(999)),
        make_raw_row("other", 241, description="shop"),
    ]
    charges = run(spending.double_charges, raw_transactions=raw)
    assert charges == [("a", "t1", "t0", 0, -ONE), ("a", "t2", "t1", 120, -ONE)]


def test_daily_balances_cut_off_at_22_utc_and_forward_fill(run):
    midnight = DAY - 7200
    raw = [
        make_raw_row("t1", midnight - 1, balance=None),
        make_raw_row("t2", midnight, balance=700),
    ]
    raw += [
        make_raw_row("t3", midnight, balance=500),
        make_raw_row("t4", 3 * DAY, amount=None, balance=None),
    ]
    assert run(spending.daily_balances, raw_transactions=raw) == [
        ("a", epoch_day_to_date(0), 1, -1, None),
        ("a", epoch_day_to_date(1), 2, -2, 5),
        ("a", epoch_day_to_date(2), 0, 0, 5),
        ("a", epoch_day_to_date(3), 1, 0, 5),
    ]


REVIEW_QUEUE_TABLES = {
    "stg_transactions": [
        *(
            make_staged_row("t1", 0),
            make_staged_row("t1", DAY),
            make_staged_row("t2", DAY - 1),
            make_staged_row("t3", DAY),
        ),
        make_staged_row("settled", 0, handle_marker=False),
    ],
    "review_replies": [
        reply(1, "t3", "category:Before it was staged", at=5),
        reply(2, "t1", "category:x", at=3 * DAY + 0.9),
        reply(3, "t1", "category:y", at=9 * DAY),
        reply(4, "t2", "Category:misspelt", at=DAY),
    ],
}


def test_backlog_item_closes_at_later_of_first_decision_and_open_time(run):
    backlog = run(review.review_backlog, **REVIEW_QUEUE_TABLES)
    assert backlog == [
        (epoch_day_to_date(0), 2, 0, 2),
        (epoch_day_to_date(1), 1, 1, 2),
        (epoch_day_to_date(2), 0, 0, 2),
        (epoch_day_to_date(3), 0, 1, 1),
    ]


def test_turnaround_uses_lower_median_and_clamps_negative_waits(run):
    assert run(review.review_turnaround, **REVIEW_QUEUE_TABLES) == [
        ("a", 3, 2, 0, 3 * DAY, DAY - 1)
    ]


def test_gap_of_exactly_30_minutes_continues_session(run):
    replies = [
        reply(1, "t1", "category:x", 0),
        reply(2, "t1", "category:y", 1800),
        reply(3, None, "category:", 3600.5),
    ]
    assert run(review.review_sessions, review_replies=[*replies, replies[0]]) == [
        (1, clock(0), clock(1800), 2, 2, 1),
        (1, clock(3600.5), clock(3600.5), 1, 0, 0),
    ]


def test_category_history_orders_reply_before_patch_on_timestamp_tie(run):
    assert run(
        review.category_history,
        stg_transactions=[
            make_staged_row("t1", category="b"),
            make_staged_row("t1", category="B"),
        ],
        review_replies=[
            reply(9, "t1", "category: x:y", at=5),
            reply(1, "unknown", "category:x"),
        ],
        trn_patches=[
            make_patch(1, "t1", at=5, category="Pets"),
            make_patch(2, "t1", category="Invalid", mcc="x"),
        ],
    ) == [
        ("t1", 1, "reply", 9, clock(5), "B", " x:y"),
        ("t1", 2, "patch", 1, clock(5), " x:y", "Pets"),
    ]


def test_validation_routes_each_delivery_to_exactly_one_table(namespace):
    valid_rows = [
        make_raw_row("zero", 1, amount=0, originalmcc=9999),
        make_raw_row("zero", 2, description="\t"),
    ]
    invalid_rows = [
        make_raw_row("bare", 1, amount=None, description=" "),
        make_raw_row("code", 1, originalmcc=10000),
    ]
    populate_tables(
        namespace,
        raw_transactions=[*valid_rows, *invalid_rows, *[make_raw_row("twice", 1)] * 2],
    )
    violations = validate_raw(namespace).figures
    assert violations == {
        "no_amount": 1,
        "no_balance": 0,
        "bad_code": 1,
        "no_description": 1,
        "repeated": 1,
    }
    assert values(namespace.read("sound_deliveries"), "id") == ["zero", "zero"]
    assert values(namespace.read("rejected_deliveries"), "id", "copies") == [
        ("bare", 1),
        ("code", 1),
        ("twice", 2),
    ]


def test_compaction_partitions_by_month_and_preserves_source(spark, namespace):
    populate_tables(
        namespace,
        raw_transactions=[
            make_raw_row("t1", 31 * DAY - 1),
            make_raw_row("t2", 0),
            make_raw_row("t2", 31 * DAY),
        ],
    )
    for _ in range(2):
        compact_raw(namespace)
    partitions_df = spark.sql(
        f"SHOW PARTITIONS {namespace.identifier('compacted_transactions')}"
    )
    assert values(partitions_df, "partition") == ["month=1970-01", "month=1970-02"]
    compacted_df = namespace.read("compacted_transactions")
    assert values(compacted_df, "id", "deliveries", "month") == [
        ("t1", 1, "1970-01"),
        ("t2", 2, "1970-02"),
    ]
    assert namespace.read("raw_transactions").count() == 3


def test_upsert_reports_change_counts_and_is_idempotent(namespace):
    unchanged = {
        "id": "same",
        "time": 1,
        "description": "Shop",
        "originalMcc": 5411,
        "amount": -100,
        "balance": 0,
    }
    page = [
        unchanged,
        unchanged | {"id": "settled"},
        {"id": "settled", "time": 1, "amount": -90},
        {"id": "new", "time": 1},
    ]
    raw = [make_raw_row(id, 1) for id in ("same", "settled", "unsent")]
    populate_tables(
        namespace, raw_transactions=raw, statement_responses=[make_response(1, page)]
    )
    for _ in range(2):
        assert upsert_statement_rows(namespace).figures == {
            "inserted": 1,
            "updated": 1,
            "unchanged": 2,
        }
    assert values(
        namespace.read("current_transactions"), "id", "description", "amount"
    ) == [
        ("new", None, None),
        ("same", "Shop", -100),
        ("settled", None, -90),
        ("unsent", "Shop", -100),
    ]
