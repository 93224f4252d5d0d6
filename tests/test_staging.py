"""Tests for staging: hand-computed results, watermarks and physical query plans."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from ledgerline import Tables
from ledgerline.operators import edits, review
from ledgerline.operators.staging import (
    StagingOptions,
    enrich,
    staging_marks,
    with_watermarks,
)
from ledgerline.plans.staging import (
    repair_staging,
    restate_pending_rows,
    stage_late_rows,
    stage_transactions,
)
from ledgerline.plans.staging_table import read_staging
from ledgerline.queries.export import read
from ledgerline.runtime import materialize
from ledgerline.schemas import RULES_SCHEMA, STAGING_SCHEMA, STRING, SchemaError, schema
from tests.support import (
    corrupt_table_files,
    populate_tables,
    make_df,
    get_physical_plan,
    make_raw_row,
    settings,
    make_staged_row,
    stopped_after_writing,
    values,
)

RAW_ROWS = [
    make_raw_row(
        "t1", 1704060000, description="Крамниця", amount=-12345, cashbackamount=123
    ),
    make_raw_row("t2", 1704063600, description="Vet", originalmcc=742, amount=-50000),
    make_raw_row("t3", 1704063600, originalmcc=4829, amount=100000),
    make_raw_row("t4", 1704146399, originalmcc=9999, amount=-1),
    make_raw_row(
        "t5",
        1719835200,
        description=None,
        originalmcc=None,
        amount=0,
        balance=3000000000,
    ),
]
DIMENSION_ROWS = {
    "mcc_en": [
        {
            "mcc": "0742",
            "group_description": "Agriculture",
            "short_description": "Veterinary",
        },
        {"mcc": "5411", "group_description": "Retail", "short_description": "Grocery"},
    ],
    "mcc_handling": [
        {"mcc": 742, "category": "Pets", "handle_marker": True},
        {"mcc": 4829},
        {"mcc": 5411, "category": "Food", "comment": "Shop", "handle_marker": False},
    ],
}


def test_initial_load_matches_expected_values(namespace):
    populate_tables(namespace, raw_transactions=RAW_ROWS, **DIMENSION_ROWS)
    assert stage_transactions(namespace).rows_written == {"stg_transactions": 5}
    staged_df = read_staging(namespace)
    actual_df = staged_df.selectExpr(
        "trn_id", "string(ts)", "mcc_short_description", "category", "comment", "amount"
    )
    assert values(actual_df) == [
        ("t1", "2024-01-01 00:00:00", "Grocery", "Food", "Shop", Decimal("-123.45")),
        ("t2", "2024-01-01 01:00:00", None, "Pets", "Other", Decimal("-500.00")),
        ("t3", "2024-01-01 01:00:00", None, "Other", "Other", Decimal("1000.00")),
        ("t4", "2024-01-01 23:59:59", None, "Other", "Other", Decimal("-0.01")),
        ("t5", "2024-07-01 14:00:00", None, "Other", "Other", Decimal("0.00")),
    ]
    assert values(review.oldest_pending(staged_df, by=[]), "trn_id", "dt") == [
        ("t2", "2024-01-01 01:00")
    ]
    assert (
        review.oldest_pending(staged_df.filter("trn_id = 't1'"), by=[]).collect() == []
    )
    assert values(review.category_ranking(staged_df, by=[])) == [
        ("Food", 1, 2),
        ("Other", 3, 1),
        ("Pets", 1, 3),
    ]
    assert values(review.notices(staged_df).filter("trn_id = 't2'"), "message") == [
        "🙀 New unknown transaction 🙀\n\n🗓 Date: 2024-01-01 01:00\n\n"
        "💰 Amount: -500.00\n\n📜 Description: Vet, None (None)"
    ]


def test_table_names_and_code_matching_are_configurable(namespace):
    populate_tables(namespace, raw_transactions=RAW_ROWS[1:2], **DIMENSION_ROWS)
    stage_transactions(
        namespace, Tables(staging="ledger"), StagingOptions(numeric_codes=True)
    )
    assert values(namespace.read("ledger"), "mcc_short_description") == ["Veterinary"]
    assert not namespace.exists("stg_transactions")


def test_input_schemas_are_validated_before_writing(namespace):
    populate_tables(namespace, raw_transactions=RAW_ROWS, **DIMENSION_ROWS)
    namespace.replace("mcc_handling", namespace.read("mcc_handling").drop("comment"))
    with pytest.raises(SchemaError, match="comment is missing"):
        stage_transactions(namespace)
    assert not namespace.exists("stg_transactions")


def test_empty_staging_table_loads_all_rows_once(namespace):
    populate_tables(
        namespace, raw_transactions=RAW_ROWS, stg_transactions=[], **DIMENSION_ROWS
    )
    reports = [stage_transactions(namespace) for _ in range(2)]
    assert [
        (report.rows_written["stg_transactions"], report.figures["skipped_rows"])
        for report in reports
    ] == [(5, 0), (0, 5)]


def test_rows_at_or_before_watermark_are_skipped_until_backfilled(namespace):
    raw_rows = [make_raw_row(f"at{time}", time) for time in (99, 100, 101)]
    populate_tables(
        namespace,
        raw_transactions=raw_rows,
        stg_transactions=[make_staged_row("old", 100)],
        **DIMENSION_ROWS,
    )
    assert stage_transactions(namespace).figures == {"skipped_rows": 2}
    assert values(read_staging(namespace), "trn_id") == ["at101", "old"]
    assert [
        stage_late_rows(namespace).rows_written["stg_transactions"] for _ in range(2)
    ] == [2, 0]


def test_incremental_run_does_not_reread_processed_files(namespace):
    populate_tables(namespace, raw_transactions=RAW_ROWS, **DIMENSION_ROWS)
    for _ in range(2):
        stage_transactions(namespace)
    corrupt_table_files(namespace, "raw_transactions", "stg_transactions")
    populate_tables(
        namespace,
        raw_transactions=[make_raw_row("late", 5), make_raw_row("new", 1800000000)],
    )
    report = stage_transactions(namespace)
    assert (report.rows_written, report.figures) == (
        {"stg_transactions": 1},
        {"skipped_rows": 6},
    )


@pytest.mark.parametrize("table", ["stg_transactions", "waiting_transactions"])
def test_deferred_rows_are_staged_once_without_rereading_raw_files(
    spark, namespace, table
):
    populate_tables(namespace, **DIMENSION_ROWS)
    account_a_df = make_df(spark, schema(account_id=STRING), [{"account_id": "a"}])
    for time in (1, 2):
        populate_tables(
            namespace,
            raw_transactions=[
                make_raw_row(f"a{time}", time),
                *[make_raw_row(f"b{time}", time, account_id="b")] * 2,
            ],
        )
        with stopped_after_writing(table):
            stage_transactions(namespace, accounts=account_a_df)
        metrics = stage_transactions(namespace, accounts=account_a_df).figures
        assert metrics == {"skipped_rows": time, "waiting_rows": 2 * time}
        corrupt_table_files(namespace, "raw_transactions")
    assert [
        stage_transactions(namespace).figures["skipped_rows"] for _ in range(2)
    ] == [2, 6]
    assert values(read_staging(namespace), "trn_id") == [
        "a1",
        "a2",
        "b1",
        "b1",
        "b2",
        "b2",
    ]
    assert namespace.read("waiting_transactions").isEmpty()


def test_repair_preserves_reviewed_row_extra_columns_and_watermark(spark, namespace):
    reviewed_row = make_staged_row(
        "t1", 5, category="Pets", comment="", handle_marker=False
    )
    populate_tables(
        namespace,
        stg_transactions=[
            make_staged_row("t1", 9),
            make_staged_row("t1", 9),
            make_staged_row("archived"),
        ],
        **DIMENSION_ROWS,
    )
    namespace.append(
        "stg_transactions",
        make_df(spark, STAGING_SCHEMA, [reviewed_row]).withColumn("note", lit("vet")),
    )
    populate_tables(
        namespace,
        raw_transactions=[
            make_raw_row("t1", 5),
            make_raw_row("t1", 9, amount=-250, balance=None),
        ],
    )

    assert repair_staging(namespace).figures == {"removed_rows": 2, "corrected_rows": 1}
    assert repair_staging(namespace).figures == {"removed_rows": 0, "corrected_rows": 0}
    assert values(
        namespace.read("stg_transactions"),
        "trn_id",
        "trn_unix",
        "category",
        "amount",
        "note",
    ) == [
        ("archived", 0, "Other", Decimal("-1.00"), None),
        ("t1", 5, "Pets", Decimal("-2.50"), "vet"),
    ]
    assert stage_transactions(namespace).rows_written == {"stg_transactions": 0}


def test_truncating_staging_resets_watermarks(namespace):
    populate_tables(namespace, raw_transactions=RAW_ROWS, **DIMENSION_ROWS)
    for _ in range(2):
        stage_transactions(namespace)
    namespace.replace("stg_transactions", read_staging(namespace).limit(0))
    assert stage_transactions(namespace).rows_written == {"stg_transactions": 5}


def test_new_rules_apply_to_existing_rows_only_after_restatement(spark, namespace):
    populate_tables(namespace, raw_transactions=RAW_ROWS[:2], **DIMENSION_ROWS)
    stage_transactions(namespace)
    rules = [
        {"mcc": code, "category": "New", "handle_marker": False} for code in (742, 5411)
    ]
    namespace.replace("mcc_handling", make_df(spark, RULES_SCHEMA, rules))
    populate_tables(namespace, raw_transactions=[make_raw_row("t9", 1800000000)])
    stage_transactions(namespace)
    assert values(read_staging(namespace), "trn_id", "category") == [
        ("t1", "Food"),
        ("t2", "Pets"),
        ("t9", "New"),
    ]

    assert restate_pending_rows(namespace).figures == {
        "restated_rows": 1,
        "left_queue": 1,
    }
    assert restate_pending_rows(namespace).figures == {
        "restated_rows": 0,
        "left_queue": 0,
    }
    assert values(read_staging(namespace), "category") == ["Food", "New", "New"]


def test_enrichment_avoids_shuffles_and_python_udfs(spark, small_export):
    plan = get_physical_plan(
        enrich(*read(spark, small_export, "raw_transactions", "mcc_en", "mcc_handling"))
    )
    assert plan.count("BroadcastHashJoin") == 2
    assert (
        "hashpartitioning" not in plan
        and "Python" not in plan
        and "receiptid" not in plan
    )


def test_watermarks_and_edits_do_not_shuffle_large_table(spark, small_export):
    raw_df, staged_df, replies_df = read(
        spark, small_export, "raw_transactions", "stg_transactions", "review_replies"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        watermarked_df = with_watermarks(raw_df, materialize(staging_marks(staged_df)))
        for df in (
            watermarked_df,
            edits.apply_edits(staged_df, edits.extract_decisions(replies_df)),
        ):
            assert "Exchange hashpartitioning" not in get_physical_plan(df)


def test_pending_filter_is_pushed_down_to_file_scan(spark, small_export):
    plan = get_physical_plan(
        review.oldest_pending(*read(spark, small_export, "stg_transactions"))
    )
    assert "EqualTo(handle_marker,true)" in plan and "rest_balance" not in plan
