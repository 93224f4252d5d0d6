"""Tests for how decisions, patches and bulk edits interact. The chat replies are synthetic test data."""

import pytest
from pyspark.sql.functions import lit

from ledgerline.operators.edits import EditOrder
from ledgerline.plans.maintenance import merge_loads
from ledgerline.plans.review import (
    apply_bulk_edits,
    apply_patches,
    log_decisions,
    log_patches,
    review_cycle,
)
from ledgerline.plans.staging import (
    fold_edits,
    restate_pending_rows,
    stage_transactions,
)
from ledgerline.plans.staging_table import (
    publish_staging_view,
    read_staging,
    read_staging_with_edits,
    rewrite_staging,
    set_edit_order,
)
from ledgerline.queries import review
from ledgerline.schemas import STAGING_SCHEMA
from ledgerline.sources.catalog import ConcurrentWriteError
from tests.support import (
    make_bulk_edit,
    clock,
    populate_tables,
    make_df,
    make_patch,
    make_raw_row,
    reply,
    make_staged_row,
    stopped_after_writing,
    values,
)

STAGED_ROWS = [make_staged_row("t1", 1), make_staged_row("t2", 2)]


def test_review_cycle_publishes_next_reviews(namespace):
    replies = [
        reply(2, "t1", "category:a:b"),
        reply(1, "t1", "category:Old"),
        reply(3, "gone", "category:X"),
    ]
    populate_tables(
        namespace,
        stg_transactions=STAGED_ROWS,
        review_replies=[*replies, replies[0], reply(4, "t2", "more_info")],
    )
    with stopped_after_writing("decision_log"):
        review_cycle(namespace)
    assert review_cycle(namespace).rows_written["decision_log"] == 0

    assert values(
        read_staging(namespace), "trn_id", "category", "comment", "handle_marker"
    ) == [
        ("t1", "a:b", "", False),
        ("t2", "Other", "Other", True),
    ]
    ((next_id, message),) = values(namespace.read("next_reviews"), "trn_id", "message")
    assert next_id == "t2" and "Date: 1970-01-01 02:00" in message
    assert values(namespace.read("category_rankings"), "position", "category") == [
        (1, "Other"),
        (2, "a:b"),
    ]
    assert values(namespace.read("unmatched_decisions"), "trn_id") == ["gone"]


def test_latest_patch_wins_per_column_and_invalid_patches_are_rejected(namespace):
    patches = [
        make_patch(1, "t1", category="First", comment="kept"),
        make_patch(2, "t1", category="Здоров'я"),
        make_patch(3, "t1", comment="lost", handle_marker="maybe"),
        make_patch(4, "gone", comment="x"),
    ]
    populate_tables(namespace, stg_transactions=STAGED_ROWS[:1], trn_patches=patches)
    for _ in range(2):
        apply_patches(namespace)
    assert values(read_staging(namespace), "category", "comment") == [
        ("Здоров'я", "kept")
    ]
    assert values(namespace.read("rejected_patches"), "seq", "verdict") == [
        (3, "bad_value")
    ]
    assert values(namespace.read("unmatched_patches"), "seq") == [4]


def test_edits_and_rewrites_apply_in_order(namespace):
    populate_tables(
        namespace,
        stg_transactions=STAGED_ROWS[:1],
        trn_patches=[make_patch(1, "t1", category="Patched")],
    )
    apply_patches(namespace)
    populate_tables(
        namespace,
        bulk_edits=[make_bulk_edit(1, {"category": "Bulk"}, {"category": "Patched"})],
    )
    apply_bulk_edits(namespace)
    populate_tables(namespace, trn_patches=[make_patch(2, "t1", comment="later")])
    apply_patches(namespace)
    assert values(read_staging(namespace), "category", "comment") == [("Bulk", "later")]


def test_read_merges_only_transactions_changed_since_edit_compaction(namespace):
    replies = [
        reply(5, "t1", "category:Kept"),
        reply(6, "t2", "category:Folded"),
        reply(7, "t3", "category:Twice"),
    ]
    populate_tables(
        namespace,
        stg_transactions=[*STAGED_ROWS, make_staged_row("t3", 3)],
        review_replies=replies,
    )
    log_decisions(namespace)
    fold_edits(namespace)
    populate_tables(
        namespace,
        stg_transactions=[make_staged_row("t3", 4)],
        review_replies=[reply(1, "t1", "category:Overtaken")],
    )
    log_decisions(namespace)
    assert values(
        read_staging_with_edits(namespace), "trn_id", "category", "last_edit_seq"
    ) == [
        ("t1", "Kept", 5),
        ("t2", "Folded", None),
        ("t3", "Twice", 7),
        ("t3", "Twice", 7),
    ]
    populate_tables(namespace, stg_transactions=[make_staged_row("t2", 5)])
    assert merge_loads(namespace, "stg_transactions", keep_newest=0).figures == {
        "merged_loads": 2
    }
    assert values(read_staging(namespace), "category") == [
        "Folded",
        "Folded",
        "Kept",
        "Twice",
        "Twice",
    ]


def test_patch_does_not_affect_other_transactions(namespace):
    replies = [
        reply(1, "t1", "category:First", at=20),
        reply(2, "t1", "category:Second", at=10),
    ]
    populate_tables(
        namespace,
        stg_transactions=STAGED_ROWS,
        review_replies=replies,
        trn_patches=[make_patch(1, "t2", category="Patched")],
    )
    log_decisions(namespace)
    log_patches(namespace)
    assert values(read_staging(namespace), "trn_id", "category") == [
        ("t1", "Second"),
        ("t2", "Patched"),
    ]
    set_edit_order(namespace, EditOrder.TIME)
    assert values(read_staging(namespace), "trn_id", "category") == [
        ("t1", "First"),
        ("t2", "Patched"),
    ]


def test_incremental_review_cycle_recomputes_only_changed_accounts(namespace):
    other_rows = [
        make_staged_row(f"{account}1", account_id=account) for account in "bc"
    ]
    populate_tables(
        namespace,
        stg_transactions=[*STAGED_ROWS, *other_rows],
        review_replies=[reply(1, "d1", "category:Early")],
    )
    review_cycle(namespace)
    assert review_cycle(namespace).figures == {"changed_accounts": 0}
    assert values(namespace.read("unmatched_decisions"), "trn_id") == ["d1"]

    populate_tables(
        namespace,
        review_replies=[reply(2, "t1", "category:Pets")],
        trn_patches=[make_patch(1, "b1", handle_marker="no")],
    )
    populate_tables(namespace, stg_transactions=[make_staged_row("d1", account_id="d")])
    log_patches(namespace)
    with stopped_after_writing("category_rankings"):
        review_cycle(namespace)
    review_cycle(namespace)
    assert values(namespace.read("next_reviews"), "trn_id") == ["c1", "t2"]
    assert values(namespace.read("category_rankings"), "category") == [
        "Early",
        "Other",
        "Other",
        "Other",
        "Pets",
    ]
    assert namespace.read("unmatched_decisions").isEmpty()

    populate_tables(namespace, review_replies=[reply(3, "c1", "category:Done")])
    assert review_cycle(namespace).figures == {"changed_accounts": 1}
    assert values(namespace.read("next_reviews"), "trn_id") == ["t2"]


def test_staging_view_reflects_edits_appends_and_rewrites(spark, namespace):
    def read_view():
        return values(
            spark.newSession().table(f"{namespace.name}.current_staging"),
            "trn_id",
            "category",
            "edited_at",
        )

    populate_tables(namespace, stg_transactions=STAGED_ROWS[:1])
    publish_staging_view(namespace)
    assert read_view() == [("t1", "Other", None)]
    populate_tables(
        namespace,
        review_replies=[reply(5, "t1", "category:Pets")],
        trn_patches=[make_patch(3, "t2", category="Early")],
    )
    log_decisions(namespace)
    log_patches(namespace)
    populate_tables(namespace, stg_transactions=STAGED_ROWS[1:])
    assert read_view() == [("t1", "Pets", clock(5)), ("t2", "Early", clock(3))]
    populate_tables(
        namespace,
        bulk_edits=[make_bulk_edit(1, {"category": "Bulk"}, {"category": "Pets"})],
    )
    apply_bulk_edits(namespace)
    assert read_view() == [("t1", "Bulk", clock(5)), ("t2", "Early", clock(3))]


def test_rewrites_preserve_extra_columns(spark, namespace):
    namespace.append(
        "stg_transactions",
        make_df(spark, STAGING_SCHEMA, STAGED_ROWS).withColumn("own.note", lit("kept")),
    )
    populate_tables(
        namespace,
        mcc_handling=[],
        bulk_edits=[make_bulk_edit(1, {"category": "Bulk"}, {"category": "Other"})],
    )
    for job in (fold_edits, restate_pending_rows, apply_bulk_edits):
        job(namespace)
    assert values(namespace.read("stg_transactions"), "`own.note`") == ["kept", "kept"]


def test_rewrite_aborts_on_concurrent_append(namespace):
    def append_during_rewrite(df):
        populate_tables(namespace, stg_transactions=STAGED_ROWS[1:])
        return df

    populate_tables(namespace, stg_transactions=STAGED_ROWS[:1])
    with pytest.raises(ConcurrentWriteError):
        rewrite_staging(namespace, append_during_rewrite)
    assert values(read_staging(namespace), "trn_id") == ["t1", "t2"]


def test_bulk_edits_are_applied_only_once(namespace):
    edits = [
        make_bulk_edit(1, {"category": "Twice"}, {"category": "Once"}),
        make_bulk_edit(2, {"category": "Once"}, {"category": "Other"}),
        make_bulk_edit(3, {"trn_id": "x"}, {"category": "Once"}),
    ]
    populate_tables(namespace, stg_transactions=STAGED_ROWS, bulk_edits=edits)
    assert apply_bulk_edits(namespace).figures == {"edited_rows": 2}
    fold_edits(namespace)
    apply_bulk_edits(namespace)
    assert values(read_staging(namespace), "category") == ["Once", "Once"]
    assert values(namespace.read("rejected_bulk_edits"), "reason") == [
        "set_dict: bad_column"
    ]


def test_edits_do_not_advance_watermark_and_apply_to_late_arriving_rows(namespace):
    patches = [
        make_patch(1, "t2", trn_unix="999"),
        make_patch(2, "t3", category="Early"),
    ]
    populate_tables(
        namespace,
        stg_transactions=STAGED_ROWS,
        trn_patches=patches,
        mcc_en=[],
        mcc_handling=[],
    )
    apply_patches(namespace)
    fold_edits(namespace)
    assert values(namespace.read("stg_transactions"), "trn_unix") == [1, 999]
    populate_tables(namespace, raw_transactions=[make_raw_row("t3", 3)])
    stage_transactions(namespace)
    assert values(read_staging(namespace), "trn_unix", "category") == [
        (1, "Other"),
        (3, "Early"),
        (999, "Other"),
    ]


def test_missing_staging_table_returns_no_rows(spark, tmp_path):
    assert review.oldest_pending(spark, str(tmp_path)).collect() == []
    assert review.category_ranking(spark, str(tmp_path)).collect() == []
