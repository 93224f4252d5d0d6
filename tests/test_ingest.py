"""Tests for ingestion and scheduled runs, including recovery and idempotency. The malformed bodies are synthetic."""

import re

import pytest

from ledgerline import Namespace
from ledgerline.plans import ledger
from ledgerline.plans.ingest import append_all_objects, ingest_transactions
from ledgerline.plans.raw_index import anti_join_raw, rebuild_raw_index
from ledgerline.plans.staging_table import read_staging
from ledgerline.queries.ingest import evolve_schema
from ledgerline.schemas import RAW_CORE_SCHEMA
from tests.support import (
    AS_OF,
    WIDE_RECORD_FIELDS,
    MONTH_START,
    corrupt_table_files,
    collect_dicts,
    populate_tables,
    make_df,
    get_physical_plan,
    make_raw_row,
    make_response,
    stopped_after_writing,
    values,
    write_export,
)

T = MONTH_START + 100
CURSOR_ROWS = [{"account_id": "a", "owner_id": 1, "last_trn_unix": T}]
RESPONSE_ROWS = [
    make_response(
        1,
        [
            {"id": "new", "time": T + 5, "amount": 1},
            {"id": "early", "time": T - 1},
            {"id": "timeless"},
        ],
    ),
    make_response(2, [{"id": "new", "time": T + 9, "amount": 2}]),
    make_response(3, '[{"id": "cut'),
    make_response(4, [{"id": "refused", "time": T}], status=429),
]


@pytest.mark.parametrize(
    "table", ["rejected_responses", "raw_transactions", "account_cursors"]
)
def test_interrupted_ingest_resumes_without_data_loss_or_duplicates(namespace, table):
    populate_tables(
        namespace,
        account_cursors=CURSOR_ROWS,
        statement_responses=RESPONSE_ROWS,
        raw_transactions=[],
    )
    with stopped_after_writing(table):
        ingest_transactions(namespace, AS_OF)
    ingest_transactions(namespace, AS_OF)

    assert values(namespace.read("raw_transactions"), "id", "amount") == [("new", 1)]
    assert values(namespace.read("account_cursors")) == [("a", 1, T + 10)]
    assert values(namespace.read("rejected_responses"), "reason", "content") == [
        ("no_id_or_time", '{"id":"timeless"}'),
        ("unusable_body", '[{"id": "cut'),
    ]
    assert ingest_transactions(namespace, AS_OF).rows_written == {}


def test_schema_evolution_adds_columns_and_preserves_type_mismatches(namespace):
    populate_tables(
        namespace,
        statement_responses=[make_response(1, [{"id": "t1", "time": T, "fxRate": 1}])],
    )
    assert ingest_transactions(namespace, AS_OF).rows_written["raw_transactions"] == 1
    next_batch = [
        {"id": "t2", "time": T + 1, "FXRATE": 41.5, "tap": True},
        {"id": "t3", "time": T + 1, "fxRate": 2},
    ]
    populate_tables(namespace, statement_responses=[make_response(2, next_batch)])
    ingest_transactions(namespace, AS_OF)
    assert values(
        namespace.read("raw_transactions"), "id", "fxRate", "fxRate_as_text", "tap"
    ) == [
        ("t1", 1, None, None),
        ("t2", None, "41.5", True),
        ("t3", 2, None, None),
    ]


def test_ingests_wide_records_and_unusual_field_names(namespace):
    wide_batch = [
        {"id": "wide", "time": T} | WIDE_RECORD_FIELDS,
        {"id": "early", "time": 5, "never_stored": 1},
    ]
    narrow_batch = [
        {"id": "plain", "time": T},
        {"id": "far", "time": 2**63 - 1, "": 1, "a,b;c": 2},
    ]
    populate_tables(
        namespace,
        statement_responses=[
            make_response(1, wide_batch),
            make_response(2, narrow_batch, account_id="b"),
        ],
    )
    assert ingest_transactions(namespace, AS_OF).rows_written["raw_transactions"] == 3
    rows_by_id = {
        row["id"]: row for row in collect_dicts(namespace.read("raw_transactions"))
    }
    assert (
        rows_by_id["wide"].items() >= WIDE_RECORD_FIELDS.items()
        and "never_stored" not in rows_by_id["wide"]
    )
    assert (rows_by_id["far"][""], rows_by_id["far"]["a,b;c"]) == (1, 2)
    populate_tables(namespace, statement_responses=[make_response(3, wide_batch)])
    assert ingest_transactions(namespace, AS_OF).rows_written["raw_transactions"] == 0


def test_evolve_schema_reports_every_new_field_by_name(spark, tmp_path):
    folder = write_export(
        tmp_path, statement_responses=[make_response(1, [WIDE_RECORD_FIELDS, {}])]
    )
    new_columns_df = evolve_schema(spark, folder).filter("is_new")
    assert values(new_columns_df, "column_name", "filled_rows", "null_rows") == [
        (key, 1, 1) for key in sorted(WIDE_RECORD_FIELDS)
    ]


def test_text_fallback_column_avoids_name_collision(namespace):
    for i, fields in enumerate(({"fee": 1, "fee_as_text": 2}, {"fee": "none"})):
        populate_tables(
            namespace,
            statement_responses=[
                make_response(i, [{"id": f"t{i}", "time": T + i} | fields])
            ],
        )
        ingest_transactions(namespace, AS_OF)
    actual = values(
        namespace.read("raw_transactions"), "id", "fee", "fee_as_text", "fee_as_text_"
    )
    assert actual == [("t0", 1, 2, None), ("t1", None, None, "none")]


def find_new_keys(namespace, *keys):
    batch_df = make_df(
        namespace.spark,
        RAW_CORE_SCHEMA,
        [{"account_id": account, "id": trn_id} for account, trn_id in keys],
    )
    return anti_join_raw(namespace, batch_df)


def test_small_batch_lookup_skips_indexed_loads_and_prunes_buckets(namespace):
    populate_tables(
        namespace, raw_transactions=[make_raw_row("b:c", 1), make_raw_row("t1", 1)]
    )
    rebuild_raw_index(namespace)
    corrupt_table_files(namespace, "raw_transactions")
    populate_tables(namespace, raw_transactions=[make_raw_row("t2", 2)])
    new_keys_df = find_new_keys(namespace, ("a", "t1"), ("a", "t2"), ("a:b", "c"))
    assert values(new_keys_df, "account_id", "id") == [("a:b", "c")]
    assert re.search(
        "SelectedBucketsCount: [123] out of 8", get_physical_plan(new_keys_df)
    )


def test_stored_ids_are_not_shuffled_for_large_batch(namespace, as_if_large):
    for trn_id in ("t1", "t2"):
        populate_tables(namespace, raw_transactions=[make_raw_row(trn_id, 1)])
        new_keys_df = find_new_keys(namespace, ("a", "t1"), ("a", "t2"), ("b", "t1"))
        corrupt_table_files(namespace, "raw_transactions")
    assert re.search(
        r"ShuffledHashJoin .*LeftSemi.*\n(.*Filter.*\n)?.*FileScan.*Bucketed: true",
        get_physical_plan(new_keys_df),
    )
    assert values(new_keys_df, "account_id", "id") == [("b", "t1")]
    namespace.replace("raw_transactions", make_df(namespace.spark, RAW_CORE_SCHEMA, []))
    assert find_new_keys(namespace, ("a", "t1")).count() == 1


def test_detects_duplicates_within_max_time_drift(namespace):
    populate_tables(
        namespace,
        statement_responses=RESPONSE_ROWS[1:2],
        raw_transactions=[make_raw_row("new", T)],
    )
    assert (
        ingest_transactions(namespace, AS_OF, most_time_drift=9).rows_written[
            "raw_transactions"
        ]
        == 0
    )


def test_append_all_objects_is_idempotent(namespace):
    populate_tables(namespace, statement_responses=RESPONSE_ROWS)
    assert [
        append_all_objects(namespace).rows_written["raw_transactions"] for _ in range(2)
    ] == [4, 0]
    populate_tables(
        namespace, statement_responses=[make_response(5, [{"id": "later"}])]
    )
    assert append_all_objects(namespace).rows_written["raw_transactions"] == 1


def test_payload_fields_do_not_overwrite_response_columns(namespace):
    record = {"id": "t1", "time": T, "response_id": "theirs", "Account_Id": "theirs"}
    populate_tables(namespace, statement_responses=[make_response(7, [record])])
    ingest_transactions(namespace, AS_OF)
    assert values(namespace.read("raw_transactions"), "account_id", "response_id") == [
        ("a", 7)
    ]


@pytest.mark.parametrize("table", ["raw_transactions", "stg_transactions"])
def test_resumed_run_stages_only_accounts_whose_cursor_advanced(namespace, table):
    unstaged_rows = [make_raw_row("old", 5), make_raw_row("idle", 5, account_id="b")]
    populate_tables(
        namespace,
        account_cursors=CURSOR_ROWS,
        statement_responses=RESPONSE_ROWS,
        raw_transactions=unstaged_rows,
    )
    populate_tables(namespace, mcc_en=[], mcc_handling=[])
    with stopped_after_writing(table):
        ledger.ingest_and_stage(namespace, AS_OF)
    ledger.ingest_and_stage(namespace, AS_OF)
    assert values(read_staging(namespace), "trn_id") == ["new", "old"]


def test_skips_staging_when_no_cursor_advances(namespace):
    populate_tables(
        namespace,
        statement_responses=RESPONSE_ROWS[2:],
        raw_transactions=[make_raw_row("old", 5)],
    )
    assert (
        "stg_transactions" not in ledger.ingest_and_stage(namespace, AS_OF).rows_written
    )
