"""Tests for importing legacy single-account databases."""

import pytest
from pyspark.sql.functions import lit

from ledgerline.plans.imports import import_databases
from ledgerline.schemas import SchemaError
from tests.support import (
    AS_OF,
    clock,
    populate_tables,
    make_raw_row,
    make_staged_row,
    stopped_after_writing,
    values,
)


@pytest.fixture
def handed_over(namespace):
    databases = [(1, "a", 7, 900), (2, "a", 8, 50), (3, "b", 9, None)]
    raw_rows = [
        (1, "superseded", 1, 0),
        (2, "stored", 1, 0),
        (2, "twice", 2, -1),
        (2, "twice", 2, -2),
    ]
    raw_rows += [(2, "twice", None, -3), (4, "unlisted", 1, 0)]
    staged_rows = [
        make_staged_row("stored", category="Theirs", database_id=2),
        make_staged_row("no clock", database_id=3, ts=None),
    ]
    populate_tables(
        namespace,
        legacy_databases=[
            dict(zip(("database_id", "account_id", "owner_id", "last_trn_unix"), d))
            for d in databases
        ],
        legacy_raw=[
            dict(zip(("database_id", "id", "time", "amount"), row), row_id=n)
            for n, row in enumerate(raw_rows)
        ],
        legacy_staging=[*staged_rows, *[make_staged_row("stored", database_id=3)] * 2],
        raw_transactions=[make_raw_row("stored", 1)],
        stg_transactions=[make_staged_row("stored", category="Ours")],
        account_cursors=[{"account_id": "a", "owner_id": 1, "last_trn_unix": 60}],
    )
    return namespace


@pytest.mark.parametrize("table", ["raw_transactions", "account_cursors"])
def test_interrupted_import_resumes_without_data_loss_or_duplicates(handed_over, table):
    with stopped_after_writing(table):
        import_databases(handed_over, AS_OF)
    assert import_databases(handed_over, AS_OF).figures == {"superseded_databases": 1}

    raw_df = handed_over.read("raw_transactions")
    staged_df = handed_over.read("stg_transactions")
    assert values(raw_df, "id", "amount", "loaded_at") == [
        ("stored", -100, clock(61)),
        ("twice", -2, clock(AS_OF)),
    ]
    assert values(staged_df, "account_id", "category") == [
        ("a", "Ours"),
        ("b", "Other"),
        ("b", "Other"),
    ]
    assert values(handed_over.read("account_cursors")) == [("a", 1, 60), ("b", 9, 0)]
    assert values(handed_over.read("rejected_imports"), "reason") == [
        "no_time",
        "no_ts",
        "unlisted_database",
    ]


def test_validates_source_schemas_before_writing(handed_over):
    handed_over.replace(
        "legacy_staging",
        handed_over.read("legacy_staging").withColumn("mcc", lit("5411")),
    )
    with pytest.raises(SchemaError, match="mcc is string"):
        import_databases(handed_over, AS_OF)
    assert handed_over.read("raw_transactions").count() == 1
