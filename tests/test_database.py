"""Tests for JDBC reads and writes against an embedded database. The password is a dummy value."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from ledgerline.plans.imports import import_account
from ledgerline.plans.review import apply_patches
from ledgerline.schemas import LONG, MONEY, STAGING_SCHEMA, STRING, schema
from ledgerline.sources.database import Database, TableName
from tests.support import clock, make_df, reply, make_staged_row, values

TABLE = TableName("Bank data", "stg_rows")


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


def test_edge_case_values_round_trip(spark, database):
    descriptions = [None, "", "trailing  ", "Зоря 😀 'q' \"q\"\n", "x" * 100_000]
    rows = [
        make_staged_row(f"t{n}", n, bank_description=text)
        for n, text in enumerate(descriptions)
    ]
    boundary_values = {
        "trn_unix": 2**63 - 1,
        "amount": Decimal("-99999999999999999.99"),
    }
    rows.append(
        make_staged_row("big", ts=datetime(2024, 3, 31, 3, 30, 0, 123456))
        | boundary_values
    )
    staged_df = make_df(spark, STAGING_SCHEMA, rows)
    assert [database.replace(TABLE, staged_df) for _ in range(2)] == [6, 6]
    stored_df = database.read(TABLE, split_by="trn_unix")
    assert stored_df.dtypes == staged_df.dtypes
    assert values(stored_df) == values(staged_df)


def test_append_resolves_by_name_and_adds_columns(spark, database):
    database.replace(
        TABLE, make_df(spark, schema(id=LONG, note=STRING), [{"id": 1, "note": "old"}])
    )
    database.append(
        TABLE,
        make_df(
            spark, schema(newFee=MONEY, id=LONG), [{"id": 2, "newFee": Decimal("0.25")}]
        ),
    )
    assert values(database.read(TABLE), "id", "note", "newFee") == [
        (1, "old", None),
        (2, None, Decimal("0.25")),
    ]


def test_task_retry_does_not_duplicate_rows_in_target_table(
    spark, database, monkeypatch
):
    database.replace(TABLE, spark.range(1))
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    assert database.append(TABLE, spark.range(1, 3)) == 2
    assert values(database.read(TABLE), "id") == [0, 1, 2]


def test_repr_omits_credentials(spark):
    assert "made-up" not in repr(
        Database(spark, "jdbc:x://host?password=made-up", {"password": "made-up"})
    )
