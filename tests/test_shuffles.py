"""Test shuffles during catch-up when no input is small enough to broadcast. All data is synthetic."""

import re

from pyspark.sql.functions import col, lit, nullif

from ledgerline import runtime
from ledgerline.operators import edits, skew
from ledgerline.plans import ingest
from tests.support import (
    AS_OF,
    clock,
    populate_tables,
    get_physical_plan,
    make_raw_row,
    make_response,
    settings,
    values,
)


def test_large_edit_batch_shuffles_few_unedited_rows(spark, monkeypatch):
    shuffled_counts = []
    original_join = skew.join_salted

    def join_spy(df, *args, **kwargs):
        shuffled_counts.append(df.count())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(skew, "join_salted", join_spy)
    trn_id = nullif(col("id") % 10_000, lit(0)).cast("string").alias("trn_id")
    staged_df = spark.range(20_000).select("id", trn_id, lit("Old").alias("category"))
    edits_df = spark.range(0, 10_000, 10).select(
        col("id").alias("seq"), trn_id, lit("New").alias("category")
    )
    with settings(spark, {runtime.BROADCAST_BYTES_SETTING: 8000}):
        result_df = edits.apply_edits(
            staged_df, edits_df.withColumn("edited_at", lit(clock(0)))
        )
    expected = [
        (n, "New", n % 10_000) if n % 10 == 0 and n % 10_000 else (n, "Old", None)
        for n in range(20_000)
    ]
    assert values(result_df, "id", "category", "last_edit_seq") == expected
    assert len(shuffled_counts) == 1 and shuffled_counts[0] < 2500


def test_large_statement_batch_is_shuffled_once(namespace, as_if_large, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.extend([get_physical_plan(df)] * ("object" in df.columns))
        return runtime.materialize(df)

    monkeypatch.setattr(ingest, "materialize", materialize_spy)
    records = [
        {"id": trn_id, "time": AS_OF, "amount": n}
        for n, trn_id in enumerate(["old", "new", "new"])
    ]
    populate_tables(
        namespace,
        statement_responses=[make_response(1, records)],
        raw_transactions=[make_raw_row("old", 1)],
    )
    ingest.ingest_transactions(namespace, AS_OF)
    assert values(namespace.read("raw_transactions"), "id", "amount") == [
        ("new", 1),
        ("old", -100),
    ]
    (plan,) = plans
    assert (
        len(
            re.findall("Exchange hashpartitioning", plan.partition("partial_min_by")[0])
        )
        == 1
    )
