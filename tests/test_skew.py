"""Test that skew handling splits hot keys across partitions without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, lit, repeat, row_number, when

from ledgerline import runtime
from ledgerline.operators import bulk_edits
from ledgerline.operators.graph import connected_components
from ledgerline.operators.skew import is_broadcastable, join_lookup, join_salted
from ledgerline.operators.timeline import (
    Timeline,
    running_row_number,
    running_min,
    running_sum,
)
from ledgerline.schemas import BULK_EDITS_SCHEMA, LONG, STAGING_SCHEMA, schema
from tests.brute_force import find_connected_components
from tests.support import (
    make_bulk_edit,
    make_df,
    get_physical_plan,
    settings,
    make_staged_row,
    values,
)

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one hot key and a quarter have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, -1).when(row_id % 4 == 1, row_id % 97)
    return spark.range(NUM_ROWS).select(
        "id", key.alias("key"), when(row_id % 5 > 0, row_id % 11).alias("value")
    )


def get_max_partition_size(df):
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        return max(df.rdd.glom().map(len).collect())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = make_df(
        spark,
        schema(key=LONG, found=LONG),
        [{"key": k, "found": k} for k in (-1, -1, 5, None)],
    )
    joined_df = join_salted(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert values(joined_df) == values(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = runtime.materialize(
        spark.range(NUM_ROWS, numPartitions=32).select(lit(0).cast(LONG).alias("key"))
    )
    assert (
        get_max_partition_size(
            join_salted(duplicates_df, spark.range(9).toDF("key"), ["key"])
        )
        < NUM_ROWS / 2
    )


def test_bulk_edits_distribute_duplicate_rows_from_single_partition(spark, monkeypatch):
    original_edit_bucket = bulk_edits._edit_bucket

    def edit_bucket_with_row_limit(rows, edits):
        if rows.num_rows > 400:
            raise MemoryError(f"{rows.num_rows} rows in one bucket")
        return original_edit_bucket(rows, edits)

    monkeypatch.setattr(bulk_edits, "_edit_bucket", edit_bucket_with_row_limit)
    duplicates_df = make_df(
        spark, STAGING_SCHEMA, [make_staged_row("t1")] * 2000
    ).coalesce(1)
    edits_df = make_df(
        spark,
        BULK_EDITS_SCHEMA,
        [make_bulk_edit(1, {"category": "New"}, {"category": "Other"})],
    )
    with settings(spark, {runtime.SLICE_ROWS_SETTING: 200}):
        result_df = bulk_edits.apply_bulk_edits(
            duplicates_df, bulk_edits.validate_bulk_edits(edits_df)
        )
    assert values(result_df.groupBy("category").count()) == [("New", 2000)]


def test_dimension_is_broadcast_only_within_size_threshold(spark, skewed):
    dimension_df = spark.range(100).select(
        col("id").alias("key"), repeat(lit("x"), 1000).alias("text")
    )
    for threshold, expected in ((200_000, True), (100_000, False)):
        conf_overrides = {
            runtime.BROADCAST_BYTES_SETTING: threshold,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        with settings(spark, conf_overrides):
            assert is_broadcastable(dimension_df) == expected
            assert (
                "Broadcast"
                in get_physical_plan(join_lookup(skewed, dimension_df, ["key"]))
            ) == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_timeline_matches_native_window(skewed, as_if_large, keys):
    timeline = Timeline(skewed, keys, ["id"])
    result_df = timeline.scan(
        skewed,
        position=running_row_number(),
        total=running_sum("value"),
        least_before=running_min("value", include_own=False),
        previous=timeline.previous("value"),
    ).withColumn("previous", col("previous.value"))
    window = Window.partitionBy(*keys).orderBy("id")
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        F.sum("value").over(window),
        F.min("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lag("value").over(window),
    )
    assert values(result_df) == values(expected_df)
    assert get_max_partition_size(result_df) < NUM_ROWS / 3


def test_timeline_is_correct_with_boundaries_from_another_dataframe(
    skewed, as_if_large
):
    sparse_df = skewed.filter(col("id").isin(0, 2, 3000, 5998))
    result_df = Timeline(skewed, ["key"], ["id"]).scan(
        sparse_df, position=running_row_number()
    )
    assert values(result_df, "id", "position") == [(0, 1), (2, 2), (3000, 3), (5998, 4)]


@pytest.mark.parametrize("slice_rows", [100_000, 60])
def test_connected_components_on_chain_star_and_random_edges(spark, slice_rows):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1000, 1300)),
        (7, None),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(100)
    ]
    with settings(spark, {runtime.SLICE_ROWS_SETTING: slice_rows}):
        edges_df = make_df(
            spark, schema(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges]
        )
        components_df = (
            connected_components(edges_df)
            .groupBy("component")
            .agg(collect_list("node").alias("nodes"))
        )
    expected = find_connected_components(
        [(a, b) for a, b in edges if b not in (None, a)]
    )
    assert sorted(map(sorted, values(components_df, "nodes"))) == sorted(
        map(sorted, expected)
    )
