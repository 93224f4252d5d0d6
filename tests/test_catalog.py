"""Tests that table writes are atomic, resolve columns by name, and are idempotent per load ID."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, lit

from ledgerline import Namespace
from ledgerline.plans.maintenance import merge_loads
from ledgerline.schemas import BOOLEAN, LONG, STRING, SchemaError, schema
from ledgerline.sources import catalog
from tests.support import make_df, values

NUMBERS_SCHEMA = schema(id=LONG)


def test_append_adds_columns_and_pads_with_nulls(spark, namespace):
    namespace.append(
        "t", make_df(spark, schema(id=LONG, note=STRING), [{"id": 1, "note": "Зоря"}])
    )
    new_schema = schema(**{"promo.Tag": BOOLEAN, "ID": LONG})
    assert (
        namespace.append(
            "t", make_df(spark, new_schema, [{"promo.Tag": True, "ID": 2}])
        ).rows
        == 1
    )
    stored_df = namespace.read("t")
    assert stored_df.dtypes == [
        ("id", "bigint"),
        ("note", "string"),
        ("promo.Tag", "boolean"),
    ]
    assert values(stored_df.toDF("a", "b", "c")) == [(1, "Зоря", None), (2, None, True)]


def test_append_rejects_column_type_change(spark, namespace):
    namespace.append("t", spark.range(1))
    with pytest.raises(SchemaError, match="id is bigint"):
        namespace.append("t", make_df(spark, schema(id=STRING), [{"id": "x"}]))


def test_append_skips_duplicate_load_ids_and_empty_loads(spark, namespace):
    rows_written = [
        namespace.append("t", spark.range(2), load_id).rows
        for load_id in ("one", "it's two", "one")
    ]
    assert rows_written == [2, 2, 0]
    assert not namespace.has_load("t", namespace.append("t", spark.range(0)).id)
    assert namespace.read("t").count() == 4
    assert namespace.read_loads("t", ["it's two"], NUMBERS_SCHEMA).count() == 2


def test_failed_write_commits_no_partial_data(spark, namespace):
    failing_df = spark.range(64, numPartitions=16).filter(
        assert_true(col("id") < 63).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        namespace.append("t", failing_df)
    assert not namespace.exists("t")
    namespace.append("t", spark.range(1))
    for write in (namespace.append, namespace.replace):
        with pytest.raises(Exception, match="is not true"):
            write("t", failing_df)
    assert values(namespace.read("t"), "id") == [0]


def test_replace_can_read_target_table_and_change_schema(spark, namespace):
    namespace.replace("t", spark.range(2), properties={"ledgerline.old": 1})
    namespace.replace(
        "t",
        namespace.read("t").select(col("id").cast(STRING)),
        properties={"ledgerline.new": 2},
    )
    assert values(namespace.read("t"), "id") == ["0", "1"]
    assert namespace.properties("t") == {"ledgerline.new": "2"}


def test_failure_between_renames_preserves_old_table(spark, namespace, monkeypatch):
    namespace.replace("t", spark.range(1))
    original_rename = Namespace._rename

    def fail_before_publish(self, table, new_name):
        if new_name == "t":
            raise RuntimeError("stopped")
        original_rename(self, table, new_name)

    with monkeypatch.context() as patcher, pytest.raises(RuntimeError):
        patcher.setattr(Namespace, "_rename", fail_before_publish)
        namespace.replace("t", spark.range(5))
    assert values(namespace.read("t"), "id") == [0]
    namespace.append("t", spark.range(7, 8))
    assert values(spark.table(f"{namespace.name}.t"), "id") == [0, 7]


def test_replace_partitions_preserves_other_partitions(spark, namespace):
    table_schema = schema(n=LONG, month=STRING)
    for batch in (
        [(1, "2024-01"), (2, "2024-02")],
        [(3, "2024-02"), (4, "2024-03")],
        [],
    ):
        batch_df = make_df(
            spark, table_schema, [dict(zip(table_schema.names, row)) for row in batch]
        )
        namespace.replace_partitions("t", batch_df, "month")
    assert values(namespace.read("t"), "n") == [1, 3, 4]


def test_missing_table_reads_as_empty_and_schema_mismatch_raises(spark, namespace):
    assert (
        Namespace(spark, "nowhere").read_or_empty("t", NUMBERS_SCHEMA).collect() == []
    )
    namespace.append("t", spark.range(1))
    with pytest.raises(SchemaError, match="id is bigint, not string; time is missing"):
        namespace.read("t", schema(id=STRING, time=LONG))


def test_externally_written_files_are_never_modified(spark, namespace, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    original_paths = sorted(tmp_path.rglob("*"))
    namespace.attach("t", str(tmp_path / "given"))
    with pytest.raises(SchemaError):
        namespace.append("t", spark.range(1))
    for _ in range(12):
        namespace.replace("t", spark.range(1, numPartitions=1))
    assert sorted(tmp_path.rglob("*")) == original_paths
    assert (
        len(list(Path(namespace.location.removeprefix("file:"), "t").iterdir())) == 10
    )

    spark.range(3).write.saveAsTable(f"{namespace.name}.managed")
    with pytest.raises(SchemaError, match="would delete data"):
        namespace.replace("managed", spark.range(1))


def test_clone_accepts_writes_without_modifying_source(spark, namespace, tmp_path):
    spark.range(3, numPartitions=1).write.parquet(str(tmp_path / "given"))
    original_paths = sorted(tmp_path.rglob("*"))
    namespace.clone("folder", str(tmp_path / "given"))
    namespace.clone("file", str(next(tmp_path.glob("given/part-*"))))
    assert str(tmp_path) in namespace.read("folder").inputFiles()[0]
    for table in ("folder", "file"):
        namespace.append(table, spark.range(7, 8).withColumn("note", lit("new")))
        assert values(namespace.read(table)) == [
            (0, None),
            (1, None),
            (2, None),
            (7, "new"),
        ]
        namespace.replace(table, spark.range(1))
    assert sorted(tmp_path.rglob("*")) == original_paths


def test_attach_and_clone_preserve_partitioned_data(spark, namespace, tmp_path):
    spark.range(3).withColumn("month", lit("2024-01")).write.parquet(
        str(tmp_path / "given"), partitionBy="month"
    )
    for register_table in (namespace.attach, namespace.clone):
        register_table(register_table.__name__, str(tmp_path / "given"))
        assert values(namespace.read(register_table.__name__)) == [
            (n, "2024-01") for n in range(3)
        ]


def test_read_since_is_incremental_until_table_is_replaced(spark, namespace):
    def read_since(bookmark):
        increment = namespace.read_since("t", bookmark)
        return values(increment.rows, "id"), increment.is_whole

    namespace.append("t", spark.range(1), "it's/first")
    bookmark = namespace.read_since("t", None).bookmark
    assert (read_since(None), read_since(bookmark)) == (([0], True), ([], False))
    for row_id in range(1, 12):
        namespace.append("t", spark.range(row_id, row_id + 1, numPartitions=1))
    assert read_since(bookmark) == (list(range(1, 12)), False)
    assert read_since(namespace.read_since("t", bookmark).bookmark) == ([], False)

    namespace.replace("t", namespace.read("t"))
    assert read_since(bookmark) == (list(range(12)), True)


def append_single_row_loads(namespace, row_ids):
    for row_id in row_ids:
        namespace.append(
            "t",
            namespace.spark.range(row_id, row_id + 1, numPartitions=1),
            f"it's/load {row_id}",
        )


def test_merge_loads_preserves_bookmarks_large_loads_and_latest_load(spark, namespace):
    namespace.append("t", spark.range(-9000, 0, numPartitions=1))
    (large_file,) = namespace.read("t").inputFiles()
    append_single_row_loads(namespace, range(3))
    bookmark = namespace.read_since("t", None).bookmark
    namespace.replace(
        "reader", spark.range(1), properties={"ledgerline.through": bookmark}
    )
    append_single_row_loads(namespace, range(3, 7))
    namespace.set_properties("t", {"ledgerline.kept": 1})

    assert merge_loads(namespace, "t", small_bytes=10_000, keep_newest=1).figures == {
        "merged_loads": 6
    }
    assert [load.number for load in namespace.load_sizes("t")] == [1, 4, 7, 8]
    assert large_file in namespace.read("t").inputFiles() and namespace.has_load(
        "t", "it's/load 6"
    )
    append_single_row_loads(namespace, [7])
    assert values(namespace.read_since("t", bookmark).rows, "id") == [3, 4, 5, 6, 7]
    assert values(namespace.read("t"), "id") == list(range(-9000, 8))
    assert namespace.properties("t") == {"ledgerline.kept": "1"}


@pytest.mark.parametrize(
    ("owner", "step"), [(catalog, "_write"), (Namespace, "_set_aside")]
)
def test_merge_loads_preserves_concurrent_append(
    spark, namespace, monkeypatch, owner, step
):
    append_single_row_loads(namespace, range(3))
    original_step = getattr(owner, step)

    def append_before_step(*args):
        monkeypatch.undo()
        Namespace(spark, namespace.name).append(
            "t", spark.range(3, 4).withColumn("note", lit("new"))
        )
        return original_step(*args)

    monkeypatch.setattr(owner, step, append_before_step)
    merge_loads(namespace, "t", keep_newest=0)
    assert values(namespace.read("t")) == [(0, None), (1, None), (2, None), (3, "new")]
    assert len(namespace.load_sizes("t")) == 2


def test_append_and_read_since_avoid_full_partition_listing(namespace, monkeypatch):
    append_single_row_loads(namespace, range(3))
    bookmark = namespace.read_since("t", None).bookmark
    listings = []
    list_partitions = Namespace._partitions
    monkeypatch.setattr(
        Namespace,
        "_partitions",
        lambda *args: listings.append(list_partitions(*args)) or listings[-1],
    )
    append_single_row_loads(namespace, [3])
    assert values(namespace.read_since("t", bookmark).rows, "id") == [3]
    assert max(map(len, listings)) == 1


def test_repeated_partition_overwrites_clean_up_old_versions(spark, namespace):
    def overwrite_months(version, *months):
        rows = [{"n": version, "month": month} for month in months]
        namespace.replace_partitions(
            "t", make_df(spark, schema(n=LONG, month=STRING), rows), "month"
        )

    overwrite_months(0, "2024-01")
    overwrite_months(1, "2024-02", "2024-03")
    for version in range(2, 14):
        overwrite_months(version, "2024-03")
    assert values(namespace.read("t"), "n") == [0, 1, 13]
    # Three directories hold active partitions; the last nine superseded ones are retained for readers.
    assert (
        len(list(Path(namespace.folder_of("t").removeprefix("file:")).iterdir()))
        == 3 + 9
    )
    for month in ("../2024-01", None):
        with pytest.raises(SchemaError, match="calendar periods"):
            overwrite_months(99, month)
    with pytest.raises(SchemaError, match="not split into loads"):
        merge_loads(namespace, "t")


def test_catalog_and_reader_resolve_relative_paths_consistently(spark, tmp_path):
    relative_dir = os.path.relpath(tmp_path / "with space")
    spark.range(2).write.parquet(f"{relative_dir}/given")
    namespace = Namespace(spark, "relative", f"{relative_dir}/tables")
    namespace.attach("attached", f"{relative_dir}/given")
    namespace.clone("cloned", f"{relative_dir}/given")
    namespace.append("cloned", namespace.read("attached"))
    assert values(namespace.read("cloned"), "id") == [0, 0, 1, 1]
    namespace.append("cloned", spark.range(2, 3))
    namespace.publish_view("seen", f"SELECT id FROM {namespace.identifier('cloned')}")
    assert merge_loads(namespace, "cloned", keep_newest=1).figures == {
        "merged_loads": 2
    }
    assert values(namespace.read("seen"), "id") == [0, 0, 1, 1, 2]
