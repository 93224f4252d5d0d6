"""Tests for shuffling and sharding with a Feistel permutation."""

import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, create_map, lit

from ledgerline import runtime
from ledgerline.llm import queries
from ledgerline.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_document,
    collect_in_order,
    make_documents,
    write_corpus,
)
from tests.support import collect_dicts, get_physical_plan, settings, values


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1025])
def test_permutation_is_a_bijection_with_an_inverse(spark, size):
    permutation = FeistelPermutation(size, seed=7)
    permuted_df = spark.range(size).withColumn("to", permutation.apply(col("id")))
    rows = values(permuted_df.withColumn("back", permutation.invert(col("to"))))
    assert sorted(permuted for _, permuted, _ in rows) == list(range(size))
    assert all(original == restored for original, _, restored in rows)


def test_permutation_is_uncorrelated_and_supports_sizes_beyond_32_bits(spark):
    size = 10**12 + 1
    first, second = (FeistelPermutation(size, seed).apply(col("id")) for seed in (0, 1))
    permuted_df = spark.range(size - 3000, size).select(
        "id", first.alias("a"), second.alias("b")
    )
    columns = np.array(
        values(
            permuted_df.withColumn("back", FeistelPermutation(size).invert(col("a")))
        )
    ).T
    assert (
        (columns[0] == columns[3]).all()
        and 0 <= columns[1].min()
        and columns[1].max() < size
    )
    assert np.abs(np.corrcoef(columns[:3]) - np.eye(3)).max() < 0.08


def test_assignment_is_balanced_contiguous_and_independent_of_partitioning(spark):
    rows = make_documents([*EDGE_CASE_TEXTS, "long " * 200_000]) + [
        make_document(None, f"t{n % 20}") for n in range(90)
    ]
    docs_df = corpus(spark, rows)
    assigned = collect_in_order(assign_shards(docs_df, 7))
    assert sorted(row["slot"] * 7 + row["shard"] for row in assigned) == list(
        range(len(rows))
    )
    assert [row["row_number"] for row in assigned[:14]] == list(range(90, 104))

    with_duplicates_df = docs_df.select("doc_id", "text").withColumn(
        "extra", create_map(lit(1), lit(2))
    )
    expected = values(assign_shards(with_duplicates_df, 7).drop("extra"))
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"},
    ):
        assert (
            values(assign_shards(with_duplicates_df.repartition(3), 7).drop("extra"))
            == expected
        )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_shards(
            assign_shards(spark.range(100), 3, keys=["id"]), str(tmp_path / "shards")
        )
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(34))


def test_each_write_pass_cleans_up_its_shuffle_files(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "shards"
    original_write = DataFrameWriter.parquet
    snapshots = []
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def write_and_record_state(writer, *args, **kwargs):
        existing_files = list_shuffle_files()
        original_write(writer, *args, **kwargs)
        deadline = time.monotonic() + 10
        while (
            leftover_files := list_shuffle_files() - existing_files
        ) and time.monotonic() < deadline:
            time.sleep(0.05)
        snapshots.append(
            (
                len(list(output_dir.glob("shard=*"))),
                len(leftover_files),
                (output_dir / "_SUCCESS").exists(),
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_state)
    write_shards(assign_shards(spark.range(100), 8, keys=["id"]), str(output_dir))
    assert snapshots == [(2, 0, False), (4, 0, False), (6, 0, False), (8, 0, True)]
    assert sorted(pq.read_table(output_dir)["id"].to_pylist()) == list(range(100))


def test_query_assigns_balanced_shards_without_python_udfs(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 5
    result_df = queries.shuffled_shards(
        spark, write_corpus(tmp_path, documents=make_documents(texts))
    )
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (n, len(data) + 8, zlib.crc32(data), "rows", None)
        for n, data in enumerate(encoded)
    ]
    assert (
        values(result_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    counts = Counter(row["shard"] for row in collect_dicts(result_df))
    assert counts.keys() == set(range(24)) and set(counts.values()) == {2, 3}
    assert "Python" not in get_physical_plan(result_df)


def test_query_writes_documents_to_shards_and_reads_them_back(
    spark, tmp_path, monkeypatch
):
    rows = make_documents(EDGE_CASE_TEXTS * 5)
    shards_dir = tmp_path / "shards"
    monkeypatch.setattr(runtime, "scratch_folder", lambda *_: str(shards_dir))
    result_df = queries.shuffled_shards(spark, write_corpus(tmp_path, documents=rows))
    assert result_df.inputFiles() and all(
        f"{shards_dir}/shard=" in file for file in result_df.inputFiles()
    )
    written_rows = pq.read_table(shards_dir).sort_by("doc_id").to_pylist()
    assert [{name: row[name] for name in rows[0]} for row in written_rows] == rows
    expected = [
        (
            row["doc_id"],
            row["shard"],
            row["slot"],
            zlib.crc32((row["text"] or "").encode()),
        )
        for row in written_rows
    ]
    assert values(result_df, "doc_id", "shard", "slot", "text_crc32") == expected
