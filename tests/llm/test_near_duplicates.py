"""Test MinHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from ledgerline import runtime
from ledgerline.llm import near_duplicates, queries
from ledgerline.llm.minhash import SimilaritySettings, MinHasher
from ledgerline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    star_edges,
)
from ledgerline.operators.graph import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_document,
    collect_in_order,
    generate_words,
    make_documents,
    generate_text,
    extract_words,
)
from tests.support import read_exported_records, settings, values

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force_near_duplicates(rows, shingle_size):
    shingles = {}
    for row in rows:
        words = extract_words(row["text"], lower=True)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[row["doc_id"]] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles.items(), 2
    ):
        n_shared = len(left_shingles & right_shingles)
        if n_shared and 100 * n_shared >= 80 * (
            len(left_shingles) + len(right_shingles) - n_shared
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    )


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    hasher = MinHasher(SimilaritySettings())
    rng = np.random.default_rng(0)
    match_rates = []
    for _ in range(100):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        full_sig, subset_sig = (
            hasher.signature(np.sort(part))
            for part in (hashes, hashes[: size * 4 // 5])
        )
        assert set(full_sig) <= set(hashes)
        match_rates.append((full_sig == subset_sig).mean())
    assert (
        np.mean(match_rates) == pytest.approx(0.8, abs=0.015)
        and np.std(match_rates) < 0.04
    )


def test_bucket_produces_star_edges_instead_of_all_pairs(spark):
    members_df = spark.range(1000).select(
        col("id").alias("node"), explode(lit([1, 2])).alias("bucket")
    )
    assert values(star_edges(members_df)) == [(0, node) for node in range(1, 1000)]


def test_grouping_handles_edge_cases_transitive_matches_and_exact_threshold(spark):
    words = generate_words(0, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        "p q",
        "P\tq\n",
        "a b c d e",
        "a b c d e f",
        "g h i j",
        "g h i j k",
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        generate_text(1, 50_000),
        generate_text(1, 45_000),
        generate_text(1, 30_000),
    ]
    random.Random(0).shuffle(texts)
    rows = make_documents(texts, start=-5)
    groups_df = find_near_duplicate_groups(
        corpus(spark, rows), SimilaritySettings(shingle_words=2)
    )
    assert values(groups_df, *COLUMNS) == brute_force_near_duplicates(rows, 2)


def test_finds_all_matches_when_dissimilar_texts_share_a_bucket(spark, monkeypatch):
    def build_single_bucket_edges(members_df):
        return star_edges(members_df.withColumn("bucket", lit(0)).distinct())

    monkeypatch.setattr(near_duplicates, "star_edges", build_single_bucket_edges)
    texts = [
        f"{generate_text(0, 100)} {generate_text(n, 8 + n % 14)}" for n in range(1, 70)
    ]
    texts += [
        generate_text(seed, count) for seed in range(100, 160) for count in (30, 44, 54)
    ]
    rng = random.Random(0)
    words = generate_words(-1, 160)
    for edit_positions in (
        rng.sample(range(160), rng.randint(2, 6)) for _ in range(80)
    ):
        texts.append(
            " ".join(
                str(rng.random()) if i in edit_positions else word
                for i, word in enumerate(words)
            )
        )
    rows = make_documents(texts)
    assert values(
        find_near_duplicate_groups(corpus(spark, rows)), *COLUMNS
    ) == brute_force_near_duplicates(rows, 5)


def estimate_size_in_bytes(df):
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def test_plan_size_estimates_stay_bounded_during_edge_contraction(spark):
    with settings(spark, {runtime.SLICE_ROWS_SETTING: 20}):
        components_df = connected_components(
            spark.range(60).select("id", col("id") + 1)
        )
    assert values(components_df.groupBy("component").count(), "count") == [61]
    assert estimate_size_in_bytes(components_df) < 2**63


def test_plan_size_estimates_stay_bounded_during_regrouping(spark, monkeypatch):
    estimates = []
    original_edges_fn = near_duplicates._edges_between_components

    def record_size_estimate(entries_df, similarity_settings):
        estimates.append(estimate_size_in_bytes(entries_df))
        return original_edges_fn(entries_df, similarity_settings)

    monkeypatch.setattr(
        near_duplicates, "_edges_between_components", record_size_estimate
    )
    texts = [
        (node, text.encode())
        for node, text in enumerate(
            [generate_text(1), generate_text(0), generate_text(0, 58)]
        )
    ]
    star_edges_df = spark.createDataFrame([(0, 1), (0, 2)], "centre long, node long")
    components_df = near_duplicates._find_components(
        star_edges_df,
        spark.createDataFrame(texts, "node long, text binary"),
        SimilaritySettings(),
    )
    assert values(components_df, "node") == [1, 2]
    assert estimates and max(estimates) < 2**63


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        make_document(5, generate_text(0)),
        make_document(3, generate_text(0, 58)),
        make_document(None, generate_text(0)),
        make_document(3, generate_text(1)),
    ]
    rows += [
        make_document(None, generate_text(2), None, None),
        make_document(8, None),
        make_document(9, None),
    ]
    rows += [make_document(7, generate_text(3))] * 3
    deduplicated_rows = collect_in_order(drop_near_duplicates(corpus(spark, rows)))
    assert [row["doc_id"] for row in deduplicated_rows] == [3, 3, None, 8, 9, 7]


def test_query_matches_brute_force(spark, small_export):
    components_df = queries.near_duplicate_components(spark, small_export)
    assert values(components_df) == brute_force_near_duplicates(
        read_exported_records(small_export, "documents"), 2
    )
