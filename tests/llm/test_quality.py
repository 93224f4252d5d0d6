"""Tests for text statistics and robust outlier detection. The low-quality texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import queries
from ledgerline.llm.quality import score_quality, add_text_statistics
from ledgerline.llm.robust_covariance import chi_squared_quantile, fit_robust_covariance
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_in_order,
    generate_words,
    make_documents,
    generate_text,
    extract_words,
)
from tests.support import collect_dicts, read_exported_records, get_physical_plan

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def brute_force(text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e y A b c d e",
        "one\n\none\n \n \none \none\r\n#*$%&|<> ^",
        " ".join(word[0] for word in generate_words(0, 400, "abc")),
        generate_text(1, 100_000) + " " + generate_text(1, 30),
    ]
    stats_df = add_text_statistics(corpus(spark, make_documents(texts)))
    assert [
        tuple(row[name] for name in COUNT_COLUMNS) for row in collect_in_order(stats_df)
    ] == list(map(brute_force, texts))
    assert not re.search("Python|Exchange", get_physical_plan(stats_df))


def test_chi_squared_quantiles():
    assert chi_squared_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_squared_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_robust_covariance_ignores_outlier_cluster_and_matches_random_restarts(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([10, -20], [[100, 60], [60, 100]], 800)
    points = np.vstack([inliers, rng.normal([80, -90], 3, (200, 2))])
    rows = [("a", point) for point in points.tolist()] + [("constant", [1.0, 2.0])] * 5
    points_df = spark.createDataFrame(rows, "group string, point array<double>")
    estimates = {
        row["group"]: row for row in collect_dicts(fit_robust_covariance(points_df, 2))
    }

    def run_concentration_steps(subset):
        for _ in range(30):
            offsets = points - subset.mean(axis=0)
            distances = (offsets @ np.linalg.inv(np.cov(subset.T)) * offsets).sum(
                axis=1
            )
            subset = points[distances.argsort()[:750]]
        return subset

    best_subset = min(
        (run_concentration_steps(rng.choice(points, 4)) for _ in range(20)),
        key=lambda s: np.linalg.det(np.cov(s.T)),
    )
    expected_cov = np.cov(best_subset.T) * 1.859 + np.eye(2)
    assert estimates["a"]["centre"] == pytest.approx(best_subset.mean(axis=0), abs=0.3)
    assert np.linalg.inv(
        np.reshape(estimates["a"]["precision"], (2, 2))
    ) == pytest.approx(expected_cov, rel=0.05)
    assert (estimates["constant"]["centre"], estimates["constant"]["precision"]) == (
        [1, 2],
        [1, 0, 0, 1],
    )


def test_uses_per_group_baselines_with_fallback_for_small_groups(spark):
    rows = make_documents(
        [generate_text(n) for n in range(300)]
        + [generate_text(0).upper(), generate_text(0).replace(" ", "### ")]
    )
    rows += make_documents(
        [generate_text(n).upper() for n in range(60)] + [generate_text(0)],
        lang=None,
        source=None,
    )
    rows += make_documents(
        [
            generate_text(0),
            generate_text(0),
            generate_text(0).upper(),
            None,
            "",
            "a b c d e " * 9,
        ],
        source="rare",
    )
    scored_rows = collect_in_order(
        score_quality(add_text_statistics(corpus(spark, rows)))
    )
    assert [row["serial"] for row in scored_rows if not row["kept"]] == [
        300,
        301,
        362,
        365,
        366,
        367,
        368,
    ]
    assert [row["serial"] for row in scored_rows if row["base_failed"]] == [
        366,
        367,
        368,
    ]


def test_applies_only_base_rules_when_corpus_is_too_small(spark):
    at_threshold, above_threshold = (
        f"{generate_text(0, 5)} {generate_text(1, count)} {generate_text(0, 5)}"
        for count in (40, 39)
    )
    texts = [
        generate_text(0, 10).upper(),
        generate_text(0, 9),
        at_threshold,
        above_threshold,
    ]
    scored_rows = collect_in_order(
        score_quality(add_text_statistics(corpus(spark, make_documents(texts))))
    )
    assert [(row["kept"], row["distance"]) for row in scored_rows] == [
        (True, None),
        (False, None),
    ] * 2


def test_query_agrees_with_quality_labels(spark, medium_export):
    scored_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_verdicts(spark, medium_export))
    }
    for row in read_exported_records(medium_export, "documents"):
        assert tuple(
            scored_by_id[row["doc_id"]][name] for name in COUNT_COLUMNS
        ) == brute_force(row["text"])
    base_passed_labels = (
        row
        for row in read_exported_records(medium_export, "labels")
        if not scored_by_id[row["doc_id"]]["base_failed"]
    )
    confusion_matrix = Counter(
        (row["quality"], scored_by_id[row["doc_id"]]["kept"])
        for row in base_passed_labels
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
