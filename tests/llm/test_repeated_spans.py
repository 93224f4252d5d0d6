"""Tests for the suffix array and for repeated span removal against a brute-force window count."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm import queries, repeated_spans
from ledgerline.llm.repeated_spans import remove_repeated_spans
from ledgerline.llm.suffix_array import find_repeated_windows, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_document,
    collect_in_order,
    make_documents,
    generate_text,
)
from tests.support import read_exported_records, values


def brute_force_span_removal(texts, length):
    """Yield the removed byte ranges and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        )
        yield [(run[0], run[-1] + 1) for run in runs], bytes(
            b for b, is_removed in zip(data, removed_mask) if not is_removed
        )


def run_span_removal(spark, rows, **options):
    result_rows = collect_in_order(
        remove_repeated_spans(corpus(spark, rows), **options)
    )
    return [
        (
            [(span["start"], span["end"]) for span in row["removed_spans"]],
            row["kept_bytes"],
        )
        for row in result_rows
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(symbols=st.lists(st.integers(1, 3), max_size=40), times=st.integers(1, 6))
def test_suffixes_are_sorted(symbols, times):
    symbols = symbols * times
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_matches_do_not_cross_document_boundaries():
    masks = find_repeated_windows([b"xab", b"cdx", b"ab\0cd", b"aaaa"], 3)
    assert [mask.tolist() for mask in masks] == [
        [False],
        [False],
        [False] * 3,
        [True, True],
    ]


def test_edge_cases_and_length_threshold_match_brute_force(spark):
    passage = generate_text(0, 100)
    accents = "é" * 99 + generate_text(5)[:1]
    texts = [
        *EDGE_CASE_TEXTS,
        "b" * 200,
        "c" * 201,
        f"1{passage[:199]}1",
        f"2{passage[:199]}2",
    ]
    texts += [
        f"3{passage[300:500]}3",
        f"4{passage[300:500]}4",
        f"{generate_text(1)}5{generate_text(1)}",
        f"{accents}é",
        f"{accents}è",
    ]
    rows = (
        make_documents(texts)
        + [make_document(None, generate_text(2)), make_document(None, generate_text(3))]
        + [make_document(1, generate_text(4))] * 2
    )
    rows += [make_document(2, "short copy")] * 2
    assert run_span_removal(spark, rows) == list(
        brute_force_span_removal([row["text"] for row in rows], 200)
    )


def test_removes_spans_across_chunk_boundaries(spark):
    text = generate_text(0, 400_000)
    start = repeated_spans._CHUNK_BYTES - 100
    rows = make_documents([text, f"<{text[start : start + 300]}>", "ab" * 300_000])
    spans = [spans for spans, _ in run_span_removal(spark, rows)]
    assert spans == [[(start, start + 300)], [(1, 301)], [(0, 600_000)]]


def test_random_texts_in_small_shards_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(150)]
    assert run_span_removal(
        spark, make_documents(texts), length=12, shard_bytes=100
    ) == list(brute_force_span_removal(texts, 12))


def test_shards_stay_within_size_limit_under_skew(spark):
    rows = [
        (
            n,
            0,
            f"{generate_text(n, 40)} {generate_text(-1, 50)} {generate_text(-n - 2, 40)}".encode(),
        )
        for n in range(100)
    ]
    passages_df = spark.createDataFrame(rows, "node long, start long, bytes binary")
    segments_df = repeated_spans._build_segments(
        passages_df, 200, 150, shard_bytes=4000
    )
    assert (
        max(
            values(
                segments_df.groupBy("anchor").agg(
                    F.sum(F.length("bytes")).alias("size")
                ),
                "size",
            )
        )
        <= 4000
    )


def test_rejects_invalid_length(spark):
    with pytest.raises(ValueError, match="length"):
        remove_repeated_spans(corpus(spark, []), length=0)


def test_query_matches_brute_force(spark, small_export):
    rows = read_exported_records(small_export, "documents")
    expected = []
    for row, (spans, kept_bytes) in zip(
        rows, brute_force_span_removal([row["text"] for row in rows], 200)
    ):
        size = len(row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert values(queries.repeated_span_removal(spark, small_export)) == sorted(
        expected
    )
