"""Test winnowing against a brute-force search of every window. The benchmark items are synthetic."""

import random

import numpy as np
import pytest

from ledgerline.llm.decontamination import Winnowing, find_contamination
from ledgerline.llm.hashing import ngram_hashes, sliding_argmin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    corpus,
    make_document,
    collect_in_order,
    generate_words,
    make_documents,
    generate_text,
    extract_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(text, items, window_size):
    words = extract_words(text, WORD_PATTERN, lower=True)
    ngram_index = {}
    hit_positions = set()
    hit_item_ids = set()
    for item_id, item_text in items:
        item_words = extract_words(item_text, WORD_PATTERN, lower=True)
        for start in range(max(len(item_words) - window_size + 1, bool(item_words))):
            ngram_index.setdefault(
                tuple(item_words[start : start + window_size]), set()
            ).add(item_id)
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                hit_item_ids |= item_ids - {None}
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, hit_item_ids)),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def assert_matches_brute_force(spark, rows, items, winnowing=Winnowing()):
    benchmark_df = corpus(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        TABLE_SCHEMAS["benchmark"],
    )
    actual = collect_in_order(
        find_contamination(corpus(spark, rows), benchmark_df, winnowing)
    )
    assert len(actual) == len(rows)
    for row in actual:
        hit_positions = [
            position
            for span in row["hit_spans"]
            for position in range(span["start"], span["end"])
        ]
        expected = brute_force_contamination(row["text"], items, winnowing.window)
        assert (
            row["n_words"],
            hit_positions,
            row["hit_items"],
            row["contaminated"],
        ) == expected
        assert row["n_hit"] == len(hit_positions)
    return actual


@pytest.mark.parametrize("size", [1, 2, 3, 7, 8, 13, 60])
def test_ngram_hashes_and_sliding_argmin_match_brute_force(size):
    symbols = np.tile(np.random.default_rng(0).integers(0, 3, 70), 2)
    hashes = ngram_hashes(symbols, size)
    ngrams = [
        tuple(symbols[start : start + size]) for start in range(len(symbols) - size + 1)
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )
    expected = [
        start + (hashes[start : start + size] >> 32).argmin()
        for start in range(len(hashes) - size + 1)
    ]
    assert sliding_argmin(hashes, size).tolist() == expected


def test_detects_every_full_window_and_ignores_shorter_overlaps(spark):
    item_words = generate_words(0, 40)
    spans = [(start, size) for size in (12, 13) for start in range(41 - size)]
    texts = [
        f"{generate_text(1, 20)} {', '.join(item_words[start : start + size]).upper()}!"
        for start, size in spans
    ]
    texts += [
        f"{generate_text(2, count)} {generate_text(0, 13)}"
        for count in (247, 248, 100_000)
    ]
    actual = assert_matches_brute_force(
        spark, make_documents(texts), [(1, " ".join(item_words))]
    )
    assert [row["n_hit"] for row in actual[: len(spans)]] == [
        13 * (size == 13) for _, size in spans
    ]
    assert [row["contaminated"] for row in actual[len(spans) :]] == [True, False, False]


def test_handles_short_null_and_duplicate_benchmark_items(spark):
    items = [
        (10, "Hello, WÖRLD"),
        (9, "hello wörld"),
        (9, "hello wörld"),
        (2, "1984"),
        (None, "x"),
        (3, None),
    ]
    items += [(4, "?!"), (100, "it s 3 14 done"), (5, "ha " * 40), (6, "ha ha")]
    rows = (
        make_documents([*EDGE_CASE_TEXTS, "ha " * 2000])
        + [make_document(None, "1984 x")] * 2
        + [make_document(5, "other")]
    )
    assert_matches_brute_force(spark, rows, items)
    assert_matches_brute_force(spark, rows, [])


def test_random_texts_with_small_vocabulary_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randint(3, 40))) for _ in range(90)]
    assert_matches_brute_force(
        spark,
        make_documents(texts[15:]),
        list(enumerate(texts[:15])),
        Winnowing(window=6, gram=2),
    )
