"""Tests for two-tier token counting against the reference tokenizers."""

import json
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import queries
from ledgerline.llm.pretokens import BoundedCache
from ledgerline.llm.token_counts import JsonEncoder, LengthTable, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_in_order,
    make_documents,
    generate_text,
)
from tests.support import read_exported_records, get_physical_plan, values

FRAGMENTS = [
    *"aZ9é'.,!_ \n\t\r\x1c\x85\u00a0\u2003\u0301İ\u0958",
    "'s",
    "  ",
    "<|endoftext|>",
]


def make_token_counter(name):
    path = queries.resolve_tokenizer_path(name)
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoder(request):
    return JsonEncoder(Path(queries.resolve_tokenizer_path(request.param)).read_bytes())


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(text=st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_pre_tokenization_preserves_token_ids(encoder, text):
    pre_tokens = [
        pre_token for chunk in encoder.pre_tokens(text) for pre_token in chunk
    ]
    assert "".join(pre_tokens) == text
    assert [
        token_id for pre_token in pre_tokens for token_id in encoder.ids(pre_token)
    ] == encoder.ids(text)


def test_pre_tokenizes_only_for_supported_tokenizer_configs():
    config = json.loads(
        Path(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)).read_text()
    )
    assert list(JsonEncoder(json.dumps(config).encode()).pre_tokens("a b.")) == [
        ["a", " b", "."]
    ]
    config["normalizer"] = {"type": "Prepend", "prepend": "x"}
    assert list(JsonEncoder(json.dumps(config).encode()).pre_tokens("a b.")) == [
        ["a b."]
    ]


def test_length_table_returns_zero_on_lookup_miss():
    hashes = np.array([0x1234, 0x9934, 0x77, 0x78], np.uint64)
    table = LengthTable(hashes, np.array([3, 4, 255, 256]), bits=8)
    assert table.lengths(
        np.append(hashes, np.array([0, 0x1235], np.uint64))
    ).tolist() == [3, 0, 255, 0, 0, 0]


def test_cache_is_bounded():
    cache = BoundedCache(len, capacity=3)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 3 and "x" * 99 not in cache


@pytest.mark.parametrize(
    ("name", "sample_rows"),
    [
        (queries.WORD_TOKENIZER, 0),
        ("byte_bpe_50k.json", 100),
        (queries.PIECE_MODEL, 100),
    ],
)
def test_edge_case_counts_match_reference_tokenizer(spark, name, sample_rows):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, (generate_text(0, 500) + "\n") * 100]
    counts_df = count_tokens(
        corpus(spark, make_documents(texts)),
        queries.resolve_tokenizer_path(name),
        sample_rows,
        table_bits=10,
    )
    assert [row["n_tokens"] for row in collect_in_order(counts_df)] == list(
        map(make_token_counter(name), texts)
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_query_matches_reference_tokenizer(spark, small_export):
    token_counter = make_token_counter(queries.WORD_TOKENIZER)
    rows = (
        (row["doc_id"], row["text"], token_counter(row["text"]))
        for row in read_exported_records(small_export, "documents")
    )
    expected = sorted(
        (doc_id, len(text.encode()), n_tokens, n_tokens > 2048)
        for doc_id, text, n_tokens in rows
    )
    assert values(queries.document_token_counts(spark, small_export)) == expected
