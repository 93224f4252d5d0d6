"""Tests for streaming Viterbi tokenization, using the sentencepiece package as the reference."""

import random
import struct
from itertools import cycle, islice
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ledgerline.llm import queries
from ledgerline.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces
from ledgerline.llm.viterbi import Lattice
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_in_order,
    generate_words,
    make_documents,
    generate_text,
)
from tests.support import (
    collect_dicts,
    read_exported_records,
    get_physical_plan,
    values,
)


@pytest.fixture(scope="module")
def model_file():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def package(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def encoder(model_file):
    return PieceEncoder(Path(model_file).read_bytes())


def build_unigram_model(scores):
    """Serialize a unigram model with synthetic pieces in the protobuf wire format."""

    def serialize_piece(piece, score, piece_type):
        body = (
            bytes([10, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        return bytes([10, len(body)]) + body

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(piece, score, 1) for piece, score in scores.items()
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(text=st.text() | st.text("aeinrst .,\n-=é", max_size=120))
def test_bpe_ids_match_sentencepiece(encoder, package, text):
    assert encoder.encode(text.encode()).tolist() == package.encode(text)


def test_unigram_ids_match_sentencepiece():
    rng = random.Random(0)
    pieces = [
        *"abc▁",
        *(word[: rng.randint(2, 5)] for word in generate_words(0, 80, "abc▁")),
    ]
    model = build_unigram_model(
        {piece: -rng.randint(64, 1024) / 64 for piece in pieces}
    )
    encoder = PieceEncoder(model)
    reference = SentencePieceProcessor(model_proto=model)
    for text in (
        "".join(rng.choices("aaabbcc ?é", k=rng.randint(0, 80))) for _ in range(300)
    ):
        assert encoder.encode(text.encode()).tolist() == reference.encode(text)


def test_emits_pieces_incrementally_from_unbounded_input():
    lattice = Lattice(
        {"a": -3, "b": -3, "c": -3, "ab": -4, "bc": -2, "abc": -9}, merges=False
    )
    consumed = []
    stream = (consumed.append(character) or character for character in cycle("abc"))
    assert list(islice(lattice.best_path(stream), 200)) == ["a", "bc"] * 100
    assert len(consumed) <= 303


def test_edge_case_texts_round_trip(spark, model_file, package):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        (generate_text(0, 500) + "\n") * 300,
        "ab" * 20_000,
    ]
    decoded_df = decode_pieces(
        encode_pieces(corpus(spark, make_documents(texts)), model_file), model_file
    )
    rows = collect_in_order(decoded_df)
    assert [row["token_ids"] for row in rows] == [
        None if text is None else package.encode(text) for text in texts
    ]
    assert [row["decoded"] for row in rows] == texts
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_decodes_special_and_invalid_ids(spark, model_file, package):
    id_lists = [
        [1, *package.encode("a b"), 2],
        [0],
        [35, 35],
        [258],
        [],
        [-1, 10**6, None],
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(enumerate(id_lists), "n int, token_ids array<int>"),
        model_file,
    )
    expected = [*map(package.decode, id_lists[:-1]), package.decode([0, 0, 0])]
    assert values(decoded_df, "n", "decoded") == list(enumerate(expected))


def test_query_matches_sentencepiece(spark, small_export, package):
    rows_by_doc_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.piece_round_trip(spark, small_export))
    }
    for row in read_exported_records(small_export, "documents"):
        ids = package.encode(row["text"])
        assert list(rows_by_doc_id[row["doc_id"]].values()) == [
            row["doc_id"],
            len(ids),
            ids,
            True,
        ]
