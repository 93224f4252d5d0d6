"""Tests for the corpus pipeline. All documents and benchmark items are synthetic."""

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ledgerline.llm import queries
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    corpus,
    make_document,
    collect_in_order,
    make_documents,
    generate_text,
    write_corpus,
)
from tests.support import collect_dicts

LETTERS = "aeinst"
# Operator output columns. Stages must pass through input columns with these names unchanged.
RESULT_COLUMNS = (
    "rejected",
    "score",
    "kept_text",
    "n_lines",
    "kept",
    "text_digest",
    "contaminated",
    "n_words",
)


def text(seed, word_count=80):
    return generate_text(seed, word_count, LETTERS)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = [
        make_document(n, f"site menu\n{text(n)}", source=f"site {n}") for n in range(30)
    ]
    rows += [
        make_document(30, generate_text(0, letters="αβγδεζ"), lang=None),
        make_document(31, None),
        make_document(32, text(32), lang=None),
    ]
    rows += [make_document(40 + n, text(40), source=f"site {n}") for n in range(12)]
    rows += [
        make_document(60, text(5)),
        make_document(61, text(6, 76)),
        make_document(62, f"{text(62)} {text(-100, 20)}"),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[{"item_id": 1, "text": text(-100, 30)}]
    )

    result_df = corpus_pipeline.run(spark, corpus_dir)
    output_by_id = {row["doc_id"]: row for row in collect_dicts(result_df)}
    assert result_df.columns == [
        *DOCUMENTS_SCHEMA.names,
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    assert sorted(output_by_id) == [*range(30), 32, 40]
    reference_tokenizer = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    for doc_id, row in output_by_id.items():
        assert row["text"] == "site menu\n" * (doc_id == 0) + text(doc_id)
        assert (row["lang"], row["n_chars"], row["token_ids"]) == (
            "en",
            len(row["text"]),
            reference_tokenizer.encode(row["text"]),
        )


def test_tokenize_flags_texts_that_round_trip(spark, tmp_path):
    # U+2581 is SentencePiece's whitespace marker, so it decodes to a space.
    docs_df = corpus(spark, make_documents([text(0), "a\u2581b", "", None])).withColumn(
        "decoded", lit("own")
    )
    actual = collect_in_order(corpus_pipeline.tokenize(spark, docs_df, str(tmp_path)))
    assert [row["round_trips"] for row in actual] == [True, False, True, True]
    assert {row["decoded"] for row in actual} == {"own"}


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, tmp_path, stage
):
    rows = (
        make_documents([text(0), *EDGE_CASE_TEXTS, text(1, 50_000)])
        + [make_document(None, text(2), None, None)] * 2
    )
    docs_df = corpus(spark, rows).withColumns(
        {name: lit(name) for name in RESULT_COLUMNS}
    )
    result_df = stage(spark, docs_df, write_corpus(tmp_path))
    assert result_df.dtypes[: len(docs_df.dtypes)] == docs_df.dtypes
    actual = collect_in_order(result_df)
    assert all(row[name] == name for row in actual for name in RESULT_COLUMNS)
    assert {text(0), text(1, 50_000), text(2)} <= {row["text"] for row in actual}
