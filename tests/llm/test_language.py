"""Tests for nearest-centroid language identification. The small corpora use synthetic languages."""

import zlib

import numpy as np
import pytest

from ledgerline.llm import queries
from ledgerline.llm.language import LanguageSettings, fit_languages, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_in_order,
    make_documents,
    generate_text,
    write_corpus,
)
from tests.support import (
    collect_dicts,
    read_exported_records,
    get_physical_plan,
    values,
)

LATIN = "abcdef"
CYRILLIC = "абвгде"
OTHER = "uvwxyz"
GREEK = "αβγδεζ"


@pytest.fixture(scope="module")
def examples(spark):
    """Build training data with a two-script language, a one-script language, and rows lacking a label or letters."""
    rows = make_documents(
        [generate_text(n, letters=(LATIN, CYRILLIC)[n % 2]) for n in range(60)],
        lang="both",
    )
    rows += make_documents(
        [generate_text(n, letters=OTHER) for n in range(30)] * 2, lang="other"
    )
    rows += make_documents(
        [generate_text(0, letters=GREEK)], lang=None
    ) + make_documents([None, "", "12"], lang="mute")
    return corpus(spark, rows)


@pytest.fixture(scope="module")
def model(examples):
    return fit_languages(examples)


def test_fits_centroids_for_each_script_of_a_language(spark, model):
    assert (
        set(model.languages) == {"both", "other"} and model.languages.count("both") > 1
    )
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)
    texts = [
        generate_text(99, letters=LATIN).upper(),
        generate_text(99, letters=CYRILLIC),
        generate_text(99, 200_000, OTHER),
    ]
    predictions = collect_in_order(
        identify_languages(corpus(spark, make_documents(texts, lang=None)), model)
    )
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        ("both", False)
    ] * 2 + [("other", False)]
    assert all(0.8 < row["score"] <= 1 for row in predictions)


def test_unknown_language_is_rejected_but_still_gets_a_prediction(spark, model):
    predictions_df = identify_languages(
        corpus(spark, make_documents([generate_text(1, letters=GREEK)])), model
    )
    [row] = collect_in_order(predictions_df)
    assert row["rejected"] and row["lang_pred"] in model.languages
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "½ Ⅷ \u0301 🙂"]
    for text, row in zip(
        texts,
        collect_in_order(
            identify_languages(corpus(spark, make_documents(texts)), model)
        ),
    ):
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in model.languages and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)


def test_model_fit_without_labels_rejects_only_texts_without_letters(spark):
    docs_df = corpus(spark, make_documents(["words", "42"], lang=None))
    predictions = collect_in_order(identify_languages(docs_df, fit_languages(docs_df)))
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]


def test_fit_is_independent_of_partitioning_and_enforces_language_limit(
    examples, model
):
    refit_model = fit_languages(examples.repartition(5))
    assert (
        np.array_equal(refit_model.centroids, model.centroids)
        and refit_model.limits == model.limits
    )
    with pytest.raises(ValueError, match="most_languages"):
        fit_languages(examples, LanguageSettings(most_languages=2))


def test_held_out_accuracy(spark, medium_export):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_exported_records(medium_export, "documents")
    }
    predictions = collect_dicts(queries.language_predictions(spark, medium_export))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.98
    )
    high_quality_ids = {
        row["doc_id"]
        for row in read_exported_records(medium_export, "labels")
        if row["quality"]
    }
    assert (
        np.mean(
            [
                row["rejected"]
                for row in predictions
                if row["doc_id"] in high_quality_ids
            ]
        )
        <= 0.005
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = make_documents([generate_text(n) for n in range(20)])
    rows = [
        row | {"lang": "secret"} if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 else row
        for row in rows
    ]
    predictions_df = queries.language_predictions(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert set(values(predictions_df, "held_out", "lang_pred")) == {
        (False, "en"),
        (True, "en"),
    }
