"""Tests for removing boilerplate lines shared by many sites."""

from pyspark.sql.functions import explode, lit, sequence, xxhash64

from ledgerline.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.llm.support import corpus, make_document, collect_in_order
from tests.support import collect_dicts


def test_threshold_counts_distinct_sites_not_occurrences(spark, as_if_large):
    cases = [
        (
            make_document(1, "menu\nfirst\n\nhouse style\nmenu", source="a"),
            "first\n\nhouse style",
            5,
            2,
        ),
        (
            make_document(2, " menu\t\r\n\nhouse style\ntwo sites", source="b"),
            "\nhouse style\ntwo sites",
            4,
            1,
        ),
        (make_document(3, "menu", source="c"), "", 1, 1),
        (make_document(3, "Menu\n", source="c"), "Menu\n", 2, 0),
        (make_document(None, "two sites\nmenu", source=None), "two sites", 2, 1),
        (make_document(5, None), None, 0, 0),
        (make_document(6, ""), "", 1, 0),
        (make_document(7, "own\nmenu\n" * 50_000), "own\n" * 50_000, 100_001, 50_000),
        *[
            (
                make_document(4, "two sites\nhouse style\nmenu", source="a"),
                "two sites\nhouse style",
                3,
                1,
            )
        ]
        * 20,
    ]
    cleaned_rows = collect_in_order(
        remove_boilerplate(corpus(spark, [case[0] for case in cases]), least_sites=3)
    )
    actual = [
        (row["kept_text"], row["n_lines"], row["n_removed_lines"])
        for row in cleaned_rows
    ]
    assert actual == [case[1:] for case in cases]


def test_keep_first_preserves_line_in_lowest_id_document(spark):
    rows = [
        make_document(doc_id, f"story\nown {doc_id}", source=f"site {doc_id}")
        for doc_id in (9, 2, None)
    ]
    cleaned_rows = collect_in_order(
        remove_boilerplate(corpus(spark, rows), least_sites=3, keep_first=True)
    )
    assert [row["kept_text"] for row in cleaned_rows] == [
        "own 9",
        "story\nown 2",
        "own None",
    ]


def test_low_precision_sketch_falls_back_to_exact_counts_near_threshold(spark):
    site_counts_df = spark.createDataFrame(
        [(n_sites,) for n_sites in (3, *range(480, 520), 5000)], "line long"
    )
    lines_df = site_counts_df.select(
        "line", explode(sequence(lit(1), "line")).alias("id")
    )
    actual = collect_dicts(
        find_boilerplate_lines(
            lines_df.withColumn("site", xxhash64("line", "id")), 500, sketch_bits=7
        )
    )
    assert sorted(row["line"] for row in actual) == [*range(500, 520), 5000]
    assert all(row["exact"] == (row["line"] != 5000) for row in actual)
    assert all(row["n_sites"] == row["line"] for row in actual if row["exact"])
