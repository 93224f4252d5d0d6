"""Tests for downloading and refreshing dimensions. The malformed files are synthetic test data."""

from ledgerline import Tables
from ledgerline.plans.dimensions import (
    check_dictionary_files,
    land_edition,
    refresh_dimensions,
    write_rules_file,
)
from ledgerline.schemas import RULES_SCHEMA
from ledgerline.sources.calls import CallPolicy, Response, VirtualClock
from ledgerline.sources.files import download_documents, read_documents
from tests.support import (
    clock,
    make_mcc_dictionary_body,
    populate_tables,
    make_df,
    stopped_after_writing,
    values,
)

VALID_FILE_BODIES = {
    "mcc_en": make_mcc_dictionary_body("0001", "0002", "0003", "0004"),
    "mcc_ua": make_mcc_dictionary_body("0001", "0002", "0003", name="Крамниця"),
    "mcc_handling": 'mcc;category;handle_marker\n1;"a;b";maybe\nx;NA;true\n',
}


def make_dimension_snapshot(version, **bodies):
    return [
        {
            "file_id": 10 * version + n,
            "kind": kind,
            "fetched_at": clock(version),
            "body": body,
        }
        for n, (kind, body) in enumerate((VALID_FILE_BODIES | bodies).items())
        if body is not None
    ]


def test_interrupted_refresh_recovers_to_single_valid_snapshot(namespace):
    files = (
        make_dimension_snapshot(1)
        + make_dimension_snapshot(2, mcc_en=make_mcc_dictionary_body(742))
        + make_dimension_snapshot(3, mcc_ua="[", mcc_handling=None)
    )
    populate_tables(namespace, dimension_files=files)
    tables = Tables(dictionary_en="english", dictionary_ua="ukrainian", rules="rules")
    with stopped_after_writing("english"):
        refresh_dimensions(namespace, tables)
    rows_written = refresh_dimensions(namespace, tables).rows_written

    assert [rows_written[name] for name in ("english", "ukrainian", "rules")] == [
        4,
        3,
        2,
    ]
    assert values(namespace.read("rules")) == [
        (None, None, None, True),
        (1, "a;b", None, None),
    ]
    assert values(namespace.read("unreadable_rule_cells"), "content") == ["maybe", "x"]
    assert values(namespace.read("rejected_editions"), "reason") == [
        "mcc_en: missing_field",
        "mcc_handling: no_file; mcc_ua: not_a_json_array",
    ]
    check_dictionary_files(namespace)
    assert values(namespace.read("rejected_files"), "file_id") == [20, 31]


def test_refresh_without_valid_snapshot_preserves_existing_rows(namespace):
    populate_tables(
        namespace,
        dimension_files=make_dimension_snapshot(1, mcc_ua="{}"),
        mcc_en=[{"mcc": "0009"}],
        mcc_handling=[{"mcc": 9}],
    )
    assert refresh_dimensions(namespace).figures == {"edition": None}
    stored_codes = [
        values(namespace.read(name), "mcc")
        for name in ("mcc_en", "mcc_ua", "mcc_handling")
    ]
    assert stored_codes == [["0009"], [], [9]]


def test_downloads_are_retried_and_landed_once(spark, namespace):
    bodies = {
        f"https://files.invalid/{kind}": body
        for kind, body in VALID_FILE_BODIES.items()
    }

    def succeed_on_retry(request):
        return (
            Response(200, bodies[request["url"]])
            if request["attempt"] == 2
            else Response(503)
        )

    documents = download_documents(
        spark,
        dict(zip(VALID_FILE_BODIES, bodies)),
        succeed_on_retry,
        CallPolicy(clock=VirtualClock()),
    )
    assert [
        land_edition(namespace, documents, 5).rows_written["dimension_files"]
        for _ in range(2)
    ] == [3, 0]
    assert refresh_dimensions(namespace).figures == {"edition": "1970-01-01 00:00:05"}


def test_suggested_rules_round_trip_through_refresh(spark, namespace, tmp_path):
    categories = [
        "Gifts; flowers",
        ' say "hi" ',
        "two\nlines",
        "back\\slash",
        "Здоров'я",
    ]
    suggested_rules_df = make_df(
        spark,
        RULES_SCHEMA,
        [{"mcc": n, "category": name} for n, name in enumerate(categories)],
    )
    write_rules_file(suggested_rules_df, str(tmp_path / "mcc_handling"))
    for kind in ("mcc_en", "mcc_ua"):
        (tmp_path / kind).write_text(VALID_FILE_BODIES[kind])

    land_edition(
        namespace,
        read_documents(
            spark, {kind: str(tmp_path / kind) for kind in VALID_FILE_BODIES}
        ),
    )
    refresh_dimensions(namespace)
    stored_rules = values(
        namespace.read("mcc_handling"), "mcc", "category", "handle_marker"
    )
    assert stored_rules == [(n, name, False) for n, name in enumerate(categories)]
