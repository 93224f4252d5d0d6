"""Tests that compare exact queries with no reference SQL against brute-force implementations."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
import regex

from ledgerline.queries import review, spending
from tests.brute_force import (
    apply_bulk_edits_sequentially,
    find_connected_components,
    is_one_edit_apart,
)
from tests.support import (
    to_multiset,
    make_bulk_edit,
    read_exported_records,
    make_staged_row,
    values,
    write_export,
)


@pytest.fixture(params=["small_export", "awkward_export", "empty_export"])
def folder(request):
    if request.param == "awkward_export":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_bulk_edits_match_sequential_updates(spark, folder):
    result_df = review.update_where(spark, folder)
    expected = apply_bulk_edits_sequentially(
        read_exported_records(folder, "stg_transactions"),
        read_exported_records(folder, "bulk_edits"),
    )
    assert to_multiset(values(result_df)) == to_multiset(
        [row[name] for name in result_df.columns] for row in expected
    )


def test_long_chains_of_bulk_edits_in_one_bucket(spark, tmp_path):
    rng = random.Random(0)
    column_values = {
        "category": "abcd",
        "comment": "xyz",
        "mcc": "123",
        "handle_marker": "tf",
        "amount": "789",
    }

    def sample_fields(count):
        return {
            name: rng.choice(column_values[name])
            for name in rng.sample(list(column_values), count)
        }

    staged_rows = [
        make_staged_row(
            f"t{n % 50}",
            account_id=rng.choice("aab"),
            category=rng.choice("abe"),
            mcc=n % 5 or None,
        )
        for n in range(200)
    ]
    key_conditions = [{}, {}, {}, {"trn_id": "t7"}, {"account_id": "a"}]
    edits = [
        make_bulk_edit(
            seq,
            sample_fields(rng.choice([1, 2])),
            sample_fields(rng.choice([1, 2])) | rng.choice(key_conditions),
            account,
        )
        for seq, account in enumerate(rng.choices("aabc", k=300))
    ]
    result_df = review.update_where(
        spark, write_export(tmp_path, stg_transactions=staged_rows, bulk_edits=edits)
    )
    expected = apply_bulk_edits_sequentially(
        read_exported_records(str(tmp_path), "stg_transactions"), edits
    )
    assert to_multiset(values(result_df)) == to_multiset(
        [row[name] for name in result_df.columns] for row in expected
    )


def test_transfer_networks(spark, folder):
    raw_rows = read_exported_records(folder, "raw_transactions")
    edges = [
        (row["account_id"], row["counteraccount"])
        for row in raw_rows
        if row["counteraccount"] is not None
    ]
    components = find_connected_components(
        edges, [row["account_id"] for row in raw_rows]
    )
    expected = sorted(
        (account, min(component), len(component))
        for component in components
        for account in component
    )
    assert values(spending.transfer_networks(spark, folder)) == expected


def _compute_name_groups(folder):
    ids_by_name = defaultdict(set)
    for row in read_exported_records(folder, "stg_transactions"):
        if name := regex.sub(
            r"[^\p{L}\p{M}]+", " ", (row["bank_description"] or "").lower()
        ).strip():
            ids_by_name[name].add(row["trn_id"])
    pairs = combinations([name for name in ids_by_name if len(name) >= 10], 2)
    return sorted(
        (
            name,
            len(ids_by_name[name]),
            min(group, key=lambda member: (-len(ids_by_name[member]), member)),
            len(group),
        )
        for group in find_connected_components(
            [pair for pair in pairs if is_one_edit_apart(*pair)], ids_by_name
        )
        for name in group
    )


def test_merchant_name_groups(spark, folder):
    assert values(spending.merchant_name_groups(spark, folder)) == _compute_name_groups(
        folder
    )


def test_name_groups_handle_boundary_typos_long_names_and_non_bmp_characters(
    spark, tmp_path
):
    long_name = "very long name " * 200
    names = [
        "abcdefghij",
        "abcdefghi",
        "xabcdefghij",
        "abcdefghijx",
        "abcdefghji",
        "abcd𐐨fghij",
    ]
    names += [
        long_name + "x",
        long_name + "y",
        "z" + long_name + "y",
        long_name + "zz",
        "aaaaaaaaaa",
        "aaaaaaaaaaa",
    ]
    rows = [
        make_staged_row(f"t{n}", bank_description=name) for n, name in enumerate(names)
    ]
    folder = write_export(tmp_path, stg_transactions=rows)
    assert values(spending.merchant_name_groups(spark, folder)) == _compute_name_groups(
        folder
    )
