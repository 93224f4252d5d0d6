"""Test approximate aggregates against exact results, and models against holdout data and synthetic ground truth."""

import bisect
import math
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerline.models import category, forecast, merchants, segments
from ledgerline.operators.sketches import estimate_distinct_counts
from ledgerline.plans.maintenance import sketch_activity
from ledgerline.queries import estimates
from ledgerline.queries.export import create_scratch_namespace
from tests.support import (
    DAY,
    clock,
    collect_dicts,
    read_exported_records,
    populate_tables,
    make_raw_row,
    make_staged_row,
    values,
    write_export,
)


@pytest.fixture(params=["medium_export", "awkward_export", "empty_export"])
def folder(request):
    if request.param == "awkward_export":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def _read_distinct_payments(folder, *columns):
    staged_rows = read_exported_records(folder, "stg_transactions")
    key_columns = ("account_id", "trn_id", "amount", *columns)
    return {
        tuple(row[name] for name in key_columns)
        for row in staged_rows
        if (row["amount"] or 0) < 0
    }


def _assert_quantiles(row, samples, percentiles):
    samples = sorted(samples)
    for percentile in percentiles:
        min_rank = bisect.bisect_left(samples, row[f"p{percentile}"]) + 1
        max_rank = bisect.bisect(samples, row[f"p{percentile}"])
        tolerance = 0.005 * len(samples) + 2
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= percentile / 100 * len(samples)
            <= max_rank + tolerance
        )


def test_approx_distinct_activity(spark, folder):
    rows_by_period = defaultdict(
        list, all=read_exported_records(folder, "raw_transactions")
    )
    for row in rows_by_period["all"]:
        rows_by_period[f"{clock(row['time']):%Y-%m}"].append(row)
    actual = {
        period: counts
        for period, *counts in values(estimates.approx_distinct_activity(spark, folder))
    }
    assert actual.keys() == rows_by_period.keys()
    for period, rows in rows_by_period.items():
        exact_counts = [
            len({row["account_id"] for row in rows}),
            len({row["description"] for row in rows} - {None}),
            len({(row["account_id"], row["id"]) for row in rows}),
        ]
        assert actual[period][0] == len(rows)
        assert actual[period][1:] == pytest.approx(exact_counts, rel=0.05)


def test_stored_sketches_merge_with_later_months(namespace):
    populate_tables(namespace, raw_transactions=[make_raw_row("t1", 0)])
    sketch_activity(namespace)
    populate_tables(
        namespace, raw_transactions=[make_raw_row("t2", 40 * DAY, description="")]
    )
    assert sketch_activity(namespace, since=45 * DAY).rows_written == {
        "activity_sketches": 1
    }
    assert values(estimate_distinct_counts(namespace.read("activity_sketches")))[
        -1
    ] == ("all", 2, 1, 2, 2)


def test_approx_spend_quantiles(spark, folder):
    amounts_by_category = defaultdict(list)
    for _, _, amount, name in _read_distinct_payments(folder, "category"):
        amounts_by_category[name].append(-amount)
    actual = collect_dicts(estimates.approx_spend_quantiles(spark, folder))
    assert {row["category"]: row["payments"] for row in actual} == {
        name: len(amounts) for name, amounts in amounts_by_category.items()
    }
    for row in actual:
        _assert_quantiles(row, amounts_by_category[row["category"]], (50, 90, 99))


def test_spend_quantiles_preserve_precision_of_extreme_amounts(spark, tmp_path):
    amounts = [
        Decimal(amount)
        for amount in ("0.01", "12345678901234567.89", "99999999999999999.99")
    ]
    rows = [
        make_staged_row("t", category=str(amount), amount=-amount) for amount in amounts
    ]
    result_df = estimates.approx_spend_quantiles(
        spark, write_export(tmp_path, stg_transactions=rows)
    )
    assert values(result_df, "p50", "p90", "p99") == [
        (amount,) * 3 for amount in amounts
    ]
    assert result_df.dtypes[-1] == ("p99", "decimal(19,2)")


def test_approx_ingest_lag(spark, folder):
    newest_first = sorted(
        read_exported_records(folder, "raw_transactions"),
        key=lambda row: row["loaded_at"],
        reverse=True,
    )
    lags_by_day = defaultdict(list)
    for row in {(row["account_id"], row["id"]): row for row in newest_first}.values():
        lags_by_day[row["loaded_at"].date()].append(
            math.floor((row["loaded_at"] - clock(row["time"])).total_seconds())
        )
    actual = collect_dicts(estimates.approx_ingest_lag(spark, folder))
    expected = {day: (len(lags), max(lags)) for day, lags in lags_by_day.items()}
    assert {
        row["day"]: (row["transactions"], row["max_lag"]) for row in actual
    } == expected
    for row in actual:
        _assert_quantiles(row, lags_by_day[row["day"]], (50, 95, 99))


def _assert_frequent_pending(spark, folder):
    counts = Counter(
        row["bank_description"]
        for row in read_exported_records(folder, "stg_transactions")
        if row["handle_marker"]
    )
    del counts[None]
    actual = dict(values(estimates.approx_frequent_pending(spark, folder)))
    error_bound = counts.total() / 1000
    assert {
        name for name, count in counts.items() if count >= 2 * error_bound
    } <= actual.keys()
    assert all(
        counts[name] >= error_bound and abs(counts[name] - count) <= error_bound
        for name, count in actual.items()
    )


def test_approx_frequent_pending(spark, folder):
    _assert_frequent_pending(spark, folder)


def test_approx_frequent_pending_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    descriptions = (
        "frequent" if n % 500 == 0 else "rare" if n % 1100 == 1 else str(n)
        for n in range(60_000)
    )
    rows = [
        make_staged_row("t", bank_description=description)
        for description in descriptions
    ]
    _assert_frequent_pending(spark, write_export(tmp_path, stg_transactions=rows))


def _is_reviewed(row):
    return not row["handle_marker"] and row["comment"] == ""


def test_predicts_known_label_for_every_pending_and_holdout_transaction(spark, folder):
    expected = {}
    labels = {category.FALLBACK_CATEGORY}
    for row in read_exported_records(folder, "stg_transactions"):
        key = row["account_id"], row["trn_id"]
        if _is_reviewed(row) and row["trn_unix"] < estimates.TRAIN_BEFORE:
            labels.add(row["category"])
        elif _is_reviewed(row) or row["handle_marker"]:
            expected[key] = expected.get(key, False) or _is_reviewed(row)
    actual = values(estimates.predict_category(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*key, is_holdout) for key, is_holdout in expected.items()
    )
    assert all(
        label in labels and 0 <= confidence <= 1 for *_, label, confidence in actual
    )


def test_predictions_beat_per_code_majority_baseline(spark, medium_export):
    namespace = create_scratch_namespace(
        spark, medium_export, reads=["stg_transactions"]
    )
    metrics = category.predict_categories(namespace, estimates.TRAIN_BEFORE).figures
    predictions = {
        row[:2]: row[3] for row in values(namespace.read("category_predictions"))
    }
    is_correct = defaultdict(bool)
    for row in filter(
        _is_reviewed, read_exported_records(medium_export, "stg_transactions")
    ):
        if row["trn_unix"] >= estimates.TRAIN_BEFORE:
            key = row["account_id"], row["trn_id"]
            is_correct[key] |= predictions[key] == row["category"]
    assert metrics["accuracy"] == pytest.approx(
        sum(is_correct.values()) / len(is_correct)
    )
    assert metrics["accuracy"] > metrics["baseline_accuracy"] + 0.1


def test_holdout_label_does_not_leak_into_prediction(spark, tmp_path):
    reviewed_fields = {"handle_marker": False, "comment": ""}
    rows = [make_staged_row("old", category="Seen", **reviewed_fields)]
    rows.append(
        make_staged_row(
            "new",
            estimates.TRAIN_BEFORE,
            category="Secret",
            bank_description="x",
            **reviewed_fields,
        )
    )
    result_df = estimates.predict_category(
        spark, write_export(tmp_path, stg_transactions=rows)
    )
    assert values(result_df, "trn_id", "predicted_category") == [("new", "Seen")]


def test_segments_are_compact_with_exact_centroid_distances(spark, folder):
    spend_by_account = defaultdict(Counter)
    for account, _, amount, name in _read_distinct_payments(folder, "category"):
        spend_by_account[account][name] -= amount
    categories = sorted(
        {name for amounts in spend_by_account.values() for name in amounts}
    )
    profiles = {
        a: [float(amounts[name] / amounts.total()) for name in categories]
        for a, amounts in spend_by_account.items()
    }

    namespace = create_scratch_namespace(spark, folder, reads=["stg_transactions"])
    segments.segment_accounts(namespace)
    actual = values(namespace.read("account_segments"))
    members = defaultdict(list)
    for account, _, segment, _ in actual:
        members[segment].append(profiles[account])
    centroids = {
        segment: [sum(shares) / len(rows) for shares in zip(*rows)]
        for segment, rows in members.items()
    }

    assert [row[0] for row in actual] == sorted(profiles)
    assert len(profiles) < 50 or sorted(members) == [0, 1, 2, 3, 4]
    segment_sizes = set(
        values(namespace.read("segment_profiles"), "segment", "accounts")
    )
    assert segment_sizes == {(segment, len(rows)) for segment, rows in members.items()}
    num_misassigned = 0
    for account, top_category, segment, distance in actual:
        assert top_category == min(
            categories, key=lambda name: -spend_by_account[account][name]
        )
        assert distance == pytest.approx(
            math.dist(profiles[account], centroids[segment]), abs=1e-6
        )
        num_misassigned += any(
            math.dist(profiles[account], centroid) < distance - 1e-6
            for centroid in centroids.values()
        )
    assert num_misassigned <= 0.05 * len(actual)


def test_segments_distinguish_low_spend_categories_at_high_cardinality(spark, tmp_path):
    rows = [
        make_staged_row(f"t{n}", category=f"large {n}", amount=Decimal(-9000))
        for n in range(1100)
    ]
    rows += [
        make_staged_row("t", account_id=f"{n % 4} {n}", category=f"small {n % 4}")
        for n in range(120)
    ]
    result_df = estimates.segment_accounts(
        spark, write_export(tmp_path, stg_transactions=rows)
    )
    assert (
        len(set(values(result_df, "segment"))) == 5
        and max(values(result_df, "distance")) < 1e-6
    )


def test_forecast_returns_one_row_per_account_with_history(spark, folder):
    monthly_spend = defaultdict(Counter)
    for account, _, amount, ts in _read_distinct_payments(folder, "ts"):
        monthly_spend[account][f"{ts:%Y-%m}"] -= amount
    actual = values(estimates.forecast_monthly_spend(spark, folder))
    expected = [
        (a, spend["2024-06"], spend["2024-07"])
        for a, spend in monthly_spend.items()
        if min(spend) < "2024-07"
    ]
    assert [row[:3] for row in actual] == sorted(expected)
    assert all(0 <= row[3] < math.inf for row in actual)


def test_forecast_beats_previous_month_baseline(spark, large_export):
    namespace = create_scratch_namespace(
        spark, large_export, reads=["stg_transactions"]
    )
    metrics = forecast.forecast_spend(namespace, date(2024, 7, 1)).figures
    rows = values(namespace.read("spend_forecasts"), "forecast", "actual")
    assert metrics["absolute_error"] == pytest.approx(
        sum(abs(predicted - float(actual)) for predicted, actual in rows)
    )
    assert metrics["absolute_error"] < 0.9 * metrics["baseline_error"]


def test_target_month_does_not_leak_into_forecast(spark, small_export, tmp_path):
    history_rows = [
        row
        for row in read_exported_records(small_export, "stg_transactions")
        if row["ts"] < datetime(2024, 7, 1)
    ]
    history_only_forecasts, full_data_forecasts = (
        values(
            estimates.forecast_monthly_spend(spark, folder), "account_id", "forecast"
        )
        for folder in (
            write_export(tmp_path, stg_transactions=history_rows),
            small_export,
        )
    )
    assert history_only_forecasts == full_data_forecasts


def make_payment(trn_id, day, amount, hour=12, merchant="Bakery", **overrides):
    defaults = {
        "amount": Decimal(-amount),
        "bank_description": merchant,
        "handle_marker": False,
    }
    return make_staged_row(
        trn_id, day * DAY + (hour - 2) * 3600, **defaults | overrides
    )


def test_flags_only_injected_anomalies(spark, tmp_path):
    rows = [
        make_payment(f"t{n}", n, 20 + n % 10, 10 + n % 5, f"Bakery {n}")
        for n in range(100)
    ]
    rows += [make_payment("huge", 1, 5000)] * 2 + [make_payment("night", 2, 25, hour=3)]
    rows += [
        make_payment("stranger", 3, 60, merchant="Casino"),
        make_payment("income", 4, -9000),
    ]
    result_df = estimates.unusual_transactions(
        spark, write_export(tmp_path, stg_transactions=rows)
    )
    assert values(result_df, "trn_id", "reasons") == [
        ("huge", "size"),
        ("night", "hour"),
        ("stranger", "merchant"),
    ]


def test_accounts_with_little_history_use_global_baseline(spark, tmp_path):
    rows = [make_payment(f"t{n}", n, 10 + n % 50, 10 + n % 5) for n in range(300)]
    rows += [
        make_payment(f"f{n}", n, amount, account_id="five")
        for n, amount in enumerate((20, 25, 30, 35, 5000))
    ]
    rows += [
        make_payment("first", 5, 9000, hour=3, account_id="new"),
        make_payment("modest", 5, 30, account_id="newer"),
    ]
    result_df = estimates.unusual_transactions(
        spark, write_export(tmp_path, stg_transactions=rows)
    )
    assert values(result_df, "trn_id", "reasons") == [
        ("f4", "size"),
        ("first", "size,hour"),
    ]


def test_recurring_payments_and_routine_new_merchants_are_not_flagged(spark, tmp_path):
    retail_fields = {"mcc_group_description": "Retail"}
    rows = [
        make_payment(
            f"t{n}", n, 20 + n % 10, merchant=f"Shop {'x' * n}", **retail_fields
        )
        for n in range(300)
    ]
    rows += [
        make_payment(
            f"rent{n}", 30 * n, 900, hour=3, merchant="Landlord", **retail_fields
        )
        for n in range(5)
    ]
    rows += [make_payment("new shop", 1, 60, merchant="Florist", **retail_fields)]
    rows += [
        make_payment(
            "new line", 2, 60, merchant="Casino", mcc_group_description="Gambling"
        )
    ]
    result_df = estimates.unusual_transactions(
        spark, write_export(tmp_path, stg_transactions=rows)
    )
    assert values(result_df, "trn_id", "reasons") == [("new line", "merchant")]


@pytest.mark.parametrize("folder", ["medium_export", "empty_export"], indirect=True)
def test_anomaly_rate_is_low(spark, folder):
    anomalies = values(
        estimates.unusual_transactions(spark, folder), "account_id", "trn_id"
    )
    assert (
        len(set(anomalies))
        == len(anomalies)
        <= 0.05 * len(_read_distinct_payments(folder))
    )


def test_flags_only_extreme_amounts_in_edge_case_data(
    spark, awkward_export, as_if_large
):
    anomalies = values(
        estimates.unusual_transactions(spark, awkward_export),
        "account_id",
        "trn_id",
        "amount",
        "reasons",
    )
    assert len({row[:2] for row in anomalies}) == len(anomalies)
    assert {row[2:] for row in anomalies} == {(Decimal(-(2**40)) / 100, "size")}


def test_resolves_aliases_to_canonical_merchants(namespace):
    bakery_aliases = [
        "Zorya Bakery 12",
        "ZORYA BAKERY",
        "PAY*ZORYA BAKERY",
        "Zorya Bake",
        "Zórya Bakery; tip",
    ]
    bakery_aliases += ["Zo\u0301rya\u00a0Bakery\nthanks", "Zorya Bakkery"]
    transactions = [("Zorya Bakery", "a", 1)] * 9 + [
        (name, "b", 1) for name in bakery_aliases
    ]
    transactions += [
        ("PAY*Mevo Taxi", "a", 2),
        ("Mevo Taxi", "a", 2),
        ("PAY*Luna Books", "a", 3),
        ("Luna*Park", "a", 4),
    ]
    # Names one letter apart must not match if they have different MCCs or no accounts in common.
    non_matches = [
        ("Zorka Bakery", "a", 9),
        ("Transfer Anna", "a", 5),
        ("Transfer Inna", "b", 5),
        ("Park", "a", 4),
    ]
    # A longer name is not a truncated alias, however rare it is.
    non_matches.append(("Zorya Bakery Annex", "d", 1))
    # The merchant name can follow a semicolon or be numeric.
    non_matches += [
        ("Payment; Zorya Bakery", "a", 1),
        ("Payment; Mevo Taxi", "b", 2),
        ("1984", "a", 7),
        ("", "a", 7),
    ]
    transactions += [
        *non_matches,
        ("Corner Florist", "c", 6),
        ("Corner Flrist", "c", 6),
        (None, "a", 7),
    ]
    raw_rows = [
        make_raw_row(f"t{n}", n, description=d, account_id=a, originalmcc=c)
        for n, (d, a, c) in enumerate(transactions)
    ]
    populate_tables(namespace, raw_transactions=raw_rows)
    merchants.resolve_merchants(namespace)

    aliases_by_merchant = defaultdict(set)
    for merchant, description in values(
        namespace.read("merchant_aliases"), "merchant", "description"
    ):
        aliases_by_merchant[merchant].add(description)
    assert aliases_by_merchant == {
        "Zorya Bakery": {"Zorya Bakery", *bakery_aliases},
        "Mevo Taxi": {"Mevo Taxi", "PAY*Mevo Taxi"},
        "Corner Florist": {"Corner Florist", "Corner Flrist"},
        **{
            name: {name}
            for name in (
                "PAY*Luna Books",
                "Luna*Park",
                *(transaction[0] for transaction in non_matches),
            )
        },
    }
    assert values(namespace.read("merchants"), "merchant") == sorted(
        aliases_by_merchant
    )


def test_every_description_has_one_merchant(spark, folder):
    descriptions = {
        row["description"] for row in read_exported_records(folder, "raw_transactions")
    }
    descriptions |= {
        row["bank_description"]
        for row in read_exported_records(folder, "stg_transactions")
    }
    assert values(estimates.resolve_merchants(spark, folder), "description") == sorted(
        descriptions - {None}
    )
