"""Tests for retries, rate limiting and pagination, with the bank API stubbed by functions. All tokens are fake."""

import io
import json
import pickle
import urllib.error
import urllib.response
from itertools import pairwise

import pytest

from ledgerline.operators.fetch_audit import fetch_health
from ledgerline.plans.fetch import fetch_statements, refetch_gaps, track_account
from ledgerline.plans.ingest import ingest_transactions
from ledgerline.plans.ledger import poll_bank
from ledgerline.schemas import LONG, STRING, schema
from ledgerline.sources.bank import StatementReader
from ledgerline.sources.calls import Caller, CallPolicy, Response, VirtualClock
from ledgerline.sources.http import HttpTransport, TokenFiles
from ledgerline.streaming.runner import StreamOptions
from ledgerline.streaming.statements import start_polling
from tests.support import (
    AS_OF,
    DAY,
    MONTH_START,
    clock,
    populate_tables,
    make_df,
    make_raw_row,
    make_response,
    stopped_after_writing,
    values,
)

RANGES_SCHEMA = schema(account_id=STRING, start_unix=LONG, end_unix=LONG)


def make_fake_bank(times_by_account, page_size=500):
    """Build a fake bank API that serves transactions at the given times. Unknown accounts get a 403."""

    def handle_request(request):
        if request["account_id"] == "garbled":
            return Response(200, "<html>")
        if request["account_id"] not in times_by_account:
            return Response(403)
        history = [
            {"id": f"t{n}", "time": time}
            for n, time in enumerate(times_by_account[request["account_id"]])
        ]
        in_range = [
            item
            for item in history
            if request["from_unix"] <= item["time"] <= request["to_unix"]
        ]
        return Response(
            200,
            json.dumps(sorted(in_range, key=lambda item: -item["time"])[:page_size]),
        )

    return handle_request


def test_waits_between_retries_but_not_after_final_attempt(caplog):
    def flaky_transport(request):
        status = request["statuses"][request["attempt"] - 1]
        if status is None:
            raise OSError("made-up-token was refused")
        return Response(status)

    clock = VirtualClock()
    requests = [
        {"statuses": statuses} for statuses in ([429, 200], [None, 500, 200], [200])
    ]
    calls = list(Caller(flaky_transport, CallPolicy(clock=clock)).calls(requests))
    assert [(call.at, call.reply.status, call.final) for call in calls] == [
        (0, 429, False),
        (0, None, False),
        (0, 200, True),
        (61, 200, True),
        (61, 500, True),
    ]
    assert clock.now() == 61
    assert "OSError" in caplog.text and "made-up-token" not in caplog.text


def test_tokens_are_rate_limited_independently():
    clock = VirtualClock()

    def slow_transport(request):
        clock.moment += 7
        return Response(200)

    calls = list(
        Caller(slow_transport, CallPolicy(clock=clock)).calls(
            {"token_id": token} for token in "xxxyyy"
        )
    )
    for token in "xy":
        call_times = [call.at for call in calls if call.request["token_id"] == token]
        assert len(call_times) == 3 and all(
            later - earlier >= 61 for earlier, later in pairwise(call_times)
        )
    assert clock.now() < 3 * 61


def test_reads_all_pages_and_isolates_account_failures(spark):
    valid_accounts = {
        "short": range(499),
        "exact": range(500),
        "long": range(1200),
        "crowded": [5] * 499 + [6] * 499 + [4],
        "boundary": [0, 30 * DAY, 60 * DAY],
    }
    bank = make_fake_bank(valid_accounts | {"stalled": [5] * 500 + [40 * DAY]})
    accounts = [*valid_accounts, "stalled", "unknown", "garbled"]
    ranges_df = make_df(
        spark,
        RANGES_SCHEMA,
        [{"account_id": a, "start_unix": 0, "end_unix": 61 * DAY} for a in accounts],
    )
    scan = StatementReader(bank, policy=CallPolicy(clock=VirtualClock())).read(
        ranges_df
    )

    expected = sorted(
        (account, f"t{n}")
        for account, times in valid_accounts.items()
        for n in range(len(times))
    )
    assert values(scan.transactions, "account_id", "id") == expected
    assert set(values(scan.failures, "account_id", "problem")) == {
        ("garbled", "unusable"),
        ("stalled", "stalled"),
        ("unknown", "failed"),
    }


def test_fetch_and_ingest_respect_cursors_and_rate_limit(namespace):
    start = AS_OF - 45 * DAY
    times = {
        "a": [start - 1, *range(start, start + 7), AS_OF - 1],
        "b": [start],
        "stuck": [start] * 3 + [AS_OF - 1],
    }
    populate_tables(
        namespace,
        account_cursors=[
            {"account_id": a, "owner_id": 1, "last_trn_unix": start} for a in times
        ],
    )

    for now, new_rows in ((AS_OF, 9), (AS_OF + DAY, 1)):
        reader = StatementReader(
            make_fake_bank(times, 3),
            page_size=3,
            policy=CallPolicy(clock=VirtualClock(now)),
        )
        assert (
            fetch_statements(namespace, reader, now).rows_written["fetch_failures"] == 1
        )
        assert (
            ingest_transactions(namespace, now).rows_written["raw_transactions"]
            == new_rows
        )
        times["b"].append(AS_OF + 5)

    responses_df = namespace.read("statement_responses")
    cursors_df = namespace.read("account_cursors")
    assert values(cursors_df, "account_id", "last_trn_unix") == [
        ("a", AS_OF),
        ("b", AS_OF + 6),
        ("stuck", start),
    ]
    assert values(responses_df, "response_id") == list(
        range(1, responses_df.count() + 1)
    )
    assert set(values(fetch_health(responses_df, cursors_df), "too_soon")) == {0}


def test_polling_loads_new_account_into_staging(namespace):
    times = {"a": [MONTH_START - 1, MONTH_START, AS_OF - 5]}
    populate_tables(namespace, mcc_en=[], mcc_handling=[])
    for now, new_rows in ((AS_OF, 2), (AS_OF + 60, 1)):
        track_account(namespace, "a", owner_id=1)
        reader = StatementReader(
            make_fake_bank(times), policy=CallPolicy(clock=VirtualClock(now))
        )
        assert (
            poll_bank(namespace, reader, now).rows_written["stg_transactions"]
            == new_rows
        )
        times["a"].append(AS_OF + 30)
    assert values(namespace.read("account_cursors")) == [("a", 1, AS_OF + 31)]
    assert values(namespace.read("statement_responses"), "requested_at") == [
        clock(AS_OF),
        clock(AS_OF + 61),
    ]


def test_polling_stream_resumes_from_cursors_after_restart(namespace):
    populate_tables(namespace, mcc_en=[], mcc_handling=[])
    track_account(namespace, "a", owner_id=1)
    times = {"a": []}
    for now in (AS_OF, AS_OF + 60, AS_OF + 120):
        times["a"].append(now - 1)
        reader = StatementReader(
            make_fake_bank(times), policy=CallPolicy(clock=VirtualClock(now))
        )
        start_polling(
            namespace, reader, options=StreamOptions(drain=True)
        ).awaitTermination()
        assert values(namespace.read("stg_transactions"), "trn_unix") == times["a"]
    assert values(namespace.read("statement_responses"), "response_id") == [1, 2, 3]


def test_high_volume_account_completes_across_polls_without_blocking_others(namespace):
    start = AS_OF - DAY
    times = {"busy": range(start, start + 8), "sibling": [start], "quick": [start]}
    owners = {"busy": 1, "sibling": 1, "quick": 2}
    populate_tables(namespace, mcc_en=[], mcc_handling=[])
    populate_tables(
        namespace,
        account_cursors=[
            {"account_id": a, "owner_id": owners[a], "last_trn_unix": start}
            for a in times
        ],
    )

    def poll(now, call_seconds):
        reader = StatementReader(
            make_fake_bank(times, 3),
            page_size=3,
            policy=CallPolicy(clock=VirtualClock(now)),
        )
        poll_bank(namespace, reader, now, call_seconds=call_seconds)
        assert (
            max(values(namespace.read("last_token_calls"), "called_at"))
            <= now + call_seconds
        )
        return dict(
            values(namespace.read("stg_transactions").groupBy("account_id").count())
        )

    assert poll(AS_OF, 30) == {"quick": 1}
    assert poll(AS_OF + 60, 30) == {"quick": 1, "sibling": 1}
    assert poll(AS_OF + 120, 300) == {"quick": 1, "sibling": 1, "busy": 8}
    assert namespace.read("open_fetches").isEmpty()
    health_df = fetch_health(
        namespace.read("statement_responses"), namespace.read("account_cursors")
    )
    assert set(values(health_df, "too_soon")) == {0}


def test_cursor_advances_through_windows_fetched_before_failure(namespace):
    start = AS_OF - 100 * DAY
    healthy_bank = make_fake_bank(
        {"a": [start + days * DAY for days in (1, 31, 61, 91)]}
    )

    def fail_third_window(request):
        return (
            Response(500)
            if request["from_unix"] == start + 60 * DAY
            else healthy_bank(request)
        )

    populate_tables(
        namespace,
        account_cursors=[{"account_id": "a", "owner_id": 1, "last_trn_unix": start}],
    )
    for bank, expected_ids in (
        (fail_third_window, ["t0", "t1"]),
        (healthy_bank, ["t0", "t1", "t2", "t3"]),
    ):
        fetch_statements(
            namespace,
            StatementReader(bank, policy=CallPolicy(clock=VirtualClock(AS_OF))),
            AS_OF,
        )
        ingest_transactions(namespace, AS_OF)
        assert values(namespace.read("raw_transactions"), "id") == expected_ids


def test_stalled_gap_writes_no_rows_and_does_not_block_other_gaps(namespace):
    existing_responses = [
        make_response(n, [], from_unix=start, to_unix=start + 99)
        for n, start in enumerate((100, 300, 40 * DAY))
    ]
    populate_tables(
        namespace,
        statement_responses=[
            *existing_responses,
            make_response(9, None, status=500, from_unix=-10),
        ],
    )
    times = [-11, -10, 99, 100, 199, 200, 299, *[300] * 500, 400, *[35 * DAY] * 500]
    reader = StatementReader(
        make_fake_bank({"a": times}), policy=CallPolicy(clock=VirtualClock(AS_OF))
    )
    assert refetch_gaps(namespace, reader).figures == {
        "filled_gaps": 2,
        "stalled_gaps": 1,
        "failed_gaps": 0,
    }
    assert values(namespace.read("raw_transactions"), "time") == [-10, 99, 200, 299]
    assert values(
        namespace.read("refetched_gaps"),
        "gap_from",
        "gap_to",
        "outcome",
        "rows_written",
    ) == [
        (-10, 99, "filled", 2),
        (200, 299, "filled", 2),
        (400, 40 * DAY - 1, "stalled", 0),
    ]


def test_refetch_fills_gaps_without_moving_cursors(namespace):
    existing_responses = [
        make_response(1, [], from_unix=0, to_unix=99),
        make_response(2, [], from_unix=200, to_unix=299),
    ]
    cursors = [{"account_id": "a", "owner_id": 1, "last_trn_unix": 251}]
    populate_tables(
        namespace,
        statement_responses=existing_responses,
        account_cursors=cursors,
        raw_transactions=[make_raw_row("t1", 250)],
    )
    reader = StatementReader(
        make_fake_bank({"a": [150, 250]}), policy=CallPolicy(clock=VirtualClock(AS_OF))
    )
    assert [
        refetch_gaps(namespace, reader).rows_written["statement_responses"]
        for _ in range(2)
    ] == [1, 0]
    assert values(namespace.read("raw_transactions"), "id", "time") == [
        ("t0", 150),
        ("t1", 250),
    ]
    assert values(namespace.read("account_cursors"), "last_trn_unix") == [251]


@pytest.mark.parametrize("table", ["raw_transactions", "statement_responses"])
def test_refetch_recovers_from_crash_without_data_loss(namespace, table):
    populate_tables(
        namespace,
        statement_responses=[
            make_response(1, [], to_unix=99),
            make_response(2, [], from_unix=200),
        ],
    )
    reader = StatementReader(
        make_fake_bank({"a": [150]}), policy=CallPolicy(clock=VirtualClock(AS_OF))
    )
    with stopped_after_writing(table):
        refetch_gaps(namespace, reader)
    refetch_gaps(namespace, reader)
    assert values(namespace.read("raw_transactions"), "time") == [150]
    assert values(namespace.read("statement_responses"), "response_id") == [1, 2, 3]


def test_http_transport_reads_token_only_at_request_time(tmp_path):
    (tmp_path / "7").write_text("made-up-token\n")
    sent_requests = []

    def open_url(http_request, timeout):
        sent_requests.append(
            (http_request.full_url, http_request.get_header("X-token"))
        )
        if len(sent_requests) > 1:
            raise urllib.error.HTTPError(
                http_request.full_url, 429, "", {}, io.BytesIO(b"slow down")
            )
        return urllib.response.addinfourl(
            io.BytesIO('["Зоря"]'.encode()), {}, http_request.full_url, 200
        )

    real_transport = HttpTransport.for_statements(
        "https://bank.invalid/", TokenFiles(str(tmp_path))
    )
    transport = HttpTransport(
        real_transport.template, real_transport.token_for, open_url=open_url
    )
    request = {"account_id": "a/b", "from_unix": 1, "to_unix": 2, "token_id": "7"}
    assert [transport(request), transport(request)] == [
        (200, '["Зоря"]'),
        (429, "slow down"),
    ]
    assert sent_requests[0] == (
        "https://bank.invalid/personal/statement/a%2Fb/1/2",
        "made-up-token",
    )
    assert b"made-up-token" not in pickle.dumps(real_transport)
