"""Call a web service from Spark tasks, with retries and per-token rate limiting.

A transport is any callable that takes a request and returns a ``Response``. A request is a dict: one
row of the requests table plus a 1-based ``attempt``. Its optional ``token_id`` identifies the token
used for the call. Only the transport has access to the token itself. Its optional ``not_before``
is the earliest time the call may start, in epoch seconds.
"""

import heapq
import itertools
import logging
import math
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline import runtime
from ledgerline.operators.fetch_audit import CALL_INTERVAL_SECONDS
from ledgerline.operators.statements import HTTP_OK
from ledgerline.schemas import BOOLEAN, INT, STRING, schema

runtime.ship_module_to_executors(__name__)

CALL_RESULT_SCHEMA = schema(attempts=INT, status=INT, succeeded=BOOLEAN, body=STRING)

_MAX_PENDING_REQUESTS = 10_000
_ROWS_PER_BATCH = 256


class Response(NamedTuple):
    """A service response. The status is None if no response was received."""

    status: int | None
    body: str | None = None


Request = dict[str, Any]
Transport = Callable[[Request], Response]


class CallAttempt(NamedTuple):
    """A single attempt at a request. ``final`` is True if it will not be retried.

    ``reply`` is None if the call could not start by the deadline.
    """

    request: Request
    at: float
    reply: Response | None
    final: bool


class Clock:
    """The system clock."""

    def now(self) -> float:
        """Return the current time in epoch seconds."""
        return time.time()

    def wait_until(self, timestamp: float) -> None:
        """Sleep until ``timestamp``."""
        time.sleep(max(0.0, timestamp - self.now()))


@dataclass
class VirtualClock(Clock):
    """A simulated clock for replays that advances instead of sleeping."""

    moment: float = 0.0

    def now(self) -> float:
        return self.moment

    def wait_until(self, timestamp: float) -> None:
        self.moment = max(self.moment, timestamp)


@dataclass(frozen=True)
class CallPolicy:
    """The maximum attempts per request, the retry delay, and the minimum call interval per token.

    A request can lower its attempt limit by setting its own ``tries``.
    """

    tries: int = 2
    delay_seconds: float = CALL_INTERVAL_SECONDS
    token_interval_seconds: float = CALL_INTERVAL_SECONDS
    clock: Clock = field(default_factory=Clock)


class Caller:
    """Runs one task's calls. A request waiting on a retry delay or rate limit does not block others.

    ``seconds`` sets a deadline relative to now. Calls due after it are deferred without waiting.
    """

    def __init__(
        self, transport: Transport, policy: CallPolicy, seconds: float | None = None
    ):
        self._transport, self._policy = transport, policy
        self._deadline = math.inf if seconds is None else policy.clock.now() + seconds
        self._waiting: list[tuple[float, int, Request]] = []
        self._turns = itertools.count()
        self._next_slot: dict[Any, float] = {}
        self._rested_at: dict[Any, float] = {}

    def add(self, request: Request, attempt: int = 1) -> None:
        """Queue a request for its token's next available slot."""
        due_at = max(self._policy.clock.now(), request.get("not_before") or 0)
        token_id = request.get("token_id")
        if token_id is not None:
            due_at = max(due_at, self._next_slot.get(token_id, due_at))
            self._next_slot[token_id] = due_at + self._policy.token_interval_seconds
        heapq.heappush(
            self._waiting, (due_at, next(self._turns), {**request, "attempt": attempt})
        )

    def calls(self, requests: Iterable[Request]) -> Iterator[CallAttempt]:
        """Yield every attempt for the given requests and for any added during iteration."""
        for request in requests:
            self.add(request, request.get("attempt", 1))
            while self._waiting and (
                self._waiting[0][0] <= self._policy.clock.now()
                or len(self._waiting) >= _MAX_PENDING_REQUESTS
            ):
                yield self._next_call()
        while self._waiting:
            yield self._next_call()

    def _next_call(self) -> CallAttempt:
        policy, clock = self._policy, self._policy.clock
        due_at, _, request = heapq.heappop(self._waiting)
        token_id = request.get("token_id")
        due_at = max(due_at, self._rested_at.get(token_id, due_at), clock.now())
        if due_at > self._deadline:
            return CallAttempt(request, due_at, None, final=False)
        clock.wait_until(due_at)
        started_at = clock.now()
        try:
            response = self._transport(request)
        except Exception as error:
            # Log only the exception type, because the message may contain a URL or a header.
            logging.getLogger(__name__).warning("no answer: %s", type(error).__name__)
            response = Response(None)
        if token_id is not None:
            self._rested_at[token_id] = started_at + policy.token_interval_seconds

        max_attempts = min(policy.tries, request.get("tries", policy.tries))
        is_final = response.status == HTTP_OK or request["attempt"] >= max_attempts
        if not is_final:
            self.add(
                request | {"not_before": clock.now() + policy.delay_seconds},
                request["attempt"] + 1,
            )
        return CallAttempt(request, started_at, response, is_final)


def map_requests(
    requests: DataFrame,
    handler: Callable[[Iterator[Request]], Iterator[dict[str, Any]]],
    output_schema: StructType,
    partition_keys: list[str],
    sort_keys: Sequence[str] = (),
) -> DataFrame:
    """Repartition requests and stream each partition through ``handler``, ordered by ``sort_keys``.

    All requests for a token go to the same task, because rate limits are enforced within a task.
    """
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = handler(request for batch in batches for request in batch.to_pylist())
        while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    keys = ["token_id"] if "token_id" in requests.columns else partition_keys
    num_partitions = runtime.get_shuffle_partitions(requests.sparkSession)
    partitioned = requests.repartition(num_partitions, *keys)
    return (
        partitioned.sortWithinPartitions(*sort_keys) if sort_keys else partitioned
    ).mapInArrow(process_partition, output_schema)


def fetch_with_retry(
    requests: DataFrame,
    transport: Transport,
    keys: list[str],
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Return one row per request with its ``keys`` and final response. Failed requests have a null body.

    The calls run each time the result is evaluated, so materialize it before reusing it.
    """

    def fetch_partition(
        partition_requests: Iterator[Request],
    ) -> Iterator[dict[str, Any]]:
        for request, _, (status, body), is_final in Caller(transport, policy).calls(
            partition_requests
        ):
            if is_final:
                yield {key: request[key] for key in keys} | {
                    "attempts": request["attempt"],
                    "status": status,
                    "succeeded": status == HTTP_OK,
                    "body": body if status == HTTP_OK else None,
                }

    output_schema = StructType(
        [*requests.select(*keys).schema.toNullable(), *CALL_RESULT_SCHEMA]
    )
    return map_requests(requests, fetch_partition, output_schema, keys)


def _get_recorded_reply(request: Request) -> Response:
    recording = request["recordings"][request["attempt"] - 1]
    return Response(recording["status"], recording["body"])


def replay_requests(
    responses: DataFrame, max_attempts: int = CallPolicy.tries
) -> DataFrame:
    """Simulate a retry policy against a response log, without waiting between attempts.

    The nth attempt at a request gets its nth recorded response. Spark applies the rank limit
    before the shuffle, so a request with many recorded responses does not cause skew.
    """
    attempt_number = row_number().over(
        Window.partitionBy("request_id").orderBy("response_id")
    )
    recordings = sort_array(
        collect_list(struct("turn", "account_id", "status", "body"))
    )
    requests = (
        responses.withColumn("turn", attempt_number)
        .where(col("turn") <= max_attempts)
        .groupBy("request_id")
        .agg(recordings.alias("recordings"), count("*").alias("tries"))
        .withColumn("accounts", col("recordings.account_id"))
    )
    policy = CallPolicy(tries=max_attempts, clock=VirtualClock())
    results = fetch_with_retry(
        requests, _get_recorded_reply, ["request_id", "accounts"], policy
    )
    account_id = element_at("accounts", col("attempts")).alias("account_id")
    return results.select("request_id", account_id, *CALL_RESULT_SCHEMA.names)
