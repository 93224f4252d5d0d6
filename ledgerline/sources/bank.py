"""Source for the bank's paginated statement API.

The accounts to read are passed as a DataFrame rather than as reader options, so window planning is
also distributed and the account list is never collected to the driver.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from ledgerline import runtime
from ledgerline.functions.columns import column_or_null
from ledgerline.operators.cursors import WINDOW_SECONDS, split_into_fetch_windows
from ledgerline.operators.skew import join_lookup
from ledgerline.operators.statements import (
    HTTP_OK,
    PAGE_SIZE,
    decode_statements,
    first_copies,
    has_required_fields,
)
from ledgerline.schemas import (
    TIMESTAMP_NTZ,
    INT,
    LONG,
    RAW_SCHEMA,
    STRING,
    empty_frame,
    schema,
)
from ledgerline.sources.calls import (
    Caller,
    CallPolicy,
    Request,
    Transport,
    map_requests,
)

runtime.ship_module_to_executors(__name__)

RANGE_KEYS = ("account_id", "range_start")

# One row per page request. Accounts that share a token are scheduled in FIFO order by ``queued_at``.
_REQUESTS_SCHEMA = schema(
    account_id=STRING,
    range_start=LONG,
    token_id=STRING,
    from_unix=LONG,
    to_unix=LONG,
    page=INT,
    attempt=INT,
    queued_at=DoubleType(),
    not_before=DoubleType(),
)
CALLS_SCHEMA = StructType(
    [
        *_REQUESTS_SCHEMA,
        *schema(requested_at=TIMESTAMP_NTZ, status=INT, body=STRING, problem=STRING),
    ]
)

_DEFERRED = "deferred"


class ScanResult(NamedTuple):
    """The result of ``StatementReader.read``.

    ``failures`` lists the windows marked ``failed``, ``unusable`` or ``stalled``. For each range,
    ``calls`` includes only the pages before its first incomplete window, so a cursor never advances
    past a gap. If the time limit was reached, ``unfinished`` holds the withheld pages and the deferred
    requests. ``made`` holds every call made during this read.
    """

    calls: DataFrame
    failures: DataFrame
    unfinished: DataFrame
    made: DataFrame

    @property
    def whole_ranges(self) -> DataFrame:
        """The ``calls``, excluding all pages of any range with a failed window."""
        failed_ranges = self.failures.select(
            *RANGE_KEYS, lit(True).alias("has_hole")
        ).distinct()
        should_keep = isnull("has_hole") | ~_is_valid_page()
        return (
            join_lookup(self.calls, failed_ranges, RANGE_KEYS)
            .filter(should_keep)
            .drop("has_hole")
        )

    @property
    def transactions(self) -> DataFrame:
        """Deduplicated transactions from ``whole_ranges``, in the raw table's schema."""
        responses = self.whole_ranges.withColumn(
            "response_id", struct("from_unix", "page")
        )
        return first_copies(
            decode_statements(responses).filter(has_required_fields())
        ).select(*RAW_SCHEMA.names)


@dataclass(frozen=True)
class StatementReader:
    """Reads statements in time windows, paginating each window from newest to oldest.

    Each request has an ``account_id`` and an inclusive range from ``from_unix`` to ``to_unix``.
    """

    transport: Transport
    page_size: int = PAGE_SIZE
    window_seconds: int = WINDOW_SECONDS
    policy: CallPolicy = field(default_factory=CallPolicy)

    def read(
        self,
        ranges: DataFrame,
        clip: bool = False,
        seconds: float | None = None,
        unfinished: DataFrame | None = None,
        last_calls: DataFrame | None = None,
    ) -> ScanResult:
        """Fetch ``(account_id, start_unix, end_unix)`` ranges, rate limited by ``token_id`` if present.

        The last window extends past the end of its range unless ``clip`` is set. ``seconds`` limits how
        long each task makes calls. To resume an earlier read, pass its ``unfinished`` rows, along with
        ``last_calls`` holding each ``token_id`` and its latest ``called_at`` in epoch seconds.

        The calls run eagerly, once, and the responses are materialized in the shared folder.
        """
        unfinished = (
            empty_frame(ranges.sparkSession, CALLS_SCHEMA)
            if unfinished is None
            else unfinished
        )
        is_deferred = col("problem").eqNullSafe(_DEFERRED)
        requests = self._first_pages(ranges, clip).union(
            unfinished.filter(is_deferred).select(*_REQUESTS_SCHEMA.names)
        )
        if last_calls is not None:
            next_allowed_at = greatest(
                "not_before", col("called_at") + self.policy.token_interval_seconds
            )
            requests = join_lookup(requests, last_calls, ["token_id"]).withColumn(
                "not_before", next_allowed_at
            )
        if "token_id" not in ranges.columns:
            requests = requests.drop("token_id")
        fetch_pages = partial(
            _paginate, self.transport, self.policy, self.page_size, seconds
        )
        sort_keys = ["queued_at", "page", "from_unix", "account_id"]
        results = runtime.materialize(
            map_requests(
                requests,
                fetch_pages,
                CALLS_SCHEMA,
                ["account_id", "from_unix"],
                sort_keys,
            )
        )

        all_results = results.union(unfinished.filter(~is_deferred))
        is_failure = isnotnull("problem") & ~is_deferred
        first_gaps = (
            results.filter(isnotnull("problem"))
            .groupBy(*RANGE_KEYS)
            .agg(
                F.min("from_unix").alias("hole"),
                F.min(when(is_failure, col("from_unix"))).alias("failure"),
            )
        )
        results_with_gaps = join_lookup(
            all_results, runtime.materialize(first_gaps), RANGE_KEYS
        )
        is_withheld = is_deferred | (
            _is_valid_page() & (col("from_unix") >= col("hole")).eqNullSafe(True)
        )
        is_at_or_after_failure = (col("from_unix") >= col("failure")).eqNullSafe(True)
        return ScanResult(
            calls=results_with_gaps.filter(~is_withheld).select(*CALLS_SCHEMA.names),
            failures=results.filter(is_failure).select(
                *RANGE_KEYS, "from_unix", "to_unix", "status", "problem"
            ),
            unfinished=results_with_gaps.filter(
                is_withheld & ~is_at_or_after_failure
            ).select(*CALLS_SCHEMA.names),
            made=results.filter(~is_deferred),
        )

    def _first_pages(self, ranges: DataFrame, clip: bool) -> DataFrame:
        bounds = {"range_start": col("start_unix"), "last_second": col("end_unix") - 1}
        windows = split_into_fetch_windows(
            ranges.withColumns(bounds), self.window_seconds
        ).withColumns(
            {
                "to_unix": least("to_unix", "last_second") if clip else col("to_unix"),
                "page": lit(1),
                "attempt": lit(1),
                "queued_at": lit(float(self.policy.clock.now())),
            }
        )
        return windows.select(
            *(
                column_or_null(windows, column.name, column.dataType)
                for column in _REQUESTS_SCHEMA
            )
        )


def _is_valid_page() -> Column:
    return col("status").eqNullSafe(HTTP_OK) & ~col("problem").eqNullSafe("unusable")


def _paginate(
    transport: Transport,
    policy: CallPolicy,
    page_size: int,
    seconds: float | None,
    requests: Iterator[Request],
) -> Iterator[dict[str, Any]]:
    """Yield one row per call. After a full page, request the window again up to that page's oldest timestamp."""
    caller = Caller(transport, policy, seconds)
    for request, called_at, response, is_final in caller.calls(requests):
        if response is None:
            yield request | {"problem": _DEFERRED}
            continue
        problem = "failed" if is_final and response.status != HTTP_OK else None
        if response.status == HTTP_OK:
            try:
                next_to_unix = _last_time_if_full(response.body, page_size)
            except (ValueError, TypeError, OverflowError):
                problem, next_to_unix = "unusable", None
            if next_to_unix is not None and next_to_unix >= request["to_unix"]:
                problem = "stalled"
            elif next_to_unix is not None:
                caller.add(
                    request
                    | {
                        "to_unix": next_to_unix,
                        "page": request["page"] + 1,
                        "queued_at": called_at,
                    }
                )
        requested_at = datetime.fromtimestamp(called_at, UTC).replace(tzinfo=None)
        yield request | response._asdict() | {
            "requested_at": requested_at,
            "problem": problem,
        }


def _last_time_if_full(body: str | None, page_size: int) -> int | None:
    """Return the oldest timestamp of a full page, or None for a partial page. Raise if the body is malformed."""
    page = json.loads(body)
    if not isinstance(page, list) or not all(isinstance(item, dict) for item in page):
        raise ValueError("not an array of objects")
    if len(page) < page_size:
        return None
    return min(int(item["time"]) for item in page if item.get("time") is not None)
