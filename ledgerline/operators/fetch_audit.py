"""Fetch completeness and health audits based on the log of bank API calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    struct,
    try_element_at,
    when,
)

from ledgerline.functions.columns import coalesce_zero
from ledgerline.functions.times import epoch_seconds, to_epoch_decimal
from ledgerline.operators.skew import join_salted
from ledgerline.operators.statements import (
    HTTP_OK,
    PAGE_SIZE,
    HTTP_TOO_MANY_REQUESTS,
    with_parsed_objects,
)
from ledgerline.operators.timeline import Timeline, running_max, running_sum
from ledgerline.runtime import materialize
from ledgerline.schemas import TIMESTAMP_NTZ, LONG, STRING, schema

# The bank API's rate limit is one call per minute per token.
CALL_INTERVAL_SECONDS = 61

FAILURE_RUNS_SCHEMA = schema(
    account_id=STRING,
    first_response_id=LONG,
    started_at=TIMESTAMP_NTZ,
    failures=LONG,
    recovered_at=TIMESTAMP_NTZ,
)


def _is_successful_response() -> Column:
    return col("objects").isNotNull()


def page_chains(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Summarize page counts and the pagination outcome for each fetch window of each run.

    ``outcome`` is ``complete`` if the last page is not full, ``stalled`` if it is full and lies
    within the last requested second, ``broken`` if it is any other full page, and ``failed`` if
    there are no pages.
    """
    size = array_size("objects")
    outcome = (
        when(size < page_size, "complete")
        .when(try_element_at("objects", lit(-1))["time"] == col("to_unix"), "stalled")
        .otherwise("broken")
    )
    page = when(
        _is_successful_response(),
        struct("response_id", size.alias("size"), outcome.alias("ending")),
    )
    window_keys = ["run_id", "account_id", "from_unix"]
    object_ids = (
        with_parsed_objects(responses, "id", "time")
        .select(*window_keys, page.alias("page"), "objects.id")
        .select(*window_keys, "page", posexplode_outer("id").alias("index", "id"))
        # Keep the page only on its first exploded row so that it is counted once.
        .withColumn("page", when(coalesce_zero("index") == 0, col("page")))
    )
    return object_ids.groupBy(*window_keys).agg(
        count("page").alias("pages"),
        count_if(col("page.size") >= page_size).alias("full_pages"),
        count("index").alias("objects"),
        count_distinct("id").alias("distinct_ids"),
        coalesce(max_by("page.ending", "page.response_id"), lit("failed")).alias(
            "outcome"
        ),
    )


def coverage_gaps(
    responses: DataFrame, page_size: int = PAGE_SIZE, leading: bool = False
) -> DataFrame:
    """Find the time ranges between an account's fetches that no page covered.

    A page covers its requested range up to the request time. A full page only guarantees coverage
    after its oldest transaction. With ``leading``, any requested range before an account's first
    covered second is also reported as a gap.
    """
    after_oldest = array_min("objects.time") + 1
    covered_from = (
        when(array_size("objects") < page_size, col("from_unix"))
        .when(after_oldest.isNotNull(), greatest("from_unix", after_oldest))
        .alias("from_unix")
    )
    covered_to = least("to_unix", epoch_seconds("requested_at")).alias("to_unix")
    covered_ranges = (
        with_parsed_objects(responses.filter(col("status") == HTTP_OK), "time")
        .select("account_id", "response_id", covered_from, covered_to)
        .filter(col("from_unix") <= col("to_unix"))
    )
    if leading:
        sentinel_unix = F.min("from_unix") - 1
        covered_ranges = covered_ranges.union(
            responses.groupBy("account_id").agg(
                F.min("response_id"), sentinel_unix, sentinel_unix
            )
        )
    with_max_end = Timeline(
        responses, ["account_id"], ["from_unix", "response_id"]
    ).scan(covered_ranges, reach=running_max("to_unix", include_own=False))
    return with_max_end.select(
        "account_id",
        (col("reach") + 1).alias("gap_from"),
        (col("from_unix") - 1).alias("gap_to"),
        (col("from_unix") - col("reach") - 1).alias("seconds"),
    ).filter(col("seconds") > 0)


def fetch_health(
    responses: DataFrame,
    cursors: DataFrame,
    interval_seconds: int = CALL_INTERVAL_SECONDS,
) -> DataFrame:
    """Count call outcomes and violations of the per-owner rate limit for each UTC day.

    An account with no known owner is treated as its own owner.
    """
    calls = with_parsed_objects(responses).select(
        "account_id",
        "response_id",
        "requested_at",
        "status",
        _is_successful_response().alias("is_page"),
    )
    owners = cursors.select("account_id", "owner_id")
    calls = join_salted(calls, owners, ["account_id"], like=responses).withColumn(
        "lone_account", when(col("owner_id").isNull(), col("account_id"))
    )
    calls = materialize(calls)
    calls = Timeline(
        calls, ["owner_id", "lone_account"], ["requested_at", "response_id"]
    ).scan(calls, previous_at=running_max("requested_at", include_own=False))
    elapsed_seconds = to_epoch_decimal("requested_at") - to_epoch_decimal("previous_at")
    status = col("status")
    return calls.groupBy(col("requested_at").cast("date").alias("day")).agg(
        count("*").alias("calls"),
        count_if("is_page").alias("usable"),
        count_if((status == HTTP_OK) & ~col("is_page")).alias("bad_body"),
        count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        count_if(status.isNull() | ~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS)).alias(
            "failed"
        ),
        count_if(elapsed_seconds < interval_seconds).alias("too_soon"),
    )


def find_failure_runs(responses: DataFrame, open_runs: DataFrame) -> DataFrame:
    """Find each account's runs of consecutive failed calls, extending any earlier ``open_runs``.

    ``recovered_at`` is the time of the successful call that ended a run, or null while it is open.
    """
    calls = responses.select(
        "account_id",
        "response_id",
        "requested_at",
        (~col("status").eqNullSafe(HTTP_OK)).cast("long").alias("failures"),
    ).union(
        open_runs.select("account_id", "first_response_id", "started_at", "failures")
    )
    is_success = col("failures") == 0
    # Gaps and islands: a run and the success that ends it have the same number of preceding successes.
    with_run_ids = Timeline(calls, ["account_id"], ["response_id"]).scan(
        calls, run=running_sum(when(is_success, 1), include_own=False)
    )
    return (
        with_run_ids.groupBy("account_id", "run")
        .agg(
            F.min("response_id").alias("first_response_id"),
            min_by("requested_at", "response_id").alias("started_at"),
            F.sum("failures").alias("failures"),
            F.max(when(is_success, col("requested_at"))).alias("recovered_at"),
        )
        .filter(col("failures") > 0)
        .drop("run")
    )
