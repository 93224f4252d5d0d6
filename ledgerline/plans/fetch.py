"""Fetch statements from the bank API and land them in the responses table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, min_by, xxhash64
from pyspark.sql.types import DoubleType

from ledgerline.functions.columns import coalesce_zero
from ledgerline.functions.times import to_epoch_decimal, resolve_as_of
from ledgerline.operators.cursors import get_backfill_ranges
from ledgerline.operators.fetch_audit import coverage_gaps
from ledgerline.operators.skew import join_lookup
from ledgerline.operators.timeline import Timeline, running_row_number
from ledgerline.plans.ingest import get_initial_cursor, store_responses
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.tables import Tables
from ledgerline.plans.writes import append_if_absent
from ledgerline.runtime import materialize, run_concurrently
from ledgerline.schemas import (
    CURSORS_SCHEMA,
    LONG,
    RESPONSES_SCHEMA,
    STRING,
    empty_frame,
    schema,
)
from ledgerline.sources.bank import (
    CALLS_SCHEMA,
    RANGE_KEYS,
    ScanResult,
    StatementReader,
)
from ledgerline.sources.catalog import Load, Namespace

# Time budget for API calls per poll, leaving the rest of the minute for ingestion and staging.
CALL_SECONDS = 30

# Responses table properties: a load bookmark and the maximum response id up to that load.
RESPONSE_ID_BOOKMARK_KEY = "ledgerline.numbered_through"
LAST_RESPONSE_ID_KEY = "ledgerline.last_response_id"

_LAST_CALLS_SCHEMA = schema(token_id=STRING, called_at=DoubleType())
_FETCHED_BY_SCHEMA = schema(account_id=STRING, id=STRING, response_id=LONG)
_MIN_UNIX_TIME = -(2**63)


def track_account(
    namespace: Namespace,
    account_id: str,
    owner_id: int,
    start_unix: int = 0,
    tables: Tables = Tables(),
) -> Report:
    """Register an account for fetching from ``start_unix`` (default: the start of the month).

    An account that is already tracked keeps its cursor. To add accounts in bulk, append them to the
    cursor table.
    """
    cursor_df = namespace.spark.createDataFrame(
        [(account_id, owner_id, start_unix)], CURSORS_SCHEMA
    )
    return build_report(
        "track_account",
        append_if_absent(namespace, tables.cursors, cursor_df, ["account_id"]),
    )


def fetch_statements(
    namespace: Namespace,
    reader: StatementReader,
    as_of: int | None = None,
    tables: Tables = Tables(),
    call_seconds: int | None = None,
) -> Report:
    """Fetch each account's statement from its cursor up to ``as_of`` (default: now).

    Results are appended to the responses table, which ``ingest_transactions`` reads. For each account,
    only the windows before the first incomplete one are written. If ``call_seconds`` is set, API calls
    stop after that many seconds and the next run resumes each account where it left off.
    """
    as_of = resolve_as_of(as_of)
    unfinished_df = namespace.read_or_empty(tables.open_fetches, CALLS_SCHEMA)
    in_progress_df = unfinished_df.select("account_id").distinct()
    idle_df = join_lookup(
        namespace.read(tables.cursors, CURSORS_SCHEMA),
        in_progress_df,
        ["account_id"],
        "left_anti",
    )
    ranges_df = get_backfill_ranges(idle_df, get_initial_cursor(as_of), as_of)
    scan, metadata_loads = _fetch(
        namespace,
        reader,
        ranges_df,
        tables,
        seconds=call_seconds,
        unfinished=unfinished_df,
    )
    responses_load = namespace.append(
        tables.responses,
        _assign_response_ids(namespace, scan.calls, tables).select(
            *RESPONSES_SCHEMA.names
        ),
    )
    # Save open fetches last: an interruption here repeats some calls, but the reverse order would lose pages.
    return build_report(
        "fetch_statements",
        *metadata_loads,
        responses_load,
        namespace.replace(tables.open_fetches, scan.unfinished),
    )


def refetch_gaps(
    namespace: Namespace, reader: StatementReader, tables: Tables = Tables()
) -> Report:
    """Backfill transactions for the time ranges that no previous API call covered.

    Gaps lie before their account's cursor, so regular ingestion skips them. Cursors are unchanged, and
    ``stage_late_rows`` loads the rows into staging. Each gap is filled completely or not at all. The job
    also publishes each gap's outcome and the source gap of each stored transaction.
    """
    gaps_df = materialize(
        coverage_gaps(
            namespace.read(tables.responses, RESPONSES_SCHEMA),
            reader.page_size,
            leading=True,
        )
    )
    owners_df = namespace.read_or_empty(tables.cursors, CURSORS_SCHEMA).select(
        "account_id", "owner_id"
    )
    bounds = {"start_unix": col("gap_from"), "end_unix": col("gap_to") + 1}
    ranges_df = join_lookup(gaps_df.withColumns(bounds), owners_df, ["account_id"])
    scan, metadata_loads = _fetch(namespace, reader, ranges_df, tables, clip=True)

    calls_df = materialize(_assign_response_ids(namespace, scan.whole_ranges, tables))
    responses_df = calls_df.select(*RESPONSES_SCHEMA.names)
    progress = store_responses(
        namespace,
        responses_df,
        empty_frame(namespace.spark, CURSORS_SCHEMA),
        _MIN_UNIX_TIME,
        tables,
    )
    ingest_report = build_report("store_gaps", *progress.loads)
    inserted_df = namespace.read_loads(
        tables.raw, ingest_report.load_ids(tables.raw), _FETCHED_BY_SCHEMA
    )
    outcomes_report = _publish_outcomes(
        namespace, gaps_df, calls_df, scan.failures, inserted_df, tables
    )
    # Appending the responses marks the gaps as covered, so their transactions must be stored first.
    return build_report(
        "refetch_gaps",
        *metadata_loads,
        ingest_report,
        outcomes_report,
        namespace.append(tables.responses, responses_df),
    )


def _publish_outcomes(
    namespace: Namespace,
    gaps_df: DataFrame,
    calls_df: DataFrame,
    failures_df: DataFrame,
    inserted_df: DataFrame,
    tables: Tables,
) -> Report:
    gap_keys = ["account_id", "gap_from"]
    response_gaps_df = calls_df.select("response_id", *RANGE_KEYS).toDF(
        "response_id", *gap_keys
    )
    response_gaps_df = join_lookup(response_gaps_df, gaps_df, gap_keys).select(
        "response_id", "gap_from", "gap_to"
    )
    refetched_load = namespace.replace(
        tables.refetched,
        inserted_df.join(response_gaps_df, "response_id").drop("response_id"),
    )

    row_counts_df = namespace.read(tables.refetched).groupBy(*gap_keys).count()
    errors_df = (
        failures_df.groupBy(*RANGE_KEYS)
        .agg(min_by("problem", "from_unix"))
        .toDF(*gap_keys, "problem")
    )
    outcome_cols = {
        "outcome": coalesce("problem", lit("filled")),
        "rows_written": coalesce_zero("count"),
    }
    outcomes_df = (
        gaps_df.join(row_counts_df, gap_keys, "left")
        .join(errors_df, gap_keys, "left")
        .withColumns(outcome_cols)
    )
    metrics = {
        f"{name}_gaps": count_if(col("outcome") == name)
        for name in ("filled", "stalled", "failed")
    }
    outcomes_load = namespace.replace(
        tables.refetched_gaps, outcomes_df.drop("count", "problem"), observe=metrics
    )
    return build_report(
        "gap_outcomes", refetched_load, outcomes_load, **outcomes_load.observed
    )


def _fetch(
    namespace: Namespace,
    reader: StatementReader,
    ranges_df: DataFrame,
    tables: Tables,
    **options: object,
) -> tuple[ScanResult, list[Load]]:
    """Call the bank API, then record the failures and each token's last call time.

    All accounts of an owner share one token, identified by the owner id.
    """
    last_calls_df = namespace.read_or_empty(tables.token_calls, _LAST_CALLS_SCHEMA)
    token_id = coalesce(col("owner_id").cast("string"), "account_id")
    scan = reader.read(
        ranges_df.withColumn("token_id", token_id), last_calls=last_calls_df, **options
    )
    call_times_df = last_calls_df.union(
        scan.made.select("token_id", to_epoch_decimal("requested_at").cast("double"))
    )
    updated_calls_df = call_times_df.groupBy("token_id").agg(
        F.max("called_at").alias("called_at")
    )
    return scan, run_concurrently(
        namespace.spark,
        lambda: namespace.replace(tables.token_calls, updated_calls_df),
        lambda: namespace.replace(tables.fetch_failures, scan.failures),
    )


def _assign_response_ids(
    namespace: Namespace, calls_df: DataFrame, tables: Tables
) -> DataFrame:
    """Assign sequential response ids after the current maximum, along with request and run ids."""
    last_id = _get_last_response_id(namespace, tables)
    order_by = ["requested_at", "account_id", "from_unix", "page", "attempt"]
    numbered_df = Timeline(calls_df, [], order_by).scan(
        calls_df, number=running_row_number()
    )
    return numbered_df.withColumns(
        {
            "response_id": col("number") + last_id,
            "request_id": xxhash64("queued_at", "account_id", "from_unix", "page"),
            "run_id": lit(last_id + 1).cast("long"),
        }
    )


def _get_last_response_id(namespace: Namespace, tables: Tables) -> int:
    """Return the maximum response id, scanning only loads after the bookmark and then advancing it."""
    if not namespace.exists(tables.responses):
        return 0
    properties = namespace.properties(tables.responses)
    increment = namespace.read_since(
        tables.responses, properties.get(RESPONSE_ID_BOOKMARK_KEY)
    )
    last_id = max(
        increment.rows.agg(coalesce_zero(F.max("response_id"))).first()[0],
        int(properties.get(LAST_RESPONSE_ID_KEY, 0)),
    )
    namespace.set_properties(
        tables.responses,
        {RESPONSE_ID_BOOKMARK_KEY: increment.bookmark, LAST_RESPONSE_ID_KEY: last_id},
    )
    return last_id
