"""Scheduled pipelines that orchestrate the other jobs."""

from ledgerline.functions.times import resolve_as_of
from ledgerline.operators.edits import EditOrder
from ledgerline.operators.staging import StagingOptions
from ledgerline.plans import ingest
from ledgerline.plans.dimensions import refresh_dimensions
from ledgerline.plans.fetch import CALL_SECONDS, fetch_statements
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.review import log_decisions, log_patches
from ledgerline.plans.staging import stage_transactions
from ledgerline.plans.staging_table import set_edit_order
from ledgerline.plans.tables import Tables
from ledgerline.sources.bank import StatementReader
from ledgerline.sources.catalog import Namespace


def ingest_and_stage(
    namespace: Namespace,
    as_of: int | None = None,
    tables: Tables = Tables(),
    options: StagingOptions = StagingOptions(),
    most_time_drift: int | None = None,
) -> Report:
    """Run the regular incremental load: ingest, then stage the accounts whose cursor advanced.

    Cursors are saved last, so after an interruption the next run detects the same updated accounts
    and finishes staging them.
    """
    progress = ingest.store_new_responses(namespace, as_of, tables, most_time_drift)
    if progress is None:
        return build_report("ingest_and_stage")
    updated_df = progress.cursors.filter("moved")
    staging_reports = (
        []
        if updated_df.isEmpty()
        else [stage_transactions(namespace, tables, options, updated_df)]
    )
    cursors_load = ingest.save_cursors(namespace, progress, tables)
    return build_report(
        "ingest_and_stage", *progress.loads, *staging_reports, cursors_load
    )


def poll_bank(
    namespace: Namespace,
    reader: StatementReader,
    as_of: int | None = None,
    tables: Tables = Tables(),
    options: StagingOptions = StagingOptions(),
    most_time_drift: int | None = None,
    call_seconds: int | None = CALL_SECONDS,
) -> Report:
    """Fetch new statement rows from the bank for up to ``call_seconds``, then ingest and stage them.

    An account that needs more calls than its token's rate limit allows in that time resumes in the
    next poll, without blocking other accounts.
    """
    as_of = resolve_as_of(as_of)
    fetch_report = fetch_statements(namespace, reader, as_of, tables, call_seconds)
    return build_report(
        "poll_bank",
        fetch_report,
        ingest_and_stage(namespace, as_of, tables, options, most_time_drift),
    )


def catch_up(
    namespace: Namespace,
    as_of: int | None = None,
    tables: Tables = Tables(),
    options: StagingOptions = StagingOptions(),
) -> Report:
    """Refresh the dimensions, ingest, stage every account, then record decisions and patches.

    Each step is idempotent, so an interrupted run can be resumed by rerunning it. Backlogged decisions
    and patches are ordered by timestamp, and staging continues to use that order.
    """
    reports = [
        refresh_dimensions(namespace, tables),
        ingest.ingest_transactions(namespace, as_of, tables),
        stage_transactions(namespace, tables, options),
    ]
    set_edit_order(namespace, EditOrder.TIME, tables)
    return build_report(
        "catch_up",
        *reports,
        log_decisions(namespace, tables),
        log_patches(namespace, tables)
    )
