"""Publish read-only analyses as tables in the namespace."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerline.models.anomalies import unusual_payments
from ledgerline.operators import (
    cursors,
    edits,
    fetch_audit,
    matching,
    quality,
    review,
    review_activity,
    rules,
    schema_drift,
    sketches,
    spelling,
    spending,
    staging,
)
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.staging_table import read_staging
from ledgerline.plans.tables import Tables
from ledgerline.sources.catalog import Namespace

# Input name for staging with all logged edits applied. Every other input is a field of ``Tables``.
EDITED_STAGING = "edited staging"


class Analysis(NamedTuple):
    """A DataFrame transformation and its input tables."""

    compute: Callable[..., DataFrame]
    inputs: list[str]


ANALYSES = {
    # Fetching and loading
    "statement_pagination": Analysis(fetch_audit.page_chains, ["responses"]),
    "fetch_coverage_gaps": Analysis(fetch_audit.coverage_gaps, ["responses"]),
    "fetch_health": Analysis(fetch_audit.fetch_health, ["responses", "cursors"]),
    "undeclared_statement_keys": Analysis(schema_drift.undeclared_keys, ["responses"]),
    "cursor_audit": Analysis(cursors.audit_cursors, ["cursors", "raw", "staging"]),
    "load_counts": Analysis(quality.load_counts, ["raw"]),
    "approx_ingest_lag": Analysis(sketches.ingest_lag, ["raw"]),
    "balance_breaks": Analysis(quality.balance_breaks, ["raw"]),
    "hold_settlements": Analysis(quality.hold_settlements, ["raw"]),
    # Staging and its rules
    "staging_high_water": Analysis(staging.high_water_report, ["raw", "staging"]),
    "reconcile_raw_and_staging": Analysis(quality.reconcile, ["raw", "staging"]),
    "code_coverage": Analysis(rules.code_coverage, ["raw", "dictionary_en", "rules"]),
    "rule_change_impact": Analysis(
        rules.rule_change_impact, ["raw", "rules", "dimension_files"]
    ),
    "dictionary_change_impact": Analysis(
        rules.dictionary_change_impact, ["raw", "dictionary_en", "dimension_files"]
    ),
    "stage_with_rules_in_force": Analysis(
        rules.categorize_as_loaded, ["raw", "dimension_files", "rules"]
    ),
    # Review
    "oldest_pending": Analysis(review.oldest_pending, [EDITED_STAGING]),
    "category_ranking": Analysis(review.category_ranking, [EDITED_STAGING]),
    "review_queue": Analysis(review.review_queue, [EDITED_STAGING]),
    "reuse_past_decisions": Analysis(review_activity.precedents, [EDITED_STAGING]),
    "approx_frequent_pending": Analysis(sketches.frequent_pending, [EDITED_STAGING]),
    "merchant_name_groups": Analysis(spelling.name_groups, [EDITED_STAGING]),
    "unusual_transactions": Analysis(unusual_payments, [EDITED_STAGING]),
    "category_history": Analysis(
        edits.category_history, ["staging", "replies", "patches"]
    ),
    "review_backlog": Analysis(review_activity.backlog, ["staging", "replies"]),
    "review_turnaround": Analysis(review_activity.turnaround, ["staging", "replies"]),
    "review_sessions": Analysis(review_activity.sessions, ["replies"]),
    # Spending
    "monthly_category_spend": Analysis(
        spending.monthly_category_spend, [EDITED_STAGING]
    ),
    "merchant_group_totals": Analysis(spending.merchant_group_totals, [EDITED_STAGING]),
    "approx_spend_quantiles": Analysis(sketches.spend_quantiles, [EDITED_STAGING]),
    "daily_balances": Analysis(spending.daily_balances, ["raw"]),
    "rolling_spend": Analysis(spending.rolling_spend, ["raw"]),
    "top_merchants": Analysis(spending.top_merchants, ["raw"]),
    "foreign_currency_spend": Analysis(spending.foreign_currency_spend, ["raw"]),
    "owner_cash_flow": Analysis(spending.owner_cash_flow, ["raw", "cursors"]),
    "recurring_payments": Analysis(matching.recurring_payments, ["raw"]),
    "double_charges": Analysis(matching.double_charges, ["raw"]),
    "refund_matching": Analysis(matching.match_refunds, ["raw"]),
    "transfer_matching": Analysis(matching.match_transfers, ["raw", "cursors"]),
    "transfer_networks": Analysis(matching.transfer_networks, ["raw"]),
}


def publish_analysis(
    namespace: Namespace, analysis: str, tables: Tables = Tables()
) -> Report:
    """Run an analysis on the namespace's tables and overwrite the table of the same name."""
    compute, inputs = ANALYSES[analysis]
    input_dfs = (
        (
            read_staging(namespace, tables)
            if name == EDITED_STAGING
            else namespace.read(getattr(tables, name))
        )
        for name in inputs
    )
    return build_report(
        "publish_analysis", namespace.replace(analysis, compute(*input_dfs))
    )
