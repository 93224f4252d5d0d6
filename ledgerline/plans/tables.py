"""The names of the tables in a namespace."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Tables:
    """Table names passed to every job. Override defaults as needed, e.g. ``Tables(staging="ledger")``."""

    # External inputs.
    responses: str = "statement_responses"
    dimension_files: str = "dimension_files"
    replies: str = "review_replies"
    patches: str = "trn_patches"
    bulk_edits: str = "bulk_edits"
    legacy_databases: str = "legacy_databases"
    legacy_raw: str = "legacy_raw"
    legacy_staging: str = "legacy_staging"

    # Core ledger tables.
    cursors: str = "account_cursors"
    raw: str = "raw_transactions"
    raw_index: str = "raw_transaction_ids"
    waiting: str = "waiting_transactions"
    staging: str = "stg_transactions"
    staging_view: str = "current_staging"
    staging_marks: str = "staging_marks"
    dictionary_en: str = "mcc_en"
    dictionary_ua: str = "mcc_ua"
    rules: str = "mcc_handling"
    decision_log: str = "decision_log"
    patch_log: str = "patch_log"

    # Fetch state persisted between polls.
    token_calls: str = "last_token_calls"
    open_fetches: str = "open_fetches"

    # Quarantined and excluded records, with reasons.
    fetch_failures: str = "fetch_failures"
    rejected_responses: str = "rejected_responses"
    rejected_editions: str = "rejected_editions"
    rejected_files: str = "rejected_files"
    unreadable_rule_cells: str = "unreadable_rule_cells"
    rejected_deliveries: str = "rejected_deliveries"
    rejected_imports: str = "rejected_imports"
    superseded_databases: str = "superseded_databases"
    rejected_patches: str = "rejected_patches"
    rejected_bulk_edits: str = "rejected_bulk_edits"
    unmatched_decisions: str = "unmatched_decisions"
    unmatched_patches: str = "unmatched_patches"
    late_rows: str = "late_rows"

    # Outputs for users and downstream systems.
    next_reviews: str = "next_reviews"
    category_rankings: str = "category_rankings"
    overall_ranking: str = "overall_category_ranking"
    notices: str = "review_notices"
    open_notices: str = "open_notices"
    refetched_gaps: str = "refetched_gaps"
    refetched: str = "refetched_transactions"
    reminders: str = "review_reminders"
    sound_deliveries: str = "sound_deliveries"
    compacted: str = "compacted_transactions"
    current: str = "current_transactions"
    rule_history: str = "rule_history"
    proposed_rules: str = "proposed_rules"
    daily_spend: str = "daily_spend"
    outages: str = "fetch_outages"
    activity_sketches: str = "activity_sketches"
    category_model: str = "category_model"
    category_predictions: str = "category_predictions"
    segments: str = "segment_profiles"
    account_segments: str = "account_segments"
    forecasts: str = "spend_forecasts"
    merchants: str = "merchants"
    merchant_aliases: str = "merchant_aliases"

    # Streaming state persisted between micro-batches.
    stream_starts: str = "stream_starts"
    delivery_marks: str = "stream_delivery_marks"
    open_failure_runs: str = "stream_open_failure_runs"
    open_review_events: str = "stream_open_review_events"
    decision_times: str = "stream_decision_times"
    noticeable_rows: str = "stream_noticeable_rows"
    open_notice_rows: str = "stream_open_notice_rows"

    def dictionary(self, language: str) -> str:
        """Return the MCC dictionary table name for a language (``en`` or ``ua``)."""
        return {"en": self.dictionary_en, "ua": self.dictionary_ua}[language]
