"""Jobs that record reviewer decisions and manual edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from ledgerline.operators import bulk_edits, edits, review
from ledgerline.operators.skew import join_lookup
from ledgerline.operators.statements import union_batches
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.staging_table import (
    EDIT_ORDER_KEY,
    list_edit_logs,
    edit_order,
    log_edits,
    read_staging,
    rewrite_staging,
)
from ledgerline.plans.tables import Tables
from ledgerline.plans.writes import (
    SOURCE_BOOKMARK_KEY,
    append_if_absent,
    taking_new_rows,
)
from ledgerline.runtime import cached, materialize, run_concurrently
from ledgerline.schemas import (
    BULK_EDITS_SCHEMA,
    PATCHES_SCHEMA,
    REPLIES_SCHEMA,
    STAGING_SCHEMA,
)
from ledgerline.sources.catalog import Load, Namespace

# Next-reviews table properties: the last processed load of staging and of each edit log.
REVIEW_BOOKMARK_KEY = "ledgerline.reviewed_through.{table}"
# Staging table property: the sequence number of the last processed bulk edit.
BULK_EDITS_BOOKMARK_KEY = "ledgerline.bulk_edits_through"


def log_decisions(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Append decisions from new replies to the decision log, making them visible to staging readers."""
    with taking_new_rows(
        namespace, tables.replies, REPLIES_SCHEMA, tables.decision_log
    ) as replies_df:
        load = log_edits(
            namespace,
            tables.decision_log,
            edits.extract_decisions(replies_df).distinct(),
        )
    return build_report("log_decisions", load)


def log_patches(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Append new valid patches to the patch log with typed values, and quarantine invalid ones."""
    with (
        taking_new_rows(
            namespace, tables.patches, PATCHES_SCHEMA, tables.patch_log
        ) as patches_df,
        cached(edits.validate_patches(patches_df)) as validated_df,
    ):
        rejected_df = edits.get_rejected_patches(validated_df)
        loads = run_concurrently(
            namespace.spark,
            lambda: log_edits(
                namespace, tables.patch_log, edits.get_accepted_patches(validated_df)
            ),
            lambda: append_if_absent(
                namespace, tables.rejected_patches, rejected_df, ["seq"]
            ),
        )
    return build_report("log_patches", *loads)


def review_cycle(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Log new decisions, then publish each account's next transaction to review and category ranking.

    Only accounts with new rows or edits since the last cycle are recomputed, in a single pass.
    """
    decisions_report = log_decisions(namespace, tables)
    changed_accounts_df, bookmarks = _get_changed_accounts(namespace, tables)

    def publish(table: str, df: DataFrame) -> Load:
        if changed_accounts_df is not None:
            df = df.unionByName(
                join_lookup(
                    namespace.read(table),
                    changed_accounts_df,
                    ["account_id"],
                    "left_anti",
                )
            )
        return namespace.replace(table, df)

    def publish_review_tables() -> list[Load]:
        staged_df = read_staging(namespace, tables)
        if changed_accounts_df is not None:
            staged_df = join_lookup(
                staged_df, changed_accounts_df, ["account_id"], "left_semi"
            )
        next_items_df, ranking_df = review.get_next_items_and_ranking(staged_df)
        return run_concurrently(
            namespace.spark,
            lambda: publish(
                tables.next_reviews,
                next_items_df.withColumn(
                    "message", review.format_notification(col("dt"))
                ),
            ),
            lambda: publish(tables.category_rankings, ranking_df),
        )

    review_loads, unmatched_load = run_concurrently(
        namespace.spark,
        publish_review_tables,
        lambda: _refresh_unmatched_edits(
            namespace, tables.decision_log, tables.unmatched_decisions, tables
        ),
    )
    namespace.set_properties(tables.next_reviews, bookmarks)
    metrics = (
        {}
        if changed_accounts_df is None
        else {"changed_accounts": changed_accounts_df.count()}
    )
    return build_report(
        "review_cycle", decisions_report, *review_loads, unmatched_load, **metrics
    )


def _get_changed_accounts(
    namespace: Namespace, tables: Tables
) -> tuple[DataFrame | None, dict[str, str]]:
    """Return the accounts staged or edited since the last cycle (None means all) and the new bookmarks."""
    if not namespace.exists(tables.staging):
        return None, {}
    properties = namespace.properties(tables.next_reviews)
    order_name = edit_order(namespace, tables).name
    bookmark_keys = {
        name: REVIEW_BOOKMARK_KEY.format(table=name)
        for name in (tables.staging, *list_edit_logs(namespace, tables))
    }
    increments = {
        key: namespace.read_since(name, properties.get(key))
        for name, key in bookmark_keys.items()
    }
    bookmarks = {key: increment.bookmark for key, increment in increments.items()} | {
        EDIT_ORDER_KEY: order_name
    }
    staging_increment, *log_increments = increments.values()
    if staging_increment.is_whole or properties[EDIT_ORDER_KEY] != order_name:
        return None, bookmarks
    edited_ids_df = union_batches(
        *(increment.rows.select("trn_id") for increment in log_increments)
    ).distinct()
    edited_df = join_lookup(
        namespace.read(tables.staging, STAGING_SCHEMA),
        edited_ids_df,
        ["trn_id"],
        "left_semi",
    )
    return (
        materialize(
            edited_df.select("account_id")
            .union(staging_increment.rows.select("account_id"))
            .distinct()
        ),
        bookmarks,
    )


def apply_patches(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Log valid patches and record those with no matching staged transaction."""
    patches_report = log_patches(namespace, tables)
    unmatched_load = _refresh_unmatched_edits(
        namespace, tables.patch_log, tables.unmatched_patches, tables
    )
    return build_report("apply_patches", patches_report, unmatched_load)


def _refresh_unmatched_edits(
    namespace: Namespace, log_table: str, target_table: str, tables: Tables
) -> Load:
    """Check new and previously unmatched edits against staging. Matched edits are not rechecked."""
    increment = namespace.read_since(
        log_table, namespace.properties(target_table).get(SOURCE_BOOKMARK_KEY)
    )
    candidates_df = (
        increment.rows
        if increment.is_whole
        else union_batches(increment.rows, namespace.read(target_table))
    )
    unmatched_df = edits.find_unmatched_edits(
        candidates_df, namespace.read_or_empty(tables.staging, STAGING_SCHEMA)
    )
    return namespace.replace(
        target_table, unmatched_df, properties={SOURCE_BOOKMARK_KEY: increment.bookmark}
    )


def apply_bulk_edits(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Rewrite staging with the conditional bulk edits that have not been applied yet.

    These edits are not necessarily idempotent, so the last sequence number is committed atomically
    with the rows.
    """
    requests_df = namespace.read(tables.bulk_edits, BULK_EDITS_SCHEMA)
    if (
        last_processed_seq := namespace.properties(tables.staging).get(
            BULK_EDITS_BOOKMARK_KEY
        )
    ) is not None:
        requests_df = requests_df.filter(col("seq") > int(last_processed_seq))
    with cached(bulk_edits.validate_bulk_edits(requests_df)) as validated_df:
        max_seq = validated_df.agg(F.max("seq")).first()[0]
        if max_seq is None:
            return build_report("apply_bulk_edits")
        is_valid = col("reason").isNull()
        rejected_df = validated_df.filter(~is_valid).select(
            *BULK_EDITS_SCHEMA.names, "reason"
        )
        rejected_load = append_if_absent(
            namespace, tables.rejected_bulk_edits, rejected_df, ["seq"]
        )
        staging_load = rewrite_staging(
            namespace,
            lambda df: bulk_edits.apply_bulk_edits(df, validated_df.filter(is_valid)),
            tables,
            properties={BULK_EDITS_BOOKMARK_KEY: max_seq},
            observe={"edited_rows": count_if(col("edits_applied") > 0)},
        )
    return build_report(
        "apply_bulk_edits", rejected_load, staging_load, **staging_load.observed
    )
