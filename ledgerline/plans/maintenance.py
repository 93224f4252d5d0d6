"""Maintenance jobs that build cleaned tables from the raw table and compact small loads."""

from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count_if

from ledgerline.functions.times import month_start_epoch
from ledgerline.operators import quality, sketches, statements
from ledgerline.operators.versions import RAW_VALUE_COLUMNS, current_transactions
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.tables import Tables
from ledgerline.runtime import cached, run_concurrently
from ledgerline.schemas import RAW_CORE_SCHEMA, RESPONSES_SCHEMA, SchemaError
from ledgerline.sources.catalog import Namespace

MERGED_COLUMNS = (*RAW_VALUE_COLUMNS, "hold")


def compact_raw(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Write the latest row per transaction, with all raw columns, partitioned by month."""
    # Rebalancing keeps the file count per month low while still splitting large months across tasks.
    deduplicated_df = quality.deduplicate_transactions(namespace.read(tables.raw)).hint(
        "rebalance", "month"
    )
    return build_report(
        "compact_raw",
        namespace.replace(tables.compacted, deduplicated_df, partition_by="month"),
    )


def upsert_statement_rows(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Write the current transactions by upserting newly fetched versions over the stored ones."""
    target_df = current_transactions(namespace.read(tables.raw), *MERGED_COLUMNS)
    decoded_df = statements.decode_statements(
        namespace.read(tables.responses, RESPONSES_SCHEMA)
    )
    fetched_df = decoded_df.filter(statements.has_required_fields()).select(
        "response_id", "position", *target_df.columns
    )
    merged_df = quality.upsert_transactions(
        target_df, statements.deduplicate_keep_latest(fetched_df)
    )
    metrics = {
        change_type: count_if(col("change") == change_type)
        for change_type in quality.CHANGE_TYPES
    }
    load = namespace.replace(tables.current, merged_df, observe=metrics)
    return build_report("upsert_statement_rows", load, **load.observed)


def validate_raw(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Split raw deliveries into valid and rejected tables, and count each data quality issue."""
    is_valid = F.size("problems") == 0
    metrics = {
        issue: count_if(array_contains("problems", issue))
        for issue in quality.QUALITY_ISSUES
    }
    with cached(
        quality.validate_deliveries(namespace.read(tables.raw))
    ) as validated_df:
        valid_load, rejected_load = run_concurrently(
            namespace.spark,
            lambda: namespace.replace(
                tables.sound_deliveries,
                validated_df.filter(is_valid).drop("copies", "problems"),
            ),
            lambda: namespace.replace(
                tables.rejected_deliveries,
                validated_df.filter(~is_valid),
                observe=metrics,
            ),
        )
    return build_report(
        "validate_raw", valid_load, rejected_load, **rejected_load.observed
    )


def sketch_activity(
    namespace: Namespace, since: int | None = None, tables: Tables = Tables()
) -> Report:
    """Write mergeable monthly sketches, starting from the month of ``since`` if given."""
    raw_df = namespace.read(tables.raw, RAW_CORE_SCHEMA)
    if since is not None:
        raw_df = raw_df.filter(col("time") >= month_start_epoch(since))
    sketches_df = sketches.build_monthly_sketches(raw_df)
    return build_report(
        "sketch_activity",
        namespace.replace_partitions(tables.activity_sketches, sketches_df, "period"),
    )


def merge_loads(
    namespace: Namespace, name: str, small_bytes: int = 128 << 20, keep_newest: int = 10
) -> Report:
    """Compact each group of consecutive small loads in a table into one load with well-sized files.

    Concurrent appends are safe. Groups never span a bookmark stored on any table in the namespace,
    so incremental readers do not need a full reload. The newest loads are excluded because a running
    job may be about to bookmark one, or a stream may be about to replay one.
    """
    if not namespace.takes_loads(name):
        raise SchemaError(f"{name} is not split into loads")
    load_sizes = list(namespace.load_sizes(name).items())
    bookmarks = {
        value
        for table in namespace.tables()
        for value in namespace.properties(table).values()
    }
    groups = [[]]
    for load, size in load_sizes[: max(len(load_sizes) - keep_newest, 0)]:
        if size < small_bytes:
            groups[-1].append(load)
        if size >= small_bytes or load.bookmark in bookmarks:
            groups.append([])
    groups = [group for group in groups if len(group) > 1]
    return build_report(
        "merge_loads",
        *(namespace.merge(name, groups) if groups else []),
        merged_loads=sum(map(len, groups)),
    )
