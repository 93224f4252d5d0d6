"""Incrementally maintain the open notices from staged rows, decisions and patches.

For each transaction, the state store holds only the latest edit to each column that a notice depends on,
and emits those edits in every batch that affects the transaction. Edits only overwrite values, so rows
that are already open need no further lookup. A batch scans previously received rows only when a patch
reopens a transaction for review.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import edits
from ledgerline.operators.edits import EditOrder
from ledgerline.operators.review import (
    NOTIFICATION_COLUMNS,
    is_pending,
    format_notification,
)
from ledgerline.operators.skew import join_lookup
from ledgerline.operators.statements import union_batches
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.tables import Tables
from ledgerline.plans.writes import upsert_periods
from ledgerline.schemas import BOOLEAN, STRING, schema
from ledgerline.sources.catalog import Namespace
from ledgerline.streaming.review import FEED_POLL_SECONDS
from ledgerline.streaming.runner import StreamOptions, start_stream

OPEN_NOTICES_SCHEMA = schema(
    account_id=STRING, trn_id=STRING, message=STRING, reopened=BOOLEAN
)

_EDITABLE_COLUMNS = (*NOTIFICATION_COLUMNS, "handle_marker")
_STATE_COLUMNS = ("account_id", "trn_id", *_EDITABLE_COLUMNS, "reopened")


def start_open_notices(
    staged: DataFrame,
    replies: DataFrame,
    patches: DataFrame,
    namespace: Namespace,
    tables: Tables = Tables(),
    buckets: int = 16,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain open notices for exactly the rows that are pending after applying all edits so far.

    Rows and edits may be out of order, arbitrarily late or duplicated; edits are applied in event-time
    order. A notice is removed when its row gets a decision or its message changes. It is flagged as
    ``reopened`` if none of its rows was staged as pending.

    Open rows are stored in ``buckets`` hash partitions, and a batch rewrites only the affected ones. The
    notices are a view over these rows. Do not change the bucket count once the table exists.
    """
    staged_rows = staged.withColumn("reopened", ~is_pending()).select(*_STATE_COLUMNS)
    edit_log = edits.union_edits(
        edits.extract_decisions(replies),
        edits.get_accepted_patches(edits.validate_patches(patches)),
    )
    agg_exprs = map(expr, edits.latest_edits_sql(_EDITABLE_COLUMNS, EditOrder.TIME))
    latest_edits = (
        union_batches(edit_log, staged.select("trn_id"))
        .groupBy("trn_id")
        .agg(*agg_exprs)
    )
    bucket = pmod(xxhash64("trn_id"), lit(buckets)).cast("int")

    def process_batch(batch_df: DataFrame, load_id: str) -> Report:
        is_staged_row = col("account_id").isNotNull()
        incoming_rows = (
            batch_df.filter(is_staged_row).select(*_STATE_COLUMNS).distinct()
        )
        batch_edits = batch_df.filter(~is_staged_row).select(*latest_edits.columns)
        history_load = namespace.append(tables.noticeable_rows, incoming_rows, load_id)
        reopened_ids = batch_edits.filter("_handle_marker.value").select("trn_id")
        if not reopened_ids.isEmpty():
            reopened_rows = join_lookup(
                namespace.read(tables.noticeable_rows),
                reopened_ids,
                ["trn_id"],
                "left_semi",
            )
            incoming_rows = incoming_rows.unionByName(reopened_rows)
        # Add a placeholder row (null account_id) per affected bucket so buckets that become empty are rewritten too.
        updates = union_batches(
            _to_storage_rows(incoming_rows, bucket),
            batch_edits.select(bucket.alias("bucket")).distinct(),
        )

        def merge_open_rows(existing: DataFrame) -> DataFrame:
            candidates = join_lookup(
                existing.filter(is_staged_row).unionByName(updates),
                batch_edits,
                ["trn_id"],
            )
            edited_rows = candidates.withColumns(
                {name: expr(edits.edited_value_sql(name)) for name in _EDITABLE_COLUMNS}
            )
            return _to_storage_rows(
                edited_rows.filter(is_pending() | ~is_staged_row), col("bucket")
            ).distinct()

        open_rows_load = upsert_periods(
            namespace, tables.open_notice_rows, updates, "bucket", merge_open_rows
        )
        if not namespace.exists(tables.open_notices):
            _publish_notices_view(namespace, tables)
        return build_report("open_notices", history_load, open_rows_load)

    stream = union_batches(staged_rows, latest_edits)
    return start_stream(
        "open_notices",
        stream,
        process_batch,
        namespace,
        options,
        FEED_POLL_SECONDS,
        "update",
    )


def _to_storage_rows(df: DataFrame, bucket: Column) -> DataFrame:
    return df.select(
        *_STATE_COLUMNS, format_notification().alias("message"), bucket.alias("bucket")
    )


def _publish_notices_view(namespace: Namespace, tables: Tables) -> None:
    namespace.publish_view(
        tables.open_notices,
        f"""SELECT account_id, trn_id, message, bool_and(reopened) AS reopened
        FROM {namespace.identifier(tables.open_notice_rows)} WHERE account_id IS NOT NULL
        GROUP BY account_id, trn_id, message""",
    )
