"""Read and rewrite the merge-on-read staging table.

Parquet rows cannot be updated in place, and rewriting the table for every decision would not
scale. Instead, decisions and patches are appended to two logs that ``read_staging`` merges on read.
Jobs that already rewrite the table also compact the logs into it, so later reads only merge the
transactions edited or staged since. ``publish_staging_view`` exposes the same rows as a SQL view.
"""

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from ledgerline.functions.columns import column_or_null, quoted
from ledgerline.operators import edits
from ledgerline.operators.edits import EditOrder
from ledgerline.operators.skew import join_lookup
from ledgerline.operators.staging import staging_marks
from ledgerline.operators.statements import union_batches
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.tables import Tables
from ledgerline.plans.writes import append_if_absent
from ledgerline.schemas import (
    LONG,
    WATERMARKS_SCHEMA,
    PATCHES_SCHEMA,
    REPLIES_SCHEMA,
    STAGING_SCHEMA,
    empty_frame,
    require_columns,
    schema,
)
from ledgerline.sources.catalog import Load, Namespace

# Watermark table property: the last staging load reflected in the watermarks.
STAGING_BOOKMARK_KEY = "ledgerline.staging_through"
# Staging table properties: the last load of staging and of each edit log as of the last rewrite.
COMPACTION_BOOKMARK_KEY = "ledgerline.folded_through.{table}"
# Staging table property: the name of its ``EditOrder``, if one has been set.
EDIT_ORDER_KEY = "ledgerline.edit_order"

# Metadata columns added by a rewrite: the originally staged transaction time and the edit compaction cutoff.
_HISTORY_SCHEMA = schema(staged_unix=LONG, edits_folded_at=LONG)


def read_staging(namespace: Namespace, tables: Tables = Tables()) -> DataFrame:
    """Read staging with all logged edits applied. Return an empty DataFrame if the table is missing."""
    return read_staging_with_edits(namespace, tables).select(*STAGING_SCHEMA.names)


def read_staging_with_edits(
    namespace: Namespace, tables: Tables = Tables()
) -> DataFrame:
    """Like ``read_staging``, but include all stored columns and the ``last_edit_seq`` of merged rows."""
    return _apply_edit_logs(namespace, _read_base_staging(namespace, tables), tables)


def edit_order(namespace: Namespace, tables: Tables = Tables()) -> EditOrder:
    """Return the order in which edits are applied to staging, defaulting to sequence number."""
    return EditOrder[
        namespace.properties(tables.staging).get(
            EDIT_ORDER_KEY, EditOrder.SEQUENCE.name
        )
    ]


def set_edit_order(
    namespace: Namespace, order: EditOrder, tables: Tables = Tables()
) -> None:
    """Set the edit order for all readers of an existing staging table."""
    namespace.set_properties(tables.staging, {EDIT_ORDER_KEY: order.name})


def publish_staging_view(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Publish a SQL view of staging with all logged edits applied and an ``edited_at`` column.

    New edits and rows are visible on the next read. Publishing switches both the view and
    ``read_staging`` to ordering edits by timestamp. Republish only to expose new staging columns.
    """
    spark = namespace.spark
    empty_dfs = {
        tables.staging: empty_frame(spark, STAGING_SCHEMA),
        tables.decision_log: with_log_timestamp(
            edits.extract_decisions(empty_frame(spark, REPLIES_SCHEMA))
        ),
        tables.patch_log: with_log_timestamp(
            edits.get_accepted_patches(
                edits.validate_patches(empty_frame(spark, PATCHES_SCHEMA))
            )
        ),
    }
    initial_loads = [
        namespace.append(table, df)
        for table, df in empty_dfs.items()
        if not namespace.exists(table)
    ]
    staging_columns = _read_base_staging(namespace, tables).columns
    if "edits_folded_at" not in staging_columns:
        namespace.add_columns(tables.staging, _HISTORY_SCHEMA)
    set_edit_order(namespace, EditOrder.TIME, tables)

    def build_log_query(table: str, is_patch: bool) -> str:
        log_columns = namespace.read(table).columns
        values_sql = ", ".join(
            name if name in log_columns else f"NULL AS {name}"
            for name in edits.EDITABLE_SCHEMA.names
        )
        metadata_sql = f"{is_patch} AS is_patch, seq, edited_at, logged_at"
        return f"SELECT trn_id, {metadata_sql}, {values_sql} FROM {namespace.identifier(table)}"

    select_exprs = (
        (
            f"{edits.edited_value_sql(name, folded=True)} AS {name}"
            if name in edits.EDITABLE_SCHEMA.names
            else quoted(name)
        )
        for name in staging_columns
        if name not in _HISTORY_SCHEMA.names
    )
    namespace.publish_view(
        tables.staging_view,
        f"""SELECT {", ".join(select_exprs)}, _edited_at AS edited_at
        FROM {namespace.identifier(tables.staging)} LEFT JOIN (
            SELECT trn_id, {", ".join(edits.latest_edits_sql(edits.EDITABLE_SCHEMA.names, EditOrder.TIME, logged=True))}
            FROM ({build_log_query(tables.decision_log, False)} UNION ALL {build_log_query(tables.patch_log, True)})
            GROUP BY trn_id
        ) USING (trn_id)""",
    )
    return build_report("publish_staging_view", *initial_loads)


def update_watermarks(namespace: Namespace, tables: Tables = Tables()) -> DataFrame:
    """Incrementally update the watermark table from new staging loads and return its rows.

    Watermarks use the originally staged transaction times, so editing a time never affects them. They
    are derived from staging and never ahead of it: if staging is replaced, they are fully recomputed.
    """
    if not namespace.exists(tables.staging):
        return empty_frame(namespace.spark, WATERMARKS_SCHEMA)
    bookmark = namespace.properties(tables.staging_marks).get(STAGING_BOOKMARK_KEY)
    increment = namespace.read_since(tables.staging, bookmark)
    if not increment.is_unchanged:
        require_columns(increment.rows, STAGING_SCHEMA, tables.staging)
        timestamps_df = increment.rows.select(
            "account_id", _staged_unix(increment.rows).alias("mark")
        )
        if not increment.is_whole:
            timestamps_df = timestamps_df.union(
                namespace.read(tables.staging_marks, WATERMARKS_SCHEMA)
            )
        watermarks_df = staging_marks(timestamps_df, "mark")
        namespace.replace(
            tables.staging_marks,
            watermarks_df,
            properties={STAGING_BOOKMARK_KEY: increment.bookmark},
        )
    return namespace.read(tables.staging_marks, WATERMARKS_SCHEMA)


def log_edits(namespace: Namespace, log_table: str, edits_df: DataFrame) -> Load:
    """Append edits that are not already in the edit log. The input must be unique by ``seq``."""
    return append_if_absent(namespace, log_table, with_log_timestamp(edits_df), ["seq"])


def with_log_timestamp(edits_df: DataFrame) -> DataFrame:
    """Add a ``logged_at`` timestamp to distinguish new edits from those already compacted."""
    return edits_df.withColumn("logged_at", lit(time.time_ns()))


def rewrite_staging(
    namespace: Namespace,
    transform: Callable[[DataFrame], DataFrame],
    tables: Tables = Tables(),
    properties: Mapping[str, object] | None = None,
    observe: Mapping[str, Column] | None = None,
) -> Load:
    """Overwrite staging with ``transform`` applied to its current rows. ``transform`` must keep all columns.

    If rows are staged concurrently, the table is left unchanged and ``ConcurrentWriteError`` is raised.
    """
    # Capture bookmarks before reading so that concurrent writes are not marked as compacted.
    log_bookmarks = _get_compaction_bookmarks(
        namespace, list_edit_logs(namespace, tables)
    )
    staging_bookmark = (
        namespace.read_since(tables.staging, None).bookmark
        if namespace.exists(tables.staging)
        else None
    )
    staged_df = _read_base_staging(namespace, tables)
    compacted_at = column_or_null(staged_df, "edits_folded_at", LONG)
    history_columns = {
        "staged_unix": _staged_unix(staged_df),
        "edits_folded_at": compacted_at,
    }
    transformed_df = transform(
        _apply_edit_logs(
            namespace, staged_df.withColumns(history_columns), tables
        ).drop("last_edit_seq")
    )
    properties = namespace.properties(tables.staging) | dict(properties or {})
    load = namespace.replace(
        tables.staging,
        transformed_df,
        properties=properties,
        observe=observe,
        read_through=staging_bookmark,
    )
    namespace.set_properties(
        tables.staging,
        log_bookmarks | _get_compaction_bookmarks(namespace, [tables.staging]),
    )
    return load


def _read_base_staging(namespace: Namespace, tables: Tables) -> DataFrame:
    if not namespace.exists(tables.staging):
        return empty_frame(namespace.spark, STAGING_SCHEMA)
    staged_df = namespace.read(tables.staging)
    require_columns(staged_df, STAGING_SCHEMA, tables.staging)
    return staged_df


def list_edit_logs(namespace: Namespace, tables: Tables) -> list[str]:
    """Return the names of the existing edit log tables."""
    return list(filter(namespace.exists, (tables.decision_log, tables.patch_log)))


def _get_compaction_bookmarks(
    namespace: Namespace, table_names: list[str]
) -> dict[str, str]:
    return {
        COMPACTION_BOOKMARK_KEY.format(table=name): namespace.read_since(
            name, None
        ).bookmark
        for name in table_names
    }


def _apply_edit_logs(
    namespace: Namespace, staged_df: DataFrame, tables: Tables
) -> DataFrame:
    log_dfs = [namespace.read(name) for name in list_edit_logs(namespace, tables)]
    if not log_dfs:
        return staged_df.withColumn("last_edit_seq", lit(None).cast(LONG))
    edits_df = log_dfs[0] if len(log_dfs) == 1 else edits.union_edits(*log_dfs)
    if (
        changed_ids_df := _get_ids_changed_since_compaction(namespace, tables)
    ) is not None:
        edits_df = join_lookup(edits_df, changed_ids_df, ["trn_id"], "left_semi")
    return edits.apply_edits(staged_df, edits_df, edit_order(namespace, tables))


def _get_ids_changed_since_compaction(
    namespace: Namespace, tables: Tables
) -> DataFrame | None:
    """Return the transaction IDs edited or staged since the last rewrite, or None if unknown."""
    properties = namespace.properties(tables.staging)
    if COMPACTION_BOOKMARK_KEY.format(table=tables.staging) not in properties:
        return None
    table_names = [tables.staging, *list_edit_logs(namespace, tables)]
    increments = [
        namespace.read_since(
            name, properties.get(COMPACTION_BOOKMARK_KEY.format(table=name))
        )
        for name in table_names
    ]
    if increments[0].is_whole:
        return None
    return union_batches(
        *(increment.rows.select("trn_id") for increment in increments)
    ).distinct()


def _staged_unix(staged_df: DataFrame) -> Column:
    """Return the originally staged time: ``staged_unix`` if set by a rewrite, otherwise ``trn_unix``."""
    return coalesce(column_or_null(staged_df, "staged_unix", LONG), "trn_unix")
