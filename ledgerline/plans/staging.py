"""Jobs that fill the staging table and restate it."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.types import StructType

from ledgerline.operators import staging
from ledgerline.operators.quality import repair_staged
from ledgerline.operators.review import is_pending
from ledgerline.operators.rules import reapply_rules_to_pending
from ledgerline.operators.staging import StagingOptions
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.staging_table import rewrite_staging, update_watermarks
from ledgerline.plans.tables import Tables
from ledgerline.runtime import materialize
from ledgerline.schemas import (
    DICTIONARY_SCHEMA,
    LONG,
    RAW_SCHEMA,
    RAW_CORE_SCHEMA,
    RULES_SCHEMA,
    STAGING_SCHEMA,
    require_columns,
    schema,
)
from ledgerline.sources.catalog import Load, Namespace

# Properties of the staging table: the last raw load that was read, and the rows up to it.
RAW_BOOKMARK_KEY = "ledgerline.raw_through"
RAW_ROWS_BOOKMARK_KEY = "ledgerline.raw_rows_through"

# A waiting row notes how many raw rows had been read before the run that set it aside.
_DEFERRED_ROWS_SCHEMA = StructType([*RAW_CORE_SCHEMA, *schema(rows_before=LONG)])


class RowCounts(NamedTuple):
    """The raw rows that a run read, those at or below their mark, and those it left for later.

    ``carried`` of them were waiting already.
    """

    raw: int
    skipped: int
    waiting: int
    carried: int


def stage_transactions(
    namespace: Namespace,
    tables: Tables = Tables(),
    options: StagingOptions = StagingOptions(),
    accounts: DataFrame | None = None,
) -> Report:
    """Build the staging table, or append the raw rows above each account's mark to it.

    Staged rows are never touched, so they keep their edits and the rules of their day. The new
    rows appear all at once or not at all, so a stopped run cannot leave a mark ahead of its rows.
    ``accounts`` limits the run to some distinct ``account_id`` values.

    The rows of other accounts wait in a table of their own, so no raw load is read twice. The cost of
    a run depends on the new loads, the waiting rows and the accounts, not on the length of the history.
    """
    settled = namespace.properties(tables.staging)
    new = namespace.read_since(tables.raw, settled.get(RAW_BOOKMARK_KEY))
    raw = require_columns(new.rows, RAW_CORE_SCHEMA, tables.raw)
    rows_before = 0 if new.is_whole else int(settled[RAW_ROWS_BOOKMARK_KEY])
    # Rows that a stopped run set aside do not count, because their loads are read again.
    carried = namespace.read_or_empty(tables.waiting, _DEFERRED_ROWS_SCHEMA).filter(
        col("rows_before") < rows_before
    )
    raw = raw.withColumn("rows_before", lit(rows_before).cast(LONG)).union(carried)

    marks = update_watermarks(namespace, tables)
    is_due = lit(True)
    if accounts is not None:
        due = accounts.select("account_id", is_due.alias("due"))
        marks = materialize(marks.join(due, "account_id", "full"))
        is_due = col("due").isNotNull()
    marked = staging.with_watermarks(raw, marks)
    is_carried = col("rows_before") < rows_before
    load, counts = stage_above_watermarks(
        namespace, marked, tables, options, is_due, is_carried
    )

    if (
        counts.waiting
        or not namespace.read_or_empty(tables.waiting, _DEFERRED_ROWS_SCHEMA).isEmpty()
    ):
        namespace.replace(
            tables.waiting,
            marked.filter(staging.is_above_watermark() & ~is_due).select(
                *_DEFERRED_ROWS_SCHEMA.names
            ),
        )
    rows_settled = rows_before - counts.carried
    namespace.set_properties(
        tables.staging,
        {
            RAW_BOOKMARK_KEY: new.bookmark,
            RAW_ROWS_BOOKMARK_KEY: rows_settled + counts.raw,
        },
    )
    left = {} if accounts is None else {"waiting_rows": counts.waiting}
    return build_report(
        "stage_transactions", load, skipped_rows=rows_settled + counts.skipped, **left
    )


def stage_above_watermarks(
    namespace: Namespace,
    marked: DataFrame,
    tables: Tables,
    options: StagingOptions,
    is_due: Column | bool = True,
    is_carried: Column | bool = False,
    load_id: str | None = None,
) -> tuple[Load, RowCounts]:
    """Stage the raw rows that are above their ``mark`` and due, counting what becomes of all on the way."""
    above = staging.is_above_watermark()
    due = lit(is_due)
    kinds = {
        "raw": lit(True),
        "skipped": ~above,
        "waiting": above & ~due,
        "carried": lit(is_carried),
    }
    counts = [count_if(kind).alias(name) for name, kind in kinds.items()]
    seen = Observation()
    load = append_staged(
        namespace,
        marked.observe(seen, *counts).filter(above & due),
        tables,
        options,
        load_id,
    )
    # A plan that turns out to have no rows may be dropped together with its observation.
    return load, RowCounts(
        **(seen.get if load.rows else marked.agg(*counts).first().asDict())
    )


def append_staged(
    namespace: Namespace,
    raw: DataFrame,
    tables: Tables,
    options: StagingOptions,
    load_id: str | None = None,
) -> Load:
    """Enrich raw rows with the dimension tables as they stand now, and append them to staging."""
    dictionary = namespace.read(tables.dictionary(options.language), DICTIONARY_SCHEMA)
    staged = staging.enrich(
        raw, dictionary, namespace.read(tables.rules, RULES_SCHEMA), options
    )
    return namespace.append(tables.staging, staged, load_id)


def stage_late_rows(
    namespace: Namespace,
    tables: Tables = Tables(),
    options: StagingOptions = StagingOptions(),
) -> Report:
    """Recover the transactions that arrived behind their account's mark. No mark moves."""
    late = staging.find_late_transactions(
        namespace.read(tables.raw),
        namespace.read_or_empty(tables.staging, STAGING_SCHEMA),
        update_watermarks(namespace, tables),
    )
    return build_report(
        "stage_late_rows", append_staged(namespace, late, tables, options)
    )


def restate_pending_rows(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Rewrite staging with today's rules applied to the rows that still await review."""
    rules = namespace.read(tables.rules, RULES_SCHEMA)
    counts = {
        "restated_rows": count_if("restated"),
        "left_queue": count_if(col("restated") & ~is_pending()),
    }
    load = rewrite_staging(
        namespace,
        lambda rows: reapply_rules_to_pending(rows.drop("restated"), rules),
        tables,
        observe=counts,
    )
    return build_report("restate_pending_rows", load, **load.observed)


def repair_staging(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Rewrite staging with each transaction once and with the bank's latest amounts.

    Redeliveries and repeated dimension keys multiply staged rows, and a hold is staged with an amount
    that may change when it settles. Both distort totals. Reviewers' categories are kept.
    """
    raw = namespace.read(
        tables.raw, StructType([*RAW_CORE_SCHEMA, RAW_SCHEMA["loaded_at"]])
    )
    counts = {
        "removed_rows": coalesce(F.sum(col("merged_rows") - 1), lit(0)),
        "corrected_rows": count_if("corrected"),
    }
    load = rewrite_staging(
        namespace, lambda rows: repair_staged(rows, raw), tables, observe=counts
    )
    return build_report("repair_staging", load, **load.observed)


def fold_edits(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Rewrite staging as one load with the logged edits in it, so that reading has fewer to merge."""
    return build_report(
        "fold_edits", rewrite_staging(namespace, lambda rows: rows, tables)
    )
