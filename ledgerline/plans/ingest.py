"""Ingest landed API responses into the raw table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, isnotnull

from ledgerline.functions.times import month_start_epoch, resolve_as_of
from ledgerline.operators import statements
from ledgerline.operators.cursors import filter_from_cursor, next_cursors
from ledgerline.operators.schema_drift import discover_columns, flatten_objects
from ledgerline.operators.skew import anti_join_existing
from ledgerline.operators.versions import TRANSACTION_KEYS
from ledgerline.plans.raw_index import anti_join_raw
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.tables import Tables
from ledgerline.plans.writes import append_if_absent, taking_new_rows
from ledgerline.runtime import cached, materialize, run_concurrently
from ledgerline.schemas import (
    CURSORS_SCHEMA,
    RAW_SCHEMA,
    RESPONSES_SCHEMA,
    empty_frame,
    require_columns,
)
from ledgerline.sources.catalog import Load, Namespace

# Cursor table property: the last responses load reflected in the cursors.
RESPONSES_BOOKMARK_KEY = "ledgerline.responses_through"


class IngestProgress(NamedTuple):
    """Completed statement loads and the corresponding cursors, which have not been saved yet."""

    loads: list[Load]
    cursors: DataFrame
    responses_through: str | None = None


def get_initial_cursor(as_of: int | None) -> int:
    """Return the cursor for an account that has never been loaded: the start of the run's UTC month."""
    return month_start_epoch(resolve_as_of(as_of))


def ingest_transactions(
    namespace: Namespace,
    as_of: int | None = None,
    tables: Tables = Tables(),
    most_time_drift: int | None = None,
) -> Report:
    """Append each account's new transactions to the raw table, then advance its cursor.

    An interruption between the two steps is safe because a rerun skips existing transactions.
    """
    progress = store_new_responses(namespace, as_of, tables, most_time_drift)
    if progress is None:
        return build_report("ingest_transactions")
    return build_report(
        "ingest_transactions",
        *progress.loads,
        save_cursors(namespace, progress, tables),
    )


def store_new_responses(
    namespace: Namespace,
    as_of: int | None,
    tables: Tables,
    most_time_drift: int | None = None,
) -> IngestProgress | None:
    """Ingest the responses landed since the cursors were last saved. Return None if there are none."""
    if not namespace.exists(tables.raw):
        namespace.replace(tables.raw, empty_frame(namespace.spark, RAW_SCHEMA))
    increment = namespace.read_since(
        tables.responses,
        namespace.properties(tables.cursors).get(RESPONSES_BOOKMARK_KEY),
    )
    if increment.is_unchanged:
        return None
    progress = store_responses(
        namespace,
        require_columns(increment.rows, RESPONSES_SCHEMA, tables.responses),
        namespace.read_or_empty(tables.cursors, CURSORS_SCHEMA),
        get_initial_cursor(as_of),
        tables,
        most_time_drift=most_time_drift,
    )
    return progress._replace(responses_through=increment.bookmark)


def store_responses(
    namespace: Namespace,
    responses: DataFrame,
    start_cursors_df: DataFrame,
    default_start: int,
    tables: Tables,
    load_id: str | None = None,
    most_time_drift: int | None = None,
) -> IngestProgress:
    """Quarantine invalid entries and append the first occurrence of each new transaction.

    Only transactions at or after their account's cursor in ``start_cursors_df`` are ingested. JSON keys
    missing from the raw schema become new columns, with no limit on their number or names.

    By default, deduplication checks the index of all raw ids. If the bank is known never to shift a
    transaction's time by more than ``most_time_drift`` seconds, set that parameter to bypass the index
    and scan only the raw files within that lookback window.
    """
    existing_df = namespace.read(tables.raw) if namespace.exists(tables.raw) else None
    cursors_df = namespace.read_or_empty(tables.cursors, CURSORS_SCHEMA)

    def append_new_transactions(entries_df: DataFrame) -> Load:
        incoming_df = filter_from_cursor(
            entries_df.drop("reason", "content"), start_cursors_df, default_start
        )
        valid_df = entries_df.filter(statements.has_required_fields())
        if existing_df is not None and most_time_drift is not None:
            lookback_start = incoming_df.agg(F.min("time") - most_time_drift).scalar()
            recent_df = existing_df.filter(col("time") >= lookback_start)
            new_df = anti_join_existing(
                statements.first_copies(incoming_df),
                recent_df,
                TRANSACTION_KEYS,
                within=valid_df,
            )
        else:
            new_df = anti_join_raw(
                namespace,
                incoming_df,
                tables,
                within=valid_df,
                pick=statements.first_copies,
            )
        new_df = materialize(new_df)
        columns = discover_columns(
            new_df, RAW_SCHEMA if existing_df is None else existing_df.schema
        )
        return namespace.append(
            tables.raw, flatten_objects(new_df, columns, "response_id"), load_id
        )

    with cached(statements.parse_statement_entries(responses)) as entries_df:
        *loads, next_cursors_df = run_concurrently(
            namespace.spark,
            lambda: append_new_transactions(entries_df),
            lambda: quarantine_rejected(
                namespace, statements.get_rejected_entries(entries_df), tables, load_id
            ),
            lambda: materialize(next_cursors(entries_df, cursors_df, default_start)),
        )
    return IngestProgress(loads, next_cursors_df)


def quarantine_rejected(
    namespace: Namespace,
    rejected_df: DataFrame,
    tables: Tables = Tables(),
    load_id: str | None = None,
) -> Load:
    """Quarantine rejected bodies and objects idempotently, by ``load_id`` if given or else by key."""
    if load_id is not None:
        return namespace.append(tables.rejected_responses, rejected_df, load_id)
    return append_if_absent(
        namespace, tables.rejected_responses, rejected_df, ["response_id", "position"]
    )


def advance_cursors(
    namespace: Namespace, as_of: int | None = None, tables: Tables = Tables()
) -> DataFrame:
    """Advance the cursors past the landed responses and return each account's old and new position.

    No transactions are written. Use this when statements were loaded into the raw table another way.
    """
    pages_df = statements.with_parsed_objects(
        namespace.read(tables.responses, RESPONSES_SCHEMA), "id", "time"
    )
    objects_df = pages_df.select("account_id", inline_outer("objects"))
    cursors_df = namespace.read_or_empty(tables.cursors, CURSORS_SCHEMA)
    next_cursors_df = materialize(
        next_cursors(objects_df, cursors_df, get_initial_cursor(as_of))
    )
    build_report(
        "advance_cursors",
        save_cursors(namespace, IngestProgress([], next_cursors_df), tables),
    )
    return next_cursors_df


def save_cursors(
    namespace: Namespace, progress: IngestProgress, tables: Tables
) -> Load:
    """Upsert the next cursors. Newly inserted accounts have no known owner."""
    cursors_df = progress.cursors.withColumnRenamed(
        "next_unix", "last_trn_unix"
    ).select(*CURSORS_SCHEMA.names)
    bookmark = progress.responses_through
    properties = None if bookmark is None else {RESPONSES_BOOKMARK_KEY: bookmark}
    return namespace.replace(tables.cursors, cursors_df, properties=properties)


def append_all_objects(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Append every object from the new valid responses, adding new JSON keys to the raw schema.

    Unlike regular ingestion, this keeps duplicates and incomplete objects. Rerunning it on the same
    responses adds no rows.
    """
    raw_schema = (
        namespace.read(tables.raw).schema
        if namespace.exists(tables.raw)
        else RAW_SCHEMA
    )
    with (
        taking_new_rows(
            namespace, tables.responses, RESPONSES_SCHEMA, tables.raw
        ) as responses_df,
        cached(
            statements.parse_statement_entries(responses_df).filter(
                isnotnull("position")
            )
        ) as entries_df,
    ):
        min_id, max_id = responses_df.agg(
            F.min("response_id"), F.max("response_id")
        ).first()
        flattened_df = flatten_objects(
            entries_df, discover_columns(entries_df, raw_schema)
        )
        load = namespace.append(
            tables.raw, flattened_df, f"responses-{min_id}-{max_id}"
        )
    return build_report("append_all_objects", load)
