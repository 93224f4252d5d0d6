"""Streaming jobs over raw rows. Input must arrive in ``loaded_at`` order, with no load split across batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat_ws,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.money import major_units, total
from ledgerline.functions.times import DAY, to_epoch_decimal, to_local_date
from ledgerline.operators.skew import join_salted
from ledgerline.operators.spending import cash_flow_aggregates
from ledgerline.operators.staging import (
    StagingOptions,
    is_above_watermark,
    staging_marks,
    with_watermarks_by_load,
)
from ledgerline.operators.versions import DELIVERY_KEYS, TRANSACTION_KEYS
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.staging import stage_above_watermarks
from ledgerline.plans.staging_table import update_watermarks
from ledgerline.plans.tables import Tables
from ledgerline.plans.writes import upsert_periods
from ledgerline.runtime import cached
from ledgerline.schemas import (
    TIMESTAMP_NTZ,
    DATE,
    LONG,
    WATERMARKS_SCHEMA,
    MONEY_TOTAL,
    RAW_CORE_SCHEMA,
    STRING,
    schema,
)
from ledgerline.sources.catalog import Namespace
from ledgerline.streaming.runner import StreamOptions, deduplicate_stream, start_stream

MAX_DELAY_SECONDS = 3 * DAY

LATE_ROWS_SCHEMA = schema(
    account_id=STRING,
    id=STRING,
    loaded_at=TIMESTAMP_NTZ,
    time=LONG,
    mark=LONG,
    seconds_behind=LONG,
    reason=STRING,
)
DAILY_SPEND_SCHEMA = schema(
    account_id=STRING,
    day=DATE,
    transactions=LONG,
    spent=MONEY_TOTAL,
    received=MONEY_TOTAL,
)


def start_staging(
    raw: DataFrame,
    namespace: Namespace,
    tables: Tables = Tables(),
    staging_options: StagingOptions = StagingOptions(),
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Stage rows above their account's high watermark, as if the batch job ran after every load.

    Each micro-batch reads only the staging rows appended by the previous one.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> Report:
        if namespace.has_load(tables.staging, load_id):
            return build_report("staging")
        with cached(
            with_watermarks_by_load(batch_df, update_watermarks(namespace, tables))
        ) as watermarked_rows:
            load, counts = stage_above_watermarks(
                namespace, watermarked_rows, tables, staging_options, load_id=load_id
            )
        return build_report("staging", load, skipped_rows=counts.skipped)

    return start_stream(
        "staging",
        raw.select(*RAW_CORE_SCHEMA.names, "loaded_at"),
        process_batch,
        namespace,
        options,
    )


def start_late_row_capture(
    raw: DataFrame,
    namespace: Namespace,
    tables: Tables = Tables(),
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Record deliveries dropped by the high watermark as ``redelivered`` (harmless) or ``late`` (data loss)."""
    delivery_stream = raw.select(*DELIVERY_KEYS, "time")
    # The state store tracks each transaction's first load time and emits it in every batch with that transaction.
    first_seen_stream = delivery_stream.groupBy(*TRANSACTION_KEYS).agg(
        F.min("loaded_at").alias("first_loaded_at")
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> Report:
        is_delivery = col("first_loaded_at").isNull()
        deliveries = batch_df.filter(is_delivery).select(*delivery_stream.columns)
        watermarks = namespace.read_or_empty(tables.delivery_marks, WATERMARKS_SCHEMA)
        dropped_rows = (
            with_watermarks_by_load(deliveries, watermarks)
            .filter(~is_above_watermark())
            .distinct()
        )
        first_seen = batch_df.filter(~is_delivery).select(*first_seen_stream.columns)
        reason = when(
            col("first_loaded_at") < col("loaded_at"), "redelivered"
        ).otherwise("late")
        late_rows = join_salted(
            dropped_rows, first_seen, TRANSACTION_KEYS, like=deliveries
        ).select(
            *delivery_stream.columns,
            "mark",
            (col("mark") - col("time")).alias("seconds_behind"),
            reason.alias("reason"),
        )
        late_rows_load = namespace.append(tables.late_rows, late_rows, load_id)
        event_times = watermarks.union(deliveries.select("account_id", "time"))
        watermarks_load = namespace.replace(
            tables.delivery_marks, staging_marks(event_times, "mark")
        )
        return build_report("late_row_capture", late_rows_load, watermarks_load)

    stream = delivery_stream.unionByName(first_seen_stream, allowMissingColumns=True)
    return start_stream(
        "late_row_capture",
        stream,
        process_batch,
        namespace,
        options,
        output_mode="update",
    )


def start_daily_spend(
    raw: DataFrame,
    namespace: Namespace,
    tables: Tables = Tables(),
    most_delay_seconds: int = MAX_DELAY_SECONDS,
    account_buckets: int = 2,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain daily totals per account, counting only each transaction's first on-time delivery.

    Lateness is evaluated per row because Spark's event-time watermark is global and lags by one batch.
    Each day is split into ``account_buckets`` partitions, and a batch rewrites only the affected ones.
    Size the bucket count for the number of accounts, and do not change it once the table exists.
    """
    is_on_time = to_epoch_decimal("loaded_at") - col("time") <= most_delay_seconds
    deduplicated = deduplicate_stream(
        raw.filter(is_on_time).select(*DELIVERY_KEYS, "time", "amount"),
        TRANSACTION_KEYS,
        "loaded_at",
    )
    late_rows = raw.filter(~is_on_time).select(lit(True).alias("too_late"))
    partition_key = concat_ws(
        "+", "day", pmod(xxhash64("account_id"), lit(account_buckets))
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> Report:
        batch_totals = (
            batch_df.filter(col("too_late").isNull())
            .groupBy("account_id", to_local_date("time").alias("day"))
            .agg(*cash_flow_aggregates(major_units("amount")))
            .withColumns({"last_batch": lit(load_id), "part": partition_key})
        )
        load = upsert_periods(
            namespace,
            tables.daily_spend,
            batch_totals,
            "part",
            lambda existing: _merge_totals(existing, batch_totals, load_id),
        )
        return build_report(
            "daily_spend", load, too_late_rows=batch_df.filter("too_late").count()
        )

    stream = deduplicated.unionByName(late_rows, allowMissingColumns=True)
    return start_stream(
        "daily_spend", stream, process_batch, namespace, options, output_mode="update"
    )


def _merge_totals(
    existing: DataFrame, batch_totals: DataFrame, load_id: str
) -> DataFrame:
    """Add batch totals to the existing totals, skipping partitions this batch updated before a restart."""
    applied_partitions = (
        existing.filter(col("last_batch") == load_id).agg(collect_set("part")).scalar()
    )
    return (
        existing.unionByName(
            batch_totals.filter(~array_contains(applied_partitions, col("part")))
        )
        .groupBy("account_id", "day", "part")
        .agg(
            F.sum("transactions").alias("transactions"),
            total("spent").alias("spent"),
            total("received").alias("received"),
            lit(load_id).alias("last_batch"),
        )
    )
