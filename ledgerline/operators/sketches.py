"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    min_by,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgerline.functions.columns import coalesce_zero
from ledgerline.functions.money import major_units
from ledgerline.functions.times import epoch_seconds, format_month, to_utc_datetime
from ledgerline.operators.review import is_pending
from ledgerline.operators.spending import is_payment
from ledgerline.operators.versions import TRANSACTION_KEYS

# 2**14 registers give distinct counts a standard error of 0.8 percent.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# A KLL sketch of this size has a rank error well below 0.1 percent.
_KLL_SIZE = 4000
# Amounts in minor units reach 10**19. Subtracting this offset fits them into the sketch's 64-bit range.
_AMOUNT_OFFSET = 5 * 10**18
# A frequent item's count error is at most 3.5 / _MAX_ITEMS_TRACKED of the total row count.
_MAX_ITEMS_TRACKED = 12_000
_MERGE_FAN_IN = 256

_DISTINCT_COUNTS = ("accounts", "descriptions", "transactions")


def build_monthly_sketches(raw: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch for each distinct count, per UTC month."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    hashes = (
        xxhash64("account_id"),
        when(col("description").isNotNull(), xxhash64("description")),
        xxhash64(*TRANSACTION_KEYS),
    )
    return raw.groupBy(format_month(to_utc_datetime("time")).alias("period")).agg(
        count("*").alias("raw_rows"),
        *(
            hll_sketch_agg(value, _REGISTER_BITS).alias(name)
            for name, value in zip(_DISTINCT_COUNTS, hashes)
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts for each period from ``build_monthly_sketches`` and overall (``all``)."""
    measures = [
        coalesce_zero(F.sum("raw_rows")).alias("raw_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNTS
        ),
    ]
    overall = sketches.agg(lit("all").alias("period"), *measures)
    return sketches.groupBy("period").agg(*measures).union(overall)


def _quantiles(value: Column, *percentiles: int) -> list[Column]:
    estimates = percentile_approx(
        value, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def spend_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 payments per category. The sketch stores integers, so each is an observed amount."""
    payments = staged.filter(is_payment()).select(
        "account_id", "trn_id", "category", "amount"
    )
    sketch = kll_sketch_agg_bigint(
        (-100 * col("amount") - _AMOUNT_OFFSET).cast("long"), _KLL_SIZE
    )
    sketches = (
        payments.distinct()
        .groupBy("category")
        .agg(count("*").alias("payments"), sketch.alias("sizes"))
    )

    def estimate_percentile(percentile: int) -> Column:
        shifted_amount = kll_sketch_get_quantile_bigint("sizes", lit(percentile / 100))
        return major_units(shifted_amount.cast("decimal(20,0)") + _AMOUNT_OFFSET).alias(
            f"p{percentile}"
        )

    return sketches.select(
        "category", "payments", *map(estimate_percentile, (50, 90, 99))
    )


def ingest_lag(raw: DataFrame) -> DataFrame:
    """Summarize the lag in seconds from transaction time to first raw load, per UTC day of that load."""
    first_loads = raw.groupBy(*TRANSACTION_KEYS).agg(
        F.min("loaded_at").alias("loaded_at"), min_by("time", "loaded_at").alias("time")
    )
    lag = epoch_seconds("loaded_at") - col("time")
    return first_loads.groupBy(col("loaded_at").cast("date").alias("day")).agg(
        count("*").alias("transactions"),
        F.max(lag).alias("max_lag"),
        *_quantiles(lag, 50, 95, 99),
    )


def frequent_pending(staged: DataFrame, least_share: float = 0.0015) -> DataFrame:
    """Return descriptions whose estimated share of pending rows is at least ``least_share``.

    Shares are accurate to within 0.0003. Per-task sketches are merged in two stages, so no single
    task receives all descriptions or all sketches.
    """
    pending = staged.filter(is_pending() & col("bank_description").isNotNull())
    partial_sketches = (
        pending.withColumn("part", floor(spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("part")
        .agg(
            count("*").alias("rows"),
            expr(
                f"approx_top_k_accumulate(bank_description, {_MAX_ITEMS_TRACKED})"
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED})").alias("sketch"),
    )
    items = inline(expr(f"approx_top_k_estimate(sketch, {_MAX_ITEMS_TRACKED})"))
    return (
        merged.select("rows", items.alias("bank_description", "estimated_rows"))
        .filter(col("estimated_rows") >= least_share * col("rows"))
        .drop("rows")
    )
