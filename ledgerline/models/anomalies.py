"""Detect payments that deviate from their account's baseline.

Baselines are sums and counts per account, merchant and merchant category code (MCC) group, computed
with aggregations and joined back. Each payment is scored against a leave-one-out baseline, so an
outlier cannot mask itself by skewing the statistics. Accounts with few payments are supplemented with
the population baseline, so every payment is scored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
)

from ledgerline.functions.text import merchant_name
from ledgerline.operators.review import is_pending
from ledgerline.operators.skew import join_lookup, join_salted
from ledgerline.operators.spending import is_payment
from ledgerline.operators.versions import first_by
from ledgerline.runtime import materialize

_HOURS_PER_DAY = 24
# Standard deviation floor. Prevents infinite z-scores when an account's payments are all identical.
_MIN_LOG_STDDEV = 0.25
# Pseudo-count given to the account's overall baseline when smoothing its per-merchant statistics.
_OVERALL_WEIGHT = 2
# Pseudo-count given to the population's amount statistics for an account's first payment.
_POPULATION_WEIGHT = 2
# Minimum count and maximum log-amount stddev of a standing order, whose hour is not chosen by the payer.
_STANDING_PAYMENTS, _STANDING_LOG_SPREAD = 3, 0.1


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds for flagging payments. Accounts with ``least_payments`` or more use only their own baseline.

    An amount is anomalous if it is at least ``deviations`` standard deviations above the account's mean
    at that merchant, on a log scale. With fewer payments there, the account's other payments weigh more.

    A merchant is anomalous if it is paid only once, at least one standard deviation above the baseline,
    by an account that rarely makes one-off payments: at most ``one_off_share`` of its payments go to
    one-off merchants or, if the MCC group is also new to the account, to one-off MCC groups.

    An hour is anomalous if it and the two adjacent hours cover at most ``hour_share`` of the account's
    payments, unless the payment is a standing order.
    """

    least_payments: int = 20
    deviations: float = 3.0
    one_off_share: float = 0.05
    hour_share: float = 0.02


def unusual_payments(
    staged: DataFrame, sensitivity: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Return payments with an anomalous ``size``, ``merchant`` or ``hour``, along with supporting metrics.

    ``pending`` is false for payments that a rule would auto-approve.
    """
    payments = materialize(_extract_payment_features(staged))
    history_shortfall = greatest(
        sensitivity.least_payments - col("overall.payments"), lit(0)
    )
    scored = _with_baselines(payments).withColumn("borrowed", history_shortfall)

    def count_in_hour_window(histogram_col: str) -> Column:
        return sum(
            col(histogram_col)[pmod(col("hour") + offset, lit(_HOURS_PER_DAY))]
            for offset in (-1, 0, 1)
        )

    log_mean, log_stddev = _baseline_amount_stats(
        _POPULATION_WEIGHT * history_shortfall / max(sensitivity.least_payments, 1)
    )
    metrics = {
        "usual_amount": F.round(-exp(log_mean), 2),
        "size_deviations": F.round((col("log_size") - log_mean) / log_stddev, 3),
        "hour_share": F.round(
            _trait_frequency(
                count_in_hour_window("hours"), count_in_hour_window("everyone.hours")
            ),
            4,
        ),
        "merchant_payments": col("at_merchant.payments"),
    }
    scored = scored.withColumns(metrics)
    output_cols = [
        "account_id",
        "trn_id",
        "ts",
        "bank_description",
        "category",
        "amount",
        "pending",
    ]
    with_reasons = scored.select(
        *output_cols, _anomaly_reasons(sensitivity).alias("reasons"), *metrics
    )
    return with_reasons.filter(col("reasons") != "")


def _extract_payment_features(staged: DataFrame) -> DataFrame:
    """Deduplicate payments and derive the features used to build baselines."""
    detail_cols = [
        "amount",
        "ts",
        "bank_description",
        "category",
        "mcc_group_description",
    ]
    payments = staged.filter(is_payment()).select(
        "account_id", "trn_id", *detail_cols, "handle_marker"
    )
    deduplicated = first_by(
        payments,
        ["account_id", "trn_id"],
        struct(*detail_cols),
        pending=bool_or(is_pending()),
    )
    return deduplicated.withColumns(
        {
            "log_size": log(-col("amount")),
            "hour": F.hour("ts"),
            "merchant": coalesce(merchant_name("bank_description"), lit("")),
            "line": coalesce("mcc_group_description", lit("")),
        }
    )


def _with_baselines(payments: DataFrame) -> DataFrame:
    """Add the merchant, account and population (``everyone``) baselines to each payment."""
    amount_stats = struct(
        count("*").alias("payments"),
        F.sum("log_size").alias("log_sum"),
        F.sum(col("log_size") ** 2).alias("log_squares"),
    )
    hour_histogram = array(
        *(count_if(col("hour") == hour) for hour in range(_HOURS_PER_DAY))
    )
    merchant_stats = payments.groupBy("account_id", "merchant").agg(
        amount_stats.alias("at_merchant")
    )
    mcc_group_counts = payments.groupBy("account_id", "line").agg(
        count("*").alias("line_payments")
    )

    def count_one_offs(stats: DataFrame, count_col: str, output_col: str) -> DataFrame:
        return stats.groupBy("account_id").agg(
            count_if(col(count_col) == 1).alias(output_col)
        )

    account_stats = materialize(
        payments.groupBy("account_id")
        .agg(amount_stats.alias("overall"), hour_histogram.alias("hours"))
        .join(
            count_one_offs(merchant_stats, "at_merchant.payments", "one_off_merchants"),
            "account_id",
        )
        .join(
            count_one_offs(mcc_group_counts, "line_payments", "one_off_lines"),
            "account_id",
        )
    )
    # An account has at most one row per group in the MCC dictionary, so this join has no hot key.
    mcc_group_baselines = materialize(
        mcc_group_counts.join(account_stats, "account_id")
    )
    with_merchant_stats = join_salted(
        payments, merchant_stats, ["account_id", "merchant"], "inner"
    )
    totals = account_stats.agg(
        *(
            F.sum(f"overall.{name}").alias(name)
            for name in ("payments", "log_sum", "log_squares")
        ),
        *(F.sum(name).alias(name) for name in ("one_off_merchants", "one_off_lines")),
        array(*(F.sum(col("hours")[hour]) for hour in range(_HOURS_PER_DAY))).alias(
            "hours"
        ),
    )
    population_stats = struct(*map(lit, totals.first())).cast(totals.schema)
    return join_lookup(
        with_merchant_stats,
        mcc_group_baselines,
        ["account_id", "line"],
        "inner",
        like=payments,
    ).withColumn("everyone", population_stats)


def _trait_frequency(account_count: Column, population_count: Column) -> Column:
    """Return the fraction of an account's payments that have a given feature.

    A short history cannot establish that a feature is rare, so those accounts use the greater of
    their leave-one-out frequency and the population frequency.
    """
    payment_count = col("overall.payments")
    conservative_share = greatest(
        try_divide(account_count - 1, payment_count - 1),
        population_count / col("everyone.payments"),
    )
    return when(col("borrowed") > 0, conservative_share).otherwise(
        account_count / payment_count
    )


def _baseline_amount_stats(population_weight: Column) -> tuple[Column, Column]:
    """Return the smoothed leave-one-out mean and standard deviation of log amounts for each payment."""
    log_amount = col("log_size")

    def leave_one_out_mean(sum_field: str, current_value: Column) -> Column:
        population_mean = try_divide(
            col(f"everyone.{sum_field}") - current_value, col("everyone.payments") - 1
        )
        account_mean = try_divide(
            col(f"overall.{sum_field}")
            - current_value
            + population_weight * population_mean,
            col("overall.payments") - 1 + population_weight,
        )
        weighted_sum = (
            col(f"at_merchant.{sum_field}")
            - current_value
            + _OVERALL_WEIGHT * account_mean
        )
        return weighted_sum / (col("at_merchant.payments") - 1 + _OVERALL_WEIGHT)

    mean = leave_one_out_mean("log_sum", log_amount)
    variance = leave_one_out_mean("log_squares", log_amount**2) - mean**2
    return mean, sqrt(greatest(variance, lit(_MIN_LOG_STDDEV**2)))


def _anomaly_reasons(sensitivity: AnomalyThresholds) -> Column:
    """Return a payment's comma-separated anomaly reasons, or an empty string if there are none."""
    z_score = col("size_deviations")
    merchant_payments = col("merchant_payments")
    has_few_one_off_merchants, has_few_one_off_groups = (
        _trait_frequency(col(name), col(f"everyone.{name}"))
        <= sensitivity.one_off_share
        for name in ("one_off_merchants", "one_off_lines")
    )
    is_unusual_group = (
        (col("line_payments") == 1) & (col("line") != "") & has_few_one_off_groups
    )
    is_unusual_merchant = (
        (merchant_payments == 1)
        & (col("overall.payments") > 1)
        & (has_few_one_off_merchants | is_unusual_group)
    )
    variance = (
        col("at_merchant.log_squares") / merchant_payments
        - (col("at_merchant.log_sum") / merchant_payments) ** 2
    )
    is_standing_order = (merchant_payments >= _STANDING_PAYMENTS) & (
        variance <= _STANDING_LOG_SPREAD**2
    )
    return concat_ws(
        ",",
        when(z_score >= sensitivity.deviations, "size"),
        when(is_unusual_merchant & (z_score >= 1), "merchant"),
        when(
            (col("hour_share") <= sensitivity.hour_share) & ~is_standing_order, "hour"
        ),
    )
