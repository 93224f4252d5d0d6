"""Forecast next month's spending per account.

Monthly spending is spiky and the target metric is absolute error, so the forecast uses the account's
median monthly spending rather than the mean. The median is scaled by one factor for active accounts and
another for accounts that spent nothing last month. Both factors are fitted by backtesting.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    least,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from ledgerline.functions.money import total
from ledgerline.operators.spending import is_payment
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.staging_table import read_staging
from ledgerline.plans.tables import Tables
from ledgerline.runtime import materialize
from ledgerline.sources.catalog import Namespace

_CANDIDATE_FACTORS = tuple(tenths / 10 for tenths in range(13))
_BACKTEST_MONTHS = 3


def build_monthly_histories(staged: DataFrame, month: date) -> DataFrame:
    """Return ``history``, ``last_month`` and ``actual`` for each account with payments before ``month``.

    ``history`` lists monthly spending from the previous month back to the account's first, so its length
    is bounded by the number of elapsed months. ``actual`` is the spending in ``month`` itself.
    """
    months_ago = (month.year - year("ts")) * 12 + month.month - F.month("ts")
    lag, spent = col("ago"), col("spent")
    history = transform(
        sequence(lit(1), array_max(map_keys("months"))),
        lambda n: coalesce(col("months")[n].cast("double"), lit(0.0)),
    )
    return (
        staged.filter(is_payment() & (months_ago >= 0))
        .select("account_id", "trn_id", "ts", "amount")
        .distinct()
        .groupBy("account_id", months_ago.alias("ago"))
        .agg(total(-col("amount")).alias("spent"))
        .groupBy("account_id")
        .agg(
            map_from_entries(collect_list(when(lag > 0, struct(lag, spent)))).alias(
                "months"
            ),
            total(when(lag == 1, spent)).alias("last_month"),
            total(when(lag == 0, spent)).alias("actual"),
        )
        .filter(F.size("months") > 0)
        .select("account_id", history.alias("history"), "last_month", "actual")
    )


def _median(history: Column) -> Column:
    sorted_values = sort_array(history)
    size = F.size(history)
    return (
        sorted_values[((size - 1) / 2).cast("int")]
        + sorted_values[(size / 2).cast("int")]
    ) / 2


def _is_active(history: Column) -> Column:
    return history[0] > 0


def fit_factors(histories: DataFrame) -> dict[bool, float]:
    """Return the scale factors for active and inactive accounts that minimize backtest error on recent months."""
    recent_months = posexplode(F.slice("history", 1, _BACKTEST_MONTHS)).alias(
        "index", "spent"
    )
    prior_history = F.slice("history", col("index") + 2, F.size("history"))
    backtests = (
        histories.select("history", recent_months)
        .filter(F.size(prior_history) > 0)
        .select(
            "spent",
            _is_active(prior_history).alias("active"),
            _median(prior_history).alias("median"),
        )
    )

    def evaluate_factor(factor: float) -> Column:
        error = F.sum(F.abs(col("median") * factor - col("spent")))
        return struct(error.alias("error"), lit(factor).alias("factor"))

    best_factors = backtests.groupBy("active").agg(
        least(*map(evaluate_factor, _CANDIDATE_FACTORS))["factor"]
    )
    return {True: 1.0, False: 1.0} | dict(best_factors.collect())


def forecast(histories: DataFrame, factors: dict[bool, float]) -> DataFrame:
    """Replace each account's ``history`` with its ``forecast``."""
    history = col("history")
    factor = when(_is_active(history), factors[True]).otherwise(factors[False])
    return histories.withColumn("forecast", factor * _median(history)).drop("history")


def forecast_spend(
    namespace: Namespace, month: date, tables: Tables = Tables()
) -> Report:
    """Forecast ``month`` from earlier data and report its error alongside that of a naive last-month baseline."""
    histories = materialize(
        build_monthly_histories(read_staging(namespace, tables), month)
    )
    error_metrics = {
        name: F.sum(F.abs(col(prediction_col) - col("actual"))).cast("double")
        for name, prediction_col in (
            ("absolute_error", "forecast"),
            ("baseline_error", "last_month"),
        )
    }
    load = namespace.replace(
        tables.forecasts,
        forecast(histories, fit_factors(histories)),
        observe=error_metrics,
    )
    return build_report("forecast_spend", load, **load.observed)
