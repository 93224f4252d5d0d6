"""Spending aggregations by category, merchant category code (MCC), day, merchant and currency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    inline,
    lag,
    last,
    least,
    lit,
    row_number,
    struct,
    when,
)

from ledgerline import runtime
from ledgerline.functions.columns import coalesce_zero
from ledgerline.functions.money import (
    HOME_CURRENCY,
    major_units,
    safe_divide,
    total,
    total_received,
    total_spent,
)
from ledgerline.functions.text import merchant_name
from ledgerline.functions.times import DAY, first_of_month, to_local_date, format_month
from ledgerline.operators.calendar import fill_missing_days
from ledgerline.operators.skew import join_lookup
from ledgerline.operators.timeline import Timeline, running_sum
from ledgerline.operators.versions import current_transactions
from ledgerline.schemas import MONEY_TOTAL

_MAX_TASKS = 100_000


def is_payment() -> Column:
    """Return whether a row debits its account."""
    return col("amount") < 0


def cash_flow_aggregates(amount: Column) -> list[Column]:
    """Return aggregates for the ``transactions`` count and the ``spent`` and ``received`` totals."""
    return [
        count("*").alias("transactions"),
        total_spent(amount).alias("spent"),
        total_received(amount).alias("received"),
    ]


def monthly_category_spend(
    staged: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Aggregate by account, month and category, with the share of spend and the previous month's spend.

    Deduplication holds a task's transactions in memory, so partitions are sized to about one slice
    regardless of input size. If ``staged`` is expensive to count, pass a cheaper DataFrame with the same
    row count as ``like``. The window functions run over monthly totals, not over transactions.
    """
    spark = staged.sparkSession
    num_slices = (staged if like is None else like).count() // runtime.slice_rows(spark)
    columns = "account_id", "trn_id", "ts", "category", "amount", "cashback_amount"
    monthly_totals = (
        staged.select(*columns)
        .repartition(
            max(min(num_slices, _MAX_TASKS), runtime.get_shuffle_partitions(spark)),
            *columns,
        )
        .distinct()
        .groupBy("account_id", first_of_month("ts").alias("month"), "category")
        .agg(
            *cash_flow_aggregates(col("amount")),
            total("cashback_amount").alias("cashback"),
        )
    )
    account_month_spend = F.sum("spent").over(Window.partitionBy("account_id", "month"))
    category_window = Window.partitionBy("account_id", "category").orderBy("month")
    is_consecutive_month = lag("month").over(category_window) == add_months("month", -1)
    comparison_columns = {
        "share": safe_divide("spent", account_month_spend),
        "previous_spent": coalesce_zero(
            when(is_consecutive_month, lag("spent").over(category_window))
        ),
    }
    return monthly_totals.withColumns(comparison_columns).withColumn(
        "month", format_month("month")
    )


def merchant_group_totals(staged: DataFrame) -> DataFrame:
    """Roll up totals by MCC (``code``), MCC ``group`` and overall (``all``). Duplicate rows count once."""
    group, code = "mcc_group_description", "mcc"
    per_account = (
        staged.distinct()
        .groupBy(group, code, "account_id")
        .agg(
            count("*").alias("transactions"),
            count_if("handle_marker").alias("pending"),
            total_spent("amount").alias("spent"),
            total("cashback_amount").alias("cashback"),
        )
    )
    measures = [
        coalesce_zero(F.sum("transactions")).alias("transactions"),
        coalesce_zero(F.sum("pending")).alias("pending"),
        count_distinct("account_id").alias("accounts"),
        total("spent").alias("spent"),
        total("cashback").alias("cashback"),
    ]
    level = when(grouping(code) == 1, "group").otherwise("code").alias("level")
    subtotals = per_account.groupingSets([[group, code], [group]], group, code).agg(
        level, *measures
    )
    # Computed separately because grouping sets would return no grand total for empty input.
    grand_total = per_account.agg(lit("all").alias("level"), *measures)
    all_levels = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return all_levels.select("level", *all_levels.drop("level").columns)


def daily_balances(raw: DataFrame) -> DataFrame:
    """Return the net amount and forward-filled bank balance per account and local day."""
    last_known = F.max(
        when(col("balance").isNotNull(), struct("time", "id", "balance"))
    )
    daily_totals = (
        current_transactions(raw, "time", "amount", "balance")
        .groupBy("account_id", to_local_date("time").alias("day"))
        .agg(
            count("*").alias("transactions"),
            total(major_units("amount")).alias("net_amount"),
            major_units(last_known["balance"]).alias("closing_balance"),
        )
    )
    forward_filled_balance = last("closing_balance", ignorenulls=True).over(
        Window.partitionBy("account_id").orderBy("day")
    )
    daily_totals = daily_totals.withColumn("closing_balance", forward_filled_balance)
    return fill_missing_days(
        daily_totals, keys=["account_id"], flows=["transactions", "net_amount"]
    )


def _build_spend_events(transactions: DataFrame) -> DataFrame:
    """Emit four events per payment: entry into both windows, 1-day expiry, 30-day expiry and a read of the totals.

    The read event sorts after all updates in the same second.
    """
    events = [
        (0, 1, 1, False),
        (DAY, -1, 0, False),
        (30 * DAY, 0, -1, False),
        (0, 0, 0, True),
    ]
    event_array = array(*(struct(*map(lit, event)) for event in events))
    return (
        transactions.filter(is_payment())
        .select(
            "account_id",
            "id",
            "time",
            "amount",
            inline(event_array).alias("delay", "in_day", "in_month", "is_reading"),
        )
        .withColumn("time", col("time") + col("delay"))
        .drop("delay")
    )


def rolling_spend(raw: DataFrame) -> DataFrame:
    """Return each payment with its account's trailing 1-day and 30-day spend.

    A sliding window frame would re-aggregate a month of rows for every payment. Running sums over
    entry and expiry events have linear cost and allow a hot account to be split at any point.
    """
    spend_amount = -major_units("amount")
    timeline = Timeline(
        _build_spend_events(raw), ["account_id"], ["time", "is_reading", "id"]
    )
    totals = timeline.scan(
        _build_spend_events(current_transactions(raw, "time", "amount")),
        spent_1d=running_sum(spend_amount * col("in_day").cast("byte")),
        spent_30d=running_sum(spend_amount * col("in_month").cast("byte")),
        payments_30d=running_sum("in_month"),
    )
    return totals.filter("is_reading").select(
        "account_id",
        "id",
        "time",
        col("spent_1d").cast(MONEY_TOTAL),
        col("spent_30d").cast(MONEY_TOTAL),
        "payments_30d",
    )


def top_merchants(raw: DataFrame, top: int = 5) -> DataFrame:
    """Return each account's top merchants by spend, merging spelling variants and branches.

    Spark applies the rank limit in every task before the shuffle, so no task receives more
    than ``top`` rows per account from each input partition.
    """
    merchants = (
        current_transactions(raw, "description", "amount")
        .filter(is_payment())
        .groupBy("account_id", merchant_name("description").alias("merchant"))
        .agg(
            count("*").alias("payments"),
            total_spent(major_units("amount")).alias("spent"),
        )
        .filter(col("merchant").isNotNull())
    )
    rank_window = Window.partitionBy("account_id").orderBy(desc("spent"), "merchant")
    position = row_number().over(rank_window).alias("position")
    ranked = merchants.select("account_id", position, "merchant", "payments", "spent")
    return ranked.filter(col("position") <= top)


def foreign_currency_spend(
    raw: DataFrame, home_currency: int = HOME_CURRENCY
) -> DataFrame:
    """Aggregate foreign-currency payments by local month and currency, with average and worst exchange rates."""
    return (
        current_transactions(raw, "time", "amount", "operationamount", "currencycode")
        .filter(
            (col("currencycode") != home_currency)
            & is_payment()
            & (col("operationamount") < 0)
        )
        .groupBy(format_month(to_local_date("time")).alias("month"), "currencycode")
        .agg(
            count("*").alias("payments"),
            count_distinct("account_id").alias("accounts"),
            total_spent(major_units("amount")).alias("home_spent"),
            total_spent(major_units("operationamount")).alias("foreign_spent"),
            safe_divide(
                total(major_units("amount")), total(major_units("operationamount"))
            ).alias("rate"),
            F.max(safe_divide("amount", "operationamount")).alias("worst_rate"),
        )
        # Cap the average so that floating-point rounding cannot push it above the worst rate.
        .withColumn("rate", least("rate", "worst_rate"))
    )


def owner_cash_flow(raw: DataFrame, cursors: DataFrame) -> DataFrame:
    """Aggregate spending and income by owner and local month, across all of the owner's accounts.

    Transfers between an owner's accounts are excluded from both; the outgoing side counts as ``moved``.
    Accounts without a known owner are dropped.
    """
    owners = cursors.select("account_id", "owner_id").dropna()
    transactions = current_transactions(raw, "time", "amount", "counteraccount")
    transactions = join_lookup(transactions, owners, ["account_id"], "inner", like=raw)
    transactions = join_lookup(
        transactions,
        owners.toDF("counteraccount", "other_owner"),
        ["counteraccount"],
        like=raw,
    )
    amount = major_units("amount")
    is_internal = col("owner_id").eqNullSafe(col("other_owner"))
    return transactions.groupBy(
        "owner_id", format_month(to_local_date("time")).alias("month")
    ).agg(
        *cash_flow_aggregates(when(~is_internal, amount)),
        total_spent(when(is_internal, amount)).alias("moved"),
    )
