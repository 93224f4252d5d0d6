"""Spending reports and transaction matching queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import edits, matching, spelling, spending
from ledgerline.queries.export import TABLES, read


def monthly_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly spending, income and cashback by account and category, with review decisions applied."""
    staging_df, replies_df = read(spark, folder, TABLES.staging, TABLES.replies)
    return spending.monthly_category_spend(
        edits.apply_edits(staging_df, edits.extract_decisions(replies_df)),
        like=staging_df,
    )


def merchant_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up spending, cashback and pending review counts by MCC, by MCC group and overall."""
    return spending.merchant_group_totals(*read(spark, folder, TABLES.staging))


def daily_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's daily closing balance, including days with no transactions."""
    return spending.daily_balances(*read(spark, folder, TABLES.raw))


def rolling_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment with its account's rolling 1-day and 30-day spending."""
    return spending.rolling_spend(*read(spark, folder, TABLES.raw))


def top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's top five merchants by spending."""
    return spending.top_merchants(*read(spark, folder, TABLES.raw))


def foreign_currency_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly foreign currency spending and the effective exchange rate."""
    return spending.foreign_currency_spend(*read(spark, folder, TABLES.raw))


def owner_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return each owner's monthly spending and income, excluding transfers between their own accounts."""
    return spending.owner_cash_flow(*read(spark, folder, TABLES.raw, TABLES.cursors))


def recurring_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Detect subscriptions: roughly monthly payments of the same amount to the same merchant."""
    return matching.recurring_payments(*read(spark, folder, TABLES.raw))


def double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Return suspected duplicate charges."""
    return matching.double_charges(*read(spark, folder, TABLES.raw))


def refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each refund to its original purchase."""
    return matching.match_refunds(*read(spark, folder, TABLES.raw))


def transfer_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match outgoing transfers to incoming ones and flag those between accounts with the same owner."""
    return matching.match_transfers(*read(spark, folder, TABLES.raw, TABLES.cursors))


def transfer_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of accounts linked by transfers."""
    return matching.transfer_networks(*read(spark, folder, TABLES.raw))


def merchant_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster merchant names that are transitively linked by single typos."""
    return spelling.name_groups(*read(spark, folder, TABLES.staging))
