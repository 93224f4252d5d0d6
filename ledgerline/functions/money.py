"""Exact monetary arithmetic. Raw amounts are integer minor units (hundredths); spending is negative."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, when

from ledgerline.functions.columns import as_column, coalesce_zero
from ledgerline.schemas import MONEY, MONEY_TOTAL

HOME_CURRENCY = 980
_CENT = Decimal("0.01")


def major_units(minor: Column | str) -> Column:
    """Convert minor units to a two-place decimal. Exact for every 64-bit value; nulls are preserved."""
    return (as_column(minor).cast("decimal(19,0)") * lit(_CENT)).cast(MONEY)


def total(amount: Column | str) -> Column:
    """Sum decimal amounts across rows, treating nulls as 0."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)


def total_spent(amount: Column | str) -> Column:
    """Sum the absolute values of negative amounts across rows."""
    amount = as_column(amount)
    return total(when(amount < 0, -amount))


def total_received(amount: Column | str) -> Column:
    """Sum positive amounts across rows."""
    amount = as_column(amount)
    return total(when(amount > 0, amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two amounts as doubles, returning null when the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
