"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lead,
    posexplode,
    sequence,
    when,
)


def fill_missing_days(
    daily: DataFrame, keys: Sequence[str], flows: Sequence[str]
) -> DataFrame:
    """Add rows for the missing dates between each group's first and last ``day``.

    In the added rows, the ``flows`` columns are 0 and all others are forward-filled. The input has
    one row per group and day, so the date range bounds the size of each window partition.
    """
    next_day = lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    spans = daily.withColumn("until", coalesce(date_sub(next_day, 1), "day"))
    filled = spans.select(
        "*", posexplode(sequence("day", "until")).alias("days_since", "date")
    )
    zero_filled = {
        name: when(col("days_since") == 0, col(name)).otherwise(0) for name in flows
    }
    return filled.withColumns({"day": col("date"), **zero_filled}).select(
        *daily.columns
    )
