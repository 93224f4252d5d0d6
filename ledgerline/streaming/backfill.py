"""Replay historical data through a streaming job to backfill its tables or test a change."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.times import epoch_seconds
from ledgerline.runtime import scratch_folder
from ledgerline.schemas import TIMESTAMP_NTZ
from ledgerline.streaming.runner import StreamOptions, read_landing_stream

_QUANTILE_ACCURACY = 100


class BackfillSource(NamedTuple):
    """Historical rows and the column that orders their replay. Without ``order``, the order is arbitrary."""

    rows: DataFrame
    order: str | None = None


def backfill(
    start_query: Callable[..., StreamingQuery],
    *sources: BackfillSource,
    batches: int = 3
) -> None:
    """Replay all rows through ``start_query(*streams, options=...)`` in consecutive batches.

    Rows with the same ordering value land in the same batch. The query stops after each batch and
    resumes from its checkpoint for the next.
    """
    spark = sources[0].rows.sparkSession
    landing_dirs = [scratch_folder(spark, "inbox") for _ in sources]
    for batch_dfs in zip(*(_split_into_batches(source, batches) for source in sources)):
        for df, path in zip(batch_dfs, landing_dirs):
            df.write.mode("append").parquet(path)
        streams = (
            read_landing_stream(spark, path, df.schema)
            for df, path in zip(batch_dfs, landing_dirs)
        )
        start_query(*streams, options=StreamOptions(drain=True)).awaitTermination()


def _split_into_batches(source: BackfillSource, num_batches: int) -> list[DataFrame]:
    """Split the source into ``num_batches`` consecutive batches of roughly equal size."""
    df = source.rows
    order_col = _get_order_column(source)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (
        df.agg(percentile_approx(order_col, quantiles, _QUANTILE_ACCURACY)).first()[0]
        or []
    )
    batch_index = sum(
        ((order_col > boundary).cast("int") for boundary in boundaries[:-1]), lit(0)
    )
    return [df.filter(batch_index == i) for i in range(num_batches)]


def _get_order_column(source: BackfillSource) -> Column:
    if source.order is None:
        return F.hash(*source.rows.columns)
    if source.rows.schema[source.order].dataType == TIMESTAMP_NTZ:
        return epoch_seconds(source.order)
    return col(source.order)
