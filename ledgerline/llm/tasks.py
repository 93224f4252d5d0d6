"""Helpers for running Python functions over Arrow batches on the executors."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Maximum number of rows from a batch to materialize as Python objects at once.
_SLICE_ROWS = 256


def slice_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterator[Batch],
) -> Iterator[Batch]:
    """Split batches into zero-copy slices of at most ``_SLICE_ROWS`` rows."""
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            yield batch.slice(start, _SLICE_ROWS)


def apply_batched_udf(
    func: Callable[..., Any], return_type: str, *cols: Column | str
) -> Column:
    """Apply ``func`` to each row using an Arrow UDF. Struct results must be returned as tuples.

    Explode the returned expression directly rather than by column name. Otherwise Spark infers a
    filter and evaluates the UDF a second time for it.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            yield pa.array(
                list(map(func, *(field.to_pylist() for field in batch.flatten()))),
                arrow_type,
            )

    return arrow_udf(apply, spark_type)(struct(*cols))


def cache_per_worker[Built](
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Broadcast a factory and return a getter that calls it once per Python worker, caching across tasks."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create
