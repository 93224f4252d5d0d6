"""Helpers for adding columns to DataFrames with arbitrary column names and checkpointing intermediate results."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    transform,
    unhex,
)

from ledgerline import runtime
from ledgerline.functions.columns import evaluate_once, quoted
from ledgerline.operators.skew import join_salted

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(quoted(name))


def text_bytes(name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(named(name).cast("binary"), lit(b""))


def text_digest(name: str) -> Column:
    """Return the SHA-256 digest of a text column, for use as a deduplication or join key."""
    return unhex(sha2(text_bytes(name), 256))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for an expression that references it inside array lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete shuffle files as soon as each DataFrame or write created in this context has run."""
    return runtime.default_settings(spark, _SHUFFLE_CLEANUP_CONF)


def checkpoint_with_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and let Spark delete its upstream shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        # Spark reads this setting when a DataFrame is created, not when it is executed.
        df = df.select("*")
    return runtime.materialize(df)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lowercase name until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    name = unique_column_name(df, "fields")
    struct_df = df.select("*", evaluate_once(struct_col).alias(name))
    field_cols = {
        field: col(name)[field] for field in struct_df.schema[name].dataType.names
    }
    return struct_df.withColumns(field_cols).drop(name)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_struct: Callable[[Column], Column],
    join_fn: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Left join a ``(key, value)`` lookup table and add the fields of ``build_struct(value)`` as columns.

    The value is null for unmatched keys. The lookup is checkpointed first so adaptive query execution
    can split hot keys. If skew is expected, pass a join from ``operators.skew`` as ``join_fn``.
    """
    temp_names = [f"c{i}" for i in range(len(df.columns))]
    keyed = df.select("*", key).toDF(*temp_names, "key")
    lookup = checkpoint_with_cleanup(lookup.toDF("key", "value"))
    joined = (
        join_fn(keyed, lookup, ["key"], "left")
        if join_fn
        else keyed.join(lookup, "key", "left")
    )
    name = unique_column_name(df, "value")
    return with_struct_fields(
        joined.select(*temp_names, "value").toDF(*df.columns, name),
        build_struct(col(name)),
    ).drop(name)


def deduplicate_texts(summaries: DataFrame) -> DataFrame:
    """Deduplicate ``(id, digest, summary)`` rows by digest and checkpoint the result.

    Each output row has the minimum ``id``, the number of ``copies``, and a surrogate key ``node``.
    """
    deduplicated = summaries.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("summary").alias("summary"),
    )
    return checkpoint_with_cleanup(
        deduplicated.sortWithinPartitions("digest").withColumn(
            "node", monotonically_increasing_id()
        )
    )


def with_texts(df: DataFrame, documents: DataFrame, id: str, text: str) -> DataFrame:
    """Add a binary ``text`` column to a subset of the rows from ``deduplicate_texts``.

    The join key includes the id so that duplicates of a text are not all shuffled to one task.
    """
    keyed = documents.select(
        struct(named(id).alias("id"), text_digest(text).alias("digest")).alias("key"),
        text_bytes(text).alias("text"),
    )
    joined = keyed.join(df.withColumn("key", struct("id", "digest")), "key")
    return joined.dropDuplicates(["key"]).drop("key")


def join_materialized(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run a salted join against an aggregate on skewed keys, checkpointing the aggregate to compute it once."""
    return join_salted(df, checkpoint_with_cleanup(lookup), keys, how)
