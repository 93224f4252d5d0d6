"""Skew-aware joins for data in which one key holds a large share of the rows.

``join_lookup`` broadcasts the lookup if its measured size allows, and otherwise falls back to
``join_salted``, which works at any size. ``join_sparse`` avoids shuffling most rows when few match.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
Here the lookup is usually an aggregate on the join key, such as a per-account watermark, so that
optimization does not apply. Instead, hot keys are detected by sampling and then salted. The sample
only affects partitioning, never the result.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from ledgerline import runtime
from ledgerline.functions.columns import coalesce_zero, quoted
from ledgerline.schemas import INT, LONG

SALT_COLUMN = "_salt"

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 64
_BYTES_PER_VALUE = 16
# Bloom filter sizing: the number of keys per 64-bit word and the number of bits set per key.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 3
_VARIABLE_WIDTH_TYPES = (
    StringType,
    BinaryType,
    StructType,
    ArrayType,
    MapType,
    VariantType,
)


class SkewSample(NamedTuple):
    """A sample in which ``per_slice`` rows represent one slice, the target workload of a single task."""

    rows: DataFrame
    per_slice: int


def sample_for_skew(rows: DataFrame) -> SkewSample | None:
    """Sample rows for skew detection. Return None if the input is too small to need splitting.

    The slice size grows with the data so that there are at most four slices per shuffle partition.
    The sample and everything derived from it are therefore bounded by the session's parallelism.
    """
    spark = rows.sparkSession
    row_count = rows.count()
    max_slices = _SLICES_PER_PARTITION * runtime.get_shuffle_partitions(spark)
    slice_size = max(runtime.slice_rows(spark), row_count // max_slices)
    if row_count < 2 * slice_size:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_size)
    return SkewSample(
        rows.sample(samples_per_slice / slice_size, seed=0), samples_per_slice
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether their estimated size is within the broadcast threshold."""
    widths = (
        coalesce_zero(octet_length(col(quoted(field.name)).cast("string")))
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    )
    row_bytes = sum(widths, lit(_BYTES_PER_VALUE * len(rows.columns)))
    total_bytes = rows.agg(coalesce_zero(F.sum(row_bytes))).first()[0]
    return total_bytes <= runtime.get_broadcast_threshold(rows.sparkSession)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Broadcast-join the lookup if it is small enough; otherwise fall back to ``join_salted``.

    The size check adds a scan of the lookup, so materialize it first if it is expensive to compute.
    """
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, how, like)


def join_sparse(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup that matches a minority of the rows.

    Both inputs should be materialized and have matching key types. If the lookup is too large to
    broadcast, a Bloom filter of its keys is broadcast instead, and only candidate matches are shuffled.
    The filter is capped at the broadcast threshold: more keys raise the false positive rate, but there
    are no false negatives.
    """
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(keys), "left")
    max_words = runtime.get_broadcast_threshold(rows.sparkSession) // (
        2 * _BYTES_PER_VALUE
    )
    num_words = max(min(lookup.count() // _KEYS_PER_WORD, max_words), 1)
    word_index = pmod(xxhash64(*keys), lit(num_words)).alias("_word")
    offsets = (
        pmod(xxhash64(*keys, lit(n)), lit(64)).cast(INT) for n in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", lit(1).cast(LONG), n) for n in offsets),
    )
    bloom_filter = runtime.materialize(
        lookup.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    )

    probed_rows = rows.select("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = coalesce_zero("_bits").bitwiseAND(mask) == mask
    candidates, unmatched = (
        probed_rows.filter(cond).drop("_word", "_bits")
        for cond in (may_match, ~may_match)
    )
    return join_salted(candidates, lookup, keys, like=rows).unionByName(
        unmatched, allowMissingColumns=True
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a lookup of any size that has one or a few rows per key, salting hot keys.

    A hot key's rows are distributed across salt buckets, and its lookup rows are replicated to each.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive to
    compute, pass a cheaper DataFrame with the same key distribution as ``like``.
    """
    hot_keys = _find_hot_keys(rows if like is None else like, keys)
    if hot_keys is None:
        return rows.join(lookup, list(keys), how)

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", struct(*keys)).join(
            broadcast(hot_keys), "_key", "left"
        )

    num_buckets = coalesce("_pieces", lit(1))
    # Hash only integer columns; including strings would scan columns that the query may not need.
    int_columns = (
        quoted(field.name) for field in rows.schema if field.dataType in (LONG, INT)
    )
    salted = with_bucket_count(rows).withColumn(
        SALT_COLUMN,
        when(num_buckets > 1, _salt(num_buckets, *int_columns)).otherwise(0),
    )
    replicated = with_bucket_count(lookup).withColumn(
        SALT_COLUMN, explode(sequence(lit(0), num_buckets - 1))
    )
    joined = salted.drop("_key", "_pieces").join(
        replicated.drop("_key", "_pieces"), [*keys, SALT_COLUMN], how
    )
    return joined.drop(SALT_COLUMN)


def _salt(num_buckets: Column, *columns: str) -> Column:
    """Return a per-row salt in ``[0, num_buckets)`` that is deterministic across task retries.

    The salt combines the given columns with the input partition ID, so exact duplicates are spread too.
    """
    return pmod(
        pmod(xxhash64(lit(0), *columns), num_buckets) + spark_partition_id(),
        num_buckets,
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys that fill two or more slices, with their slice counts. At most two keys per shuffle partition."""
    sample = sample_for_skew(rows.select(*keys))
    if sample is None:
        return None
    num_buckets = floor(count("*") / sample.per_slice).alias("_pieces")
    bucket_counts = sample.rows.groupBy(struct(*keys).alias("_key")).agg(num_buckets)
    hot_keys = runtime.materialize(bucket_counts.filter(col("_pieces") > 1))
    return None if hot_keys.isEmpty() else hot_keys


def anti_join_existing(
    batch: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    within: DataFrame | None = None,
) -> DataFrame:
    """Return the batch rows whose keys are not already in the large ``existing`` table.

    A small batch's keys are broadcast to filter the table during its scan, avoiding a shuffle of the
    table. If the batch is expensive to compute, pass a cheaper DataFrame with all its keys as ``within``.
    """
    existing_keys = existing.select(*keys)
    batch_keys = (batch if within is None else within).select(*keys)
    if is_broadcastable(batch_keys):
        matched_keys = existing_keys.join(
            broadcast(batch_keys), list(keys), "left_semi"
        ).distinct()
        return batch.join(broadcast(matched_keys), list(keys), "left_anti")
    return join_salted(
        batch, existing_keys.distinct(), keys, "left_anti", like=batch_keys
    )
