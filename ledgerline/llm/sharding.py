"""Deterministically shuffle rows into evenly sized shards using only DataFrame functions.

Rows are numbered in key order, and a seeded Feistel network permutes the row numbers. Shard and slot
are computed from the row number, so changing the seed reorders rows without another sort, and the
row number for any slot can be computed without reading the data.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from ledgerline.llm.rows import (
    shuffle_cleanup,
    bind_once,
    named,
    unique_column_name,
    checkpoint_with_cleanup,
    with_struct_fields,
)

_FEISTEL_ROUNDS = 8
_WRITE_PASSES = 4
# ``monotonically_increasing_id`` stores the row position in this many low bits, with the partition id above.
_POSITION_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers in ``[0, size)`` (Black and Rogaway, CT-RSA 2002).

    The Feistel network's domain is ``size`` rounded up to a perfect square. Out-of-range results are
    permuted again until they are in range (cycle walking). A walk never revisits an out-of-range value,
    so their count bounds its length, and only about ``2 / sqrt(size)`` of all inputs need a walk.
    """

    size: int
    seed: int = 0

    def apply(self, index: Column) -> Column:
        """Return the permuted position of an index."""
        return self._walk(index, range(_FEISTEL_ROUNDS), self._round)

    def invert(self, position: Column) -> Column:
        """Return the original index for a permuted position."""
        return self._walk(position, range(_FEISTEL_ROUNDS)[::-1], self._round_undone)

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    def _halves(self, value: Column) -> tuple[Column, Column]:
        return _integer_divide(value, self._side), value % self._side

    def _noise(self, half: Column, round_index: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("long"), round_index, half), lit(self._side)
        )

    def _round(self, value: Column, round_index: Column) -> Column:
        left, right = self._halves(value)
        return (
            right * self._side + (left + self._noise(right, round_index)) % self._side
        )

    def _round_undone(self, value: Column, round_index: Column) -> Column:
        left, right = self._halves(value)
        return (
            pmod(right - self._noise(left, round_index), lit(self._side)) * self._side
            + left
        )

    def _walk(
        self, start: Column, rounds: range, round_fn: Callable[[Column, Column], Column]
    ) -> Column:
        def apply_rounds(value: Column) -> Column:
            return aggregate(lit(list(rounds)), value, round_fn)

        def permute_if_out_of_range(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(apply_rounds(value))

        def cycle_walk(initial: Column) -> Column:
            max_steps = when(initial < self.size, 0).otherwise(
                self._side**2 - self.size
            )
            return aggregate(
                array_repeat(lit(True), max_steps), initial, permute_if_out_of_range
            )

        return bind_once(apply_rounds(start.cast("long")), cycle_walk)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def add_row_numbers(
    df: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> tuple[DataFrame, int]:
    """Add a contiguous, zero-based ``row_number`` in key order (nulls first) and also return the row count.

    Ties are broken by a hash of all columns, so the numbering does not depend on the input partitioning
    or order. Even exact duplicate rows are distributed across tasks.
    """
    hashable_cols = (
        (
            named(field.name)
            if isinstance(field.dataType, AtomicType)
            and not isinstance(field.dataType, VariantType)
            else named(field.name).cast("string")
        )
        for field in df.schema
    )
    row_hash = xxhash64(
        *(part for column in hashable_cols for part in (column.isNull(), column))
    )
    position_col = unique_column_name(df, "place")
    sort_cols = [*map(named, keys), row_hash, col(position_col)]
    partitioned = df.withColumn(position_col, spark_partition_id()).repartitionByRange(
        *sort_cols
    )
    indexed = checkpoint_with_cleanup(
        partitioned.sortWithinPartitions(*sort_cols).withColumn(
            position_col, monotonically_increasing_id()
        )
    )

    partition_id = shiftright(position_col, _POSITION_BITS).cast("int")
    partition_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = [0]
    for i in range(max(partition_counts, default=0) + 1):
        offsets.append(offsets[-1] + partition_counts.get(i, 0))
    offset = from_json(lit(str(offsets)), "array<long>")[partition_id]
    numbered = indexed.withColumn(
        "row_number", offset + col(position_col) % (1 << _POSITION_BITS)
    )
    return numbered.drop(position_col), offsets[-1]


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns.

    Shard sizes differ by at most one row, and each shard's slots are contiguous from 0. Every row gets
    its own slot, including duplicates and rows with null keys. Text columns get no special handling.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, row_count = add_row_numbers(df, keys)

    def to_shard_and_slot(position: Column) -> Column:
        shard = (position % num_shards).cast("int")
        return struct(
            shard.alias("shard"), _integer_divide(position, num_shards).alias("slot")
        )

    return with_struct_fields(
        numbered,
        bind_once(
            FeistelPermutation(row_count, seed).apply(col("row_number")),
            to_shard_and_slot,
        ),
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in name order yields its rows in slot order. Many tasks can write one shard.

    Shards are written in several passes, each deleting its shuffle files before the next, so only the
    current pass's shards have a third copy on disk. ``_SUCCESS`` is written after the final pass.
    """
    for pass_index in range(_WRITE_PASSES):
        with shuffle_cleanup(df.sparkSession):
            pass_df = df.filter(col("shard") % _WRITE_PASSES == pass_index)
            writer = (
                pass_df.repartitionByRange("shard", "slot")
                .sortWithinPartitions("shard", "slot")
                .write
            )
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs",
                pass_index == _WRITE_PASSES - 1,
            )
            writer.parquet(
                output_dir,
                mode="append" if pass_index else "error",
                partitionBy="shard",
            )
