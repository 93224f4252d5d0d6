"""Skew-aware running aggregates over ordered groups.

A window partitioned by account sorts the largest account in a single task. A ``Timeline``
range-partitions each skewed group into slices, applies the window within each slice and then merges
in the aggregate of the preceding slices. Without skew, the plan is a single ordinary window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from ledgerline.functions.columns import as_column
from ledgerline.operators.skew import sample_for_skew
from ledgerline.runtime import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate and the function that merges two of its partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    include_own: bool

    def over(self, window: WindowSpec) -> Column:
        """Aggregate over all preceding rows, including the current row if ``include_own`` is set."""
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.include_own else -1
        )
        return self.aggregate(self.value).over(frame)


def running_sum(value: Column | str, include_own: bool = True) -> RunningAggregate:
    """Return a running sum that ignores nulls."""
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: coalesce(a + b, a, b), include_own
    )


def running_min(value: Column | str, include_own: bool = True) -> RunningAggregate:
    """Return a running minimum that ignores nulls."""
    return RunningAggregate(as_column(value), F.min, least, include_own)


def running_max(value: Column | str, include_own: bool = True) -> RunningAggregate:
    """Return a running maximum that ignores nulls."""
    return RunningAggregate(as_column(value), F.max, greatest, include_own)


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within each group."""
    return running_sum(lit(1))


class Timeline:
    """Computes running aggregates partitioned by ``keys`` and sorted ascending by ``order_by``.

    With no keys, all rows form one group. Slice boundaries are sampled from ``like``, which is either
    the DataFrame to scan or a cheaper one with the same columns and a similar distribution. The
    boundaries do not affect the result. Rows with equal sort keys share a slice, so ``order_by``
    should be unique within a group.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._group = struct(*keys) if keys else lit(0)
        self._cuts = self._find_cuts(like.select(*keys, *order_by))
        self._most_cuts = 0
        if self._cuts is not None:
            self._most_cuts = self._cuts.agg(F.max(size("_cuts"))).first()[0] or 0

    def previous(self, *columns: str) -> RunningAggregate:
        """Return the previous row's sort columns and ``columns`` as a struct, or null for the first row."""
        return running_max(struct(*self._order, *columns), include_own=False)

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate.

        With skewed groups, the input is read twice. If the aggregates use all of its columns, the two
        plans are identical and Spark reuses the upstream shuffles.
        """
        if not self._most_cuts:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )

        sliced_df = self._sliced(df)
        window = Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)
        partial_df = sliced_df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        # Safe to broadcast: one row per slice of a skewed group, and parallelism bounds the slice count.
        prefix_df = broadcast(self._earlier_slices(sliced_df, aggregates))
        merged_cols = {
            name: agg.merge(col("_earlier")[name], col(name))
            for name, agg in aggregates.items()
        }
        joined_df = partial_df.join(prefix_df, ["_group", "_slice"], "left")
        return joined_df.withColumns(merged_cols).drop("_group", "_slice", "_earlier")

    def _find_cuts(self, like: DataFrame) -> DataFrame | None:
        sample = sample_for_skew(like)
        if sample is None:
            return None
        points_df = sample.rows.select(
            self._group.alias("_group"), struct(*self._order).alias("at")
        )
        groups_df = points_df.groupBy("_group").agg(
            sort_array(collect_list("at")).alias("points")
        )
        boundaries = F.filter(
            "points", lambda _, index: (index + 1) % sample.per_slice == 0
        )
        skewed_df = groups_df.filter(size("points") >= 2 * sample.per_slice)
        return materialize(skewed_df.select("_group", boundaries.alias("_cuts")))

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Assign slice indexes by binary search of the boundaries. ``_group`` is null unless skewed."""
        df = df.withColumns({"_group": self._group, "_slice": lit(0)})
        df = df.join(broadcast(self._cuts), "_group", "left")
        for power in reversed(range(self._most_cuts.bit_length())):
            candidate_slice = col("_slice") + 2**power
            reaches_boundary = try_element_at("_cuts", candidate_slice) <= struct(
                *self._order
            )
            df = df.withColumn(
                "_slice",
                when(reaches_boundary, candidate_slice).otherwise(col("_slice")),
            )
        skewed_group = when(col("_cuts").isNotNull(), col("_group"))
        return df.withColumn("_group", skewed_group).drop("_cuts")

    @staticmethod
    def _earlier_slices(
        sliced_df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        slice_totals_df = (
            sliced_df.filter(col("_group").isNotNull())
            .groupBy("_group", "_slice")
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        prefix_window = (
            Window.partitionBy("_group")
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_cols = (
            agg.aggregate(col(name)).over(prefix_window).alias(name)
            for name, agg in aggregates.items()
        )
        return slice_totals_df.select(
            "_group", "_slice", struct(*prefix_cols).alias("_earlier")
        )
