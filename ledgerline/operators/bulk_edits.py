"""Conditional updates to an account's staged rows, applied strictly in order.

An edit's conditions see the values set by earlier edits, so the edits cannot be reduced to one value
per column. Rows are independent of each other, however, so they are partitioned into bounded buckets,
with hot accounts salted across several, and each bucket is cogrouped with its accounts' edits. Rows of
accounts without edits pass through unchanged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerline import runtime
from ledgerline.functions.assignments import rejection_reason, parse_assignments
from ledgerline.functions.columns import evaluate_once
from ledgerline.functions.json_text import parse_json_value, to_string_map
from ledgerline.operators.edits import EDITABLE_SCHEMA
from ledgerline.operators.skew import join_lookup
from ledgerline.operators.timeline import Timeline, running_row_number
from ledgerline.schemas import STAGING_SCHEMA

runtime.ship_module_to_executors(__name__)

_ACCOUNT_KEY = ["account_id"]
_TESTABLE = STAGING_SCHEMA.names
_SETTABLE = EDITABLE_SCHEMA.names
# Sentinel: the code of a value that no condition references, and the edit index of a cell never set.
_NO_CODE = -1


def validate_bulk_edits(edits: DataFrame) -> DataFrame:
    """Add each edit's typed ``sets`` and ``tests``, and a rejection ``reason`` if it is invalid."""
    reasons = []
    for source, target, target_schema in (
        ("set_dict", "sets", EDITABLE_SCHEMA),
        ("condition_dict", "tests", STAGING_SCHEMA),
    ):
        raw_values = col(f"_{source}")
        edits = edits.withColumn(
            f"_{source}", evaluate_once(to_string_map(parse_json_value(source)))
        )
        edits = edits.withColumn(
            target, evaluate_once(parse_assignments(raw_values, target_schema))
        )
        reasons.append(
            concat(
                lit(f"{source}: "),
                rejection_reason(raw_values, col(target), target_schema),
            )
        )
    return edits.withColumn("reason", coalesce(*reasons)).drop(
        "_set_dict", "_condition_dict"
    )


def apply_bulk_edits(staged: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits that passed validation to staged rows, counting each row's matches in ``edits_applied``.

    ``edits`` is read several times, so it should be cached or stored. If an account has more edits
    than one task may hold, they are applied in several batches.
    """
    max_rows = runtime.slice_rows(staged.sparkSession)
    edits = edits.select("account_id", "seq", "sets", "tests")
    account_stats = runtime.materialize(
        edits.groupBy(*_ACCOUNT_KEY)
        .agg(count("*").alias("edits"))
        .join(staged.groupBy(*_ACCOUNT_KEY).agg(count("*").alias("rows")), _ACCOUNT_KEY)
        .withColumn("pieces", ceil(col("rows") / max_rows))
    )
    max_edits, total_rows = account_stats.agg(
        F.max("edits"),
        F.sum(col("rows") + col("pieces") * least("edits", lit(max_rows))),
    ).first()
    staged = staged.withColumn("edits_applied", lit(0))
    if not max_edits:
        return staged

    bucket_count = max(
        total_rows // max_rows, runtime.get_shuffle_partitions(staged.sparkSession)
    )

    def get_bucket_id(salt: Column) -> Column:
        """Return a shared bucket for a small account, or a dedicated bucket per salt for a hot account."""
        shared_bucket = pmod(xxhash64("account_id"), lit(bucket_count))
        return when(col("pieces") == 1, shared_bucket).otherwise(
            xxhash64("account_id", salt)
        )

    salt_counts = account_stats.select("account_id", "pieces")
    # Alias extra columns: their names are arbitrary, and cogroup does not support names with dots.
    safe_names = [
        name if name in (*STAGING_SCHEMA.names, "edits_applied") else f"c{i}"
        for i, name in enumerate(staged.columns)
    ]
    joined = join_lookup(staged.toDF(*safe_names), salt_counts, _ACCOUNT_KEY)
    # A bucket must fit in memory, so salt by row position, which spreads out even exact duplicates.
    # Sorting first keeps the salt deterministic across task retries.
    rows = joined.filter(col("pieces").isNotNull()).sortWithinPartitions(
        "trn_id", *safe_names
    )
    salt = pmod(xxhash64(monotonically_increasing_id()), col("pieces"))
    rows = rows.withColumn("bucket", get_bucket_id(salt)).drop("pieces")

    for batch_index, batch in enumerate(
        _split_into_batches(edits, max_edits, max_rows)
    ):
        replicated_edits = (
            join_lookup(batch, salt_counts, _ACCOUNT_KEY, "inner")
            .withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))
            .select(get_bucket_id(col("piece")).alias("edit_bucket"), *edits.columns)
        )
        if batch_index:
            rows = runtime.materialize(rows)
        buckets = rows.groupBy("bucket").cogroup(
            replicated_edits.groupBy("edit_bucket")
        )
        rows = buckets.applyInArrow(_edit_bucket, rows.schema.toNullable())

    unedited = joined.filter(col("pieces").isNull())
    return (
        unedited.select(*safe_names)
        .unionByName(rows.drop("bucket"))
        .toDF(*staged.columns)
    )


def _split_into_batches(
    edits: DataFrame, max_edits: int, batch_size: int
) -> list[DataFrame]:
    """Split the edits into consecutive batches of at most ``batch_size`` per account."""
    if max_edits <= batch_size:
        return [edits]
    numbered = Timeline(edits, _ACCOUNT_KEY, ["seq"]).scan(
        edits, number=running_row_number()
    )
    numbered = runtime.materialize(numbered)
    starts = range(1, max_edits + 1, batch_size)
    return [
        numbered.filter(col("number").between(start, start + batch_size - 1))
        for start in starts
    ]


def _edit_bucket(rows: pa.Table, edits: pa.Table) -> pa.Table:
    """Apply a bucket's edits in order.

    Conditions can only distinguish the values they reference. Rows that agree on those values share a
    signature and match the same edits, so edits are replayed per distinct signature instead of per row.
    """
    if not rows.num_rows or not edits.num_rows:
        return rows
    edits = edits.flatten().sort_by("seq")
    # Treat the edit's account as an extra condition. It comes first so that signatures sort by it.
    conditions = [("account_id", edits["account_id"])]
    conditions += [(name, edits[f"tests.{name}"]) for name in _TESTABLE]
    signatures = np.column_stack(
        [
            _encode_values(rows[name], condition_values)
            for name, condition_values in conditions
        ]
    )
    unique_signatures, inverse_indices = _distinct_rows(signatures)

    condition_codes = np.column_stack(
        [
            _encode_values(condition_values, condition_values)
            for _, condition_values in conditions
        ]
    )
    assignment_codes = np.ma.masked_all_like(condition_codes)
    for column, (name, condition_values) in enumerate(conditions):
        if name in _SETTABLE:
            values = edits[f"sets.{name}"]
            assignment_codes[:, column] = np.ma.array(
                _encode_values(values, condition_values),
                mask=values.is_null().to_numpy(),
            )
    match_counts, last_edits = _replay_edits(
        unique_signatures, condition_codes, assignment_codes
    )

    updates = {
        "edits_applied": pc.add(rows["edits_applied"], match_counts[inverse_indices])
    }
    for (name, _), edit_indices in zip(conditions, last_edits[:, inverse_indices]):
        if name in _SETTABLE:
            new_values = edits[f"sets.{name}"].take(
                pa.array(edit_indices, mask=edit_indices == _NO_CODE)
            )
            updates[name] = pc.coalesce(new_values, rows[name])
    return pa.table({name: updates.get(name, rows[name]) for name in rows.column_names})


def _encode_values(
    values: pa.ChunkedArray, condition_values: pa.ChunkedArray
) -> np.ndarray:
    """Dictionary-encode values against ``condition_values``. Nulls and unmatched values get ``_NO_CODE``."""
    return (
        pc.index_in(values, condition_values.unique(), skip_nulls=True)
        .fill_null(_NO_CODE)
        .to_numpy()
    )


def _distinct_rows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix's sorted distinct rows and the inverse indices. Faster than ``np.unique``."""
    order = np.lexsort(codes.T[::-1])
    sorted_codes = codes[order]
    is_first = np.append(True, (sorted_codes[1:] != sorted_codes[:-1]).any(axis=1))
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = np.cumsum(is_first) - 1
    return sorted_codes[is_first], inverse_indices


def _replay_edits(
    signatures: np.ndarray,
    condition_codes: np.ndarray,
    assignment_codes: np.ma.MaskedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each signature's number of matching edits and the index of the last edit to set each column.

    All three arguments hold codes, with one column per condition. ``signatures`` must be sorted by
    its first column.
    """
    state = signatures.T.copy()
    match_counts = np.zeros(len(signatures), np.int32)
    last_edits = np.full_like(state, _NO_CODE)
    starts, ends = (
        np.searchsorted(state[0], condition_codes[:, 0], side)
        for side in ("left", "right")
    )
    is_set = ~np.ma.getmaskarray(assignment_codes)
    for edit_index, (start, end, expected) in enumerate(
        zip(starts, ends, condition_codes)
    ):
        filter_columns = np.flatnonzero(expected != _NO_CODE)
        matches = start + np.flatnonzero(
            (state[filter_columns, start:end] == expected[filter_columns, None]).all(
                axis=0
            )
        )
        match_counts[matches] += 1
        for column in np.flatnonzero(is_set[edit_index]):
            state[column, matches], last_edits[column, matches] = (
                assignment_codes.data[edit_index, column],
                edit_index,
            )
    return match_counts, last_edits
