"""Edits to staged transactions by id: review decisions and patches.

An edit is a row of ``seq``, ``trn_id``, ``edited_at`` and a subset of the staging columns. Edits cannot
set a column to null, so null means "leave unchanged".
"""

from collections.abc import Collection
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    substr,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from ledgerline.functions.assignments import rejection_reason, parse_assignments
from ledgerline.functions.columns import evaluate_once, quoted
from ledgerline.functions.json_text import parse_json_value, to_string_map
from ledgerline.operators.skew import join_salted, join_sparse, anti_join_existing
from ledgerline.operators.timeline import Timeline, running_row_number
from ledgerline.runtime import materialize
from ledgerline.schemas import STAGING_SCHEMA

# The payload of a category button is this prefix followed by the category name.
DECISION_PREFIX = "category:"

_DECISION_COLUMNS = ("category", "comment", "handle_marker")

EDITABLE_SCHEMA = StructType(
    [c for c in STAGING_SCHEMA if c.name not in ("account_id", "trn_id")]
)

# Sort order for combined decisions and patches: by time, with decisions first on ties.
MERGED_ORDER = ("edited_at", "is_patch", "seq")

VALID = "valid"


class EditOrder(StrEnum):
    """The ordering used to select a transaction's latest decision and its latest patch.

    Sequence numbers are assigned per source and are not comparable across sources, so the latest
    decision and the latest patch are always compared by ``MERGED_ORDER``.
    """

    SEQUENCE = "seq"
    TIME = "edited_at, seq"


def is_decision() -> Column:
    """Return whether a reply selects a category for a transaction."""
    return col("trn_id").isNotNull() & col("data").startswith(DECISION_PREFIX)


def extract_decisions(replies: DataFrame) -> DataFrame:
    """Convert decision replies to edits that set the category, blank the comment and clear the flag.

    Redelivered replies are not deduplicated.
    """
    return replies.filter(is_decision()).select(
        "seq",
        "trn_id",
        col("replied_at").alias("edited_at"),
        substr("data", lit(len(DECISION_PREFIX) + 1)).alias("category"),
        lit("").alias("comment"),
        lit(False).alias("handle_marker"),
    )


def validate_patches(patches: DataFrame) -> DataFrame:
    """Add each request's typed ``values`` and its ``verdict``: ``valid`` or the rejection reason."""
    raw_values = to_string_map(
        try_variant_get(parse_json_value("body"), "$.set_dict", "variant")
    )
    verdict = coalesce(
        rejection_reason(col("asked"), col("values"), EDITABLE_SCHEMA), lit(VALID)
    )
    return (
        patches.withColumn("asked", evaluate_once(raw_values))
        .withColumn(
            "values", evaluate_once(parse_assignments(col("asked"), EDITABLE_SCHEMA))
        )
        .withColumn("verdict", verdict)
        .drop("asked")
    )


def get_accepted_patches(validated: DataFrame) -> DataFrame:
    """Return the valid requests from ``validate_patches`` as edits."""
    return validated.filter(col("verdict") == VALID).select(
        "seq", "trn_id", col("received_at").alias("edited_at"), "values.*"
    )


def get_rejected_patches(validated: DataFrame) -> DataFrame:
    """Return the invalid requests as received, with their verdict."""
    return validated.filter(col("verdict") != VALID).drop("values")


def union_edits(decisions: DataFrame, patches: DataFrame) -> DataFrame:
    """Union decisions and patches, adding ``is_patch`` so they can be sorted by ``MERGED_ORDER``."""
    return decisions.withColumn("is_patch", lit(False)).unionByName(
        patches.withColumn("is_patch", lit(True)), allowMissingColumns=True
    )


def latest_edits_sql(
    columns: Collection[str], order: EditOrder, logged: bool = False
) -> list[str]:
    """Build aggregates that reduce a transaction's edits to each column's latest assignment, ``_<name>``.

    Like ``edited_value_sql``, this returns SQL so that a catalog view can share the logic of ``apply_edits``.
    """

    def latest_assignment_sql(name: str) -> str:
        assignment = f"struct({', '.join(MERGED_ORDER)}, {name} AS value{', logged_at' * logged})"
        decision, patch = (
            f"max_by({assignment}, if({source_filter} AND {name} IS NOT NULL, struct({order}), NULL))"
            for source_filter in ("NOT is_patch", "is_patch")
        )
        return (
            f"greatest({decision}, {patch}) AS _{name}"
            if name in _DECISION_COLUMNS
            else f"{patch} AS _{name}"
        )

    metadata_aggs = [
        f"max(struct({order})).seq AS last_edit_seq",
        "max(edited_at) AS _edited_at",
    ]
    return [
        *map(latest_assignment_sql, columns),
        *metadata_aggs,
        *["max(logged_at) AS _logged_at"] * logged,
    ]


def edited_value_sql(name: str, folded: bool = False) -> str:
    """Build SQL for a column's edited value. With ``folded``, skip an edit already applied to the row."""
    edited_value = f"coalesce(_{name}.value, {name})"
    return (
        f"if(_{name}.logged_at <= edits_folded_at, {name}, {edited_value})"
        if folded
        else edited_value
    )


def apply_edits(
    staged: DataFrame, edits: DataFrame, order: EditOrder = EditOrder.SEQUENCE
) -> DataFrame:
    """Return staged rows as if the edits were applied sequentially, with ``last_edit_seq`` added.

    Edits are first reduced to the latest value per transaction and column, so staging is joined only
    once. With few edits staging is not shuffled; with more, little beyond the edited rows is shuffled.
    Unknown ids are ignored. Edits from both sources must be combined with ``union_edits``.

    If present, ``edits_folded_at`` is a watermark: rows already include the edits whose ``logged_at`` is
    at or before it, and may have changed since. Those edits are not reapplied, and the watermark
    advances to cover the newer ones.
    """
    columns = [
        name
        for name in EDITABLE_SCHEMA.names
        if name in edits.columns and name in staged.columns
    ]
    has_watermark = "edits_folded_at" in staged.columns
    updates = {name: expr(edited_value_sql(name, has_watermark)) for name in columns}
    if has_watermark:
        updates["edits_folded_at"] = greatest("edits_folded_at", "_logged_at")
    if "is_patch" not in edits.columns:
        edits = edits.withColumn("is_patch", lit(True))

    latest = edits.groupBy("trn_id").agg(
        *map(expr, latest_edits_sql(columns, order, has_watermark))
    )
    assignments = {
        f"_{name}": col(f"_{name}").dropFields(*MERGED_ORDER) for name in columns
    }
    edited = join_sparse(
        staged, materialize(latest.withColumns(assignments)), ["trn_id"]
    ).withColumns(updates)
    return edited.select(*map(quoted, staged.columns), "last_edit_seq")


def find_unmatched_edits(edits: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the ``seq`` and ``trn_id`` of edits with no matching staged transaction."""
    return anti_join_existing(edits.select("seq", "trn_id"), staged, ["trn_id"])


def category_history(
    staged: DataFrame, replies: DataFrame, patches: DataFrame
) -> DataFrame:
    """Return each staged transaction's numbered category edits, with the old and new category."""
    edits = union_edits(
        extract_decisions(replies).distinct(),
        get_accepted_patches(validate_patches(patches)),
    )
    edits = edits.select("trn_id", *MERGED_ORDER, "category").filter(
        col("category").isNotNull()
    )
    unvalidated_edits = union_edits(
        extract_decisions(replies),
        patches.withColumnRenamed("received_at", "edited_at"),
    )

    original_categories = staged.groupBy("trn_id").agg(
        F.min("category").alias("original")
    )
    timeline = Timeline(unvalidated_edits, ["trn_id"], MERGED_ORDER)
    history = timeline.scan(
        join_salted(
            edits, original_categories, ["trn_id"], "inner", like=unvalidated_edits
        ),
        edit_no=running_row_number(),
        previous=timeline.previous("category"),
    )
    return history.select(
        "trn_id",
        col("edit_no").cast("int"),
        when(col("is_patch"), "patch").otherwise("reply").alias("source"),
        "seq",
        "edited_at",
        coalesce("previous.category", "original").alias("old_category"),
        col("category").alias("new_category"),
    )
