"""Parse the bank's API responses into transactions.

A response is usable if its status is 200 and its whole body is a JSON array of objects. Each usable
response is one page, ordered newest transaction first. A full page has ``PAGE_SIZE`` objects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from ledgerline.functions.columns import evaluate_once
from ledgerline.functions.json_text import json_objects, parse_json_records
from ledgerline.operators.versions import TRANSACTION_KEYS, first_by, last_by
from ledgerline.runtime import materialize
from ledgerline.schemas import STATEMENT_OBJECT_SCHEMA

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
PAGE_SIZE = 500

_UNUSABLE_BODY_REASON = "unusable_body"


def _parse_page(*keys: str) -> Column:
    schema = StructType([STATEMENT_OBJECT_SCHEMA[key] for key in keys])
    return when(col("status") == HTTP_OK, parse_json_records("body", schema))


def with_parsed_objects(responses: DataFrame, *keys: str) -> DataFrame:
    """Replace ``body`` with ``objects``, the page parsed with only the given keys, or null if unusable."""
    return responses.withColumn("objects", evaluate_once(_parse_page(*keys))).drop(
        "body"
    )


def decode_statements(responses: DataFrame) -> DataFrame:
    """Return one typed row per object in each usable response, with its 1-based position. Keeps duplicates."""
    return _explode_typed_rows(responses, _parse_page(*STATEMENT_OBJECT_SCHEMA.names))


def decode_statements_with_rejects(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse once and return the ``decode_statements`` rows and ``get_rejected_entries`` for unusable bodies."""
    is_unusable = (col("status") == HTTP_OK) & col("objects").isNull()
    parsed = responses.withColumn(
        "objects", evaluate_once(_parse_page(*STATEMENT_OBJECT_SCHEMA.names))
    )
    parsed = materialize(parsed.withColumn("body", when(is_unusable, col("body"))))
    reject_columns = {
        "position": lit(0),
        "reason": lit(_UNUSABLE_BODY_REASON),
        "content": col("body"),
    }
    return _explode_typed_rows(parsed, col("objects")), get_rejected_entries(
        parsed.filter(is_unusable).withColumns(reject_columns)
    )


def _explode_typed_rows(responses: DataFrame, page: Column) -> DataFrame:
    keys = STATEMENT_OBJECT_SCHEMA.names
    objects = responses.select(
        "response_id",
        "account_id",
        "requested_at",
        posexplode(page).alias("index", "object"),
    )
    return objects.select(
        "response_id",
        (col("index") + 1).alias("position"),
        "account_id",
        *(col("object")[key].alias(key.lower()) for key in keys),
        col("requested_at").alias("loaded_at"),
    )


def has_required_fields() -> Column:
    """Return whether a decoded object has the ``id`` and ``time`` required of a transaction."""
    return col("id").isNotNull() & col("time").isNotNull()


def parse_statement_entries(responses: DataFrame) -> DataFrame:
    """Parse responses into entries for ingestion in a single pass.

    Each object yields a row with all its keys in the variant column ``object``. A response without
    objects yields one row with a null ``object``. Rows to quarantine have a ``reason`` and the
    offending ``content``.
    """
    is_http_ok = col("status") == HTTP_OK
    pages = responses.withColumn(
        "objects", evaluate_once(when(is_http_ok, json_objects("body")))
    )
    is_unusable = is_http_ok & col("objects").isNull()
    entries = pages.select(
        "response_id",
        "account_id",
        col("requested_at").alias("loaded_at"),
        is_unusable.alias("unusable"),
        when(is_unusable, col("body")).alias("body"),
        "objects",
    ).select("*", posexplode_outer("objects").alias("index", "object"))
    entries = entries.withColumns(
        {
            "id": try_variant_get("object", "$.id", "string"),
            "time": try_variant_get("object", "$.time", "long"),
        }
    )
    is_incomplete = col("index").isNotNull() & ~has_required_fields()
    return entries.select(
        "response_id",
        (col("index") + 1).alias("position"),
        "account_id",
        "loaded_at",
        "id",
        "time",
        "object",
        when(col("unusable"), _UNUSABLE_BODY_REASON)
        .when(is_incomplete, "no_id_or_time")
        .alias("reason"),
        when(is_incomplete, to_json("object")).otherwise(col("body")).alias("content"),
    )


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the entries to quarantine. Position 0 means the entire response body was rejected."""
    position = coalesce("position", lit(0)).alias("position")
    return entries.filter(col("reason").isNotNull()).select(
        "response_id", position, "account_id", "reason", "content"
    )


def _arrival_order() -> Column:
    return struct("response_id", "position")


def first_copies(
    transactions: DataFrame, keys: Sequence[str] = TRANSACTION_KEYS
) -> DataFrame:
    """Deduplicate transactions from overlapping pages, windows and polls, keeping the first received."""
    return first_by(transactions, keys, _arrival_order())


def deduplicate_keep_latest(transactions: DataFrame) -> DataFrame:
    """Keep the last received version of each transaction, which reflects settled holds and corrections."""
    return last_by(transactions, TRANSACTION_KEYS, _arrival_order())


def union_batches(df: DataFrame, *other_batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with nulls."""
    for batch in other_batches:
        df = df.unionByName(batch, allowMissingColumns=True)
    return df
