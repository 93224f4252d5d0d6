"""Merchant code dictionaries and categorisation rules, parsed from downloaded files.

Each file is one row of ``(file_id, kind, fetched_at, body)``. Files with the same ``fetched_at`` form
a version: an English dictionary, a Ukrainian dictionary and the rules.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    col,
    collect_set,
    concat,
    explode,
    forall,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import VariantType

from ledgerline.functions.columns import evaluate_once
from ledgerline.functions.csv_text import csv_cells, split_csv_records
from ledgerline.functions.json_text import is_json_text, parse_json_records
from ledgerline.functions.text import code_number, matches_fully
from ledgerline.operators.versions import last_by
from ledgerline.schemas import DIMENSION_FILES_SCHEMA, RULES_SCHEMA, schema

ENGLISH_KIND, UKRAINIAN_KIND, RULES_KIND = KINDS = ("mcc_en", "mcc_ua", "mcc_handling")

# Null placeholders that users and spreadsheets write in the rules file.
NULL_STRINGS = ("", "NA", "N/A", "None", "null", "NULL", "NaN")

# Read fields as variants so that a number or an object is not mistaken for a string.
_VARIANT = VariantType()
DICTIONARY_RECORD = schema(
    mcc=_VARIANT,
    group=schema(type=_VARIANT, description=_VARIANT),
    shortDescription=_VARIANT,
    fullDescription=_VARIANT,
)


def _record_fields(record: Column) -> dict[str, Column]:
    return {
        "mcc": record["mcc"],
        "group_type": record["group"]["type"],
        "group_description": record["group"]["description"],
        "short_description": record["shortDescription"],
        "full_description": record["fullDescription"],
    }


def _validate_dictionaries(files: DataFrame) -> DataFrame:
    """Add each dictionary's parsed ``records`` and a rejection ``reason`` if it is invalid."""
    is_dictionary = col("kind").isin(ENGLISH_KIND, UKRAINIAN_KIND)
    records = when(is_dictionary, parse_json_records("body", DICTIONARY_RECORD))
    has_all_fields = forall(
        "records",
        lambda record: reduce(and_, map(is_json_text, _record_fields(record).values())),
    )
    reason = when(col("records").isNull(), "not_a_json_array").when(
        ~has_all_fields, "missing_field"
    )
    return files.withColumn("records", evaluate_once(records)).withColumn(
        "reason", when(is_dictionary, reason)
    )


def parse_dictionary_rows(files: DataFrame) -> DataFrame:
    """Return the flattened records of every valid dictionary. One invalid record rejects the whole file."""
    valid_files = _validate_dictionaries(
        files.filter(col("kind") != RULES_KIND)
    ).filter(col("reason").isNull())
    fields = _record_fields(col("record"))
    return valid_files.select(
        "file_id", "kind", explode("records").alias("record")
    ).select(
        "file_id",
        "kind",
        *(value.cast("string").alias(name) for name, value in fields.items())
    )


def find_invalid_files(files: DataFrame) -> DataFrame:
    """Return the dictionary files that fail validation, each with its rejection reason."""
    invalid_files = _validate_dictionaries(files).filter(col("reason").isNotNull())
    return invalid_files.select("file_id", "kind", "fetched_at", "reason")


def validate_file_versions(files: DataFrame) -> DataFrame:
    """Return each version's ``fetched_at`` and its validation errors as ``reason`` (null if valid)."""
    error = concat("kind", lit(": "), "reason")
    versions = (
        _validate_dictionaries(files)
        .groupBy("fetched_at")
        .agg(collect_set("kind").alias("kinds"), collect_set(error).alias("problems"))
    )
    missing_file_errors = transform(
        array_except(lit(list(KINDS)), "kinds"),
        lambda kind: concat(kind, lit(": no_file")),
    )
    reason = array_join(sort_array(concat("problems", missing_file_errors)), "; ")
    return versions.select("fetched_at", nullif(reason, lit("")).alias("reason"))


def get_latest_valid_file(files: DataFrame, kind: str) -> DataFrame:
    """Return the latest valid file of the given kind, or an empty DataFrame if there is none."""
    valid_files = _validate_dictionaries(files.filter(col("kind") == kind)).filter(
        col("reason").isNull()
    )
    return last_by(
        valid_files.select(*DIMENSION_FILES_SCHEMA.names),
        ["kind"],
        struct("fetched_at", "file_id"),
    )


def _extract_rule_cells(files: DataFrame) -> DataFrame:
    """Extract the four rule columns of every record as strings, locating them by each file's header."""
    records = col("records")
    rule_files = files.filter(col("kind") == RULES_KIND).select(
        "file_id", evaluate_once(split_csv_records("body")).alias("records")
    )
    rows = (
        rule_files.withColumn("header", evaluate_once(csv_cells(get(records, 0))))
        .select("file_id", "header", posexplode(records).alias("record_no", "record"))
        .filter(col("record_no") > 0)
        .withColumn("cells", evaluate_once(csv_cells(col("record"))))
    )

    def get_cell(name: str) -> Column:
        text = get("cells", (array_position("header", name) - 1).cast("int"))
        return when(~text.isin(*NULL_STRINGS), text).alias(name)

    return rows.select("file_id", "record_no", *map(get_cell, RULES_SCHEMA.names))


def _cast_rule_cells() -> dict[str, Column]:
    flag = when(
        matches_fully("handle_marker", "(?i)true|false"),
        col("handle_marker").cast("boolean"),
    )
    return {"mcc": code_number("mcc"), "handle_marker": flag}


def parse_rule_rows(files: DataFrame) -> DataFrame:
    """Parse every rules file into typed records, keeping duplicates. Unparseable cells become null."""
    return _extract_rule_cells(files).withColumns(_cast_rule_cells()).drop("record_no")


def find_unparseable_cells(files: DataFrame) -> DataFrame:
    """Return the non-null merchant codes and flags in rules files that cannot be parsed."""
    checks = (
        struct(
            lit(name).alias("column_name"),
            when(parsed.isNull(), col(name)).alias("content"),
        )
        for name, parsed in _cast_rule_cells().items()
    )
    cells = _extract_rule_cells(files).select(
        "file_id", "record_no", inline(array(*checks))
    )
    return cells.filter(col("content").isNotNull())
