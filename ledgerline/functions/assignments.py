"""Parse and validate edit request assignments, which map column names to string values."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    exists,
    lit,
    map_keys,
    raise_error,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DataType, StructType

from ledgerline.functions.text import matches_fully
from ledgerline.schemas import TIMESTAMP_NTZ, BOOLEAN, LONG, MONEY, STRING

# Lowercase boolean literals accepted by SQL databases.
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

# Spark's casts also accept exponents, date-only values and time zone suffixes, which edits must not use.
_TYPE_PATTERNS = {
    LONG: r"[+-]?[0-9]+",
    MONEY: r"[+-]?[0-9]+(\.[0-9]+)?",
    TIMESTAMP_NTZ: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Parse a string as a staging column's data type, returning null if it is invalid."""
    if data_type == STRING:
        return text
    trimmed = trim(text)
    if data_type == BOOLEAN:
        return when(matches_fully(trimmed, "(?i)" + "|".join(TRUE_STRINGS)), True).when(
            matches_fully(trimmed, "(?i)" + "|".join(FALSE_STRINGS)), False
        )
    return when(
        matches_fully(trimmed, _TYPE_PATTERNS[data_type]), trimmed.try_cast(data_type)
    )


def parse_assignments(assignments: Column, schema: StructType) -> Column:
    """Parse an assignment map into a struct matching ``schema``, with null for unassigned fields."""
    return struct(
        *(
            parse_typed_value(assignments[field.name], field.dataType).alias(field.name)
            for field in schema
        )
    )


def rejection_reason(assignments: Column, parsed: Column, schema: StructType) -> Column:
    """Return the first validation error, or null. ``parsed`` is the output of ``parse_assignments``."""
    assigned_names = map_keys(assignments)
    valid_flags = array_remove(
        array(*(parsed[name].isNotNull() for name in schema.names)), False
    )
    return (
        when(assignments.isNull(), "malformed")
        .when(size(assigned_names) == 0, "empty")
        .when(
            exists(assigned_names, lambda name: ~name.isin(schema.names)), "bad_column"
        )
        .when(size(valid_flags) < size(assigned_names), "bad_value")
    )


def matches_all_conditions(conditions: dict[str, str], schema: StructType) -> Column:
    """Check that a row meets all equality conditions, parsing each value as its column's type.

    Null never matches. Empty conditions or an unknown column raise ``ValueError`` immediately.
    A value that cannot be parsed raises an error at query execution time.
    """
    if not conditions or not set(conditions) <= set(schema.names):
        raise ValueError(
            f"conditions must name some of {schema.names}, not {list(conditions)}"
        )

    def column_equals(name: str, text: str) -> Column:
        value = parse_typed_value(lit(text), schema[name].dataType)
        return col(name) == coalesce(
            value, raise_error(f"{text!r} does not fit {name}")
        )

    return reduce(
        and_, (column_equals(name, text) for name, text in conditions.items())
    )
