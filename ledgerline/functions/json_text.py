"""Strict JSON parsing: the entire input must be a single well-formed value."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_values,
    schema_of_variant,
    try_variant_get,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StructField,
    StructType,
    VariantType,
)

from ledgerline.functions.columns import as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end"


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it satisfies ``predicate``, else null. Unlike ``when``, this evaluates it once."""
    return get(F.filter(array(value), predicate), 0)


def _parse_strict(
    text: Column | str, data_type: DataType, get_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse JSON, returning null unless the value spans the entire input.

    Spark stops after the first value and would accept ``[] <html>``. To detect trailing content, the
    input is parsed as the first element of an array whose second element must be an appended sentinel.
    """
    text = as_column(text)
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["),
        text,
        lit(f',[{{"{_SENTINEL_FIELD}":'),
        sentinel.cast("string"),
        lit("}]]"),
    )
    parsed = from_json(wrapped, ArrayType(data_type), _STRICT_JSON_OPTIONS)
    return get(
        _null_unless(parsed, lambda pair: get_sentinel(get(pair, 1)) == sentinel), 0
    )


def parse_json_value(text: Column | str) -> Column:
    """Parse any JSON value as a variant, returning null for malformed input."""
    return _parse_strict(
        text,
        VariantType(),
        lambda sentinel: try_variant_get(sentinel, f"$[0].{_SENTINEL_FIELD}", "long"),
    )


def parse_json_records(text: Column | str, schema: StructType) -> Column:
    """Parse a JSON array of objects into structs matching ``schema``. Return null for any other input."""
    schema_with_sentinel = ArrayType(
        StructType([*schema, StructField(_SENTINEL_FIELD, LongType())])
    )
    records = _parse_strict(
        text, schema_with_sentinel, lambda sentinel: get(sentinel, 0)[_SENTINEL_FIELD]
    )
    return _null_unless(
        records, lambda items: forall(items, lambda item: item.isNotNull())
    )


def json_objects(text: Column | str) -> Column:
    """Parse a JSON array of objects into variants, keeping all keys. Return null for any other input."""
    objects = _parse_strict(
        text,
        ArrayType(VariantType()),
        lambda sentinel: try_variant_get(
            get(sentinel, 0), f"$.{_SENTINEL_FIELD}", "long"
        ),
    )
    return _null_unless(objects, lambda items: forall(items, is_json_object))


def is_json_object(value: Column) -> Column:
    """Check whether a variant is an object. Never returns null."""
    return value.try_cast(f"struct<{_SENTINEL_FIELD}:long>").isNotNull()


def is_json_text(value: Column) -> Column:
    """Check whether a variant is a string. Never returns null."""
    return schema_of_variant(value).eqNullSafe("STRING")


def to_string_map(value: Column) -> Column:
    """Convert a variant to a map, returning null unless it is an object with only string values."""
    entries = _null_unless(
        value.try_cast("map<string,variant>"),
        lambda variant_map: forall(map_values(variant_map), is_json_text),
    )
    return entries.cast("map<string,string>")
