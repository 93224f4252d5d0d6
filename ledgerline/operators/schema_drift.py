"""Schema drift handling for undeclared JSON keys in the bank's responses."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    lower,
    posexplode,
    schema_of_variant,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StructField, StructType, VariantType

from ledgerline.functions.columns import quoted
from ledgerline.operators.statements import parse_statement_entries
from ledgerline.schemas import BOOLEAN, LONG, STATEMENT_OBJECT_SCHEMA, STRING

# Values incompatible with an existing column's type go to a rescued column with this suffix.
RESCUED_COLUMN_SUFFIX = "_as_text"

_RESPONSE_COLUMNS = ("account_id", "loaded_at")
# The JSON types compatible with each Spark type, narrowest first. Strings accept any JSON type.
_COMPATIBLE_JSON_TYPES = {
    LONG: {"integer"},
    DoubleType(): {"integer", "fraction"},
    BOOLEAN: {"flag"},
}


@dataclass(frozen=True)
class ColumnMapping:
    """A target column, its source JSON keys in priority order, and its rescued column (``misfits``)."""

    name: str
    datatype: DataType
    keys: tuple[str, ...]
    misfits: str | None = None


def _json_type(variant_schema: Column) -> Column:
    """Classify a JSON value by its ``schema_of_variant`` result. Return null for a JSON null."""
    return (
        when(variant_schema == "BIGINT", "integer")
        .when(variant_schema.rlike("^(DECIMAL|DOUBLE)"), "fraction")
        .when(variant_schema == "BOOLEAN", "flag")
        .when(variant_schema != "VOID", "other")
    )


def _undeclared_values(entries: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the ``key`` and JSON type (``kind``) of each value not declared in the statement schema."""
    fields = entries.select(
        *passthrough_columns, explode(col("object").cast("map<string,variant>"))
    )
    return (
        fields.filter(~col("key").isin(STATEMENT_OBJECT_SCHEMA.names))
        .withColumn("written_as", schema_of_variant("value"))
        .select(
            *passthrough_columns, "key", _json_type(col("written_as")).alias("kind")
        )
    )


def undeclared_keys(responses: DataFrame) -> DataFrame:
    """Profile each undeclared key: first and last seen times, occurrences and counts by JSON type."""
    json_types = {
        "integers": "integer",
        "fractions": "fraction",
        "flags": "flag",
        "others": "other",
    }
    return (
        _undeclared_values(parse_statement_entries(responses), "loaded_at")
        .groupBy("key")
        .agg(
            F.min("loaded_at").alias("first_seen_at"),
            F.max("loaded_at").alias("last_seen_at"),
            count("*").alias("objects"),
            *(
                count_if(col("kind") == json_type).alias(name)
                for name, json_type in json_types.items()
            ),
        )
    )


def _infer_narrowest_type(types: set[str]) -> DataType:
    candidates = (
        datatype
        for datatype, accepted in _COMPATIBLE_JSON_TYPES.items()
        if types and types <= accepted
    )
    return next(candidates, STRING)


def discover_columns(
    entries: DataFrame, existing_schema: StructType
) -> list[ColumnMapping]:
    """Build mappings for the declared statement columns and any undeclared keys in the entries.

    Keys match columns case-insensitively. A new column uses the spelling that sorts first and the
    narrowest type compatible with all its values; a column in ``existing_schema`` keeps its name and type.
    Only one row per column is collected to the driver, so the result is bounded by the schema size.
    """
    discovered_keys = (
        _undeclared_values(entries)
        .distinct()
        .groupBy(lower("key").alias("folded"))
        .agg(collect_set("key"), collect_set("kind"))
        .filter(~col("folded").isin(*_RESPONSE_COLUMNS))
        .collect()
    )
    mappings = {
        field.name.lower(): ColumnMapping(
            field.name.lower(), field.dataType, (field.name,)
        )
        for field in STATEMENT_OBJECT_SCHEMA
    }
    existing = {
        f.name.lower(): ColumnMapping(f.name, f.dataType, ()) for f in existing_schema
    } | mappings
    type_conflicts = []
    for lower_name, spellings, json_types in sorted(discovered_keys):
        base = existing.get(lower_name) or ColumnMapping(
            min(spellings), _infer_narrowest_type(set(json_types)), ()
        )
        mappings[lower_name] = replace(base, keys=(*base.keys, *sorted(spellings)))
        if base.datatype != STRING and not set(
            json_types
        ) <= _COMPATIBLE_JSON_TYPES.get(base.datatype, set()):
            type_conflicts.append(lower_name)

    # Avoid name collisions: the bank may send a key with the same name as a rescued column.
    reserved = mappings.keys() | {
        lower_name
        for lower_name, mapping in existing.items()
        if mapping.datatype != STRING
    }
    for lower_name in type_conflicts:
        rescued_name = mappings[lower_name].name + RESCUED_COLUMN_SUFFIX
        while rescued_name.lower() in reserved:
            rescued_name += "_"
        reserved.add(rescued_name.lower())
        mappings[lower_name] = replace(mappings[lower_name], misfits=rescued_name)
    return list(mappings.values())


def flatten_objects(
    entries: DataFrame, mappings: list[ColumnMapping], *passthrough_columns: str
) -> DataFrame:
    """Flatten entries into raw rows with the account, load time, passthrough columns and mapped columns."""
    object_schema = StructType(
        [
            StructField(key, VariantType() if mapping.misfits else mapping.datatype)
            for mapping in mappings
            for key in mapping.keys
        ]
    )
    # Use positional field names because JSON keys may differ only in case and Spark is case-insensitive.
    positional_schema = StructType(
        [StructField(f"k{i}", field.dataType) for i, field in enumerate(object_schema)]
    )
    values_by_key = {
        key: col("values")[name]
        for key, name in zip(object_schema.names, positional_schema.names)
    }

    expressions = {}
    for mapping in sorted(mappings, key=lambda mapping: bool(mapping.misfits)):
        value = coalesce(*(values_by_key[key] for key in mapping.keys))
        if mapping.misfits:
            is_compatible = _json_type(schema_of_variant(value)).isin(
                list(_COMPATIBLE_JSON_TYPES.get(mapping.datatype, ()))
            )
            expressions[mapping.misfits] = when(~is_compatible, value.cast(STRING))
            value = when(is_compatible, value.cast(mapping.datatype))
        expressions[mapping.name] = value
    typed_entries = entries.withColumn(
        "values", col("object").try_cast(object_schema).cast(positional_schema)
    )
    projection = (
        value.alias(name)
        for name, value in expressions.items()
        if name.lower() not in passthrough_columns
    )
    return typed_entries.select(*_RESPONSE_COLUMNS, *passthrough_columns, *projection)


def describe_columns(df: DataFrame, previous_schema: StructType) -> DataFrame:
    """Report each column's type, non-null and null counts, and whether it is new since ``previous_schema``."""
    positional_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    counts = positional_df.selectExpr(
        "count(*) AS rows", *(f"count({name})" for name in positional_df.columns)
    )
    non_null_counts = array(*map(quoted, counts.columns[1:]))
    types = [field.dataType.simpleString() for field in df.schema]
    position = col("pos")
    return counts.select("rows", posexplode(non_null_counts)).select(
        lit(df.columns)[position].alias("column_name"),
        lit(types)[position].alias("data_type"),
        lit([name not in previous_schema.names for name in df.columns])[position].alias(
            "is_new"
        ),
        col("col").alias("filled_rows"),
        (col("rows") - col("col")).alias("null_rows"),
    )
