"""General helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import DataType


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def column_or_null(df: DataFrame, name: str, data_type: DataType) -> Column:
    """Return the named column, or a typed null with that name if it is not yet in the schema."""
    has_column = name.lower() in map(str.lower, df.columns)
    return col(name) if has_column else lit(None).cast(data_type).alias(name)


def quoted(name: str) -> str:
    """Quote a name as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that selecting it evaluates it only once per row.

    The optimizer inlines a plain expression into every downstream filter that uses it, which would
    parse a large document several times. A generator acts as an optimization barrier.
    """
    return explode(array(expr))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(as_column(value), lit(0))


def nulls_last_key(*col_names: str) -> Column:
    """Build a sort key for ``min`` and ``min_by`` that orders by the given columns, nulls last."""
    return struct(*(part for name in col_names for part in (isnull(name), col(name))))


def latest_first_key(time_col: str, *tiebreakers: str) -> Column:
    """Build a sort key whose minimum is the latest row, with ``tiebreakers`` in ascending order.

    The struct also includes the tiebreaker and time columns under their original names.
    """
    return struct(bitwise_not(time_col).alias("age"), *tiebreakers, time_col)
