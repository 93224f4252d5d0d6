"""String helpers for merchant category codes (MCCs) and merchant names."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, trim, when

from ledgerline.functions.columns import as_column


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def mcc_to_string(code: Column | str) -> Column:
    """Cast a numeric MCC to a string without zero padding, so 742 does not equal ``'0742'``."""
    return as_column(code).cast("string")


def code_number(code: Column | str) -> Column:
    """Parse a digits-only MCC as a long, returning null for other input or on 64-bit overflow."""
    return when(matches_fully(code, "[0-9]+"), as_column(code).try_cast("long"))


def merchant_name(description: Column | str) -> Column:
    """Normalize a description to lowercase words without branch numbers. Return null if no words remain."""
    normalized = trim(regexp_replace(lower(description), r"[^\p{L}\p{M}]+", " "))
    return nullif(normalized, lit(""))
