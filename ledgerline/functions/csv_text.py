"""Parse semicolon-delimited CSV stored in a string column.

``from_csv`` parses a single record and ``spark.read.csv`` needs files with a common header, whereas
each downloaded file here is a single column value with its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
)

SEPARATOR = ";"

# Possessive quantifiers prevent backtracking and stack growth on long cells.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = rf"(?:[^{SEPARATOR}\r\n]++|\r(?!\n))*+"
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}")?+{_UNQUOTED_TEXT_PATTERN}'
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:{SEPARATOR}{_CELL_PATTERN})*+)(?:\r?\n|\z)"


def split_csv_records(text: Column | str) -> Column:
    """Split CSV into records, dropping the byte-order mark and blank lines. Quoted cells may span lines."""
    records = regexp_extract_all(
        regexp_replace(text, r"\A\uFEFF", ""), lit(_RECORD_PATTERN)
    )
    return array_remove(records, "")


def csv_cells(record: Column) -> Column:
    """Split a CSV record into cells and unquote them."""
    terminated_record = concat(record, lit(SEPARATOR))
    return transform(
        regexp_extract_all(terminated_record, lit(f"({_CELL_PATTERN}){SEPARATOR}")),
        _unquote,
    )


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A(?:"({_QUOTED_TEXT_PATTERN})")?(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    return concat(unescaped, regexp_extract(cell, pattern, 2))
