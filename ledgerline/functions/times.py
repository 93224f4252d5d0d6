"""Helpers for epoch seconds and wall-clock timestamps.

Wall-clock timestamps use ``timestamp_ntz``. Functions such as ``date_format`` and ``timestampdiff``
are avoided because they convert through the session time zone and give wrong results in its DST gap.
"""

import time
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    floor,
    lit,
    substring_index,
    timestamp_add,
    trunc,
)

from ledgerline.functions.columns import as_column

HOUR = 3600
DAY = 24 * HOUR
# The ledger's local time is fixed at UTC+2, with no daylight saving time.
LOCAL_OFFSET = 2 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_utc_datetime(unix_seconds: Column | str) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("SECOND", as_column(unix_seconds), expr(_EPOCH))


def to_local_datetime(
    unix_seconds: Column | str, time_zone: str | None = None
) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in ``time_zone``, defaulting to the ledger's fixed offset."""
    if time_zone is None:
        return to_utc_datetime(as_column(unix_seconds) + LOCAL_OFFSET)
    return convert_timezone(lit("UTC"), lit(time_zone), to_utc_datetime(unix_seconds))


def to_local_date(unix_seconds: Column | str) -> Column:
    """Convert epoch seconds to a date at the ledger's fixed offset."""
    return to_local_datetime(unix_seconds).cast("date")


def to_epoch_decimal(clock: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to decimal epoch seconds with microsecond precision."""
    return (as_column(clock) - expr(_EPOCH)).cast("decimal(19,6)")


def epoch_seconds(clock: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to whole epoch seconds, rounding down."""
    return floor(to_epoch_decimal(clock)).cast("long")


def minute_label(clock: Column | str) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm``."""
    return substring_index(as_column(clock).cast("string"), ":", 2)


def format_month(clock: Column | str) -> Column:
    """Format a ``timestamp_ntz`` or date as ``yyyy-MM``."""
    return substring_index(as_column(clock).cast("date").cast("string"), "-", 2)


def first_of_month(clock: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the first day of its month, as a date."""
    return trunc(as_column(clock).cast("date"), "month")


def month_start_epoch(unix_seconds: int, time_zone: str = "UTC") -> int:
    """Return the start of the month containing ``unix_seconds`` in ``time_zone``, as epoch seconds."""
    local_dt = datetime.fromtimestamp(unix_seconds, ZoneInfo(time_zone))
    return int(
        datetime(local_dt.year, local_dt.month, 1, tzinfo=local_dt.tzinfo).timestamp()
    )


def resolve_as_of(as_of: int | None) -> int:
    """Return ``as_of``, defaulting to the current time in epoch seconds."""
    return int(time.time()) if as_of is None else as_of
