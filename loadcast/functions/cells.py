"""Conversions between timestamps, calendar fields, slots and lookup keys.

A *slot* is the zero-based index of a cell within its region, ordered by month, day and hour.
Timestamps are time zone naive, and nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import date
from itertools import groupby, product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofweek,
    expr,
    length,
    lit,
    substr,
    substring_index,
    timestamp_add,
    unix_date,
    when,
)

from loadcast.grid import Bounds

_EPOCH = date(1970, 1, 1)


def calendar_fields(ts: Column) -> dict[str, Column]:
    return {"hour": F.hour(ts), "day": dayofweek(ts), "month": F.month(ts)}


def slot_fields(slot_col: str, bounds: Bounds) -> dict[str, Column]:
    """Decode a slot into hour, day and month. Values beyond the last slot wrap around."""
    fields, stride = {}, 1
    for name, (low, high) in bounds.ranges.items():
        size = high - low + 1
        fields[name] = expr(f"int({slot_col} DIV {stride} % {size} + {low})")
        stride *= size
    return fields


def slot_number(bounds: Bounds) -> Column:
    """Compute the slot from the row's hour, day and month, which must be within ``bounds``."""
    slot = lit(0)
    for name, (low, high) in reversed(bounds.ranges.items()):
        slot = slot * (high - low + 1) + (col(name) - low)
    return slot


def lookup_key() -> Column:
    """Build the unpadded lookup key, such as ``9-3-7-NORTH-W``; null if any component is null."""
    return expr("concat(hour, '-', day, '-', month, '-', region)")


def key_prefixes(bounds: Bounds) -> list[str]:
    """Return the lookup key prefix of each slot, in slot order."""
    hours, days, months = (range(low, high + 1) for low, high in bounds.ranges.values())
    return [
        f"{hour}-{day}-{month}-" for month, day, hour in product(months, days, hours)
    ]


def extract_key_region(key: Column, bounds: Bounds) -> Column:
    """Extract the region after a key's ``hour-day-month-``; it may be empty or contain hyphens.

    Returns null unless the key starts with three unpadded numbers within ``bounds``, each followed
    by a hyphen.
    """
    prefix_pattern = "".join(
        f"(?:{_number_range_pattern(*span)})-" for span in bounds.ranges.values()
    )
    region = substr(key, length(substring_index(key, "-", 3)) + 2)
    return when(key.rlike(rf"\A{prefix_pattern}"), region)


def _number_range_pattern(low: int, high: int) -> str:
    """Build a regex for an integer range, one alternative per tens prefix: ``[89]|1[012]``."""
    tens_groups = groupby(map(str, range(low, high + 1)), lambda number: number[:-1])
    return "|".join(
        f"{tens}[{''.join(n[-1] for n in numbers)}]" for tens, numbers in tens_groups
    )


def timestamp_literal(value: date) -> Column:
    """Convert a datetime, or a date at midnight, to a timestamp literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def is_before(cutoff: date) -> Column:
    """Check whether the row's ``ts`` is before ``cutoff``."""
    return col("ts") < timestamp_literal(cutoff)


def epoch_micros(ts_col: str) -> Column:
    """Return epoch microseconds. Avoids ``timestampdiff``, which uses the session time zone."""
    return expr(f"({ts_col} - TIMESTAMP_NTZ '{_EPOCH}') DIV INTERVAL '0.000001' SECOND")


def hour_number(ts: Column) -> Column:
    """Return ``ts`` as hours since the epoch, rounded down."""
    return unix_date(ts.cast("date")).cast("long") * 24 + F.hour(ts)


def hour_start(epoch_hour: Column) -> Column:
    """Convert an ``hour_number`` to the timestamp at the start of that hour."""
    return timestamp_add("HOUR", epoch_hour, timestamp_literal(_EPOCH))
