"""Numeric expressions for loads and predictions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_number, lit, replace, when


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the exact binary value of a double; only exact ties round to even.

    ``bround`` rounds the shortest decimal representation instead, so it treats 1.00005 as a tie
    even though that double is slightly larger.
    """
    return replace(format_number(value, decimals), lit(",")).try_cast("double")
