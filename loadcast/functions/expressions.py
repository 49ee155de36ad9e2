"""Helpers for composing column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, from_json, inline, lit, struct


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, avoiding one JVM call per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows without starting Python workers."""
    rows_array = nested_literal(rows, f"ARRAY<STRUCT<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def pushdown_barrier(*columns: Column | str) -> Column:
    """Select ``columns`` so that downstream filters reuse their values instead of recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    repeat an expensive parse for every reference. A single-row generator blocks predicate pushdown
    for these columns, while filters on all other columns still reach the scan.
    """
    return inline(array(struct(*columns)))
