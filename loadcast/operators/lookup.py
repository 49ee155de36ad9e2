"""The lookup table, with one prediction per grid cell, and its completeness checks."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, max_by

from loadcast.execution import with_join_hint, materialize
from loadcast.functions.cells import lookup_key
from loadcast.functions.expressions import nested_literal
from loadcast.functions.numbers import round_half_even
from loadcast.grid import CELL_COLS, Grid
from loadcast.operators.cells import feature_grid, with_cells

SCHEMA_VERSION = 1
PREDICTION_DECIMALS = 4
MANIFEST_SCHEMA = (
    "schema_version INT, features ARRAY<STRING>, hour_range ARRAY<INT>, day_range ARRAY<INT>,"
    " month_range ARRAY<INT>, regions ARRAY<STRING>, region_index MAP<STRING, INT>, count BIGINT"
)

_KEY_ERROR_CONDITIONS = {
    "missing": "entry_count = 0",
    "stray": "grid_position IS NULL",
    "repeated": "entry_count > 1",
    "null": "entry_count > 0 AND prediction IS NULL",
}


class IncompleteLookupError(ValueError):
    """Raised when a lookup does not have exactly one value for each cell of its grid."""


@dataclass(frozen=True)
class Lookup:
    """A lookup table of predictions by grid cell.

    ``cells`` has a ``prediction`` column and at most one row per cell of ``grid``, so its size is
    bounded and joining to it never duplicates rows. Unknown-region errors list ``listed_regions``
    if set, and the grid's regions otherwise.
    """

    cells: DataFrame
    grid: Grid
    version: str | None = None
    is_stored: bool = False
    listed_regions: tuple[str, ...] | None = None

    def pinned(self) -> Lookup:
        """Return a materialized lookup to avoid recomputation in streams and loops."""
        if self.is_stored:
            return self
        return replace(self, cells=materialize(self.cells), is_stored=True)


def to_lookup(scored_df: DataFrame, decimals: int = PREDICTION_DECIMALS) -> DataFrame:
    """Project scored cells to the published schema, adding keys and rounding half to even."""
    return scored_df.select(
        lookup_key().alias("lookup_key"),
        *CELL_COLS,
        "region_index",
        round_half_even(col("prediction"), decimals).alias("prediction"),
    )


def lookup_predictions(
    df: DataFrame, lookup: Lookup, output_col: str = "prediction"
) -> DataFrame:
    """Left join each row's prediction as ``output_col``, which is null for unmatched rows."""
    predictions_df = lookup.cells.select(
        *CELL_COLS, col("prediction").alias(output_col)
    )
    predictions_df = with_join_hint(
        predictions_df, lookup.grid.table_bytes(), lookup.is_stored
    )
    return df.join(predictions_df, list(CELL_COLS), "left")


def reconcile_entries(entries_df: DataFrame, grid: Grid) -> DataFrame:
    """Return grid_position, entry_count and prediction for each key in the grid or ``entries_df``.

    Keys must match exactly. For duplicate keys, the entry with the highest ``entry_no`` is used,
    even if its prediction is null.
    """
    if "entry_no" not in entries_df.columns:
        entries_df = entries_df.withColumn("entry_no", lit(0))
    expected_df = feature_grid(entries_df.sparkSession, grid).select(
        lookup_key().alias("lookup_key"), "grid_position"
    )
    return (
        entries_df.select("lookup_key", "entry_no", "prediction")
        .unionByName(expected_df, allowMissingColumns=True)
        .groupBy("lookup_key")
        .agg(
            F.max("grid_position").alias("grid_position"),
            count("entry_no").alias("entry_count"),
            max_by("prediction", "entry_no").alias("prediction"),
        )
    )


def served_lookup(entries_df: DataFrame, grid: Grid) -> Lookup:
    """Build a lookup from raw entries, with an entry_count and nullable prediction for every cell."""
    grid_entries_df = reconcile_entries(entries_df, grid).filter(
        "grid_position IS NOT NULL"
    )
    return Lookup(with_cells(grid_entries_df, grid), grid)


def find_invalid_keys(entries_df: DataFrame, grid: Grid) -> DataFrame:
    """Return the keys that are missing, outside the grid, duplicated or have a null prediction."""
    flags = [
        f"{condition} AS is_{error}"
        for error, condition in _KEY_ERROR_CONDITIONS.items()
    ]
    return (
        reconcile_entries(entries_df, grid)
        .selectExpr("lookup_key", "entry_count", *flags)
        .filter(" OR ".join(f"is_{error}" for error in _KEY_ERROR_CONDITIONS))
    )


def audit_lookup(entries_df: DataFrame, grid: Grid) -> DataFrame:
    """Return one row with expected_keys, distinct_keys, a count per error type, and ``passed``."""
    error_counts = [
        f"count_if({condition}) AS {error}_keys"
        for error, condition in _KEY_ERROR_CONDITIONS.items()
    ]
    return (
        reconcile_entries(entries_df, grid)
        .selectExpr(
            "count(grid_position) AS expected_keys",
            "count_if(entry_count > 0) AS distinct_keys",
            *error_counts,
        )
        .withColumn(
            "passed",
            expr(" AND ".join(f"{error}_keys = 0" for error in _KEY_ERROR_CONDITIONS)),
        )
    )


def require_complete(entries_df: DataFrame, grid: Grid) -> None:
    """Raise ``IncompleteLookupError`` unless ``audit_lookup`` passes."""
    audit_result = audit_lookup(entries_df, grid).first().asDict()
    if not audit_result.pop("passed"):
        raise IncompleteLookupError(
            f"The lookup does not match its grid: {audit_result}."
        )


def repair_lookup(current_lookup: Lookup, fresh_lookup: Lookup) -> Lookup:
    """Fill null predictions in a ``served_lookup`` from ``fresh_lookup``, keeping existing values.

    ``action`` is 'kept', 'updated' if the served value was null, or 'inserted' for a missing key.
    """
    repaired_df = lookup_predictions(
        current_lookup.cells, fresh_lookup, "fresh"
    ).selectExpr(
        "lookup_key",
        *CELL_COLS,
        "region_index",
        "coalesce(prediction, fresh) AS prediction",
        """CASE WHEN prediction IS NOT NULL THEN 'kept'
                WHEN entry_count > 0 THEN 'updated'
                ELSE 'inserted' END AS action""",
    )
    return Lookup(repaired_df, current_lookup.grid)


def build_manifest(grid: Grid) -> dict[str, Any]:
    """Build the metadata for a complete lookup of ``grid``, in ``MANIFEST_SCHEMA`` field order."""
    return {
        "schema_version": SCHEMA_VERSION,
        "features": list(CELL_COLS),
        **{
            f"{name}_range": list(value_range)
            for name, value_range in grid.bounds.ranges.items()
        },
        "regions": grid.names,
        "region_index": grid.mapping,
        "count": grid.cell_count,
    }


def describe_lookup(entries_df: DataFrame, grid: Grid) -> DataFrame:
    """Return one row with the grid's manifest and the distinct key count, ``predictions_loaded``."""
    return (
        entries_df.agg(count_distinct("lookup_key").alias("predictions_loaded"))
        .withColumn("manifest", nested_literal(build_manifest(grid), MANIFEST_SCHEMA))
        .select("manifest.*", "predictions_loaded")
    )
