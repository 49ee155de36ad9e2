"""Generate the grid as a DataFrame, parse lookup keys into cells, and count rows per cell."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    get,
    substring_index,
    when,
)

from loadcast.execution import with_join_hint
from loadcast.functions.cells import extract_key_region, slot_fields, slot_number
from loadcast.functions.expressions import pushdown_barrier, nested_literal
from loadcast.grid import CALENDAR_COLS, CELL_COLS, DEFAULT_BOUNDS, Bounds, Grid

_CELLS_PER_TASK = 3000


def calendar_slots(spark: SparkSession, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Generate one row per (hour, day, month)."""
    slots = spark.range(bounds.slot_count, numPartitions=1)
    return slots.withColumns(slot_fields("id", bounds)).drop("id")


def with_cells(positions: DataFrame, grid: Grid) -> DataFrame:
    """Derive the cell columns and region_index from ``grid_position``.

    Positions are ordered by region, month, day and hour.
    """
    region_no = expr(f"int(grid_position DIV {grid.bounds.slot_count})")
    return positions.withColumns(
        {
            **slot_fields("grid_position", grid.bounds),
            "region_index": get(nested_literal(grid.indexes, "ARRAY<INT>"), region_no),
            "region": get(nested_literal(grid.names, "ARRAY<STRING>"), region_no),
        }
    )


def grid_position(grid: Grid) -> Column:
    """Return the grid position of the row's cell. This is the inverse of ``with_cells``."""
    region_no = (
        array_position(nested_literal(grid.names, "ARRAY<STRING>"), col("region")) - 1
    )
    return region_no * grid.bounds.slot_count + slot_number(grid.bounds)


def feature_grid(spark: SparkSession, grid: Grid) -> DataFrame:
    """Generate all cells with region_index and ``grid_position`` from a range, avoiding a join."""
    num_partitions = min(
        math.ceil(grid.cell_count / _CELLS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    positions = spark.range(grid.cell_count, numPartitions=max(num_partitions, 1)).toDF(
        "grid_position"
    )
    return with_cells(positions, grid)


def parse_lookup_keys(df: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Parse ``lookup_key`` into region, hour, day and month columns.

    All four are null if ``extract_key_region`` returns null.
    """
    key = col("lookup_key")

    def parse_int_field(position: int) -> Column:
        digits = substring_index(substring_index(key, "-", position), "-", -1)
        return when(col("region").isNotNull(), digits.try_cast("int"))

    return df.select(
        "*", pushdown_barrier(extract_key_region(key, bounds).alias("region"))
    ).withColumns(
        {
            name: parse_int_field(position)
            for position, name in enumerate(CALENDAR_COLS, start=1)
        }
    )


def cell_counts(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(*CELL_COLS).agg(count("*").alias(count_col))


def with_counts(
    cells: DataFrame, df: DataFrame, count_col: str, grid: Grid
) -> DataFrame:
    """Add each cell's row count in ``df``, defaulting to 0. All rows must be within the grid."""
    counts = with_join_hint(cell_counts(df, count_col), grid.table_bytes())
    return cells.join(counts, list(CELL_COLS), "left").fillna({count_col: 0})
