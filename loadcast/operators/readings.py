"""Validate historical load readings, derive their features and aggregate them per cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit, struct, var_pop, when

from loadcast.functions.cells import calendar_fields
from loadcast.functions.expressions import pushdown_barrier
from loadcast.functions.metrics import weighted_mean
from loadcast.functions.names import known_name
from loadcast.functions.numbers import finite_or_null, is_finite
from loadcast.grid import CELL_COLS, Grid
from loadcast.models.regressor import feature_array
from loadcast.operators.lookup import Lookup, lookup_predictions
from loadcast.operators.regions import encode_regions


def with_calendar_features(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add the hour, day (Sunday is 1) and month of a timestamp."""
    return df.withColumns(calendar_fields(col(ts_col)))


def clean_readings(readings_df: DataFrame, grid: Grid) -> DataFrame:
    """Add cell columns to every reading and null out unknown regions and non-finite energy."""
    region = known_name(col("region"), grid.names).alias("region")
    other_cols = [name for name in readings_df.columns if name != "region"]
    enriched_df = with_calendar_features(
        readings_df.select(*other_cols, pushdown_barrier(region))
    )
    return enriched_df.withColumn("energy", finite_or_null(col("energy")))


def usable_readings(readings_df: DataFrame, grid: Grid) -> DataFrame:
    """Filter to readings with a timestamp, finite energy and a known region; add cell columns."""
    valid_df = readings_df.filter(col("ts").isNotNull() & is_finite(col("energy")))
    return clean_readings(valid_df, grid).filter("region IS NOT NULL")


def label_readings(readings_df: DataFrame, grid: Grid) -> DataFrame:
    """Add ``features`` to valid readings, and a ``reason`` and ``raw`` values to invalid ones."""
    cleaned_df = clean_readings(
        readings_df.withColumn("raw", struct("ts", "region", "energy")), grid
    )
    reason = expr("""CASE WHEN ts IS NULL THEN 'no time'
                WHEN energy IS NULL THEN 'energy is not a finite number'
                WHEN region IS NULL THEN 'unknown region' END""")
    return encode_regions(cleaned_df, grid).withColumns(
        {
            "features": when(reason.isNull(), feature_array()),
            "reason": reason,
            "raw": when(reason.isNotNull(), col("raw")),
        }
    )


def with_residuals(cleaned_df: DataFrame, lookup: Lookup) -> DataFrame:
    """Add ``prediction`` and ``residual``. The residual is null if energy or prediction is null."""
    return lookup_predictions(cleaned_df, lookup).withColumn(
        "residual", expr("energy - prediction")
    )


def summarize_cells(usable_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute reading_count, mean_energy and energy_variance per cell and ``group_cols``.

    These are sufficient statistics for squared loss, so fitting and most error metrics never rescan
    the readings. Partial aggregation runs before the shuffle, however skewed the cells are.
    """
    return usable_df.groupBy(*group_cols, *CELL_COLS).agg(
        F.count("*").alias("reading_count"),
        avg("energy").alias("mean_energy"),
        var_pop("energy").alias("energy_variance"),
    )


def merge_cell_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge ``summarize_cells`` output into one row per cell."""
    count = col("reading_count")
    mean = col("mean_energy")
    pooled_mean = weighted_mean(mean, count)
    mean_square = weighted_mean(col("energy_variance") + mean * mean, count)
    return summaries_df.groupBy(*CELL_COLS).agg(
        F.sum(count).alias("reading_count"),
        pooled_mean.alias("mean_energy"),
        greatest(mean_square - pooled_mean * pooled_mean, lit(0.0)).alias(
            "energy_variance"
        ),
    )
