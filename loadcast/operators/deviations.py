"""Detect runs of consecutive hours in which a meter's load deviates from its prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from loadcast.functions.cells import hour_number, hour_start

TOLERANCE = 0.25
ALERT_HOURS = 3
RUN_KEY = ("meter_id", "first_hour", "last_hour")


def deviating_hours(scored: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return a one-hour run for each reading whose absolute error exceeds the tolerance.

    ``tolerance`` is a fraction of the absolute predicted value.
    """
    hour = hour_start(hour_number(col("ts")))
    exceeds_tolerance = F.abs("residual") > tolerance * F.abs("prediction")
    return scored.filter(col("meter_id").isNotNull() & exceeds_tolerance).select(
        "meter_id", hour.alias("first_hour"), hour.alias("last_hour")
    )


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each meter's overlapping or adjacent runs (gaps and islands) and add ``hour_count``.

    Runs are deduplicated first, so the size of a window partition is bounded by the time range,
    regardless of how many readings a meter sends.
    """
    meter_window = Window.partitionBy("meter_id").orderBy("first_hour", "last_hour")
    prev_max_end = F.max("last_hour").over(
        meter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = hour_number(col("first_hour"))
    end = hour_number(col("last_hour"))
    is_new_run = start > hour_number(col("reached")) + 1
    return (
        runs.select(*RUN_KEY)
        .distinct()
        .withColumn("reached", prev_max_end)
        .withColumn("run_no", count_if(is_new_run).over(meter_window))
        .groupBy("meter_id", "run_no")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
        )
        .withColumn("hour_count", (end - start + 1).cast("int"))
        .drop("run_no")
    )


def run_changes(new_hours: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the runs inserted or deleted by merging ``new_hours`` into ``runs``.

    ``runs`` must already be merged. Deleted runs are flagged as ``retired``.
    """
    merged = merge_runs(new_hours.unionByName(runs.select(*RUN_KEY)))
    deltas = merged.withColumn("change", lit(1)).unionByName(
        runs.withColumn("change", lit(-1))
    )
    changes = deltas.groupBy(*merged.columns).agg(F.sum("change").alias("change"))
    return changes.filter("change != 0").select(
        *merged.columns, expr("change < 0 AS retired")
    )


def filter_alerts(runs: DataFrame, min_hours: int = ALERT_HOURS) -> DataFrame:
    return runs.filter(col("hour_count") >= min_hours)
