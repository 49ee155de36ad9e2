"""Model scoring. Scores are computed once per grid cell and joined onto large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    dayofweek,
    desc,
    explode,
    last_day,
    lit,
    make_date,
    row_number,
    sequence,
    timestamp_add,
)

from loadcast.execution import ROW_OVERHEAD_BYTES, with_join_hint
from loadcast.functions.expressions import pushdown_barrier
from loadcast.grid import CELL_COLS, FEATURE_COLS, Grid
from loadcast.models.ensemble import TreeEnsemble
from loadcast.models.regressor import Regressor
from loadcast.operators.cells import feature_grid
from loadcast.operators.lookup import Lookup, to_lookup

Model = TreeEnsemble | Regressor


def score(rows: DataFrame, model: Model) -> DataFrame:
    """Add the unrounded, unclamped ``prediction`` to rows with the four feature columns."""
    return model.transform(rows)


def score_saved(rows: DataFrame, model_path: str) -> DataFrame:
    """Score rows with the Spark ML model at ``model_path``, failing fast if it is missing."""
    return score(rows, Regressor.load(rows.sparkSession, model_path))


def score_grid(spark: SparkSession, model: Model, grid: Grid) -> Lookup:
    """Return the model's unrounded score for every grid cell."""
    return Lookup(score(feature_grid(spark, grid), model), grid)


def precompute(spark: SparkSession, model: Model, grid: Grid) -> Lookup:
    """Build the lookup to publish, with a lookup key and rounded score for every grid cell."""
    return Lookup(to_lookup(score_grid(spark, model, grid).cells), grid)


def model_scores(models: Sequence[TreeEnsemble]) -> Column:
    """Return an array column with one score per model, in the order of ``models``."""
    return array(*(model.score() for model in models)).cast("ARRAY<DOUBLE>")


def attach_scores(
    rows: DataFrame, grid: Grid, scores: Column, num_scores: int
) -> DataFrame:
    """Add ``scores``, an array of length ``num_scores``, evaluated per cell rather than per row."""
    cells = feature_grid(rows.sparkSession, grid)
    cell_scores = cells.select(*CELL_COLS, pushdown_barrier(scores.alias("scores")))
    return rows.join(
        with_join_hint(cell_scores, grid.table_bytes(num_scores)),
        list(CELL_COLS),
        "left",
    )


def score_unchecked(rows: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Score a large table whose integer features may fall outside the grid.

    The score is constant beyond a feature's outermost split thresholds, so rows are clamped to that
    bounding box and joined with its precomputed scores. Falls back to evaluating the trees for
    every row if the box is too large.
    """
    bounding_box = model.deciding_box()
    if bounding_box is None:
        return score(rows, model)
    point_scores = score(bounding_box.points(rows.sparkSession), model).select(
        "point_no", "prediction"
    )
    return (
        rows.withColumn("point_no", bounding_box.nearest_point(FEATURE_COLS))
        .join(
            with_join_hint(point_scores, bounding_box.size * ROW_OVERHEAD_BYTES),
            "point_no",
            "left",
        )
        .drop("point_no")
    )


def forecast_year(lookup: Lookup, year: int) -> DataFrame:
    """Expand a lookup into an hourly forecast for a year: region, ts, prediction, is_daily_peak.

    Dates with the same month and weekday share a profile, so peaks are flagged before the explode.
    """
    peak_window = Window.partitionBy("region", "month", "day").orderBy(
        desc("prediction"), "hour"
    )
    month_start = make_date(lit(year), "month", lit(1))
    return (
        lookup.cells.withColumn("is_daily_peak", row_number().over(peak_window) == 1)
        .withColumn("date", explode(sequence(month_start, last_day(month_start))))
        .filter(dayofweek("date") == col("day"))
        .select(
            "region",
            timestamp_add("HOUR", "hour", col("date").cast("timestamp_ntz")).alias(
                "ts"
            ),
            "prediction",
            "is_daily_peak",
        )
    )
