"""Jobs that prepare and score the load history and evaluate predictions against it."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from loadcast.grid import CELL_COLS
from loadcast.operators import accuracy
from loadcast.operators.readings import label_readings, clean_readings, with_residuals
from loadcast.plans.inputs import HOLDOUT_FROM, Inputs, output_path
from loadcast.sources.deliveries import deliveries
from loadcast.sources.merges import ScoredHistory
from loadcast.sources.outputs import store, store_with_quarantine
from loadcast.sources.stored import DEFAULT_PERIOD, Period
from loadcast.sources.tables import READINGS

BAND_LEVEL = Fraction(9, 10)


def build_history_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history as the model's labelled feature table; quarantine unusable readings."""
    inputs = Inputs(spark, data_dir)
    columns = ["reading_id", *CELL_COLS, "region_index", "features", "energy"]
    labelled = label_readings(inputs.readings, inputs.grid).select(
        *columns, "reason", "raw"
    )
    path = output_path(spark, out_dir, "history_features")
    return store_with_quarantine(labelled, path, "reason").select(*columns)


def score_load_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the serving model's prediction and residual for every reading, usable or not."""
    inputs = Inputs(spark, data_dir)
    scored = with_residuals(
        clean_readings(inputs.readings, inputs.grid), inputs.serving_scores
    )
    return store(
        scored.select("reading_id", "region", "prediction", "residual"),
        output_path(spark, out_dir, "scored_history"),
    )


def merge_reading_revisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Upsert each batch of readings into the scored history, keeping the latest revisions."""
    scores = Inputs(spark, data_dir).serving_scores.pinned()
    history = ScoredHistory(
        spark, output_path(spark, out_dir, "current_history"), period
    )
    for batch in deliveries(READINGS.scan(spark, data_dir), READINGS.arrival):
        history.merge(batch, scores)
    return history.read().select(
        "meter_id", "ts", "reading_id", "region", "energy", "prediction"
    )


def lookup_accuracy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served lookup's monthly accuracy against each region's measured load."""
    inputs = Inputs(spark, data_dir)
    return accuracy.monthly_accuracy(
        with_residuals(inputs.usable_readings, inputs.served_lookup)
    )


def daily_peak_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the magnitude and hour of each meter's measured daily peak with the lookup's."""
    inputs = Inputs(spark, data_dir)
    return accuracy.daily_peaks(
        with_residuals(inputs.usable_readings, inputs.served_lookup)
    )


def model_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's error metrics overall and by region, hour, weekday and month."""
    return accuracy.error_slices(Inputs(spark, data_dir).scored_readings)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the serving model's error magnitude per region and hour."""
    return accuracy.error_quantiles(Inputs(spark, data_dir).scored_readings)


def worst_predicted_readings(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top ``count`` readings per region by absolute prediction error.

    These outliers can indicate meter faults or weaknesses in the model.
    """
    inputs = Inputs(spark, data_dir)
    return accuracy.top_error_readings(
        inputs.scored_readings, inputs.grid, count
    ).select(
        "reading_id", "region", "error_rank", "ts", "energy", "prediction", "residual"
    )


def prediction_bands(
    spark: SparkSession,
    data_dir: str,
    holdout_from: date = HOLDOUT_FROM,
    level: Fraction = BAND_LEVEL,
) -> DataFrame:
    """Calibrate a prediction interval per region and measure its coverage on the holdout set."""
    inputs = Inputs(spark, data_dir)
    scored = with_residuals(inputs.usable_readings, inputs.serving_scores.pinned())
    return accuracy.calibrate_bands(scored, inputs.grid, holdout_from, level)
