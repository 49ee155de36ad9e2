"""Serve prediction requests. Each gets a status and exactly one of ``prediction`` and ``error``.

Requests are never shuffled, and all functions accept both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from loadcast.functions.cells import lookup_key
from loadcast.grid import Grid
from loadcast.operators.lookup import Lookup, lookup_predictions
from loadcast.operators.regions import encode_regions
from loadcast.operators.scoring import Model, score_grid
from loadcast.operators.validation import validate_requests

# Response status codes, and the error message for a lookup miss.
OK, REJECTED, MISSED = 200, 400, 500
NO_PREDICTION_ERROR = "No precomputed prediction for that combination."

OUTCOME_COLUMNS = ("status", "prediction", "error")


def with_outcome(df: DataFrame) -> DataFrame:
    """Set the final status and error from the validation ``error`` and looked-up ``prediction``."""
    status = expr(
        f"if(error IS NOT NULL, {REJECTED}, if(prediction IS NULL, {MISSED}, {OK}))"
    )
    error = coalesce("error", when(isnull("prediction"), NO_PREDICTION_ERROR))
    return df.withColumns({"status": status, "error": error})


def predict_lookup(requests: DataFrame, lookup: Lookup) -> DataFrame:
    """Predict from a lookup table. A miss gives an error row; zero and negative values are hits."""
    validated = validate_requests(requests, lookup.grid, listed=lookup.listed_regions)
    return with_outcome(
        lookup_predictions(validated.withColumn("lookup_key", lookup_key()), lookup)
    )


def predict_live(requests: DataFrame, model: Model, grid: Grid) -> DataFrame:
    """Return unrounded model predictions along with the ``region_index`` used as model input."""
    scores = score_grid(requests.sparkSession, model, grid)
    return encode_regions(predict_lookup(requests, scores), grid)


def predict_with_fallback(
    requests: DataFrame, lookup: Lookup, model: Model
) -> DataFrame:
    """Predict from the lookup table, falling back to the model on a miss.

    The ``answered_by`` column records which source was used.
    """
    scores = score_grid(requests.sparkSession, model, lookup.grid)
    validated = validate_requests(requests, lookup.grid)
    enriched = lookup_predictions(
        lookup_predictions(validated, lookup, "served"), scores, "scored"
    )
    source = when(col("served").isNotNull(), "lookup").when(
        col("error").isNull(), "model"
    )
    response_cols = {"answered_by": source, "prediction": coalesce("served", "scored")}
    return with_outcome(enriched.withColumns(response_cols)).drop("served", "scored")
