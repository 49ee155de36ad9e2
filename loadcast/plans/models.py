"""Jobs that validate, compare and explain the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.models import inventory
from loadcast.models.folders import ModelFolder, import_folders
from loadcast.operators.accuracy import model_errors, staged_errors
from loadcast.operators.explanations import dependence_curves, shapley_effects
from loadcast.plans.inputs import Inputs, output_path


def check_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved model's completeness, size and serving status."""
    inputs = Inputs(spark, data_dir)
    return inventory.check_models(inputs.saved_models, inputs.model_nodes)


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's feature importance for hour, day, month and region."""
    return inventory.feature_importance(Inputs(spark, data_dir).model_nodes)


def rank_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved models by their error over the whole history."""
    inputs = Inputs(spark, data_dir)
    errors = model_errors(inputs.usable_readings, inputs.models, inputs.grid)
    return inventory.rank_models(errors, inputs.saved_models)


def error_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's error by tree count, to help choose the ensemble size."""
    inputs = Inputs(spark, data_dir)
    return staged_errors(inputs.usable_readings, inputs.models, inputs.grid)


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of predicted load on each feature over historical readings."""
    inputs = Inputs(spark, data_dir)
    return dependence_curves(inputs.usable_readings, inputs.serving_scores)


def explain_grid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each cell's prediction into a base value and the four features' Shapley values."""
    inputs = Inputs(spark, data_dir)
    return shapley_effects(inputs.usable_readings, inputs.serving_scores)


def import_model_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: str | None = None,
) -> DataFrame:
    """Register Spark ML model folders in the model tables and quarantine invalid ones.

    ``folders`` is a comma-separated list of paths. It defaults to the archived model folders.
    """
    inputs = Inputs(spark, data_dir)
    path = output_path(spark, out_dir, "imported_models")
    model_folders = folders and [
        ModelFolder.at(spark, folder) for folder in str(folders).split(",")
    ]
    import_folders(spark, model_folders or inputs.model_folders, inputs.grid, path)
    imported = Inputs(spark, path)
    models = imported.saved_models.selectExpr(
        "model_id", "saved_at", "get_json_object(metadata_json, '$.uid') AS model_uid"
    )
    return models.join(imported.model_nodes, "model_id")
