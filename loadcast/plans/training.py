"""Jobs for load model training, evaluation and selection."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadcast.execution import run_concurrently, with_join_hint
from loadcast.functions.cells import is_before
from loadcast.functions.expressions import create_small_df
from loadcast.grid import CALENDAR_COLS, CELL_COLS, Grid
from loadcast.models import registry, selection
from loadcast.models.regressor import Regressor, region_model_path
from loadcast.models.training import (
    DEFAULT_SETTINGS,
    fit_boosted,
    fit_per_region,
    train,
    training_cells,
)
from loadcast.operators.accuracy import model_errors
from loadcast.operators.answers import OUTCOME_COLUMNS, predict_lookup
from loadcast.operators.readings import with_residuals
from loadcast.operators.scoring import precompute, score_grid
from loadcast.plans.inputs import HOLDOUT_FROM, Inputs, output_path
from loadcast.sources.lookups import read_lookup, write_lookup
from loadcast.sources.outputs import store

_SCORED_GRID_SCHEMA = "hour INT, day INT, month INT, region STRING, prediction DOUBLE"
_HOLDOUT_ERRORS_SCHEMA = (
    "region STRING, train_count BIGINT, test_count BIGINT, train_rmse DOUBLE, test_rmse DOUBLE,"
    " test_mae DOUBLE, baseline_rmse DOUBLE"
)


def train_load_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the load model on the full history, save it, and score the grid with the saved model."""
    inputs = Inputs(spark, data_dir)
    cells = training_cells(inputs.usable_readings, inputs.grid)
    if cells.isEmpty():
        scored_df = create_small_df(spark, [], _SCORED_GRID_SCHEMA)
    else:
        model = _save_and_reload(inputs, fit_boosted(cells), out_dir)
        scored_df = score_grid(spark, model, inputs.grid).cells
    return _with_reading_counts(scored_df, cells, inputs.grid).select(
        *CELL_COLS, "reading_count", "prediction"
    )


def retrain_publish_and_answer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full release cycle: retrain, publish the new lookup, and replay requests against it.

    Each step reads the previous step's persisted output, so responses match the published lookup.
    """
    inputs = Inputs(spark, data_dir)
    model = _save_and_reload(inputs, train(inputs.readings, inputs.grid), out_dir)
    lookup_path = output_path(spark, out_dir, "lookup")
    write_lookup(precompute(spark, model, inputs.grid), lookup_path)
    responses_df = predict_lookup(inputs.requests, read_lookup(spark, lookup_path))
    return store(
        responses_df.select("request_id", "lookup_key", *OUTCOME_COLUMNS),
        output_path(spark, out_dir, "answers"),
    )


def register_trained_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain, write the model as registry tables, and compare its errors with the saved models.

    Appending the two output tables to the input tables promotes it to the serving model.
    """
    inputs = Inputs(spark, data_dir)
    model_id = registry.get_next_id(inputs.saved_models, "model_id")
    model_dir = registry.save_ensemble(
        registry.boosted_nodes(spark, train(inputs.readings, inputs.grid)),
        model_id,
        DEFAULT_SETTINGS.tree_count,
        DEFAULT_SETTINGS,
        output_path(spark, out_dir, "registered_model"),
    )
    models = [*inputs.models, *Inputs(spark, model_dir).models]
    errors_df = model_errors(inputs.usable_readings, models, inputs.grid)
    return errors_df.withColumn("is_new", col("model_id") == model_id)


def train_region_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save one model per region, so that large regions do not dominate training."""
    inputs = Inputs(spark, data_dir)
    grid = inputs.grid
    models_dir = output_path(spark, out_dir, "region_models")
    cells = training_cells(inputs.usable_readings, grid)

    def save_and_score(region: str, model: Regressor) -> DataFrame:
        region_grid = Grid.of({region: grid.mapping[region]}, grid.bounds)
        model.save(spark, region_model_path(models_dir, region), region_grid)
        return score_grid(spark, model, region_grid).cells.select(
            *CELL_COLS, "prediction"
        )

    models = fit_per_region(cells)
    region_dfs = run_concurrently(
        spark, [partial(save_and_score, *item) for item in models.items()]
    )
    scored_df = reduce(
        DataFrame.unionByName,
        region_dfs,
        create_small_df(spark, [], _SCORED_GRID_SCHEMA),
    )
    return _with_reading_counts(scored_df, cells, grid).select(
        "region", *CALENDAR_COLS, "reading_count", "prediction"
    )


def evaluate_on_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Train on readings before ``holdout_from`` and report per-region errors on the holdout set."""
    inputs = Inputs(spark, data_dir)
    split = selection.TimeSplit.at(inputs.usable_readings, inputs.grid, holdout_from)
    empty_errors_df = create_small_df(spark, [], _HOLDOUT_ERRORS_SCHEMA)
    if not split.train.count:
        return empty_errors_df
    model = fit_boosted(split.train.cells)
    model.save(spark, output_path(spark, out_dir, "holdout_model"), inputs.grid)
    holdout_df = inputs.usable_readings.filter(~is_before(holdout_from))
    predictions_df = store(
        with_residuals(holdout_df, score_grid(spark, model, inputs.grid)).drop(
            *CALENDAR_COLS
        ),
        output_path(spark, out_dir, "holdout_predictions"),
    )
    return selection.holdout_errors(split, model, predictions_df, inputs.grid).select(
        *empty_errors_df.columns
    )


def rolling_backtest(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Backtest quarterly retraining over ``year`` and report the resulting errors."""
    inputs = Inputs(spark, data_dir)
    quarter_boundaries = [
        *(date(year, month, 1) for month in (1, 4, 7, 10)),
        date(year + 1, 1, 1),
    ]
    report_df = selection.backtest(
        inputs.usable_readings, inputs.grid, quarter_boundaries
    )
    return report_df.withColumnRenamed("period_start", "quarter_start")


def tune_load_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Tune tree depth and count on a time split, refit the best model on all data, and save it."""
    path = output_path(spark, out_dir, "tuned_model")
    return _select_and_save_model(
        Inputs(spark, data_dir), holdout_from, selection.tune, path
    )


def compare_model_families(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Compare boosted trees, simpler regressors and a categorical-region variant; save the best."""
    path = output_path(spark, out_dir, "best_family_model")
    return _select_and_save_model(
        Inputs(spark, data_dir), holdout_from, selection.compare_families, path
    )


def train_with_early_stopping(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Add trees until the validation error stops improving, and save the model at that size."""
    path = output_path(spark, out_dir, "early_stopped_model")
    return _select_and_save_model(
        Inputs(spark, data_dir), holdout_from, selection.stop_early, path
    )


def continue_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    added_trees: int = 10,
) -> DataFrame:
    """Warm-start from the serving model, add trees, and save the result as a new model."""
    inputs = Inputs(spark, data_dir)
    base_model = inputs.serving_model
    settings = DEFAULT_SETTINGS
    cells = training_cells(inputs.usable_readings, inputs.grid)
    result = registry.continue_boosting(base_model, cells, added_trees, settings)
    if result.trees:
        base_nodes_df = inputs.model_nodes.filter(
            col("model_id") == base_model.model_id
        ).drop("model_id")
        new_nodes_df = registry.tree_nodes(
            spark,
            result.trees,
            settings.step_size,
            registry.get_next_id(base_nodes_df, "tree_no"),
        )
        registry.save_ensemble(
            base_nodes_df.unionByName(new_nodes_df),
            registry.get_next_id(inputs.saved_models, "model_id"),
            base_model.tree_count + added_trees,
            settings,
            output_path(spark, out_dir, "continued_model"),
        )
    return result.report


def _save_and_reload(
    inputs: Inputs, model: Regressor, out_dir: str | None
) -> Regressor:
    path = output_path(inputs.spark, out_dir, "model")
    model.save(inputs.spark, path, inputs.grid)
    return Regressor.load(inputs.spark, path)


def _with_reading_counts(
    scored_df: DataFrame, cells: DataFrame, grid: Grid
) -> DataFrame:
    counts_df = with_join_hint(
        cells.select(*CELL_COLS, "reading_count"), grid.table_bytes()
    )
    return scored_df.join(counts_df, list(CELL_COLS), "left").fillna(
        {"reading_count": 0}
    )


def _select_and_save_model(
    inputs: Inputs,
    holdout_from: date,
    select_model: Callable[[selection.TimeSplit], selection.SelectionResult],
    path: str,
) -> DataFrame:
    result = select_model(
        selection.TimeSplit.at(inputs.usable_readings, inputs.grid, holdout_from)
    )
    if result.model:
        result.model.save(inputs.spark, path, inputs.grid)
    return result.report
