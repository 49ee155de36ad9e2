"""Model evaluation and selection on held-out readings.

Splits are chronological, never random, because a production model only sees later readings. All
candidates are fitted and evaluated on the same ``training_cells``, so the history is scanned once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from loadcast.execution import run_concurrently
from loadcast.functions.cells import is_before
from loadcast.functions.expressions import create_small_df
from loadcast.functions.metrics import cell_mse, cell_rmse, mae, rmse, weighted_mean
from loadcast.grid import Grid
from loadcast.models.regressor import Regressor
from loadcast.models.training import (
    DEFAULT_SETTINGS,
    FAMILIES,
    TreeSettings,
    boost_once,
    fit_boosted,
    fit_family,
    training_cells,
)
from loadcast.operators.regions import region_table

TUNED_DEPTHS = (3, 5, 7)
TUNED_TREE_COUNTS = (10, 20, 40)
MAX_TREES = 100
STOPPING_TOLERANCE = 0.01

# Spark ML's early stopping rule clamps the validation MSE to this minimum.
_MIN_MSE = 0.01
_CANDIDATE_COLUMNS = (
    "train_count BIGINT, validation_count BIGINT, train_rmse DOUBLE, validation_rmse DOUBLE,"
    " is_best BOOLEAN"
)


@dataclass(frozen=True)
class Sample:
    """Aggregated cells with their reading count, mean energy and irreducible MSE (``noise``)."""

    cells: DataFrame
    count: int
    mean: float | None
    noise: float | None

    @classmethod
    def of(cls, cells: DataFrame) -> Sample:
        weight = col("reading_count")
        mean = col("mean_energy")
        count = coalesce(F.sum(weight), lit(0))
        return cls(
            cells,
            *cells.agg(count, weighted_mean(mean, weight), cell_mse(mean)).first(),
        )

    def rmse(self, model: Regressor) -> float:
        return model.transform(self.cells).agg(cell_rmse(col("prediction"))).first()[0]

    def staged_mse(self, regressor: Regressor) -> list[float]:
        """Return the reading-level MSE after each boosting iteration."""
        losses = regressor.model.evaluateEachIteration(
            regressor.assemble(self.cells), "squared"
        )
        return [self.noise + loss for loss in losses]


@dataclass(frozen=True)
class TimeSplit:
    """A train/validation split whose ``held_out`` cells cover readings on or after a cutoff."""

    cells: DataFrame
    train: Sample
    validation: Sample

    @classmethod
    def at(cls, readings: DataFrame, grid: Grid, cutoff_date: date) -> TimeSplit:
        cells = training_cells(
            readings, grid, (~is_before(cutoff_date)).alias("held_out")
        )
        tasks = [
            partial(Sample.of, cells.filter(cond))
            for cond in ("NOT held_out", "held_out")
        ]
        return cls(cells, *run_concurrently(cells.sparkSession, tasks))

    @property
    def has_both_sides(self) -> bool:
        return self.train.count > 0 and self.validation.count > 0


@dataclass(frozen=True)
class SelectionResult:
    """Candidate metrics and the selected model.

    If the training or validation set has no readings, the report is empty and the model is None.
    """

    report: DataFrame
    model: Regressor | None


def holdout_errors(
    split: TimeSplit, model: Regressor, test_df: DataFrame, grid: Grid
) -> DataFrame:
    """Compute per-region train and test errors, plus the test error of a training-mean baseline."""
    train_metrics = (
        model.transform(split.train.cells)
        .groupBy("region")
        .agg(
            F.sum("reading_count").alias("train_count"),
            cell_rmse(col("prediction")).alias("train_rmse"),
        )
    )
    residual = col("residual")
    test_metrics = test_df.groupBy("region").agg(
        F.count("*").alias("test_count"),
        rmse(residual).alias("test_rmse"),
        mae(residual).alias("test_mae"),
        rmse(col("energy") - split.train.mean).alias("baseline_rmse"),
    )
    return (
        region_table(test_df.sparkSession, grid)
        .select("region")
        .join(train_metrics, "region", "left")
        .join(test_metrics, "region", "left")
        .fillna(0, ["train_count", "test_count"])
    )


def backtest(
    readings: DataFrame,
    grid: Grid,
    cutoffs: Sequence[date],
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run an expanding-window backtest over the periods between consecutive ``cutoffs``.

    Each period is evaluated with a model trained on all earlier readings. Periods without training
    or test readings are omitted.
    """
    period_index = sum((~is_before(cutoff)).cast("int") for cutoff in cutoffs)
    cells = training_cells(
        readings.filter(is_before(cutoffs[-1])), grid, period_index.alias("period")
    )

    def run_fold(period: int) -> dict[str, Any] | None:
        train = Sample.of(cells.filter(col("period") < period))
        test = Sample.of(cells.filter(col("period") == period))
        if not (train.count and test.count):
            return None
        model = fit_boosted(train.cells, settings)
        return {
            "period_start": cutoffs[period - 1].isoformat(),
            "train_count": train.count,
            "test_count": test.count,
            "train_rmse": train.rmse(model),
            "test_rmse": test.rmse(model),
            "baseline_rmse": test.cells.agg(cell_rmse(lit(train.mean))).first()[0],
        }

    spark = readings.sparkSession
    results = run_concurrently(
        spark, [partial(run_fold, period) for period in range(1, len(cutoffs))]
    )
    return create_small_df(
        spark,
        [result for result in results if result],
        "period_start DATE, train_count BIGINT, test_count BIGINT, train_rmse DOUBLE,"
        " test_rmse DOUBLE, baseline_rmse DOUBLE",
    )


def tune(
    split: TimeSplit,
    depths: Sequence[int] = TUNED_DEPTHS,
    tree_counts: Sequence[int] = TUNED_TREE_COUNTS,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> SelectionResult:
    """Grid search depth and tree count, then refit the best on training plus validation data.

    A smaller ensemble is a prefix of a larger one, so each depth needs only one fit.
    """
    param_schema = "max_depth INT, tree_count INT"
    if not split.has_both_sides:
        return SelectionResult(_candidate_report(split, param_schema, [], None), None)

    search_settings = replace(settings, tree_count=max(tree_counts))

    def evaluate(depth: int) -> list[dict[str, Any]]:
        model = fit_boosted(
            split.train.cells, replace(search_settings, max_depth=depth)
        )
        train_mses = split.train.staged_mse(model)
        val_mses = split.validation.staged_mse(model)
        return [
            {
                "max_depth": depth,
                "tree_count": tree_count,
                "train_rmse": math.sqrt(train_mses[tree_count - 1]),
                "validation_rmse": math.sqrt(val_mses[tree_count - 1]),
            }
            for tree_count in tree_counts
        ]

    results = run_concurrently(
        split.cells.sparkSession, [partial(evaluate, depth) for depth in depths]
    )
    candidates = [candidate for depth_results in results for candidate in depth_results]
    best = min(candidates, key=itemgetter("validation_rmse", "tree_count", "max_depth"))
    best_settings = replace(
        settings, max_depth=best["max_depth"], tree_count=best["tree_count"]
    )
    best_model = fit_boosted(split.cells, best_settings)
    return SelectionResult(
        _candidate_report(split, param_schema, candidates, best), best_model
    )


def compare_families(
    split: TimeSplit,
    families: Sequence[str] = FAMILIES,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> SelectionResult:
    """Fit each family on the training set and select the one with the lowest validation RMSE."""
    param_schema = "family STRING"
    if not split.has_both_sides:
        return SelectionResult(_candidate_report(split, param_schema, [], None), None)

    def evaluate(family: str) -> tuple[dict[str, Any], Regressor]:
        model = fit_family(split.train.cells, family, settings)
        train_rmse = split.train.rmse(model)
        val_rmse = split.validation.rmse(model)
        return {
            "family": family,
            "train_rmse": train_rmse,
            "validation_rmse": val_rmse,
        }, model

    results = run_concurrently(
        split.cells.sparkSession, [partial(evaluate, name) for name in families]
    )
    best, model = min(
        results, key=lambda pair: (pair[0]["validation_rmse"], pair[0]["family"])
    )
    return SelectionResult(
        _candidate_report(split, param_schema, [row for row, _ in results], best), model
    )


def stop_early(
    split: TimeSplit,
    most_trees: int = MAX_TREES,
    tolerance: float = STOPPING_TOLERANCE,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> SelectionResult:
    """Add trees until the relative improvement in validation MSE falls below ``tolerance``.

    The report covers every iteration. Spark ML discards the tree that triggers early stopping, so
    that tree is refitted to report its errors.
    """
    spark = split.cells.sparkSession
    schema = "tree_count INT, train_mse DOUBLE, validation_mse DOUBLE, kept BOOLEAN"
    if not split.has_both_sides:
        return SelectionResult(create_small_df(spark, [], schema), None)

    model = fit_boosted(
        _with_validation_spread(split.cells),
        replace(settings, tree_count=most_trees),
        validationIndicatorCol="held_out",
        validationTol=tolerance,
    )
    loss_curves = split.train.staged_mse(model), split.validation.staged_mse(model)
    errors = list(zip(*loss_curves, strict=True))
    tree_count = len(errors)
    if tree_count < most_trees:
        errors.append(
            _errors_with_discarded_tree(
                split, model, errors[-1][1], tolerance, settings
            )
        )
    rows = [
        {
            "tree_count": n,
            "train_mse": train_mse,
            "validation_mse": val_mse,
            "kept": n <= tree_count,
        }
        for n, (train_mse, val_mse) in enumerate(errors, start=1)
    ]
    return SelectionResult(create_small_df(spark, rows, schema), model)


def _errors_with_discarded_tree(
    split: TimeSplit,
    model: Regressor,
    best_mse: float,
    tolerance: float,
    settings: TreeSettings,
) -> tuple[float, float]:
    """Return the training and validation MSE including the tree that triggered early stopping.

    One more boosting iteration normally reproduces that tree. If a tie between splits is broken
    differently and yields a tree that would have been kept, the whole model is refitted to recover
    the discarded one.
    """
    _, predictions = boost_once(
        model.transform(split.cells), settings, ~col("held_out")
    )
    mse_by_split = dict(
        predictions.groupBy("held_out").agg(cell_mse(col("prediction"))).collect()
    )
    train_mse = mse_by_split[False]
    val_mse = mse_by_split[True]
    if best_mse - val_mse < tolerance * max(val_mse, _MIN_MSE):
        return train_mse, val_mse
    refit_model = fit_boosted(
        split.train.cells, replace(settings, tree_count=model.tree_count + 1)
    )
    return (
        split.train.staged_mse(refit_model)[-1],
        split.validation.staged_mse(refit_model)[-1],
    )


def _with_validation_spread(cells: DataFrame) -> DataFrame:
    """Expand each held-out cell into two rows, at its mean plus and minus one standard deviation.

    The early stopping rule is relative to the validation MSE. Cell means alone would omit the
    within-cell variance, whereas these rows give Spark ML the exact reading-level MSE.
    """
    signs = expr("explode(if(held_out, array(-1, 1), array(0)))")
    label = expr("mean_energy + sign * sqrt(energy_variance)")
    return cells.withColumn("sign", signs).withColumn("mean_energy", label)


def _candidate_report(
    split: TimeSplit,
    param_schema: str,
    candidates: list[dict[str, Any]],
    best: dict[str, Any] | None,
) -> DataFrame:
    counts = {
        "train_count": split.train.count,
        "validation_count": split.validation.count,
    }
    rows = [
        {**candidate, **counts, "is_best": candidate is best}
        for candidate in candidates
    ]
    return create_small_df(
        split.cells.sparkSession, rows, f"{param_schema}, {_CANDIDATE_COLUMNS}"
    )
