"""Models fitted on weighted cells against an independent fit on the single readings."""

import json
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressionModel

from loadcast.grid import CALENDAR_COLS, CELL_COLS, FEATURE_COLS
from loadcast.models.regressor import Regressor, region_model_path
from loadcast.operators.cells import feature_grid
from loadcast.operators.scoring import score, score_grid, score_saved
from loadcast.plans import models, models_sql, training
from loadcast.plans.inputs import HOLDOUT_FROM, Inputs
from loadcast.plans.terms_sql import build_query
from tests.plain_boosting import rmse, compute_staged_rmse
from tests.support import assert_same_rows, run_sql


def close(expected):
    """Tied splits may fall either way, so two correct fits can differ a little."""
    return pytest.approx(expected, rel=0.005)


def usable_readings(data_dir):
    columns, rows = run_sql(build_query("SELECT * FROM scored"), data_dir)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def readings(small_dir):
    return usable_readings(small_dir)


@pytest.fixture(scope="module")
def sides(readings):
    early = readings.ts < pd.Timestamp(HOLDOUT_FROM)
    return readings[early], readings[~early]


@pytest.fixture(scope="module")
def runs(spark, request, background, tmp_path_factory):
    """The jobs that the selected tests are marked with, already under way."""

    def finish(job, data_dir, out_dir):
        return SimpleNamespace(result=job(spark, data_dir, out_dir), out_dir=out_dir)

    def start(job, tables):
        out_dir = tmp_path_factory.mktemp(job.__name__)
        return background.submit(finish, job, request.getfixturevalue(tables), out_dir)

    marks = {item: item.get_closest_marker("runs") for item in request.session.items}
    return {item: start(**mark.kwargs) for item, mark in marks.items() if mark}


@pytest.fixture
def run(runs, request):
    return runs[request.node].result()


def compute_reference_rmse(readings, features=FEATURE_COLS, **settings):
    return compute_staged_rmse(
        readings[list(features)].to_numpy(), readings.energy.to_numpy(), **settings
    )


def compute_grid_rmse(cells, readings):
    """The error of a scored grid, taken reading by reading."""
    scored = readings.merge(
        cells.select(*CELL_COLS, "prediction").toPandas(), on=list(CELL_COLS)
    )
    assert len(scored) == len(readings)
    return rmse(scored.energy - scored.prediction)


def score_grid_with_saved_model(spark, path, data_dir):
    return score_saved(feature_grid(spark, Inputs(spark, data_dir).grid), str(path))


@pytest.mark.runs(job=training.train_load_model, tables="awkward_dir")
def test_the_load_model_equals_a_fit_on_single_readings(spark, awkward_dir, run):
    readings = usable_readings(awkward_dir)
    grid = Inputs(spark, awkward_dir).grid
    cells = run.result

    assert compute_grid_rmse(cells, readings) == close(
        compute_reference_rmse(readings)[-1]
    )
    counts = {tuple(row[:4]): row.reading_count for row in cells.collect()}
    assert len(counts) == grid.cell_count
    observed = readings.groupby(list(CELL_COLS)).size().to_dict()
    assert {cell: count for cell, count in counts.items() if count} == observed
    folder = run.out_dir / "model"
    assert json.loads((folder / "region_mapping.json").read_text()) == grid.mapping
    saved = GBTRegressionModel.load(str(folder))
    assert (saved.getNumTrees, saved.getMaxDepth(), saved.getMaxBins()) == (20, 5, 32)


@pytest.mark.runs(job=training.register_trained_model, tables="small_dir")
def test_a_registered_model_scores_like_the_fitted_one(spark, small_dir, readings, run):
    errors = run.result.collect()

    (new,) = [row for row in errors if row.is_new]
    assert new.rmse == close(compute_reference_rmse(readings)[-1])
    _, saved = run_sql(models_sql.MODEL_RANKING, small_dir)
    assert_same_rows(
        [row[:5] for row in errors if not row.is_new], [row[:5] for row in saved]
    )
    folder = run.out_dir / "registered_model"
    (check,) = models.check_saved_models(spark, folder).collect()
    assert (check.model_id, check.tree_count, check.is_complete) == (
        new.model_id,
        20,
        True,
    )


@pytest.mark.runs(job=training.train_region_models, tables="awkward_dir")
def test_each_region_gets_a_model_of_its_own_readings(spark, awkward_dir, run):
    cells = run.result
    for region, own in usable_readings(awkward_dir).groupby("region"):
        assert compute_grid_rmse(cells, own) == close(
            compute_reference_rmse(own, CALENDAR_COLS)[-1]
        )
        path = region_model_path(run.out_dir / "region_models", region)
        saved = score_grid_with_saved_model(spark, path, awkward_dir)
        assert compute_grid_rmse(saved, own) == pytest.approx(
            compute_grid_rmse(cells, own)
        )
    assert cells.count() == 4 * 2016


@pytest.mark.runs(job=training.evaluate_on_holdout, tables="small_dir")
def test_holdout_errors_are_those_of_a_fit_on_earlier_readings(
    spark, small_dir, sides, run
):
    early, late = sides
    report = run.result.toPandas().set_index("region")

    def pooled(error, count):
        return np.sqrt((report[error] ** 2 * report[count]).sum() / report[count].sum())

    assert pooled("train_rmse", "train_count") == close(
        compute_reference_rmse(early)[-1]
    )
    saved = score_grid_with_saved_model(spark, run.out_dir / "holdout_model", small_dir)
    assert pooled("test_rmse", "test_count") == pytest.approx(
        compute_grid_rmse(saved, late)
    )
    assert pooled("test_rmse", "test_count") < pooled("baseline_rmse", "test_count")
    tested = pd.read_parquet(run.out_dir / "holdout_predictions")
    assert sorted(tested.reading_id) == sorted(late.reading_id)
    for region, own in tested.groupby("region"):
        assert report.test_mae[region] == pytest.approx(own.residual.abs().mean())
        assert report.baseline_rmse[region] == pytest.approx(
            rmse(own.energy - early.energy.mean())
        )


def test_each_quarter_is_tested_on_a_fit_of_all_before_it(spark, small_dir, readings):
    quarters = training.rolling_backtest(spark, small_dir).collect()
    assert sorted(row.quarter_start.month for row in quarters) == [1, 4, 7, 10]
    for row in quarters:
        start = pd.Timestamp(row.quarter_start)
        before = readings[readings.ts < start]
        within = readings[readings.ts.dt.to_period("Q") == start.to_period("Q")]
        assert (row.train_count, row.test_count) == (len(before), len(within))
        assert row.train_rmse == close(compute_reference_rmse(before)[-1])
        assert row.baseline_rmse == pytest.approx(
            rmse(within.energy - before.energy.mean())
        )
    assert (
        sum(
            row.test_count * (row.baseline_rmse**2 - row.test_rmse**2)
            for row in quarters
        )
        > 0
    )


@pytest.mark.runs(job=training.tune_load_model, tables="small_dir")
def test_tuning_refits_the_best_on_everything(spark, small_dir, readings, sides, run):
    candidates = run.result.collect()

    plain = {
        depth: compute_reference_rmse(sides[0], trees=40, depth=depth)
        for depth in (3, 5, 7)
    }
    assert {
        (row.max_depth, row.tree_count): row.train_rmse for row in candidates
    } == close(
        {
            (depth, trees): plain[depth][trees - 1]
            for depth in plain
            for trees in (10, 20, 40)
        }
    )
    (best,) = [row for row in candidates if row.is_best]
    assert best.validation_rmse == min(row.validation_rmse for row in candidates)
    refit = compute_reference_rmse(
        readings, trees=best.tree_count, depth=best.max_depth
    )[-1]
    saved = score_grid_with_saved_model(spark, run.out_dir / "tuned_model", small_dir)
    assert compute_grid_rmse(saved, readings) == close(refit)


@pytest.mark.runs(job=training.compare_model_families, tables="small_dir")
def test_families_are_fitted_and_the_best_is_saved(spark, small_dir, sides, run):
    early, late = sides
    rows = run.result.collect()

    errors = {row.family: row.train_rmse for row in rows}
    design = np.column_stack([early[list(FEATURE_COLS)], np.ones(len(early))])
    assert errors.pop("forest") < early.energy.std()
    assert errors == close(
        {
            "linear": rmse(
                early.energy - design @ np.linalg.lstsq(design, early.energy)[0]
            ),
            "tree": compute_reference_rmse(early, trees=1)[-1],
            "boosted": compute_reference_rmse(early)[-1],
            "boosted_categorical": compute_reference_rmse(early, categorical=3)[-1],
        }
    )
    (best,) = [row for row in rows if row.is_best]
    assert best.validation_rmse == min(row.validation_rmse for row in rows)
    path = run.out_dir / "best_family_model"
    assert Regressor.load(spark, path).family == best.family
    assert compute_grid_rmse(
        score_grid_with_saved_model(spark, path, small_dir), late
    ) == pytest.approx(best.validation_rmse)


def assert_early_stopping_rule(rows):
    assert [row.tree_count for row in rows] == list(range(1, len(rows) + 1))
    assert [row.kept for row in rows] == [True] * (len(rows) - 1) + [False]
    for before, row in zip(rows, rows[1:]):
        gain = before.validation_mse - row.validation_mse
        assert row.kept == (gain >= 0.01 * max(row.validation_mse, 0.01))


@pytest.mark.runs(job=training.train_with_early_stopping, tables="small_dir")
def test_early_stopping_follows_from_the_reported_errors(spark, small_dir, sides, run):
    rows = run.result.collect()

    assert_early_stopping_rule(rows)
    assert [row.train_mse**0.5 for row in rows] == close(
        compute_reference_rmse(sides[0], trees=len(rows))
    )
    saved = score_grid_with_saved_model(
        spark, run.out_dir / "early_stopped_model", small_dir
    )
    assert compute_grid_rmse(saved, sides[1]) ** 2 == pytest.approx(
        rows[-2].validation_mse
    )


@pytest.mark.runs(job=training.continue_boosting, tables="small_dir")
def test_continued_boosting_saves_a_model_that_can_serve(
    spark, small_dir, readings, run
):
    rows = sorted(run.result.collect())
    before = Inputs(spark, small_dir)

    plain = compute_reference_rmse(readings, trees=10, start=readings.score.to_numpy())
    assert [row.rmse for row in rows] == close([rmse(readings.residual), *plain])
    stored_trees = before.serving_model.tree_count
    assert [row[:3] for row in rows] == [
        (n, stored_trees + n, len(readings)) for n in range(11)
    ]
    folder = run.out_dir / "continued_model"
    (check,) = models.check_saved_models(spark, folder).collect()
    assert check.is_complete and check.model_id not in {
        model.model_id for model in before.models
    }
    after = Inputs(spark, folder)
    scores = score_grid(spark, after.serving_model, before.grid).cells
    assert compute_grid_rmse(scores, readings) == pytest.approx(rows[-1].rmse)
    last_root = after.model_nodes.where("node_no = 0").orderBy("tree_no").tail(1)[0]
    assert (last_root.row_count, last_root.tree_weight) == (len(readings), 0.1)


@pytest.mark.parametrize(
    "job",
    [
        training.train_load_model,
        training.train_region_models,
        training.evaluate_on_holdout,
        training.rolling_backtest,
        training.tune_load_model,
        training.compare_model_families,
        training.train_with_early_stopping,
        training.continue_boosting,
    ],
)
def test_no_readings_give_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
