"""Tests that compare ensemble scoring, rounding and explanations with reference computations."""

import random
from itertools import permutations
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from loadcast.functions.numbers import round_half_even
from loadcast.grid import CELL_COLS, FEATURE_COLS
from loadcast.models.ensemble import load_ensembles
from loadcast.operators.scoring import score, score_unchecked
from loadcast.plans import models
from loadcast.sources.tables import MODEL_NODES
from tests import awkward
from tests.support import assert_same_rows, create_df

SERVING_NODES = [row for row in awkward.TABLES["model_nodes"] if row[0] == 5]


def compute_reference_score(nodes, point):
    nodes_by_id = {row[1:3]: row[3:9] for row in nodes}
    total = 0.0
    for tree_id in sorted({row[1] for row in nodes}):
        weight, feature, threshold, left, right, value = nodes_by_id[tree_id, 0]
        while feature >= 0:
            child = left if point[feature] <= threshold else right
            weight, feature, threshold, left, right, value = nodes_by_id[tree_id, child]
        total += weight * value
    return total


def test_serving_model_is_latest_with_nodes_and_highest_id_breaks_ties(inputs):
    assert inputs.serving_model.model_id == 5


@pytest.mark.parametrize(
    "stretch", [1.0, 1e12], ids=["near thresholds", "far thresholds"]
)
@pytest.mark.parametrize("apply", [score, score_unchecked])
def test_scores_match_tree_traversal_for_arbitrary_integers(spark, apply, stretch):
    nodes = [(*row[:5], row[5] * stretch, *row[6:]) for row in SERVING_NODES]
    (model,) = load_ensembles(create_df(spark, nodes, MODEL_NODES.schema))
    rng = random.Random(5)
    values = [-(2**31), 2**31 - 1, *range(-3, 34)]
    points = [tuple(rng.choices(values, k=4)) for _ in range(500)]

    scored_df = apply(
        create_df(spark, points, ", ".join(f"{name} INT" for name in FEATURE_COLS)),
        model,
    )

    assert (model.deciding_box() is None) == (stretch > 1)
    assert_same_rows(
        scored_df.collect(),
        [(*point, compute_reference_score(nodes, point)) for point in points],
    )


def test_round_half_even_uses_exact_float_value(spark):
    rng = random.Random(6)
    near_ties = [(10 * rng.randrange(-(10**9), 10**9) + 5) / 1e5 for _ in range(2000)]
    values = [0.03125, 0.09375, 1.00005, 0.00015, 1e22, 1e-9, *near_ties]
    df = create_df(spark, [(value,) for value in values], "value DOUBLE")
    rounded = df.select("value", round_half_even(col("value"), 4)).collect()
    assert dict(rounded) == {value: round(value, 4) for value in values}


def test_feature_effects_match_exact_shapley_values(spark, inputs):
    background_rows = [
        (row.hour, row.day, row.month, awkward.REGIONS[row.region])
        for row in inputs.usable_readings.collect()
    ]
    point = (20, 1, 3, awkward.REGIONS["STRASSE"])

    def mean_score(coalition):
        samples = (
            [point[i] if i in coalition else baseline[i] for i in range(4)]
            for baseline in background_rows
        )
        return fmean(
            compute_reference_score(SERVING_NODES, sample) for sample in samples
        )

    explanations_df = models.explain_grid_predictions(spark, inputs.data_dir)
    (row,) = explanations_df.filter(
        "(hour, day, month, region) = (20, 1, 3, 'STRASSE')"
    ).collect()
    for i, name in enumerate(CELL_COLS):
        coalitions = [order[: order.index(i)] for order in permutations(range(4))]
        shapley_value = fmean(
            mean_score({*coalition, i}) - mean_score(coalition)
            for coalition in coalitions
        )
        assert row[f"{name}_effect"] == pytest.approx(shapley_value)
    assert (row.base_value, row.prediction) == pytest.approx(
        (mean_score(()), mean_score(range(4)))
    )
