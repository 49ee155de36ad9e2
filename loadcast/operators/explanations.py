"""Partial dependence and Shapley values, with historical readings as the background data.

Both operators need the value function v(S): the mean prediction over all readings with the features
in a set S fixed to given values. Every such feature combination is itself a grid point, so the
history is aggregated once to counts per point. The results are then exact sums over the scored
grid, with no sampling.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    get,
    getbit,
    lit,
    min_by,
    try_divide,
    when,
)

from loadcast.execution import with_join_hint
from loadcast.functions.expressions import nested_literal
from loadcast.functions.metrics import weighted_mean
from loadcast.grid import CELL_COLS, FEATURE_COLS
from loadcast.operators.cells import with_counts
from loadcast.operators.lookup import Lookup
from loadcast.operators.regions import region_table

# Each feature set is encoded as a bitmask over ``FEATURE_COLS``.
_FEATURE_SETS = list(range(2 ** len(FEATURE_COLS)))


def dependence_curves(usable_df: DataFrame, lookup: Lookup) -> DataFrame:
    """Compute partial dependence: v({feature}) for each value of each feature."""
    feature_index = bit_count(col("fixed") - 1)
    return (
        _weighted_points(
            usable_df, lookup, [1 << bit for bit in range(len(FEATURE_COLS))]
        )
        .groupBy(
            get(nested_literal(FEATURE_COLS, "ARRAY<STRING>"), feature_index).alias(
                "feature"
            ),
            coalesce(*_mask_features(fixed=True)).alias("feature_value"),
        )
        .agg(weighted_mean(col("prediction"), col("weight")).alias("mean_prediction"))
        .filter("mean_prediction IS NOT NULL")
    )


def shapley_effects(usable_df: DataFrame, lookup: Lookup) -> DataFrame:
    """Decompose each cell's prediction into ``base_value`` and exact per-feature Shapley values."""
    fixed_features_window = Window.partitionBy("fixed", *_mask_features(fixed=True))
    coalition_value = try_divide(
        F.sum(col("prediction") * col("weight")).over(fixed_features_window),
        F.sum("weight").over(fixed_features_window),
    )
    effect_weights = {
        f"{name}_effect": get(
            nested_literal(_shapley_weights(bit), "ARRAY<DOUBLE>"), col("fixed")
        )
        for bit, name in enumerate(CELL_COLS)
    }
    regions_df = region_table(usable_df.sparkSession, lookup.grid)
    return (
        _weighted_points(usable_df, lookup, _FEATURE_SETS)
        .withColumn("value", coalition_value)
        .filter("value IS NOT NULL")
        .groupBy(*FEATURE_COLS, "prediction")
        .agg(
            min_by("value", "fixed").alias("base_value"),
            *(
                F.sum(col("value") * weight).alias(name)
                for name, weight in effect_weights.items()
            ),
        )
        .join(
            with_join_hint(regions_df, lookup.grid.region_table_bytes), "region_index"
        )
        .select(*CELL_COLS, "base_value", *effect_weights, "prediction")
    )


def _weighted_points(
    usable_df: DataFrame, lookup: Lookup, feature_sets: Sequence[int]
) -> DataFrame:
    """Return one row per grid point and ``fixed`` feature set.

    ``weight`` is the number of readings that match the point on all features outside the set.
    """
    points_df = (
        with_counts(lookup.cells, usable_df, "readings", lookup.grid)
        .groupBy(*FEATURE_COLS, "prediction")
        .agg(F.sum("readings").alias("readings"))
    )
    free_features_window = Window.partitionBy("fixed", *_mask_features(fixed=False))
    return points_df.withColumn(
        "fixed", explode(nested_literal(feature_sets, "ARRAY<INT>"))
    ).withColumn("weight", F.sum("readings").over(free_features_window))


def _mask_features(fixed: bool) -> list[Column]:
    """Keep features inside (True) or outside (False) the row's ``fixed`` set; null out the rest."""
    return [
        when(getbit("fixed", lit(bit)) == int(fixed), col(name))
        for bit, name in enumerate(FEATURE_COLS)
    ]


def _shapley_weights(feature_index: int) -> list[float]:
    """Return the coefficient of v(S) in the given feature's Shapley value, for each set S."""
    feature_count, weights = len(FEATURE_COLS), []
    for feature_set in _FEATURE_SETS:
        other_count = (feature_set & ~(1 << feature_index)).bit_count()
        weight = (
            factorial(other_count)
            * factorial(feature_count - other_count - 1)
            / factorial(feature_count)
        )
        weights.append(weight if feature_set >> feature_index & 1 else -weight)
    return weights
