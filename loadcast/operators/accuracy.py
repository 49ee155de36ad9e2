"""Accuracy metrics comparing predictions with measured load.

Throughout this module, ``scored`` is the result of applying ``with_residuals`` to valid readings.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sqrt,
    struct,
    to_date,
    trunc,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from loadcast.execution import with_join_hint
from loadcast.functions.cells import is_before
from loadcast.functions.expressions import nested_literal
from loadcast.functions.metrics import errors_from_sums, mae, mse, residual_sums, rmse
from loadcast.grid import CELL_COLS, Grid
from loadcast.models.ensemble import TreeEnsemble
from loadcast.operators.ordering import exact_quantiles
from loadcast.operators.scoring import attach_scores, model_scores

ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# An approximate quantile's rank error is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 1000

_STAGES_PER_GROUP = 10


def monthly_accuracy(scored: DataFrame) -> DataFrame:
    """Compute error metrics per region and calendar month, over readings with a prediction."""
    residual = col("residual")
    matched_energy = when(residual.isNotNull(), F.abs("energy"))
    return scored.groupBy("region", trunc("ts", "month").alias("month_start")).agg(
        F.count("*").alias("reading_count"),
        F.count(residual).alias("matched_count"),
        avg(residual).alias("bias"),
        mae(residual).alias("mae"),
        rmse(residual).alias("rmse"),
        try_divide(F.sum(F.abs(residual)), F.sum(matched_energy)).alias("wape"),
    )


def daily_peaks(scored: DataFrame) -> DataFrame:
    """Find actual and predicted peaks per meter, region and date, breaking ties by earliest hour.

    Each hourly maximum is a numeric scalar, so Spark can aggregate the readings without a sort.
    """

    def hourly_max(column: str) -> Column:
        maxima = (f"max(if(hour = {hour}, {column}, NULL))" for hour in range(24))
        return expr(f"array({', '.join(maxima)})")

    def peak_exprs(column: str) -> list[str]:
        hour = f"int(array_position({column}, array_max({column}))) - 1"
        return [f"array_max({column}) AS {column}_peak", f"{hour} AS {column}_hour"]

    return (
        scored.filter("meter_id IS NOT NULL AND prediction IS NOT NULL")
        .groupBy("meter_id", "region", to_date("ts").alias("load_date"))
        .agg(
            hourly_max("energy").alias("actual"),
            hourly_max("prediction").alias("predicted"),
        )
        .selectExpr(
            "* EXCEPT (actual, predicted)",
            "array_size(array_compact(actual)) AS hours_seen",
            *peak_exprs("actual"),
            *peak_exprs("predicted"),
        )
        .withColumn("hours_off", expr("predicted_hour - actual_hour"))
    )


def error_slices(scored: DataFrame) -> DataFrame:
    """Roll up per-cell sums into error metrics overall and by region, hour, day and month."""
    members = {
        "all": lit("all"),
        **{name: col(name).cast("string") for name in CELL_COLS},
    }
    slices = [
        struct(lit(dimension).alias("dimension"), member.alias("member"))
        for dimension, member in members.items()
    ]
    return (
        scored.groupBy(*CELL_COLS)
        .agg(*residual_sums(col("residual")))
        .select("*", inline(array(*slices)))
        .groupBy("dimension", "member")
        .agg(*errors_from_sums())
    )


def error_quantiles(scored: DataFrame) -> DataFrame:
    """Estimate absolute error quantiles per region and hour using mergeable sketches."""
    probabilities = list(ERROR_QUANTILES.values())
    return (
        scored.groupBy("region", "hour")
        .agg(
            F.count("*").alias("reading_count"),
            percentile_approx(
                F.abs("residual"), probabilities, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .withColumns(
            {name: get("estimates", i) for i, name in enumerate(ERROR_QUANTILES)}
        )
        .drop("estimates")
    )


def top_error_readings(scored: DataFrame, grid: Grid, top_n: int) -> DataFrame:
    """Return the ``top_n`` distinct readings with the largest absolute error in each region.

    Deduplicating first would shuffle the whole history. Instead, a first pass hashes IDs into
    buckets and takes the maximum error in each. These maxima come from distinct readings, so the
    Nth largest is a lower bound that filters the input to slightly more than ``top_n`` readings.
    """
    abs_error = F.abs("residual")
    window = Window.partitionBy("region")
    thresholds = (
        scored.groupBy("region", pmod(xxhash64("reading_id"), lit(8 * top_n)))
        .agg(F.max(abs_error).alias("floor"))
        .withColumn("place", row_number().over(window.orderBy(desc("floor"))))
        .filter(col("place") == top_n)
        .select("region", "floor")
    )
    return (
        scored.join(
            with_join_hint(thresholds, grid.region_table_bytes), "region", "left"
        )
        .filter(abs_error >= coalesce("floor", lit(0.0)))
        .select("reading_id", "region", "ts", "energy", "prediction", "residual")
        .distinct()
        .withColumn(
            "error_rank",
            row_number().over(window.orderBy(abs_error.desc(), "reading_id")),
        )
        .filter(col("error_rank") <= top_n)
    )


def calibrate_bands(
    scored: DataFrame, grid: Grid, cutoff_date: date, level: Fraction
) -> DataFrame:
    """Calibrate a central prediction interval at ``level`` for each region.

    Residuals before ``cutoff_date`` determine the interval; the rest measure its coverage.
    """
    tail_prob = (1 - level) / 2
    intervals = exact_quantiles(
        scored.filter(is_before(cutoff_date)),
        "region",
        "residual",
        {"low_offset": tail_prob, "high_offset": 1 - tail_prob},
        grid.region_table_bytes,
    ).withColumnRenamed("row_count", "calibration_count")
    test_coverage = (
        scored.filter(~is_before(cutoff_date))
        .join(with_join_hint(intervals, grid.region_table_bytes), "region")
        .groupBy("region")
        .agg(
            F.count("*").alias("test_count"),
            expr("avg(int(residual BETWEEN low_offset AND high_offset)) AS coverage"),
        )
    )
    return intervals.join(test_coverage, "region", "left").fillna({"test_count": 0})


def model_errors(
    readings: DataFrame, models: Sequence[TreeEnsemble], grid: Grid
) -> DataFrame:
    """Compute RMSE, MAE and R2 for each model in a single pass over the readings.

    All models are aggregated in the same row, so identical models get bitwise-identical metrics.
    """
    energy = col("energy")
    residuals = {
        model.model_id: energy - get("scores", i) for i, model in enumerate(models)
    }
    metrics = array(
        *(
            struct(lit(model_id), mse(error), mae(error))
            for model_id, error in residuals.items()
        )
    ).cast("ARRAY<STRUCT<model_id: BIGINT, mse: DOUBLE, mae: DOUBLE>>")
    return (
        attach_scores(readings, grid, model_scores(models), len(models))
        .agg(
            F.count("*").alias("reading_count"),
            when(F.min(energy) < F.max(energy), var_pop(energy)).alias("variance"),
            metrics.alias("errors"),
        )
        .filter("reading_count > 0")
        .select("reading_count", "variance", inline("errors"))
        .selectExpr(
            "model_id",
            "reading_count",
            "sqrt(mse) AS rmse",
            "mae",
            "1 - try_divide(mse, variance) AS r2",
        )
    )


def staged_errors(
    readings: DataFrame, models: Sequence[TreeEnsemble], grid: Grid
) -> DataFrame:
    """Compute each model's RMSE and MAE after every boosting stage in a single pass.

    MAE requires evaluating every reading at every stage. Stages are aggregated in groups, so each
    reading costs one hash probe per group rather than one per stage.
    """
    stages = [
        {"model_id": model.model_id, "tree_count": tree_no + 1}
        for model in models
        for tree_no in range(model.tree_count)
    ]
    scores = array(*(model.staged_scores() for model in models)).cast(
        "ARRAY<ARRAY<DOUBLE>>"
    )
    stage_keys = nested_literal(
        stages, "ARRAY<STRUCT<model_id: BIGINT, tree_count: INT>>"
    )
    group_offsets = nested_literal(
        list(range(0, len(stages), _STAGES_PER_GROUP)), "ARRAY<INT>"
    )
    residuals = [
        expr(f"energy - get(scores, first + {i})") for i in range(_STAGES_PER_GROUP)
    ]
    count = F.count("*")
    metrics = [
        struct(
            sqrt(F.sum(error * error) / count).alias("rmse"),
            (F.sum(F.abs(error)) / count).alias("mae"),
        )
        for error in residuals
    ]
    return (
        attach_scores(readings, grid, flatten(scores), len(stages))
        .withColumn("first", explode(group_offsets))
        .groupBy("first")
        .agg(array(*metrics).alias("errors"))
        .select("first", posexplode("errors").alias("offset", "error"))
        .withColumn("stage", get(stage_keys, col("first") + col("offset")))
        .filter("stage IS NOT NULL")
        .select("stage.*", "error.*")
    )
