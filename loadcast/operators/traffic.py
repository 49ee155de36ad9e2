"""Request log reports. Each one pre-aggregates the log before its first shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    rank,
    struct,
    to_date,
    trunc,
    when,
)

from loadcast.execution import with_join_hint, materialize
from loadcast.functions.cells import lookup_key
from loadcast.functions.expressions import nested_literal
from loadcast.functions.metrics import weighted_mean
from loadcast.grid import CELL_COLS, Grid
from loadcast.models.ensemble import TreeEnsemble
from loadcast.operators.cells import cell_counts, feature_grid, with_counts
from loadcast.operators.lookup import Lookup, lookup_predictions
from loadcast.operators.scoring import attach_scores, model_scores

# An up-to-date lookup differs from its model only by rounding error, which is below this tolerance.
DRIFT_TOLERANCE = 0.0001
HOT_KEY_SHARE = 0.002
# 2**15 HyperLogLog registers give a standard error of 0.6% and exact counts at low cardinality.
CALLER_SKETCH_BITS = 15


def daily_outcomes(responses: DataFrame) -> DataFrame:
    """Report requests, distinct callers and daily share by date and outcome ('ok' or the error)."""
    counts = responses.groupBy(
        to_date("received_at").alias("received_date"),
        coalesce("error", lit("ok")).alias("outcome"),
        "status",
    ).agg(
        count("*").alias("request_count"),
        count_distinct("caller_id").alias("caller_count"),
    )
    day_total = F.sum("request_count").over(Window.partitionBy("received_date"))
    return counts.withColumn("day_share", col("request_count") / day_total)


def caller_rejections(validated: DataFrame) -> DataFrame:
    """Report each caller's rejection count, most frequent error and latest rejection time.

    Null caller IDs and callers with no rejections are excluded.
    """
    error_counts = (
        validated.filter("caller_id IS NOT NULL")
        .groupBy("caller_id", "error")
        .agg(count("*").alias("requests"), F.max("received_at").alias("last_at"))
    )
    is_rejected = col("error").isNotNull()
    request_count = col("requests")
    return (
        error_counts.groupBy("caller_id")
        .agg(
            F.sum(request_count).alias("request_count"),
            F.sum(when(is_rejected, request_count)).alias("rejected_count"),
            F.min(
                when(is_rejected, struct((-request_count).alias("rarity"), "error"))
            ).alias("top"),
            F.max(when(is_rejected, col("last_at"))).alias("last_rejected_at"),
        )
        .filter("rejected_count > 0")
        .selectExpr(
            "caller_id",
            "request_count",
            "rejected_count",
            "rejected_count / request_count AS rejected_share",
            "top.error AS top_error",
            "-top.rarity AS top_error_count",
            "last_rejected_at",
        )
    )


def lookup_misses(accepted: DataFrame, served: Lookup) -> DataFrame:
    """Count requests and callers per requested key that is missing or null in ``served_lookup``."""
    missing_cells = served.cells.filter("prediction IS NULL").selectExpr(
        *CELL_COLS,
        "lookup_key",
        "if(entry_count = 0, 'absent', 'null_value') AS reason",
    )
    return (
        accepted.join(
            with_join_hint(missing_cells, served.grid.table_bytes(4)), list(CELL_COLS)
        )
        .groupBy("lookup_key", "reason")
        .agg(
            count("*").alias("request_count"),
            count_distinct("caller_id").alias("caller_count"),
            F.min("received_at").alias("first_missed_at"),
        )
    )


def demand_and_support(
    accepted: DataFrame, usable_readings: DataFrame, grid: Grid
) -> DataFrame:
    """Count requests and readings per cell, and rank each region's cells by request count."""
    cells = feature_grid(accepted.sparkSession, grid).select(*CELL_COLS)
    cells = with_counts(cells, accepted, "request_count", grid)
    cells = with_counts(cells, usable_readings, "reading_count", grid)
    demand_window = Window.partitionBy("region").orderBy(desc("request_count"))
    return cells.withColumns(
        {
            "unsupported": expr("request_count > 0 AND reading_count = 0"),
            "demand_rank": rank().over(demand_window),
        }
    )


def lookup_drift(accepted: DataFrame, served: Lookup, scores: Lookup) -> DataFrame:
    """Measure request-weighted drift between served values and a model's ``scores`` per region."""
    cells = lookup_predictions(scores.cells, served, "served")
    cells = with_counts(cells, accepted, "requests", served.grid)
    abs_diff = F.abs(col("served") - col("prediction"))
    request_count = col("requests")
    return cells.groupBy("region").agg(
        F.sum(request_count).alias("request_count"),
        F.sum(when(abs_diff.isNull(), request_count).otherwise(0)).alias(
            "missed_count"
        ),
        F.sum(when(abs_diff > DRIFT_TOLERANCE, request_count).otherwise(0)).alias(
            "stale_count"
        ),
        weighted_mean(abs_diff, request_count).alias("mean_gap"),
        F.max(when(request_count > 0, abs_diff)).alias("max_gap"),
    )


def shadow_changes(
    accepted: DataFrame,
    serving_model: TreeEnsemble,
    shadow_models: Sequence[TreeEnsemble],
    grid: Grid,
) -> DataFrame:
    """Compare each shadow model's predictions with ``serving_model`` over requests, per region."""
    models = [*shadow_models, serving_model]
    request_counts = cell_counts(accepted, "requests")
    cells = attach_scores(request_counts, grid, model_scores(models), len(models))
    shadow_ids = nested_literal(
        [model.model_id for model in shadow_models], "ARRAY<BIGINT>"
    )
    score_diff = expr("scores[place] - element_at(scores, -1)")
    request_count = col("requests")
    return (
        cells.select("*", posexplode(shadow_ids).alias("place", "model_id"))
        .groupBy("model_id", "region")
        .agg(
            F.sum(request_count).alias("request_count"),
            weighted_mean(score_diff, request_count).alias("mean_change"),
            weighted_mean(F.abs(score_diff), request_count).alias("mean_abs_change"),
            F.max(F.abs(score_diff)).alias("max_abs_change"),
        )
    )


def distinct_callers(accepted: DataFrame) -> DataFrame:
    """Estimate distinct callers per region and month. Period 'all' merges the monthly sketches."""
    monthly = accepted.groupBy(
        "region", trunc("received_at", "month").alias("month_start")
    ).agg(
        count("*").alias("requests"),
        hll_sketch_agg("caller_id", CALLER_SKETCH_BITS).alias("callers"),
    )
    periods = array(date_format("month_start", "yyyy-MM"), lit("all"))
    return (
        monthly.withColumn("period", explode(periods))
        .groupBy("region", "period")
        .agg(
            F.sum("requests").alias("request_count"),
            hll_sketch_estimate(hll_union_agg("callers")).alias("approx_callers"),
        )
    )


def hot_keys(accepted: DataFrame, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Return the lookup keys that account for at least ``min_share`` of the requests.

    The grid bounds the key cardinality, so exact counts use no more memory than a sketch would.
    """
    counts = materialize(cell_counts(accepted, "approx_count"))
    total = counts.agg(F.sum("approx_count")).scalar()
    hot_cells = counts.filter(col("approx_count") / total >= min_share)
    return hot_cells.select(lookup_key().alias("lookup_key"), "approx_count")
