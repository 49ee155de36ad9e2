"""Reports on saved models, computed directly from the model tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    flatten,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
)

from loadcast.functions import strict_json
from loadcast.functions.expressions import let
from loadcast.grid import FEATURE_COLS
from loadcast.models.ensemble import LEAF, get_serving_model_id


def check_models(saved_models: DataFrame, model_nodes: DataFrame) -> DataFrame:
    """Report each model's declared and actual size, and flag complete and serving models."""
    is_leaf = col("feature_no") == LEAF
    split = when(
        ~is_leaf, struct("node_no", array("left_no", "right_no").alias("children"))
    )
    tree_stats = model_nodes.groupBy("model_id", "tree_no").agg(
        count("*").alias("nodes"),
        count_if(is_leaf).alias("leaves"),
        collect_list(split).alias("splits"),
    )
    model_stats = tree_stats.groupBy("model_id").agg(
        count("*").cast("int").alias("tree_count"),
        F.sum("nodes").alias("node_count"),
        F.sum("leaves").alias("leaf_count"),
        F.max(_tree_depth(col("splits"))).alias("max_depth"),
    )

    parsed = strict_json.parse_object(
        col("metadata_json"), "numTrees STRING, numFeatures STRING"
    )
    metadata = let(parsed, lambda fields: when(strict_json.is_sound(fields), fields))
    declared_sizes = saved_models.select("model_id", metadata.alias("metadata")).select(
        "model_id",
        strict_json.as_integer(col("metadata.numTrees")).alias("declared_trees"),
        strict_json.as_finite(col("metadata.numFeatures")).alias("declared_features"),
    )
    is_complete = expr(
        "tree_count > 0 AND tree_count <=> declared_trees"
        f" AND declared_features <=> {len(FEATURE_COLS)}"
    )
    is_serving = col("model_id").eqNullSafe(
        get_serving_model_id(saved_models, model_nodes)
    )
    return (
        declared_sizes.join(model_stats, "model_id", "left")
        .fillna(0, ["tree_count", "node_count", "leaf_count"])
        .withColumns({"is_complete": is_complete, "is_serving": is_serving})
        .drop("declared_features")
    )


def feature_importance(model_nodes: DataFrame) -> DataFrame:
    """Compute the split count and share of total variance reduction per model and feature."""
    variance_reduction = col("gain") * col("row_count")

    def feature_stats(index: int, name: str) -> Column:
        uses_feature = col("feature_no") == index
        return struct(
            lit(name).alias("feature"),
            count_if(uses_feature).alias("split_count"),
            F.sum(when(uses_feature, variance_reduction)).alias("removed"),
        )

    return (
        model_nodes.groupBy("model_id")
        .agg(
            array(
                *(feature_stats(i, name) for i, name in enumerate(FEATURE_COLS))
            ).alias("usage"),
            F.sum(when(col("feature_no") != LEAF, variance_reduction)).alias("total"),
        )
        .select("model_id", "total", inline("usage"))
        .selectExpr(
            "model_id",
            "feature",
            "split_count",
            "coalesce(try_divide(removed, total), 0) AS importance",
        )
    )


def rank_models(errors: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Rank the output of ``model_errors`` by ascending RMSE, breaking ties by latest save time.

    There is only one row per saved model, so the window is unpartitioned.
    """
    rank_window = Window.orderBy("rmse", desc("saved_at"), desc("model_id"))
    return (
        errors.join(saved_models.select("model_id", "saved_at"), "model_id")
        .withColumn("model_rank", row_number().over(rank_window))
        .drop("saved_at")
    )


def _tree_depth(splits: Column) -> Column:
    """Compute tree depth breadth-first from node 0. The split count is an upper bound on depth."""

    def make_state(level: Column, depth: Column) -> Column:
        return struct(level.cast("ARRAY<INT>").alias("level"), depth.alias("depth"))

    def descend(acc: Column, _split: Column) -> Column:
        frontier = F.filter(
            splits, lambda split: array_contains(acc["level"], split["node_no"])
        )
        next_state = let(
            flatten(frontier["children"]),
            lambda level: make_state(
                level, acc["depth"] + (size(level) > 0).cast("int")
            ),
        )
        return when(size(acc["level"]) > 0, next_state).otherwise(acc)

    return aggregate(splits, make_state(array(lit(0)), lit(0)), descend)["depth"]
