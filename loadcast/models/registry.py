"""Convert Spark ML trees to rows for the ``saved_models`` and ``model_nodes`` tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit

from loadcast.execution import run_concurrently, new_unique_path, materialize
from loadcast.functions.expressions import nested_literal
from loadcast.functions.metrics import cell_rmse
from loadcast.grid import FEATURE_COLS
from loadcast.models.ensemble import LEAF, TreeEnsemble
from loadcast.models.regressor import Regressor
from loadcast.sources.outputs import OutputFolder
from loadcast.sources.tables import MODEL_NODES, SAVED_MODELS

# The required subset of the Parquet schema that Spark ML uses to save tree nodes.
_SAVED_NODE_SCHEMA = (
    "id INT, prediction DOUBLE, impurityStats ARRAY<DOUBLE>, rawCount BIGINT, gain DOUBLE,"
    " leftChild INT, rightChild INT,"
    " split STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>, numCategories: INT>"
)
SAVED_TREE_NODE_SCHEMA = f"treeID INT, nodeData STRUCT<{_SAVED_NODE_SCHEMA}>"
# For a model fitted on weighted cells, a node's total weight equals its reading count.
_TOTAL_WEIGHT = "bigint(round(impurityStats[0]))"


@dataclass(frozen=True)
class WarmStartResult:
    """The trees added by a warm start and a report of the error after each one."""

    report: DataFrame
    trees: list[Regressor]


def tree_nodes(
    spark: SparkSession, trees: Sequence[Regressor], weight: float, first_tree_no: int
) -> DataFrame:
    """Convert fitted decision trees to ``model_nodes`` rows, without a model_id."""
    export_dir = new_unique_path(spark, "trees")

    def export_tree(tree_no: int, tree: Regressor) -> DataFrame:
        tree.model.save(f"{export_dir}/{tree_no}")
        nodes = spark.read.schema(_SAVED_NODE_SCHEMA).parquet(
            f"{export_dir}/{tree_no}/data"
        )
        return nodes.withColumns({"tree_no": lit(tree_no), "tree_weight": lit(weight)})

    tasks = [partial(export_tree, *args) for args in enumerate(trees, first_tree_no)]
    return as_model_nodes(reduce(DataFrame.unionByName, run_concurrently(spark, tasks)))


def boosted_nodes(spark: SparkSession, regressor: Regressor) -> DataFrame:
    """Convert a fitted boosted model to ``model_nodes`` rows, without a model_id."""
    if (regressor.family, regressor.features) != ("boosted", FEATURE_COLS):
        raise ValueError(
            "Only boosted trees on the four numeric features fit the model tables."
        )
    export_dir = new_unique_path(spark, "trees")
    regressor.model.save(export_dir)
    nodes = spark.read.schema(SAVED_TREE_NODE_SCHEMA).parquet(f"{export_dir}/data")
    weight = get(
        nested_literal(regressor.model.treeWeights, "ARRAY<DOUBLE>"), col("treeID")
    )
    return as_model_nodes(
        nodes.select(
            col("treeID").alias("tree_no"), weight.alias("tree_weight"), "nodeData.*"
        )
    )


def get_next_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum of ``id_col`` plus one, or 0 if there are no IDs."""
    return df.agg(coalesce(F.max(id_col) + 1, lit(0))).first()[0]


def as_model_nodes(
    nodes: DataFrame, *key_cols: str, row_count: str = _TOTAL_WEIGHT
) -> DataFrame:
    """Map saved Spark ML nodes, with tree_no and tree_weight, to the ``model_nodes`` schema."""
    return nodes.selectExpr(
        *key_cols,
        "tree_no",
        "id AS node_no",
        "tree_weight",
        f"if(leftChild < 0, {LEAF}, split.featureIndex) AS feature_no",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "leftChild AS left_no",
        "rightChild AS right_no",
        "prediction AS node_value",
        "if(leftChild < 0, -1D, gain) AS gain",
        f"{row_count} AS row_count",
    )
