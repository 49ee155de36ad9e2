"""Tree ensembles stored as rows of ``model_nodes`` and scored as a single Spark SQL expression."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    desc,
    floor,
    get,
    lit,
    try_element_at,
    when,
)

from loadcast.functions.expressions import nested_literal, let
from loadcast.grid import FEATURE_COLS

LEAF = -1

# Like a Spark ML model, an ensemble is serialized with the tasks; these limits keep that cheap.
MAX_NODES = 1_000_000
MAX_DOMAIN_POINTS = 500_000

_NODES_TYPE = (
    "ARRAY<STRUCT<feature INT, threshold DOUBLE, left INT, right INT, output DOUBLE>>"
)
_INT_LIMIT = 2**31


class NoModelError(LookupError):
    """Raised when no saved model is available for scoring."""


class Node(NamedTuple):
    """``left`` and ``right`` are indices into the ensemble's node list; a leaf points to itself."""

    feature: int
    threshold: float
    left: int
    right: int
    output: float


@dataclass(frozen=True)
class FeatureDomain:
    """The Cartesian product of one integer range per feature, with points numbered from 0."""

    ranges: tuple[range, ...]

    @property
    def size(self) -> int:
        return math.prod(map(len, self.ranges))

    def points(self, spark: SparkSession) -> DataFrame:
        """Return one row per point, with ``point_no`` and the four feature columns."""
        features, quotient = {}, col("point_no")
        for name, values in zip(FEATURE_COLS, self.ranges, strict=True):
            features[name], quotient = quotient % len(values) + values.start, floor(
                quotient / len(values)
            )
        return spark.range(self.size).toDF("point_no").withColumns(features)

    def nearest_point(self, feature_cols: Sequence[str]) -> Column:
        """Clamp a row's features to the domain and return the ``point_no``; null if any is null."""
        point_no = lit(0).cast("long")
        for name, values in reversed(list(zip(feature_cols, self.ranges, strict=True))):
            value = col(name).cast("long")
            low = values[0]
            high = values[-1]
            clamped = when(value < low, low).when(value > high, high).otherwise(value)
            point_no = point_no * len(values) + (clamped - low)
        return point_no


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble that scores a row by summing the weighted leaf value from each tree."""

    model_id: int
    nodes: tuple[Node, ...]
    roots: tuple[int, ...]

    @classmethod
    def from_rows(cls, model_id: int, rows: Iterable[Row]) -> TreeEnsemble:
        sorted_rows = sorted(rows, key=attrgetter("tree_no", "node_no"))
        node_indices = {
            (row.tree_no, row.node_no): idx for idx, row in enumerate(sorted_rows)
        }

        def build_node(row: Row) -> Node:
            children = (
                [row.node_no] * 2
                if row.feature_no == LEAF
                else [row.left_no, row.right_no]
            )
            left, right = (node_indices[row.tree_no, child] for child in children)
            output = row.tree_weight * row.node_value
            return Node(row.feature_no, row.threshold, left, right, output)

        roots = (idx for (_, node_no), idx in node_indices.items() if node_no == 0)
        return cls(model_id, tuple(map(build_node, sorted_rows)), tuple(roots))

    @property
    def tree_count(self) -> int:
        return len(self.roots)

    @property
    def depth(self) -> int:
        level = set(self.roots)
        for depth in range(len(self.nodes)):
            splits = [
                self.nodes[idx] for idx in level if self.nodes[idx].feature != LEAF
            ]
            if not splits:
                return depth
            level = {child for node in splits for child in (node.left, node.right)}
        raise ValueError(f"The nodes of model {self.model_id} form a cycle.")

    def tree_outputs(self) -> Column:
        """Return each tree's contribution to the row's score, ordered by tree number."""
        nodes = nested_literal([node._asdict() for node in self.nodes], _NODES_TYPE)
        roots = nested_literal(
            [self.nodes[root]._asdict() for root in self.roots], _NODES_TYPE
        )
        levels = array_repeat(lit(0), self.depth)

        def evaluate_trees(features: Column) -> Column:
            def descend(node: Column, _level: Column) -> Column:
                goes_left = get(features, node["feature"]) <= node["threshold"]
                return get(
                    nodes, when(goes_left, node["left"]).otherwise(node["right"])
                )

            return F.transform(
                roots, lambda root: aggregate(levels, root, descend)["output"]
            )

        return let(array(*FEATURE_COLS).cast("ARRAY<DOUBLE>"), evaluate_trees)

    def score(self) -> Column:
        return _array_sum(self.tree_outputs())

    def staged_scores(self) -> Column:
        """Return the cumulative score after each tree."""

        def append_running_total(acc: Column, output: Column) -> Column:
            previous_total = coalesce(try_element_at(acc, lit(-1)), lit(0.0))
            return array_append(acc, previous_total + output)

        return aggregate(
            self.tree_outputs(), array().cast("ARRAY<DOUBLE>"), append_running_total
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.score())

    def deciding_box(self) -> FeatureDomain | None:
        """Return the integer domain covering both sides of every split, or None if too large."""
        ranges = []
        for feature in range(len(FEATURE_COLS)):
            thresholds = [
                math.floor(min(max(node.threshold, -_INT_LIMIT - 1), _INT_LIMIT))
                for node in self.nodes
                if node.feature == feature
            ]
            ranges.append(
                range(min(thresholds), max(thresholds) + 2) if thresholds else range(1)
            )
        domain = FeatureDomain(tuple(ranges))
        return domain if domain.size <= MAX_DOMAIN_POINTS else None


def load_ensembles(model_nodes: DataFrame) -> list[TreeEnsemble]:
    """Load every model that has nodes, ordered by model ID."""
    rows = model_nodes.drop("gain", "row_count").take(MAX_NODES + 1)
    if len(rows) > MAX_NODES:
        raise ValueError(
            f"At most {MAX_NODES} nodes can be applied at once; select fewer models."
        )
    by_model = attrgetter("model_id")
    return [
        TreeEnsemble.from_rows(model_id, nodes)
        for model_id, nodes in groupby(sorted(rows, key=by_model), by_model)
    ]


def get_serving_model_id(saved_models: DataFrame, model_nodes: DataFrame) -> int | None:
    """Return the ID of the latest saved model that has nodes, breaking ties by highest ID."""
    with_nodes = saved_models.join(model_nodes, "model_id", "left_semi")
    latest = (
        with_nodes.orderBy(desc("saved_at"), desc("model_id"))
        .select("model_id")
        .first()
    )
    return latest.model_id if latest else None


def load_serving_model(saved_models: DataFrame, model_nodes: DataFrame) -> TreeEnsemble:
    """Load the model chosen by ``get_serving_model_id``, or raise ``NoModelError`` if none."""
    model_id = get_serving_model_id(saved_models, model_nodes)
    if model_id is None:
        raise NoModelError("No saved model has any trees.")
    return load_ensembles(model_nodes.filter(col("model_id") == model_id))[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
