"""Wrapper for a fitted Spark ML regressor that handles feature assembly and persistence."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Model, regression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col

from loadcast.functions.expressions import nested_literal
from loadcast.grid import FEATURE_COLS, Grid
from loadcast.models.ensemble import NoModelError
from loadcast.sources.mappings import MAPPING_FILE_NAME
from loadcast.sources.outputs import OutputFolder


def feature_array(features: Sequence[str | Column] = FEATURE_COLS) -> Column:
    """Return the unscaled features as an array of doubles, in the given order."""
    return array(*features).cast("ARRAY<DOUBLE>")


def assemble_features(
    df: DataFrame,
    features: Sequence[str] = FEATURE_COLS,
    categories: Sequence[int] = (),
) -> DataFrame:
    """Add the ``features`` vector. Unlike ``VectorAssembler``, this allows predicate pushdown.

    If ``categories`` is given, region_index is encoded as its position in that sequence and marked
    nominal, so that trees split on subsets of regions. An unknown index matches no subset.
    """
    values, attributes = [], defaultdict(list)
    for index, name in enumerate(features):
        if name == "region_index" and len(categories) > 1:
            values.append(
                array_position(nested_literal(categories, "ARRAY<INT>"), col(name)) - 1
            )
            attributes["nominal"].append(
                {"idx": index, "name": name, "num_vals": len(categories)}
            )
        else:
            values.append(name)
            attributes["numeric"].append({"idx": index, "name": name})
    metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(features)}}
    vector = array_to_vector(feature_array(values)).alias("features", metadata=metadata)
    return df.drop("features").select("*", vector)


def region_model_path(base_dir: str, region: str) -> str:
    """Return a region's model path, escaping the name to keep it unique and portable."""
    escaped_region = re.sub(
        r"[^A-Z0-9-]", lambda match: f"_{ord(match.group()):x}_", region
    )
    return f"{base_dir}/region-{escaped_region}"


@dataclass(frozen=True)
class Regressor:
    """A fitted model and its ordered features. See ``assemble_features`` for ``categories``."""

    model: Model
    family: str = "boosted"
    features: tuple[str, ...] = FEATURE_COLS
    categories: tuple[int, ...] = ()

    @property
    def tree_count(self) -> int:
        return self.model.getNumTrees

    def assemble(self, df: DataFrame) -> DataFrame:
        return assemble_features(df, self.features, self.categories)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(self.assemble(df)).drop("features")

    def save(self, spark: SparkSession, path: str, grid: Grid) -> None:
        """Save the model and all its parameters in standard Spark ML format, overwriting ``path``.

        The directory also stores the region mapping, model family and feature order.
        """
        output = OutputFolder(spark, path)
        with output.replacement(
            model_class=type(self.model).__name__,
            family=self.family,
            features=self.features,
            categories=self.categories,
        ) as staging_dir:
            self.model.save(staging_dir)
            output.files.create_text(
                f"{staging_dir}/{MAPPING_FILE_NAME}", json.dumps(grid.mapping)
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Regressor:
        """Load a model written by ``save``, or any ``GBTRegressionModel`` on the four features.

        Raises ``NoModelError`` if the directory is missing or contains no compatible model.
        """
        output = OutputFolder(spark, path)
        if output.exists:
            record = output.record
            model = getattr(regression, record["model_class"]).load(output.path)
            return cls(
                model,
                record["family"],
                tuple(record["features"]),
                tuple(record["categories"]),
            )
        if not output.files.exists(f"{output.path}/data"):
            raise NoModelError(f"There is no saved model at {path}.")
        try:
            model = regression.GBTRegressionModel.load(output.path)
        except (Py4JJavaError, PySparkException) as exc:
            raise NoModelError(f"The model at {path} does not load.") from exc
        if model.numFeatures != len(FEATURE_COLS):
            raise NoModelError(
                f"The model at {path} takes {model.numFeatures} features."
            )
        return cls(model)
