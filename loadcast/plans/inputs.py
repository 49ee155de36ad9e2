"""Shared job inputs and output path resolution."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loadcast.execution import new_unique_path
from loadcast.grid import Grid
from loadcast.models.ensemble import TreeEnsemble, load_ensembles, load_serving_model
from loadcast.models.folders import ModelFolder, get_latest_valid_folder
from loadcast.models.regressor import Regressor
from loadcast.operators.documents import parse_loadable_documents
from loadcast.operators.lookup import Lookup, served_lookup
from loadcast.operators.readings import usable_readings, with_residuals
from loadcast.operators.scoring import Model, precompute, score_grid
from loadcast.operators.validation import accepted_requests
from loadcast.sources import tables
from loadcast.sources.archives import restore_model_folders
from loadcast.sources.mappings import read_regions

# Default train/holdout split: jobs train on readings before this date and evaluate on the rest.
HOLDOUT_FROM = date(2024, 7, 1)


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return ``out_dir/name``, or a unique path on shared storage if ``out_dir`` is not set."""
    return (
        f"{str(out_dir).rstrip('/')}/{name}"
        if out_dir
        else new_unique_path(spark, name)
    )


@dataclass(frozen=True)
class Inputs:
    """Lazy access to the tables in ``data_dir`` and the derived data and models that jobs share.

    ``model_path`` points to a Spark ML model that overrides the serving model for scoring.
    ``mapping_path`` points to a JSON region mapping, with the regions table as the fallback.
    """

    spark: SparkSession
    data_dir: str | None
    model_path: str | None = None
    mapping_path: str | None = None

    def read(self, table: tables.Table) -> DataFrame:
        if self.data_dir is None:
            raise ValueError(
                f"This job needs the folder of input tables, for {table.name}."
            )
        return table.read(self.spark, self.data_dir)

    @cached_property
    def grid(self) -> Grid:
        default_grid = Grid.from_table(self.read(tables.REGIONS))
        if self.mapping_path:
            return Grid.from_table(
                read_regions(self.spark, self.mapping_path, default_grid)
            )
        return default_grid

    @cached_property
    def requests(self) -> DataFrame:
        return self.read(tables.REQUESTS)

    @cached_property
    def accepted_requests(self) -> DataFrame:
        return accepted_requests(self.requests, self.grid)

    @cached_property
    def readings(self) -> DataFrame:
        return self.read(tables.READINGS)

    @cached_property
    def usable_readings(self) -> DataFrame:
        return usable_readings(self.readings, self.grid)

    @cached_property
    def releases(self) -> DataFrame:
        return parse_loadable_documents(self.read(tables.RELEASES))

    @cached_property
    def served_lookup(self) -> Lookup:
        return served_lookup(self.read(tables.LOOKUP_ENTRIES), self.grid)

    @cached_property
    def saved_models(self) -> DataFrame:
        return self.read(tables.SAVED_MODELS)

    @cached_property
    def model_nodes(self) -> DataFrame:
        return self.read(tables.MODEL_NODES)

    @cached_property
    def models(self) -> list[TreeEnsemble]:
        return load_ensembles(self.model_nodes)

    @cached_property
    def serving_model(self) -> TreeEnsemble:
        return load_serving_model(self.saved_models, self.model_nodes)

    @cached_property
    def model_folders(self) -> list[ModelFolder]:
        """The archived Spark ML model folders, restored to shared storage."""
        folders = self.read(tables.MODEL_FOLDERS)
        files = self.read(tables.MODEL_FILES)
        return restore_model_folders(
            folders, files, new_unique_path(self.spark, "model_folders")
        )

    def model_folder(self) -> ModelFolder:
        """Return the folder at ``model_path`` if set, otherwise the latest valid archived one."""
        if self.model_path:
            return ModelFolder.at(self.spark, self.model_path)
        return get_latest_valid_folder(self.spark, self.model_folders)

    @cached_property
    def model(self) -> Model:
        if self.model_path:
            return Regressor.load(self.spark, self.model_path)
        return self.serving_model

    @cached_property
    def serving_scores(self) -> Lookup:
        """The serving model's unrounded score for every grid cell."""
        return score_grid(self.spark, self.model, self.grid)

    @cached_property
    def fresh_lookup(self) -> Lookup:
        """The lookup precomputed from the serving model, ready to publish."""
        return precompute(self.spark, self.model, self.grid)

    @cached_property
    def scored_readings(self) -> DataFrame:
        """Usable readings with the serving model's predictions and residuals."""
        return with_residuals(self.usable_readings, self.serving_scores)
