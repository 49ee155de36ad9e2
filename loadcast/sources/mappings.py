"""Read and write a single region mapping file."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from loadcast.grid import Grid
from loadcast.operators.regions import load_mappings
from loadcast.sources.files import Files
from loadcast.sources.outputs import OutputFolder

MAPPING_FILE_NAME = "region_mapping.json"


def read_regions(spark: SparkSession, path: str, fallback: Grid) -> DataFrame:
    """Read the (region, region_index, used_fallback) dimension from a JSON file.

    Returns all of ``fallback`` if the file is missing, empty or invalid; see ``load_mappings``.
    """
    existing_paths = [str(path)] if Files(spark, str(path)).exists(str(path)) else []
    raw_df = spark.read.text(existing_paths, wholetext=True).selectExpr(
        "0 AS mapping_id", "first(try_validate_utf8(value)) AS json_text"
    )
    return load_mappings(raw_df, fallback).drop("mapping_id")


def read_regions_strictly(spark: SparkSession, path: str) -> DataFrame:
    """Read (region, region_index) rows from JSON. Raises ``ValueError`` without a valid mapping."""
    regions_df = read_regions(spark, path, Grid(())).drop("used_fallback")
    if regions_df.isEmpty():
        raise ValueError(f"There is no sound region mapping at {path}.")
    return regions_df


def write_regions(spark: SparkSession, grid: Grid, path: str) -> str:
    """Validate and publish the grid's mapping as JSON under ``path``, and return the file path."""
    output = OutputFolder(spark, path)
    with output.replacement() as staging_dir:
        mapping_json = json.dumps(grid.mapping, ensure_ascii=False, indent=2)
        output.files.create_text(
            f"{staging_dir}/{MAPPING_FILE_NAME}", mapping_json + "\n"
        )
        read_regions_strictly(spark, f"{staging_dir}/{MAPPING_FILE_NAME}")
    return f"{output.path}/{MAPPING_FILE_NAME}"
