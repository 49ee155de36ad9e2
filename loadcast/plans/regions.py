"""Jobs for the region mapping and candidate mapping files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadcast.execution import materialize
from loadcast.operators import regions
from loadcast.operators.validation import diagnose_fields, well_formed_requests
from loadcast.plans.inputs import Inputs, output_path
from loadcast.sources.mappings import read_regions_strictly, write_regions
from loadcast.sources.tables import MAPPING_FILES, REGIONS


def list_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the supported regions by name, with the index that the model uses."""
    return regions.list_regions(REGIONS.scan(spark, data_dir))


def load_region_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each mapping file strictly, falling back to the current mapping if it has any error."""
    inputs = Inputs(spark, data_dir)
    return regions.load_mappings(inputs.read(MAPPING_FILES), inputs.grid)


def mapping_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that each mapping file would newly accept, newly reject or reindex."""
    inputs = Inputs(spark, data_dir)
    mappings = regions.load_mappings(inputs.read(MAPPING_FILES), inputs.grid)
    requests = well_formed_requests(inputs.requests, inputs.grid)
    return regions.mapping_impact(mappings, requests, inputs.grid)


def extend_region_mapping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, ignored: str = "N/A"
) -> DataFrame:
    """Write the mapping file for the next training run, appending new regions from the readings.

    ``ignored`` is a comma-separated list of names that must not be added as regions.
    """
    inputs = Inputs(spark, data_dir)
    counts = materialize(
        regions.count_readings_by_region(inputs.readings, inputs.grid.names)
    )
    extended = regions.extend_mapping(inputs.grid, counts, ignored.split(","))
    mapping_path = write_regions(
        spark, extended, output_path(spark, out_dir, "region_mapping")
    )
    return (
        read_regions_strictly(spark, mapping_path)
        .withColumn("is_new", ~col("region").isin(inputs.grid.names))
        .join(counts, "region", "left")
        .fillna({"reading_count": 0})
    )


def unknown_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped region names in requests and readings, such as typos and new regions."""
    inputs = Inputs(spark, data_dir)

    def count_unknown(origin: str, df: DataFrame) -> DataFrame:
        return regions.count_unknown_regions(df, inputs.grid).select(
            lit(origin).alias("origin"), "*"
        )

    parsed_requests = diagnose_fields(inputs.requests, inputs.grid).filter("is_object")
    return count_unknown("requests", parsed_requests).unionByName(
        count_unknown("readings", inputs.readings)
    )
