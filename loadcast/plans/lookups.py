"""Jobs that build, audit and repair the served lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from loadcast.operators.lookup import describe_lookup, find_invalid_keys, repair_lookup
from loadcast.operators.scoring import forecast_year
from loadcast.plans.inputs import Inputs, output_path
from loadcast.sources.lookups import (
    read_document,
    read_lookup,
    write_lookup,
    write_lookup_document,
)
from loadcast.sources.outputs import store
from loadcast.sources.tables import LOOKUP_ENTRIES


def precompute_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str | None = None,
    mapping: str | None = None,
) -> DataFrame:
    """Score every grid cell with the serving model and publish the lookup if it is complete.

    ``model`` (a Spark ML model folder) and ``mapping`` (a JSON mapping file) override the defaults.
    """
    path = output_path(spark, out_dir, "lookup")
    write_lookup(Inputs(spark, data_dir, model, mapping).fresh_lookup, path)
    return read_lookup(spark, path).cells


def publish_lookup_document(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str | None = None,
    mapping: str | None = None,
) -> DataFrame:
    """Publish the serving model's lookup as a single JSON file for servers without Spark.

    ``model`` (a Spark ML model folder) and ``mapping`` (a JSON mapping file) override the defaults.
    """
    path = output_path(spark, out_dir, "lookup_document")
    document_path = write_lookup_document(
        Inputs(spark, data_dir, model, mapping).fresh_lookup, path
    )
    entries = posexplode("predictions").alias("place", "lookup_key", "prediction")
    return (
        read_document(spark, document_path)
        .select(entries, "schema_version", "stored_count")
        .selectExpr(
            "lookup_key",
            "bigint(place) AS entry_position",
            "* EXCEPT (place, lookup_key)",
        )
    )


def describe_served_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served lookup's health summary: features, regions and key counts."""
    inputs = Inputs(spark, data_dir)
    return describe_lookup(inputs.read(LOOKUP_ENTRIES), inputs.grid).selectExpr(
        "schema_version",
        "array_join(features, ',') AS features",
        "array_join(regions, ',') AS regions",
        "count AS expected_keys",
        "predictions_loaded",
    )


def audit_served_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the served lookup's missing, duplicate, null-valued and unexpected keys."""
    inputs = Inputs(spark, data_dir)
    return find_invalid_keys(inputs.read(LOOKUP_ENTRIES), inputs.grid)


def repair_served_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the served lookup from the model, drop unexpected keys and publish the result."""
    inputs = Inputs(spark, data_dir)
    path = output_path(spark, out_dir, "lookup")
    write_lookup(repair_lookup(inputs.served_lookup, inputs.fresh_lookup), path)
    return read_lookup(spark, path).cells.select(
        "lookup_key", "region", "prediction", "action"
    )


def forecast_calendar_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2025
) -> DataFrame:
    """Write a year's hourly forecast with daily peaks flagged, overwriting only its partition."""
    forecast = forecast_year(Inputs(spark, data_dir).fresh_lookup, year)
    return store(forecast, f"{output_path(spark, out_dir, 'forecast')}/year={year}")
