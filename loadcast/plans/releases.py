"""Jobs for archived lookup releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.grid import CELL_COLS
from loadcast.operators import documents, releases
from loadcast.operators.answers import OUTCOME_COLUMNS
from loadcast.operators.readings import summarize_cells
from loadcast.plans.inputs import Inputs, output_path
from loadcast.sources.deliveries import deliveries
from loadcast.sources.merges import CurrentLookup
from loadcast.sources.outputs import store_with_quarantine
from loadcast.sources.tables import RELEASES


def load_lookup_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten archived releases into a typed predictions table and quarantine load failures."""
    entries = documents.unpack_documents(
        documents.parse_documents(RELEASES.read(spark, data_dir))
    )
    valid_entries = store_with_quarantine(
        entries, output_path(spark, out_dir, "predictions"), "fault"
    )
    return valid_entries.select("release_id", "lookup_key", *CELL_COLS, "prediction")


def describe_lookup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health summary that a server would report for each release."""
    return documents.describe_documents(
        documents.parse_documents(RELEASES.read(spark, data_dir))
    )


def audit_lookup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each release for completeness against its own regions and count errors by type."""
    return documents.audit_documents(Inputs(spark, data_dir).releases).select(
        "release_id",
        "expected_keys",
        "distinct_keys",
        *documents.KEY_ERROR_COLUMNS,
        "count_matches",
        "passed",
    )


def merge_lookup_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the releases into a lookup table in two batches, keeping the latest value per key."""
    grid = Inputs(spark, data_dir).grid
    current = CurrentLookup(spark, output_path(spark, out_dir, "merged_lookup"))
    for batch in deliveries(RELEASES.read(spark, data_dir), RELEASES.arrival, count=2):
        current.merge(batch, grid)
    return current.table.read().select(
        "lookup_key", "prediction", "release_id", "published_at"
    )


def lookup_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prediction changes between consecutive releases for each region."""
    return releases.release_changes(Inputs(spark, data_dir).releases)


def evaluate_lookup_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each release against the whole history, by region, to find a rollback candidate."""
    inputs = Inputs(spark, data_dir)
    cell_stats = summarize_cells(inputs.usable_readings)
    return releases.evaluate_releases(inputs.releases, cell_stats, inputs.grid)


def replay_requests_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each request against the release that was active when it was received."""
    inputs = Inputs(spark, data_dir)
    responses = releases.replay_requests(inputs.requests, inputs.releases)
    return responses.select("request_id", "release_id", *OUTCOME_COLUMNS)
