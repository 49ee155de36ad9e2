"""Streaming deployment of lookup releases that pass the completeness audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadcast.execution import cached
from loadcast.grid import DEFAULT_BOUNDS, Bounds
from loadcast.operators.documents import (
    audit_documents,
    parse_documents,
    rejection_reason,
)
from loadcast.operators.releases import (
    RELEASE_ORDER,
    newest_per_key,
    get_latest_region_entries,
)
from loadcast.sources.stored import StoredTable
from loadcast.streaming.batches import for_each_batch, is_pending, merge_once


def gate_releases(
    documents: DataFrame, folder: str, bounds: Bounds = DEFAULT_BOUNDS
) -> StreamingQuery:
    """Deploy the latest valid release per region and quarantine invalid releases with a reason.

    A valid release contains every key for its regions, so keeping the latest value per key
    replaces the whole region, and a late-arriving older release has no effect.
    """
    deployed_table = StoredTable(documents.sparkSession, f"{folder}/deployed")
    rejected_table = StoredTable(documents.sparkSession, f"{folder}/refused")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        audit_df = audit_documents(parse_documents(batch_df), bounds).select(
            *RELEASE_ORDER, "covered", rejection_reason().alias("reason")
        )
        with cached(audit_df):
            if is_pending(rejected_table, batch_id):
                rejected_df = audit_df.filter("reason IS NOT NULL").drop("covered")
                rejected_table.append(rejected_df, batch_id=batch_id)
            updates_df = get_latest_region_entries(
                audit_df.filter("reason IS NULL"), batch_df, bounds
            )
        merge_once(deployed_table, batch_id, updates_df, newest_per_key)

    return for_each_batch(documents, folder, process_batch)


def read_deployed(spark: SparkSession, folder: str) -> DataFrame:
    return StoredTable(spark, f"{folder}/deployed").read()


def read_rejected(spark: SparkSession, folder: str) -> DataFrame:
    return StoredTable(spark, f"{folder}/refused").read()
