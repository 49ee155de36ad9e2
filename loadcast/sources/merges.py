"""Stored tables that are updated by merging incoming batches.

A merge reads only the partitions affected by its batch and commits atomically, so batches may
overlap, arrive out of order, or be replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from loadcast.execution import (
    ROW_OVERHEAD_BYTES,
    run_concurrently,
    with_join_hint,
    materialize,
)
from loadcast.grid import CALENDAR_COLS, Grid
from loadcast.operators.answers import OUTCOME_COLUMNS, predict_lookup
from loadcast.operators.documents import parse_loadable_documents
from loadcast.operators.lookup import Lookup, lookup_predictions
from loadcast.operators.ordering import latest_by
from loadcast.operators.readings import clean_readings
from loadcast.operators.releases import get_latest_cell_entries, newest_per_key
from loadcast.sources.stored import (
    DEFAULT_PERIOD,
    Partitioning,
    Period,
    StoredTable,
    purge_retired,
    without_retired,
)

_READING_KEY = ["meter_id", "ts"]
_REVISION_ORDER = ["received_at", "reading_id"]


class AnswerLog:
    """One response per request id. Duplicates share ``received_at``, and therefore a partition."""

    def __init__(self, spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD):
        self.table = StoredTable(
            spark, path, Partitioning.by_period("received_at", period)
        )

    def merge(self, requests_df: DataFrame, lookup: Lookup) -> None:
        """Append responses for requests not yet in the log. Existing rows are never updated."""
        responses_df = predict_lookup(requests_df, lookup).select(
            "request_id", "received_at", *OUTCOME_COLUMNS
        )
        self.table.append(
            self.table.unseen(responses_df, ["request_id"], origin=requests_df)
        )

    def read(self) -> DataFrame:
        return self.table.read()


class ScoredHistory:
    """The latest reading for each meter and timestamp, with its prediction.

    Each batch is deduplicated, then compared only with stored rows that match its keys. Inserts and
    updates are appended, along with tombstones for superseded readings; no file is rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD):
        self.table = StoredTable(
            spark, f"{path}/readings", Partitioning.by_period("ts", period)
        )
        self.quarantine = StoredTable(
            spark, f"{path}/quarantine", Partitioning.by_period("received_at", "month")
        )

    def merge(self, readings_df: DataFrame, scores: Lookup) -> None:
        """Upsert readings. Those missing a meter id or timestamp are quarantined, once each."""
        reason = when(isnull("meter_id"), "no meter").otherwise("no time")
        has_key = col("meter_id").isNotNull() & col("ts").isNotNull()
        missing_key_df = readings_df.filter(~has_key).withColumn("reason", reason)

        def upsert() -> None:
            latest_df = materialize(
                latest_by(readings_df.filter(has_key), _READING_KEY, _REVISION_ORDER)
            )
            upserts_df = lookup_predictions(
                clean_readings(self._winners(latest_df), scores.grid), scores
            )
            is_tombstone = expr(
                "explode(if(beaten IS NULL, array(false), array(false, true)))"
            )
            reading_id = expr("if(retired, beaten.reading_id, reading_id)")
            changes_df = upserts_df.withColumn("retired", is_tombstone).withColumn(
                "reading_id", reading_id
            )
            self.table.append(changes_df.drop("beaten", *CALENDAR_COLS))

        def write_quarantine() -> None:
            self.quarantine.append(
                self.quarantine.unseen(materialize(missing_key_df), ["reading_id"])
            )

        run_concurrently(readings_df.sparkSession, [upsert, write_quarantine])

    def read(self) -> DataFrame:
        return without_retired(self.table.read(), ["reading_id"])

    def compact(self) -> None:
        """Purge tombstoned readings. Run periodically; query results do not depend on it."""
        purge_retired(self.table, ["reading_id"])

    def _winners(self, latest_df: DataFrame) -> DataFrame:
        """Return the rows of ``latest_df`` that are new or supersede a stored reading.

        The ``beaten`` column holds the superseded revision, or null for a new key.
        """
        revision = struct(*_REVISION_ORDER)
        if not self.table.exists:
            return latest_df.withColumn("beaten", when(lit(False), revision))
        stored_df = self.table.read(self.table.partitions_of(latest_df)).filter(
            "NOT retired"
        )
        keys_df = latest_df.select(*_READING_KEY)
        estimated_bytes = latest_df.count() * ROW_OVERHEAD_BYTES
        matched_df = stored_df.join(
            with_join_hint(keys_df, estimated_bytes, is_stored=True),
            _READING_KEY,
            "left_semi",
        )
        current_revisions_df = matched_df.groupBy(*_READING_KEY).agg(
            F.max(revision).alias("beaten")
        )
        joined_df = latest_df.join(current_revisions_df, _READING_KEY, "left")
        return joined_df.filter(isnull("beaten") | (revision > col("beaten")))


class CurrentLookup:
    """The prediction for each grid cell, taken from the latest release that provides one."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def merge(self, documents_df: DataFrame, grid: Grid) -> None:
        """Upsert from loadable documents. Missing or null values never overwrite stored ones."""
        self.table.merge(
            get_latest_cell_entries(parse_loadable_documents(documents_df), grid),
            newest_per_key,
        )

    def read(self) -> DataFrame:
        return self.table.read()
