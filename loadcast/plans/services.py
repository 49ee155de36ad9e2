"""Long-running streaming services that watch a directory for new Parquet files.

Each service loads the mapping, lookup or model from ``data_dir`` at startup, writes its tables and
checkpoint to ``folder``, and returns the running query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadcast.plans.inputs import Inputs
from loadcast.sources.lookups import read_lookup, read_lookup_document
from loadcast.sources.stored import DEFAULT_PERIOD, Period
from loadcast.sources.tables import READINGS, RELEASES, REQUESTS, Table
from loadcast.streaming import answers, deployment, monitors, retraining

BATCH_BYTES = 8 * 2**30


@dataclass(frozen=True)
class Inbox:
    """A streaming input directory. Backlogs are read in micro-batches of about ``batch_bytes``."""

    path: str
    batch_bytes: int = BATCH_BYTES

    def of(self, table: Table, spark: SparkSession) -> DataFrame:
        return table.watch(spark, self.path, self.batch_bytes)


def serve_lookup(
    spark: SparkSession,
    inbox: Inbox,
    folder: str,
    data_dir: str | None = None,
    lookup: str | None = None,
    document: str | None = None,
) -> StreamingQuery:
    """Serve incoming requests from a published lookup, a JSON document or the served lookup."""
    if lookup and document:
        raise ValueError("Give a lookup or a document, not both.")
    if document:
        source = read_lookup_document(spark, document)
    else:
        source = (
            read_lookup(spark, lookup)
            if lookup
            else Inputs(spark, data_dir).served_lookup
        )
    return answers.stream_lookup(inbox.of(REQUESTS, spark), source, folder)


def live_answers(
    spark: SparkSession,
    inbox: Inbox,
    folder: str,
    data_dir: str,
    model: str | None = None,
    mapping: str | None = None,
) -> StreamingQuery:
    """Score incoming requests with the serving model.

    ``model`` (a Spark ML model folder) and ``mapping`` (a JSON mapping file) override the defaults.
    """
    inputs = Inputs(spark, data_dir, model, mapping)
    return answers.stream_live(
        inbox.of(REQUESTS, spark), inputs.model, inputs.grid, folder
    )


def serve_latest_lookup(
    spark: SparkSession, inbox: Inbox, folder: str, data_dir: str, lookup: str
) -> StreamingQuery:
    """Serve incoming requests from a published lookup, picking up new versions as they appear."""
    grid = Inputs(spark, data_dir).grid
    return retraining.answer_from_latest(
        inbox.of(REQUESTS, spark), grid, lookup, folder
    )


def retrain(
    spark: SparkSession, inbox: Inbox, folder: str, data_dir: str, lookup: str
) -> StreamingQuery:
    """Retrain on incoming readings and publish each lookup that passes validation."""
    grid = Inputs(spark, data_dir).grid
    return retraining.retrain_on_arrival(
        inbox.of(READINGS, spark), grid, lookup, folder
    )


def monitor_outcomes(
    spark: SparkSession,
    inbox: Inbox,
    folder: str,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
) -> StreamingQuery:
    """Maintain hourly counts of incoming requests by outcome."""
    lookup = Inputs(spark, data_dir).served_lookup
    return monitors.count_outcomes(inbox.of(REQUESTS, spark), lookup, folder, period)


def monitor_forecast_errors(
    spark: SparkSession, inbox: Inbox, folder: str, data_dir: str
) -> StreamingQuery:
    """Track the serving model's error metrics on incoming readings over seven-day windows."""
    scores = Inputs(spark, data_dir).serving_scores
    return monitors.track_window_errors(inbox.of(READINGS, spark), scores, folder)


def observed_load(
    spark: SparkSession, inbox: Inbox, folder: str, data_dir: str
) -> StreamingQuery:
    """Maintain observed load statistics for each grid cell from incoming readings."""
    return monitors.track_observed_load(
        inbox.of(READINGS, spark), Inputs(spark, data_dir).grid, folder
    )


def monitor_deviations(
    spark: SparkSession,
    inbox: Inbox,
    folder: str,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
) -> StreamingQuery:
    """Alert on meters whose incoming readings persistently deviate from the served predictions."""
    lookup = Inputs(spark, data_dir).served_lookup
    return monitors.raise_alerts(inbox.of(READINGS, spark), lookup, folder, period)


def deploy_releases(spark: SparkSession, inbox: Inbox, folder: str) -> StreamingQuery:
    """Deploy incoming lookup releases that pass the audit."""
    return deployment.gate_releases(inbox.of(RELEASES, spark), folder)
