"""Jobs that validate logged requests and generate their responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from loadcast.grid import CELL_COLS
from loadcast.operators import validation
from loadcast.operators.answers import (
    OUTCOME_COLUMNS,
    predict_live,
    predict_lookup,
    predict_with_fallback,
)
from loadcast.plans.inputs import Inputs, output_path
from loadcast.sources.deliveries import deliveries
from loadcast.sources.lookups import read_lookup_document, write_lookup_document
from loadcast.sources.merges import AnswerLog
from loadcast.sources.outputs import read_quarantined, store, store_with_quarantine
from loadcast.sources.stored import DEFAULT_PERIOD, Period
from loadcast.sources.tables import REQUESTS


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each request into typed cell columns, or quarantine it with its first error.

    Rejected requests keep their raw body so they can be inspected and resubmitted.
    """
    inputs = Inputs(spark, data_dir)
    validated = validation.validate_requests(inputs.requests, inputs.grid).select(
        "request_id", *CELL_COLS, "error", expr("if(error IS NULL, NULL, body) AS body")
    )
    path = output_path(spark, out_dir, "requests")
    accepted = store_with_quarantine(validated, path, "error")
    return accepted.unionByName(read_quarantined(spark, path)).drop("body")


def diagnose_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each field of each JSON-object request independently to report all errors."""
    inputs = Inputs(spark, data_dir)
    diagnostics = validation.diagnose_fields(inputs.requests, inputs.grid).filter(
        "is_object"
    )
    return diagnostics.select(
        "request_id", *CELL_COLS, *(f"{name}_fault" for name in CELL_COLS)
    )


def answer_requests_from_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Respond to each request with the served lookup's prediction or a specific error."""
    inputs = Inputs(spark, data_dir)
    responses = predict_lookup(inputs.requests, inputs.served_lookup)
    return store(
        responses.select("request_id", "lookup_key", *OUTCOME_COLUMNS),
        output_path(spark, out_dir, "answers"),
    )


def answer_requests_live(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str | None = None,
    mapping: str | None = None,
) -> DataFrame:
    """Respond to each request with the serving model's unrounded score or a specific error.

    ``model`` (a Spark ML model folder) and ``mapping`` (a JSON mapping file) override the defaults.
    """
    inputs = Inputs(spark, data_dir, model, mapping)
    responses = predict_live(inputs.requests, inputs.model, inputs.grid)
    return store(
        responses.select("request_id", "region_index", *OUTCOME_COLUMNS),
        output_path(spark, out_dir, "live_answers"),
    )


def answer_with_live_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve from the lookup, falling back to the model on a miss so no valid request fails."""
    inputs = Inputs(spark, data_dir)
    responses = predict_with_fallback(
        inputs.requests, inputs.served_lookup, inputs.serving_model
    )
    return responses.select(
        "request_id", "status", "answered_by", "prediction", "error"
    )


def answer_requests_from_document(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    document: str | None = None,
) -> DataFrame:
    """Generate the responses that a server would return from a JSON lookup document.

    ``document`` is the file path. If omitted, the serving model's document is published first,
    which tests it against real traffic before it is deployed to any server.
    """
    inputs = Inputs(spark, data_dir)
    document = document or write_lookup_document(
        inputs.fresh_lookup, output_path(spark, out_dir, "lookup_document")
    )
    responses = predict_lookup(inputs.requests, read_lookup_document(spark, document))
    return store(
        responses.select("request_id", "lookup_key", *OUTCOME_COLUMNS),
        output_path(spark, out_dir, "document_answers"),
    )


def merge_answer_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Merge the request log in batches into a table with one response per request.

    The last batch is replayed to simulate a lost acknowledgement; the merge is idempotent.
    """
    lookup = Inputs(spark, data_dir).served_lookup.pinned()
    log = AnswerLog(spark, output_path(spark, out_dir, "answer_log"), period)
    batches = deliveries(REQUESTS.read(spark, data_dir), REQUESTS.arrival)
    for batch in [*batches, batches[-1]]:
        log.merge(batch, lookup)
    received_date = to_date("received_at").alias("received_date")
    return log.read().select("request_id", received_date, *OUTCOME_COLUMNS)
