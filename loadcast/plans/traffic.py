"""Reports on prediction request traffic and response outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import traffic
from loadcast.operators.answers import predict_lookup
from loadcast.operators.validation import validate_requests
from loadcast.plans.inputs import Inputs


def request_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily responses by status and error message to show failure rates and causes."""
    inputs = Inputs(spark, data_dir)
    return traffic.daily_outcomes(predict_lookup(inputs.requests, inputs.served_lookup))


def caller_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report callers whose requests fail validation, with each caller's most frequent error."""
    inputs = Inputs(spark, data_dir)
    return traffic.caller_rejections(validate_requests(inputs.requests, inputs.grid))


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested keys with a missing or null prediction, and count the affected callers."""
    inputs = Inputs(spark, data_dir)
    return traffic.lookup_misses(inputs.accepted_requests, inputs.served_lookup)


def grid_demand_and_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare request and reading counts per cell to flag predictions with no supporting data."""
    inputs = Inputs(spark, data_dir)
    return traffic.demand_and_support(
        inputs.accepted_requests, inputs.usable_readings, inputs.grid
    )


def lookup_live_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the served lookup and the serving model over accepted requests."""
    inputs = Inputs(spark, data_dir)
    return traffic.lookup_drift(
        inputs.accepted_requests, inputs.served_lookup, inputs.serving_scores
    )


def shadow_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shadow-score requests with every other saved model and compare with the serving model."""
    inputs = Inputs(spark, data_dir)
    serving_model = inputs.serving_model
    shadow_models = [
        model for model in inputs.models if model.model_id != serving_model.model_id
    ]
    return traffic.shadow_changes(
        inputs.accepted_requests, serving_model, shadow_models, inputs.grid
    )


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct callers for each region, per month and overall."""
    return traffic.distinct_callers(Inputs(spark, data_dir).accepted_requests)


def approx_hot_lookup_keys(
    spark: SparkSession, data_dir: str, share: float = traffic.HOT_KEY_SHARE
) -> DataFrame:
    """Find the lookup keys that account for at least ``share`` of the accepted requests."""
    return traffic.hot_keys(Inputs(spark, data_dir).accepted_requests, share)
