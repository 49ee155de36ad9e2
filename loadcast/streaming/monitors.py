"""Streaming jobs that maintain monitoring tables for the service and the measured load.

Rows can arrive weeks late and none may be dropped, so there are no watermarks. State bounded by the
grid or the calendar is kept in Spark's state store. Unbounded state, such as processed request IDs,
is kept in partitioned tables, and each batch reads only the partitions it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, to_date, window
from pyspark.sql.streaming import StreamingQuery

from loadcast.execution import cached, materialize, with_measured_join_hint
from loadcast.functions.cells import hour_number, hour_start, lookup_key
from loadcast.functions.metrics import mae, rmse
from loadcast.grid import Grid
from loadcast.operators.answers import MISSED, OK, REJECTED, predict_lookup
from loadcast.operators.deviations import (
    RUN_KEY,
    filter_alerts,
    deviating_hours,
    run_changes,
    merge_runs,
)
from loadcast.operators.lookup import Lookup
from loadcast.operators.readings import usable_readings, with_residuals
from loadcast.session import bind_to_session, clone_session
from loadcast.sources.stored import (
    DEFAULT_PERIOD,
    Partitioning,
    Period,
    StoredTable,
    without_retired,
)
from loadcast.streaming.batches import (
    for_each_batch,
    is_pending,
    merge_once,
    upsert_groups,
)

WINDOW_DAYS = 7

_CELLS_PER_STATE_PARTITION = 6000
_OUTCOME_COUNTS = {
    "ok_count": f"status = {OK}",
    "rejected_count": f"status = {REJECTED}",
    "missed_count": f"status = {MISSED}",
    "late_count": "is_late",
}
# A batch spans few periods, so keep one ledger writer open per period to avoid a sort in each task.
_LEDGER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def count_outcomes(
    requests: DataFrame, lookup: Lookup, folder: str, period: Period = DEFAULT_PERIOD
) -> StreamingQuery:
    """Maintain deduplicated hourly counts of successful, rejected, missed and late requests.

    A ledger table stores each batch's request IDs. Duplicates have the same ``received_at``, so a
    batch is checked only against the matching ledger partitions, no matter how late it arrives.
    Counts are committed before IDs, so a replayed batch is never deduplicated against itself.
    """
    spark = requests.sparkSession
    key_cols = ["request_id"]
    ledger = StoredTable(
        spark, f"{folder}/ledger", Partitioning.by_period("received_at", period)
    )
    hourly_table = StoredTable(spark, f"{folder}/hourly_outcomes")

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in _OUTCOME_COUNTS)
        return counts_df.groupBy("window_start").agg(*totals)

    def merge_counts(new_df: DataFrame, batch_id: int) -> None:
        flags = (
            f"if({condition}, 1L, 0L) AS {name}"
            for name, condition in _OUTCOME_COUNTS.items()
        )
        merge_once(
            hourly_table,
            batch_id,
            new_df.selectExpr("window_start", *flags),
            sum_counts,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(ledger, batch_id):
            with cached(
                batch_df.repartition(*key_cols).dropDuplicates(key_cols)
            ) as deduped_df:
                merge_counts(
                    ledger.unseen(deduped_df, key_cols, is_distinct=True), batch_id
                )
                ledger.append(
                    deduped_df.select(*key_cols, "received_at"), batch_id=batch_id
                )
        elif is_pending(hourly_table, batch_id):
            # Older versions wrote full outcomes to the ledger first and could stop before counting.
            merge_counts(_select_count_columns(ledger.last_written()), batch_id)

    outcomes = _select_count_columns(predict_lookup(requests, lookup.pinned()))
    outcomes = bind_to_session(outcomes, clone_session(spark, _LEDGER_SETTINGS))
    return for_each_batch(outcomes, folder, process_batch)


def read_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    return StoredTable(spark, f"{folder}/hourly_outcomes").read()


def track_window_errors(
    readings: DataFrame, scores: Lookup, folder: str, window_days: int = WINDOW_DAYS
) -> StreamingQuery:
    """Maintain per-region error metrics over date-aligned windows that slide by one day."""
    scored_df = with_residuals(usable_readings(readings, scores.grid), scores.pinned())
    residual = col("residual")
    key_cols = ["region", "window_start"]
    metrics_df = (
        scored_df.withColumn("window", window("ts", f"{window_days} days", "1 day"))
        .groupBy("region", to_date("window.start").alias("window_start"))
        .agg(
            count("*").alias("reading_count"),
            avg(residual).alias("bias"),
            mae(residual).alias("mae"),
            rmse(residual).alias("rmse"),
        )
    )
    table = StoredTable(readings.sparkSession, f"{folder}/window_errors")
    return upsert_groups(
        metrics_df, key_cols, table, folder, _get_state_partition_count(scores.grid)
    )


def read_window_errors(spark: SparkSession, folder: str) -> DataFrame:
    return StoredTable(spark, f"{folder}/window_errors").read()


def track_observed_load(readings: DataFrame, grid: Grid, folder: str) -> StreamingQuery:
    """Maintain the reading count, mean, min and max load, and latest timestamp per grid cell."""
    stats_df = (
        usable_readings(readings, grid)
        .groupBy(lookup_key().alias("lookup_key"))
        .agg(
            count("*").alias("reading_count"),
            avg("energy").alias("mean_energy"),
            F.min("energy").alias("min_energy"),
            F.max("energy").alias("max_energy"),
            F.max("ts").alias("last_ts"),
        )
    )
    table = StoredTable(readings.sparkSession, f"{folder}/observed_load")
    return upsert_groups(
        stats_df, ["lookup_key"], table, folder, _get_state_partition_count(grid)
    )


def read_observed_load(spark: SparkSession, folder: str) -> DataFrame:
    return StoredTable(spark, f"{folder}/observed_load").read()


def raise_alerts(
    readings: DataFrame, lookup: Lookup, folder: str, period: Period = DEFAULT_PERIOD
) -> StreamingQuery:
    """Maintain each meter's runs of deviating hours, including short runs that may still grow.

    Each batch considers only the runs of its own meters and appends only the changed ones; see
    ``without_retired``. Runs are partitioned by their last hour. A new hour can only merge with runs
    that end at most an hour before it, so earlier partitions are pruned.
    """
    partitioning = Partitioning.by_period("last_hour", period)
    runs = StoredTable(readings.sparkSession, f"{folder}/runs", partitioning)

    def compute_changes(hours_df: DataFrame) -> DataFrame:
        if not runs.exists:
            return merge_runs(hours_df).withColumn("retired", lit(False))
        affected_partitions = runs.partitions_of(
            hours_df.selectExpr("last_hour - INTERVAL 1 HOUR AS last_hour")
        )
        partitions_to_read = {
            name
            for name in runs.partitions
            if affected_partitions and name >= min(affected_partitions)
        }
        meters_df = with_measured_join_hint(hours_df.select("meter_id").distinct())
        existing_df = materialize(
            runs.read(partitions_to_read).join(meters_df, "meter_id", "left_semi")
        )
        return run_changes(hours_df, without_retired(existing_df, RUN_KEY))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(runs, batch_id):
            with cached(batch_df) as hours_df:
                runs.append(compute_changes(hours_df), batch_id=batch_id)

    scored_df = with_residuals(usable_readings(readings, lookup.grid), lookup.pinned())
    return for_each_batch(deviating_hours(scored_df), folder, process_batch)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return without_retired(
        filter_alerts(StoredTable(spark, f"{folder}/runs").read()), RUN_KEY
    )


def _select_count_columns(outcomes: DataFrame) -> DataFrame:
    """Select the columns used for counting. The ledger needs only the date of ``received_at``."""
    return outcomes.select(
        "request_id",
        col("received_at").cast("date").cast("timestamp_ntz").alias("received_at"),
        hour_start(hour_number(coalesce("sent_at", "received_at"))).alias(
            "window_start"
        ),
        "status",
        expr("received_at > sent_at + INTERVAL 1 HOUR").alias("is_late"),
    )


def _get_state_partition_count(grid: Grid) -> int:
    return 1 + grid.cell_count // _CELLS_PER_STATE_PARTITION
