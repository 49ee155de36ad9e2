"""Exactly-once micro-batch writes to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loadcast.operators.ordering import latest_by
from loadcast.session import bind_to_session, clone_session
from loadcast.sources.stored import StoredTable

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def checkpointed_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def for_each_batch(
    df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    return checkpointed_writer(df, folder).foreachBatch(process_batch).start()


def is_pending(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch has yet to be committed to the table.

    Spark replays interrupted batches. Writers commit ``batch_id`` atomically with the rows, so the
    check is reliable after a failure.
    """
    last_batch_id = table.properties.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.versions.path} is ahead of the stream's checkpoint."
        )
    return last_batch_id < batch_id


def merge_once(
    table: StoredTable,
    batch_id: int,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    if is_pending(table, batch_id):
        table.merge(df, merge_fn, batch_id=batch_id)


def upsert_groups(
    agg_df: DataFrame,
    key_cols: Sequence[str],
    table: StoredTable,
    folder: str,
    state_partitions: int,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting each batch's updated groups.

    A group's ``reading_count`` only increases, so keeping the highest makes replays idempotent.
    Spark reads the state partition count from the session, so the query runs in a cloned session.
    """

    def upsert(updates_df: DataFrame, _batch_id: int) -> None:
        table.merge(updates_df, lambda df: latest_by(df, key_cols, ["reading_count"]))

    spark = agg_df.sparkSession
    partitions = min(state_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
    agg_df = bind_to_session(
        agg_df, clone_session(spark, {_SHUFFLE_PARTITIONS: str(partitions)})
    )
    return (
        checkpointed_writer(agg_df, folder)
        .outputMode("update")
        .foreachBatch(upsert)
        .start()
    )
