"""Execution utilities: shared scratch space, checkpoints, join hints and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

T = TypeVar("T")

BROADCAST_LIMIT_BYTES = 64 * 2**20
# Size of a broadcast row excluding strings and arrays: a few numeric fields and a hash table entry.
ROW_OVERHEAD_BYTES = 64
MAX_CONCURRENT_ACTIONS = 12


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder, which is removed
    when the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="loadcast-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_unique_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the shared directory."""
    parent = str(parent or get_shared_dir(spark)).rstrip("/")
    return f"{parent}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_join_hint(
    rows: DataFrame, size_bytes: int, is_stored: bool = False
) -> DataFrame:
    """Broadcast ``rows`` if their known size is within the limit; otherwise hint a sort-merge join.

    A sort-merge join can spill to disk, and AQE splits its skewed partitions. AQE does so only if
    both sides come directly from a shuffle, so unmaterialized rows are checkpointed first.
    """
    if size_bytes <= BROADCAST_LIMIT_BYTES:
        return broadcast(rows)
    return (rows if is_stored else materialize(rows)).hint("merge")


def estimate_row_bytes() -> Column:
    """Estimate a row's size in bytes for any schema, erring on the high side."""
    return octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES


def with_measured_join_hint(rows: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize and measure a DataFrame of unknown size, then apply ``with_join_hint``.

    Pass ``size`` (bytes per row) when it is cheaper or more accurate than ``estimate_row_bytes``.
    """
    materialized_df = materialize(rows)
    total_bytes = materialized_df.agg(
        F.sum(estimate_row_bytes() if size is None else size)
    ).first()[0]
    return with_join_hint(materialized_df, total_bytes or 0, is_stored=True)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
