"""Runtime support for corpus operators: shipping code to executors and managing scratch storage."""

from __future__ import annotations

import gc
import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcast.execution import new_unique_path
from loadcast.session import bind_to_session, clone_session
from loadcast.sources.files import Files

T = TypeVar("T")

_PACKAGE_DIR = Path(__file__).parents[1]
_OUTPUT_BATCH_BYTES = 2**22
_SCRATCH_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each task reads one bucket and so writes one. Tasks that write several do so without sorting.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # The bucket count scales with the data size.
    "spark.sql.sources.bucketing.maxBuckets": str(2**31 - 1),
}
# Scratch rows can be megabytes each, and Spark's reader buffers an entire row group.
_SCRATCH_OPTIONS = {
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    # Large values are already compressed and are never filtered on.
    "compression": "none",
    "parquet.column.statistics.enabled": "false",
}

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                name = source.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(name, source.read_bytes())
        path = new_unique_path(spark, _PACKAGE_DIR.name) + ".zip"
        files = Files(spark, path)
        files.create(path, buffer.getvalue())
        context.addPyFile(files.qualified(path))
        _shipped_contexts.add(context)


@cache
def settle_worker() -> None:
    """Tune this Python worker once for many short tasks that allocate large temporary arrays."""
    # Workers run garbage collection after every task, which traverses all loaded modules unless
    # they are frozen. Arrow imports some modules lazily, so trigger a conversion before freezing.
    pa.array([0])
    gc.collect()
    gc.freeze()
    # After freeing a block of just under 32 MB, glibc reuses smaller blocks instead of calling mmap
    # for each. The block is never accessed, so it costs nothing with other allocators.
    np.empty(2**25 - 2**17, np.uint8)


def batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch: list[T] = []
    batch_size = 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows from Arrow batches as tuples, converting about 1 MB at a time."""
    for batch in batches:
        step = max(1, batch.num_rows * 2**20 // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``function``. Intended for a few large rows, such as documents."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: _batches(function(iter_rows(batches)), arrow_schema), schema
    )


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group's rows. The caller must ensure each group fits in memory."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_group(group):
        results = function(list(iter_rows(group.to_batches())))
        return pa.Table.from_batches(_batches(results, arrow_schema), arrow_schema)

    return rows.groupBy(*keys).applyInArrow(apply_to_group, schema)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def estimate_size(row: tuple) -> int:
        return (
            sum(
                len(value) if isinstance(value, (bytes, str, list)) else 0
                for value in row
            )
            + 64
        )

    for batch in batch_by_size(rows, estimate_size, _OUTPUT_BATCH_BYTES):
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*batch), schema)
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


class ScratchStore:
    """Manage intermediate tables in shared storage for multi-step jobs.

    A stored table survives executor loss, so its upstream shuffle files are cleaned up
    immediately, and the table itself is deleted after its last use. Peak disk usage then depends
    on the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        self._spark = clone_session(spark, _SCRATCH_SETTINGS)
        self._folder = new_unique_path(spark, "scratch")
        self._files = Files(spark, self._folder)
        self._paths: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        path = new_unique_path(self._spark, "table", self._folder)
        rows.write.options(**_SCRATCH_OPTIONS).parquet(path)
        stored = self._spark.read.schema(rows.schema).parquet(path)
        self._paths[stored] = path
        return stored

    def store_bucketed(self, rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Store a table bucketed by ``key``, so tables with equal bucket counts join without a shuffle.

        Spark reads bucketing metadata only from the catalog, so the table is briefly registered.
        """
        path = new_unique_path(self._spark, "table", self._folder)
        table_name = f"spark_catalog.default.scratch_{uuid.uuid4().hex}"
        options = {"path": self._files.qualified(path), **_SCRATCH_OPTIONS}
        writer = (
            bind_to_session(rows, self._spark)
            .write.format("parquet")
            .options(**options)
        )
        try:
            writer.bucketBy(num_buckets, key).saveAsTable(table_name)
            stored = self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        self._paths[stored] = path
        return stored

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables from this store."""
        for table in tables:
            self._files.remove(self._paths.pop(table))
