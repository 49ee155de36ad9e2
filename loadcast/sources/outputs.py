"""Outputs published at a fixed path, readable by any tool and replaced on each run.

A run writes to a staging directory, optionally audits it, and then publishes it by renaming. A
failed run therefore leaves the previous output in place, and the path never holds two copies. The
previous output belongs to another run, so it is archived for rollback rather than deleted::

    out/lookup/part-*.parquet                    the current output
    out/_superseded/lookup/20250102T030405-…/    the previous output
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadcast.session import bind_to_session, clone_session
from loadcast.sources.files import Files

# Lists the entries that belong to the output, so unrelated files in its directory are untouched.
METADATA_FILE_NAME = "_output.json"
# Spark sorts each task's rows by partition unless concurrent output writers are enabled.
# It falls back to sorting on reaching this limit, so two partitions need a limit of three.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class OutputFolder:
    """The output directory at ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self.files = Files(spark, self.path)
        self._parent, _, self._name = self.files.qualified(self.path).rpartition("/")

    @property
    def exists(self) -> bool:
        return self.files.exists(f"{self.path}/{METADATA_FILE_NAME}")

    @property
    def record(self) -> dict[str, Any]:
        """Metadata from the last run. Raises ``FileNotFoundError`` if nothing was published."""
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been published at {self.path}.")
        return json.loads(self.files.read_text(f"{self.path}/{METADATA_FILE_NAME}"))

    def superseded_paths(self) -> list[str]:
        """Return archived output paths, oldest first, for a rollback or a retention policy."""
        return [f"{self._aside}/{name}" for name in self.files.names(self._aside)]

    @contextmanager
    def replacement(self, **extra_metadata: Any) -> Iterator[str]:
        """Yield a staging directory and publish it as the output if the block succeeds."""
        version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        staging_dir = f"{self._parent}/{self._name}.draft-{version}"
        try:
            yield staging_dir
            metadata = {"entries": self.files.entries(staging_dir), **extra_metadata}
            self.files.create_text(
                f"{staging_dir}/{METADATA_FILE_NAME}", json.dumps(metadata)
            )
            self._swap(staging_dir, f"{self._aside}/{version}")
        finally:
            self.files.remove(staging_dir)

    @property
    def _aside(self) -> str:
        return f"{self._parent}/_superseded/{self._name}"

    def _swap(self, staging_dir: str, archive_dir: str) -> None:
        """Archive the current output and publish the staged one, rolling back on failure.

        Renames whole directories where possible, or individual entries to preserve unrelated files.
        """
        existing_entries = set(self.files.entries(self.path))
        managed_entries = (
            existing_entries & {METADATA_FILE_NAME, *self.record["entries"]}
            if self.exists
            else set()
        )
        if not self.files.exists(self.path):
            moves = [(staging_dir, self.path)]
        elif managed_entries and managed_entries == existing_entries:
            moves = [(self.path, archive_dir), (staging_dir, self.path)]
        else:
            moves = [
                (f"{self.path}/{name}", f"{archive_dir}/{name}")
                for name in managed_entries
            ]
            moves += [
                (f"{staging_dir}/{name}", f"{self.path}/{name}")
                for name in self.files.entries(staging_dir)
            ]
        with ExitStack() as rollback:
            for source, target in moves:
                self.files.make_folder(target.rpartition("/")[0] or ".")
                self.files.move(source, target)
                rollback.callback(self.files.move, target, source)
            rollback.pop_all()


def store(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, replacing the previous output, and read it back."""
    _write(df, path, partition_by)
    return read_stored(df.sparkSession, path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the possibly empty table at ``path``, ignoring unrelated files in its directory."""
    output = OutputFolder(spark, path)
    metadata = output.record
    data_entries = [
        name for name in metadata["entries"] if not name.startswith(("_", "."))
    ]
    schema = StructType.fromJson(metadata["schema"])
    reader = spark.read.schema(schema).option("basePath", output.path)
    matches_metadata = data_entries == output.files.names(output.path)
    return reader.parquet(
        *(
            [output.path]
            if matches_metadata
            else (f"{output.path}/{name}" for name in data_entries)
        )
    )


def store_with_quarantine(df: DataFrame, path: str, reason_col: str) -> DataFrame:
    """Write ``df``, quarantining rows with a non-null ``reason_col``, and read back the valid rows.

    Both partitions are written in one pass over the input and replace the previous ones together.
    Rows are written without sorting, so task memory does not grow with the row count.
    """
    spark = df.sparkSession
    flagged_df = df.withColumn("quarantined", col(reason_col).isNotNull())
    _write(
        bind_to_session(flagged_df, clone_session(spark, _CONCURRENT_WRITER_SETTINGS)),
        path,
        "quarantined",
    )
    return read_stored(spark, path).filter("NOT quarantined").drop("quarantined")


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path).filter("quarantined").drop("quarantined")


def _write(df: DataFrame, path: str, partition_by: str | None) -> None:
    with OutputFolder(df.sparkSession, path).replacement(
        schema=df.schema.jsonValue()
    ) as staging_dir:
        df.write.parquet(staging_dir, partitionBy=partition_by)
