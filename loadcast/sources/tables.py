"""Input table schemas and their batch and streaming readers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadcast.session import bind_to_session, clone_session
from loadcast.sources.files import Files

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet``.

    ``arrival`` is the column that orders rows by arrival time. ``holds_text`` marks tables that
    compress well but are expensive to parse. Spark's reader batches 4,096 rows regardless of row
    size, so tables that store whole documents set a lower ``rows_per_batch``.
    """

    name: str
    schema: str
    arrival: str | None = None
    holds_text: bool = False
    rows_per_batch: int | None = None

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def scan(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with Spark's default partitioning. Fail fast if it does not exist."""
        path = self.path(data_dir)
        return self._open(
            spark, lambda session: session.read.schema(self.schema).parquet(path)
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like ``scan``, but repartition text tables too small to yield one split per core."""
        df = self.scan(spark, data_dir)
        if not self.holds_text:
            return df
        path = self.path(data_dir)
        cores = spark.sparkContext.defaultParallelism
        too_few_splits = (
            len(df.inputFiles()) < cores
            and Files(spark, path).size(path) < cores * _MIN_SPLIT_BYTES / 2
        )
        return df.repartition(cores) if too_few_splits else df

    def watch(
        self, spark: SparkSession, input_dir: str, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream Parquet files from ``input_dir`` and its subdirectories using this table's schema.

        A backlog is processed in micro-batches of about ``batch_bytes``, with at least one file each.
        """
        options = {"recursiveFileLookup": "true"}
        if batch_bytes:
            options["maxBytesPerTrigger"] = str(batch_bytes)

        def read_stream(session: SparkSession) -> DataFrame:
            return (
                session.readStream.schema(self.schema)
                .options(**options)
                .parquet(input_dir)
            )

        return self._open(spark, read_stream)

    def _open(
        self, spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
    ) -> DataFrame:
        """Apply ``rows_per_batch`` in a cloned session so that it affects only this scan."""
        if not self.rows_per_batch:
            return read_fn(spark)
        reader_conf = {
            "spark.sql.parquet.columnarReaderBatchSize": str(self.rows_per_batch)
        }
        return bind_to_session(read_fn(clone_session(spark, reader_conf)), spark)


REQUESTS = Table(
    "predict_requests",
    "request_id BIGINT, caller_id BIGINT, sent_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ,"
    " body STRING",
    arrival="received_at",
    holds_text=True,
)
READINGS = Table(
    "load_readings",
    "reading_id BIGINT, meter_id BIGINT, ts TIMESTAMP_NTZ, region STRING, energy DOUBLE,"
    " received_at TIMESTAMP_NTZ",
    arrival="received_at",
)
REGIONS = Table("load_regions", "region STRING, region_index INT")
LOOKUP_ENTRIES = Table(
    "lookup_entries", "entry_no BIGINT, lookup_key STRING, prediction DOUBLE"
)
SAVED_MODELS = Table(
    "saved_models", "model_id BIGINT, saved_at TIMESTAMP_NTZ, metadata_json STRING"
)
MODEL_NODES = Table(
    "model_nodes",
    "model_id BIGINT, tree_no INT, node_no INT, tree_weight DOUBLE, feature_no INT,"
    " threshold DOUBLE, left_no INT, right_no INT, node_value DOUBLE, gain DOUBLE,"
    " row_count BIGINT",
)
RELEASES = Table(
    "lookup_documents",
    "release_id BIGINT, published_at TIMESTAMP_NTZ, json_text STRING",
    arrival="published_at",
    holds_text=True,
    rows_per_batch=16,
)
MAPPING_FILES = Table(
    "mapping_files", "mapping_id BIGINT, json_text STRING", holds_text=True
)
FEATURE_FILES = Table(
    "feature_files",
    "file_id BIGINT, csv_text STRING",
    holds_text=True,
    rows_per_batch=128,
)
MODEL_FOLDERS = Table(
    "model_folders", "folder_id BIGINT, saved_at TIMESTAMP_NTZ, mapping_text STRING"
)
MODEL_FILES = Table(
    "model_files", "folder_id BIGINT, path STRING, content BINARY", rows_per_batch=16
)

ALL_TABLES = (
    REQUESTS,
    READINGS,
    REGIONS,
    LOOKUP_ENTRIES,
    SAVED_MODELS,
    MODEL_NODES,
    RELEASES,
    MAPPING_FILES,
    FEATURE_FILES,
    MODEL_FOLDERS,
    MODEL_FILES,
)
