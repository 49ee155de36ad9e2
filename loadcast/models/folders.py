"""Validate saved Spark ML model folders and import the valid ones into the model tables.

A folder is *valid* if its metadata declares four features and at least one tree, all its part files
are readable, it contains exactly the declared trees, and it has no categorical splits. Like the
model tables, the list of folders does not grow with data volume.
"""

from __future__ import annotations

import hashlib
import io
import json
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract, rtrim

from loadcast.execution import run_concurrently, materialize
from loadcast.functions import strict_json
from loadcast.functions.expressions import let, create_small_df
from loadcast.grid import FEATURE_COLS, Grid
from loadcast.models.ensemble import NoModelError
from loadcast.models.registry import SAVED_TREE_NODE_SCHEMA, as_model_nodes
from loadcast.operators.regions import load_mappings
from loadcast.sources.files import Files
from loadcast.sources.mappings import MAPPING_FILE_NAME
from loadcast.sources.outputs import OutputFolder
from loadcast.sources.tables import MODEL_NODES, SAVED_MODELS, Table

MODEL_REGIONS = Table(
    "model_regions",
    "model_id BIGINT, region STRING, region_index INT, used_fallback BOOLEAN",
)
REJECTED_FOLDERS = Table(
    "refused_folders", "model_id BIGINT, saved_at TIMESTAMP_NTZ, reason STRING"
)

_FILES_SCHEMA = "model_id BIGINT, path STRING, content BINARY"
_TREES_METADATA_SCHEMA = "_1 INT, _3 DOUBLE"


class ModelFolder(NamedTuple):
    model_id: int
    saved_at: datetime
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> ModelFolder:
        """Create an instance from a path, deriving a stable ID and save time from its metadata."""
        files = Files(spark, str(path))
        metadata_dir = f"{path}/metadata"
        text = "".join(
            files.read_text(f"{metadata_dir}/{name}")
            for name in files.names(metadata_dir)
        )
        digest = hashlib.sha256((text or str(path)).encode()).digest()
        try:
            since_epoch = timedelta(milliseconds=json.loads(text)["timestamp"])
        except (ValueError, KeyError, TypeError):
            since_epoch = timedelta()
        return cls(
            int.from_bytes(digest[:7], "big"),
            datetime(1970, 1, 1) + since_epoch,
            str(path),
        )

    @property
    def mapping_path(self) -> str:
        return f"{self.path}/{MAPPING_FILE_NAME}"


def validate_folders(spark: SparkSession, folders: Sequence[ModelFolder]) -> DataFrame:
    """Validate the folders and return one row for each.

    The columns are model_id, saved_at, metadata_json, mapping_text and reason (null if valid).
    """
    rows = [
        {"model_id": folder.model_id, "saved_at": folder.saved_at.isoformat()}
        for folder in folders
    ]
    inspected = materialize(
        create_small_df(spark, rows, "model_id BIGINT, saved_at TIMESTAMP_NTZ").join(
            _inspect_files(spark, folders), "model_id", "left"
        )
    )
    readable = _filter_folders(folders, inspected.filter("has_parts AND is_readable"))
    tree_metadata = _parts(
        spark, readable, "treesMetadata", _TREES_METADATA_SCHEMA
    ).groupBy("model_id")
    tree_metadata = tree_metadata.agg(expr("sort_array(collect_list(_1)) AS weighed"))
    tree_data = _parts(spark, readable, "data", SAVED_TREE_NODE_SCHEMA).groupBy(
        "model_id"
    )
    tree_data = tree_data.agg(
        expr("sort_array(collect_set(treeID)) AS grown"),
        expr("any(nodeData.split.numCategories != -1) AS is_categorical"),
    )

    def get_metadata_int(name: str) -> Column:
        metadata = strict_json.parse_object(col("metadata_json"), f"{name} STRING")
        return let(metadata, lambda parsed: strict_json.as_integer(parsed[name]))

    reason = f"""CASE
        WHEN metadata_json IS NULL THEN 'no metadata'
        WHEN NOT feature_count <=> {len(FEATURE_COLS)} THEN 'not {len(FEATURE_COLS)} features'
        WHEN coalesce(tree_count, 0) < 1 THEN 'no trees'
        WHEN NOT is_readable THEN 'a file cannot be read'
        WHEN NOT (weighed <=> sequence(0, tree_count - 1) AND grown <=> weighed)
            THEN 'trees are missing or stray'
        WHEN is_categorical THEN 'a split is categorical' END"""
    return materialize(
        inspected.join(tree_metadata, "model_id", "left")
        .join(tree_data, "model_id", "left")
        .withColumns(
            {
                "feature_count": get_metadata_int("numFeatures"),
                "tree_count": get_metadata_int("numTrees"),
            }
        )
        .selectExpr(
            "model_id",
            "saved_at",
            "metadata_json",
            "mapping_text",
            f"{reason} AS reason",
        )
    )


def get_latest_valid_folder(
    spark: SparkSession, folders: Sequence[ModelFolder]
) -> ModelFolder:
    """Return the latest valid folder, breaking ties by highest ID, or raise ``NoModelError``."""
    valid_folders = _filter_folders(
        folders, validate_folders(spark, folders).filter("reason IS NULL")
    )
    if not valid_folders:
        raise NoModelError("No model folder is sound.")
    return max(valid_folders, key=lambda folder: (folder.saved_at, folder.model_id))


def import_folders(
    spark: SparkSession, folders: Sequence[ModelFolder], fallback: Grid, path: str
) -> None:
    """Import valid folders into the model tables at ``path``, and record the rest with a reason.

    Each model is stored with its region mapping, or ``fallback`` if that is missing or invalid. All
    four tables are committed together, and re-importing a folder is a no-op.
    """
    output = OutputFolder(spark, path)

    def read_existing(table: Table) -> DataFrame:
        return (
            table.scan(spark, path)
            if output.exists
            else create_small_df(spark, [], table.schema)
        )

    folders = list({folder.model_id: folder for folder in folders}.values())
    new_df = validate_folders(spark, folders).join(
        read_existing(SAVED_MODELS), "model_id", "left_anti"
    )
    valid_df = new_df.filter("reason IS NULL")
    rejected_df = new_df.filter("reason IS NOT NULL").select(
        "model_id", "saved_at", "reason"
    )
    valid_folders = _filter_folders(folders, valid_df)
    if (
        output.exists
        and not valid_folders
        and rejected_df.subtract(read_existing(REJECTED_FOLDERS)).isEmpty()
    ):
        return

    weights = _parts(spark, valid_folders, "treesMetadata", _TREES_METADATA_SCHEMA)
    weights = weights.toDF("model_id", "treeID", "tree_weight")
    nodes = _parts(spark, valid_folders, "data", SAVED_TREE_NODE_SCHEMA).join(
        weights, ["model_id", "treeID"]
    )
    nodes = nodes.selectExpr(
        "model_id", "treeID AS tree_no", "tree_weight", "nodeData.*"
    )
    mappings = valid_df.selectExpr(
        "model_id AS mapping_id", "mapping_text AS json_text"
    )
    additions = {
        SAVED_MODELS: valid_df.select("model_id", "saved_at", "metadata_json"),
        MODEL_NODES: as_model_nodes(nodes, "model_id", row_count="rawCount"),
        MODEL_REGIONS: load_mappings(mappings, fallback),
        REJECTED_FOLDERS: rejected_df,
    }

    def upsert_table(table: Table, staging_path: str) -> None:
        merged_df = (
            read_existing(table)
            .join(new_df, "model_id", "left_anti")
            .union(additions[table])
        )
        merged_df.hint("rebalance").write.parquet(table.path(staging_path))

    with output.replacement() as staging_path:
        run_concurrently(
            spark, [partial(upsert_table, table, staging_path) for table in additions]
        )


def _filter_folders(folders: Sequence[ModelFolder], df: DataFrame) -> list[ModelFolder]:
    model_ids = {row.model_id for row in df.select("model_id").collect()}
    return [folder for folder in folders if folder.model_id in model_ids]


def _union_parts(
    spark: SparkSession, parts: Iterable[tuple[ModelFolder, DataFrame]], schema: str
) -> DataFrame:
    tagged_dfs = (
        df.select(lit(folder.model_id).cast("long"), "*") for folder, df in parts
    )
    return reduce(DataFrame.union, tagged_dfs, create_small_df(spark, [], schema))


def _parts(
    spark: SparkSession, folders: Sequence[ModelFolder], subfolder: str, schema: str
) -> DataFrame:
    """Read a Parquet subfolder from each folder and union the rows, tagged with model_id."""
    parts = (
        (folder, spark.read.schema(schema).parquet(f"{folder.path}/{subfolder}"))
        for folder in folders
    )
    return _union_parts(spark, parts, f"model_id BIGINT, {schema}")


def _inspect_files(spark: SparkSession, folders: Sequence[ModelFolder]) -> DataFrame:
    """Read each non-empty folder's metadata and mapping text, and check its Parquet files.

    Flags whether both ``data`` and ``treesMetadata`` have part files and whether all are readable.
    Spark can skip a corrupt Parquet file but not report it, so each is opened with Arrow first.
    """

    def check_readability(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def is_readable(content: bytes) -> bool:
            try:
                return (
                    pq.ParquetFile(io.BytesIO(content)).read(use_threads=False)
                    is not None
                )
            except (pa.ArrowException, OSError):
                return False

        for batch in batches:
            yield batch.append_column(
                "opens", pa.array(map(is_readable, batch["content"].to_pylist()))
            )

    def get_file_text(kind: str) -> Column:
        return expr(
            f"max(if(kind = '{kind}', try_validate_utf8(string(content)), NULL))"
        )

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    existing = (
        folder for folder in folders if Files(spark, folder.path).exists(folder.path)
    )
    parts = (
        (folder, reader.load(folder.path).select("path", "content"))
        for folder in existing
    )
    files = _union_parts(spark, parts, _FILES_SCHEMA).coalesce(
        spark.sparkContext.defaultParallelism
    )
    return (
        files.mapInArrow(check_readability, f"{_FILES_SCHEMA}, opens BOOLEAN")
        .withColumn("kind", regexp_extract("path", r"/([^/]+)(/part-[^/]*)?$", 1))
        .groupBy("model_id")
        .agg(
            rtrim(get_file_text("metadata"), lit("\r\n")).alias("metadata_json"),
            get_file_text(MAPPING_FILE_NAME).alias("mapping_text"),
            expr("any(kind = 'data') AND any(kind = 'treesMetadata') AS has_parts"),
            expr(
                "every(opens OR kind NOT IN ('data', 'treesMetadata')) AS is_readable"
            ),
        )
    )
