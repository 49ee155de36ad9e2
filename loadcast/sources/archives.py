"""Restore files archived as table rows, for jobs that read from file paths."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, desc, expr, lit, map_keys

from loadcast.models.folders import ModelFolder
from loadcast.operators.documents import parse_loadable_documents
from loadcast.sources.files import Files
from loadcast.sources.lookups import DOCUMENT_NAME, MalformedLookupError
from loadcast.sources.mappings import MAPPING_FILE_NAME


def restore_files(files_df: DataFrame, target_dir: str) -> str:
    """Write (relative path, content) rows as files, byte for byte, under a new ``target_dir``.

    Spark's writers generate their own file names and append a newline to text, so the executors
    write through Arrow instead. Each file is written atomically, and task retries are idempotent.
    """
    fs = Files(files_df.sparkSession, target_dir)
    fs.make_folder(target_dir)
    uri = fs.uri(target_dir)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for rel_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if rel_path.startswith("/") or ".." in rel_path.split("/"):
                    raise ValueError(
                        f"The archived path {rel_path!r} leads out of its folder."
                    )
                path = posixpath.join(root, rel_path)
                temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
                arrow_fs.create_dir(posixpath.dirname(path))
                with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                arrow_fs.move(temp_path, path)
            yield batch.select(["path"])

    binary_df = (
        files_df.toDF("path", "content")
        .dropna()
        .withColumn("content", expr("binary(content)"))
    )
    binary_df.mapInArrow(write_batches, "path STRING").write.format("noop").mode(
        "append"
    ).save()
    return target_dir


def restore_feature_files(files_df: DataFrame, target_dir: str) -> str:
    """Write each row's CSV text to ``<file_id>.csv``."""
    return restore_files(
        files_df.selectExpr("file_id || '.csv'", "csv_text"), target_dir
    )


def restore_model_folders(
    folders_df: DataFrame, files_df: DataFrame, parent_dir: str
) -> list[ModelFolder]:
    """Restore each Spark ML model and its region mapping file to ``<parent_dir>/<folder_id>``."""
    contents_df = files_df.selectExpr("folder_id || '/' || path", "content")
    mappings_df = folders_df.selectExpr(
        f"folder_id || '/{MAPPING_FILE_NAME}'", "binary(mapping_text)"
    )
    restore_files(contents_df.union(mappings_df), parent_dir)
    folder_rows = folders_df.select("folder_id", "saved_at").collect()
    return [ModelFolder(*row, f"{parent_dir}/{row.folder_id}") for row in folder_rows]


def restore_largest_release(
    documents_df: DataFrame, target_dir: str
) -> tuple[int, str]:
    """Restore the loadable release with the most keys and return its id and file path.

    Ties are broken by the highest release id.
    """
    key_count = array_size(map_keys("predictions")).alias("key_count")
    key_counts_df = parse_loadable_documents(documents_df).select(
        "release_id", key_count
    )
    largest_release = key_counts_df.orderBy(
        desc("key_count"), desc("release_id")
    ).first()
    if largest_release is None:
        raise MalformedLookupError("No release in the archive loads.")
    release_df = documents_df.filter(col("release_id") == largest_release.release_id)
    restore_files(release_df.select(lit(DOCUMENT_NAME), "json_text"), target_dir)
    return largest_release.release_id, f"{target_dir}/{DOCUMENT_NAME}"
